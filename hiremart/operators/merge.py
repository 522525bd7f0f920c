"""Merge operations (insert, update and delete), expressed as change sets.

A change set has a table's columns plus ``merge_action``, and at most one row per key. A ``DELETE``
row deletes the record with that key; any other row provides the full record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, desc, expr, struct, when

from hiremart.operators.ordering import top_n_per_group

ACTION = "merge_action"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
UNCHANGED = "UNCHANGED"
# Marks a change that was not compared with the target, so it may be an insert or an update.
UPSERT = "UPSERT"


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Tied rows must be identical.

    Hot keys are reduced before the shuffle, and column pruning still applies to the scan.
    """
    return top_n_per_group(df, keys, [desc(version_col)], 1).drop("place")


def join_old_and_new(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, with each side's non-key columns in structs ``old`` and ``new``.

    A struct is null if and only if the key is missing from that side.
    """
    values = struct(*(name for name in target.columns if name not in keys))
    return target.select(*keys, values.alias("old")).join(
        source.select(*keys, values.alias("new")), list(keys), "full_outer"
    )


def any_column_differs(columns: Sequence[str]) -> Column:
    """Check whether matched rows differ in any of ``columns``, using null-safe equality."""
    return ~expr(" AND ".join(f"old.{name} <=> new.{name}" for name in columns))


def differing_column_names(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the columns that differ between matched rows."""
    return concat_ws(",", *(when(any_column_differs([name]), name) for name in columns))


def compare_tables(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_on: Sequence[str] | None = None,
) -> DataFrame:
    """Join the tables and add each row's merge action. ``update_on`` defaults to all columns."""
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), INSERT)
        .when(new.isNull(), DELETE)
        .when(any_column_differs(update_on) if update_on else old != new, UPDATE)
        .otherwise(UNCHANGED)
    )
    return join_old_and_new(target, source, keys).withColumn(ACTION, action)


def extract_changes(
    comparison_df: DataFrame, keys: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Convert a comparison to a change set, using old values for deletes and new ones otherwise."""
    return (
        comparison_df.filter(col(ACTION) != UNCHANGED)
        .withColumn("row", coalesce("new", "old"))
        .select(ACTION, *keys, "row.*", *extra_cols)
    )


def compute_change_set(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_on: Sequence[str] | None = None,
) -> DataFrame:
    """Return the change set that syncs ``target`` with the full extract ``source``."""
    return extract_changes(compare_tables(target, source, keys, update_on), keys)


def apply_change_set(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    num_buckets: int | None = None,
) -> DataFrame:
    """Return ``target`` with the change set applied.

    With ``num_buckets``, both sides are repartitioned by key for a shuffle hash join, so each task
    holds only one bucket's changed keys in memory.
    """
    if num_buckets:
        target, changes = (
            df.repartition(num_buckets, *keys) for df in (target, changes)
        )
    # Spark chooses its own join partitioning unless an operator, like this projection, precedes it.
    changed_keys = changes.select(
        *(col(name).alias(f"_changed_{name}") for name in keys)
    )
    condition = [col(name) == col(f"_changed_{name}") for name in keys]
    unchanged = target.join(
        changed_keys.hint("shuffle_hash") if num_buckets else changed_keys,
        condition,
        "left_anti",
    )
    return unchanged.union(
        changes.filter(col(ACTION) != DELETE).select(*target.columns)
    )
