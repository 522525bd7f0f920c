"""Primary key, foreign key and not-null constraints, which Parquet does not enforce by itself.

Each check returns a DataFrame of violations; ``enforce_constraints`` raises if there are any.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from hiremart.operators.joins import join_lookup, union_all
from hiremart.operators.sizing import fits_broadcast, materialize_if_large
from hiremart.tables import Table


class ConstraintViolation(Exception):
    """Raised when constraint checks fail. ``counts`` holds the violation count per failed check."""

    def __init__(self, counts: Mapping[str, int]):
        super().__init__(
            "; ".join(
                f"{check_name}: {n} violation(s)" for check_name, n in counts.items()
            )
        )
        self.counts = dict(counts)


def any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in columns) or "false")


def find_key_violations(
    df: DataFrame, key_columns: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Return null or duplicate keys with ``violation``, ``row_count`` and any ``aggregations``."""
    violation = when(any_null(key_columns), "null_key").when(
        col("row_count") > 1, "duplicate"
    )
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"), *aggregations)
        .withColumn("violation", violation)
        .filter(col("violation").isNotNull())
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the non-null foreign keys missing from the parent, with their ``row_count``.

    The child is aggregated before the join, so a hot key contributes only one row.
    """
    key_counts = (
        child.filter(~any_null(key_columns))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parent.select(*key_columns), list(key_columns), "left_anti")


def mark_orphans(
    child: DataFrame, parent: DataFrame, key_columns: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Add ``is_orphan``: whether a row's non-null foreign key is missing from the parent.

    A parent too large to broadcast is joined only to the child's distinct keys. The child rows are
    then joined to the orphan keys, which are usually few.
    """
    parent_keys = parent.select(*key_columns, lit(True).alias("has_parent"))
    if fits_broadcast(parent_keys):
        joined = join_lookup(child, parent_keys, key_columns, spread_by=spread_by)
        is_orphan = ~any_null(key_columns) & col("has_parent").isNull()
    else:
        orphan_keys = materialize_if_large(find_orphan_keys(child, parent, key_columns))
        joined = join_lookup(child, orphan_keys, key_columns, spread_by=spread_by)
        is_orphan = col("row_count").isNotNull()
    return joined.select(*child.columns, is_orphan.alias("is_orphan"))


def build_constraint_checks(tables: Mapping[Table, DataFrame]) -> dict[str, DataFrame]:
    """Return the violations of each table's constraints and of the foreign keys between them."""
    checks = {}
    for table, df in tables.items():
        if table.key:
            checks[f"primary key of {table.name}"] = find_key_violations(df, table.key)
        if table.required:
            checks[f"required columns of {table.name}"] = df.filter(
                any_null(table.required)
            )
        for parent in table.parents:
            if parent in tables:
                check_name = f"foreign key from {table.name} to {parent.name}"
                checks[check_name] = find_orphan_keys(df, tables[parent], parent.key)
    return checks


def count_rows_by_name(dataframes: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several named DataFrames in a single job."""
    names = union_all(
        df.select(lit(name).alias("name")) for name, df in dataframes.items()
    )
    return dict.fromkeys(dataframes, 0) | dict(names.groupBy("name").count().collect())


def enforce_constraints(checks: Mapping[str, DataFrame]) -> None:
    """Raise ``ConstraintViolation`` if any of the named checks has violations."""
    violation_counts = {
        check_name: count
        for check_name, count in count_rows_by_name(checks).items()
        if count
    }
    if violation_counts:
        raise ConstraintViolation(violation_counts)


def find_row_count_mismatch(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one violation row if the row counts differ, with left minus right as ``surplus``."""
    counts = left.agg(F.count("*").alias("rows")).union(right.agg(-F.count("*")))
    return counts.agg(F.sum("rows").alias("surplus")).filter(col("surplus") != 0)
