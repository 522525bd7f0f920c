"""Load a delivery with strict key constraints: a single invalid record fails its table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when, xxhash64

from hiremart.functions.fields import FIELD_PATTERNS, FieldPatterns
from hiremart.loading.tolerant import record_rejection_reason
from hiremart.operators.constraints import (
    count_rows_by_name,
    find_key_violations,
    find_orphan_keys,
)
from hiremart.operators.joins import join_lookup, union_all
from hiremart.operators.sizing import materialize_if_large
from hiremart.runtime.session import create_literal_df, run_concurrently
from hiremart.sources.deliveries import SOURCE_FILES, Delivery, cast_records
from hiremart.sources.warehouse import Draft, Warehouse
from hiremart.tables import APPLIED_CHANGES, POSTINGS, STAR_SCHEMA, Table

LOADED = "LOADED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"


@dataclass(frozen=True)
class TableOutcome:
    table_name: str
    load_order: int
    source_rows: int
    violating_rows: int
    status: str


class LoadFailed(Exception):
    """Raised when a table fails validation. ``outcomes`` holds the results for all four tables."""

    def __init__(self, outcomes: Sequence[TableOutcome]):
        violation_summaries = [
            f"{outcome.violating_rows} of {outcome.source_rows} records for {outcome.table_name}"
            for outcome in outcomes
            if outcome.violating_rows
        ]
        super().__init__(
            f"Malformed fields or broken keys in {' and in '.join(violation_summaries)}."
        )
        self.outcomes = list(outcomes)


def create_tables(warehouse: Warehouse) -> None:
    """Create the four star schema tables as empty tables if they do not already exist."""
    with warehouse.transaction() as draft:
        draft.create(*STAR_SCHEMA)


def load_strictly(
    warehouse: Warehouse, delivery: Delivery, formats: FieldPatterns = FIELD_PATTERNS
) -> list[TableOutcome]:
    """Overwrite the star schema with a delivery, or raise ``LoadFailed``.

    Tables load in order, stopping at the first one with an invalid record. If that table or a later
    one already has rows, nothing is overwritten, as loading only the parents could orphan them.

    Each file is read once into a draft, whose bucketing lets the key checks avoid a shuffle. Files
    are only reread on failure, to count their invalid records.
    """
    typed_dfs = {
        source.table: cast_records(delivery[source], source, formats=formats).select(
            *source.table.columns,
            record_rejection_reason(source.table).isNotNull().alias("faulty"),
        )
        for source in SOURCE_FILES
    }
    with warehouse.transaction() as draft:
        # Write records flagged as faulty with a null key so the key check also catches them.
        draft.replace_all(
            {
                table: df.withColumn(table.key[0], when(~df.faulty, df[table.key[0]]))
                for table, df in typed_dfs.items()
            }
        )
        counts = run_concurrently(
            draft.spark,
            [partial(_validate_table, draft, typed_dfs, t) for t in STAR_SCHEMA],
        )
        failed_index = next(
            (i for i, (_, violation_count) in enumerate(counts) if violation_count),
            len(counts),
        )
        retained_tables = [
            table for table in STAR_SCHEMA[failed_index:] if warehouse.has(table)
        ]
        loaded_tables = (
            STAR_SCHEMA[:failed_index]
            if all(warehouse.read(t).isEmpty() for t in retained_tables)
            else ()
        )
        draft.discard(*STAR_SCHEMA[len(loaded_tables) :])
        draft.create(*STAR_SCHEMA)
        if POSTINGS in loaded_tables:
            draft.clear(APPLIED_CHANGES)

    outcomes = [
        TableOutcome(
            table.name,
            i + 1,
            *counts[i],
            (
                LOADED
                if table in loaded_tables
                else FAILED if i == failed_index else SKIPPED
            ),
        )
        for i, table in enumerate(STAR_SCHEMA)
    ]
    if failed_index < len(outcomes):
        raise LoadFailed(outcomes)
    return outcomes


def build_outcome_report(
    spark: SparkSession, outcomes: Sequence[TableOutcome]
) -> DataFrame:
    schema = (
        "table_name string, load_order int, "
        "source_rows bigint, violating_rows bigint, status string"
    )
    return create_literal_df(spark, [asdict(outcome) for outcome in outcomes], schema)


def _validate_table(
    draft: Draft, typed_dfs: Mapping[Table, DataFrame], table: Table
) -> tuple[int, int]:
    """Check a draft table's key constraints and return its total and invalid record counts."""
    df = draft.read(table)
    orphan_dfs = [
        find_orphan_keys(df, draft.read(parent), parent.key) for parent in table.parents
    ]
    violations_df = union_all(
        check_df.select()
        for check_df in (find_key_violations(df, table.key), *orphan_dfs)
    )
    counts = count_rows_by_name({"rows": df, "broken": violations_df})
    return _count_records(typed_dfs, table) if counts["broken"] else (counts["rows"], 0)


def _count_records(
    typed_dfs: Mapping[Table, DataFrame], table: Table
) -> tuple[int, int]:
    """Return the total and invalid (malformed, null or duplicate key, orphaned) record counts."""
    foreign_keys = [name for parent in table.parents for name in parent.key]
    key_stats_df = (
        typed_dfs[table]
        .groupBy(*table.key)
        .agg(
            count("*").alias("records"),
            (bool_or("faulty") | (count("*") > 1)).alias("violating"),
            *(
                F.max(name).alias(name)
                for name in foreign_keys
                if name not in table.key
            ),
        )
        .withColumn("key_hash", xxhash64(*table.key))
    )
    for parent in table.parents:
        parent_keys_df = typed_dfs[parent].select(*parent.key).distinct()
        orphan_keys_df = materialize_if_large(
            find_orphan_keys(typed_dfs[table], parent_keys_df, parent.key)
        )
        key_stats_df = (
            join_lookup(key_stats_df, orphan_keys_df, parent.key, spread_by="key_hash")
            .withColumn("violating", col("violating") | col("row_count").isNotNull())
            .drop("row_count")
        )
    record_count, violation_count = key_stats_df.agg(
        F.sum("records"), F.sum(when(col("violating"), col("records")))
    ).first()
    return record_count or 0, violation_count or 0
