"""Load a delivery's valid records and quarantine the rest, accounting for every record.

A record is quarantined with the first of these reasons that applies:

``malformed``
    A field does not match its format, or the record has the wrong number of fields.
``null_key``
    A key field is empty.
``orphan``
    It references a parent that was not loaded, so rejections cascade.
``conflicting``
    The remaining records with the same key have different values, so all of them are rejected.
``repeated``
    It duplicates an earlier record after type casting.
``incomplete``
    It is missing a value that the caller requires.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from hiremart.functions.fields import FIELD_PATTERNS, FieldPatterns
from hiremart.operators.constraints import any_null, mark_orphans
from hiremart.operators.joins import join_lookup, union_all
from hiremart.runtime.scratch import materialize
from hiremart.runtime.session import run_concurrently
from hiremart.sources.csv_tables import CORRUPT_RECORD_COLUMN
from hiremart.sources.deliveries import (
    POSTING_FILE,
    SOURCE_FILES,
    Delivery,
    SourceFile,
    cast_records,
)
from hiremart.sources.warehouse import Draft, Warehouse
from hiremart.tables import APPLIED_CHANGES, Table

MALFORMED = "malformed"
NULL_KEY = "null_key"
ORPHAN = "orphan"
CONFLICTING = "conflicting"
REPEATED = "repeated"
INCOMPLETE = "incomplete"
LOADED = "loaded"


def quarantine_of(source: SourceFile) -> Table:
    """Return a file's quarantine table, which holds each rejection ``reason`` and the raw fields."""
    columns = ["reason", *source.headers.values(), CORRUPT_RECORD_COLUMN]
    return Table(f"quarantine.{source.table.name}", dict.fromkeys(columns, "string"))


def record_rejection_reason(table: Table) -> Column:
    """Return a typed record's rejection reason from row-level checks, or null if it passes."""
    is_malformed = (col("malformed_fields") > 0) | col(
        f"fields.{CORRUPT_RECORD_COLUMN}"
    ).isNotNull()
    return when(is_malformed, MALFORMED).when(any_null(table.key), NULL_KEY)


def load_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    required: Mapping[Table, Sequence[str]] | None = None,
    formats: FieldPatterns = FIELD_PATTERNS,
) -> None:
    """Atomically overwrite the delivery's tables and their quarantine tables.

    Parent tables missing from the delivery are read from the warehouse. A record with a null in a
    ``required`` column is quarantined even if its table allows the null.
    """
    spark, required = warehouse.spark, required or {}

    def load_with_parents(draft: Draft, source: SourceFile) -> None:
        """Stage a file while its parents load, then load it. Each table has at most one child."""
        parent_tasks = [
            partial(load_with_parents, draft, p)
            for p in delivery
            if p.table in source.table.parents
        ]
        stage_task = partial(_stage_records, delivery[source], source, formats)
        records, duplicate_keys_df = run_concurrently(
            spark, [stage_task, *parent_tasks]
        )[0]
        _load_file(
            draft, source, records, duplicate_keys_df, required.get(source.table, ())
        )

    parent_tables = {parent for source in delivery for parent in source.table.parents}
    with warehouse.transaction() as draft:
        leaf_sources = [
            source for source in delivery if source.table not in parent_tables
        ]
        run_concurrently(
            spark,
            [partial(load_with_parents, draft, source) for source in leaf_sources],
        )
        if POSTING_FILE in delivery:
            draft.clear(APPLIED_CHANGES)


def build_load_report(
    warehouse: Warehouse, sources: Iterable[SourceFile] = SOURCE_FILES
) -> DataFrame:
    """Count each file's records by load outcome, using the stored target and quarantine tables."""
    outcomes = (MALFORMED, NULL_KEY, ORPHAN, CONFLICTING, LOADED, REPEATED, INCOMPLETE)
    counts = [
        count_if(col("reason") == name).alias(f"{name}_rows") for name in outcomes
    ]
    return union_all(
        warehouse.read(quarantine_of(source))
        .select("reason")
        .union(warehouse.read(source.table).select(lit(LOADED)))
        .agg(
            lit(source.table.name).alias("table_name"),
            count("*").alias("source_rows"),
            *counts,
        )
        for source in sources
    )


def _mark_rejected(records: DataFrame, condition: Column, reason: str) -> DataFrame:
    return records.withColumn("reason", coalesce("reason", when(condition, reason)))


def _stage_records(
    records: DataFrame, source: SourceFile, formats: FieldPatterns
) -> tuple[DataFrame, DataFrame]:
    """Parse a file once into scratch storage, and find duplicate keys among its valid records.

    Casting leaves strings unchanged, so ``fields`` keeps raw values only for the other types.
    Duplicate detection shuffles only each key, its count and its ``first`` record number.
    """
    record_no = monotonically_increasing_id().alias("record_no")
    string_fields = [
        name for name, data_type in source.field_types.items() if data_type == "string"
    ]
    raw_fields = (
        col("fields").dropFields(*string_fields) if string_fields else col("fields")
    )
    typed_df = cast_records(records, source, record_no, formats=formats)
    staged_df = materialize(
        typed_df.withColumns(
            {"reason": record_rejection_reason(source.table), "fields": raw_fields}
        )
    )
    return staged_df, materialize(
        staged_df.filter(col("reason").isNull())
        .groupBy(*source.table.key)
        .agg(count("*").alias("copies"), F.min("record_no").alias("first"))
        .filter(col("copies") > 1)
        .drop("copies")
    )


def _load_file(
    draft: Draft,
    source: SourceFile,
    records: DataFrame,
    duplicate_keys_df: DataFrame,
    required: Sequence[str],
) -> None:
    """Write a file's valid records to its target table and the rest to its quarantine table."""
    table = source.table
    for parent in table.parents:
        records = _reject_orphans(records, draft.read(parent), parent.key)
    classified_df = _resolve_duplicate_keys(records, duplicate_keys_df, table)
    classified_df = _mark_rejected(classified_df, any_null(required), INCOMPLETE)
    raw_cols = [
        col(name if table.columns[name] == "string" else f"fields.{header}").alias(
            header
        )
        for name, header in source.headers.items()
    ]
    is_valid = col("reason").isNull()
    rejected_df = classified_df.filter(~is_valid).select(
        "reason", *raw_cols, f"fields.{CORRUPT_RECORD_COLUMN}"
    )
    draft.replace_all(
        {table: classified_df.filter(is_valid), quarantine_of(source): rejected_df}
    )


def _reject_orphans(
    records: DataFrame, parent_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    flagged_df = mark_orphans(records, parent_df, key_cols, spread_by="record_no")
    return _mark_rejected(flagged_df, col("is_orphan"), ORPHAN).drop("is_orphan")


def _resolve_duplicate_keys(
    records: DataFrame, duplicate_keys_df: DataFrame, table: Table
) -> DataFrame:
    """Keep the first valid record per key if its duplicates are identical; otherwise reject all.

    Only records with duplicate keys are compared. They are identical if and only if their min and
    max are equal. Both aggregate map-side, so even a hot key shuffles just one row per task.
    """
    consistency_df = duplicate_keys_df.withColumn("agree", lit(True))
    if table.attributes:
        values = struct(*table.attributes)
        valid_df = records.filter(col("reason").isNull())
        consistency_df = materialize(
            join_lookup(
                valid_df,
                duplicate_keys_df,
                table.key,
                spread_by="record_no",
                how="inner",
            )
            .groupBy(*table.key)
            .agg(
                F.min("record_no").alias("first"),
                (F.min(values) == F.max(values)).alias("agree"),
            )
        )
    joined_df = join_lookup(records, consistency_df, table.key, spread_by="record_no")
    flagged_df = _mark_rejected(joined_df, ~col("agree"), CONFLICTING)
    return _mark_rejected(flagged_df, col("record_no") != col("first"), REPEATED)
