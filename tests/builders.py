"""Builders for small test inputs. Columns omitted from a row dict default to null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hiremart.sources.deliveries import SOURCE_FILES
from hiremart.tables import (
    ARCHIVED_RUNS,
    NEW_PAIRS,
    POSTING_CHANGES,
    POSTING_FILES,
    STAR_SCHEMA,
    Table,
)

Rows = Sequence[Mapping | tuple]

DATASET_TABLES = (
    *STAR_SCHEMA,
    *(source.raw_table for source in SOURCE_FILES),
    POSTING_CHANGES,
    NEW_PAIRS,
    POSTING_FILES,
    ARCHIVED_RUNS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(_to_arrow(table, rows), table.ddl)


def create_df_from_ddl(spark: SparkSession, ddl: str, rows: Rows) -> DataFrame:
    return create_df(
        spark, Table("rows", dict(column.split() for column in ddl.split(", "))), rows
    )


def write_dataset(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write a Parquet dataset. Tables missing from ``tables`` are written empty."""
    for table in DATASET_TABLES:
        arrow_table = _to_arrow(table, tables.get(table.name, []))
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
    return str(output_dir)


def make_change_record(change_id: int, op: str, job_id: int, **overrides) -> dict:
    timestamp = datetime(2025, 1, 1)
    return (
        dict(
            change_id=change_id,
            op=op,
            job_id=job_id,
            changed_at=timestamp,
            received_at=timestamp,
        )
        | overrides
    )


def _to_arrow(table: Table, rows: Rows) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)
