"""Exports for tools outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from hiremart.operators.ordering import Order, with_global_row_number

# Spark pads part file numbers to five digits, so names stop sorting correctly beyond this limit.
MAX_FILES = 100_000


def write_sorted(df: DataFrame, order: Order, path: str) -> DataFrame:
    """Write Parquet files that are globally sorted in file name order and return the written rows.

    A 1-based ``sort_position`` is added as the first column.
    """
    numbered_df = with_global_row_number(df, order, "sort_position").select(
        "sort_position", *df.columns
    )
    if numbered_df.rdd.getNumPartitions() > MAX_FILES:
        raise ValueError(
            f"Use at most {MAX_FILES} shuffle partitions for an ordered export."
        )
    numbered_df.write.parquet(path)
    return df.sparkSession.read.schema(numbered_df.schema).parquet(path)


def export_by_title_and_pay(postings: DataFrame, path: str) -> DataFrame:
    """Export postings sorted by title, then by yearly salary descending, with nulls last."""
    order = [
        asc_nulls_last("job_title_short"),
        desc_nulls_last("salary_year_avg"),
        "job_id",
    ]
    columns = [
        "job_id",
        "job_title_short",
        "salary_year_avg",
        "company_id",
        "job_location",
    ]
    return write_sorted(postings.select(*columns), order, path)
