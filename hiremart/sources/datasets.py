"""Read datasets: directories containing one ``NAME.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiremart.runtime.filesystem import Location
from hiremart.runtime.scratch import scratch_path
from hiremart.sources.warehouse import Warehouse
from hiremart.tables import (
    NEW_PAIRS,
    POSTING_CHANGES,
    POSTING_FILES,
    STAR_SCHEMA,
    StarSchema,
    Table,
)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema(*read_tables(spark, data_dir, *STAR_SCHEMA))


def open_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Warehouse:
    """Open a warehouse sized for the dataset's source tables, by default in scratch space."""
    tables = (*STAR_SCHEMA, POSTING_CHANGES, NEW_PAIRS, POSTING_FILES)
    paths = [f"{data_dir}/{table.name}.parquet" for table in tables]
    paths += Location(spark, data_dir).matching("raw_*.parquet")
    return Warehouse(spark, root or scratch_path(spark, "warehouse"), sized_for=paths)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: Table
) -> Warehouse:
    """Create a scratch warehouse sized for the dataset and copy ``seed_tables`` into it.

    This lets jobs write to the warehouse without modifying the source dataset.
    """
    warehouse = open_warehouse(spark, data_dir)
    if seed_tables:
        warehouse.store(
            {table: read_table(spark, data_dir, table) for table in seed_tables}
        )
    return warehouse
