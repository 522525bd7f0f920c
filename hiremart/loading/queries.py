"""Run loads and delivery reports on a dataset folder. Writes go to a scratch warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hiremart.loading import posting_files, profile, strict, tolerant
from hiremart.runtime.scratch import scratch_path
from hiremart.sources.csv_files import infer_column_types, land_files
from hiremart.sources.datasets import read_table, create_scratch_warehouse
from hiremart.sources.deliveries import (
    COMPANY_FILE,
    POSTING_FILE,
    SKILL_FILE,
    SOURCE_FILES,
    SourceFile,
    read_dataset_delivery,
    read_delivery,
    write_delivery,
)
from hiremart.sources.warehouse import Warehouse
from hiremart.tables import COMPANIES, PAIRS, POSTING_FILES, POSTINGS, SKILLS

logger = logging.getLogger(__name__)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery, quarantine invalid records and return each table's counts by outcome."""
    return tolerant.build_load_report(_load(spark, data_dir, *SOURCE_FILES)).drop(
        "incomplete_rows"
    )


def warehouse_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery in strict mode and report each table's violations and status."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    try:
        outcomes = strict.load_strictly(
            warehouse, read_dataset_delivery(spark, data_dir)
        )
    except strict.LoadFailed as exc:
        logger.error("The load failed. %s", exc)
        outcomes = exc.outcomes
    return strict.build_outcome_report(spark, outcomes)


def load_dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company file, enforcing its primary key, and return the dimension table."""
    return _load(spark, data_dir, COMPANY_FILE).read(COMPANIES)


def load_dim_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the skill file, enforcing its primary key, and return the dimension table."""
    return _load(spark, data_dir, SKILL_FILE).read(SKILLS)


def load_fact_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings with a valid primary key and company foreign key; return the typed fact table."""
    return _load(spark, data_dir, COMPANY_FILE, POSTING_FILE).read(POSTINGS)


def load_bridge_job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pairs whose posting and skill were loaded, and return the bridge table."""
    return _load(spark, data_dir, *SOURCE_FILES).read(PAIRS)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incoming posting files to a landing folder and read them with the declared schema."""
    folder = scratch_path(spark, "posting-files")
    land_files(read_table(spark, data_dir, POSTING_FILES), folder)
    return posting_files.scan_folder(create_scratch_warehouse(spark, data_dir), folder)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each incoming file to detect schema drift before a load."""
    return infer_column_types(read_table(spark, data_dir, POSTING_FILES))


def delivery_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source column's missing, malformed and distinct counts and maximum length."""
    return profile.profile_fields(read_dataset_delivery(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate posting ids with their row and distinct version counts."""
    return profile.find_duplicate_keys(
        read_table(spark, data_dir, POSTING_FILE.raw_table), POSTING_FILE
    )


def _load(spark: SparkSession, data_dir: str, *sources: SourceFile) -> Warehouse:
    """Write the dataset's records to CSV files and load them into a new warehouse."""
    folder = write_delivery(spark, read_dataset_delivery(spark, data_dir, sources))
    warehouse = create_scratch_warehouse(spark, data_dir)
    tolerant.load_delivery(warehouse, read_delivery(spark, folder, sources))
    return warehouse
