"""Data quality reports for a dataset directory. Violation reports are empty for valid data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiremart.maintenance.change_feed import get_current_postings
from hiremart.marts.skills import find_missing_key_values
from hiremart.operators.joins import union_all
from hiremart.quality import reports
from hiremart.sources.datasets import read_star, read_table, read_tables
from hiremart.tables import (
    COMPANIES,
    NEW_PAIRS,
    PAIRS,
    POSTING_CHANGES,
    POSTINGS,
    SKILLS,
    STAR_SCHEMA,
)

# Column used as the human-readable row label in each table's preview.
PREVIEW_LABELS = {
    COMPANIES: "company_name",
    SKILLS: "skill_name",
    POSTINGS: "job_title_long",
    PAIRS: None,
}


def row_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and maximum key of each star schema table."""
    return reports.row_counts(dict(zip(STAR_SCHEMA, read_star(spark, data_dir))))


def preview_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows by key from each star schema table."""
    return union_all(
        reports.preview_table(
            table, read_table(spark, data_dir, table), label_column, count
        )
        for table, label_column in PREVIEW_LABELS.items()
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming job-skill pairs against the bridge table's primary key before insertion."""
    return reports.find_insert_conflicts(
        PAIRS, *read_tables(spark, data_dir, PAIRS, NEW_PAIRS)
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the star schema and incoming data.

    A new job-skill pair may reference a posting that exists only in the change feed.
    """
    star = read_star(spark, data_dir)
    changes, new_pairs = read_tables(spark, data_dir, POSTING_CHANGES, NEW_PAIRS)
    known_job_ids = star.postings.select("job_id").union(
        changes.select("job_id").distinct()
    )
    return reports.orphan_report(
        [
            (POSTINGS, star.postings, "company_id", star.companies),
            (POSTING_CHANGES, changes, "company_id", star.companies),
            (PAIRS, star.pairs, "skill_id", star.skills),
            (NEW_PAIRS, new_pairs, "skill_id", star.skills),
            (PAIRS, star.pairs, "job_id", star.postings),
            (NEW_PAIRS, new_pairs, "job_id", known_job_ids),
        ]
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List current postings whose nulls would violate the skills mart's key constraints."""
    postings = get_current_postings(
        *read_tables(spark, data_dir, POSTINGS, POSTING_CHANGES)
    )
    pairs, new_pairs = read_tables(spark, data_dir, PAIRS, NEW_PAIRS)
    return find_missing_key_values(
        postings, pairs.union(PAIRS.conform(new_pairs).distinct())
    )
