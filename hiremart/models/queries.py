"""Entry points that train and apply the models on a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hiremart.models import suggestions
from hiremart.models.salary import estimate_salaries
from hiremart.models.segments import segment_postings
from hiremart.models.titles import predict_titles
from hiremart.sources.datasets import read_table, read_tables
from hiremart.tables import NEW_PAIRS, PAIRS, POSTING_CHANGES, POSTINGS

# Postings from this date on are held out, so their labels can be used for model evaluation.
TRAIN_BEFORE = date(2024, 7, 1)


def salary_estimate(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on postings before ``train_before`` and estimate annual salaries for the rest."""
    return estimate_salaries(
        *read_tables(spark, data_dir, POSTINGS, PAIRS), train_before
    )


def title_classifier(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict short titles to impute missing values that would break the skills mart."""
    return predict_titles(*read_tables(spark, data_dir, POSTINGS, PAIRS), train_before)


def posting_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the postings into twelve segments by their required skills."""
    return segment_postings(read_table(spark, data_dir, PAIRS))


def skill_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten skills for each new posting and flag those that match its actual skills."""
    postings, pairs, changes, new_pairs = read_tables(
        spark, data_dir, POSTINGS, PAIRS, POSTING_CHANGES, NEW_PAIRS
    )
    new_postings = suggestions.find_new_postings(postings, changes)
    return suggestions.with_hits(
        suggestions.suggest_skills(new_postings, postings, pairs), new_pairs
    )
