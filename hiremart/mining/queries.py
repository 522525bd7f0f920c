"""Entry points that run the mining jobs on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiremart.mining import centrality, skill_bundles
from hiremart.mining.company_groups import group_companies
from hiremart.sources.datasets import read_table, read_tables
from hiremart.sources.deliveries import COMPANY_FILE
from hiremart.tables import PAIRS, POSTINGS


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of skills."""
    return skill_bundles.compute_skill_pair_lift(read_table(spark, data_dir, PAIRS))


def skill_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group skills into families connected by co-occurrence, directly or transitively."""
    return skill_bundles.find_skill_families(read_table(spark, data_dir, PAIRS))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to five skills from the postings."""
    return skill_bundles.find_frequent_skill_sets(read_table(spark, data_dir, PAIRS))


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the raw company records that belong to the same employer."""
    return group_companies(read_table(spark, data_dir, COMPANY_FILE.raw_table))


def skill_company_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills and companies by PageRank centrality in the company-skill graph."""
    return centrality.rank_skills_and_companies(
        *read_tables(spark, data_dir, POSTINGS, PAIRS)
    )
