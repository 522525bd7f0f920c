"""Opportunity scores and tiers for job postings: one point for each of four advantage flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

# Tier labels and the minimum scores for the High and Medium tiers.
TIERS = HIGH, MEDIUM, LOW = "High", "Medium", "Low"
HIGH_FROM, MEDIUM_FROM = 3, 2


def advantage_flags(title_median: Column) -> dict[str, Column]:
    """Return the four flag expressions keyed by column name. Nulls are treated as false."""
    conditions = {
        "is_remote": col("job_work_from_home"),
        "no_degree_required": col("job_no_degree_mention"),
        "has_health_insurance": col("job_health_insurance"),
        "pays_above_title_median": col("salary_year_avg") > title_median,
    }
    return {name: condition.eqNullSafe(True) for name, condition in conditions.items()}


def score_to_tier(score: Column) -> Column:
    return (
        when(score >= HIGH_FROM, HIGH).when(score >= MEDIUM_FROM, MEDIUM).otherwise(LOW)
    )


def with_score(postings_df: DataFrame, title_median: Column) -> DataFrame:
    """Add the four flags, ``opportunity_score`` and ``opportunity_tier``."""
    flags = advantage_flags(title_median)
    score = sum(flag.cast("int") for flag in flags.values())
    return postings_df.withColumns({**flags, "opportunity_score": score}).withColumn(
        "opportunity_tier", score_to_tier(col("opportunity_score"))
    )


def tier_counts() -> list[Column]:
    """Return the ``high_postings``, ``medium_postings`` and ``low_postings`` count aggregates."""
    return [
        count_if(col("opportunity_tier") == tier).alias(f"{tier.lower()}_postings")
        for tier in TIERS
    ]
