"""Employer hiring profiles and repost detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    min_by,
    struct,
    to_date,
    unix_date,
)

from hiremart.functions.scoring import HIGH
from hiremart.marts.opportunity import score_postings
from hiremart.operators.quantiles import exact_quantiles

REPOST_KEY = ["company_id", "job_title_long", "job_location"]


def build_hiring_profiles(
    postings: DataFrame, job_skills: DataFrame, companies: DataFrame
) -> DataFrame:
    """Summarize each company's postings: total and high-tier counts, pay, recency and skills.

    Each metric is pre-aggregated to one row per company, so large employers do not skew the join.
    """
    has_company = col("company_id").isNotNull()
    scored_postings = score_postings(postings).filter(has_company)
    postings = postings.filter(has_company)
    posting_stats = scored_postings.groupBy("company_id").agg(
        count("*").alias("postings"),
        count_if(col("opportunity_tier") == HIGH).alias("high_postings"),
        F.max("job_posted_date").alias("last_posted"),
    )
    salary_stats = exact_quantiles(
        postings, ["company_id"], "salary_year_avg", {"median_salary": 0.5}
    )
    skill_stats = (
        job_skills.join(postings, "job_id")
        .groupBy("company_id", "skill_id")
        .count()
        .groupBy("company_id")
        .agg(
            count("*").alias("distinct_skills"),
            min_by("skill_id", struct(-col("count"), "skill_id")).alias("top_skill_id"),
        )
    )
    return (
        companies.join(posting_stats, "company_id", "left")
        .join(salary_stats, "company_id", "left")
        .join(skill_stats, "company_id", "left")
        .fillna(0, ["postings", "high_postings", "distinct_skills"])
        .select(
            "company_id",
            "company_name",
            "postings",
            "high_postings",
            "median_salary",
            "last_posted",
            "distinct_skills",
            "top_skill_id",
        )
    )


def find_repost_chains(postings: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize postings by ``REPOST_KEY`` and return the chains of two or more postings.

    A gap longer than ``max_gap_days`` starts a new chain. Postings are pre-aggregated into time
    buckets of that width, since those with the same key and bucket always share a chain. The window
    therefore processes one row per bucket, however often a job was reposted.
    """
    posting = struct(col("job_posted_date").alias("posted"), "job_id")
    time_bucket = floor(unix_date(to_date("job_posted_date")) / max_gap_days).alias(
        "period"
    )
    bucket_stats = (
        postings.dropna(subset=[*REPOST_KEY, "job_posted_date"])
        .groupBy(*REPOST_KEY, time_bucket)
        .agg(
            F.min(posting).alias("first"),
            F.max(posting).alias("last"),
            count("*").alias("n"),
        )
    )
    window = Window.partitionBy(*REPOST_KEY).orderBy("period")
    gap = col("first.posted") - lag("last.posted").over(window)
    return (
        bucket_stats.withColumn("breaks", gap > timedelta(days=max_gap_days))
        .withColumn("chain", count_if("breaks").over(window))
        .groupBy(*REPOST_KEY, "chain")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n").alias("n"),
        )
        .filter(col("n") >= 2)
        .selectExpr(
            "first.job_id AS first_job_id",
            "last.job_id AS last_job_id",
            "company_id",
            "n AS postings",
            "first.posted AS first_posted",
            "last.posted AS last_posted",
        )
    )
