"""Opportunity rankings and trends. ``scored_postings`` is the output of ``score_postings``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, desc_nulls_last

from hiremart.functions.dates import posting_month
from hiremart.functions.scoring import HIGH, tier_counts
from hiremart.operators.ordering import Order, paginate, top_n_per_group

_RANKING_COLUMNS = ("salary_year_avg", "opportunity_score", "opportunity_tier")


def get_top_postings(
    scored_postings: DataFrame, companies: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the top-ranked postings overall, joining company names only after the limit."""
    top_postings = paginate(scored_postings, _ranking_order(), top_n)
    return top_postings.join(companies, "company_id", "left").select(
        "place", "job_id", "company_name", "job_title_short", *_RANKING_COLUMNS
    )


def get_top_postings_per_market(
    scored_postings: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top-ranked postings per title and country, excluding rows where either is null."""
    market_cols = ["job_title_short", "job_country"]
    top_postings = top_n_per_group(
        scored_postings.dropna(subset=market_cols), market_cols, _ranking_order(), top_n
    )
    return top_postings.select(*market_cols, "place", "job_id", *_RANKING_COLUMNS)


def monthly_trend(scored_postings: DataFrame) -> DataFrame:
    """Compute the share of postings with each scoring flag and in the top tier, per title and month."""
    flags = {
        "remote_share": col("is_remote"),
        "no_degree_share": col("no_degree_required"),
        "insured_share": col("has_health_insurance"),
        "above_median_share": col("pays_above_title_median"),
        "high_share": col("opportunity_tier") == HIGH,
    }
    return (
        scored_postings.filter(col("job_posted_date").isNotNull())
        .groupBy("job_title_short", posting_month())
        .agg(
            count("*").alias("postings"),
            *(avg(flag.cast("int")).alias(name) for name, flag in flags.items()),
            avg("opportunity_score").alias("mean_score"),
        )
    )


def count_tiers_by_skill(
    scored_postings: DataFrame, job_skills: DataFrame, skills: DataFrame
) -> DataFrame:
    """Compute tier counts and the mean score per skill, including skills with no postings."""
    skill_stats = (
        job_skills.join(scored_postings, "job_id")
        .groupBy("skill_id")
        .agg(
            count("*").alias("postings"),
            *tier_counts(),
            avg("opportunity_score").alias("mean_score"),
        )
    )
    count_cols = [name for name in skill_stats.columns if name.endswith("postings")]
    return (
        skills.select("skill_id", "skill_name")
        .join(skill_stats, "skill_id", "left")
        .fillna(0, count_cols)
    )


def _ranking_order() -> Order:
    return [desc("opportunity_score"), desc_nulls_last("salary_year_avg"), "job_id"]
