"""Pay statistics by title, skill and country. All results are exact and include outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from hiremart.marts.opportunity import compute_title_medians
from hiremart.operators.quantiles import exact_quantiles

BAND_QUANTILES = {"lowest": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "highest": 1.0}


def summarize_by_title_and_skill(
    postings: DataFrame, job_skills: DataFrame, skills: DataFrame, min_postings: int = 5
) -> DataFrame:
    """Summarize yearly pay per title and skill, including its ratio to the title's median."""
    skill_stats = exact_quantiles(
        job_skills.join(postings, "job_id"),
        ["job_title_short", "skill_id"],
        "salary_year_avg",
        {"median_salary": 0.5},
    ).filter(col("value_count") >= min_postings)
    title_medians = compute_title_medians(postings).toDF("title", "title_median")
    return (
        skill_stats.join(title_medians, col("job_title_short").eqNullSafe(col("title")))
        .join(skills, "skill_id", "left")
        .select(
            "job_title_short",
            "skill_id",
            "skill_name",
            col("value_count").alias("salaried_postings"),
            col("value_mean").alias("mean_salary"),
            "median_salary",
            "title_median",
            try_divide("median_salary", "title_median").alias("pay_ratio"),
        )
    )


def compute_pay_bands(postings: DataFrame) -> DataFrame:
    """Compute the min, quartiles and max of yearly and hourly pay per title and country."""
    market_cols = ["job_title_short", "job_country"]
    salary_cols = [
        col("salary_year_avg").alias("year"),
        col("salary_hour_avg").alias("hour"),
    ]
    unpivoted = postings.unpivot(market_cols, salary_cols, "pay_basis", "pay")
    return exact_quantiles(
        unpivoted, [*market_cols, "pay_basis"], "pay", BAND_QUANTILES
    ).select(
        *market_cols, "pay_basis", col("value_count").alias("postings"), *BAND_QUANTILES
    )
