"""Approximate aggregations using mergeable, bounded-size sketches with documented error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from hiremart.analytics.demand import ALL_TIME
from hiremart.functions.dates import month_label, posting_month, year_label
from hiremart.functions.scoring import tier_counts, with_score
from hiremart.marts.opportunity import join_by_title
from hiremart.tables import Table

# The relative rank error of an approximate quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 1000

# 2**13 registers give a standard error of about 1% in at most 8 kB.
SKETCH_BITS = 13

EMPLOYER_SKETCHES = Table(
    "skills_mart.skill_employers_monthly",
    {
        "skill_id": "bigint",
        "month_start_date": "date",
        "postings": "bigint",
        "employers": "binary",
    },
    key=("skill_id", "month_start_date"),
)


def estimate_salary_quantiles(postings: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th salary percentiles for each skill, per year and overall."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    salaried_postings = postings.filter(
        "salary_year_avg IS NOT NULL AND job_posted_date IS NOT NULL"
    )
    period = explode(array(year_label("job_posted_date"), lit(ALL_TIME)))
    estimates = percentile_approx(
        "salary_year_avg", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        job_skills.join(salaried_postings, "job_id")
        .withColumn("period", period)
        .groupBy("skill_id", "period")
        .agg(
            count("*").alias("salaried_postings"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def estimate_tier_counts(postings: DataFrame) -> DataFrame:
    """Count postings per title and opportunity tier, using an approximate median salary."""
    approx_median = percentile_approx("salary_year_avg", 0.5, QUANTILE_ACCURACY)
    title_medians = postings.groupBy("job_title_short").agg(
        approx_median.alias("median")
    )
    return (
        with_score(join_by_title(postings, title_medians), col("median"))
        .groupBy("job_title_short")
        .agg(
            count("*").alias("postings"),
            count("salary_year_avg").alias("salaried_postings"),
            F.max("median").alias("median_estimate"),
            *tier_counts(),
        )
    )


def build_employer_sketches(postings: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of employers for each skill and month."""
    return (
        job_skills.join(
            postings.dropna(subset=["company_id", "job_posted_date"]), "job_id"
        )
        .groupBy("skill_id", posting_month())
        .agg(
            count("*").alias("postings"),
            hll_sketch_agg("company_id", SKETCH_BITS).alias("employers"),
        )
    )


def estimate_employers_per_skill(sketches: DataFrame) -> DataFrame:
    """Estimate each skill's distinct employers per month, year and all time from the sketches."""
    month_col = "month_start_date"
    period = explode(
        array(month_label(month_col), year_label(month_col), lit(ALL_TIME))
    )
    return (
        sketches.withColumn("period", period)
        .groupBy("skill_id", "period")
        .agg(
            F.sum("postings").alias("postings"),
            hll_sketch_estimate(hll_union_agg("employers")).alias("companies_estimate"),
        )
    )


def find_heavy_hitter_employers(
    postings: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Find companies with at least ``1 / inverse_support`` of the postings that have a company id.

    The first pass finds candidates using a fixed number of counters, with no false negatives. The
    second pass computes exact counts for those candidates and removes the false positives.
    """
    company_ids = postings.select("company_id").dropna()
    candidates = company_ids.freqItems(
        ["company_id"], support=1 / (2 * inverse_support)
    ).first()[0]
    candidate_id = when(col("company_id").isin(candidates), col("company_id")).alias(
        "company_id"
    )
    counts = company_ids.groupBy(candidate_id).agg(
        count("*").alias("postings_estimate")
    )
    total = counts.agg(F.sum("postings_estimate")).scalar()
    return counts.dropna().filter(col("postings_estimate") * inverse_support >= total)
