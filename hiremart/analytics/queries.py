"""Entry points that run the analytics reports against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiremart.analytics import (
    browsing,
    demand,
    employers,
    estimates,
    opportunities,
    pay,
)
from hiremart.marts.opportunity import score_postings
from hiremart.marts.skills import filter_complete_postings, aggregate_skill_demand
from hiremart.runtime.scratch import scratch_path
from hiremart.sources.datasets import read_table, read_tables, create_scratch_warehouse
from hiremart.sources.exports import export_by_title_and_pay
from hiremart.tables import COMPANIES, PAIRS, POSTINGS, SKILLS


def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's monthly posting count, share of postings and month-over-month change."""
    return demand.compute_monthly_trend(*read_tables(spark, data_dir, POSTINGS, PAIRS))


def skill_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each skill's share of postings for the next three months from its linear trend."""
    return demand.forecast_skill_share(*read_tables(spark, data_dir, POSTINGS, PAIRS))


def top_skills_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 skills by posting count for each title and year."""
    return demand.rank_skills_by_title(
        *read_tables(spark, data_dir, POSTINGS, PAIRS, SKILLS)
    )


def skill_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up skill demand to quarter, year and all time, per title and across titles."""
    postings, job_skills = read_tables(spark, data_dir, POSTINGS, PAIRS)
    return demand.roll_up_demand(
        aggregate_skill_demand(filter_complete_postings(postings), job_skills)
    )


def rising_skills(
    spark: SparkSession, data_dir: str, base_year: int = 2023
) -> DataFrame:
    """Compute the year-over-year change in each skill's share of a title's postings."""
    return demand.compute_yoy_share_change(
        *read_tables(spark, data_dir, POSTINGS, PAIRS), base_year
    )


def skill_type_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly demand per skill type, with distinct posting and company counts."""
    return demand.aggregate_demand_by_skill_type(
        *read_tables(spark, data_dir, POSTINGS, PAIRS, SKILLS)
    )


def salary_by_title_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize yearly pay per title and skill, including its ratio to the title's median."""
    return pay.summarize_by_title_and_skill(
        *read_tables(spark, data_dir, POSTINGS, PAIRS, SKILLS)
    )


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact yearly and hourly pay bands per title and country."""
    return pay.compute_pay_bands(read_table(spark, data_dir, POSTINGS))


def top_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 postings by opportunity score, with company names."""
    return opportunities.get_top_postings(
        _read_scored_postings(spark, data_dir), read_table(spark, data_dir, COMPANIES)
    )


def best_postings_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 postings by opportunity score for each title and country."""
    return opportunities.get_top_postings_per_market(
        _read_scored_postings(spark, data_dir)
    )


def opportunity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of postings with each scoring flag and in the top tier, per title and month."""
    return opportunities.monthly_trend(_read_scored_postings(spark, data_dir))


def skill_opportunity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opportunity tier counts and the mean score per skill."""
    job_skills, skills = read_tables(spark, data_dir, PAIRS, SKILLS)
    return opportunities.count_tiers_by_skill(
        _read_scored_postings(spark, data_dir), job_skills, skills
    )


def company_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's posting volume, skills, pay and high-tier posting count."""
    return employers.build_hiring_profiles(
        *read_tables(spark, data_dir, POSTINGS, PAIRS, COMPANIES)
    )


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs reposted under new ids within 30 days, which inflates demand counts."""
    return employers.find_repost_chains(read_table(spark, data_dir, POSTINGS))


def filter_postings(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Return high-paying postings in ``year`` that are neither full-time nor flagged as remote."""
    return browsing.filter_high_paying_non_full_time_jobs(
        read_table(spark, data_dir, POSTINGS), year
    )


def latest_month_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings from the latest month in the data."""
    return browsing.get_latest_month_postings(read_table(spark, data_dir, POSTINGS))


def postings_page(
    spark: SparkSession, data_dir: str, offset: int = 1000, count: int = 100
) -> DataFrame:
    """Return one page of postings, newest first."""
    return browsing.paginate_postings(
        read_table(spark, data_dir, POSTINGS), offset, count
    )


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of 20 postings per title, so rare titles appear."""
    return browsing.sample_per_title(read_table(spark, data_dir, POSTINGS))


def sorted_export(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export all postings, sorted by title and descending pay, to a new or scratch directory."""
    postings = read_table(spark, data_dir, POSTINGS)
    return export_by_title_and_pay(postings, path or scratch_path(spark, "export"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the salary distribution of every skill, per year and overall."""
    return estimates.estimate_salary_quantiles(
        *read_tables(spark, data_dir, POSTINGS, PAIRS)
    )


def approx_opportunity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tier counts per title using approximate medians."""
    return estimates.estimate_tier_counts(read_table(spark, data_dir, POSTINGS))


def approx_companies_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly employer sketches per skill, then merge them to estimate counts per period."""
    sketches = estimates.build_employer_sketches(
        *read_tables(spark, data_dir, POSTINGS, PAIRS)
    )
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.store({estimates.EMPLOYER_SKETCHES: sketches})
    return estimates.estimate_employers_per_skill(
        warehouse.read(estimates.EMPLOYER_SKETCHES)
    )


def approx_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the employers with at least 0.5% of postings, using bounded memory."""
    return estimates.find_heavy_hitter_employers(read_table(spark, data_dir, POSTINGS))


def _read_scored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_postings(read_table(spark, data_dir, POSTINGS))
