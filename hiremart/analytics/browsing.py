"""Filtering, pagination and sampling of job postings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    desc_nulls_last,
    lit,
    to_date,
    xxhash64,
)

from hiremart.functions.dates import timestamp_ntz_literal, month_start
from hiremart.operators.ordering import paginate, top_n_per_group


def filter_high_paying_non_full_time_jobs(
    postings: DataFrame,
    year: int,
    min_yearly_salary: float = 100_000,
    hourly_rate_threshold: float = 50,
) -> DataFrame:
    """Return high-paying postings in ``year`` that are neither full-time nor flagged as remote.

    Rows with a null schedule type are excluded; rows with a null remote flag are kept. Every
    predicate compares a column with a literal, so all are pushed down to the Parquet scan.
    """
    posted_at = col("job_posted_date")
    is_remote = col("job_work_from_home")
    return postings.filter(
        (posted_at >= timestamp_ntz_literal(date(year, 1, 1)))
        & (posted_at < timestamp_ntz_literal(date(year + 1, 1, 1)))
        & (is_remote.isNull() | ~is_remote)
        & (col("job_schedule_type") != "Full-time")
        & (
            (col("salary_year_avg") >= min_yearly_salary)
            | (col("salary_hour_avg") > hourly_rate_threshold)
        )
    ).select(
        "job_id",
        "job_title_short",
        "job_schedule_type",
        "job_work_from_home",
        "job_posted_date",
        "salary_year_avg",
        "salary_hour_avg",
    )


def get_latest_month_postings(postings: DataFrame) -> DataFrame:
    """Return the latest month's postings, with their age in days and the table's total row count."""
    table_stats = postings.agg(
        F.max("job_posted_date").alias("newest"), count("*").alias("total")
    )
    latest_month_start = table_stats.select(
        month_start("newest").cast("timestamp_ntz")
    ).scalar()
    latest_date = table_stats.select(to_date("newest")).scalar()
    return postings.filter(col("job_posted_date") >= latest_month_start).select(
        "job_id",
        "job_title_short",
        "job_posted_date",
        datediff(latest_date, to_date("job_posted_date")).alias("age_days"),
        table_stats.select("total").scalar().alias("total_postings"),
    )


def paginate_postings(postings: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return a page of postings. ``job_id`` breaks ties, so pages never overlap or skip rows."""
    columns = ["job_id", "job_posted_date", "job_title_long", "company_id"]
    sort_order = [desc_nulls_last("job_posted_date"), desc("job_id")]
    page = paginate(postings.select(*columns), sort_order, limit, offset)
    return page.select(col("place").cast("bigint"), *columns)


def sample_per_title(
    postings: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of ``sample_size`` postings per title.

    Sampling takes the lowest hashes of ``job_id`` and ``seed``, so it is independent of row order.
    """
    group_cols = ["job_title_short"]
    sampled = top_n_per_group(
        postings, group_cols, [xxhash64("job_id", lit(seed)), "job_id"], sample_size
    )
    title_counts = postings.groupBy(*group_cols).count().toDF("title", "title_postings")
    return (
        top_n_per_group(sampled, group_cols, ["job_id"], sample_size)
        .join(title_counts, col("job_title_short").eqNullSafe(col("title")))
        .select(
            *group_cols,
            col("place").alias("draw_no"),
            "job_id",
            "job_title_long",
            "job_posted_date",
            "title_postings",
        )
    )
