"""Skill demand trends, forecasts, rankings and rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_contains_key,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from hiremart.functions.dates import (
    month_number,
    posting_month,
    year_label,
    year_quarter,
)
from hiremart.marts.skills import MEASURES, filter_complete_postings
from hiremart.operators.joins import join_lookup
from hiremart.operators.ordering import top_n_per_group
from hiremart.operators.sizing import task_count

ALL_TIME = "all"

PAIRS_PER_TASK = 1_000_000


def compute_monthly_trend(postings: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Compute each skill's ``postings``, ``share`` and month-over-month change.

    Covers every month with at least one posting. Months with no demand for a skill are zero-filled
    using map columns, which hold at most one entry per calendar month.
    """
    counts_by_month = map_from_entries(
        collect_list(struct("month_start_date", "count"))
    )
    monthly_totals = _count_postings_per_month(postings).agg(counts_by_month).scalar()
    skill_months = (
        _count_demand_per_month(postings, job_skills)
        .groupBy("skill_id")
        .agg(counts_by_month.alias("demand"))
        .withColumn("totals", monthly_totals)
        .select("*", explode("totals").alias("month_start_date", "total"))
    )

    def get_demand(month: Column) -> Column:
        return coalesce(try_element_at("demand", month), lit(0))

    month = col("month_start_date")
    prev_month = add_months(month, -1)
    change = when(
        map_contains_key("totals", prev_month),
        get_demand(month) - get_demand(prev_month),
    )
    return skill_months.select(
        "skill_id",
        month,
        get_demand(month).alias("postings"),
        (get_demand(month) / col("total")).alias("share"),
        change.alias("postings_change"),
    )


def forecast_skill_share(
    postings: DataFrame, job_skills: DataFrame, months_ahead: int = 3
) -> DataFrame:
    """Forecast each skill's monthly share with least-squares linear regression, clamped to [0, 1].

    Months with zero demand contribute nothing to the regression sums, so they need no rows.
    The result is empty if there are fewer than two months of data.
    """
    monthly_totals = _count_postings_per_month(postings).withColumnRenamed(
        "count", "total"
    )
    month_index = month_number("month_start_date")
    month_stats = monthly_totals.agg(
        struct(
            count("*").alias("months"),
            avg(month_index).alias("mean"),
            (var_pop(month_index) * count("*")).alias("spread"),
            F.max("month_start_date").alias("last"),
        )
    )
    share = col("count") / col("total")
    coefficients = (
        _count_demand_per_month(postings, job_skills)
        .join(
            monthly_totals.withColumn("axis", month_stats.scalar()), "month_start_date"
        )
        .filter(col("axis.months") >= 2)
        .groupBy("skill_id", "axis")
        .agg(
            F.sum(share / col("axis.months")).alias("level"),
            F.sum(share * (month_index - col("axis.mean")) / col("axis.spread")).alias(
                "slope"
            ),
        )
    )
    predicted_share = col("level") + col("slope") * (month_index - col("axis.mean"))
    return (
        coefficients.withColumn("ahead", explode(sequence(lit(1), lit(months_ahead))))
        .withColumn("month_start_date", add_months("axis.last", col("ahead")))
        .select(
            "skill_id",
            "month_start_date",
            least(greatest(predicted_share, lit(0.0)), lit(1.0)).alias(
                "forecast_share"
            ),
        )
    )


def rank_skills_by_title(
    postings: DataFrame, job_skills: DataFrame, skills: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank known skills by posting count per title and year, breaking ties by lowest ``skill_id``."""
    demand = (
        job_skills.join(filter_complete_postings(postings), "job_id")
        .groupBy("job_title_short", F.year("job_posted_date").alias("year"), "skill_id")
        .agg(count("*").alias("postings"))
        .join(skills, "skill_id")
    )
    group_cols = ["job_title_short", "year"]
    return top_n_per_group(
        demand, group_cols, [desc("postings"), "skill_id"], top_n
    ).select(*group_cols, "place", "skill_id", "skill_name", "postings")


def roll_up_demand(monthly_demand: DataFrame) -> DataFrame:
    """Roll up monthly skill counts to quarter, year and all time, per title and across titles.

    A null title marks the all-titles subtotal, so input titles must be non-null, as they are in the
    skills mart.
    """
    with_periods = monthly_demand.withColumns(
        {
            "quarter": year_quarter("month_start_date"),
            "year": year_label("month_start_date"),
        }
    )
    grouping_sets = [
        ["skill_id", *period_cols, *title_cols]
        for period_cols in (["quarter"], ["year"], [])
        for title_cols in (["job_title_short"], [])
    ]
    period = coalesce("quarter", "year", lit(ALL_TIME)).alias("period")
    return (
        with_periods.groupingSets(
            grouping_sets, "skill_id", "quarter", "year", "job_title_short"
        )
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
        .select("skill_id", period, "job_title_short", *MEASURES)
    )


def compute_yoy_share_change(
    postings: DataFrame, job_skills: DataFrame, base_year: int, min_postings: int = 10
) -> DataFrame:
    """Compare each skill's share of a title's postings in ``base_year`` with the following year.

    A ``share_ratio`` above 1 indicates growth. Skills with fewer than ``min_postings`` postings in
    the base year are excluded because their ratios are mostly noise.
    """
    years = start_year, end_year = base_year, base_year + 1
    filtered_postings = (
        filter_complete_postings(postings)
        .select("job_id", "job_title_short", F.year("job_posted_date").alias("year"))
        .filter(col("year").isin(*years))
    )

    def count_by_year(prefix: str) -> list[Column]:
        return [
            count_if(col("year") == year).alias(f"{prefix}_{year}") for year in years
        ]

    return (
        job_skills.join(filtered_postings, "job_id")
        .groupBy("job_title_short", "skill_id")
        .agg(*count_by_year("postings"))
        .filter(col(f"postings_{start_year}") >= min_postings)
        .join(
            filtered_postings.groupBy("job_title_short").agg(*count_by_year("total")),
            "job_title_short",
        )
        .withColumns(
            {f"share_{y}": try_divide(f"postings_{y}", f"total_{y}") for y in years}
        )
        .withColumn(
            "share_ratio", try_divide(f"share_{end_year}", f"share_{start_year}")
        )
        .drop(f"total_{start_year}", f"total_{end_year}")
    )


def aggregate_demand_by_skill_type(
    postings: DataFrame, job_skills: DataFrame, skills: DataFrame
) -> DataFrame:
    """Count the mentions, distinct postings and distinct companies per skill type and month.

    Distinct counts use multi-stage aggregation (by posting, then company, then month) to avoid
    skew: a popular skill type stays distributed across tasks until only partial counts remain.
    """
    repartitioned = job_skills.repartition(
        task_count(job_skills, PAIRS_PER_TASK), "job_id"
    )
    with_skill_type = join_lookup(
        repartitioned, skills, ["skill_id"], spread_by="job_id"
    )
    group_cols = ["skill_type", "month_start_date"]
    sum_exprs = [F.sum(name).alias(name) for name in ("skill_mentions", "postings")]
    return (
        with_skill_type.join(_filter_dated_postings(postings), "job_id")
        .groupBy("job_id", "company_id", *group_cols)
        .agg(count("*").alias("skill_mentions"), lit(1).alias("postings"))
        .groupBy("company_id", *group_cols)
        .agg(*sum_exprs)
        .groupBy(*group_cols)
        .agg(*sum_exprs, count("company_id").alias("companies"))
    )


def _filter_dated_postings(postings: DataFrame) -> DataFrame:
    return postings.filter(col("job_posted_date").isNotNull()).select(
        "*", posting_month()
    )


def _count_postings_per_month(postings: DataFrame) -> DataFrame:
    return _filter_dated_postings(postings).groupBy("month_start_date").count()


def _count_demand_per_month(postings: DataFrame, job_skills: DataFrame) -> DataFrame:
    return (
        job_skills.join(_filter_dated_postings(postings), "job_id")
        .groupBy("skill_id", "month_start_date")
        .count()
    )
