from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from statistics import mean, median

import pyarrow.parquet as pq
import pytest

from hiremart.analytics import browsing, employers, queries, sql
from hiremart.sources.datasets import read_table
from hiremart.tables import POSTINGS
from tests.builders import create_df
from tests.comparison import (
    assert_query_matches,
    assert_rows,
    query_cases,
    fetch_sql_rows,
)


@query_cases(
    (queries.skill_demand_trend, sql.MONTHLY_SKILL_TREND),
    (queries.skill_demand_forecast, sql.SHARE_FORECAST),
    (queries.top_skills_by_title, sql.TOP_SKILLS_BY_TITLE),
    (queries.skill_demand_rollup, sql.DEMAND_ROLLUP),
    (queries.rising_skills, sql.SHARE_CHANGES_BY_TITLE),
    (queries.skill_type_demand, sql.MONTHLY_TYPE_DEMAND),
    (queries.salary_by_title_skill, sql.PAY_BY_TITLE_AND_SKILL),
    (queries.salary_bands, sql.PAY_BANDS),
    (queries.top_opportunities, sql.TOP_OPPORTUNITIES),
    (queries.best_postings_per_market, sql.TOP_POSTINGS_PER_MARKET),
    (queries.opportunity_trend, sql.MONTHLY_ADVANTAGE_SHARES),
    (queries.skill_opportunity_mix, sql.TIERS_BY_SKILL),
    (queries.company_hiring_profile, sql.HIRING_PROFILES),
    (queries.repost_chains, sql.REPOST_CHAINS),
    (queries.filter_postings, sql.HIGH_PAYING_NON_FULL_TIME_JOBS),
    (queries.latest_month_postings, sql.LATEST_MONTH_POSTINGS),
    (queries.postings_page, sql.ELEVENTH_PAGE),
    (queries.sorted_export, sql.POSTINGS_BY_TITLE_AND_PAY),
    (queries.approx_top_companies, sql.HEAVY_HITTER_EMPLOYERS),
)
def test_query_matches_reference_sql(spark, data_dirs, query, expected):
    assert_query_matches(spark, query, expected, data_dirs)


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def estimated_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.usefixtures("as_if_large")
def test_export_preserves_sort_order_when_read_by_file_name(
    spark, sample_dir, tmp_path
):
    exported_df = queries.sorted_export(spark, sample_dir, str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("*.parquet"))
    positions = [
        n for file in files for n in pq.read_table(file)["sort_position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, exported_df.count() + 1))


def test_gap_of_exactly_thirty_days_continues_repost_chain(spark):
    month = timedelta(days=30)
    epsilon = timedelta(microseconds=1)
    offsets = [
        0 * month,
        month,
        2 * month,
        3 * month + epsilon,
        3 * month + epsilon,
        9 * month,
    ]
    base_posting = {
        "company_id": 1,
        "job_title_long": "Analyst",
        "job_location": "Here",
    }
    rows = [
        base_posting | {"job_id": -n, "job_posted_date": datetime(2023, 2, 20) + offset}
        for n, offset in enumerate(offsets)
    ]
    chains_df = employers.find_repost_chains(create_df(spark, POSTINGS, rows))
    assert_rows(
        chains_df.select("first_job_id", "last_job_id", "postings"),
        [(0, -2, 3), (-4, -3, 2)],
    )


def test_sample_is_complete_unbiased_and_deterministic(spark, larger_dir):
    statement = (
        "SELECT job_title_short, list(job_id) FROM fact_job_postings GROUP BY ALL"
    )
    sample = queries.spot_check_sample(spark, larger_dir).orderBy("draw_no").collect()
    in_lower_half = []
    for title, ids in fetch_sql_rows(statement, larger_dir):
        rows = [row for row in sample if row.job_title_short == title]
        sampled_ids = [row.job_id for row in rows]
        assert [row.draw_no for row in rows] == list(range(1, min(20, len(ids)) + 1))
        assert sampled_ids == sorted(set(sampled_ids) & set(ids))
        assert {row.title_postings for row in rows} == {len(ids)}
        in_lower_half += [
            job_id < median(ids) for job_id in sampled_ids if len(ids) > 100
        ]
    assert 0.3 <= mean(in_lower_half) <= 0.7
    repartitioned_df = read_table(spark, larger_dir, POSTINGS).repartition(
        5, "job_location"
    )
    assert_rows(browsing.sample_per_title(repartitioned_df), sample)


def test_approx_quantile_rank_error_is_within_one_percent(spark, estimated_dir):
    statement = """
    SELECT skill_id, coalesce(year(job_posted_date)::VARCHAR, 'all'),
        list_sort(list(salary_year_avg))
    FROM fact_job_postings JOIN bridge_job_skills USING (job_id)
    WHERE salary_year_avg IS NOT NULL AND job_posted_date IS NOT NULL
    GROUP BY skill_id, ROLLUP (year(job_posted_date))
    """
    salaries = {row[:2]: row[2] for row in fetch_sql_rows(statement, estimated_dir)}
    rows = queries.approx_salary_quantiles(spark, estimated_dir).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in salaries.items()],
    )
    for skill, period, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert (
                bisect_left(salaries[skill, period], estimate)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                bisect_right(salaries[skill, period], estimate)
                >= (quantile - 0.01) * count - 1
            )


def test_tier_counts_are_exact_given_approx_median(spark, estimated_dir):
    postings = read_table(spark, estimated_dir, POSTINGS).collect()
    tier_rows = queries.approx_opportunity_tiers(spark, estimated_dir).collect()
    assert sum(row.postings for row in tier_rows) == len(postings)
    for (
        title,
        posting_count,
        salary_count,
        approx_median,
        high,
        medium,
        low,
    ) in tier_rows:
        rows = [row for row in postings if row.job_title_short == title]
        salaries = [
            row.salary_year_avg for row in rows if row.salary_year_avg is not None
        ]
        assert (posting_count, salary_count, approx_median is None) == (
            len(rows),
            len(salaries),
            not salaries,
        )
        assert (
            sum(salary < approx_median for salary in salaries)
            <= 0.505 * salary_count + 1
        )
        assert (
            sum(salary > approx_median for salary in salaries)
            <= 0.505 * salary_count + 1
        )
        scores = Counter(
            [
                row.job_work_from_home,
                row.job_no_degree_mention,
                row.job_health_insurance,
                row.salary_year_avg is not None and row.salary_year_avg > approx_median,
            ].count(True)
            for row in rows
        )
        assert (high, medium, low) == (
            scores[3] + scores[4],
            scores[2],
            scores[0] + scores[1],
        )


def test_approx_company_counts_are_within_tolerance_in_every_period(
    spark, estimated_dir
):
    statement = """
    SELECT skill_id, period, count(*), count(DISTINCT company_id) FROM (
        SELECT *, unnest([
            strftime(job_posted_date, '%Y-%m'), strftime(job_posted_date, '%Y'), 'all']) AS period
        FROM fact_job_postings JOIN bridge_job_skills USING (job_id)
        WHERE company_id IS NOT NULL AND job_posted_date IS NOT NULL)
    GROUP BY ALL
    """
    exact_counts = {row[:3]: row[3] for row in fetch_sql_rows(statement, estimated_dir)}
    rows = queries.approx_companies_per_skill(spark, estimated_dir).collect()
    assert_rows([row[:3] for row in rows], exact_counts)
    for row in rows:
        assert row.companies_estimate == pytest.approx(
            exact_counts[row[:3]], rel=0.05, abs=2
        )
