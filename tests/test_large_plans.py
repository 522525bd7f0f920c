"""Tests for query results and physical plans on the large-table code paths."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from hiremart.analytics import queries as analytics
from hiremart.analytics import sql as analytics_sql
from hiremart.loading import queries as loading
from hiremart.loading import sql as loading_sql
from hiremart.maintenance.change_feed import compute_net_changes
from hiremart.maintenance.intake import apply_posting_changes
from hiremart.maintenance.sql import CURRENT_POSTINGS
from hiremart.marts import queries as marts
from hiremart.marts import sql as marts_sql
from hiremart.marts.flat import flatten
from hiremart.marts.skills import aggregate_skill_demand
from hiremart.mining import queries as mining
from hiremart.mining import sql as mining_sql
from hiremart.operators import joins
from hiremart.operators.constraints import find_key_violations
from hiremart.operators.merge import compute_change_set
from hiremart.sources.datasets import read_star, read_table, create_scratch_warehouse
from hiremart.streaming import queries as streaming
from hiremart.tables import PAIRS, POSTING_CHANGES, POSTINGS, SKILL_DEMAND, STAR_SCHEMA
from tests.comparison import assert_matches_sql, query_cases


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_leading_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the first partitioning column of each hash shuffle."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_executed_plan(df))


@pytest.mark.usefixtures("as_if_large")
@query_cases(
    (loading.warehouse_load, loading_sql.RECORD_OUTCOMES),
    (loading.warehouse_load_strict, loading_sql.STRICT_LOAD_OUTCOMES),
    (marts.flat_mart_update, marts_sql.UPDATED_FLAT_POSTINGS),
    (marts.skills_mart_update, marts_sql.DEMAND_CHANGES),
    (marts.opportunity_refresh, marts_sql.REFRESHED_SNAPSHOT),
    (analytics.salary_by_title_skill, analytics_sql.PAY_BY_TITLE_AND_SKILL),
    (analytics.salary_bands, analytics_sql.PAY_BANDS),
    (analytics.company_hiring_profile, analytics_sql.HIRING_PROFILES),
    (mining.company_groups, mining_sql.COMPANY_GROUPS),
    (mining.skill_company_rank, mining_sql.CENTRALITY_SCORES),
)
def test_query_matches_reference_sql_without_broadcasts(
    spark, awkward_dir, query, expected
):
    assert_matches_sql(query(spark, awkward_dir), expected, awkward_dir)


@query_cases(
    (loading.warehouse_load, loading_sql.RECORD_OUTCOMES),
    (loading.warehouse_load_strict, loading_sql.STRICT_LOAD_OUTCOMES),
)
def test_load_does_not_persist_dataframes(
    spark, awkward_dir, monkeypatch, query, expected
):
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda df: pytest.fail("It caches.")
    )
    assert_matches_sql(query(spark, awkward_dir), expected, awkward_dir)


def test_pending_changes_preserve_table_bucketing(spark, sample_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    warehouse = create_scratch_warehouse(spark, sample_dir, POSTINGS, PAIRS)
    changes_df = read_table(spark, sample_dir, POSTING_CHANGES)
    for _ in range(2):
        with warehouse.transaction() as txn:
            apply_posting_changes(txn, changes_df)
    demand_df = SKILL_DEMAND.conform(
        aggregate_skill_demand(warehouse.read(POSTINGS), warehouse.read(PAIRS))
    )
    assert not re.search(
        r"Exchange hashpartitioning\(job_id.*\n.*Union", get_executed_plan(demand_df)
    )
    expected = marts_sql.demand_sql(CURRENT_POSTINGS, marts_sql.STORED_PAIRS)
    assert_matches_sql(demand_df, expected, sample_dir)


def test_bucketed_postings_and_pairs_join_without_shuffle(spark, sample_dir, settings):
    star = create_scratch_warehouse(spark, sample_dir, *STAR_SCHEMA).star()
    flat_mart_df = flatten(star)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert get_leading_shuffle_keys(flat_mart_df) == []
    assert get_leading_shuffle_keys(
        aggregate_skill_demand(star.postings, star.pairs)
    ) == ["skill_id"]
    assert get_leading_shuffle_keys(find_key_violations(star.pairs, PAIRS.key)) == []
    assert (
        get_leading_shuffle_keys(
            compute_change_set(star.postings, flat_mart_df, POSTINGS.key)
        )
        == []
    )


def test_dimension_above_threshold_is_not_broadcast(spark, larger_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    shuffle_keys = get_leading_shuffle_keys(flatten(read_star(spark, larger_dir)))
    assert "company_id" in shuffle_keys and "skill_id" not in shuffle_keys


@pytest.mark.usefixtures("as_if_large")
def test_salary_bands_avoid_percentile_aggregate_for_large_groups(spark, sample_dir):
    assert "percentile" not in get_executed_plan(
        analytics.salary_bands(spark, sample_dir)
    )


def test_rank_limits_are_applied_before_shuffle(spark, sample_dir):
    for ranked_df in (
        analytics.best_postings_per_market(spark, sample_dir),
        analytics.spot_check_sample(spark, sample_dir),
        compute_net_changes(read_table(spark, sample_dir, POSTING_CHANGES)),
    ):
        assert re.search(
            r"Exchange .*\n.*WindowGroupLimit .* Partial", get_executed_plan(ranked_df)
        )
    assert "TakeOrderedAndProject" in get_executed_plan(
        analytics.postings_page(spark, sample_dir)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    filter_plan = get_executed_plan(analytics.filter_postings(spark, sample_dir))
    assert "GreaterThanOrEqual(job_posted_date" in filter_plan
    assert "GreaterThan(salary_hour_avg" in filter_plan
    for query in (
        marts.tier_distribution,
        marts.tier_transitions,
        marts.skill_demand_monthly,
    ):
        assert "job_title_long" not in get_executed_plan(query(spark, sample_dir))


def find_ancestor_operators(plan: str, leaf: str) -> list[list[str]]:
    """Return the ancestor lines, nearest first, for each plan line containing ``leaf``."""
    paths, ancestors = [], {}
    for line in plan.splitlines():
        depth = len(re.match(r"[ :+-]*", line)[0])
        ancestors = {level: text for level, text in ancestors.items() if level < depth}
        if leaf in line:
            paths.append(list(ancestors.values())[::-1])
        ancestors[depth] = line
    return paths


@pytest.mark.parametrize(
    "job",
    [marts.flat_mart_update, marts.skills_mart_update, streaming.stream_skill_demand],
)
def test_updates_filter_or_aggregate_bridge_table_before_shuffle(
    spark, sample_dir, settings, monkeypatch, job
):
    # Allow broadcasting the skills dimension, but not a batch's job IDs.
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: "job_id" not in df.columns)
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    job(spark, sample_dir)
    assert not any("bridge_job_skills.parquet" in plan for plan in plans)
    scan_ancestors = [
        path
        for plan in plans
        for path in find_ancestor_operators(plan, "main_bridge_job_skills")
    ]
    assert any("LeftSemi" in line for path in scan_ancestors for line in path)
    for path in scan_ancestors:
        assert "Exchange" not in next(
            line for line in path if re.search("Exchange|Semi|Agg", line)
        )
