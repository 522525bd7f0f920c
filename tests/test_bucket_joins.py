"""Test that tables that scale with the postings use bucketed joins, even if they compress well."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from hiremart.maintenance import queries as maintenance
from hiremart.maintenance import sql as maintenance_sql
from hiremart.maintenance.change_feed import get_current_postings
from hiremart.marts import queries as marts
from hiremart.marts import sql as marts_sql
from hiremart.marts.opportunity import score_postings
from hiremart.operators.joins import join_lookup
from hiremart.operators.sizing import hint_if_large
from hiremart.runtime.session import default_settings
from hiremart.sources.datasets import read_star, read_tables
from hiremart.sources.warehouse import Warehouse
from hiremart.streaming import queries as streaming
from hiremart.streaming import sql as streaming_sql
from hiremart.tables import POSTING_CHANGES, POSTINGS
from tests import test_task_sizes
from tests.comparison import assert_matches_sql, assert_rows
from tests.test_large_plans import get_executed_plan

run_plans = test_task_sizes.run_plans


@pytest.fixture
def small_only_when_packed(settings) -> None:
    """Set a broadcast threshold that fits the sample's IDs in Parquet but not its uncompressed rows."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})


def find_job_id_broadcast_joins(plans: list[str]) -> list[str]:
    return re.findall(r"BroadcastHashJoin \[job_id.*", "\n".join(plans))


def test_broadcasts_when_uncompressed_size_is_below_threshold(spark, sample_dir):
    star = read_star(spark, sample_dir)
    assert find_job_id_broadcast_joins(
        [get_executed_plan(star.pairs.join(hint_if_large(star.postings), "job_id"))]
    )


@pytest.mark.usefixtures("small_only_when_packed")
def test_streaming_skill_demand_does_not_broadcast_job_ids(
    spark, sample_dir, run_plans
):
    demand_df = streaming.stream_skill_demand(spark, sample_dir, waves=1)
    assert find_job_id_broadcast_joins(run_plans) == []
    assert_matches_sql(demand_df, streaming_sql.CURRENT_DEMAND, sample_dir)


def test_flat_mart_uses_bucket_count_when_below_shuffle_partitions(
    spark, larger_dir, settings, run_plans
):
    settings(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.autoBroadcastJoinThreshold": "8k",
        }
    )
    mart_df = marts.flat_mart(spark, larger_dir)
    (build_plan,) = [plan for plan in run_plans if "collect_list" in plan]
    assert set(
        re.findall(r"Exchange hashpartitioning\(job_id#\w+, (\d+)\)", build_plan)
    ) == {"2"}
    assert build_plan.count("partial_collect_list") == 1
    assert_matches_sql(mart_df, marts_sql.FLAT_POSTINGS, larger_dir)


def test_skewed_join_parallelism_scales_with_bucket_count(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
        }
    )
    postings_df = spark.range(8000).selectExpr(
        "id AS job_id", "id DIV 7990 AS company_id"
    )
    companies_df = spark.range(2).toDF("company_id")
    no_coalescing = default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"}
    )
    with no_coalescing, Warehouse(spark, str(tmp_path), buckets=32).transaction():
        joined_df = join_lookup(
            postings_df, companies_df, ["company_id"], spread_by="job_id"
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1000


@pytest.mark.usefixtures("small_only_when_packed")
def test_streaming_refresh_does_not_broadcast_changed_ids(spark, sample_dir, run_plans):
    snapshot_df = streaming.stream_opportunity_refresh(spark, sample_dir, waves=2)
    assert find_job_id_broadcast_joins(run_plans) == []
    current_df = get_current_postings(
        *read_tables(spark, sample_dir, POSTINGS, POSTING_CHANGES)
    )
    tier_columns = ["job_id", "opportunity_tier"]
    assert_rows(
        snapshot_df.select(tier_columns),
        score_postings(current_df).select(tier_columns).collect(),
    )


@pytest.mark.usefixtures("small_only_when_packed")
def test_merge_insert_does_not_broadcast_changed_ids(spark, sample_dir, run_plans):
    merged_df = maintenance.merge_insert_new(spark, sample_dir)
    assert find_job_id_broadcast_joins([*run_plans, get_executed_plan(merged_df)]) == []
    assert_matches_sql(
        merged_df, maintenance_sql.POSTINGS_AFTER_MERGE_INSERT, sample_dir
    )


@pytest.mark.usefixtures("small_only_when_packed")
def test_merge_sync_uses_bucketed_join_for_unchanged_rows(spark, sample_dir, run_plans):
    actions_df = maintenance.merge_sync(spark, sample_dir)
    assert (
        find_job_id_broadcast_joins([*run_plans, get_executed_plan(actions_df)]) == []
    )
    assert "Bucketed: true" in get_executed_plan(actions_df)
    assert_matches_sql(actions_df, maintenance_sql.SYNC_ACTIONS, sample_dir)
