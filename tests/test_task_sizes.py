"""Check that per-task work scales with bucket size rather than table size."""

from __future__ import annotations

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from hiremart.maintenance import queries as maintenance
from hiremart.maintenance.statements import insert_rows
from hiremart.marts import queries as marts
from hiremart.plans.queries import rerun_single_step
from hiremart.runtime.session import default_settings
from hiremart.streaming import queries as streaming
from hiremart.tables import PAIRS, POSTINGS, STAR_SCHEMA
from tests.builders import create_df
from tests.example import build_example_star
from tests.test_large_plans import get_executed_plan


@pytest.fixture
def run_plans(spark, settings, monkeypatch) -> list[str]:
    """Capture the physical plan of each write and collect, with shuffle partitions set to 1."""
    settings({"spark.sql.shuffle.partitions": 1})
    plans = []

    def with_plan_capture(action):
        def wrapper(target, *args, **kwargs):
            plans.append(
                get_executed_plan(
                    target._df if isinstance(target, DataFrameWriter) else target
                )
            )
            return action(target, *args, **kwargs)

        return wrapper

    write_actions = {"parquet": DataFrameWriter, "saveAsTable": DataFrameWriter}
    for name, cls in (write_actions | {"collect": type(spark.range(0))}).items():
        monkeypatch.setattr(cls, name, with_plan_capture(getattr(cls, name)))
    return plans


def get_min_shuffle_partitions(plans: list[str], column: str) -> int:
    """Return the minimum partition count among hash shuffles whose first key is `column`."""
    pattern = rf"Exchange hashpartitioning\({column}#.*?, (\d+)\), [A-Z]"
    return min(map(int, re.findall(pattern, "\n".join(plans))))


def test_insert_key_lookup_uses_one_task_per_bucket(spark, warehouse, run_plans):
    warehouse.store(dict(zip(STAR_SCHEMA, build_example_star(spark))))
    insert_rows(warehouse, POSTINGS, create_df(spark, POSTINGS, [{"job_id": -1}]))
    insert_rows(warehouse, PAIRS, create_df(spark, PAIRS, [(-1, 10)]))
    assert get_min_shuffle_partitions(run_plans, "job_id") == warehouse.buckets


def test_default_settings_persist_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(default_settings(spark, {conf_key: "1m"}))
        with default_settings(spark, {conf_key: "1m"}):
            outer_stack.close()
            assert spark.conf.get(conf_key, None) == "1m"
    assert spark.conf.get(conf_key, None) is None


def test_streaming_pair_comparison_uses_one_task_per_bucket(
    spark, sample_dir, run_plans
):
    streaming.stream_skill_demand(spark, sample_dir, waves=1)
    assert get_min_shuffle_partitions(run_plans, "job_id") == 2


def test_rerun_builds_marts_from_bucketed_tables(
    spark, sample_dir, settings, run_plans
):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    rerun_single_step(spark, sample_dir)
    assert sum("fact_job_postings.parquet" in plan for plan in run_plans) == 1


def test_demand_update_shuffles_use_one_task_per_bucket(spark, sample_dir, run_plans):
    marts.skills_mart_update(spark, sample_dir)
    assert (
        get_min_shuffle_partitions(run_plans, "job_id")
        == get_min_shuffle_partitions(run_plans, "skill_id")
        == 2
    )


def test_flat_mart_company_join_uses_one_task_per_bucket(
    spark, sample_dir, settings, run_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    marts.flat_mart(spark, sample_dir)
    assert get_min_shuffle_partitions(run_plans, "company_id") == 2


def test_skill_search_company_join_uses_one_task_per_bucket(
    spark, sample_dir, settings, run_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    marts.flat_mart_skill_search(spark, sample_dir).collect()
    assert get_min_shuffle_partitions(run_plans, "company_id") == 2
    assert "Exchange" not in run_plans[-1]


def test_streaming_refresh_uses_bucketed_scans(spark, sample_dir, run_plans):
    streaming.stream_opportunity_refresh(spark, sample_dir, waves=1)
    assert any("Bucketed: true" in plan for plan in run_plans)
    assert not any(
        "Bucketed: false (disabled by query planner)" in plan for plan in run_plans
    )


def assert_keys_are_counted_in_buckets(plans: list[str]) -> None:
    partial_count_pattern = (
        r"HashAggregate\(keys=\[job_id#\w+\], functions=\[partial_count.*\n(.*)"
    )
    (child_node,) = re.findall(partial_count_pattern, "\n".join(plans))
    assert re.search(
        r"Exchange hashpartitioning\(job_id#\w+, 2\), REPARTITION_BY_NUM", child_node
    )


def test_merge_delete_validates_source_keys_per_bucket(spark, sample_dir, run_plans):
    maintenance.merge_delete_missing(spark, sample_dir)
    assert_keys_are_counted_in_buckets(run_plans)


def test_merge_insert_validates_source_keys_per_bucket(spark, sample_dir, run_plans):
    maintenance.merge_insert_new(spark, sample_dir)
    assert_keys_are_counted_in_buckets(run_plans)


def test_merge_sync_validates_source_keys_per_bucket(spark, sample_dir, run_plans):
    maintenance.merge_sync(spark, sample_dir)
    assert_keys_are_counted_in_buckets(run_plans)
