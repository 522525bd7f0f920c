"""Scalability tests: jobs keep tasks small and avoid shuffling wide rows as tables grow."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from datetime import date, datetime
from math import log
from random import Random

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from hiremart.analytics import demand
from hiremart.loading import queries as loading
from hiremart.maintenance import history
from hiremart.maintenance import queries as maintenance
from hiremart.maintenance.change_feed import deduplicate_pairs
from hiremart.marts import queries as marts
from hiremart.marts.flat import flatten
from hiremart.marts.skills import filter_valid_star
from hiremart.models import segments
from hiremart.models.titles import predict_titles
from hiremart.operators import joins
from hiremart.plans import incremental
from hiremart.plans import queries as plans
from hiremart.quality.reports import loaded_postings
from hiremart.sources.warehouse import Warehouse
from hiremart.streaming import queries as streaming
from hiremart.tables import PAIRS, POSTING_CHANGES, POSTINGS, STAR_SCHEMA, StarSchema
from tests.builders import (
    make_change_record,
    create_df,
    create_df_from_ddl,
    write_dataset,
)
from tests.comparison import assert_rows
from tests.example import (
    COMPANY_ROWS,
    PAIR_ROWS,
    POSTING_ROWS,
    SKILL_ROWS,
    build_example_star,
)
from tests.test_large_plans import get_executed_plan


@pytest.fixture
def uneven_delivery(tmp_path, settings) -> str:
    """Create postings and pairs that each yield one CSV part file above the split size and one below."""
    settings(
        {"spark.sql.files.openCostInBytes": 1, "spark.sql.files.maxRecordsPerFile": 90}
    )
    values = {"job_title_short": "Analyst", "job_posted_date": "2024-01-01 00:00:00"}
    tables = {
        "raw_skills": [("1", "sql", "programming")],
        "raw_postings": [{"job_id": str(n)} | values for n in range(100)],
        "raw_job_skills": [(str(n), "1") for n in range(100)],
    }
    return write_dataset(tmp_path, tables)


def test_builds_marts_from_uneven_part_files(spark, uneven_delivery):
    assert_rows(
        plans.delivery_build(spark, uneven_delivery), [("Analyst", 100, 100, 0, 0, 100)]
    )


def test_loads_pairs_from_uneven_part_files(spark, uneven_delivery):
    pairs_df = loading.load_bridge_job_skills(spark, uneven_delivery)
    assert_rows(pairs_df, [(n, 1) for n in range(100)])


def test_loads_postings_from_uneven_part_files(spark, uneven_delivery):
    postings_df = loading.load_fact_job_postings(spark, uneven_delivery)
    assert_rows(
        postings_df.select("job_id", "job_title_short"),
        [(n, "Analyst") for n in range(100)],
    )


def test_load_report_counts_all_records_in_uneven_part_files(spark, uneven_delivery):
    report_df = loading.warehouse_load(spark, uneven_delivery).select(
        "source_rows", "loaded_rows"
    )
    assert_rows(report_df, [(0, 0), (1, 1), (100, 100), (100, 100)])


def test_predict_titles_matches_naive_bayes_without_collect_list(spark):
    rng = Random(1)
    skills = {n: rng.sample(range(150), n % 4) for n in range(300)}
    labels = {n: f"Title {n % 70}" for n in range(150)}
    rows = [
        {
            "job_id": n,
            "job_title_short": labels.get(n),
            "job_posted_date": datetime(2023, 1, 1),
        }
        for n in skills
    ]
    pairs = [(n, skill) for n in skills for skill in skills[n]]
    train_pairs = [(labels[n], skill) for n, skill in pairs if n in labels]
    priors = Counter(labels.values())
    counts = Counter(train_pairs)
    totals = Counter(t for t, _ in train_pairs)
    vocabulary = {skill for _, skill in train_pairs}

    def joint_log_likelihood(job_id: int, title: str) -> int:
        log_counts = [
            int(1e9 * log(counts[title, skill] + 1))
            for skill in vocabulary & set(skills[job_id])
        ]
        log_denominator = int(1e9 * log(totals[title] + len(vocabulary) + 1))
        return (
            int(1e9 * log(priors[title] + 1))
            + sum(log_counts)
            - len(log_counts) * log_denominator
        )

    postings_df = create_df(spark, POSTINGS, rows)
    predictions_df = predict_titles(
        postings_df, create_df(spark, PAIRS, pairs), date(2024, 1, 1)
    )
    expected = [
        (n, None, max((joint_log_likelihood(n, t), t) for t in priors)[1])
        for n in range(150, 300)
    ]
    assert_rows(predictions_df, expected)
    assert "collect_list" not in get_executed_plan(predictions_df)


def count_wide_row_shuffles(df: DataFrame) -> int:
    """Count shuffles that include ``job_title_long``, a proxy for full posting rows."""

    def walk_plan(node) -> Iterator:
        yield node
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    plan = df._jdf.queryExecution().executedPlan()
    nodes = walk_plan(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )
    return sum(
        n.nodeName() == "Exchange" and "job_title_long" in n.schema().json()
        for n in nodes
    )


@pytest.fixture
def many_companies(spark, warehouse, settings) -> StarSchema:
    """Store a star schema whose company dimension exceeds the broadcast threshold."""
    companies_df = spark.range(50_000).selectExpr(
        "id AS company_id", "string(id) AS company_name"
    )
    warehouse.store(
        dict(
            zip(STAR_SCHEMA, build_example_star(spark)._replace(companies=companies_df))
        )
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    return warehouse.star()


def test_flatten_joins_companies_without_shuffling_wide_rows(many_companies):
    assert count_wide_row_shuffles(flatten(many_companies)) == 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("last_id", [4, None])
def test_join_lookup_by_id_matches_left_join_with_duplicate_or_null_ids(spark, last_id):
    rows = [(1, 7), (1, 7), (1, 8), (1, None), (2, 9), (3, None), (last_id, 7)]
    df = create_df_from_ddl(spark, "id bigint, key bigint", rows)
    lookup_df = create_df_from_ddl(
        spark, "key bigint, name string", [(7, "a"), (8, "b"), (None, "c")]
    )
    joined_df = joins.join_lookup_by_id(df, lookup_df, "key", row_id="id")
    assert_rows(joined_df, [(n, key, {7: "a", 8: "b"}.get(key)) for n, key in rows])


def test_change_validation_checks_company_keys_without_shuffling_wide_rows(
    spark, warehouse, many_companies
):
    values = {"job_title_short": "Analyst", "job_posted_date": datetime(2024, 1, 1)}
    rows = [make_change_record(n, "insert", n, company_id=n, **values) for n in (-1, 1)]
    with warehouse.transaction() as txn:
        txn.create(incremental.REJECTED_CHANGES)
        changes_df = create_df(spark, POSTING_CHANGES, rows)
        valid_df = incremental._quarantine_invalid_changes(
            txn, changes_df, many_companies.companies
        )
    assert_rows(valid_df.select("job_id"), [(1,)])
    assert count_wide_row_shuffles(valid_df) == 0


def test_demand_by_skill_type_scales_partitions_with_pair_count(spark):
    star = build_example_star(spark)
    pairs_df = spark.range(30_000_000).selectExpr(
        "id DIV 3 AS job_id", "id % 3 AS skill_id"
    )
    plan = get_executed_plan(
        demand.aggregate_demand_by_skill_type(star.postings, pairs_df, star.skills)
    )
    assert re.search(r"hashpartitioning\(job_id#\w+, 30\), REPARTITION_BY_NUM", plan)


def test_valid_pairs_are_bucketed_with_single_shuffle(spark):
    bucketed_df = filter_valid_star(
        build_example_star(spark), buckets=5
    ).pairs.repartition(5, "job_id")
    assert get_executed_plan(bucketed_df).count("Exchange hashpartitioning") == 1
    assert_rows(bucketed_df.select(*PAIRS.key), PAIR_ROWS)


def test_warehouse_scales_buckets_with_csv_size(spark, tmp_path):
    with open(tmp_path / "postings.csv", "wb") as file:
        file.truncate(2**30)
    assert (
        Warehouse(spark, str(tmp_path / "warehouse"), sized_for=file.name).buckets == 16
    )


@pytest.fixture
def bulky_dir(tmp_path) -> str:
    """Write the example star schema to a dataset padded with 30 MB of warehouse input."""
    rows = COMPANY_ROWS, SKILL_ROWS, POSTING_ROWS, PAIR_ROWS
    dataset_dir = write_dataset(
        tmp_path, {table.name: r for table, r in zip(STAR_SCHEMA, rows)}
    )
    # These padding files are never read. Documents do not count toward the warehouse size.
    for name in ("posting_files", "documents"):
        with open(tmp_path / f"{name}.parquet", "wb") as file:
            file.truncate(30 * 2**20)
    return dataset_dir


@pytest.fixture
def bucket_counts(monkeypatch) -> set[int]:
    """Capture the bucket counts of the tables written during a test."""
    counts = set()
    original_bucket_by = DataFrameWriter.bucketBy

    def spy_bucket_by(
        writer: DataFrameWriter, num_buckets: int, column: str
    ) -> DataFrameWriter:
        counts.add(num_buckets)
        return original_bucket_by(writer, num_buckets, column)

    monkeypatch.setattr(DataFrameWriter, "bucketBy", spy_bucket_by)
    return counts


def test_mart_previews_scale_buckets_with_input_size(spark, bulky_dir, bucket_counts):
    marts.mart_previews(spark, bulky_dir)
    assert bucket_counts == {4}


def test_history_replays_only_skewed_postings_in_chunks(spark, monkeypatch):
    rng = Random(1)
    rows = [
        make_change_record(
            n, rng.choice(["update", "update", "delete"]), n % 2 and n % 20
        )
        | {
            "job_via": rng.choice(["a", None]),
            "changed_at": datetime(2025, 1, 1 + n % 28),
        }
        for n in range(120)
    ]
    postings_df = create_df(spark, POSTINGS, [{"job_id": n} for n in range(10)])
    changes_df = create_df(spark, POSTING_CHANGES, rows)
    baseline_df = history.versions(postings_df, changes_df)
    assert get_executed_plan(baseline_df).count(
        "Exchange"
    ) == 1 and "ExistingRDD" not in get_executed_plan(baseline_df)
    for limit in (0, 20):
        monkeypatch.setattr(history, "MAX_EVENTS_IN_TASK", limit)
        assert_rows(history.versions(postings_df, changes_df), baseline_df.collect())


def test_deduplicate_pairs_partitions_are_not_coalesced(spark):
    pairs_df = create_df(spark, PAIRS, PAIR_ROWS * 2)
    assert deduplicate_pairs(pairs_df).rdd.getNumPartitions() == 8
    assert deduplicate_pairs(pairs_df, buckets=5).rdd.getNumPartitions() == 5


def test_stream_skill_demand_scales_buckets_with_input_size(
    spark, bulky_dir, bucket_counts
):
    streaming.stream_skill_demand(spark, bulky_dir)
    assert bucket_counts == {4}


def test_loaded_postings_report_does_not_shuffle_wide_rows(many_companies):
    assert count_wide_row_shuffles(loaded_postings(many_companies)) == 0


def test_rerun_single_step_scales_buckets_with_input_size(
    spark, bulky_dir, bucket_counts
):
    plans.rerun_single_step(spark, bulky_dir)
    assert bucket_counts == {4}


def test_skills_mart_update_scales_buckets_with_input_size(
    spark, bulky_dir, bucket_counts
):
    marts.skills_mart_update(spark, bulky_dir)
    assert bucket_counts == {4}


def test_flat_mart_scales_buckets_with_input_size(spark, bulky_dir, bucket_counts):
    marts.flat_mart(spark, bulky_dir)
    assert bucket_counts == {4}


def test_flat_mart_skill_search_scales_buckets_with_input_size(
    spark, bulky_dir, bucket_counts
):
    marts.flat_mart_skill_search(spark, bulky_dir)
    assert bucket_counts == {4}


def test_segmentation_scales_training_partitions_with_posting_count(spark, monkeypatch):
    partition_counts = []
    original_fit = segments.Pipeline.fit

    def spy_fit(pipeline, df: DataFrame):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(pipeline, df)

    monkeypatch.setattr(segments.Pipeline, "fit", spy_fit)
    monkeypatch.setattr(segments, "POSTINGS_PER_TASK", 10)
    pairs_df = create_df(spark, PAIRS, [(n, n % 2) for n in range(50)])
    segmented_df = segments.segment_postings(pairs_df, segments=2)
    assert_rows(segmented_df.groupBy("segment").count(), [(0, 25), (1, 25)])
    assert partition_counts == [5]


def test_stream_opportunity_refresh_scales_buckets_with_input_size(
    spark, bulky_dir, bucket_counts
):
    streaming.stream_opportunity_refresh(spark, bulky_dir)
    assert bucket_counts == {4}


def test_merge_delete_missing_scales_buckets_with_input_size(
    spark, bulky_dir, bucket_counts
):
    maintenance.merge_delete_missing(spark, bulky_dir)
    assert bucket_counts == {4}


def test_merge_insert_new_scales_buckets_with_input_size(
    spark, bulky_dir, bucket_counts
):
    maintenance.merge_insert_new(spark, bulky_dir)
    assert bucket_counts == {4}


def test_merge_sync_scales_buckets_with_input_size(spark, bulky_dir, bucket_counts):
    maintenance.merge_sync(spark, bulky_dir)
    assert bucket_counts == {4}
