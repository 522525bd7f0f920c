from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from hiremart.marts.sql import SCORED_CURRENT_POSTINGS
from hiremart.sources.warehouse import Warehouse
from hiremart.streaming import queries, sql
from hiremart.streaming.file_ingest import (
    FILE_QUARANTINE,
    INGESTED_POSTINGS,
    file_ingest_job,
)
from hiremart.streaming.inboxes import FileInbox, TableInbox
from hiremart.streaming.monitoring import CHANGE_COUNTS, change_counts_job
from hiremart.streaming.postings import posting_upserts_job
from hiremart.streaming.skills import SKILL_TIMELINESS, skill_timeliness_job
from hiremart.tables import NEW_PAIRS, POSTING_CHANGES, POSTINGS
from tests import plain_csv
from tests.builders import make_change_record, create_df
from tests.comparison import (
    assert_query_matches,
    assert_rows,
    query_cases,
    fetch_sql_rows,
)

NOON = datetime(2025, 1, 1, 12)


@query_cases(
    (queries.stream_posting_upserts, sql.POSTINGS_WITH_LAST_CHANGE),
    (queries.stream_skill_demand, sql.CURRENT_DEMAND),
    (queries.stream_change_counts, sql.HOURLY_CHANGE_COUNTS),
    (queries.stream_posting_skill_join, sql.SKILLS_IN_TIME),
)
def test_query_matches_reference_sql(spark, data_dirs, query, expected):
    assert_query_matches(spark, query, expected, data_dirs)


def test_file_ingest_matches_reference_csv_reader(spark, data_dir):
    records = sorted(
        plain_csv.read_typed_postings(data_dir), key=lambda record: record["file_name"]
    )
    valid_records = [
        r for r in records if r["job_id"] is not None and not r["malformed_fields"]
    ]
    counts_by_job = Counter(record["job_id"] for record in valid_records)
    latest_by_job = {
        r["job_id"]: r | {"times_seen": counts_by_job[r["job_id"]]}
        for r in valid_records
    }
    result = queries.stream_file_ingest(spark, data_dir)
    assert_rows(
        result,
        [
            [record[name] for name in result.columns]
            for record in latest_by_job.values()
        ],
    )


def test_streaming_refresh_tiers_match_full_rebuild(spark, data_dir):
    rows = queries.stream_opportunity_refresh(spark, data_dir).collect()
    statement = f"SELECT job_id, opportunity_tier FROM ({SCORED_CURRENT_POSTINGS})"
    assert_rows([row[:2] for row in rows], fetch_sql_rows(statement, data_dir))
    tier_by_score = ["Low", "Low", "Medium", "High", "High"]
    assert all(
        tier_by_score[row.opportunity_score] == row.opportunity_tier for row in rows
    )


@pytest.fixture
def changes(spark, tmp_path) -> TableInbox:
    return TableInbox(spark, str(tmp_path / "changes"), POSTING_CHANGES)


class FailAfterPublish(Warehouse):
    """Warehouse that fails after publishing a batch, before Spark commits it to the checkpoint."""

    def _publish(self, txn) -> None:
        super()._publish(txn)
        if txn.progress:
            raise OSError("connection lost")


def test_batch_is_applied_exactly_once_despite_failures_before_and_after_publish(
    spark, warehouse, tmp_path
):
    inbox = FileInbox(spark, str(tmp_path / "inbox"))
    job = file_ingest_job(inbox.stream)

    def apply_batch_then_fail(txn, batch):
        job.apply_batch(txn, batch)
        raise OSError("connection lost")

    # Synthetic input files; the second record in b.csv is malformed.
    (tmp_path / "inbox/b.csv").write_text("job_id,job_title_short\n1,from b\nx,bad\n")
    with pytest.raises(StreamingQueryException):
        replace(job, apply_batch=apply_batch_then_fail).catch_up(warehouse)
    assert warehouse.read(INGESTED_POSTINGS).isEmpty()
    with pytest.raises(StreamingQueryException):
        job.catch_up(FailAfterPublish(spark, warehouse.root.uri))
    (tmp_path / "inbox/a.csv").write_text("job_id,job_title_short\n1,from a\n")
    job.catch_up(warehouse)
    ingested_df = warehouse.read(INGESTED_POSTINGS).select(
        "job_id", "job_title_short", "times_seen"
    )
    assert_rows(ingested_df, [(1, "from b", 2)])
    quarantined_df = warehouse.read(FILE_QUARANTINE).select(
        "file_name", "job_id", "reason"
    )
    assert_rows(quarantined_df, [("b.csv", "x", "malformed")])


def test_change_counts_deduplicate_change_ids_across_restart(spark, warehouse, changes):
    job = change_counts_job(changes.stream)
    first_change = make_change_record(1, "update", 1, changed_at=NOON, received_at=NOON)
    late_change = make_change_record(
        2, "update", 1, changed_at=NOON, received_at=NOON + timedelta(days=400)
    )
    changes.land(create_df(spark, POSTING_CHANGES, [first_change]))
    with pytest.raises(StreamingQueryException):
        job.catch_up(FailAfterPublish(spark, warehouse.root.uri))
    changes.land(create_df(spark, POSTING_CHANGES, [late_change, first_change]))
    job.catch_up(warehouse)
    assert_rows(
        warehouse.read(CHANGE_COUNTS),
        [(NOON, "update", 2, 1, late_change["received_at"])],
    )


def test_out_of_order_changes_do_not_override_newer_updates_or_deletes(
    spark, warehouse, changes
):
    warehouse.store(
        {POSTINGS: create_df(spark, POSTINGS, [{"job_id": 1}, {"job_id": 2}])}
    )
    query = posting_upserts_job(changes.stream).start(warehouse, every="0 seconds")
    try:
        for batch in (
            [
                make_change_record(5, "delete", 1),
                make_change_record(6, "update", 2, job_via="newer"),
            ],
            [
                make_change_record(3, "update", 1),
                make_change_record(4, "update", 2, job_via="older"),
            ],
        ):
            changes.land(create_df(spark, POSTING_CHANGES, batch))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(warehouse.read(POSTINGS).select("job_id", "job_via"), [(2, "newer")])


def test_skills_within_join_window_are_counted_regardless_of_arrival_order(
    spark, warehouse, changes, tmp_path
):
    pairs = TableInbox(spark, str(tmp_path / "pairs"), NEW_PAIRS)
    job = skill_timeliness_job(changes.stream, pairs.stream)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    pairs.land(
        create_df(
            spark, NEW_PAIRS, [(1, 10, NOON - hour), (1, 11, NOON - hour - microsecond)]
        )
    )
    job.catch_up(warehouse)
    changes.land(
        create_df(
            spark,
            POSTING_CHANGES,
            [make_change_record(7, "insert", 1, received_at=NOON)],
        )
    )
    job.catch_up(warehouse)
    assert_rows(warehouse.read(SKILL_TIMELINESS), [(7, 1, NOON, 1)])
    pairs.land(
        create_df(
            spark, NEW_PAIRS, [(1, 12, NOON + hour), (1, 13, NOON + hour + microsecond)]
        )
    )
    job.catch_up(warehouse)
    assert_rows(warehouse.read(SKILL_TIMELINESS), [(7, 1, NOON, 2)])
