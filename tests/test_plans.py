from __future__ import annotations

from datetime import date, datetime

import pytest

from hiremart.marts.flat import flatten
from hiremart.marts.opportunity import score_postings
from hiremart.marts.skills import aggregate_skill_demand
from hiremart.operators.constraints import build_constraint_checks, enforce_constraints
from hiremart.plans import queries, sql
from hiremart.plans.audit import resume, get_run_entries, run_steps, get_pending_steps
from hiremart.plans.build import REBUILD_STEPS, Build, Step, steps_named
from hiremart.plans.incremental import (
    REJECTED_CHANGES,
    REJECTED_PAIRS,
    apply_incremental_batch,
)
from hiremart.quality.reports import marts_by_title, with_current_titles
from hiremart.sources import table_files
from hiremart.sources.csv_tables import write_csv
from hiremart.sources.deliveries import DeliveryPaths, star_to_delivery, write_delivery
from hiremart.sources.warehouse import Warehouse
from hiremart.tables import (
    FLAT_MART,
    MARTS,
    NEW_PAIRS,
    PAIRS,
    POSTING_CHANGES,
    POSTINGS,
    SKILL_DEMAND,
    SNAPSHOT,
    STAR_SCHEMA,
)
from tests.builders import make_change_record, create_df, write_dataset
from tests.comparison import assert_query_matches, assert_rows, query_cases
from tests.example import (
    COMPANY_ROWS,
    PAIR_ROWS,
    POSTING_ROWS,
    SKILL_ROWS,
    build_example_star,
)


@query_cases(
    (queries.full_build, sql.BUILD_LOG),
    (queries.delivery_build, sql.DELIVERED_MARTS_BY_TITLE),
    (queries.rerun_single_step, sql.ROW_COUNTS_AFTER_REFRESH_STEP),
    (queries.run_history, sql.RUN_HISTORY),
    (queries.step_durations, sql.MONTHLY_STEP_DURATIONS),
    (queries.row_count_regressions, sql.ROW_COUNT_REGRESSIONS),
    (queries.failure_recovery, sql.FAILURE_RECOVERIES),
)
def test_query_matches_reference_sql(spark, data_dirs, query, expected):
    assert_query_matches(spark, query, expected, data_dirs)


def succeed(build: Build) -> None:
    pass


def fail(build: Build) -> None:
    raise OSError("disk full")


def test_step_failure_is_logged_per_table_and_stops_run(warehouse):
    steps = [
        Step("bare", succeed),
        Step("uncountable", succeed, (SNAPSHOT,)),
        Step("broken", fail, (FLAT_MART, SNAPSHOT)),
        Step("skipped", succeed),
    ]
    run = run_steps(Build(warehouse), steps)
    assert (run.succeeded, run.failed_step) == (False, "broken")
    entries = get_run_entries(warehouse, run)
    assert_rows(
        entries.select(
            "step_name", "table_name", "status", "rows_affected", "error_message"
        ),
        [
            ("bare", None, "SUCCESS", None, None),
            ("uncountable", SNAPSHOT.name, "SUCCESS", None, None),
            ("broken", FLAT_MART.name, "FAILED", None, "OSError: disk full"),
            ("broken", SNAPSHOT.name, "FAILED", None, "OSError: disk full"),
        ],
    )
    for entry in entries.collect():
        assert (
            entry.duration_sec == (entry.finished_at - entry.started_at).total_seconds()
        )


def test_resume_relies_only_on_persisted_audit_log(spark, warehouse):
    steps = [Step(name, succeed) for name in "abc"]
    assert get_pending_steps(warehouse, steps) == steps
    run_steps(Build(warehouse), [steps[0], Step("b", fail), steps[2]])
    run = resume(Build(Warehouse(spark, warehouse.root.uri)), steps)
    assert_rows(get_run_entries(warehouse, run).select("step_name"), [("b",), ("c",)])
    assert not get_pending_steps(warehouse, steps)

    # Simulate a build killed after its first step, which logs no FAILED entry.
    run_steps(Build(warehouse), steps[:1])
    assert get_pending_steps(warehouse, steps) == steps[1:]


def test_unknown_step_raises_before_any_write(spark, sample_dir, tmp_path):
    with pytest.raises(ValueError, match="no step 'refresh'"):
        queries.rerun_single_step(spark, sample_dir, step="refresh", root=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_incremental_batches_match_full_rebuild(spark, warehouse):
    delivery = write_delivery(spark, star_to_delivery(build_example_star(spark)))
    assert run_steps(Build(warehouse, delivery), REBUILD_STEPS).succeeded
    new_posting = POSTING_ROWS[0] | {
        "job_id": 9,
        "job_posted_date": datetime(2025, 1, 1),
    }
    changes = [
        make_change_record(5, "insert", **new_posting),
        make_change_record(6, "delete", 2),
        make_change_record(7, "update", **POSTING_ROWS[3] | {"company_id": 99}),
        make_change_record(8, "insert", 10),
    ]
    late_change = make_change_record(1, "update", **POSTING_ROWS[1])
    new_pairs = create_df(
        spark, NEW_PAIRS, [(9, 13), (9, 13), (1, 10), (7, 10), (10, 10)]
    )
    for batch in (changes, [*changes, late_change]):
        apply_incremental_batch(
            warehouse,
            create_df(spark, POSTING_CHANGES, batch),
            new_pairs,
            date(2025, 1, 2),
        )

    star = warehouse.star()
    tier_columns = ["job_id", "opportunity_tier"]
    assert_rows(
        star.postings.select("job_id"), [(n,) for n in (1, 3, 4, 5, 6, 7, 8, 9)]
    )
    assert_rows(warehouse.read(FLAT_MART), flatten(star).collect())
    assert_rows(
        warehouse.read(SKILL_DEMAND),
        aggregate_skill_demand(star.postings, star.pairs).collect(),
    )
    assert_rows(
        warehouse.read(SNAPSHOT)[tier_columns],
        score_postings(star.postings)[tier_columns].collect(),
    )
    rejected_df = warehouse.read(REJECTED_CHANGES).select("change_id", "reason")
    assert_rows(rejected_df, [(7, "orphan"), (8, "incomplete")])
    assert_rows(warehouse.read(REJECTED_PAIRS), [("unknown_job", 10, 10, 1)])
    enforce_constraints(
        build_constraint_checks(
            {table: warehouse.read(table) for table in (*STAR_SCHEMA, *MARTS)}
        )
    )


def test_no_data_loss_across_batches_or_rebuilds(spark, warehouse):
    def apply_batch(changes: list[dict], pairs: list[tuple]) -> None:
        batch = create_df(spark, POSTING_CHANGES, changes), create_df(
            spark, NEW_PAIRS, pairs
        )
        apply_incremental_batch(warehouse, *batch, date(2025, 1, 2))

    build = Build(
        warehouse, write_delivery(spark, star_to_delivery(build_example_star(spark)))
    )
    assert run_steps(build, REBUILD_STEPS).succeeded
    insert_change = make_change_record(5, "insert", **POSTING_ROWS[0] | {"job_id": 9})
    apply_batch([make_change_record(4, "insert", 10)], [(9, 13), (9, 99)])
    apply_batch([insert_change], [])
    assert_rows(warehouse.read(PAIRS), [*PAIR_ROWS, (9, 13)])
    assert_rows(warehouse.read(FLAT_MART), flatten(warehouse.star()).collect())
    assert_rows(warehouse.read(REJECTED_PAIRS), [("unknown_skill", 9, 99, 1)])
    assert_rows(warehouse.read(REJECTED_CHANGES).select("change_id"), [(4,)])

    assert run_steps(build, REBUILD_STEPS).succeeded
    apply_batch([insert_change], [])
    assert warehouse.read(POSTINGS).count() == 9


def test_reconciliation_reports_orphan_snapshot_row(spark):
    star = build_example_star(spark, postings=POSTING_ROWS[:1])
    stale_snapshot = score_postings(create_df(spark, POSTINGS, POSTING_ROWS[:2]))
    flat_mart = flatten(star)
    demand = aggregate_skill_demand(star.postings, star.pairs)
    report = marts_by_title(
        flat_mart, demand, with_current_titles(stale_snapshot, flat_mart)
    )
    assert (None, 0, 0, 0, 0, 1) in report.collect()


def test_build_from_separate_paths_returns_reports_and_scales_bucket_count(
    spark, tmp_path, monkeypatch
):
    paths = DeliveryPaths(
        *(str(tmp_path / name) for name in ("a/x", "b/x", "c.txt", "d"))
    )
    for df, path in zip(star_to_delivery(build_example_star(spark)).values(), paths):
        write_csv(df, path)
    root = str(tmp_path / "warehouse")
    reports = run_steps(Build(Warehouse(spark, root), paths)).reports
    assert [row.source_rows for row in reports["load_schema_dw"].collect()] == [
        3,
        4,
        8,
        9,
    ]
    assert {row.table_rows for row in reports["flat_mart"].collect()} == {8}
    assert reports["skills_mart"].count() == 4 + 5 + 5
    expected_tiers = [("Low", 5, 5, 1), ("Medium", 2, 2, 2), ("High", 1, 1, 3)]
    assert reports["update_opportunity_mart"].collect() == expected_tiers

    warehouse = Warehouse(spark, root)
    initial_buckets = warehouse.buckets
    monkeypatch.setattr(table_files, "BYTES_PER_BUCKET", 200)
    assert run_steps(Build(warehouse, paths), steps_named("load_schema_dw")).succeeded
    assert Warehouse(spark, root).buckets > initial_buckets


def test_duplicate_pair_fails_full_build_at_load_step(spark, tmp_path):
    rows = COMPANY_ROWS, SKILL_ROWS, POSTING_ROWS, [*PAIR_ROWS, PAIR_ROWS[0]]
    dataset_dir = write_dataset(
        tmp_path, {table.name: r for table, r in zip(STAR_SCHEMA, rows)}
    )
    statuses = queries.full_build(spark, dataset_dir).select("step_name", "status")
    assert_rows(
        statuses, [("create_tables_dw", "SUCCESS"), ("load_schema_dw", "FAILED")]
    )


def test_failed_rerun_raises(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        queries, "steps_named", lambda name: [Step(name, fail, (SNAPSHOT,))]
    )
    with pytest.raises(OSError, match="disk full"):
        queries.rerun_single_step(spark, sample_dir)
