from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from hiremart.maintenance import (
    consolidation,
    history,
    intake,
    queries,
    sql,
    statements,
)
from hiremart.operators.constraints import (
    ConstraintViolation,
    build_constraint_checks,
    enforce_constraints,
)
from hiremart.sources import table_files
from hiremart.tables import (
    COMPANIES,
    NEW_PAIRS,
    PAIRS,
    POSTING_CHANGES,
    POSTINGS,
    SKILLS,
    STAR_SCHEMA,
)
from tests.builders import make_change_record, create_df, create_df_from_ddl
from tests.comparison import assert_query_matches, assert_rows, query_cases
from tests.example import (
    COMPANY_ROWS,
    PAIR_ROWS,
    POSTING_ROWS,
    SKILL_ROWS,
    build_example_star,
)


@query_cases(
    (queries.apply_posting_changes, sql.CURRENT_POSTINGS),
    (queries.append_job_skills, sql.NEW_PAIR_OUTCOMES),
    (queries.append_with_next_key, sql.INSERTS_WITH_GENERATED_KEYS),
    (queries.update_where, sql.CONTRACTOR_REMOTE_UPDATE),
    (queries.delete_with_children, sql.POSTINGS_AFTER_PURGE),
    (queries.merge_sync, sql.SYNC_ACTIONS),
    (queries.merge_insert_new, sql.POSTINGS_AFTER_MERGE_INSERT),
    (queries.merge_update_matched, sql.POSTINGS_AFTER_MERGE_UPDATE),
    (queries.merge_delete_missing, sql.POSTINGS_AFTER_MERGE_DELETE),
    (queries.posting_history, sql.POSTING_VERSIONS),
    (queries.consolidate_dimensions, sql.CONSOLIDATED_REFERENCES),
)
def test_query_matches_reference_sql(spark, data_dirs, query, expected):
    assert_query_matches(spark, query, expected, data_dirs)


@pytest.fixture
def loaded(spark, warehouse):
    warehouse.store(dict(zip(STAR_SCHEMA, build_example_star(spark))))
    return warehouse


def test_posting_delete_cascades_to_pairs_unless_reinserted(spark, loaded):
    changes = [
        make_change_record(3, "insert", 6),
        make_change_record(2, "delete", 6),
        make_change_record(1, "delete", 1),
    ]
    for _ in range(2):
        with loaded.transaction() as txn:
            intake.apply_posting_changes(
                txn, create_df(spark, POSTING_CHANGES, changes)
            )
    assert_rows(loaded.read(POSTINGS).select("job_id"), [(n,) for n in range(2, 9)])
    assert_rows(loaded.read(PAIRS), PAIR_ROWS[3:])


def test_append_pairs_deduplicates_and_is_idempotent(spark, loaded):
    star = loaded.star()
    new_pairs_df = create_df(spark, NEW_PAIRS, [(7, 13), (7, 13)])
    for expected_outcome in ("appended", "already_present"):
        with loaded.transaction() as txn:
            outcomes_df = intake.append_pairs(
                txn, new_pairs_df, star.postings, star.skills
            )
        assert_rows(outcomes_df, [(7, 13, 2, expected_outcome)])
    assert_rows(loaded.read(PAIRS), [*PAIR_ROWS, (7, 13)])


def test_insert_with_duplicate_key_leaves_table_unchanged(spark, loaded):
    with pytest.raises(ConstraintViolation):
        statements.insert_rows(
            loaded, PAIRS, create_df(spark, PAIRS, [(7, 13), (1, 10)])
        )
    assert_rows(loaded.read(PAIRS), PAIR_ROWS)


def test_sequential_keys_start_at_one_and_continue_across_inserts(spark, warehouse):
    warehouse.store({COMPANIES: create_df(spark, COMPANIES, [])})
    names_df = create_df_from_ddl(spark, "company_name string", [("b",), ("a",)])
    for _ in range(2):
        statements.insert_with_sequential_keys(
            warehouse, COMPANIES, names_df, ["company_name"]
        )
    assert_rows(warehouse.read(COMPANIES), enumerate("abab", start=1))


def test_assignments_use_pre_update_values(loaded):
    swap_assignments = {
        "skill_name": col("skill_type"),
        "skill_type": col("skill_name"),
    }
    statements.update_where(
        loaded, SKILLS, col("skill_name") == "aws", swap_assignments
    )
    assert_rows(
        loaded.read(SKILLS), [*SKILL_ROWS[:2], (12, "cloud", "aws"), SKILL_ROWS[3]]
    )


def test_failed_or_rejected_update_leaves_table_unchanged(loaded):
    with pytest.raises(ValueError, match="company_id"):
        statements.update_where(loaded, COMPANIES, lit(True), {"company_id": lit(1)})
    failing_assignments = {"company_name": raise_error("no name")}
    with pytest.raises(PySparkException):
        statements.update_where(loaded, COMPANIES, lit(True), failing_assignments)
    assert_rows(loaded.read(COMPANIES), COMPANY_ROWS)


def test_sync_matches_extract_and_is_idempotent(spark, loaded):
    rows = [(1, "Acme"), (2, None), (4, "New")]
    statements.sync_to_extract(loaded, COMPANIES, create_df(spark, COMPANIES, rows))
    rerun_df = statements.sync_to_extract(
        loaded, COMPANIES, create_df(spark, COMPANIES, rows)
    )
    assert_rows(rerun_df, [(key, "UNCHANGED", None) for key, _ in rows])
    assert_rows(loaded.read(COMPANIES), rows)


@pytest.mark.parametrize(
    "rows", [[(1, "a"), (1, "a")], [(None, "a")]], ids=["repeated", "null"]
)
def test_sync_rejects_duplicate_or_null_keys(spark, loaded, rows):
    with pytest.raises(ConstraintViolation):
        statements.sync_to_extract(loaded, COMPANIES, create_df(spark, COMPANIES, rows))
    assert_rows(loaded.read(COMPANIES), COMPANY_ROWS)


def list_manifests(warehouse) -> list[str]:
    return warehouse.root.matching("manifests/*.json")


@pytest.mark.parametrize("state", ["updated", "deleted from", "compacted"])
def test_insert_rejects_existing_key_in_every_table_state(
    spark, loaded, monkeypatch, state
):
    if state == "compacted":
        monkeypatch.setattr(table_files, "MIN_FOLD_BYTES", 0)
    if state == "deleted from":
        statements.delete_where(loaded, POSTINGS, col("job_id") == 8)
        statements.insert_rows(
            loaded, POSTINGS, create_df(spark, POSTINGS, [{"job_id": 8}])
        )
    else:
        statements.update_where(
            loaded, POSTINGS, col("job_id") == 8, {"job_via": lit("web")}
        )
    manifests_before = list_manifests(loaded)
    postings_df = create_df(
        spark, POSTINGS, [{"job_id": n} for n in (1, 8, 20, 20, 21, None)]
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        statements.insert_rows(loaded, POSTINGS, postings_df)
    violation_counts = {
        reason.split()[0]: count for reason, count in exc_info.value.counts.items()
    }
    assert violation_counts == {"existing": 2, "repeated": 2, "null": 1}
    assert list_manifests(loaded) == manifests_before


def test_statements_enforce_referential_integrity(spark, loaded):
    is_first_posting = col("job_id") == 1
    match_all = lit(True)
    orphans_df = create_df(
        spark, POSTINGS, [row | {"company_id": 99} for row in POSTING_ROWS]
    )
    invalid_statements = [
        (statements.insert_rows, PAIRS, create_df(spark, PAIRS, [(999, 999)])),
        (statements.update_where, POSTINGS, is_first_posting, {"company_id": lit(99)}),
        (statements.update_rows, POSTINGS, orphans_df),
        (statements.delete_where, POSTINGS, is_first_posting),
        (statements.delete_where, COMPANIES, match_all, [POSTINGS]),
        (statements.sync_to_extract, POSTINGS, orphans_df),
        (statements.sync_to_extract, COMPANIES, create_df(spark, COMPANIES, [])),
    ]
    manifests_before = list_manifests(loaded)
    for statement, *args in invalid_statements:
        with pytest.raises(ConstraintViolation, match="foreign key"):
            statement(loaded, *args)
    assert list_manifests(loaded) == manifests_before

    statements.delete_where(loaded, COMPANIES, match_all, children=[POSTINGS, PAIRS])
    assert [df.count() for df in loaded.star()] == [0, 4, 1, 1]


def test_quarantines_invalid_rows_and_inserts_valid_rows(spark, loaded):
    pairs_df = create_df(spark, PAIRS, [(7, 13), (7, 99)])
    rule = "foreign key from bridge_job_skills to dim_skills"
    violation_counts = statements.run_with_quarantine(
        loaded, "add", statements.insert_rows, PAIRS, pairs_df
    )
    assert violation_counts == {rule: 1}
    assert_rows(loaded.read(PAIRS), [*PAIR_ROWS, (7, 13)])
    expected_rejected = [("add", PAIRS.name, rule, '{"job_id":7,"skill_id":99}')]
    assert_rows(loaded.read(statements.REJECTED_ROWS), expected_rejected)


def test_history_orders_late_arriving_change_by_event_time(spark, warehouse):
    def make_change_on_day(day: int, op: str, **values) -> dict:
        return make_change_record(
            day, op, 1, changed_at=datetime(2025, 1, day), **values
        )

    history.initialize_history(
        warehouse, create_df(spark, POSTINGS, [{"job_id": 1, "job_via": "a"}])
    )
    on_time_batch = [
        make_change_on_day(3, "update", job_via="a"),
        make_change_on_day(4, "delete"),
    ]
    for batch in (
        on_time_batch,
        [make_change_on_day(2, "update", job_via="b")] * 2,
        on_time_batch,
    ):
        manifests_before = list_manifests(warehouse)
        with warehouse.transaction() as txn:
            history.record_changes(txn, create_df(spark, POSTING_CHANGES, batch))
    assert list_manifests(warehouse) == manifests_before
    versions_df = warehouse.read(history.VERSIONS)
    day_cols = F.day("valid_from"), F.day("valid_to")
    assert_rows(
        versions_df.select("version_no", "job_via", *day_cols, "ended_by"),
        [
            (1, "a", None, 2, "update"),
            (2, "b", 2, 3, "update"),
            (3, "a", 3, 4, "delete"),
        ],
    )
    assert_rows(
        history.postings_as_of(versions_df, datetime(2025, 1, 2)).select("job_via"),
        [("b",)],
    )


def test_consolidation_preserves_key_constraints_and_is_idempotent(spark, loaded):
    statements.update_where(
        loaded, COMPANIES, lit(True), {"company_name": lit("A.c, me")}
    )
    statements.update_where(
        loaded, SKILLS, col("skill_id") > 10, {"skill_name": lit("S QL")}
    )
    for _ in range(2):
        manifests_before = list_manifests(loaded)
        consolidation.consolidate(loaded)
    assert list_manifests(loaded) == manifests_before
    assert_rows(loaded.read(consolidation.MERGED_COMPANIES), [(2, 1), (3, 1)])
    assert_rows(loaded.read(consolidation.MERGED_SKILLS), [(11, 10), (13, 10)])
    assert [df.count() for df in loaded.star()] == [1, 2, 8, 7]
    enforce_constraints(build_constraint_checks(dict(zip(STAR_SCHEMA, loaded.star()))))
