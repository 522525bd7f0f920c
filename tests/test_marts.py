from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from hiremart.maintenance.change_feed import IncrementalBatch
from hiremart.marts import flat, opportunity, queries, skills, sql
from hiremart.operators.constraints import ConstraintViolation
from hiremart.tables import (
    FLAT_MART,
    MART_SKILLS,
    MONTHS,
    NEW_PAIRS,
    POSTING_CHANGES,
    POSTINGS,
    SKILL_DEMAND,
    SKILLS_MART,
    SNAPSHOT,
    SNAPSHOT_CHANGES,
)
from tests.builders import make_change_record, create_df, write_dataset
from tests.comparison import (
    assert_matches_sql,
    assert_query_matches,
    assert_rows,
    query_cases,
)
from tests.example import (
    ANALYST,
    ENGINEER,
    PAIR_ROWS,
    POSTING_ROWS,
    SKILL_ROWS,
    get_modified_postings,
    build_example_star,
)

BUILT = date(2024, 2, 1)
REFRESHED = date(2024, 2, 2)


@query_cases(
    (queries.flat_mart, sql.FLAT_POSTINGS),
    (queries.flat_mart_update, sql.UPDATED_FLAT_POSTINGS),
    (queries.posting_skill_rows, sql.POSTING_SKILL_ROWS),
    (queries.skill_demand_monthly, sql.MONTHLY_DEMAND),
    (queries.skills_mart, sql.MONTHLY_DEMAND),
    (queries.skills_mart_update, sql.DEMAND_CHANGES),
    (queries.dim_date_month, sql.POSTING_MONTHS),
    (queries.partition_median, sql.POSTINGS_WITH_TITLE_MEDIAN),
    (queries.opportunity_score, sql.POSTING_SCORES),
    (queries.tier_distribution, sql.POSTINGS_PER_TIER),
    (queries.opportunity_snapshot, sql.INITIAL_SNAPSHOT),
    (queries.opportunity_refresh, sql.REFRESHED_SNAPSHOT),
    (queries.opportunity_change_set, sql.SNAPSHOT_CHANGES),
    (queries.reconcile_counts, sql.REFRESH_COUNTS),
    (queries.refresh_replay, sql.REPLAYED_SNAPSHOT),
    (queries.refresh_drift, sql.STALE_SNAPSHOT_ROWS),
    (queries.tier_transitions, sql.TIER_TRANSITIONS),
    (queries.refresh_tier_report, sql.TIERS_AFTER_REFRESH),
)
def test_query_matches_reference_sql(spark, data_dirs, query, expected):
    assert_query_matches(spark, query, expected, data_dirs)


def test_skill_search_reads_latest_published_mart(spark, data_dir):
    expected = sql.POSTINGS_WITH_TWO_SKILLS_AND_NO_CLOUD
    assert_query_matches(spark, queries.flat_mart_skill_search, expected, [data_dir])


def test_nested_skills_are_sorted_non_empty_and_keep_duplicate_names(spark):
    same_name_skill = (14, "sql", "programming")
    star = build_example_star(
        spark,
        skills=[*SKILL_ROWS, same_name_skill],
        pairs=[*PAIR_ROWS, (2, 14), (2, 99)],
    )
    skills_by_job = dict(
        flat.flatten(star).select("job_id", "skills_and_types").collect()
    )
    assert skills_by_job[1] == [
        ("cloud", "aws"),
        ("programming", "python"),
        ("programming", "sql"),
    ]
    assert skills_by_job[2] == [
        (None, None),
        ("programming", "sql"),
        ("programming", "sql"),
    ]
    assert skills_by_job[7] == [(None, None)]


def test_flat_mart_with_duplicate_postings_is_not_published(spark, warehouse):
    star = build_example_star(spark)
    star_with_duplicates = star._replace(companies=star.companies.union(star.companies))
    with pytest.raises(ConstraintViolation, match="one row per posting"):
        flat.build_flat_mart(warehouse, star_with_duplicates)
    assert not warehouse.has(FLAT_MART)


def test_skills_mart_is_unchanged_when_rebuild_violates_key_constraints(
    spark, warehouse
):
    def build_mart(**overrides):
        star = build_example_star(spark, **overrides)
        skills.build_skills_mart(warehouse, star.postings, star.pairs, star.skills)

    build_mart()
    with pytest.raises(ConstraintViolation, match=f"primary key of {MONTHS.name}"):
        build_mart(postings=get_modified_postings(7, job_posted_date=None))
    with pytest.raises(
        ConstraintViolation, match=f"primary key of {SKILL_DEMAND.name}"
    ):
        build_mart(pairs=[(8, 10)])
    with pytest.raises(
        ConstraintViolation, match=f"foreign key .* to {MART_SKILLS.name}"
    ):
        build_mart(skills=SKILL_ROWS[:1])
    assert [warehouse.read(table).count() for table in SKILLS_MART] == [4, 5, 8]
    assert_rows(
        warehouse.read(SKILL_DEMAND).filter("skill_id = 10"),
        [
            (10, date(2023, 1, 1), ENGINEER, 2, 1, 1, 1, 1),
            (10, date(2023, 2, 1), ENGINEER, 1, 0, 0, 0, 0),
            (10, date(2023, 12, 1), ANALYST, 1, 1, 0, 1, 1),
            (10, date(2024, 1, 1), ANALYST, 1, 0, 1, 0, 0),
        ],
    )


def test_demand_update_matches_rebuild_and_satisfies_key_constraints(spark, warehouse):
    star = build_example_star(spark)
    skills.build_skills_mart(warehouse, star.postings, star.pairs, star.skills)
    backdated_posting = POSTING_ROWS[3] | {"job_posted_date": datetime(2022, 5, 5)}
    batch = IncrementalBatch(
        create_df(
            spark,
            POSTING_CHANGES,
            [make_change_record(1, "update", **backdated_posting)],
        ),
        create_df(spark, NEW_PAIRS, [(2, 11), (2, 11), (2, 10), (2, 99)]),
    )
    with warehouse.transaction() as txn:
        skills.update_skill_demand(txn, star.postings, star.pairs, star.skills, batch)
        txn.check(*SKILLS_MART)
    assert_rows(
        warehouse.read(skills.DEMAND_CHANGES),
        [
            ("DELETE", 11, date(2023, 4, 1), ENGINEER, 1, 0, 1, 0, 0),
            ("INSERT", 11, date(2022, 5, 1), ENGINEER, 1, 0, 1, 0, 0),
            ("UPDATE", 11, date(2023, 1, 1), ENGINEER, 2, 1, 1, 1, 1),
        ],
    )
    updated_star = build_example_star(
        spark,
        postings=get_modified_postings(**backdated_posting),
        pairs=[*PAIR_ROWS, (2, 11)],
    )
    rebuilt_df = skills.aggregate_skill_demand(
        updated_star.postings, updated_star.pairs
    )
    assert_rows(warehouse.read(SKILL_DEMAND), rebuilt_df.collect())


def test_title_medians_interpolate_and_group_null_titles(spark):
    medians = opportunity.compute_title_medians(
        create_df(spark, POSTINGS, POSTING_ROWS)
    )
    assert_rows(medians, [(ENGINEER, 120_000.0), (ANALYST, 70_000.0), (None, 90_000.0)])


class TestRefresh:
    @pytest.fixture(autouse=True)
    def first_snapshot(self, spark, warehouse):
        opportunity.build_snapshot(
            warehouse, create_df(spark, POSTINGS, POSTING_ROWS), BUILT
        )

    @pytest.fixture
    def refresh(self, spark, warehouse):
        def refresh_and_get_changes(postings):
            opportunity.refresh_snapshot(
                warehouse, create_df(spark, POSTINGS, postings), REFRESHED
            )
            return warehouse.read(SNAPSHOT_CHANGES).select(
                "merge_action", "job_id", "opportunity_score", "snapshot_date"
            )

        return refresh_and_get_changes

    def test_inserts_updates_and_deletes_idempotently(self, refresh):
        updated_postings = get_modified_postings(
            2, job_work_from_home=True, job_health_insurance=True
        )
        postings = [*updated_postings[:7], POSTING_ROWS[0] | {"job_id": 9}]
        assert_rows(
            refresh(postings),
            [
                ("INSERT", 9, 4, REFRESHED),
                ("UPDATE", 2, 2, REFRESHED),
                ("DELETE", 8, 0, BUILT),
            ],
        )
        assert_rows(refresh(postings), [])

    def test_applies_median_shift_but_ignores_changes_within_tier(
        self, warehouse, refresh
    ):
        new_posting = {
            "job_id": 10,
            "job_title_short": ENGINEER,
            "salary_year_avg": 50_000.0,
        }
        changes = refresh(
            [*get_modified_postings(1, job_health_insurance=False), new_posting]
        )
        assert_rows(
            changes, [("INSERT", 10, 0, REFRESHED), ("UPDATE", 4, 2, REFRESHED)]
        )
        stale_row = warehouse.read(SNAPSHOT).filter("job_id = 1").first()
        assert (stale_row.opportunity_score, stale_row.snapshot_date) == (4, BUILT)

    def test_deletes_all_rows_when_source_is_empty(self, warehouse, refresh):
        assert refresh([]).filter("merge_action = 'DELETE'").count() == 8
        assert warehouse.read(SNAPSHOT).isEmpty()

    def test_keeps_previous_snapshot_on_failure(self, warehouse, refresh):
        with pytest.raises(ConstraintViolation):
            refresh([{"job_id": 9}, {"job_id": 9}])
        scores = warehouse.read(SNAPSHOT).select("job_id", "opportunity_score")
        assert_rows(scores, enumerate([4, 0, 0, 1, 2, 2, 1, 0], start=1))

    def test_replay_skips_already_processed_dates(self, spark, warehouse):
        postings = create_df(spark, POSTINGS, POSTING_ROWS)
        first_day, second_day, third_day = (date(2025, 1, day) for day in (2, 3, 4))
        inserts = [
            make_change_record(n, "insert", 20 + n, received_at=datetime(2025, 1, n))
            for n in (1, 2, 3)
        ]
        changes = create_df(spark, POSTING_CHANGES, inserts)
        opportunity.replay_refreshes(
            warehouse, postings, changes, [first_day, second_day]
        )
        opportunity.replay_refreshes(
            warehouse, postings, changes, [third_day, first_day]
        )
        inserted_df = (
            warehouse.read(SNAPSHOT)
            .filter("job_id > 20")
            .select("job_id", "snapshot_date")
        )
        assert_rows(inserted_df, [(21, first_day), (22, second_day), (23, third_day)])


def test_previews_show_first_stored_rows_with_all_columns(spark, data_dir):
    previews = queries.mart_previews(spark, data_dir)
    assert_matches_sql(previews.drop("row_text"), sql.MART_PREVIEW_ROWS, data_dir)
    columns = {table.name: list(table.columns) for table in (FLAT_MART, *SKILLS_MART)}
    assert {
        row.table_name: list(json.loads(row.row_text)) for row in previews.collect()
    } == columns


def test_skills_mart_files_are_sorted_by_key(spark, warehouse):
    star = build_example_star(spark)
    skills.build_skills_mart(warehouse, star.postings, star.pairs, star.skills)
    for table in (MONTHS, SKILL_DEMAND):
        for file in warehouse.read(table).inputFiles():
            keys = spark.read.parquet(file).select(*table.key).collect()
            assert keys == sorted(keys)


@pytest.mark.parametrize(
    ("job", "postings", "findings"),
    [
        (
            queries.skills_mart,
            POSTING_ROWS,
            ["dim_skills': 4", "month': 5", "monthly': 8"],
        ),
        (
            queries.skills_mart,
            get_modified_postings(7, job_posted_date=None),
            ["not published", MONTHS.name],
        ),
        (
            queries.dim_date_month,
            get_modified_postings(7, job_posted_date=None),
            ["1 postings without a date"],
        ),
        (
            queries.opportunity_snapshot,
            POSTING_ROWS,
            ["8 postings", "'Low': 5", "'High': 1"],
        ),
    ],
)
def test_jobs_report_counts_and_validation_errors(
    spark, tmp_path, job, postings, findings
):
    tables = {
        "dim_skills": SKILL_ROWS,
        POSTINGS.name: postings,
        "bridge_job_skills": PAIR_ROWS,
    }
    messages = []
    job(spark, write_dataset(tmp_path, tables), report=messages.append)
    assert len(messages) == 1 and all(finding in messages[0] for finding in findings)
