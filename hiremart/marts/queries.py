"""Jobs that build the marts from a dataset directory. Writes go to a scratch warehouse."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hiremart.functions.scoring import TIERS
from hiremart.maintenance.change_feed import IncrementalBatch, get_current_postings
from hiremart.marts import flat, opportunity, skills
from hiremart.operators.constraints import (
    ConstraintViolation,
    count_rows_by_name,
    find_key_violations,
)
from hiremart.operators.merge import ACTION, DELETE, INSERT
from hiremart.plans.build import Build, refresh_opportunity_mart
from hiremart.quality import reports
from hiremart.runtime.scratch import materialize
from hiremart.runtime.session import run_concurrently
from hiremart.sources.datasets import (
    read_star,
    read_table,
    read_tables,
    create_scratch_warehouse,
)
from hiremart.sources.warehouse import Warehouse
from hiremart.tables import (
    FLAT_MART,
    MONTHS,
    NEW_PAIRS,
    PAIRS,
    POSTING_CHANGES,
    POSTINGS,
    SKILL_DEMAND,
    SKILLS,
    SKILLS_MART,
    SNAPSHOT,
    SNAPSHOT_CHANGES,
    STAGING,
    STAR_SCHEMA,
)

# Jobs that return a DataFrame send status messages to a callback, which defaults to stderr.
Report = Callable[[str], None]
print_to_stderr: Report = partial(print, file=sys.stderr)

# Default dates for the initial snapshot, a single refresh, and a series of scheduled refreshes.
BUILD_DATE = date(2025, 1, 1)
REFRESH_DATE = date(2025, 1, 15)
REFRESH_DAYS = (date(2025, 1, 5), date(2025, 1, 10), REFRESH_DATE)


def flat_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every posting with its company and nested skills, and return that table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.register(FLAT_MART)
    flat.build_flat_mart(warehouse, read_star(spark, data_dir))
    return warehouse.read(FLAT_MART)


def flat_mart_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flat mart, then incrementally apply posting changes and new job-skill pairs."""
    warehouse = create_scratch_warehouse(spark, data_dir, *STAR_SCHEMA)
    star = warehouse.star()
    build = partial(flat.build_flat_mart, warehouse, star)
    _, batch = run_concurrently(
        spark, [build, partial(_read_incremental_batch, data_dir, star.pairs)]
    )
    with warehouse.transaction() as draft:
        flat.update_flat_mart(draft, star, batch)
    return warehouse.read(FLAT_MART)


def flat_mart_skill_search(
    spark: SparkSession,
    data_dir: str,
    wanted: Sequence[str] = ("quervel", "sarnith"),
    excluded_type: str = "cloud",
) -> DataFrame:
    """Search the flat mart for postings with all ``wanted`` skills and none of ``excluded_type``."""
    flat_mart(spark, data_dir)
    return flat.search_by_skills(spark.table(FLAT_MART.name), wanted, excluded_type)


def posting_skill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per posting and skill, keeping postings with no company or no skills."""
    return flat.posting_skill_rows(read_star(spark, data_dir))


def skill_demand_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings per skill, month and title, without validating or publishing the result."""
    return SKILL_DEMAND.conform(
        skills.aggregate_skill_demand(*read_tables(spark, data_dir, POSTINGS, PAIRS))
    )


def skills_mart(
    spark: SparkSession, data_dir: str, report: Report = print_to_stderr
) -> DataFrame:
    """Publish the skills mart, report its three tables' row counts and return the demand table.

    On a constraint violation, nothing is published; the rejected table is returned for inspection.
    """
    postings, pairs, dim_skills = read_tables(spark, data_dir, POSTINGS, PAIRS, SKILLS)
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.register(*SKILLS_MART)
    try:
        skills.build_skills_mart(warehouse, postings, pairs, dim_skills)
    except ConstraintViolation as violation:
        report(f"The skills mart was not published. {violation}")
        return skill_demand_monthly(spark, data_dir)
    row_counts = count_rows_by_name(
        {table.name: warehouse.read(table) for table in SKILLS_MART}
    )
    report(f"Published the skills mart: {row_counts}")
    return warehouse.read(SKILL_DEMAND)


def skills_mart_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the demand table, apply posting changes and new pairs, and return the change set."""
    warehouse = create_scratch_warehouse(spark, data_dir, POSTINGS, PAIRS, SKILLS)
    postings, pairs, dim_skills = map(warehouse.read, (POSTINGS, PAIRS, SKILLS))
    demand = skills.aggregate_valid_demand(postings, pairs, dim_skills)
    build = partial(warehouse.store, {SKILL_DEMAND: demand})
    with warehouse.bucket_sized_tasks():
        _, batch = run_concurrently(
            spark, [build, partial(_read_incremental_batch, data_dir, pairs)]
        )
    with warehouse.transaction() as draft:
        skills.update_skill_demand(draft, postings, pairs, dim_skills, batch)
    return warehouse.read(skills.DEMAND_CHANGES)


def dim_date_month(
    spark: SparkSession, data_dir: str, report: Report = print_to_stderr
) -> DataFrame:
    """Build the month dimension from the postings, and report how many have a null date."""
    postings = read_table(spark, data_dir, POSTINGS)
    has_date = col("job_posted_date").isNotNull()
    null_date_count = postings.filter(~has_date).count()
    if null_date_count:
        report(
            f"{null_date_count} postings without a date violate the key of {MONTHS.name}."
        )
    return skills.build_month_dimension(postings.filter(has_date))


def partition_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every posting with the exact median yearly salary for its title."""
    return opportunity.with_title_median(read_table(spark, data_dir, POSTINGS)).select(
        "job_id", "job_title_short", "salary_year_avg", "median_salary_for_title"
    )


def opportunity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four flags, the score and the tier of every posting, without publishing them."""
    scored = opportunity.score_postings(read_table(spark, data_dir, POSTINGS))
    return scored.drop(*POSTINGS.attributes, "median_salary_for_title")


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings in the High, Medium and Low opportunity tiers."""
    scored = opportunity.score_postings(read_table(spark, data_dir, POSTINGS))
    return opportunity.tier_distribution(scored)


def opportunity_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BUILD_DATE,
    report: Report = print_to_stderr,
) -> DataFrame:
    """Score and tier every posting, publish the dated snapshot and report row counts per tier."""
    warehouse = _create_snapshot_warehouse(spark, data_dir, as_of)
    warehouse.register(SNAPSHOT)
    snapshot = warehouse.read(SNAPSHOT)
    tier_counts = dict(opportunity.tier_distribution(snapshot).head(len(TIERS)))
    report(
        f"Published a snapshot of {sum(tier_counts.values())} postings: {tier_counts}"
    )
    return snapshot


def opportunity_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REFRESH_DATE
) -> DataFrame:
    """Build the snapshot, refresh it from the changed postings and return it."""
    warehouse = _create_snapshot_warehouse(spark, data_dir)
    opportunity.refresh_snapshot(
        warehouse, _read_current_postings(spark, data_dir), as_of
    )
    return warehouse.read(SNAPSHOT)


def opportunity_change_set(
    spark: SparkSession, data_dir: str, as_of: date = REFRESH_DATE
) -> DataFrame:
    """Return the rows that a refresh inserted, updated or deleted, each with its merge action."""
    warehouse = _create_snapshot_warehouse(spark, data_dir)
    scored = opportunity.score_postings(_read_current_postings(spark, data_dir))
    with warehouse.transaction() as draft:
        opportunity.merge_scores(draft, scored, as_of)
    return warehouse.read(SNAPSHOT_CHANGES)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts to reconcile the refreshed snapshot with inserts, deletes and staging."""
    warehouse = _create_snapshot_warehouse(spark, data_dir)
    previous_snapshot = warehouse.read(SNAPSHOT)
    opportunity.refresh_snapshot(
        warehouse, _read_current_postings(spark, data_dir), REFRESH_DATE
    )
    changes = warehouse.read(SNAPSHOT_CHANGES)
    return reports.row_counts_wide(
        previous_row_count=previous_snapshot,
        inserted_rows=changes.filter(col(ACTION) == INSERT),
        deleted_rows=changes.filter(col(ACTION) == DELETE),
        staging_row_count=warehouse.read(STAGING),
        mart_row_count=warehouse.read(SNAPSHOT),
    )


def refresh_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh step on the changed postings, and return the snapshot's counts per tier."""
    warehouse = _create_snapshot_warehouse(spark, data_dir)
    warehouse.store({POSTINGS: _read_current_postings(spark, data_dir)})
    return refresh_opportunity_mart(Build(warehouse, as_of=REFRESH_DATE))


def mart_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and preview the flat and skills marts from rows that satisfy their key constraints."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    star = skills.filter_valid_star(read_star(spark, data_dir), warehouse.buckets)
    warehouse.store({PAIRS: star.pairs})
    star = star._replace(pairs=warehouse.read(PAIRS))
    builds = [
        partial(flat.build_flat_mart, warehouse, star),
        partial(
            skills.build_skills_mart, warehouse, star.postings, star.pairs, star.skills
        ),
    ]
    run_concurrently(spark, builds)
    return reports.mart_previews(warehouse)


def refresh_replay(
    spark: SparkSession, data_dir: str, days: Sequence[date] = REFRESH_DAYS
) -> DataFrame:
    """Backfill scheduled refreshes in date order and return the scores of the last snapshot."""
    warehouse = _create_snapshot_warehouse(spark, data_dir)
    postings, changes = read_tables(spark, data_dir, POSTINGS, POSTING_CHANGES)
    opportunity.replay_refreshes(warehouse, postings, changes, days)
    return warehouse.read(SNAPSHOT).select(
        "job_id",
        "salary_year_avg",
        "opportunity_score",
        "opportunity_tier",
        "snapshot_date",
    )


def refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that a refresh would leave stale, to help decide when to rebuild."""
    return opportunity.find_stale_rows(*_score_before_and_after(spark, data_dir))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tier transitions in a refresh, and those caused only by a shift in the median."""
    changes = read_table(spark, data_dir, POSTING_CHANGES)
    return opportunity.tier_transitions(
        *_score_before_and_after(spark, data_dir), changes
    )


def _read_incremental_batch(
    data_dir: str, existing_pairs: DataFrame
) -> IncrementalBatch:
    """Read the dataset's incremental batch, treating duplicate bridge pairs as redelivered.

    The bridge table was written without the load-time key check, so it runs here once, within each
    bucket and concurrently with the initial build. The update only receives the duplicates found.
    """
    batch_tables = read_tables(
        existing_pairs.sparkSession, data_dir, POSTING_CHANGES, NEW_PAIRS
    )
    duplicate_pairs = materialize(
        PAIRS.conform(find_key_violations(existing_pairs, PAIRS.key))
    )
    return IncrementalBatch(
        batch_tables[0], PAIRS.conform(batch_tables[1]).union(duplicate_pairs)
    )


def _read_current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_postings(
        *read_tables(spark, data_dir, POSTINGS, POSTING_CHANGES)
    )


def _create_snapshot_warehouse(
    spark: SparkSession, data_dir: str, as_of: date = BUILD_DATE
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir)
    opportunity.build_snapshot(warehouse, read_table(spark, data_dir, POSTINGS), as_of)
    return warehouse


def _score_before_and_after(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    versions = (
        read_table(spark, data_dir, POSTINGS),
        _read_current_postings(spark, data_dir),
    )
    return run_concurrently(
        spark, [partial(opportunity.score_postings, postings) for postings in versions]
    )
