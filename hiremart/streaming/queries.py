"""Backfill the streaming jobs from a dataset folder into a scratch warehouse.

Each query splits the historical rows into ``waves`` arrival-time windows, replays them in order
and returns the final table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hiremart.maintenance.change_feed import get_current_postings
from hiremart.marts.opportunity import build_snapshot
from hiremart.marts.skills import aggregate_valid_demand
from hiremart.operators.sizing import hint_if_large
from hiremart.runtime.scratch import scratch_path
from hiremart.sources.datasets import read_table, read_tables, create_scratch_warehouse
from hiremart.streaming.file_ingest import INGESTED_POSTINGS, file_ingest_job
from hiremart.streaming.inboxes import FileInbox, TableInbox, replay
from hiremart.streaming.monitoring import CHANGE_COUNTS, change_counts_job
from hiremart.streaming.postings import opportunity_refresh_job, posting_upserts_job
from hiremart.streaming.skills import (
    SKILL_TIMELINESS,
    skill_demand_job,
    skill_timeliness_job,
)
from hiremart.tables import (
    APPLIED_CHANGES,
    NEW_PAIRS,
    PAIRS,
    POSTING_CHANGES,
    POSTING_FILES,
    POSTINGS,
    SKILL_DEMAND,
    SKILLS,
    SNAPSHOT,
    Table,
)

REPLAY_WAVES = 3


def stream_file_ingest(
    spark: SparkSession, data_dir: str, waves: int = REPLAY_WAVES
) -> DataFrame:
    """Ingest each arriving posting file exactly once into a table with one row per posting."""
    inbox = FileInbox(spark, scratch_path(spark, "inbox"))
    warehouse = create_scratch_warehouse(spark, data_dir)
    files = read_table(spark, data_dir, POSTING_FILES)
    replay(warehouse, file_ingest_job(inbox.stream), {inbox: files}, waves)
    return warehouse.read(INGESTED_POSTINGS).select(
        "job_id",
        "file_name",
        "times_seen",
        "job_title_short",
        "job_posted_date",
        "salary_year_avg",
    )


def stream_posting_upserts(
    spark: SparkSession, data_dir: str, waves: int = REPLAY_WAVES
) -> DataFrame:
    """Apply the change feed to the fact table and return each posting with its last applied change."""
    changes, history = _open_replay_source(spark, data_dir, POSTING_CHANGES)
    warehouse = create_scratch_warehouse(spark, data_dir, POSTINGS)
    replay(warehouse, posting_upserts_job(changes), history, waves)
    return warehouse.read(POSTINGS).join(
        warehouse.read(APPLIED_CHANGES), "job_id", "left"
    )


def stream_opportunity_refresh(
    spark: SparkSession, data_dir: str, waves: int = REPLAY_WAVES
) -> DataFrame:
    """Refresh the opportunity snapshot after each batch of changes and return its tiers and scores."""
    changes, history = _open_replay_source(spark, data_dir, POSTING_CHANGES)
    warehouse = create_scratch_warehouse(spark, data_dir, POSTINGS)
    build_snapshot(warehouse, warehouse.read(POSTINGS), date.today())
    replay(warehouse, opportunity_refresh_job(changes), history, waves)
    return warehouse.read(SNAPSHOT).select(
        "job_id", "opportunity_tier", "opportunity_score"
    )


def stream_skill_demand(
    spark: SparkSession, data_dir: str, waves: int = REPLAY_WAVES
) -> DataFrame:
    """Update monthly skill demand for the current postings as new job-skill pairs arrive."""
    new_pairs, history = _open_replay_source(spark, data_dir, NEW_PAIRS)
    warehouse = create_scratch_warehouse(spark, data_dir)
    base_postings, changes = read_tables(spark, data_dir, POSTINGS, POSTING_CHANGES)
    current_postings = get_current_postings(base_postings, changes, warehouse.buckets)
    warehouse.store(
        {POSTINGS: current_postings, PAIRS: read_table(spark, data_dir, PAIRS)}
    )
    postings = warehouse.read(POSTINGS)
    pairs = warehouse.read(PAIRS)
    skills = read_table(spark, data_dir, SKILLS)
    warehouse.store(
        {
            SKILL_DEMAND: aggregate_valid_demand(
                hint_if_large(postings), pairs.distinct(), skills
            )
        }
    )
    replay(
        warehouse, skill_demand_job(new_pairs, postings, pairs, skills), history, waves
    )
    return warehouse.read(SKILL_DEMAND)


def stream_change_counts(
    spark: SparkSession, data_dir: str, waves: int = REPLAY_WAVES
) -> DataFrame:
    """Count distinct changes and late arrivals per operation and event-time hour."""
    changes, history = _open_replay_source(spark, data_dir, POSTING_CHANGES)
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay(warehouse, change_counts_job(changes), history, waves)
    return warehouse.read(CHANGE_COUNTS)


def stream_posting_skill_join(
    spark: SparkSession, data_dir: str, waves: int = REPLAY_WAVES
) -> DataFrame:
    """Join new postings to their skills to identify postings with late or missing skills."""
    changes, change_history = _open_replay_source(spark, data_dir, POSTING_CHANGES)
    new_pairs, pair_history = _open_replay_source(spark, data_dir, NEW_PAIRS)
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay(
        warehouse,
        skill_timeliness_job(changes, new_pairs),
        change_history | pair_history,
        waves,
    )
    return warehouse.read(SKILL_TIMELINESS)


def _open_replay_source(
    spark: SparkSession, data_dir: str, table: Table
) -> tuple[DataFrame, dict[TableInbox, DataFrame]]:
    """Create an inbox for a table and return its stream and the historical rows to replay."""
    inbox = TableInbox(spark, scratch_path(spark, "inbox"), table)
    return inbox.stream, {inbox: read_table(spark, data_dir, table)}
