"""Streaming jobs that process new job-skill pairs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, stack, when

from hiremart.functions.dates import hour_start, timestamp_ntz_literal
from hiremart.maintenance.change_feed import INSERT_OP, deduplicate_pairs
from hiremart.marts.skills import apply_demand_deltas, aggregate_valid_demand
from hiremart.operators.sizing import hint_if_large
from hiremart.runtime.scratch import materialize
from hiremart.sources.warehouse import Draft
from hiremart.streaming.sink import StreamJob
from hiremart.tables import PAIRS, Table

HOUR = timedelta(hours=1)
INSTANT = timedelta(microseconds=1)

# Streamed pairs that have already been applied to the demand table.
STREAMED_PAIRS = Table("streamed_pairs", PAIRS.columns, key=PAIRS.key)

# First and last arrival time of each job-skill pair, per hour and micro-batch.
SKILL_OBSERVATIONS = Table(
    "monitoring.skill_sightings",
    {
        **PAIRS.columns,
        "hour": "timestamp_ntz",
        "first": "timestamp_ntz",
        "last": "timestamp_ntz",
    },
)
SKILL_TIMELINESS = Table(
    "monitoring.skill_timeliness",
    {
        "change_id": "bigint",
        "job_id": "bigint",
        "received_at": "timestamp_ntz",
        "skills_in_time": "bigint",
    },
    key=("change_id",),
)


def skill_demand_job(
    new_pairs: DataFrame,
    postings: DataFrame,
    counted_pairs: DataFrame,
    skills: DataFrame,
) -> StreamJob:
    """Build a job that incrementally adds streamed pairs to the demand table.

    ``counted_pairs`` holds the pairs the table already includes. Each pair is counted once, even
    if it is duplicated or arrives late. Pass the postings and pairs as read from the warehouse, so
    that they can be filtered to each micro-batch within their existing buckets.
    """

    def count_new_pairs(draft: Draft, batch: DataFrame) -> None:
        batch_pairs = deduplicate_pairs(PAIRS.conform(batch).dropna(), draft.buckets)
        job_ids = hint_if_large(materialize(batch_pairs.select("job_id").distinct()))

        def filter_to_batch(df: DataFrame) -> DataFrame:
            return df.join(job_ids, "job_id", "left_semi")

        seen_pairs = filter_to_batch(draft.read(STREAMED_PAIRS)).union(
            filter_to_batch(counted_pairs)
        )
        unseen_pairs = materialize(
            batch_pairs.join(hint_if_large(seen_pairs), list(PAIRS.key), "left_anti")
        )
        draft.append(STREAMED_PAIRS, unseen_pairs)
        apply_demand_deltas(
            draft,
            aggregate_valid_demand(
                hint_if_large(filter_to_batch(postings)), unseen_pairs, skills
            ),
        )

    return StreamJob(
        "skill_demand", new_pairs, count_new_pairs, creates=(STREAMED_PAIRS,)
    )


def skill_timeliness_job(changes: DataFrame, new_pairs: DataFrame) -> StreamJob:
    """Build a job that counts the distinct skills received within an hour of each posting insert.

    Spark's stream-stream join would delay output for the latest postings and drop rows older than
    the watermark. This job persists both sides in tables instead, so it can emit each posting
    immediately and update its count as more skills arrive.
    """
    inserts = changes.filter(col("op") == INSERT_OP).select(
        "change_id", "job_id", "received_at"
    )
    events = inserts.unionByName(new_pairs.dropna(), allowMissingColumns=True)
    return StreamJob(
        "skill_timeliness",
        events,
        _update_timeliness,
        creates=(SKILL_OBSERVATIONS, SKILL_TIMELINESS),
    )


def _update_timeliness(draft: Draft, batch: DataFrame) -> None:
    """Upsert counts for affected postings, reading only stored rows near the batch's time range."""
    earliest, latest = batch.agg(F.min("received_at"), F.max("received_at")).first()
    if earliest is None:
        return

    def in_batch_range(column: str, margin_hours: int) -> Column:
        return col(column).between(
            timestamp_ntz_literal(earliest - margin_hours * HOUR),
            timestamp_ntz_literal(latest + margin_hours * HOUR),
        )

    observations = (
        batch.filter(col("skill_id").isNotNull())
        .groupBy(*PAIRS.key, hour_start("received_at").alias("hour"))
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    )
    draft.append(SKILL_OBSERVATIONS, observations)
    existing_inserts = (
        draft.read(SKILL_TIMELINESS)
        .filter(in_batch_range("received_at", 1))
        .join(observations.select("job_id").distinct(), "job_id", "left_semi")
    )
    columns = ["change_id", "job_id", "received_at"]
    inserts = (
        batch.select(*columns)
        .dropna()
        .union(existing_inserts.select(*columns))
        .distinct()
    )
    observations_in_range = draft.read(SKILL_OBSERVATIONS).filter(
        in_batch_range("hour", 3)
    )
    draft.upsert(
        SKILL_TIMELINESS, _count_skills_in_time(inserts, observations_in_range)
    )


def _count_skills_in_time(inserts: DataFrame, observations: DataFrame) -> DataFrame:
    """Count the skills observed within an hour of each insert, without a range join.

    A running sum partitioned by posting and clock hour gives the count at any timestamp.
    """
    running_window = Window.partitionBy("job_id", "hour").orderBy("received_at")
    return (
        inserts.withColumns({"hour": hour_start("received_at"), "step": lit(0)})
        .unionByName(_coverage_deltas(observations), allowMissingColumns=True)
        .withColumn("skills_in_time", F.sum("step").over(running_window))
        .filter(col("change_id").isNotNull())
    )


def _coverage_deltas(observations: DataFrame) -> DataFrame:
    """Emit the start (+1) and end (-1) of each skill's coverage, per posting and clock hour.

    Observations in the same or previous hour cover the hour from its start until one hour after
    the last observation. Those in the next hour cover it from one hour before the first
    observation until its end.
    """
    shift, hour = col("shift"), col("hour")
    coverage = (
        observations.withColumn("shift", explode(lit([-1, 0, 1])))
        .groupBy(*PAIRS.key, (hour + shift * HOUR).alias("hour"))
        .agg(
            F.max(when(shift >= 0, col("last") + (HOUR + INSTANT))).alias("stops"),
            F.min(when(shift < 0, col("first") - HOUR)).alias("resumes"),
        )
    )
    deltas = stack(
        lit(3),
        *(when(col("stops").isNotNull(), hour), lit(1)),
        *(col("stops"), lit(-1)),
        *(when(col("resumes").isNotNull(), greatest("resumes", "stops")), lit(1)),
    )
    return coverage.select(
        "job_id", "hour", deltas.alias("received_at", "step")
    ).dropna()
