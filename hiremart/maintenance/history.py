"""SCD Type 2 history of postings: every version with its validity interval.

A change log is also kept. A late-arriving change can split a version or make a previous no-op take
effect, so the postings affected by a batch are replayed from their initial row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, lit, struct, when

from hiremart.functions.dates import timestamp_ntz_literal
from hiremart.maintenance.change_feed import DELETE_OP
from hiremart.operators.joins import join_lookup
from hiremart.operators.merge import compute_change_set
from hiremart.operators.ordering import with_global_row_number, with_previous_non_null
from hiremart.operators.sizing import materialize_if_large, shuffle_partitions
from hiremart.runtime.scratch import materialize
from hiremart.runtime.session import BUCKET_JOIN_SETTINGS, default_settings
from hiremart.sources.warehouse import Draft, Warehouse
from hiremart.tables import POSTING_CHANGES, POSTINGS, Table

VERSIONS = Table(
    "history.posting_versions",
    {
        **POSTINGS.columns,
        "version_no": "int",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "ended_by": "string",
    },
    key=("job_id", "version_no"),
)
CHANGE_LOG = Table(
    "history.posting_changes", POSTING_CHANGES.columns, key=("job_id", "change_id")
)

# Skew threshold: a posting with more events than this is replayed across multiple tasks.
MAX_EVENTS_IN_TASK = 100_000


def initialize_history(warehouse: Warehouse, postings: DataFrame) -> None:
    """Reset the history to one version per posting, with a null (unknown) ``valid_from``."""
    null_cols = dict.fromkeys(("valid_from", "valid_to", "ended_by"), lit(None))
    with warehouse.transaction() as draft:
        draft.replace(
            VERSIONS, postings.withColumns({"version_no": lit(1), **null_cols})
        )
        draft.create(CHANGE_LOG)
        draft.clear(CHANGE_LOG)


def record_changes(draft: Draft, changes: DataFrame) -> None:
    """Ingest changes that may be late or duplicated, writing only the versions they modify."""
    job_ids = materialize(changes.select("job_id").distinct())
    logged_changes_df, stored_versions_df = (
        draft.read(table).join(job_ids, "job_id", "left_semi")
        for table in (CHANGE_LOG, VERSIONS)
    )
    logged_changes_df = materialize(logged_changes_df)
    new_changes_df = materialize(
        changes.dropDuplicates(["change_id"]).join(
            logged_changes_df, "change_id", "left_anti"
        )
    )
    if not new_changes_df.isEmpty():
        draft.append(CHANGE_LOG, new_changes_df)
        initial_versions_df = stored_versions_df.filter(col("valid_from").isNull())
        replayed_df = versions(
            initial_versions_df,
            logged_changes_df.unionByName(new_changes_df),
            draft.buckets,
        )
        with default_settings(draft.spark, BUCKET_JOIN_SETTINGS):
            draft.apply(
                VERSIONS,
                compute_change_set(stored_versions_df, replayed_df, VERSIONS.key),
            )


def versions(
    postings: DataFrame, changes: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Build posting versions by replaying already deduplicated changes, skipping no-ops.

    Postings are replayed after one shuffle, into ``buckets`` partitions if given. Skewed postings
    are range-partitioned instead, so there is no limit on the number of changes per posting.
    """
    values = struct(*POSTINGS.attributes)
    after_image = when(col("op") != DELETE_OP, values).alias("values")
    # A posting's initial row has a null ``change_id``, which sorts first.
    events = changes.select(
        "job_id", "change_id", "changed_at", after_image
    ).unionByName(
        postings.select("job_id", values.alias("values")), allowMissingColumns=True
    )
    is_skewed = (col("count") > MAX_EVENTS_IN_TASK) | col("id").isNull()
    skewed_keys_df = materialize(
        events.groupBy(col("job_id").alias("id")).count().filter(is_skewed)
    )
    num_partitions = buckets or shuffle_partitions(events.sparkSession)
    if skewed_keys_df.isEmpty():
        return _replay_by_posting(events, num_partitions)
    regular_df, skewed_df = (
        events.join(skewed_keys_df, expr("job_id <=> id"), how)
        for how in ("anti", "semi")
    )
    return _replay_by_posting(regular_df, num_partitions).union(
        _replay_in_slices(skewed_df)
    )


def postings_as_of(history: DataFrame, at: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the postings as of ``at``."""
    started = col("valid_from").isNull() | (
        col("valid_from") <= timestamp_ntz_literal(at)
    )
    not_ended = col("valid_to").isNull() | (col("valid_to") > timestamp_ntz_literal(at))
    return POSTINGS.conform(history.filter(started & not_ended))


def _replay_by_posting(events: DataFrame, num_partitions: int) -> DataFrame:
    posting_window = Window.partitionBy("job_id").orderBy("change_id")
    cumulative_window = posting_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    version_cols = {
        "version_no": count("values").over(cumulative_window),
        "valid_from": col("changed_at"),
        "valid_to": lead("changed_at").over(posting_window),
        "ended_by": lead(_event_type()).over(posting_window),
    }
    return VERSIONS.conform(
        events.repartition(num_partitions, "job_id")
        .withColumn("before", lag("values").over(posting_window))
        .filter(~col("values").eqNullSafe(col("before")))
        .withColumns(version_cols)
        .filter(col("values").isNotNull())
        .select("*", "values.*")
    )


def _replay_in_slices(events: DataFrame) -> DataFrame:
    order_cols = ["job_id", "change_id"]
    lagged_df = with_previous_non_null(
        events, ["job_id"], ["change_id"], struct("values"), "before"
    )
    changed_df = lagged_df.filter(~col("values").eqNullSafe(col("before.values"))).drop(
        "before"
    )
    numbered_events_df = with_global_row_number(changed_df, order_cols, "place")
    next_events_df = numbered_events_df.select(
        "job_id",
        (col("place") - 1).alias("place"),
        col("changed_at").alias("valid_to"),
        _event_type().alias("ended_by"),
    )
    versions_df = numbered_events_df.filter(col("values").isNotNull()).join(
        next_events_df, ["job_id", "place"], "left"
    )
    numbered_versions_df = with_global_row_number(
        versions_df.drop("place"), order_cols, "place"
    )
    offsets_df = materialize_if_large(
        numbered_versions_df.groupBy("job_id").agg(F.min("place").alias("first"))
    )
    return VERSIONS.conform(
        join_lookup(
            numbered_versions_df, offsets_df, ["job_id"], spread_by="place"
        ).selectExpr(
            "*",
            "values.*",
            "place - first + 1 AS version_no",
            "changed_at AS valid_from",
        )
    )


def _event_type() -> Column:
    return when(col("values").isNull(), "delete").otherwise("update")
