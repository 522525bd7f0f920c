"""Volume and lateness metrics for the change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from hiremart.functions.dates import hour_start
from hiremart.sources.warehouse import Draft
from hiremart.streaming.sink import StreamJob
from hiremart.tables import Table

CHANGE_COUNTS = Table(
    "monitoring.change_counts",
    {
        "window_start": "timestamp_ntz",
        "op": "string",
        "changes": "bigint",
        "late_changes": "bigint",
        "last_received_at": "timestamp_ntz",
    },
    key=("window_start", "op"),
)


def change_counts_job(
    changes: DataFrame, late_threshold: timedelta = timedelta(hours=1)
) -> StreamJob:
    """Build a job that counts distinct changes and late arrivals per operation and event-time hour.

    No watermark is set, since it would drop the late changes being counted and let duplicates
    through. The state holds one ID per change, distributed evenly across executors, and is stored
    on disk under the recommended session settings.
    """
    is_late = col("received_at") - col("changed_at") > late_threshold
    counts = (
        changes.select("change_id", "op", "changed_at", "received_at")
        .dropDuplicates(["change_id"])
        .groupBy(hour_start("changed_at").alias("window_start"), "op")
        .agg(
            count("*").alias("changes"),
            count_if(is_late).alias("late_changes"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return StreamJob(
        "change_counts", counts, _upsert_counts, (CHANGE_COUNTS,), output_mode="update"
    )


def _upsert_counts(draft: Draft, updated_counts: DataFrame) -> None:
    draft.upsert(CHANGE_COUNTS, updated_counts)
