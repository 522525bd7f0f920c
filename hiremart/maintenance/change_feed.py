"""Change data capture (CDC) feed for postings.

Changes can be late, duplicated or out of order. They are ordered only by ``change_id``, and the
highest per posting wins. The ``delete`` op removes the posting; any other op carries its full row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from hiremart.functions.dates import timestamp_ntz_literal
from hiremart.operators.merge import (
    ACTION,
    DELETE,
    UPSERT,
    apply_change_set,
    latest_per_key,
)
from hiremart.operators.sizing import fits_unpacked, shuffle_partitions
from hiremart.runtime.scratch import materialize
from hiremart.tables import PAIRS, POSTINGS

INSERT_OP, DELETE_OP = "insert", "delete"


def to_change_set(changes: DataFrame) -> DataFrame:
    """Label each change with its merge action on the fact table: delete or upsert."""
    action = when(col("op") == DELETE_OP, DELETE).otherwise(UPSERT).alias(ACTION)
    return changes.select(action, "change_id", *POSTINGS.columns)


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Reduce the feed to a change set with each posting's latest change and its ``change_id``."""
    return latest_per_key(to_change_set(changes), POSTINGS.key, "change_id")


def get_current_postings(
    postings: DataFrame, changes: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Return the postings with all changes applied.

    If the warehouse's ``buckets`` is given, changes too large to broadcast are shuffled into those
    buckets, so a later write or merge into the warehouse can reuse the partitioning.
    """
    if buckets and fits_unpacked(changes):
        buckets = None
    return apply_change_set(
        postings, compute_net_changes(changes), POSTINGS.key, buckets
    )


def deduplicate_inserts(changes: DataFrame) -> DataFrame:
    """Return the feed's inserts, deduplicated by ``change_id``."""
    return changes.filter(col("op") == INSERT_OP).dropDuplicates(["change_id"])


def deduplicate_pairs(pairs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Deduplicate pairs, partitioning by ``job_id`` so a later join on it can reuse the shuffle.

    If the warehouse's ``buckets`` is given, writing the pairs there also reuses that shuffle.
    """
    num_partitions = buckets or shuffle_partitions(pairs.sparkSession)
    return pairs.repartition(num_partitions, "job_id").distinct()


def split_into_time_windows(
    timestamps_df: DataFrame, num_windows: int
) -> list[Callable[[str], Column]]:
    """Split a time range into equal windows, each a function from a column name to a predicate."""
    min_ts, max_ts = timestamps_df.toDF("at").agg(F.min("at"), F.max("at")).first()

    def in_window(index: int, col_name: str) -> Column:
        start, end = (
            timestamp_ntz_literal(min_ts + (max_ts - min_ts) * edge / num_windows)
            for edge in (index, index + 1)
        )
        return (col(col_name) <= end) & (col(col_name) > start if index else lit(True))

    return [partial(in_window, index) for index in range(num_windows)] if min_ts else []


class IncrementalBatch:
    """A batch of changes and new pairs, scoped to the part of the star schema it affects.

    Inputs are filtered to the affected postings first, so downstream work scales with the size of
    the batch rather than the warehouse.
    """

    def __init__(self, changes: DataFrame, new_pairs: DataFrame):
        self._changes = changes
        self._new_pairs = PAIRS.conform(new_pairs).dropna()
        job_ids = changes.select("job_id").union(new_pairs.select("job_id"))
        self._job_ids = materialize(job_ids.distinct())

    def touched(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose posting has a change or a new pair in this batch."""
        return df.join(self._job_ids, "job_id", "left_semi")

    def postings_after(self, postings: DataFrame) -> DataFrame:
        """Return the affected postings with the batch applied."""
        return get_current_postings(self.touched(postings), self._changes)

    def pairs_after(self, pairs: DataFrame, buckets: int | None = None) -> DataFrame:
        """Return the deduplicated union of existing and new pairs for the affected postings."""
        return deduplicate_pairs(
            self.touched(pairs).unionByName(self._new_pairs), buckets
        )
