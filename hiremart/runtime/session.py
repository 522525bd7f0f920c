"""Spark session creation and related utilities."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Streams run a job to list each micro-batch's files, which by default uses one task per file.
FILE_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"
}

# Lets a join on (job_id, skill_id) use tables that are bucketed by job_id alone.
BUCKET_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Builds run many short jobs, so reuse generated code and reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
RECOMMENDED_SETTINGS = {
    **BUCKET_JOIN_SETTINGS,
    # Shuffled hash joins avoid a sort. AQE picks one only if every partition fits this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keeps streaming state on disk instead of on the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    **FILE_LISTING_SETTINGS,
}

# Reference count for each (session, setting) applied by an active ``default_settings`` context.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_REF_COUNTS_LOCK = Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("hiremart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _set_missing_configs(spark, RECOMMENDED_SETTINGS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    If contexts overlap, as in ``run_concurrently``, a setting is kept until the last one exits.
    """
    with _REF_COUNTS_LOCK:
        acquired = {(spark, name) for name in _set_missing_configs(spark, settings)}
        acquired |= {(spark, name) for name in settings} & _setting_ref_counts.keys()
        _setting_ref_counts.update(acquired)
    try:
        yield
    finally:
        with _REF_COUNTS_LOCK:
            _setting_ref_counts.subtract(acquired)
            for _, name in acquired:
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets one job's final tasks overlap with the start of the next. All actions finish before
    the first error is raised, so no writes are left running in the background.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records without starting Python workers."""
    rows_json = json.dumps(rows, default=lambda value: value.isoformat())
    parsed = from_json(lit(rows_json), f"array<struct<{ddl}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))


def _set_missing_configs(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing_keys:
        spark.conf.set(name, settings[name])
    return missing_keys
