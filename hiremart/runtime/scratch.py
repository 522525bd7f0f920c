"""Scratch storage for intermediate results under ``spark.checkpoint.dir``.

Results are written to shared storage, so jobs can survive executor loss.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hiremart.runtime.filesystem import Location

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    directory = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if directory:
        return directory
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = Location(spark, f"file://{tempfile.gettempdir()}").child_until_exit(
        "hiremart"
    )
    spark.sparkContext.setCheckpointDir(temp_dir.uri)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, cleaned up on scope exit or, if unscoped, application exit."""
    scratch_dir = _scope.get() or _session_folder(spark, get_checkpoint_dir(spark)).uri
    return f"{scratch_dir}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context and delete it on exit.

    This keeps intermediate results from accumulating during a stream or a long build.
    """
    with _session_folder(spark, get_checkpoint_dir(spark)).temporary_child(
        "scope"
    ) as scratch_dir:
        token = _scope.set(scratch_dir.uri)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, by default in the same session.

    This truncates the lineage and gives the planner accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df``, preserving its partitions and the row order within each."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


@contextmanager
def cached(*dfs: DataFrame) -> Iterator[None]:
    """Cache DataFrames within the context. Lineage is kept, so lost partitions are recomputed."""
    for df in dfs:
        df.persist()
    try:
        yield
    finally:
        for df in dfs:
            df.unpersist()


@cache
def _session_folder(spark: SparkSession, parent_dir: str) -> Location:
    return Location(spark, parent_dir).child_until_exit("hiremart")
