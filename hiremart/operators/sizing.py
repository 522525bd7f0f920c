"""Size-based heuristics for join strategies, partitioning and materialization."""

from __future__ import annotations

from math import ceil

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from hiremart.runtime.scratch import materialize

# This much compressed Parquet is enough to justify a separate task when converting it to text.
BYTES_PER_COSTLY_TASK = 256 * 2**10

# Approximate ratio of in-memory size to compressed Parquet size.
PARQUET_EXPANSION = 8


def plan_size_in_bytes(df: DataFrame) -> int:
    """Return the planner's size for ``df``: measured for materialized data, otherwise estimated."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the plan size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        plan_size_in_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def fits_unpacked(stored_df: DataFrame) -> bool:
    """Check whether the estimated in-memory size of stored data is within the broadcast threshold.

    The planner uses the compressed size, scaled down to the selected columns. On that basis it
    would broadcast millions of ids, and every task would probe a hash table of all of them.
    """
    threshold = _get_sql_conf(stored_df.sparkSession).autoBroadcastJoinThreshold()
    return plan_size_in_bytes(stored_df) * PARQUET_EXPANSION <= threshold


def hint_if_large(stored_df: DataFrame, strategy: str = "merge") -> DataFrame:
    """Add a join ``strategy`` hint if the in-memory size exceeds the broadcast threshold."""
    return stored_df if fits_unpacked(stored_df) else stored_df.hint(strategy)


def pin_max_split_bytes(scan_df: DataFrame) -> int:
    """Pin and return a file scan's maximum split size. Files up to this size are not split.

    Spark derives the split size from the core count. This pins that count for the session, so that
    all jobs on the scan use the same splits even as executors are added or removed.
    """
    spark = scan_df.sparkSession
    conf_key = "spark.sql.files.minPartitionNum"
    min_partitions = int(
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
    )
    spark.conf.set(conf_key, min_partitions)
    open_cost = _get_sql_conf(spark).filesOpenCostInBytes()
    file_index = scan_df._jdf.queryExecution().analyzed().relation().location()
    bytes_per_core = (
        file_index.sizeInBytes() + open_cost * _scanned_file_count(spark, file_index)
    ) // min_partitions
    return min(
        _get_sql_conf(spark).filesMaxPartitionBytes(), max(open_cost, bytes_per_core)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, which a transaction raises to its bucket count."""
    return _get_sql_conf(spark).numShufflePartitions()


def task_count(df: DataFrame, rows_per_task: int) -> int:
    """Return a task count that uses every core and averages at most ``rows_per_task`` rows each.

    Spark coalesces shuffle partitions by compressed size, which is a poor estimate of the memory
    needed to process narrow rows.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, ceil(df.count() / rows_per_task))


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize an aggregate if its estimated size exceeds the broadcast threshold.

    The planner assumes that grouping does not reduce the row count, so it would shuffle the other
    side of a join before discovering that the aggregate is small.
    """
    return df if fits_broadcast(df) else materialize(df)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan for expensive per-row work if it has too few splits to use the cores.

    A large table already has enough splits and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(num_cores, plan_size_in_bytes(df) // BYTES_PER_COSTLY_TASK)
    if target_partitions > 1 and df.rdd.getNumPartitions() * 2 <= target_partitions:
        return df.repartition(target_partitions)
    return df


def _scanned_file_count(spark: SparkSession, file_index: JavaObject) -> int:
    """Count the files that a scan opens, which excludes empty files."""
    no_filters = spark._jvm.PythonUtils.toSeq([])
    partition_dirs = file_index.listFiles(no_filters, no_filters)
    return sum(
        partition_dirs.apply(index).files().size()
        for index in range(partition_dirs.size())
    )


def _get_sql_conf(spark: SparkSession) -> JavaObject:
    """Return the session's JVM ``SQLConf``, which parses sizes such as ``10m`` into bytes."""
    return spark._jsparkSession.sessionState().conf()
