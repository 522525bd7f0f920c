"""A uniform random shuffle into shards of exact sizes.

Under a uniform permutation, the row counts sent from each input partition to each shard follow a
multivariate hypergeometric distribution. Sampling that communication matrix first, permuting each
partition, exchanging the sampled numbers of rows and permuting each shard therefore makes every
permutation equally likely (Gustedt, "Efficient Sampling of Random Permutations", 2008).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hiremart.operators.sizing import shuffle_partitions
from hiremart.runtime.scratch import materialize
from hiremart.runtime.session import create_literal_df

# Maximum entries in the broadcast matrix. Input partitions are coalesced to stay within this limit.
MATRIX_ENTRIES = 2**21
# Shards are permuted in hash buckets (cells). Each task gets about this many to balance the load.
CELLS_PER_TASK = 16


def shuffle_into_shards(df: DataFrame, shards: int, *, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous ``slot`` within that shard, both zero-based.

    Shard sizes differ by at most one row. Assignment is independent of row values, so nulls, empty
    or long texts and duplicates get no special treatment, and duplicates cannot cause skew. Input
    columns named ``shard`` or ``slot`` are replaced and all others are preserved. Empty input gives
    empty output. The result is deterministic for a given seed, input partitioning and row order.
    """
    if not 0 < shards <= MATRIX_ENTRIES:
        raise ValueError(
            f"The number of shards must be between 1 and {MATRIX_ENTRIES}."
        )
    permuted = _permute_partitions(df.coalesce(MATRIX_ENTRIES // shards), seed)
    sharded = _permute_shards(_assign_shards(permuted, shards, seed), shards, seed)
    data_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    return sharded.select(
        *(col("row")[name].alias(name) for name in data_cols), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    partition_sizes: Sequence[int], shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard, with exact row and column sums."""
    total_rows = sum(partition_sizes)
    capacity = [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]
    matrix = np.zeros((len(partition_sizes), shards), dtype=np.int64)
    for partition, num_unassigned in enumerate(partition_sizes):
        remaining_capacity = sum(capacity)
        for shard in range(shards):
            remaining_capacity -= capacity[shard]
            num_assigned = _sample_hypergeometric(
                capacity[shard], remaining_capacity, num_unassigned, rng
            )
            matrix[partition, shard] = num_assigned
            capacity[shard] -= num_assigned
            num_unassigned -= num_assigned
    return matrix


def _sample_hypergeometric(
    ngood: int, nbad: int, nsample: int, rng: np.random.Generator
) -> int:
    """Sample by inverting the CDF. NumPy's sampler rejects populations of a billion or more."""
    low = max(0, nsample - nbad)
    high = min(ngood, nsample)
    if low == high:
        return low
    mean = nsample * ngood / (ngood + nbad)
    # Truncate the tails: beyond this distance from the mean, their mass is below float64 epsilon.
    max_deviation = 10 * math.sqrt(mean) + 30
    low = max(low, int(mean - max_deviation))
    high = min(high, int(mean + max_deviation))
    counts = np.arange(low, high, dtype=np.float64)
    ratios = (
        (ngood - counts)
        * (nsample - counts)
        / ((counts + 1) * (nbad - nsample + counts + 1))
    )
    log_weights = np.concatenate([[0], np.cumsum(np.log(ratios))])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def _permute_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Number each partition's rows in random order, materialized to survive executor loss."""
    keyed = df.select(struct("*").alias("row"), rand(seed).alias("draw"))
    # The low 33 bits of monotonically_increasing_id hold the row index within the partition.
    row_idx = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return materialize(
        keyed.sortWithinPartitions("draw").select(
            "row", spark_partition_id().alias("origin"), row_idx.alias("place")
        )
    )


def _assign_shards(permuted: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each permuted partition into per-shard ranges sized by the communication matrix."""
    sizes = dict(sorted(permuted.groupBy("origin").count().collect()))
    matrix = sample_communication_matrix(
        list(sizes.values()), shards, np.random.default_rng(seed)
    )
    boundary_rows = [
        {"origin": partition_id, "run_ends": boundaries}
        for partition_id, boundaries in zip(sizes, matrix.cumsum(axis=1).tolist())
    ]
    boundaries = create_literal_df(
        permuted.sparkSession, boundary_rows, "origin int, run_ends array<bigint>"
    )
    assigned = permuted.join(broadcast(boundaries), "origin").withColumn(
        "shard", lit(0)
    )
    # Binary search for the number of ranges that end at or before the row's index.
    for bit in reversed(range((shards - 1).bit_length())):
        candidate = col("shard") + 2**bit
        past_boundary = get("run_ends", candidate - 1) <= col("place")
        assigned = assigned.withColumn(
            "shard", when(past_boundary, candidate).otherwise(col("shard"))
        )
    return assigned.drop("run_ends")


def _permute_shards(assigned: DataFrame, shards: int, seed: int) -> DataFrame:
    """Order each shard by a new random key, in buckets so no task has to hold a whole shard."""
    num_buckets = math.ceil(
        CELLS_PER_TASK * shuffle_partitions(assigned.sparkSession) / shards
    )
    num_buckets = min(num_buckets, MATRIX_ENTRIES // shards)
    keyed = assigned.withColumn("draw", xxhash64(lit(seed), "origin", "place"))
    keyed = keyed.withColumn("cell", pmod("draw", lit(num_buckets)))
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy("cell")
    ) - col("count")
    bucket_offsets = (
        keyed.groupBy("shard", "cell").count().withColumn("first_slot", rows_before)
    )
    bucket_window = Window.partitionBy("shard", "cell").orderBy(
        "draw", "origin", "place"
    )
    return keyed.join(broadcast(bucket_offsets), ["shard", "cell"]).withColumn(
        "slot", col("first_slot") + row_number().over(bucket_window) - 1
    )
