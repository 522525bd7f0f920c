"""Exact item co-occurrence counts, without enumerating each basket's item combinations.

Baskets are hash-partitioned into shards of bounded size. Each task converts a shard to an incidence
matrix and counts by matrix multiplication or bitmap intersection. Per-shard counts are then summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hiremart.operators import kernels
from hiremart.operators.joins import join_lookup
from hiremart.runtime.scratch import checkpoint_partitions, materialize
from hiremart.runtime.session import run_concurrently

# Together these bound a task's matrices to a few hundred megabytes.
BASKETS_PER_SHARD = 32_768
ITEMS_PER_TILE = 512
CANDIDATES_PER_CHUNK = 10_000


class Baskets:
    """Market baskets built from non-null integer (basket, item) id pairs; duplicates count once.

    ``count`` is the number of baskets, and ``items`` lists each ``item`` and its count of ``rows``.
    """

    def __init__(self, rows: DataFrame, basket: str, item: str):
        self._rows = rows.select(basket, item).toDF("basket", "item")
        item_counts = self._rows.groupBy("item").agg(count("*").alias("rows"))
        self.count, self.items = run_concurrently(
            rows.sparkSession,
            [
                self._rows.select("basket").distinct().count,
                lambda: materialize(item_counts),
            ],
        )

    def co_occurrences(self, min_count: int = 1) -> DataFrame:
        """Find the item pairs that co-occur in at least ``min_count`` baskets.

        Returns ``item_a < item_b``, ``baskets_both``, ``baskets_a`` and ``baskets_b``. The counts
        are the product of the incidence matrix with its transpose. With many items the product is
        tiled, and a basket is replicated only to the tile pairs that contain its items.
        """
        num_items = self._common_items(min_count).count()
        tile = _assign_partition("item", num_items, ITEMS_PER_TILE)
        tiled = self._sharded(min_count).withColumn("tile", tile)
        if num_items > ITEMS_PER_TILE:
            other_tiles = tiled.select(
                "basket", col("tile").alias("other_tile")
            ).distinct()
            tiled = tiled.join(other_tiles, "basket")
        else:
            tiled = tiled.withColumn("other_tile", tile)
        pair_counts = materialize(
            _multiply_tiles(tiled)
            .groupBy("item_a", "item_b")
            .agg(F.sum("shared").alias("baskets_both"))
            .filter(col("baskets_both") >= min_count)
        )
        item_counts = pair_counts.filter("item_a = item_b").drop("item_b")
        return (
            pair_counts.filter("item_a < item_b")
            .join(item_counts.toDF("item_a", "baskets_a"), "item_a")
            .join(item_counts.toDF("item_b", "baskets_b"), "item_b")
            .select(*pair_counts.columns, "baskets_a", "baskets_b")
        )

    def frequent_sets(self, min_count: int, max_size: int) -> DataFrame:
        """Find all itemsets of size two to ``max_size`` present in at least ``min_count`` baskets.

        Returns the sorted ``items`` and their exact number of ``baskets``. A globally frequent
        itemset meets the proportional threshold in at least one shard, so one pass generates
        candidates per shard and a second counts them in all shards (the SON algorithm: Savasere,
        Omiecinski and Navathe, 1995). Unlike MLlib's FP-growth this stops at ``max_size``, so
        recurring large baskets do not produce an exponential number of itemsets.
        """
        shards = checkpoint_partitions(_build_bitmaps(self._sharded(min_count)))
        candidates = materialize(
            _generate_candidates(shards, min_count, self.count, max_size).distinct()
        )
        return _count_candidates(shards, candidates, max_size).filter(
            col("baskets") >= min_count
        )

    def _common_items(self, min_count: int) -> DataFrame:
        return self.items.filter(col("rows") >= min_count).select("item")

    def _sharded(self, min_count: int) -> DataFrame:
        """Assign each basket to a shard, pruning items too infrequent to appear in any result."""
        frequent_items = self._common_items(min_count)
        rows = join_lookup(
            self._rows, frequent_items, ["item"], spread_by="basket", how="inner"
        )
        return rows.withColumn(
            "shard", _assign_partition("basket", self.count, BASKETS_PER_SHARD)
        )


def _multiply_tiles(tiled: DataFrame) -> DataFrame:
    """Return the non-zero entries of the co-occurrence matrix for each shard and tile pair."""

    def multiply_tile_pair(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        _, low_tile, high_tile = (part.as_py() for part in key)
        items = block["item"].to_numpy()
        tiles = block["tile"].to_numpy()
        ids, matrix = kernels.build_incidence_matrix(block["basket"].to_numpy(), items)
        low_mask = np.isin(ids, items[tiles == low_tile])
        high_mask = np.isin(ids, items[tiles == high_tile])
        # Single precision is exact for counts below 2**24, far above the size of a shard.
        product = (
            matrix[low_mask].astype(np.float32) @ matrix[high_mask].astype(np.float32).T
        )
        rows, columns = np.nonzero(
            np.triu(product) if low_tile == high_tile else product
        )
        item_a, item_b = np.sort([ids[low_mask][rows], ids[high_mask][columns]], axis=0)
        pair_counts = product[rows, columns].astype(np.int64)
        return pa.table({"item_a": item_a, "item_b": item_b, "shared": pair_counts})

    return (
        tiled.withColumn("low_tile", least("tile", "other_tile"))
        .withColumn("high_tile", greatest("tile", "other_tile"))
        .drop("other_tile")
        .groupBy("shard", "low_tile", "high_tile")
        .applyInArrow(multiply_tile_pair, "item_a bigint, item_b bigint, shared bigint")
    )


def _build_bitmaps(sharded: DataFrame) -> DataFrame:
    """Return one row per shard with its basket count, item ids and a basket bitmap per item."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        ids, matrix = kernels.build_incidence_matrix(
            shard["basket"].to_numpy(), shard["item"].to_numpy()
        )
        return pa.table(
            {
                "size": [matrix.shape[1]],
                "ids": [ids],
                "packed": [kernels.pack_bitmaps(matrix)],
            }
        )

    schema = "size bigint, ids array<bigint>, packed binary"
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def _generate_candidates(
    shards: DataFrame, min_count: int, num_baskets: int, max_size: int
) -> DataFrame:
    """Find each shard's locally frequent itemsets, scaling ``min_count`` to the shard's size."""

    def mine_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_size, items, packed in zip(*batch.columns):
                ids = items.values.to_numpy()
                local_min_count = (
                    min_count * shard_size.as_py() + num_baskets - 1
                ) // num_baskets
                bitmaps = kernels.unpack_bitmaps(packed.as_py(), len(ids))
                itemsets = list(
                    kernels.find_frequent_itemsets(
                        ids, bitmaps, local_min_count, max_size
                    )
                )
                yield pa.record_batch(
                    {"items": pa.array(itemsets, pa.list_(pa.int64()))}
                )

    return shards.mapInArrow(mine_shards, "items array<bigint>")


def _count_candidates(
    shards: DataFrame, candidates: DataFrame, max_size: int
) -> DataFrame:
    """Count the candidate itemsets across all shards, in chunks of bounded size."""
    num_candidates = candidates.count()
    # Pad each itemset to a fixed length by repeating its first item, which preserves its count.
    padded = expr(f"concat(items, array_repeat(items[0], {max_size} - size(items)))")
    chunks = candidates.groupBy(
        _assign_partition("items", num_candidates, CANDIDATES_PER_CHUNK).alias("chunk")
    ).agg(flatten(collect_list(padded)).alias("sets"))
    chunk_ids = sequence(
        lit(0), lit(_partition_count(num_candidates, CANDIDATES_PER_CHUNK) - 1)
    )

    def count_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items, packed, chunk in zip(*batch.columns):
                ids = items.values.to_numpy()
                itemsets = chunk.values.to_numpy().reshape(-1, max_size)
                counts = kernels.count_itemsets(
                    ids, kernels.unpack_bitmaps(packed.as_py(), len(ids)), itemsets
                )
                itemset_array = pa.FixedSizeListArray.from_arrays(
                    itemsets.ravel(), max_size
                )
                yield pa.record_batch(
                    {
                        "padded": itemset_array.cast(pa.list_(pa.int64())),
                        "count": counts,
                    }
                )

    shard_chunks = shards.withColumn("chunk", explode(chunk_ids))
    return (
        join_lookup(shard_chunks, chunks, ["chunk"], spread_by="packed", how="inner")
        .select("ids", "packed", "sets")
        .mapInArrow(count_support, "padded array<bigint>, count bigint")
        .groupBy("padded")
        .agg(F.sum("count").alias("baskets"))
        .select(array_distinct("padded").alias("items"), "baskets")
    )


def _partition_count(num_values: int, partition_size: int) -> int:
    return max(1, ceil(num_values / partition_size))


def _assign_partition(column: str, num_values: int, partition_size: int) -> Column:
    """Hash ``num_values`` distinct values into partitions of about ``partition_size`` each."""
    return pmod(
        xxhash64(column), lit(_partition_count(num_values, partition_size))
    ).cast("int")
