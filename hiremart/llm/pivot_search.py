"""Exact top-k inner-product search over integer vectors, using a pivot table for pruning.

The table holds each vector's distance to a few dozen pivots. By the triangle inequality, the
largest difference between two rows is a lower bound on the distance between their vectors. Since
``2 dot(q, x) = |q|^2 + |x|^2 - d(q, x)^2``, this gives an upper bound on their score. Candidates
are scored in descending order of bound until no remaining bound reaches the k-th best score (Micó,
Oncina and Vidal, "A New Version of the Nearest-Neighbour Approximating and Eliminating Search
Algorithm", 1994).

Results are exact for any data. Pruning is effective for clustered vectors but saves nothing for
vectors distributed uniformly across many dimensions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from hiremart.llm.batches import to_list_array, list_lengths
from hiremart.operators.ordering import top_n_per_group
from hiremart.operators.sizing import shuffle_partitions
from hiremart.runtime.scratch import materialize

# Bounds are computed in float32 and relaxed by this relative tolerance to cover rounding error.
ROUNDING_TOLERANCE = 1e-5


class Block(NamedTuple):
    """A block of pivot table rows; ``distances`` has one row per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squared_norms: np.ndarray
    distances: np.ndarray


def quantize(embedding: Column | str, scale: int) -> Column:
    """Map each component x to ``floor(scale * x)``; return null if any is null or non-finite."""
    all_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def choose_pivots(
    vectors: DataFrame, count: int = 32, sample_size: int = 4096
) -> np.ndarray:
    """Select up to ``count`` pivots by farthest-first traversal of at most ``sample_size`` rows.

    Pivot selection affects only pruning efficiency, never the result.
    """
    sample = (
        _filter_valid_vectors(vectors)
        .orderBy(xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
    )
    points = _to_matrix(sample["vector"].combine_chunks()).astype(np.float64)
    pivot_idx = []
    min_distances = np.full(len(points), np.inf)
    while len(pivot_idx) < count and min_distances.any():
        pivot_idx.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[pivot_idx[-1]], axis=1)
        )
    return points[pivot_idx]


def build_pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Materialize each ``vec_id`` and integer ``vector`` with its ``distances`` to the pivots.

    Rows with a null ID, vector or component are dropped. Vectors of unequal length are treated as
    zero-padded. Other columns are ignored.
    """

    def compute_distances(vector_batch: pa.Array) -> pa.Array:
        points = _to_matrix(vector_batch, pivots.shape[1]).astype(np.float64)
        if (np.square(points).sum(axis=1) >= 2.0**63).any():
            raise OverflowError("Inner products of these vectors do not fit 64 bits.")
        distance_matrix = np.empty((len(points), len(pivots)), np.float32)
        for pivot_idx, pivot in enumerate(pivots):
            padded_pivot = np.pad(pivot, (0, points.shape[1] - len(pivot)))
            distance_matrix[:, pivot_idx] = np.linalg.norm(
                points - padded_pivot, axis=1
            )
        return to_list_array(distance_matrix.ravel(), np.full(len(points), len(pivots)))

    distances = arrow_udf(compute_distances, "array<float>")("vector")
    return materialize(
        _filter_valid_vectors(vectors).withColumn("distances", distances)
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    queries_per_block: int = 1024,
    candidates_per_block: int = 16384,
) -> DataFrame:
    """Find the top ``k`` candidates per query; both inputs are pivot tables with the same pivots.

    Returns ``query_id``, one-based ``rank``, ``vec_id`` and ``score``, with ties broken by smaller
    ID. Candidates with the query's own ID are excluded. If there are fewer than ``k`` candidates,
    all are returned; if either input is empty, so is the result. Rows that share an ID are
    deduplicated, keeping the highest score.

    Work is split into tiles, each pairing one query block with one candidate block. Rows are
    assigned to blocks by a hash of their ID, so frequently repeated vectors do not cause skew.
    """
    num_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    num_candidate_blocks = max(1, math.ceil(candidates.count() / candidates_per_block))
    tile_keys = ["query_block", "candidate_block"]
    # Tiles are small but CPU-intensive, so their partitions must not be coalesced by size.
    num_partitions = max(
        shuffle_partitions(queries.sparkSession), num_query_blocks, num_candidate_blocks
    )

    def assign_tiles(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return (
            df.select("vec_id", "vector", "distances")
            .withColumn(block_col, pmod(F.hash("vec_id"), lit(num_blocks)))
            .withColumn(replica_col, explode(sequence(lit(0), lit(num_replicas - 1))))
            .toDF("vec_id", "vector", "distances", block_col, replica_col)
            .repartition(num_partitions, *tile_keys)
        )

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, candidate_rows, k)

    tiled_queries = assign_tiles(
        queries, tile_keys[0], num_query_blocks, tile_keys[1], num_candidate_blocks
    )
    tiled_candidates = assign_tiles(
        candidates, tile_keys[1], num_candidate_blocks, tile_keys[0], num_query_blocks
    )
    tile_results = (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_candidates.groupBy(*tile_keys))
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint")
    )
    top_k = top_n_per_group(tile_results, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def search_block(
    queries: Block, query_idx: int, candidates: Block, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return one query's top-k IDs and scores, and the number of candidates scored."""
    query_distances = queries.distances[:, query_idx]
    lower, diffs = np.zeros((2, len(candidates.ids)), np.float32)
    for candidate_distances, query_distance in zip(
        candidates.distances, query_distances
    ):
        np.abs(np.subtract(candidate_distances, query_distance, out=diffs), out=diffs)
        np.maximum(lower, diffs, out=lower)
    lower = np.maximum(
        lower - ROUNDING_TOLERANCE * (lower + query_distances.max(initial=0)), 0
    )
    squared_norm_sums = candidates.squared_norms + queries.squared_norms[query_idx]
    score_bounds = (squared_norm_sums * (1 + ROUNDING_TOLERANCE) - np.square(lower)) / 2
    order = np.argsort(-score_bounds)
    order = order[candidates.ids[order] != queries.ids[query_idx]]
    negated_bounds = -score_bounds[order].astype(np.float64)

    ids = scores = np.empty(0, np.int64)
    num_scored = 0
    stop = len(order)
    batch_size = 2 * k
    while num_scored < stop:
        batch = order[num_scored : min(num_scored + batch_size, stop)]
        batch_scores = (
            candidates.vectors.take(batch, axis=0) @ queries.vectors[query_idx]
        ).astype(np.int64)
        meets_cutoff = batch_scores >= scores[-1] if len(ids) == k else slice(None)
        ids = np.concatenate([ids, candidates.ids[batch[meets_cutoff]]])
        ids, scores = _select_top_k(
            ids, np.concatenate([scores, batch_scores[meets_cutoff]]), k
        )
        num_scored = num_scored + len(batch)
        batch_size = min(4 * batch_size, 2048)
        if len(ids) == k:
            # A candidate whose bound equals the k-th score may still win the tie-break.
            stop = int(np.searchsorted(negated_bounds, -scores[-1], side="right"))
    return ids, scores, num_scored


def to_block(rows: pa.Table, width: int = 0) -> Block:
    vectors = _to_matrix(rows["vector"].combine_chunks(), width)
    distances = np.ascontiguousarray(_to_matrix(rows["distances"].combine_chunks()).T)
    squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1).astype(np.float32)
    return Block(rows["vec_id"].to_numpy(), vectors, squared_norms, distances)


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    results: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    if len(query_rows) and len(candidate_rows):
        width = max(
            list_lengths(table["vector"]).max()
            for table in (query_rows, candidate_rows)
        )
        queries, candidates = to_block(query_rows, width), to_block(
            candidate_rows, width
        )
        if max(queries.squared_norms.max(), candidates.squared_norms.max()) < 2**24:
            # Below this limit, every partial sum is an integer that float32 represents exactly.
            queries, candidates = (
                block._replace(vectors=block.vectors.astype(np.float32))
                for block in (queries, candidates)
            )
        for query_idx, query_id in enumerate(queries.ids.tolist()):
            top_k = search_block(queries, query_idx, candidates, k)[:2]
            if query_id in results:
                top_k = _select_top_k(
                    *np.concatenate([results[query_id], top_k], axis=1), k
                )
            results[query_id] = top_k
    rows = [
        [np.full_like(ids, query_id), ids, scores]
        for query_id, (ids, scores) in results.items()
    ]
    columns = np.concatenate([np.empty((3, 0), np.int64), *rows], axis=1)
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct IDs and their scores, in descending score order."""
    order = np.lexsort((ids, -scores))
    unique_idx = np.sort(np.unique(ids[order], return_index=True)[1])
    top_idx = order[unique_idx[:k]]
    return ids[top_idx], scores[top_idx]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return vectors.filter(is_valid).select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )


def _to_matrix(lists: pa.ListArray, min_width: int = 0) -> np.ndarray:
    lengths = list_lengths(lists)
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
