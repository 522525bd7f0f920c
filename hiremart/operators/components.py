"""Connected components by iterative local contraction.

Each pass partitions the edges across the cluster, merges connected nodes within each block of
edges, and produces a smaller graph of the merged nodes. Choosing roots with a newly seeded hash
shrinks even a long chain by a constant factor per pass (Lacki, Mirrokni and Wlodarczyk, "Connected
Components at Scale via Local Contractions", 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    row_number,
    xxhash64,
)

from hiremart.operators import kernels
from hiremart.operators.joins import join_lookup
from hiremart.operators.sizing import materialize_if_large
from hiremart.runtime.scratch import materialize

# With Spark's default Arrow batch size, a task holds a million edges at a time.
BATCHES_PER_BLOCK = 100
# Once contraction leaves at most this many edges, coalesce them into one block for a final pass.
LAST_BLOCK_EDGES = 100_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find components given distinct integer ``nodes`` (one column) and undirected ``edges`` (two).

    Returns ``node``, ``component`` (the lowest node id in its component) and ``component_size``.
    """
    contractions = []
    edges = materialize(edges)
    while num_edges := edges.count():
        if contractions and num_edges <= LAST_BLOCK_EDGES:
            edges = edges.coalesce(1)
        contracted = materialize(_contract(edges, seed=len(contractions)))
        contractions.append(contracted.filter("is_first").select("node", "root"))
        edges = contracted.filter("block_root != root").select("block_root", "root")

    # The smallest contractions are composed first, so the full node list is joined only once.
    roots = nodes.toDF("node").withColumn("root", col("node"))
    if contractions:
        later_roots = contractions.pop()
        for earlier_roots in reversed(contractions):
            later_roots = materialize(_update_roots(earlier_roots, later_roots))
        roots = _update_roots(roots, later_roots)

    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_lookup(
        roots, materialize_if_large(components), ["root"], spread_by="node"
    ).drop("root")


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Run one contraction pass, returning each node's per-block roots and its selected ``root``."""
    edges = edges.toDF("source", "target")
    symmetric_edges = edges.select(
        expr("stack(2, source, target, target, source) AS (source, target)")
    )
    # Range partitioning co-locates a node's edges but splits high-degree nodes across tasks.
    sorted_edges = (
        symmetric_edges.distinct()
        .orderBy("source", "target")
        .withColumn("priority", xxhash64("source", lit(seed)))
        .withColumn("target_priority", xxhash64("target", lit(seed)))
    )

    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batched(batches, BATCHES_PER_BLOCK):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(block).columns
            ]
            endpoints = np.concatenate(columns[:2])
            priorities = np.concatenate(columns[2:])
            ids, first_indices, inverse_indices = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            priority_order = np.argsort(priorities[first_indices], kind="stable")
            ids = ids[priority_order]
            ranks = np.argsort(priority_order)[inverse_indices]
            root_indices = kernels.find_component_roots(*np.split(ranks, 2), len(ids))
            yield pa.record_batch({"node": ids, "block_root": ids[root_indices]})

    # A node has one row per block it appears in, regardless of its degree.
    node_window = Window.partitionBy("node").orderBy(
        xxhash64("block_root", lit(seed)), "block_root"
    )
    return (
        sorted_edges.mapInArrow(contract_blocks, "node bigint, block_root bigint")
        .withColumn("root", first("block_root").over(node_window))
        .withColumn("is_first", row_number().over(node_window) == 1)
    )


def _update_roots(roots: DataFrame, later_roots: DataFrame) -> DataFrame:
    """Replace each root with the node that a later contraction merged it into, if any."""
    joined = join_lookup(
        roots, later_roots.toDF("root", "later_root"), ["root"], spread_by="node"
    )
    return joined.select("node", coalesce("later_root", "root").alias("root"))
