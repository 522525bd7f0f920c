"""Group near-duplicate documents with a Hamming join, verified by exact Jaccard similarity.

1. Deduplicate identical texts into one node, identified by the smallest id.
2. Use the Hamming join to put nodes with similar signatures into candidate groups.
3. Compare each node with its best anchor. This connects most near duplicates at a cost of one
   comparison per node.
4. Within each candidate group, compare the nodes that are not yet connected, in tiles of bounded
   size. A tile emits only links that merge separate components.
5. Compute the connected components of all links to get the duplicate groups.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from hiremart.llm.minhash import (
    MinHashConfig,
    find_candidate_groups,
    to_signature_matrix,
    compute_minhash,
)
from hiremart.operators.components import connected_components
from hiremart.operators.joins import join_lookup
from hiremart.runtime.scratch import materialize
from hiremart.runtime.session import default_settings

# Target text size per block; a tile holds two. Each text counts as at least 1/1000 of a block.
BLOCK_BYTES = 2**20

# Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_duplicate_groups(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest integer ``doc_id`` in the connected component, and that
    document is marked ``kept``. Links have no false positives, and each is missed with probability
    at most ``config.miss_probability``.

    Rows with null or blank ``text`` are never linked. Rows with a null id are also unlinked, and
    are kept with a null component. Duplicate rows get identical results. Different texts sharing
    an id are merged if it is the smallest id for each of them. Long text is not truncated. Other
    columns are ignored. Empty input gives an empty result.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), unhex(sha2("text", 256)).alias("digest"), "text"
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    with default_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        with_sketch = texts.withColumn("sketch", compute_minhash("text", config))
        sketches = materialize(with_sketch.select("doc_id", "digest", "sketch.*"))
        nodes = materialize(
            sketches.filter(is_eligible)
            .groupBy("digest", "signature")
            .agg(F.min("doc_id").alias("node"))
        )
        candidate_groups = materialize(find_candidate_groups(nodes, config))
        candidates = materialize(_get_candidates(texts, nodes, candidate_groups))
        anchor_links = materialize(
            _link_to_anchors(candidate_groups, candidates, config)
        )
        tiles = _build_comparison_tiles(
            candidate_groups, candidates, anchor_links, block_bytes
        )
        links = anchor_links.union(_link_within_tiles(tiles, candidates, config))
        components = connected_components(candidates.select("node").distinct(), links)
        component_by_digest = materialize(
            nodes.join(components, "node", "left").select(
                "digest", coalesce("component", "node").alias("component")
            )
        )
    component = when(is_eligible, col("component")).otherwise(col("doc_id"))
    doc_metadata = sketches.drop("signature")
    return join_lookup(
        doc_metadata, component_by_digest, ["digest"], spread_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _get_candidates(
    texts: DataFrame, nodes: DataFrame, candidate_groups: DataFrame
) -> DataFrame:
    """Return the signature, text and text size of each node in a candidate group."""
    node_ids = candidate_groups.select(
        explode(array("anchor", "node")).alias("node")
    ).distinct()
    return (
        texts.withColumnRenamed("doc_id", "node")
        .dropDuplicates(["node", "digest"])
        .join(nodes.join(node_ids, "node", "left_semi"), ["node", "digest"])
        .select("node", "signature", col("text").cast("binary"))
        .withColumn("size", length("text"))
    )


def _link_to_anchors(
    candidate_groups: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Link each ``node`` to the ``anchor`` with the most shared keys, if they are similar."""

    def verify_pairs(*columns: pa.Array) -> pa.Array:
        left, right = (
            to_signature_matrix(signatures, config) for signatures in columns[:2]
        )
        matches = (left != right).sum(axis=1) <= config.max_distance
        for row in np.flatnonzero(matches):
            matches[row] = config.links(
                *(config.shingles(texts[row].as_py()) for texts in columns[2:])
            )
        return pa.array(matches)

    best_anchor = max_by("anchor", struct("shared_keys", bitwise_not("anchor")))
    pairs = (
        candidate_groups.groupBy("node")
        .agg(best_anchor.alias("anchor"))
        .join(candidates, "node")
    )
    anchors = candidates.drop("size").toDF("anchor", "anchor_signature", "anchor_text")
    is_near_duplicate = arrow_udf(verify_pairs, "boolean")
    return (
        join_lookup(pairs, anchors, ["anchor"], spread_by="node", how="inner")
        .filter(
            is_near_duplicate("signature", "anchor_signature", "text", "anchor_text")
        )
        .select("node", "anchor")
    )


def _build_comparison_tiles(
    candidate_groups: DataFrame,
    candidates: DataFrame,
    links: DataFrame,
    block_bytes: int,
) -> DataFrame:
    """Partition each candidate group so that any two members with different labels share a tile.

    A label is a node already known to be in the same component. Members with the group's dominant
    label go into separate blocks, which do not need to be compared with each other.
    """
    two_hop_links = join_lookup(
        links, links.toDF("anchor", "further"), ["anchor"], spread_by="node"
    )
    labels = candidates.join(two_hop_links, "node", "left").select(
        "node",
        coalesce("further", "anchor", "node").alias("label"),
        greatest("size", lit(block_bytes // 1000)).alias("weight"),
    )
    anchors = candidate_groups.select("anchor", col("anchor").alias("node")).distinct()
    members = materialize(
        candidate_groups.select("anchor", "node").union(anchors).join(labels, "node")
    )

    total_weight = F.sum("weight")
    main_weight = F.max("weight")
    isolated_weight = when(total_weight > block_bytes, main_weight).otherwise(0)
    block_layouts = materialize(
        members.groupBy("anchor", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("anchor")
        .agg(
            (total_weight > main_weight).alias("undecided"),
            when(isolated_weight > 0, max_by("label", struct("weight", "label"))).alias(
                "main_label"
            ),
            ceil((total_weight - isolated_weight) / block_bytes).alias("mixed_blocks"),
            ceil(isolated_weight / block_bytes).alias("main_blocks"),
        )
        .filter("undecided")
    )
    is_main = col("label") == col("main_label")
    n_mixed = col("mixed_blocks")
    node_hash = xxhash64("node")
    block = when(is_main, n_mixed + pmod(node_hash, "main_blocks")).otherwise(
        pmod(node_hash, n_mixed)
    )
    n_partners = when(is_main, n_mixed).otherwise(n_mixed + col("main_blocks"))
    return join_lookup(
        members, block_layouts, ["anchor"], spread_by="node", how="inner"
    ).select(
        "anchor", "node", "label", block.alias("block"), n_partners.alias("partners")
    )


def _link_within_tiles(
    tiles: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, config)

    return (
        tiles.join(candidates.drop("size"), "node")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner", "partners")
        .groupBy("anchor", "low", "high")
        .applyInArrow(find_links, "node bigint, other bigint")
    )


def _find_tile_links(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Compare a tile's two blocks, closest signatures first, skipping already connected pairs."""
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    signatures = to_signature_matrix(tile["signature"], config)
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    shingle_to_id: dict[bytes, int] = {}

    @cache
    def encode_shingles(row: int) -> set[int]:
        shingles = config.shingles(tile["text"][row].as_py())
        return {
            shingle_to_id.setdefault(shingle, len(shingle_to_id))
            for shingle in shingles
        }

    links, is_pending = [], blocks == high_block
    for row in np.flatnonzero(blocks == low_block).tolist():
        is_pending[row] = False
        candidate_rows = np.flatnonzero(is_pending & (labels != labels[row]))
        distances = (signatures[candidate_rows] != signatures[row]).sum(axis=1)
        closest = np.argsort(distances)[
            : np.count_nonzero(distances <= config.max_distance)
        ]
        for other in candidate_rows[closest].tolist():
            if labels[other] != labels[row] and config.links(
                encode_shingles(row), encode_shingles(other)
            ):
                links.append((nodes[row], nodes[other]))
                labels[labels == labels[other]] = labels[row]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T), names=["node", "other"]
    )
