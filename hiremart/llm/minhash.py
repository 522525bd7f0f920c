"""b-bit MinHash signatures of word shingles, and a Hamming join over them.

Two signatures match at each position with probability close to the texts' Jaccard similarity, so
similar texts have a small Hamming distance (Li and König, "b-Bit Minwise Hashing", 2010). If two
signatures of ``m`` chunks differ in fewer than ``m * (e + 1)`` positions, some chunk has at most
``e`` mismatches. Indexing each chunk once per combination of ``e`` ignored positions therefore
guarantees that every such pair shares a key (Norouzi, Punjani and Fleet, "Fast Search in Hamming
Space with Multi-Index Hashing", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode, substring, xxhash64

from hiremart.llm import batches
from hiremart.operators.joins import join_lookup
from hiremart.runtime.scratch import materialize

SHINGLES_PER_STEP = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and signature parameters for near-duplicate detection.

    Text is split on ASCII whitespace and compared ignoring ASCII case. Each shingle is
    ``shingle_words`` consecutive words; a shorter text forms a single shingle. Two texts are near
    duplicates if the Jaccard similarity of their shingle sets is at least ``percent / 100``.

    A signature stores ``bits`` bits (at most 16) of each minimum hash. After lowering ``percent``,
    reduce ``chunk_length`` or raise ``chunk_errors`` until ``miss_probability`` is small again.
    """

    shingle_words: int = 5
    percent: int = 80
    bits: int = 16
    chunks: int = 24
    chunk_length: int = 6
    chunk_errors: int = 1
    seed: int = 0

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which the join is guaranteed to find a pair."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at the threshold exceeds ``max_distance``."""
        similarity, size = self.percent / 100, self.length
        return sum(
            math.comb(size, errors)
            * (1 - similarity) ** errors
            * similarity ** (size - errors)
            for errors in range(self.max_distance + 1, size + 1)
        )

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )


def compute_minhash(text: Column | str, config: MinHashConfig) -> Column:
    """Return a struct of each text's ``n_shingles`` and ``signature`` (two bytes per position)."""
    rng = np.random.default_rng(config.seed)
    multipliers = rng.integers(2**32, size=(config.length, 1), dtype=np.uint32) | 1

    def compute_signatures(text_batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            counts, signatures = [], []
            for shingles in _hash_shingles(texts, config.shingle_words):
                hashes = (shingles >> 32).astype(np.uint32)
                min_hashes = np.full(config.length, 2**32 - 1, np.uint32)
                for start in range(0, len(hashes), SHINGLES_PER_STEP):
                    permuted = multipliers * hashes[start : start + SHINGLES_PER_STEP]
                    min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
                counts.append(len(shingles))
                signatures.append((min_hashes % 2**config.bits).astype("<u2").tobytes())
            yield pa.StructArray.from_arrays(
                [counts, signatures], ["n_shingles", "signature"]
            )

    return batches.map_texts(
        compute_signatures, text, "struct<n_shingles: bigint, signature: binary>"
    )


def to_signature_matrix(signatures: pa.Array, config: MinHashConfig) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
        -1, config.length
    )


def find_candidate_groups(signatures: DataFrame, config: MinHashConfig) -> DataFrame:
    """Group each ``node`` with the candidates whose ``signature`` shares an LSH key with it.

    Returns ``anchor``, ``node`` and ``shared_keys``, the number of the node's keys for which the
    anchor is the smallest node. A candidate group is an anchor plus its nodes. Any two nodes within
    ``config.max_distance`` share a group, but ``n`` similar nodes produce only ``O(n)`` rows.
    """
    # Range partitioning by key and node co-locates most keys and spreads hot keys across tasks.
    sorted_keys = (
        _build_lsh_keys(signatures, config)
        .repartitionByRange("key", "node")
        .sortWithinPartitions("key", "node")
    )
    schema = "cut_key bigint, anchor bigint, node bigint"
    anchored = materialize(sorted_keys.mapInArrow(_assign_anchors, schema))
    boundary_rows = anchored.filter("cut_key IS NOT NULL").drop("anchor")
    boundary_anchors = materialize(
        boundary_rows.groupBy("cut_key").agg(F.min("node").alias("anchor"))
    )
    return (
        anchored.filter("cut_key IS NULL")
        .unionByName(
            join_lookup(boundary_rows, boundary_anchors, ["cut_key"], spread_by="node")
        )
        .filter("anchor != node")
        .groupBy("anchor", "node")
        .agg(count("*").alias("shared_keys"))
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit hashes of each text's shingles."""
    words = batches.split_words(texts, batches.LOWER_CASE)
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    for doc_hashes in np.split(hashes, words.offsets[1:-1]):
        span = min(shingle_words, len(doc_hashes))
        shingles = doc_hashes[: len(doc_hashes) - span + 1]
        for offset in range(1, span):
            shingles = (shingles ^ shingles >> 29) * _HASH_MULTIPLIER + doc_hashes[
                offset:
            ][: len(shingles)]
        shingles = np.sort(shingles)
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def _build_lsh_keys(signatures: DataFrame, config: MinHashConfig) -> DataFrame:
    """Generate one LSH key per chunk and combination of positions that must match."""
    key_length = config.chunk_length - config.chunk_errors
    offset_exprs = [
        f"array({', '.join(str(2 * position + 1) for position in positions)})"
        for start in range(0, config.length, config.chunk_length)
        for positions in combinations(
            range(start, start + config.chunk_length), key_length
        )
    ]
    offsets = posexplode(expr(f"array({', '.join(offset_exprs)})")).alias(
        "choice", "starts"
    )
    values = [
        substring("signature", col("starts")[index], 2) for index in range(key_length)
    ]
    return signatures.select("node", "signature", offsets).select(
        xxhash64("choice", *values).alias("key"), "node"
    )


def _assign_anchors(
    sorted_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign the first node of each key as its anchor.

    A batch's first and last keys may span batches, so they are flagged in ``cut_key``.
    """
    for batch in filter(len, sorted_batches):
        keys = batch["key"].to_numpy()
        nodes = batch["node"].to_numpy()
        anchors = nodes[keys.searchsorted(keys)]
        is_interior = (keys != keys[0]) & (keys != keys[-1])
        columns = {
            "cut_key": pa.array(keys, mask=is_interior),
            "anchor": anchors,
            "node": nodes,
        }
        yield pa.record_batch(columns).filter(~is_interior | (anchors != nodes))
