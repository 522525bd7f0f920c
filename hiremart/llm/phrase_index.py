"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document: each segment covers a few megabytes of text and stores a
posting list of positions per term. Posting lists are bounded by the segment size, even for frequent
terms, and building the index needs no shuffle. A search shuffles only the posting lists of its
query terms. Within a segment, it starts from each phrase's rarest term and intersects the remaining
lists, shortest first, after shifting them by their offsets in the phrase.

Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from hiremart.llm import batches
from hiremart.operators.joins import union_all

# ``gaps`` holds delta-encoded positions as little-endian 32-bit integers. The row with a null term
# is the segment's metadata row: ``doc_ids`` lists its documents and ``n_words`` their lengths.
INDEX_SCHEMA = "segment bigint, term string, gaps binary, doc_ids array<bigint>, n_words array<bigint>"
SEGMENT_BYTES = 8 * 2**20
# Approximate text size of each broadcast block of queries.
QUERY_BLOCK_BYTES = 4 * 2**20
CANDIDATES_PER_STEP = 2**18


class Phrases(NamedTuple):
    """Phrase ``i`` spans ``lengths[i]`` words from ``starts[i]``, in query ``queries[i]``."""

    query_ids: pa.Array
    words: batches.EncodedWords
    queries: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def write_index(
    documents: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index the terms of each ``text`` by its integer ``doc_id`` and return the stored index.

    Each row is a separate document, even if its ID is null or duplicated. A null or empty text has
    no terms, and a text is never split across segments. Other columns are ignored.
    """

    def build_segments(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_id = TaskContext.get().partitionId() << 32
        for batch in rows:
            for chunk in batches.slice_texts(batch["text"], segment_bytes):
                yield _build_inverted_index(
                    segment_id, batch["doc_id"][chunk], batch["text"][chunk]
                )
                segment_id += 1

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    options = {"compression": "zstd", "parquet.enable.dictionary": "false"}
    texts.mapInArrow(build_segments, INDEX_SCHEMA).write.options(**options).parquet(
        path
    )
    return read_index(documents.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def list_indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``n_words``, keyed by ``segment`` and ``row``."""
    entries = posexplode(arrays_zip("doc_ids", "n_words")).alias("row", "entry")
    exploded = index.filter(col("term").isNull()).select("segment", entries)
    return exploded.select(
        "segment", "row", col("entry.doc_ids").alias("doc_id"), "entry.n_words"
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    *,
    window: int | None = None,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find all matches for the ``text`` of each ``query_id``.

    A query is a single phrase or, if ``window`` is set, every sliding window of that many terms
    (the whole query if it is shorter). A phrase matches where its terms appear in order with at
    most ``slop`` intervening words in total.

    Overlapping matches of a query in a document are merged. Returns one row per merged span:
    ``segment``, ``row``, ``doc_id``, ``query_id``, and zero-based ``first_word`` and ``last_word``.
    Queries without terms match nothing, and query rows are deduplicated.
    """
    queries = queries.select("query_id", "text")
    total_bytes = queries.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_col = pmod(xxhash64("query_id", "text"), lit(num_blocks))
    return union_all(
        _search_block(
            index,
            queries.filter((block_col == block_id) & (col("text") != "")),
            window,
            slop,
        )
        for block_id in range(num_blocks)
    )


def _build_inverted_index(
    segment_id: int, doc_ids: pa.Array, texts: pa.Array
) -> pa.RecordBatch:
    words = batches.split_words(texts, batches.LOWER_CASE_ALPHANUMERIC)
    num_terms = len(words.distinct)
    postings = np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
    positions = postings.astype(np.int32)
    offsets = batches.lengths_to_offsets(
        np.bincount(words.codes, minlength=num_terms)
    ).astype(np.int32)
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(gaps.astype("<i4", copy=False)),
    ]
    posting_lists = pa.Array.from_buffers(pa.binary(), num_terms, buffers)
    docs_per_row = np.r_[len(doc_ids), np.zeros(num_terms, int)]
    return pa.record_batch(
        {
            "segment": np.full(num_terms + 1, segment_id),
            "term": pa.concat_arrays([pa.nulls(1, pa.string()), words.distinct]),
            "gaps": pa.concat_arrays([pa.nulls(1, pa.binary()), posting_lists]),
            "doc_ids": batches.to_list_array(doc_ids, docs_per_row),
            "n_words": batches.to_list_array(np.diff(words.offsets), docs_per_row),
        }
    )


def _search_block(
    index: DataFrame, queries: DataFrame, window: int | None, slop: int
) -> DataFrame:
    spark = index.sparkSession
    phrases = _extract_phrases(queries.distinct().toArrow(), window)
    broadcast_phrases = batches.broadcast_with_code(spark, phrases)
    # Terms are never empty, so the empty string is a safe join key for the metadata rows.
    terms = pa.concat_arrays([pa.array([""]), phrases.words.distinct])
    query_terms = spark.createDataFrame(pa.table({"wanted": terms}))
    join_condition = coalesce("term", lit("")) == col("wanted")

    def search_segment(rows: pa.Table) -> pa.Table:
        return _search_segment(rows, broadcast_phrases.value, slop)

    return (
        index.join(broadcast(query_terms), join_condition, "left_semi")
        .groupBy("segment")
        .applyInArrow(
            search_segment,
            f"segment bigint, row int, doc_id bigint, query_id {queries.dtypes[0][1]}, "
            "first_word bigint, last_word bigint",
        )
    )


def _extract_phrases(queries: pa.Table, window: int | None) -> Phrases:
    words = batches.split_words(
        queries["text"].combine_chunks(), batches.LOWER_CASE_ALPHANUMERIC
    )
    query_lengths = np.diff(words.offsets)
    lengths = np.minimum(query_lengths, window) if window else query_lengths
    phrase_counts = np.where(query_lengths > 0, query_lengths - lengths + 1, 0)
    query_idx = np.repeat(np.arange(len(query_lengths)), phrase_counts)
    starts = batches.concat_ranges(words.offsets[:-1], phrase_counts)
    # Deduplicate windows within a query (e.g. a table of zeros) so each is searched only once.
    dedup_keys = query_idx
    for offset in range(window or 0):
        terms = words.codes.take(starts + offset, mode="clip")
        dedup_keys = np.unique(dedup_keys << 32 | terms, return_inverse=True)[1]
    unique_idx = np.unique(dedup_keys, return_index=True)[1]
    query_idx = query_idx[unique_idx]
    starts = starts[unique_idx]
    return Phrases(
        queries["query_id"].combine_chunks(),
        words,
        query_idx,
        starts,
        lengths[query_idx],
    )


def _search_segment(rows: pa.Table, phrases: Phrases, slop: int) -> pa.Table:
    metadata = rows.filter(rows["term"].is_null())
    doc_starts = batches.lengths_to_offsets(metadata["n_words"][0].values.to_numpy())
    postings = _PostingLists(
        rows.filter(rows["term"].is_valid()), phrases.words.distinct
    )
    spans = [np.empty((2, 0), np.int64)]
    for length in np.unique(phrases.lengths).tolist():
        same_length = np.flatnonzero(phrases.lengths == length)
        for chunk in np.array_split(
            same_length, math.ceil(len(same_length) * length / CANDIDATES_PER_STEP)
        ):
            terms = phrases.words.codes[phrases.starts[chunk, None] + np.arange(length)]
            for phrase_idx, first, last in postings.occurrences(
                terms.astype(np.int64), slop
            ):
                in_same_doc = (
                    last < doc_starts[doc_starts.searchsorted(first, side="right")]
                )
                packed_spans = phrases.queries[chunk[phrase_idx]] << 32 | np.stack(
                    [first, last]
                )
                spans.append(_merge_overlaps(packed_spans[:, in_same_doc]))
    query_idx, (first, last) = np.divmod(
        _merge_overlaps(np.concatenate(spans, axis=1)), 2**32
    )
    doc_idx = doc_starts.searchsorted(first, side="right") - 1
    return pa.table(
        {
            "segment": np.full(len(doc_idx), metadata["segment"][0].as_py()),
            "row": doc_idx.astype(np.int32),
            "doc_id": metadata["doc_ids"][0].values.take(doc_idx),
            "query_id": phrases.query_ids.take(query_idx[0]),
            "first_word": first - doc_starts[doc_idx],
            "last_word": last - doc_starts[doc_idx],
        }
    )


class _PostingLists:
    """A segment's postings for the query terms, as a sorted array of ``term << 32 | position``."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array):
        terms = pc.index_in(rows["term"], vocabulary).to_numpy().astype(np.int64)
        posting_lists = rows["gaps"].take(np.argsort(terms))
        lengths = pc.binary_length(posting_lists).to_numpy() // 4
        prefix_sums = batches.lengths_to_offsets(
            np.frombuffer(b"".join(posting_lists.to_pylist()), "<i4")
        )
        bases = (np.sort(terms) << 32) - prefix_sums[
            batches.lengths_to_offsets(lengths)[:-1]
        ]
        self._entries = np.append(prefix_sums[1:] + np.repeat(bases, lengths), 2**62)
        self._starts = self._entries.searchsorted(np.arange(len(vocabulary) + 1) << 32)

    def occurrences(
        self, terms: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Match each row of ``terms`` as a phrase; yield row indices, first and last positions."""
        frequencies = np.diff(self._starts)[terms]
        rarest_first = np.argsort(frequencies, axis=1)
        min_frequencies = frequencies.min(axis=1)
        for chunk in batches.slice_by_size(
            min_frequencies * (slop + 1), CANDIDATES_PER_STEP
        ):
            phrase_idx = np.arange(chunk.start, chunk.stop)
            anchors = self._starts[terms[phrase_idx, rarest_first[phrase_idx, 0]]]
            phrase_idx = np.repeat(phrase_idx, min_frequencies[chunk])
            first = (
                self._entries[batches.concat_ranges(anchors, min_frequencies[chunk])]
                % 2**32
            )
            first -= rarest_first[phrase_idx, 0]
            for offsets in rarest_first.T[1:]:
                expected = first + offsets[phrase_idx]
                is_match = (
                    self._next(terms[phrase_idx, offsets[phrase_idx]], expected - slop)
                    <= expected + slop
                )
                phrase_idx = phrase_idx[is_match]
                first = first[is_match]
            if slop:
                yield self._in_order(terms, phrase_idx, first, slop)
            else:
                yield phrase_idx, first, first + terms.shape[1] - 1

    def _in_order(
        self,
        terms: np.ndarray,
        phrase_idx: np.ndarray,
        max_starts: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Greedily match the terms in order from each candidate start position."""
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        first = last = (max_starts[:, None] - np.arange(slop + 1)).ravel()
        is_match = self._next(terms[phrase_idx, 0], first) == first
        for offset in range(1, terms.shape[1]):
            phrase_idx = phrase_idx[is_match]
            first = first[is_match]
            last = self._next(terms[phrase_idx, offset], last[is_match] + 1)
            is_match = last <= first + offset + slop
        return phrase_idx[is_match], first[is_match], last[is_match]

    def _next(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``min_positions``, or a value past all positions."""
        entry_idx = self._entries.searchsorted(
            terms << 32 | np.maximum(min_positions, 0)
        )
        return self._entries[entry_idx] - (terms << 32)


def _merge_overlaps(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals, given as a row of starts and a row of inclusive ends."""
    first, last = spans[:, np.argsort(spans[0])]
    group_starts = np.flatnonzero(first > np.maximum.accumulate(np.r_[-1, last])[:-1])
    return np.stack([first[group_starts], np.maximum.reduceat(last, group_starts)])
