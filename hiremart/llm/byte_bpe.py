"""Byte-level byte-pair encoding (BPE) and decoding, run as DuckDB SQL inside each Spark task.

Text is pre-tokenized into words with a regex. Each word is exploded to one row per byte, and a
recursive query joins adjacent tokens to the merge table and merges the word's leftmost lowest-rank
pair until no merges remain. Decoding joins ids to their bytes and concatenates them in order. Token
ids match tiktoken's. No shuffle is needed, and each worker caches the encoding of repeated words.

Each merge takes one recursion step, so long words, such as gene sequences, are split into short
chunks that are merged independently. A token sequence is a word's encoding if and only if every
adjacent pair stays separate when re-encoded in isolation. Only chunk boundaries therefore need
validation, and the word is re-encoded only around the invalid ones.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from hiremart.llm import batches

# Pre-tokenization regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PIECE_BYTES = 32
LONG_WORD_BYTES = 256
ROWS_PER_QUERY = 2**17

# Each row covers bytes ``start`` to ``stop`` of its word and stores the next token. A merge drops
# the pair's left row, extends its right row and updates the previous row's ``next_token``, which
# avoids a sort.
MERGE_LEFTMOST_PAIRS = """
WITH RECURSIVE state(word, start, stop, token, next_token, done) AS (
    SELECT word, start, start + 1, token, next_token, false FROM word_bytes
    UNION ALL
    SELECT s.word,
           CASE WHEN s.start = best.stop THEN best.start ELSE s.start END,
           s.stop,
           CASE WHEN s.start = best.stop THEN best.rank ELSE s.token END,
           CASE WHEN s.stop = best.start THEN best.rank ELSE s.next_token END,
           best.word IS NULL
    FROM state s
    LEFT JOIN (
        SELECT word, (pair >> 32)::INTEGER AS rank,
               ((pair >> 16) & 65535)::INTEGER AS start, (pair & 65535)::INTEGER AS stop
        FROM (
            SELECT word, min(rank * 4294967296 + start * 65536 + stop) AS pair
            FROM state JOIN merges USING (token, next_token)
            WHERE NOT done
            GROUP BY word
        )
    ) best ON s.word = best.word
    WHERE NOT s.done AND s.start IS DISTINCT FROM best.start
)
SELECT word, start, token FROM state WHERE done
"""

# In repetitive input, such as a million dashes, one invalid boundary can shift all later tokens, so
# short chunks are not enough. If the new token cannot take part in a lower-rank merge, the next
# leftmost pairs are the remaining occurrences of the same rank, so they are merged in one step.
CONTRACT_RUNS_OF_PAIRS = """
WITH RECURSIVE state(word, start, token, done) AS (
    SELECT word, start, token, false FROM word_bytes
    UNION ALL (
        WITH pairs AS (
            SELECT word, start, token,
                   lead(token) OVER along AS next_token, row_number() OVER along AS place
            FROM state WHERE NOT done
            WINDOW along AS (PARTITION BY word ORDER BY start)
        ), ranked AS (
            SELECT *, min(rank) OVER (PARTITION BY word) AS lowest
            FROM pairs LEFT JOIN merges USING (token, next_token)
        ), chosen AS (
            SELECT *,
                   place - max(CASE WHEN rank = lowest THEN 0 ELSE place END) OVER along AS in_run,
                   count(CASE WHEN rank = lowest THEN 1 END) OVER along AS in_word,
                   in_run % 2 = 1 AND (in_word = 1 OR only_later_merges) AS contracts
            FROM ranked
            WINDOW along AS (PARTITION BY word ORDER BY start ROWS UNBOUNDED PRECEDING)
        )
        SELECT word, start, CASE WHEN contracts THEN rank ELSE token END, lowest IS NULL
        FROM chosen
        QUALIFY lag(contracts) OVER (PARTITION BY word ORDER BY start) IS NOT TRUE
    )
)
SELECT word, start, token FROM state WHERE done
"""

CONCATENATE_BYTES = """
SELECT text, count(*) AS known_ids, unhex(string_agg(hex_bytes, '' ORDER BY place)) AS bytes
FROM text_ids JOIN vocabulary USING (token)
GROUP BY text
"""


class BpeVocabulary(NamedTuple):
    """A ``(token, bytes)`` vocabulary table and a table of all token pairs that can be merged."""

    vocabulary: pa.Table
    merges: pa.Table


def read_ranks(rank_file: str) -> BpeVocabulary:
    """Read a tiktoken rank file, which has one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(rank_file).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(encoded): int(rank) for encoded, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{rank_file} lacks a token for some byte.")
    merge_rules = [
        (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    ]
    left, right, merged = np.array(merge_rules, np.int32).reshape(-1, 3).T.copy()
    only_later_merges = ~np.isin(
        merged, np.r_[left[merged < left], right[merged < right]]
    )
    merges = {
        "token": left,
        "next_token": right,
        "rank": merged,
        "only_later_merges": only_later_merges,
    }
    vocabulary = {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    return BpeVocabulary(pa.table(vocabulary), pa.table(merges))


class BytePairCodec:
    """BPE column functions for a vocabulary that is loaded once and broadcast.

    The functions are row-wise: duplicate rows produce duplicate results, empty input produces empty
    output, and other columns are unchanged. Null texts and id lists are treated as empty, and texts
    are never truncated. Special tokens such as ``<|endoftext|>`` are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN
    ):
        codec = WorkerCodec(read_ranks(rank_file), pattern)
        self._codec = batches.broadcast_with_code(spark, codec)

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token ids."""
        codec = self._codec
        return batches.map_texts(
            lambda slices: map(codec.value.encode, slices), text, "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes (possibly invalid UTF-8); null if any id is null or unknown."""
        codec = self._codec

        def decode(id_lists: pa.Array) -> pa.Array:
            return codec.value.decode(id_lists)

        return arrow_udf(decode, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""
        codec = self._codec

        def round_trip(slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(codec.value.encode, slices):
                yield pa.StructArray.from_arrays(
                    [ids, codec.value.decode(ids)], ["ids", "decoded"]
                )

        return batches.map_texts(
            round_trip, text, "struct<ids: array<int>, decoded: binary>"
        )


class WorkerCodec:
    """Worker-side BPE codec that runs in-process DuckDB on the Spark task's single core."""

    def __init__(self, vocabulary: BpeVocabulary, pattern: str = SPLIT_PATTERN):
        self._vocabulary, self._merges = vocabulary
        self._pattern = regex.compile(pattern)
        self._byte_ids = self._whole_tokens(
            pa.array(bytes([n]) for n in range(256))
        ).to_numpy()
        self._word_ids = batches.WordCache(self._encode_words, pa.list_(pa.int32()))

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        conn = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        conn.from_arrow(self._merges).create("merges")
        hex_vocabulary = conn.from_arrow(self._vocabulary).project(
            "token, hex(bytes) AS hex_bytes"
        )
        hex_vocabulary.create("vocabulary")
        return conn

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._pattern.pattern != SPLIT_PATTERN:
            return self._split_and_encode(texts)
        spans = _split_at_word_starts(texts)
        return batches.concat_word_lists(spans, self._split_and_encode(spans.distinct))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        lengths = batches.list_lengths(id_lists)
        decoded = [None if length else b"" for length in lengths.tolist()]
        for batch in batches.slice_by_size(lengths, ROWS_PER_QUERY):
            ids = id_lists[batch].flatten()
            text_indices = np.repeat(
                np.arange(batch.start, batch.stop, dtype=np.int32), lengths[batch]
            )
            rows = {
                "text": text_indices,
                "place": np.arange(len(ids), dtype=np.int32),
                "token": ids,
            }
            for row in self._query(CONCATENATE_BYTES, "text_ids", rows).to_pylist():
                if row["known_ids"] == lengths[row["text"]]:
                    decoded[row["text"]] = row["bytes"]
        return pa.array(decoded, pa.binary())

    def _split_and_encode(self, texts: pa.Array) -> pa.ListArray:
        matches = map(self._pattern.findall, texts.to_numpy(zero_copy_only=False))
        words = batches.dictionary_encode_words(
            pa.array(matches, pa.list_(pa.string()))
        )
        return batches.concat_word_lists(words, self._word_ids(words.distinct))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, mapping in-vocabulary words to one token even if no merges produce it."""
        words = words.cast(pa.binary())
        token_ids = self._whole_tokens(words)
        is_token = token_ids.is_valid().to_numpy(zero_copy_only=False)
        single_tokens = batches.to_list_array(
            token_ids.drop_null(), np.ones(is_token.sum(), np.int32)
        )
        merged_tokens = self._merge(words.filter(~is_token))
        word_indices = np.concatenate(
            [np.flatnonzero(is_token), np.flatnonzero(~is_token)]
        )
        return pa.concat_arrays([single_tokens, merged_tokens]).take(
            np.argsort(word_indices)
        )

    def _whole_tokens(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(words, self._vocabulary["bytes"])
        return self._vocabulary["token"].take(indices).combine_chunks()

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Encode words in chunks, then re-encode growing windows until all boundaries are valid."""
        byte_ids = self._byte_ids[_to_byte_array(words)]
        lengths = pc.binary_length(words).to_numpy()
        word_offsets = batches.lengths_to_offsets(lengths)
        pos_in_word = batches.concat_ranges(np.zeros_like(lengths), lengths)
        chunk_starts = np.flatnonzero(pos_in_word % PIECE_BYTES == 0)
        tokens = self._contract(
            byte_ids, chunk_starts, np.diff(chunk_starts, append=word_offsets[-1])
        )
        boundaries = chunk_starts[pos_in_word[chunk_starts] > 0]
        radius = 2
        while len(boundaries := self._broken_seams(byte_ids, tokens, boundaries)):
            starts, sizes = _get_boundary_windows(
                boundaries, _find_token_boundaries(tokens), word_offsets, radius
            )
            tokens[batches.concat_ranges(starts, sizes)] = self._contract(
                byte_ids, starts, sizes
            )
            boundaries = np.setdiff1d(np.r_[starts, starts + sizes], word_offsets)
            radius = 2 * radius
        token_counts = np.diff(
            _find_token_boundaries(tokens).searchsorted(word_offsets)
        )
        return batches.to_list_array(tokens[tokens >= 0], token_counts)

    def _broken_seams(
        self, byte_ids: np.ndarray, tokens: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Return the boundaries a merge crosses when their two adjacent tokens are re-encoded."""
        token_offsets = _find_token_boundaries(tokens)
        idx = token_offsets.searchsorted(boundaries)
        starts = token_offsets[idx - 1]
        sizes = token_offsets[idx + 1] - token_offsets[idx - 1]
        reencoded = self._contract(byte_ids, starts, sizes)
        return boundaries[
            reencoded[batches.lengths_to_offsets(sizes)[:-1] + boundaries - starts] < 0
        ]

    def _contract(
        self, byte_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Encode each byte range as a word; return the token id starting at each byte, or -1."""
        offsets = batches.lengths_to_offsets(sizes)
        tokens = np.full(offsets[-1], -1, np.int32)
        is_long = sizes > LONG_WORD_BYTES
        for mask, sql in (
            (~is_long, MERGE_LEFTMOST_PAIRS),
            (is_long, CONTRACT_RUNS_OF_PAIRS),
        ):
            word_indices = np.flatnonzero(mask).astype(np.int32)
            for batch in batches.slice_by_size(sizes[word_indices], ROWS_PER_QUERY):
                batch_indices = word_indices[batch]
                rows = _build_byte_rows(
                    byte_ids, batch_indices, starts[batch_indices], sizes[batch_indices]
                )
                result = self._query(sql, "word_bytes", rows)
                word, start, token = (column.to_numpy() for column in result.columns)
                tokens[offsets[word] + start] = token
        return tokens

    def _query(self, sql: str, view_name: str, columns: dict) -> pa.Table:
        self._database.register(view_name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()


def _build_byte_rows(
    byte_ids: np.ndarray,
    word_indices: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> dict[str, np.ndarray]:
    tokens = byte_ids[batches.concat_ranges(starts, sizes)]
    next_tokens = np.roll(tokens, -1)
    next_tokens[np.cumsum(sizes) - 1] = -1
    return {
        "word": np.repeat(word_indices, sizes),
        "start": batches.concat_ranges(np.zeros_like(sizes), sizes).astype(np.int32),
        "token": tokens,
        "next_token": next_tokens,
    }


def _find_token_boundaries(tokens: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(tokens >= 0), len(tokens))


def _get_boundary_windows(
    boundaries: np.ndarray,
    token_offsets: np.ndarray,
    word_offsets: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the byte windows within ``radius`` tokens of a boundary.

    Windows are clipped to their word, and overlapping windows are merged.
    """
    token_idx = token_offsets.searchsorted(boundaries)
    word_idx = word_offsets.searchsorted(boundaries)
    starts = np.maximum(
        token_offsets.take(token_idx - radius, mode="clip"), word_offsets[word_idx - 1]
    )
    stops = np.minimum(
        token_offsets.take(token_idx + radius, mode="clip"), word_offsets[word_idx]
    )
    is_disjoint = starts[1:] >= stops[:-1]
    starts = starts[np.r_[True, is_disjoint]]
    stops = stops[np.r_[is_disjoint, True]]
    return starts, stops - starts


def _split_at_word_starts(texts: pa.Array) -> batches.EncodedWords:
    """Split texts at the last space before a word, where ``SPLIT_PATTERN`` always starts a match.

    The regex then only needs to run on the distinct spans.
    """
    data = _to_byte_array(texts)
    text_offsets = batches.lengths_to_offsets(pc.binary_length(texts).to_numpy())
    next_bytes = data[1:]
    # In UTF-8, non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    is_non_whitespace = (
        (next_bytes > 0x20) & (next_bytes != 0xC2) & (next_bytes & 0xFC != 0xE0)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(next_bytes)] = (data[:-1] == 0x20) & is_non_whitespace
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    spans = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return batches.dictionary_encode_words(
        batches.to_list_array(spans, np.diff(offsets.searchsorted(text_offsets)))
    )


def _to_byte_array(texts: pa.Array) -> np.ndarray:
    raw_texts = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(raw_texts), np.uint8)
