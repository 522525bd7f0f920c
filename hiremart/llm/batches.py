"""Arrow helpers for processing text in size-bounded batches and caching per-word results."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 4 * 2**20
MEMO_BYTES = 40 * 2**20

# Byte translation tables for ``split_words``. Both lowercase A-Z; the second also maps
# non-alphanumeric ASCII bytes to spaces.
LOWER_CASE = bytes(range(256)).lower()
LOWER_CASE_ALPHANUMERIC = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in LOWER_CASE
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def dictionary_encode_words(word_lists: pa.ListArray) -> EncodedWords:
    encoded = word_lists.flatten().dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(list_lengths(word_lists)),
    )


def split_words(
    texts: pa.Array, translation_table: bytes | None = None
) -> EncodedWords:
    """Translate each text's bytes and split on ASCII whitespace. Null texts produce no words."""
    raw_texts = texts.cast(pa.binary()).to_pylist()
    trimmed = [
        (text or b"").translate(translation_table).strip() or None for text in raw_texts
    ]
    return dictionary_encode_words(
        pc.ascii_split_whitespace(pa.array(trimmed, pa.binary()).view(pa.string()))
    )


def concat_word_lists(
    words: EncodedWords, distinct_word_values: pa.ListArray
) -> pa.ListArray:
    """Look up each word's list of values and concatenate the lists for each text."""
    word_values = distinct_word_values.take(words.codes)
    return pa.ListArray.from_arrays(
        word_values.offsets.take(words.offsets), word_values.values
    )


class WordCache:
    """Memoize an expensive per-word function, computing it only for cache misses.

    When stored in a broadcast variable, the cache is shared by all of a job's tasks that run on
    the same Python worker.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], value_type: pa.DataType
    ):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def __call__(self, distinct: pa.Array) -> pa.Array:
        # Build the hash table on the batch (the smaller side) and probe it with the cached words.
        batch_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        words, values = self._words, self._values
        if len(uncached_words := distinct.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(words) + np.arange(
                len(uncached_words)
            )
            words = pa.concat_arrays([words, uncached_words])
            values = pa.concat_arrays([values, self._compute(uncached_words)])
        # Frequent words tend to appear early, so keep existing entries once the cache is full.
        if words.nbytes + values.nbytes <= MEMO_BYTES:
            self._words, self._values = words, values
        return values.take(cache_indices)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a package object with its class definition, which a regular broadcast omits."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_texts(
    transform: Callable[[Iterable[pa.Array]], Iterator[pa.Array]],
    text: Column | str,
    return_type: str,
) -> Column:
    """Apply ``transform`` to a text column as an Arrow UDF, yielding one array per input slice.

    Null texts are passed to ``transform`` as empty strings.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filled_batches = (texts.fill_null("") for texts in batches)
        yield from transform(
            texts[rows] for texts in filled_batches for rows in slice_texts(texts)
        )

    return arrow_udf(transform_batches, return_type)(text)


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices whose total size exceeds ``limit`` by at most their last row."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in pairwise(boundaries) if start < stop]


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
