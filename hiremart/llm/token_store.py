"""Store a corpus as one stream of token ids, in binary files that support random access.

A store is a directory of data files (see ``dac``) and a Parquet ``manifest`` of each file's offset
in the stream. Every task attempt writes unique file names, and only the attempt that Spark commits
is recorded in the manifest, so failed or retried tasks cannot corrupt a store.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, xxhash64
from tokenizers import Tokenizer

from hiremart.llm import batches, dac
from hiremart.operators.sizing import shuffle_partitions
from hiremart.runtime.filesystem import Location
from hiremart.runtime.scratch import materialize

MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint"
TOKEN_IDS_TYPE = pa.list_(pa.int32())
TOKENS_PER_FILE = 2**22
WORDS_PER_CALL = 128


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    word_by_word: bool = False,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and store the ids in ascending ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. Special tokens are neither added nor
    recognized. Set ``word_by_word`` for a tokenizer that drops whitespace: each distinct word is
    then tokenized only once, which produces the same ids several times faster.

    A null or empty text is stored as ``end_id`` alone, and a document is never split across files.
    Null ids sort first. Rows with duplicate ids are all stored, ordered by a hash of the text.
    Other columns are ignored. Empty input produces an empty store. ``path`` must not exist yet.
    """
    spark = documents.sparkSession
    folder = Location(spark, path)
    if folder.exists():
        raise FileExistsError(folder.uri)
    folder.create_folder()
    uri = folder.uri
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = batches.broadcast_with_code(
        spark, WorkerTokenizer(tokenizer_json, word_by_word)
    )

    def write_files(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(uri)
        partition_id = TaskContext.get().partitionId()
        offset = 0
        tokenized = _tokenize(record_batches, tokenizer.value, end_id)
        for doc_ids, tokens in _coalesce_batches(tokenized, tokens_per_file):
            name = f"tokens-{partition_id:06d}-{offset:012d}-{uuid4().hex}.dac"
            with fs.open_output_stream(f"{root}/{name}") as file:
                file.write(dac.encode(doc_ids, tokens))
            n_tokens = len(tokens.values)
            entry = {
                "file": name,
                "part": partition_id,
                "before": offset,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])
            offset += n_tokens

    sort_keys = [col("doc_id"), xxhash64("text")]
    files = materialize(
        documents.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange(shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_files, "file string, part bigint, before bigint, n_tokens bigint"
        )
    )
    # The unpartitioned window is safe because its input has only one row per task.
    partition_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    partitions = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    manifest = files.join(
        partitions.withColumn("part_start", partition_offset), "part"
    ).select("file", (col("part_start") + col("before")).alias("start"), "n_tokens")
    manifest.write.parquet(f"{uri}/manifest")


def read_tokens(spark: SparkSession, path: str, *, with_ids: bool = True) -> DataFrame:
    """Decode a token store into one row per document.

    Returns ``doc_id``, ``start`` (the document's offset in the stream), ``n_tokens``, ``ids_crc32``
    (a checksum of the ids as little-endian 32-bit integers) and ``ids``. Set ``with_ids=False`` to
    omit ``ids`` when only verifying the store.
    """
    uri = Location(spark, path).uri

    def read_files(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(uri)
        for entry in (
            entry for batch in manifest_batches for entry in batch.to_pylist()
        ):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                doc_ids, ids = dac.Reader(file).documents()
            offsets = ids.offsets.to_numpy().astype(np.int64)
            doc_tokens = np.split(
                ids.values.to_numpy().astype("<i4", copy=False), offsets[1:-1]
            )
            columns = {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": pa.array(map(zlib.crc32, doc_tokens), pa.int64()),
            }
            yield pa.record_batch(columns | {"ids": ids} if with_ids else columns)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    manifest = _manifest(spark, uri).repartition(shuffle_partitions(spark))
    return manifest.mapInArrow(
        read_files, f"{schema}, ids array<int>" if with_ids else schema
    )


def read_tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Return each ``position`` with its ``token_id``, which is null if out of range."""
    spark = positions.sparkSession
    uri = Location(spark, path).uri

    def look_up_tokens(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(uri)
        for batch in requests:
            ids = []
            for name, rows in groupby(batch.to_pylist(), itemgetter("file")):
                if name is None:
                    ids += [None for _ in rows]
                    continue
                with fs.open_input_file(f"{root}/{name}") as file:
                    reader = dac.Reader(file)
                    ids += [
                        reader.token(row["position"] - row["start"]) for row in rows
                    ]
            yield batch.select(["position"]).append_column(
                "token_id", pa.array(ids, pa.int32())
            )

    # Binning the stream turns the range join between positions and files into an equi-join.
    position = col("position").cast("bigint")
    start = col("start")
    last = start + col("n_tokens") - 1
    bins = sequence(floor(start / TOKENS_PER_FILE), floor(last / TOKENS_PER_FILE))
    files = _manifest(spark, uri).withColumn("stretch", explode(bins))
    in_bin = floor(position / TOKENS_PER_FILE) == col("stretch")
    return (
        positions.select(position)
        .join(files, in_bin & position.between(start, last), "left")
        .select("position", "file", "start")
        .sortWithinPartitions("position")
        .mapInArrow(look_up_tokens, "position bigint, token_id int")
    )


class WorkerTokenizer:
    """A tokenizer that is loaded lazily, once per Python worker."""

    def __init__(self, definition: str, word_by_word: bool):
        self._definition = definition
        self._word_by_word = word_by_word

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._word_by_word:
            words = batches.split_words(texts)
            return batches.concat_word_lists(words, self._word_ids(words.distinct))
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array(
            [encode(text or "").ids for text in texts.to_pylist()], TOKEN_IDS_TYPE
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_ids(self) -> batches.WordCache:
        return batches.WordCache(
            partial(_tokenize_words, self._tokenizer), TOKEN_IDS_TYPE
        )


def _manifest(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{uri}/manifest")


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, translating ``file:`` and ``s3a:``."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _tokenize(
    record_batches: Iterable[pa.RecordBatch], tokenizer: WorkerTokenizer, end_id: int
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    for batch in record_batches:
        for chunk in batches.slice_texts(batch["text"]):
            tokens = tokenizer(batch["text"][chunk])
            lengths = batches.list_lengths(tokens)
            terminated_ids = np.insert(
                tokens.flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            yield batch["doc_id"][chunk], batches.to_list_array(
                terminated_ids, lengths + 1
            )


def _tokenize_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode each batch of words as one string to halve the cost, then split the ids by word."""
    ids, lengths = [], []
    for word_batch in batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL):
        encoding = tokenizer.encode(" ".join(word_batch), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_ends = np.cumsum(np.fromiter(map(len, word_batch), np.int64) + 1) - 1
        ids += encoding.ids
        lengths.append(np.diff(np.searchsorted(token_starts, word_ends), prepend=0))
    return batches.to_list_array(pa.array(ids, pa.int32()), np.concatenate(lengths))


def _coalesce_batches(
    tokenized: Iterable[tuple[pa.Array, pa.ListArray]], tokens_per_file: int
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Concatenate consecutive batches until they reach ``tokens_per_file`` or the input ends."""
    buffer, n_tokens = [], 0
    for doc_ids, tokens in tokenized:
        buffer.append((doc_ids, tokens))
        n_tokens += len(tokens.values)
        if n_tokens >= tokens_per_file:
            yield tuple(map(pa.concat_arrays, zip(*buffer)))
            buffer, n_tokens = [], 0
    if buffer:
        yield tuple(map(pa.concat_arrays, zip(*buffer)))
