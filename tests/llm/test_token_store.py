from __future__ import annotations

import zlib
from itertools import accumulate, chain
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hiremart.llm import dac, queries
from hiremart.llm.token_store import (
    TOKEN_IDS_TYPE,
    WorkerTokenizer,
    read_tokens,
    read_tokens_at,
    write_tokens,
)
from tests.builders import create_df_from_ddl
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, read_table_rows

# Characters that normalization composes, decomposes or converts to whitespace.
EDGE_CASE_CHARS = " \n\u00a0\u0301\u0327eİA's1.각\u11a8"


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return queries.get_vocabulary_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_by_word(tokenizer_file) -> WorkerTokenizer:
    return WorkerTokenizer(
        Path(tokenizer_file).read_text(encoding="utf-8"), word_by_word=True
    )


def test_stored_token_ids_match_reference_tokenizer(spark, sample_dir, library_ids):
    texts = dict(sorted(read_table_rows(sample_dir, "documents", ["doc_id", "text"])))
    ids = [np.array([*library_ids(text), 2], "<u4") for text in texts.values()]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert_rows(queries.stored_tokens(spark, sample_dir), expected)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text() | st.text(EDGE_CASE_CHARS) | st.sampled_from(EDGE_CASE_TEXTS))
)
def test_word_by_word_matches_full_text_tokenization(word_by_word, library_ids, texts):
    assert word_by_word(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 70_000), max_size=400), min_size=1, max_size=6))
def test_dac_file_round_trips_documents(id_lists):
    doc_ids = pa.array([None, -(2**63), *range(4)][: len(id_lists)], pa.int64())
    reader = dac.Reader(
        pa.BufferReader(dac.encode(doc_ids, pa.array(id_lists, TOKEN_IDS_TYPE)))
    )
    assert [column.to_pylist() for column in reader.documents()] == [
        doc_ids.to_pylist(),
        id_lists,
    ]
    tokens = list(chain(*id_lists))
    assert [reader.token(position) for position in range(len(tokens))] == tokens


def test_dac_file_is_compact_and_random_access_reads_few_bytes():
    class CountingFile(pa.BufferReader):
        bytes_read = 0

        def read_at(self, size, offset):
            self.bytes_read += size
            return super().read_at(size, offset)

    ids = np.random.default_rng(0).zipf(1.3, 300_000) % 49_408
    content = dac.encode(pa.array([1]), pa.array([ids], TOKEN_IDS_TYPE))
    file = CountingFile(content)
    reader = dac.Reader(file)
    assert len(reader.levels) > 2 and len(content) < 1.25 * len(ids)
    assert [reader.token(position) for position in range(0, len(ids), 300)] == ids[
        ::300
    ].tolist()
    assert file.bytes_read < 1000 * 80 * len(reader.levels)


@pytest.mark.parametrize("by_word", [False, True])
def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, tokenizer_file, library_ids, by_word
):
    long_text = " ".join(generate_words(Random(1), 60_000))
    rows = [
        (None, "no id"),
        (-5, long_text),
        *enumerate(EDGE_CASE_TEXTS),
        (99, "twice"),
        (99, "twice"),
    ]
    path = str(tmp_path / "a store")
    write_tokens(
        documents(spark, rows[::-1]),
        path,
        tokenizer_file,
        end_id=7,
        word_by_word=by_word,
    )
    # Simulate the partial file left by a task attempt whose executor was lost.
    Path(path, "tokens-000000-000000000000-lost.dac").write_bytes(b"TOK")

    ids = [[*library_ids(text), 7] for _, text in rows]
    expected = zip(
        (doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids
    )
    assert_rows(read_tokens(spark, path).select("doc_id", "start", "ids"), expected)
    tokens_by_position = dict(enumerate(chain(*ids)))
    lookup_rows = [
        (position,)
        for position in (None, -1, 0, 0, *range(3, len(tokens_by_position) + 999, 997))
    ]
    result_df = read_tokens_at(
        create_df_from_ddl(spark, "position bigint", lookup_rows), path
    )
    assert_rows(
        result_df,
        [(position, tokens_by_position.get(position)) for (position,) in lookup_rows],
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, tmp_path, tokenizer_file
):
    args = documents(spark, []), str(tmp_path / "store"), tokenizer_file
    write_tokens(*args, end_id=2)
    assert read_tokens(spark, args[1]).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(*args, end_id=2)
