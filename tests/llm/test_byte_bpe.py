from __future__ import annotations

import base64
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hiremart.llm import batches, byte_bpe, queries
from hiremart.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    BpeVocabulary,
    WorkerCodec,
    read_ranks,
)
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, read_table_rows


def make_reference_encoder(ranks: BpeVocabulary, pattern: str = SPLIT_PATTERN):
    token_ranks = {row["bytes"]: row["token"] for row in ranks.vocabulary.to_pylist()}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=token_ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def rank_file() -> str:
    return queries.get_vocabulary_path(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def library_ids(rank_file):
    return make_reference_encoder(read_ranks(rank_file))


@pytest.fixture(scope="module")
def worker(rank_file) -> WorkerCodec:
    return WorkerCodec(read_ranks(rank_file))


def test_document_token_ids_match_tiktoken(spark, sample_dir, library_ids):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", ["doc_id", "text"]):
        ids = library_ids(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, sample_dir), expected)


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.text(" \t\n\x1c\x85\u00a0\u2003\u3000'stlea1=é日😀"), max_size=5))
def test_arbitrary_text_matches_tiktoken_and_round_trips(worker, library_ids, texts):
    ids = worker.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert worker.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("piece_bytes", [1, 5, byte_bpe.PIECE_BYTES, 1000])
@pytest.mark.parametrize("seed", range(3))
def test_merges_leftmost_first_with_arbitrary_rank_order(
    tmp_path, monkeypatch, seed, piece_bytes
):
    # Simulate a full cache and use a vocabulary in which long tokens may rank before their parts.
    monkeypatch.setattr(batches, "MEMO_BYTES", 0)
    monkeypatch.setattr(byte_bpe, "PIECE_BYTES", piece_bytes)
    rng = Random(seed)
    multibyte_tokens = {
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))): None for _ in range(30)
    }
    tokens = [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
    lines = (
        base64.b64encode(token) + b" %d\n" % rank for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    ranks = read_ranks(str(tmp_path / "ranks"))
    words = ["".join(rng.choices("aab", k=size)) for size in [*range(1, 60), 257, 300]]
    texts = [*words, "a" * 301, " ".join(words)]
    ids = WorkerCodec(ranks, r"\S+|\s+").encode(pa.array(texts))
    assert ids.to_pylist() == list(
        map(make_reference_encoder(ranks, r"\S+|\s+"), texts)
    )


@pytest.mark.parametrize(
    "alphabet", ["ACGT", "abcdefghijklmnopqrstuvwxyz", "日本語の文章です"]
)
def test_long_word_is_encoded_in_small_chunks(
    worker, library_ids, monkeypatch, alphabet
):
    monkeypatch.setattr(
        byte_bpe, "CONTRACT_RUNS_OF_PAIRS", "SELECT error('a long stretch')"
    )
    word = "".join(Random(1).choices(alphabet, k=50_000))
    assert worker.encode(pa.array([word])).to_pylist() == [library_ids(word)]


def test_repeated_patterns_match_tiktoken_across_chunk_boundaries(worker, library_ids):
    words = [
        f"{prefix}{pattern * 3000}"
        for prefix in ("", " ")
        for pattern in ("-", "a", "ha", "abc", "0")
    ]
    assert worker.encode(pa.array(words)).to_pylist() == list(map(library_ids, words))


def test_edge_case_rows_round_trip(spark, rank_file, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "-" * 100_000,
        " ".join(generate_words(Random(1), 100_000)),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    codec = BytePairCodec(spark, rank_file)
    encoded = documents(spark, rows).select("doc_id", codec.encode("text").alias("ids"))
    assert_rows(
        encoded.withColumn("decoded", codec.decode("ids")),
        [(doc_id, library_ids(text), (text or "").encode()) for doc_id, text in rows],
    )
    assert documents(spark, []).select(codec.round_trip("text")).collect() == []


def test_unknown_ids_decode_to_null(worker):
    id_lists = pa.array([[64], None, [64, 60_000], [None], [127]], pa.list_(pa.int32()))
    assert worker.decode(id_lists).to_pylist() == [b"a", b"", None, None, b"\xc3"]
