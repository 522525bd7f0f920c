from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest

from hiremart.llm import queries
from hiremart.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows


def get_shard_sizes(rows: list) -> list[int]:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(len(slots_by_shard))]


def test_splits_documents_into_eight_equal_shards(spark, sample_dir):
    result_df = queries.document_shards(spark, sample_dir)
    assert get_shard_sizes(result_df.collect()) == [25] * 8
    texts = [
        (n, text.encode())
        for n, text in read_table_rows(sample_dir, "documents", ["doc_id", "text"])
    ]
    expected = [(n, len(text) + 1, zlib.crc32(text), "rows", None) for n, text in texts]
    assert_rows(result_df.drop("shard", "slot"), expected)


@pytest.mark.parametrize("shards", [1, 5, 200])
def test_sharding_preserves_edge_case_and_duplicate_rows(spark, shards):
    documents_df = documents(
        spark, [*enumerate([*EDGE_CASE_TEXTS, "x" * 10**6]), *[(None, "copy")] * 94]
    )
    sharded_df = shuffle_into_shards(documents_df, shards)
    expected = [
        103 // shards + (shard < 103 % shards) for shard in range(min(shards, 103))
    ]
    assert get_shard_sizes(sharded_df.collect()) == expected
    assert_rows(
        sharded_df.drop("shard", "slot"), documents_df.drop("shard", "slot").collect()
    )


def test_empty_input_returns_no_shards(spark):
    assert shuffle_into_shards(documents(spark, []), 8).collect() == []


def test_shard_and_slot_are_uncorrelated_with_input_order(spark, tmp_path):
    ordered_df = spark.range(8000, numPartitions=5)
    write_shards(shuffle_into_shards(ordered_df, 4, seed=3), str(tmp_path / "shards"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards"))
        .select("id", "shard", "slot")
        .collect()
    )
    assert np.abs(np.corrcoef(np.array(written_rows).T)[0, 1:]).max() < 0.05
    assert_rows(shuffle_into_shards(ordered_df, 4, seed=3), written_rows)
    assert set(shuffle_into_shards(ordered_df, 4, seed=4).collect()) != set(
        written_rows
    )


def test_communication_matrix_follows_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    frequencies = Counter(
        tuple(sample_communication_matrix([2, 4, 3], 3, rng)[1]) for _ in range(4000)
    )
    for rows_per_shard, frequency in frequencies.items():
        probability = np.prod([comb(3, count) for count in rows_per_shard]) / comb(9, 4)
        assert frequency / 4000 == pytest.approx(probability, abs=0.025)


def test_communication_matrix_has_exact_marginals_for_billions_of_rows():
    sizes = [7_000_000_001, 0, 12, 3_000_000_000]
    matrix = sample_communication_matrix(sizes, 8, np.random.default_rng(0))
    assert matrix.min() == 0 and matrix.sum(axis=1).tolist() == sizes
    assert np.ptp(matrix.sum(axis=0)) == 1
