from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from hiremart.llm import queries, sql
from hiremart.llm.minhash import MinHashConfig, find_candidate_groups
from hiremart.llm.near_duplicates import find_duplicate_groups
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.random()}" if n in edit_positions else word
        for n, word in enumerate(words)
    ]


def brute_force_near_duplicates(texts: list[str | None], width: int):
    shingles = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles.append({tuple(words[start : start + width]) for start in starts})
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingles[n]), group_id, n == group_id)
        for n, group_id in enumerate(group_ids)
    ]


def test_near_duplicate_groups_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result_df, sql.NEAR_DUPLICATE_GROUPS, sample_dir)


def test_miss_probability_at_threshold_is_negligible():
    assert MinHashConfig().miss_probability < 2e-4


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_max_distance_share_a_candidate_group(
    spark, settings, errors
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    config = MinHashConfig(bits=2, chunks=3, chunk_length=4, chunk_errors=errors)
    signatures = (
        np.random.default_rng(0)
        .choice(4, (150, 12), p=[0.7, 0.1, 0.1, 0.1])
        .astype("<u2")
    )
    rows = [(node, signature.tobytes()) for node, signature in enumerate(signatures)]
    candidates_df = find_candidate_groups(
        spark.createDataFrame(rows, "node bigint, signature binary"), config
    )
    groups_by_node = defaultdict(set)
    for anchor, node, _ in candidates_df.collect():
        groups_by_node[node].add(anchor)
        groups_by_node[anchor].add(anchor)
    pairs = combinations(range(150), 2)
    close_pairs = [
        (a, b)
        for a, b in pairs
        if (signatures[a] != signatures[b]).sum() <= config.max_distance
    ]
    assert close_pairs and all(
        groups_by_node[a] & groups_by_node[b] for a, b in close_pairs
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("width", [2, 5])
def test_loose_clusters_and_chains_match_brute_force_across_blocks(spark, width):
    rng = Random(width)
    original = generate_words(rng, 120)
    chain = [generate_words(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 12 // width))
    variants = [
        replace_random_words(rng, original, rng.randrange(24 // width + 1))
        for _ in range(120)
    ]
    indirect_variants = [
        replace_random_words(rng, words, 8 // width) for words in variants[:30]
    ]
    boundary_cases = [original[: width - 1 + size] for size in (10, 8, 6)]
    texts = [
        " ".join(words)
        for words in (*chain, *variants, *indirect_variants, *boundary_cases)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE\t", "one two", "É", "é"]
    rng.shuffle(texts)
    documents_df = documents(spark, enumerate(texts))
    groups_df = find_duplicate_groups(
        documents_df, MinHashConfig(shingle_words=width), block_bytes=20_000
    )
    assert_rows(groups_df, brute_force_near_duplicates(texts, width))


def test_handles_null_ids_duplicate_rows_and_long_texts(spark):
    words = [f"w{n}" for n in range(50_004)]
    long_text = " ".join(words)
    reversed_tail_text = " ".join(words[:35_000] + words[:34_999:-1])
    rows = [(None, "a"), (5, "a"), (5, "a"), (6, "A"), (6, "A")]
    rows += [(7, long_text), (8, f"{long_text} more"), (9, reversed_tail_text)]
    expected = [(None, 1, None, True), *[(5, 1, 5, True)] * 2, *[(6, 1, 5, False)] * 2]
    expected += [(7, 50_000, 7, True), (8, 50_001, 7, False), (9, 50_000, 9, True)]
    assert_rows(find_duplicate_groups(documents(spark, rows)), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []
