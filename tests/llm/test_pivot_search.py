from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from hiremart.llm import queries, sql
from hiremart.llm.pivot_search import (
    to_block,
    choose_pivots,
    build_pivot_table,
    quantize,
    search_block,
    search_top_k,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import add_clashing_columns


def table_of(spark, rows):
    vectors_df = add_clashing_columns(
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    )
    return build_pivot_table(vectors_df, choose_pivots(vectors_df, count=8))


def brute_force_nearest_neighbors(rows, k):
    for query_id in {vec_id for vec_id, _ in rows}:
        best_scores = {}
        for query in (vector for vec_id, vector in rows if vec_id == query_id):
            for vec_id, vector in rows:
                score = sum(a * b for a, b in zip(query, vector))
                best_scores[vec_id] = max(score, best_scores.get(vec_id, score))
        del best_scores[query_id]
        for rank, vec_id in enumerate(
            sorted(best_scores, key=lambda n: (-best_scores[n], n))[:k], start=1
        ):
            yield query_id, rank, vec_id, best_scores[vec_id]


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(result_df, sql.TOP_INNER_PRODUCTS, sample_dir)


@pytest.mark.parametrize("k", [1, 7, 500])
def test_handles_ties_duplicates_and_edge_cases_across_blocks(spark, k):
    small_vectors = np.random.default_rng(k).integers(-2, 3, size=(200, 3)).tolist()
    valid_rows = [
        *enumerate(small_vectors),
        (0, small_vectors[0]),
        (1, [9, 9, 9]),
        (-1, []),
        (-2, [1, 2, 3, 10**9]),
    ]
    table = table_of(
        spark, [*valid_rows, (None, [1, 1, 1]), (300, None), (301, [1, None, 1])]
    )
    neighbors_df = search_top_k(
        table, table, k, queries_per_block=80, candidates_per_block=90
    )
    assert_rows(neighbors_df, brute_force_nearest_neighbors(valid_rows, k))


def test_bounds_prune_most_candidates_in_clustered_data(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.05, (3000, 16)
    )
    points = (points / np.linalg.norm(points, axis=1, keepdims=True) * 1000).astype(int)
    block = to_block(
        table_of(spark, list(enumerate(points.tolist()))).orderBy("vec_id").toArrow()
    )
    for index in range(0, 3000, 500):
        _, scores, num_evaluated = search_block(block, index, block, 5)
        assert (
            scores.tolist() == sorted(np.delete(points @ points[index], index))[:-6:-1]
        )
        assert num_evaluated < 300


@pytest.mark.parametrize("rows", [[], [(1, [5])], [(1, None)]])
def test_returns_no_rows_without_candidates(spark, rows):
    table = table_of(spark, rows)
    assert search_top_k(table, table, 3).collect() == []


def test_only_finite_vectors_are_quantized(spark):
    rows = [([0.5, -0.001, 0.0],), ([nan],), ([1.0, -inf],), ([None],), (None,)]
    quantized_df = spark.createDataFrame(rows, "x array<float>").select(
        quantize("x", 64)
    )
    assert quantized_df.collect() == [([32, -1, 0],), *[(None,)] * 4]
