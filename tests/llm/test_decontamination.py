from __future__ import annotations

from random import Random

import pytest

from hiremart.llm import phrase_index, queries, sql
from hiremart.llm.decontamination import find_contamination_in_index, find_contamination
from hiremart.llm.licenses import extract_words
from tests.builders import create_df_from_ddl
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    add_clashing_columns,
)


def create_benchmark_df(spark, rows):
    return add_clashing_columns(
        create_df_from_ddl(spark, "item_id string, text string", rows)
    )


def occurrences(words: list[str], phrase: list[str], slop: int):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for position in range(start, min(start + len(phrase) + slop, len(words))):
            remaining = remaining[words[position] == remaining[0] :]
            if not remaining:
                yield range(start, position + 1)
                break


def brute_force_contamination(rows, items, window, slop):
    for doc_id, text in rows:
        words = extract_words(text or "")
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_text in items:
            terms = extract_words(item_text or "")
            for start in range(max(len(terms) - window + 1, bool(terms))):
                for positions in occurrences(
                    words, terms[start : start + window], slop
                ):
                    matched_positions.update(positions)
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), bool(matched_positions)


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    result = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(result, sql.BENCHMARK_OVERLAP, sample_dir)
    assert not result.filter("contaminated").isEmpty()


@pytest.mark.parametrize(("window", "slop"), [(4, 0), (10, 0), (5, 1), (6, 3)])
def test_exact_and_proximity_search_match_brute_force(spark, tmp_path, window, slop):
    rng = Random(window)
    texts = [
        " ".join(generate_words(rng, rng.randrange(80), vocabulary=4))
        for _ in range(60)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "ba " * 500]),
        (None, texts[0]),
        (1, texts[1]),
    ]
    items = [
        (f"i{n}", ", ".join(generate_words(rng, 3 + n, vocabulary=4)).upper())
        for n in range(12)
    ]
    items += [
        items[0],
        (None, "ONE"),
        ("same", "ba " * 12),
        *(("odd", t) for t in EDGE_CASE_TEXTS[:3]),
    ]
    items += [("kelvin", "k"), ("accents", "ÀÉ İ"), ("unseen", "ba ke never")]
    index = phrase_index.write_index(
        documents(spark, rows), str(tmp_path / "index"), 1000
    )
    result = find_contamination_in_index(
        index, create_benchmark_df(spark, items), window=window, slop=slop
    )
    assert_rows(result, brute_force_contamination(rows, items, window, slop))


def test_search_returns_exact_positions_across_query_blocks(spark, tmp_path):
    long_text = " ".join([*generate_words(Random(1), 200_000), "the very end"])
    rows = [(1, "x the very"), (2, "end x"), (3, long_text)]
    index = phrase_index.write_index(
        documents(spark, rows).coalesce(1), str(tmp_path / "index")
    )
    queries_df = create_df_from_ddl(
        spark, "query_id int, text string", [(7, "The very end."), (8, "x")]
    )
    assert_rows(
        phrase_index.search(index, queries_df, block_bytes=5).drop("segment", "row"),
        [(3, 7, 200_000, 200_002), (1, 8, 0, 0), (2, 8, 1, 1)],
    )


def test_handles_long_repeated_token_runs_in_corpus_and_benchmark(spark):
    rows = [(1, f"sum {'0 ' * 500_000}"), (2, "0 " * 9 + "1"), (3, "0 " * 9)]
    items = [("zeros", "0, " * 5000), ("then one", "0, " * 5000 + "1")]
    assert_rows(
        find_contamination(documents(spark, rows), create_benchmark_df(spark, items)),
        [
            (1, 500_001, 500_000, ["then one", "zeros"], True),
            (2, 10, 10, ["then one"], True),
            (3, 9, 0, [], False),
        ],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), create_benchmark_df(spark, [("a", "b")])
        ).collect()
        == []
    )
    result = find_contamination(
        documents(spark, [(1, "b"), (2, None)]), create_benchmark_df(spark, [])
    )
    assert_rows(result, [(1, 1, 0, [], False), (2, 0, 0, [], False)])
