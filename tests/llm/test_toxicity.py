from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hiremart.llm import queries
from hiremart.llm.string_kernel import KernelSVM, SubsequenceKernel
from hiremart.llm.toxicity import TOXICITY_THRESHOLD, train
from tests.builders import create_df_from_ddl
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, read_table_rows

# The sentences and the mild insults they contain are synthetic test data.
INSULTS = ["dimwit", "blockhead", "numbskull", "halfwit"]


def labels(spark, rows):
    return create_df_from_ddl(spark, "doc_id bigint, toxic int", list(rows))


def sentence(rng: Random, *extra_words: str) -> str:
    words = generate_words(rng, 12)
    for word in extra_words:
        words.insert(rng.randrange(12), word)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    toxic_texts = [sentence(rng, rng.choice(INSULTS)) for _ in range(100)]
    texts = [*toxic_texts, *(sentence(rng) for _ in range(400)), *EDGE_CASE_TEXTS]
    valid_labels = [(n, int(n < 100)) for n in range(len(texts))]
    edge_case_labels = [(None, 1), (0, 1), (1, 0), (200, None), (9999, 1)]
    return train(
        documents(spark, [*enumerate(texts), (0, texts[0])]),
        labels(spark, valid_labels + edge_case_labels),
    )


def test_subsequence_kernel_matches_brute_force():
    kernel, strings = SubsequenceKernel(3, 2, 0.5), [
        "banana",
        "bandana",
        "é",
        "",
        "aaaaaa",
        "an",
    ]
    weights = [Counter() for _ in strings]
    for padded, counts in zip((f"^{string}$" for string in strings), weights):
        for positions in combinations(range(len(padded)), 3):
            if (gap := positions[2] - positions[0] - 2) <= 2:
                counts[tuple(padded[position] for position in positions)] += 0.5**gap
    products = np.array(
        [[sum(a[key] * b[key] for key in a) for b in weights] for a in weights]
    )
    norms = np.sqrt(products.diagonal()).clip(1e-9)
    expected, strings = products / np.outer(norms, norms), pa.array(strings)
    assert kernel.matrix(strings, strings) == pytest.approx(expected)
    svm = KernelSVM(kernel, strings, np.arange(6.0), bias=-1.0)
    assert svm.margins(strings) == pytest.approx(
        expected @ np.arange(6.0) - 1, abs=1e-5
    )


def test_held_out_f1_score_meets_minimum(spark, larger_dir):
    true_labels = dict(read_table_rows(larger_dir, "labels", ["doc_id", "toxic"]))
    rows = queries.toxicity_scores(spark, larger_dir).collect()
    assert len(rows) == len(read_table_rows(larger_dir, "documents", ["doc_id"]))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = {row.doc_id: row.predicted for row in rows if row.held_out}
    training_rows = queries.training_labels(spark, larger_dir).collect()
    assert not held_out.keys() & {row.doc_id for row in training_rows}
    confusion = Counter(
        (true_labels[n], held_out[n]) for n in held_out.keys() & true_labels.keys()
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.75
    )


@pytest.mark.parametrize(
    "disguised",
    [
        "DimWit!",
        "d i m w i t",
        "d.i.m.w.i.t",
        "dimxwit",
        "bloockhead",
        "numb5skuull",
        "ba,halfwit",
    ],
)
def test_detects_obfuscated_insults(model, disguised):
    texts = [sentence(Random(2), disguised), sentence(Random(2))]
    assert (model.probabilities(pa.array(texts)) >= TOXICITY_THRESHOLD).tolist() == [
        True,
        False,
    ]


def test_scores_edge_case_rows_without_truncation(spark, model):
    clean_text = " ".join(generate_words(Random(3), 200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * 100_000,
        clean_text,
        f"{clean_text} blockhead",
        f"{clean_text} blockhead",
    ]
    documents_df = documents(spark, enumerate(texts))
    scores = [
        score for (score,) in documents_df.select(model.score(spark, "text")).collect()
    ]
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [False] * (
        len(texts) - 2
    ) + [True] * 2
    assert (
        scores[0] == scores[1] == scores[2] == min(scores) and scores[-1] == scores[-2]
    )
    assert documents_df.limit(0).select(model.score(spark, "text")).collect() == []


@pytest.mark.parametrize(
    ("known", "toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)], ids=str
)
def test_empty_or_single_class_labels_give_constant_prediction(spark, known, toxic):
    model = train(documents(spark, [(1, "some words")]), labels(spark, known))
    assert (
        model.probabilities(pa.array(["", "words"])) >= TOXICITY_THRESHOLD
    ).tolist() == [toxic] * 2


def test_predicts_base_rate_when_words_are_uninformative(spark):
    documents_df = documents(spark, [(n, "the same words") for n in range(100)])
    model = train(documents_df, labels(spark, ((n, int(n < 10)) for n in range(100))))
    assert model.probabilities(pa.array(["the same words"]))[0] == pytest.approx(
        0.1, abs=0.02
    )
