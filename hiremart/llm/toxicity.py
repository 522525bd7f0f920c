"""Toxicity scoring with a string-kernel SVM that tolerates gaps and inserted characters.

Scores are max-pooled from spans to sentences to documents, so one insult is not diluted by any
amount of clean text. The SVM is trained on labelled sentences: every span of a clean sentence is a
negative, and the most indicative span of a toxic sentence is a positive (Andrews, Tsochantaridis
and Hofmann, "Support Vector Machines for Multiple-Instance Learning", 2002).

A label may also cover several sentences. All sentences in a clean text are clean. In a toxic text,
a sentence is toxic if one of its spans is significantly associated with toxic texts; the fallback
is the sentence most likely to be toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from hiremart.llm import batches
from hiremart.llm.spans import split_spans
from hiremart.llm.string_kernel import (
    FEATURE_BITS,
    KernelSVM,
    SubsequenceKernel,
    fit_svm,
    slice_for_cpu_cache,
)
from hiremart.operators.joins import union_all
from hiremart.runtime.scratch import materialize

TOXICITY_THRESHOLD = 0.3
SENTENCE_END_PATTERN = r"[.!?]\s|\n"
# Expected fraction of an insult's occurrences in texts labelled toxic, allowing for label noise.
INSULT_PURITY = 0.98
MAX_INSULTS = 2000
TRUSTED_USES = 5
MINING_PASSES = 3
CLEAN_SPANS_PER_PASS = 1500

MODEL_SCHEMA = pa.schema(
    {
        "landmarks": pa.list_(pa.string()),
        "coefficients": pa.list_(pa.float64()),
        "bias": pa.float64(),
        "calibration": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A span-level SVM with logistic weights for a text's top two margins and an intercept."""

    machine: KernelSVM
    calibration: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping | Row, kernel: SubsequenceKernel) -> ToxicityModel:
        landmarks = pa.array(row["landmarks"], pa.string())
        svm = KernelSVM(kernel, landmarks, np.array(row["coefficients"]), row["bias"])
        return cls(svm, np.array(row["calibration"]))

    def as_row(self) -> dict:
        """Return the learned parameters as plain values for storage in a table or JSON file."""
        return {
            "landmarks": self.machine.landmarks.to_pylist(),
            "coefficients": self.machine.coefficients.tolist(),
            "bias": self.machine.bias,
            "calibration": self.calibration.tolist(),
        }

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that each text is toxic, from 0 to 1.

        A null or empty text, or one without letters, gets the model's lowest score. Rows are scored
        independently and without a shuffle: identical texts get identical scores, empty input
        produces empty output, and other columns are unchanged.
        """
        without_caches = replace(self, machine=replace(self.machine))
        model = batches.broadcast_with_code(spark, without_caches)

        def score(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
            return (pa.array(model.value.probabilities(texts)) for texts in chunks)

        return batches.map_texts(score, text, "double")

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            self.worst_margins(texts) @ self.calibration[:2] + self.calibration[2]
        )

    def worst_margins(self, texts: pa.Array) -> np.ndarray:
        """Return the two highest word margins for each text, clipped to a minimum of -1."""
        words, spans = split_spans(texts)
        spans = batches.dictionary_encode_words(spans)
        span_margins = self._span_margins(spans.distinct).to_numpy()[spans.codes]
        margins = np.maximum.reduceat(span_margins, spans.offsets[:-1])[words.codes]
        indices = np.flatnonzero(margins > -1)
        text_ids = words.offsets.searchsorted(indices, side="right") - 1
        sorted_margins = margins[indices][np.lexsort((-margins[indices], text_ids))]
        rank = np.arange(len(text_ids)) - text_ids.searchsorted(text_ids)
        top_margins = np.full((len(texts), 2), -1.0)
        top_margins[text_ids[rank < 2], rank[rank < 2]] = sorted_margins[rank < 2]
        return top_margins

    @cached_property
    def _span_margins(self) -> batches.WordCache:
        svm = self.machine
        return batches.WordCache(
            lambda spans: pa.array(svm.margins(spans)), pa.float64()
        )


class Sentences(NamedTuple):
    """All spans in the sample, with each span's sentence index, text index and text label."""

    spans: batches.EncodedWords
    sentence: np.ndarray
    text: np.ndarray
    toxic: np.ndarray


def train(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 6000,
    max_bytes: int = 18 * 2**20,
    n_landmarks: int = 768,
    cost: float = 30.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Training uses a deterministic sample of at most ``max_documents`` whole texts and ``max_bytes``,
    with a third of each reserved for toxic texts. Texts over a tenth of ``max_bytes`` are skipped.
    Null ids, labels and texts are ignored, conflicting labels resolve to toxic, and rows are
    deduplicated. Unless both classes are present, the model returns a constant score: near 1 if
    all examples were toxic and near 0 otherwise.
    """

    def fit_sample(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = sample["text"].combine_chunks()
        toxic = sample["toxic"].to_numpy() == 1
        return pa.Table.from_pylist(
            [fit(texts, toxic, n_landmarks, cost, kernel).as_row()], MODEL_SCHEMA
        )

    # The sample is bounded, so training runs in one task; only the small model is collected.
    sample = _sample_documents(documents, labels, max_documents, max_bytes)
    rows = (
        sample.groupBy()
        .applyInArrow(fit_sample, from_arrow_schema(MODEL_SCHEMA))
        .collect()
    )
    return (
        ToxicityModel.from_row(rows[0], kernel)
        if rows
        else _build_constant_model(kernel, toxic=False)
    )


def fit(
    texts: pa.Array,
    toxic: np.ndarray,
    n_landmarks: int,
    cost: float,
    kernel: SubsequenceKernel,
) -> ToxicityModel:
    sentences = _split_sentences(texts, toxic)
    if sentences.toxic.all() or not sentences.toxic.any():
        return _build_constant_model(kernel, sentences.toxic.any())
    counts = np.bincount(
        _select_toxic_spans(sentences), minlength=len(sentences.spans.distinct)
    )
    toxic_ids = np.argsort(-counts, kind="stable")[
        : min(np.count_nonzero(counts), MAX_INSULTS)
    ]
    is_clean = (
        np.bincount(sentences.spans.codes[~sentences.toxic], minlength=len(counts))
        > counts
    )
    spans = sentences.spans.distinct
    svm = _fit_with_hard_negatives(
        kernel,
        spans.take(toxic_ids),
        counts[toxic_ids],
        spans.filter(is_clean),
        n_landmarks,
        cost,
    )
    uncalibrated = ToxicityModel(svm, np.zeros(3))
    margins = [
        uncalibrated.worst_margins(texts[chunk]) for chunk in _small_slices(texts)
    ]
    return ToxicityModel(svm, _calibrate(np.concatenate(margins), toxic))


def _build_constant_model(kernel: SubsequenceKernel, toxic: bool) -> ToxicityModel:
    constant_svm = KernelSVM(kernel, pa.array([], pa.string()), np.zeros(0), -1.0)
    return ToxicityModel(constant_svm, np.array([0, 0, 10.0 if toxic else -10.0]))


def _sample_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    texts = documents.select("doc_id", "text")
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    sampled_labels = union_all(
        doc_labels.where(col("toxic") == label)
        .orderBy(*sort_keys)
        .limit(max_documents * thirds // 3)
        for label, thirds in ((0, 2), (1, 1))
    )
    n_bytes = octet_length("text")
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    sample = materialize(labelled.where(n_bytes.between(1, max_bytes // 10)).distinct())
    cumulative_bytes = F.sum(n_bytes).over(
        Window.partitionBy("toxic").orderBy(*sort_keys)
    )
    within_budget = cumulative_bytes <= (2 - col("toxic")) * (max_bytes / 3)
    selected_ids = sample.select("doc_id", within_budget.alias("fits")).where("fits")
    return sample.join(broadcast(selected_ids), "doc_id", "left_semi")


def _split_sentences(texts: pa.Array, toxic: np.ndarray) -> Sentences:
    span_lists = [pa.array([], pa.list_(pa.string()))]
    counts = [np.zeros(0, int)]
    for chunk in _small_slices(texts):
        sentences = pc.split_pattern_regex(texts[chunk], SENTENCE_END_PATTERN)
        span_lists.append(batches.concat_word_lists(*split_spans(sentences.flatten())))
        counts.append(batches.list_lengths(sentences))
    spans = batches.dictionary_encode_words(pa.concat_arrays(span_lists))
    sentence_ids = np.repeat(
        np.arange(len(spans.offsets) - 1, dtype=np.int32), np.diff(spans.offsets)
    )
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.concatenate(counts))[
        sentence_ids
    ]
    return Sentences(spans, sentence_ids, text_ids, toxic[text_ids])


def _select_toxic_spans(sentences: Sentences) -> np.ndarray:
    """Identify toxic sentences and return the code of the highest-scoring span in each."""
    log_ratios = _compute_log_likelihood_ratios(sentences)
    codes = sentences.spans.codes
    indices = np.flatnonzero(sentences.toxic & (log_ratios > 0)[codes])
    indices = indices[np.argsort(-log_ratios[codes[indices]], kind="stable")]
    top_per_sentence = indices[
        np.unique(sentences.sentence[indices], return_index=True)[1]
    ]
    top_per_text = indices[np.unique(sentences.text[indices], return_index=True)[1]]
    # Bonferroni correction: the probability that any span passes by chance is at most 5%.
    is_significant = log_ratios[codes[top_per_sentence]] > np.log(20 * len(log_ratios))
    selected = top_per_sentence[is_significant]
    # Fall back to each text's top span unless most toxic texts already have a significant one,
    # in which case the rest are more likely mislabelled than informative.
    if 2 * len(np.unique(sentences.text[selected])) <= len(top_per_text):
        selected = np.union1d(selected, top_per_text)
    return codes[selected]


def _compute_log_likelihood_ratios(sentences: Sentences) -> np.ndarray:
    """Return the log-likelihood ratio that each span, or one of its character 5-grams, is toxic."""
    n_toxic = _count_distinct_contexts(sentences.spans, sentences.toxic)
    n_clean = _count_distinct_contexts(sentences.spans, ~sentences.toxic)
    prior = min(n_toxic.sum() / (n_toxic.sum() + n_clean.sum()), 0.9)
    llr = n_toxic * np.log(INSULT_PURITY / prior) + n_clean * np.log(
        (1 - INSULT_PURITY) / (1 - prior)
    )
    # Pool over shared character n-grams to detect insults with varying spellings.
    spans = sentences.spans.distinct
    ngram_kernel = SubsequenceKernel(order=5, max_gap=0)
    pooled_llr = np.zeros(2**FEATURE_BITS)
    max_llr = llr.copy()
    for chunk in slice_for_cpu_cache(spans):
        rows, columns, _ = ngram_kernel.features(spans[chunk])
        np.add.at(pooled_llr, columns, llr[chunk][rows])
    for chunk in slice_for_cpu_cache(spans):
        rows, columns, _ = ngram_kernel.features(spans[chunk])
        np.maximum.at(max_llr[chunk], rows, pooled_llr[columns])
    return np.where(llr > 0, max_llr, llr)


def _count_distinct_contexts(
    spans: batches.EncodedWords, mask: np.ndarray
) -> np.ndarray:
    """Count each span's distinct neighbours, so that duplicated passages count once."""
    codes = spans.codes[mask].astype(np.int64)
    size = len(spans.distinct)
    counts = []
    for shift in (-1, 1):
        pairs = np.sort(codes * size + np.roll(codes, shift))
        counts.append(
            np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] // size, minlength=size)
        )
    return np.minimum(*counts)


def _fit_with_hard_negatives(
    kernel: SubsequenceKernel,
    positives: pa.Array,
    positive_counts: np.ndarray,
    negatives: pa.Array,
    n_landmarks: int,
    cost: float,
) -> KernelSVM:
    """Fit the SVM with hard negative mining.

    Only negatives near the margin affect the fit, so each pass adds the highest-scoring ones.
    """
    frequent = positives[: n_landmarks // 2]
    svm = fit_svm(
        kernel, frequent, frequent, np.ones(len(frequent)), np.ones(len(frequent))
    )
    # Down-weight spans supported by few sentences, since they may be false positives.
    weights = np.minimum(positive_counts / TRUSTED_USES, 1)
    augmented = pa.array(
        map(_augment_with_insertions, frequent.to_pylist()), pa.list_(pa.string())
    )
    positives = pa.concat_arrays([positives, augmented.flatten()])
    weights = np.r_[
        weights,
        np.repeat(weights[: len(frequent)], batches.list_lengths(augmented)) / 2,
    ]
    mined = []
    for _ in range(MINING_PASSES):
        order = np.argsort(-svm.margins(negatives), kind="stable")
        mined.append(
            order[~np.isin(order, np.concatenate([[], *mined]))][:CLEAN_SPANS_PER_PASS]
        )
        n_per_pass = (n_landmarks - len(frequent)) // len(mined)
        hardest = negatives.take(
            np.concatenate([indices[:n_per_pass] for indices in mined])
        )
        hard_negatives = negatives.take(np.concatenate(mined))
        costs = cost * np.r_[weights, np.ones(len(hard_negatives))]
        labels = np.r_[np.ones(len(positives)), -np.ones(len(hard_negatives))]
        landmarks = pa.concat_arrays([frequent, hardest])
        spans = pa.concat_arrays([positives, hard_negatives])
        svm = fit_svm(kernel, landmarks, spans, labels, costs)
    return svm


def _augment_with_insertions(span: str) -> list[str]:
    """Return one variant per interior position with ``_`` inserted, for robustness to insertions."""
    return [f"{span[:i]}_{span[i:]}" for i in range(1, len(span))]


def _calibrate(margins: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression to the margins using Newton's method."""
    features = np.c_[margins, np.ones(len(margins))]
    weights = np.zeros(3)
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = features.T @ (features * (probs * (1 - probs))[:, None]) + np.eye(3)
        weights += np.linalg.solve(hessian, features.T @ (toxic - probs) - weights)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _small_slices(texts: pa.Array) -> list[slice]:
    return batches.slice_texts(texts, 2**20)
