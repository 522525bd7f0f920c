"""A gap-weighted subsequence kernel for short strings, and an SVM on its Nyström features.

Two strings are similar if they share character subsequences, each discounted by the number of
characters it skips (Lodhi et al., "Text Classification using String Kernels", 2002). For example,
``idiot`` is close to ``idxiot``. The Nyström method represents a string by its similarity to a few
hundred landmark strings, which reduces the SVM to a small linear problem (Williams and Seeger,
"Using the Nyström Method to Speed Up Kernel Machines", 2001).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hiremart.llm.batches import concat_ranges, slice_by_size

FEATURE_BITS = 22
CHARACTERS_PER_STEP = 2**13
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Features(NamedTuple):
    """A sparse COO matrix with a unit-norm row per string and a column per hashed subsequence."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences of length ``order`` that skip at most ``max_gap`` characters.

    ``max_gap`` must be less than 8. Each skipped character multiplies the weight by ``decay``.
    Start and end markers count as characters. The kernel is normalized, so self-similarity is 1.
    """

    order: int = 3
    max_gap: int = 2
    decay: float = 0.8

    def features(self, strings: pa.Array) -> Features:
        lengths = pc.utf8_length(strings).to_numpy() + 2
        delimited = "".join(
            f"^{string}$" for string in strings.to_numpy(zero_copy_only=False)
        )
        max_span = self.order + self.max_gap
        code_points = np.frombuffer(
            (delimited + " " * max_span).encode("utf-32-le"), np.uint32
        )
        row_keys = np.repeat(np.arange(len(strings)) << FEATURE_BITS + 3, lengths)
        chars_left = -concat_ranges(-lengths, lengths)

        # Bit-pack the string index, subsequence hash and gap so a single sort groups the entries.
        entries = []
        for offsets in combinations(range(1, max_span), self.order - 1):
            hashes = np.zeros(len(delimited), np.uint32)
            for offset in (0, *offsets):
                hashes = (
                    hashes ^ hashes >> 15 ^ code_points[offset:][: len(delimited)]
                ) * _HASH_MULTIPLIER
            gap = offsets[-1] - len(offsets)
            entries.append(
                (row_keys | (hashes >> 32 - FEATURE_BITS << 3 | gap))[
                    chars_left > offsets[-1]
                ]
            )
        entries = np.sort(np.concatenate(entries))
        flat_idx = entries >> 3
        group_starts = np.flatnonzero(np.diff(flat_idx, prepend=-1))
        values = np.add.reduceat(
            (self.decay ** np.arange(8))[entries & 7], group_starts
        )
        flat_idx = flat_idx[group_starts]
        rows = flat_idx >> FEATURE_BITS
        norms = np.sqrt(np.bincount(rows, values * values))
        return Features(rows, flat_idx & 2**FEATURE_BITS - 1, values / norms[rows])

    def matrix(self, strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix, with one row per string and one column per landmark."""
        landmark_features = self.features(landmarks)
        landmark_features = Features(
            *(part[np.argsort(landmark_features.columns)] for part in landmark_features)
        )
        similarity = np.zeros((len(strings), len(landmarks)))
        for part in slice_for_cpu_cache(strings):
            features = self.features(strings[part])
            starts = landmark_features.columns.searchsorted(features.columns)
            match_counts = (
                landmark_features.columns.searchsorted(features.columns, side="right")
                - starts
            )
            match_idx = concat_ranges(starts, match_counts)
            products = (
                np.repeat(features.values, match_counts)
                * landmark_features.values[match_idx]
            )
            flat_idx = (
                np.repeat(features.rows * len(landmarks), match_counts)
                + landmark_features.rows[match_idx]
            )
            np.add.at(similarity[part].reshape(-1), flat_idx, products)
        return similarity


@dataclass(frozen=True)
class KernelSVM:
    """An SVM with decision function ``sum(coefficient * kernel(string, landmark)) + bias``."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    def margins(self, strings: pa.Array) -> np.ndarray:
        margins = np.full(len(strings), self.bias)
        for part in slice_for_cpu_cache(strings):
            rows, columns, values = self.kernel.features(strings[part])
            weighted = self._subsequence_weights[columns] * values
            margins[part] += np.bincount(rows, weighted, part.stop - part.start)
        return margins

    @cached_property
    def _subsequence_weights(self) -> np.ndarray:
        """The primal weight vector, which makes scoring cost independent of the landmark count."""
        rows, columns, values = self.kernel.features(self.landmarks)
        weights = np.zeros(2**FEATURE_BITS, np.float32)
        np.add.at(weights, columns, values * self.coefficients[rows])
        return weights


def fit_svm(
    kernel: SubsequenceKernel,
    landmarks: pa.Array,
    strings: pa.Array,
    labels: np.ndarray,
    costs: np.ndarray,
) -> KernelSVM:
    """Fit an SVM with squared hinge loss using Newton's method; ``labels`` must be 1 or -1."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    above_tolerance = eigenvalues > 1e-6
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = np.ones((len(strings), above_tolerance.sum() + 1))
    for part in slice_for_cpu_cache(strings):
        features[part, :-1] = kernel.matrix(strings[part], landmarks) @ whitening

    def compute_loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        violates_margin = labels * (features @ weights) < 1
        scaled = features[violates_margin] * np.sqrt(costs[violates_margin])[:, None]
        rhs = scaled.T @ (np.sqrt(costs) * labels)[violates_margin]
        step = np.linalg.solve(np.eye(len(weights)) + scaled.T @ scaled, rhs) - weights
        if np.abs(step).max() < 1e-4:
            break
        weights = min(
            (weights + step / 2**halvings for halvings in range(5)), key=compute_loss
        )
    return KernelSVM(kernel, landmarks, whitening @ weights[:-1], float(weights[-1]))


def slice_for_cpu_cache(strings: pa.Array) -> list[slice]:
    """Return slices of ``strings`` whose features fit in the CPU cache."""
    return slice_by_size(pc.binary_length(strings).to_numpy() + 2, CHARACTERS_PER_STEP)
