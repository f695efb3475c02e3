"""Gap-weighted subsequence kernel for words, with a Nystroem approximation and a linear SVM.

The kernel is from Lodhi et al., "Text Classification using String Kernels" (2002).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from weektally.llm.arrays import sizes_to_offsets, to_byte_buffer, concat_ranges

_SUBSEQUENCE_BYTES = 3

# Merge postings for this many words at a time so the arrays fit in the CPU cache.
_BLOCK_WORDS = 32


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares words, padded with boundary markers, by their shared three-byte subsequences.

    A subsequence may skip up to ``max_gaps`` bytes, each multiplying its weight by ``decay``.
    The cosine similarity is raised to ``degree`` to downweight matches on common syllables alone.
    """

    decay: float = 0.9
    max_gaps: int = 3
    degree: int = 3

    def features(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Return L2-normalized sparse vectors as (word index, subsequence code, weight) arrays."""
        data, offsets = to_byte_buffer(words)
        lengths, feature_groups = np.diff(offsets), []
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            padded = np.zeros((len(rows), length + 2), np.uint32)
            padded[:, 1:-1] = data[offsets[rows, None] + np.arange(length)]
            word_idx, codes, weights = self._of_equal_length(padded)
            feature_groups.append((rows[word_idx], codes, weights))
        return tuple(map(np.concatenate, zip(*feature_groups)))

    def _of_equal_length(self, padded: np.ndarray) -> tuple[np.ndarray, ...]:
        offset_pairs = combinations(
            range(1, _SUBSEQUENCE_BYTES + self.max_gaps), _SUBSEQUENCE_BYTES - 1
        )
        keys = np.hstack(
            [
                padded[:, :-last] << 24
                | padded[:, middle : middle - last] << 16
                | padded[:, last:] << 8
                | last + 1 - _SUBSEQUENCE_BYTES
                for middle, last in offset_pairs
            ]
        )
        keys.sort(axis=1)
        codes = keys >> 8
        is_run_start = np.ones(codes.shape, bool)
        is_run_start[:, 1:] = codes[:, 1:] != codes[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        gap_weights = (self.decay ** np.arange(self.max_gaps + 1)).take(
            keys.ravel() & 0xFF
        )
        word_idx = run_starts // keys.shape[1]
        weights = np.add.reduceat(gap_weights, run_starts)
        return (
            word_idx,
            codes.ravel()[run_starts],
            weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
        )


class Landmarks:
    """Landmark words for the kernel approximation, with an inverted index of their subsequences."""

    def __init__(self, kernel: SubsequenceKernel, words: list[bytes]):
        self._kernel = kernel
        self._words = pa.array(words, pa.binary())
        landmark_idx, codes, weights = kernel.features(self._words)
        order = np.argsort(codes, kind="stable")
        self._landmark = landmark_idx[order]
        self._weight = weights[order]
        unique_codes, counts = np.unique(codes, return_counts=True)
        # Subsequences that occur in no landmark map to posting list 0, which is empty.
        self._list = np.zeros(
            1 << 8 * _SUBSEQUENCE_BYTES, np.min_scalar_type(len(unique_codes))
        )
        self._list[unique_codes] = np.arange(1, len(unique_codes) + 1)
        self._counts = np.append(0, counts)
        self._firsts = sizes_to_offsets(self._counts)

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the word-by-landmark kernel matrix. ``words`` must not be empty."""
        return np.concatenate([*self._similarities(words)])

    def weighted(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute ``similarities(words) @ weights`` without materializing the full matrix."""
        return np.concatenate([block @ weights for block in self._similarities(words)])

    def _similarities(self, words: pa.Array) -> Iterator[np.ndarray]:
        word_idx, codes, weights = self._kernel.features(words)
        order = np.argsort(word_idx, kind="stable")
        word_idx = word_idx[order]
        list_ids = self._list.take(codes[order])
        weights = weights[order]
        counts = self._counts.take(list_ids)
        offsets = self._firsts.take(list_ids)
        n_landmarks = len(self._words)
        for start in range(0, len(words), _BLOCK_WORDS):
            n_words = min(_BLOCK_WORDS, len(words) - start)
            block = slice(*word_idx.searchsorted([start, start + n_words]))
            posting_idx = concat_ranges(offsets[block], counts[block])
            flat_idx = self._landmark.take(posting_idx)
            products = self._weight.take(posting_idx)
            flat_idx += np.repeat(
                (word_idx[block] - start) * n_landmarks, counts[block]
            )
            products *= np.repeat(weights[block], counts[block])
            cosines = np.bincount(flat_idx, products, n_words * n_landmarks)
            kernel_values = cosines.astype(float)
            for _ in range(self._kernel.degree - 1):
                kernel_values *= cosines
            yield kernel_values.reshape(n_words, n_landmarks)

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps similarities to Nystroem features.

        Inner products of these features approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(self._words))
        above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method and return (weights, bias)."""
    signed_features = np.column_stack((features, np.ones(len(features))))
    signed_features[~is_positive] *= -1
    weights = np.zeros(signed_features.shape[1])

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost * np.square(np.maximum(0, 1 - signed_features @ weights)).sum()
        )

    while True:
        support_vectors = signed_features[signed_features @ weights < 1]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / cost
        step = np.linalg.solve(hessian, support_vectors.sum(axis=0)) - weights
        previous_loss = objective(weights)
        while objective(weights + step) > previous_loss:
            step /= 2
        weights += step
        if objective(weights) >= (1 - 1e-6) * previous_loss:
            return weights[:-1], float(weights[-1])
