"""Hashed n-gram features, sparse logistic regression and probability calibration."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from tillhouse.llm.text_arrays import (
    GOLDEN_RATIO_64,
    mixed,
    find_run_offsets,
    sum_segments,
)

# N-grams are hashed to this many bits, so a bucket and its row index within a block pack into 32 bits.
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# Scaled to a typical feature value, so the intercept learns no faster than the other weights.
_INTERCEPT_VALUE = np.float32(0.05)

# A sparse row as (column indices, values).
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix whose row ``i`` has the columns and values from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __iter__(self) -> Iterator[Features]:
        return (
            (self.columns[start:end], self.values[start:end])
            for start, end in pairwise(self.bounds)
        )

    def normalised(self, column_weights: np.ndarray | None = None) -> SparseRows:
        """Log-scale the counts, apply optional column weights and L2-normalise each row."""
        values = 1 + np.log(self.values)
        if column_weights is not None:
            values *= column_weights.take(self.columns)
        norms = np.sqrt(sum_segments(values * values, self.bounds))
        return replace(self, values=values / np.repeat(norms, np.diff(self.bounds)))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector with one weight per column."""
        return sum_segments(
            self.values * weights.take(self.columns), self.bounds
        ).astype(np.float64)


def ngram_counts(
    tokens: np.ndarray, offsets: np.ndarray, max_length: int
) -> SparseRows:
    """Count the hashed n-grams of 1 to ``max_length`` tokens in each text of a block."""
    row_keys = np.arange(len(offsets), dtype=np.uint32) << BUCKET_BITS
    token_rows = np.repeat(row_keys[:-1], np.diff(offsets))
    tokens = ngrams = mixed(tokens.astype(np.uint64) + GOLDEN_RATIO_64)
    keys = []
    for shift in range(max_length):
        if shift:
            ngrams = ngrams[:-1] * GOLDEN_RATIO_64 + tokens[shift:]
        start_rows = token_rows[: len(ngrams)]
        keys.append(
            (start_rows | (ngrams >> (64 - BUCKET_BITS)).astype(np.uint32))[
                start_rows == token_rows[shift:]
            ]
        )
    keys = np.concatenate(keys)
    keys.sort()
    run_offsets = find_run_offsets(keys)
    distinct_keys = keys[run_offsets[:-1]]
    columns = (distinct_keys & (BUCKETS - 1)).view(np.int32)
    return SparseRows(
        np.searchsorted(distinct_keys, row_keys),
        columns,
        np.diff(run_offsets).astype(np.float32),
    )


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser for multinomial logistic regression (McMahan et al., 2013).

    Each weight has its own learning rate, ``rate / (smoothing + sqrt(sum of squared gradients))``.
    The ``l1`` penalty keeps the weights of uninformative n-grams at exactly zero.
    """

    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: Sequence[tuple[Features, int]], classes: int
    ) -> LinearModel:
        """Fit a model to ``(features, class)`` examples, processing them in the given order."""
        is_seen = np.zeros(
            1
            + max((columns.max(initial=0) for (columns, _), _ in examples), default=0),
            bool,
        )
        for (columns, _), _ in examples:
            is_seen[columns] = True
        seen_columns = np.flatnonzero(is_seen)
        slots = np.cumsum(is_seen) - 1
        # The last slot is the intercept, a constant feature added to every example.
        linear_terms, squared_grads = np.zeros(
            (2, len(seen_columns) + 1, classes), np.float32
        )
        for _ in range(self.epochs):
            for (columns, values), target in examples:
                indices = np.append(slots[columns], len(seen_columns))
                x = np.append(values, _INTERCEPT_VALUE)
                z = linear_terms.take(indices, axis=0)
                n = squared_grads.take(indices, axis=0)
                weights = self._leader(z, n)
                errors = softmax(x @ weights)
                errors[target] -= 1
                gradient = x[:, None] * errors
                squared_grads[indices] = new_n = n + gradient * gradient
                linear_terms[indices] = (
                    z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.rate * weights
                )
        weights = self._leader(linear_terms, squared_grads)
        by_class = [
            (seen_columns[column != 0], column[column != 0])
            for column in weights[:-1].T
        ]
        return LinearModel(
            by_class, (weights[-1] * _INTERCEPT_VALUE).astype(np.float64)
        )

    def _leader(
        self, linear_terms: np.ndarray, squared_grads: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = np.clip(linear_terms, -self.l1, self.l1) - linear_terms
        return soft_thresholded / (
            (self.smoothing + np.sqrt(squared_grads)) / self.rate + self.l2
        )


@dataclass(frozen=True)
class LinearModel:
    """The non-zero weights and the intercept of each class."""

    weights: list[Features]
    intercepts: np.ndarray

    def dense(self, target: int, num_features: int) -> np.ndarray:
        """Return one class's weights as a dense vector of length ``num_features``."""
        columns, values = self.weights[target]
        weights = np.zeros(num_features, np.float32)
        weights[columns] = values
        return weights


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_temperature(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> float:
    """Find the softmax temperature that minimises log loss on held-out examples.

    Labels are smoothed by one pseudo-count; otherwise perfect predictions would drive the temperature to zero.
    """
    num_examples, classes = logits.shape
    smoothed_targets = (np.eye(classes)[targets] * num_examples + 1 / classes) / (
        num_examples + 1
    )
    low, high = 1 / 64, 64.0
    for _ in range(40):
        temperature = (low * high) ** 0.5
        is_overconfident = (
            weights
            @ ((softmax(logits / temperature) - smoothed_targets) * logits).sum(axis=1)
            > 0
        )
        low, high = (temperature, high) if is_overconfident else (low, temperature)
    return temperature


def fit_sigmoid(
    margins: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling of the margins (Platt, 1999), using damped Newton steps."""
    positives = targets.sum()
    negatives = len(targets) - targets.sum()
    smoothed_targets = np.where(
        targets, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    weights = weights / weights.mean()
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(design @ coefficients)
        hessian = design.T * (weights * probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(
            hessian, design.T @ (weights * (probs - smoothed_targets))
        )
    return float(coefficients[0]), float(coefficients[1])
