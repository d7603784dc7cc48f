"""A sparse linear classifier over term and regex features, trained on probabilistic labels."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from groundswell.llm.toxicity.terms import SparseEntries, count_terms
from groundswell.llm.toxicity.voters import find_matching_rows
from groundswell.llm.words import lengths_to_offsets

# A term feature grows linearly with its count and saturates at 1 after this many occurrences.
_SATURATION = 3

# L1 and L2 regularisation strengths, relative to a loss summed (not averaged) over the examples.
_LASSO, _RIDGE = 0.3, 0.003
_TOLERANCE = 1e-5

# Prior log odds of toxicity. Without training data, every text is classified as clean.
_PRIOR_BIAS = -3.0


@dataclass(frozen=True)
class FeatureExtractor:
    """Maps texts to features: one per term bucket in `buckets`, then one per regex in `patterns`."""

    buckets: Sequence[int]
    patterns: Sequence[str] = ()

    def __len__(self) -> int:
        return len(self.buckets) + len(self.patterns)

    def of(self, texts: pa.Array) -> SparseEntries:
        """Return the sparse feature matrix of the untruncated texts, with values in [0, 1]."""
        _, term_counts = count_terms(texts, self.buckets)
        parts = [
            term_counts._replace(values=np.minimum(term_counts.values / _SATURATION, 1))
        ]
        for column, pattern in enumerate(self.patterns, len(self.buckets)):
            rows = find_matching_rows(texts, pattern)
            parts.append(
                SparseEntries(rows, np.full(len(rows), column), np.ones(len(rows)))
            )
        return SparseEntries(*map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class LinearClassifier:
    """Logistic regression with non-negative weights, so benign padding cannot lower a score."""

    features: FeatureExtractor
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = self.features.of(texts)
        return _sigmoid(
            self.bias + np.bincount(rows, self.weights[columns] * values, len(texts))
        )


def fit_classifier(
    features: FeatureExtractor, matrix: SparseEntries, labels: np.ndarray
) -> LinearClassifier:
    """Minimise the regularised log loss by coordinate descent, and drop zero-weight features.

    Feature values are at most 1, so a Newton step clipped to [-1, 1] always lowers the loss.
    """
    column_order = np.argsort(matrix.columns, kind="stable")
    column_offsets = lengths_to_offsets(
        np.bincount(matrix.columns, minlength=len(features))
    )
    weights = np.zeros(len(features))
    bias = _PRIOR_BIAS
    margins, loss = np.full(len(labels), bias), np.inf

    def newton_step(
        rows: np.ndarray | slice, values: np.ndarray | int, penalty_gradient: float
    ) -> float:
        probs = _sigmoid(margins[rows])
        gradient = np.sum((probs - labels[rows]) * values) + penalty_gradient
        return min(
            max(-gradient / (np.sum(probs * (1 - probs) * values**2) + _RIDGE), -1), 1
        )

    while True:
        step = newton_step(slice(None), 1, _RIDGE * (bias - _PRIOR_BIAS))
        bias += step
        margins += step
        residuals = (labels - _sigmoid(margins))[matrix.rows]
        neg_gradient = np.bincount(
            matrix.columns, residuals * matrix.values, len(features)
        )
        active_set = np.flatnonzero((weights > 0) | (neg_gradient > _LASSO))
        for column in active_set[np.argsort(-neg_gradient[active_set], kind="stable")]:
            entries = column_order[column_offsets[column] : column_offsets[column + 1]]
            rows, values = matrix.rows[entries], matrix.values[entries]
            step = newton_step(rows, values, _LASSO + _RIDGE * weights[column])
            step = max(step, -weights[column])
            weights[column] += step
            margins[rows] += step * values
        squared_norm = weights @ weights + (bias - _PRIOR_BIAS) ** 2
        penalty = _LASSO * weights.sum() + _RIDGE * squared_norm / 2
        prev_loss = loss
        loss = np.sum(np.logaddexp(0, margins) - labels * margins) + penalty
        if prev_loss - loss <= _TOLERANCE * loss:
            break

    pattern_weights = weights[len(features.buckets) :]
    selected_features = FeatureExtractor(
        [bucket for bucket, weight in zip(features.buckets, weights) if weight],
        [
            pattern
            for pattern, weight in zip(features.patterns, pattern_weights)
            if weight
        ],
    )
    return LinearClassifier(selected_features, weights[weights > 0], bias)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
