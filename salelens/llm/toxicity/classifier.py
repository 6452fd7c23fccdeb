"""Logistic regression over term features, trained on soft labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from salelens.llm.toxicity.lexicons import Lexicons
from salelens.llm.toxicity.voters import PATTERNS, match_patterns

FEATURES_TYPE = "array<struct<index: long, value: double>>"
RIDGE_PENALTY = 0.3

_NEWTON_STEPS = 50
_GRADIENT_STEPS = 100
_TOLERANCE = 1e-6


class Featurizer:
    """Extracts text features: an intercept, hit count and density per lexicon, pattern matches, and term frequencies."""

    def __init__(self, lexicons: Lexicons):
        self._lexicons = lexicons
        self._n_shared = 1 + 2 * (len(lexicons.names) + 1) + len(PATTERNS)
        self.n_features = self._n_shared + len(lexicons.terms)

    def features(self, texts: pa.Array, own_labels: np.ndarray) -> pa.ListArray:
        """Return a sparse feature vector for each text. No feature grows with text length alone."""
        hits = self._lexicons.hits(texts, own_labels)
        # Normalize to hits per 100 words, smoothed so a single hit in a short text does not give a high density.
        scale = 100 / (hits.n_words + 50)
        densities = np.sqrt(np.minimum(hits.counts * scale[:, None], 4))
        repeats = np.clip(hits.counts - 1, 0, 2) / 2
        dense_features = np.column_stack(
            [
                np.ones(len(texts)),
                2 * densities,
                2 * densities * repeats,
                match_patterns(texts),
            ]
        )

        dense_rows, dense_columns = dense_features.nonzero()
        flat_term_indices, counts = np.unique(
            hits.texts * self.n_features + hits.terms, return_counts=True
        )
        term_values = np.minimum(
            counts * scale[flat_term_indices // self.n_features], 1
        )
        flat_indices = np.concatenate(
            [
                dense_rows * self.n_features + dense_columns,
                flat_term_indices + self._n_shared,
            ]
        )
        order = np.argsort(flat_indices)
        rows, feature_indices = np.divmod(flat_indices[order], self.n_features)
        values = np.concatenate(
            [dense_features[dense_rows, dense_columns], term_values]
        )[order]
        entries = pa.StructArray.from_arrays(
            [feature_indices, values], ["index", "value"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32), entries
        )


@dataclass(frozen=True)
class Classifier:
    """A trained toxicity classifier that uses only the text at inference time."""

    featurizer: Featurizer
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = self.featurizer.features(texts, np.full(len(texts), np.nan))
        return _sigmoid(_SparseMatrix(features, len(self.weights)).times(self.weights))


def fit_classifier(
    featurizer: Featurizer, features: pa.ListArray, soft_labels: np.ndarray
) -> Classifier:
    """Minimize L2-regularized cross-entropy on the soft labels, using Newton's method with step halving."""
    matrix = _SparseMatrix(features, featurizer.n_features)
    weights = np.zeros(featurizer.n_features)

    def compute_loss(trial_weights: np.ndarray) -> float:
        logits = matrix.times(trial_weights)
        return np.sum(
            np.logaddexp(0, logits) - soft_labels * logits
        ) + RIDGE_PENALTY / 2 * np.sum(trial_weights**2)

    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(matrix.times(weights))
        step = _newton_step(
            matrix,
            probs * (1 - probs),
            matrix.transposed_times(probs - soft_labels) + RIDGE_PENALTY * weights,
        )
        prev_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - new_loss <= _TOLERANCE * prev_loss:
            break
    return Classifier(featurizer, weights)


class _SparseMatrix:
    """A sparse feature matrix in coordinate (COO) format."""

    def __init__(self, features: pa.ListArray, n_features: int):
        self._rows = features.value_parent_indices().to_numpy()
        self._columns, self._values = (
            field.to_numpy() for field in features.flatten().flatten()
        )
        self._shape = len(features), n_features

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * vector[self._columns], self._shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, self._values * vector[self._rows], self._shape[1]
        )


def _newton_step(
    matrix: _SparseMatrix, curvatures: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step with the conjugate gradient method, which needs only Hessian-vector products."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(_GRADIENT_STEPS):
        if (residual_norm_sq := np.sum(residual**2)) <= _TOLERANCE * np.sum(
            gradient**2
        ):
            break
        hessian_product = (
            matrix.transposed_times(curvatures * matrix.times(direction))
            + RIDGE_PENALTY * direction
        )
        step_size = residual_norm_sq / np.sum(direction * hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + np.sum(residual**2) / residual_norm_sq * direction
    return step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
