"""Linear models on standardised features, fitted with ridge regression."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from salelens.functions.syntax import double
from salelens.operators.frames import create_small_dataframe
from salelens.operators.moments import Moments, collect_moments
from salelens.schemas import MODEL_INPUTS

RIDGE_PENALTY = 1.0


class Term(NamedTuple):
    """A linear term that adds `weight * (feature - mean) / std` to a prediction."""

    feature: str
    mean: float
    std: float
    weight: float


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and at most one term per feature."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def from_terms(cls, intercept: float, terms: Iterable[Term]) -> "LinearModel":
        """Build a model, merging terms that share a feature. The result is independent of term order."""
        merged_terms, offsets = [], [intercept]
        for _, group in groupby(sorted(terms), key=lambda term: term.feature):
            first, *duplicates = group
            weight = first.weight + math.fsum(
                term.weight * first.std / term.std for term in duplicates
            )
            merged_terms.append(first._replace(weight=weight))
            offsets += [
                term.weight * (first.mean - term.mean) / term.std for term in duplicates
            ]
        return cls(math.fsum(offsets), tuple(merged_terms))

    @property
    def prediction(self) -> str:
        """The log-space prediction as a SQL expression over the feature columns."""
        term_exprs = (
            f"{double(weight)} * (double({feature}) - {double(mean)}) / {double(std)}"
            for feature, mean, std, weight in self.terms
        )
        return f"({' + '.join([double(self.intercept), *term_exprs])})"


def fit_ridge(
    train: DataFrame, target: str, penalty: float = RIDGE_PENALTY
) -> LinearModel | None:
    """Fit a ridge regression in a single pass over `train`. Return None if it is empty."""
    moments = collect_moments(train, [*MODEL_INPUTS, target]).get(0)
    return solve_ridge(moments, penalty) if moments else None


def solve_ridge(moments: Moments, penalty: float = RIDGE_PENALTY) -> LinearModel:
    """Minimise the sum of squared errors plus `penalty` times the squared weights; the intercept is not penalised.

    `moments` must cover the model inputs followed by the target. Constant features get std 1 and weight 0.
    """
    scatter = moments.scatter[:-1, :-1]
    target_scatter = moments.scatter[:-1, -1]
    has_variance = (moments.low < moments.high)[:-1] & (np.diag(scatter) > 0)
    means = np.where(has_variance, moments.mean[:-1], moments.low[:-1])
    stds = np.where(has_variance, np.sqrt(np.diag(scatter) / moments.n), 1.0)
    gram = (scatter / np.outer(stds, stds))[np.ix_(has_variance, has_variance)]
    weights = np.zeros(len(MODEL_INPUTS))
    weights[has_variance] = np.linalg.solve(
        gram + penalty * np.eye(len(gram)), (target_scatter / stds)[has_variance]
    )
    terms = map(Term, MODEL_INPUTS, means.tolist(), stds.tolist(), weights.tolist())
    return LinearModel(float(moments.mean[-1]), tuple(terms))


def solve_symmetric(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve normal equations that may be singular because of constant or collinear features."""
    diagonal = np.diag(matrix)
    scale = np.divide(
        1, np.sqrt(diagonal), out=np.zeros_like(diagonal), where=diagonal > 0
    )
    return (
        scale
        * np.linalg.lstsq(matrix * np.outer(scale, scale), rhs * scale, rcond=1e-13)[0]
    )


def rmse_from_moments(model: LinearModel, moments: Moments) -> float:
    """Compute the model's RMSE from precomputed moments, avoiding another pass over the data."""
    residual_coefs = np.append(np.zeros(len(MODEL_INPUTS)), -1.0)
    bias = model.intercept - moments.mean[-1]
    for feature, mean, std, weight in model.terms:
        index = MODEL_INPUTS.index(feature)
        residual_coefs[index] = weight / std
        bias += weight * (moments.mean[index] - mean) / std
    return math.sqrt(
        bias**2
        + max(residual_coefs @ moments.scatter @ residual_coefs, 0.0) / moments.n
    )


def coefficients(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return a DataFrame with one row for the intercept and one per term."""
    records = (
        [("intercept", None, None, model.intercept), *model.terms] if model else []
    )
    return create_small_dataframe(
        spark,
        records,
        {"term": "STRING", "mean": "DOUBLE", "std": "DOUBLE", "weight": "DOUBLE"},
    )
