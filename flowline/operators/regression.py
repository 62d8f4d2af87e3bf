"""Unregularised linear and logistic regression on a small number of numeric columns.

Rows are reduced with SQL aggregates, and only a square matrix with one row per feature is solved
on the driver. Unlike MLlib's estimators, these functions report when no unique solution exists
instead of returning an arbitrary one.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    covar_pop,
    exp,
    floor,
    greatest,
    lit,
    log1p,
    struct,
    try_divide,
    var_pop,
    when,
)

from flowline.functions.numbers import finite_or_default, hash_fraction

INTERCEPT = "intercept"

# A feature is collinear with the others if its residual is within this relative rounding error.
_ROUNDING_TOLERANCE = 4 * np.finfo(float).eps
_NEWTON_STEPS = 200
_NEWTON_TOLERANCE = 1e-7
# Hessian eigenvalues up to this fraction of the largest one are treated as zero curvature.
_CURVATURE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class LinearModel:
    """An intercept, one weight per feature column, and the number of training examples."""

    intercept: float
    weights: dict[str, float]
    examples: int = 0

    def terms(self) -> list[tuple[str, float]]:
        """Return (name, coefficient) pairs, starting with the intercept."""
        return [(INTERCEPT, self.intercept), *self.weights.items()]

    def predict(self) -> Column:
        """Return the linear prediction, or null if any feature is null or non-finite."""
        terms = (
            finite_or_default(col(name).cast("double")) * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Convert the prediction from log-odds to a probability."""
        return 1 / (1 + exp(-self.predict()))


def predict_or_null(model: LinearModel | None) -> Column:
    """Return the model's prediction, or null if `model` is None."""
    return lit(None).cast("double") if model is None else model.predict()


def assign_split(key: Column, test_fraction: float = 0.2, seed: int = 42) -> Column:
    """Assign "test" to about `test_fraction` of the keys and "train" to the rest.

    The assignment is deterministic per key, regardless of other rows or partitioning.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"test_share must be from 0 to 1, not {test_fraction}")
    return when(hash_fraction(key, seed) < test_fraction, "test").otherwise("train")


def assign_fold(key: Column, num_folds: int, seed: int = 42) -> Column:
    """Assign each key a fold from 0 to `num_folds` - 1, deterministically like `assign_split`."""
    return floor(hash_fraction(key, seed) * num_folds).cast("int")


def fit_linear(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit least squares with an intercept, in one pass per feature; return None if not unique."""
    return fit_linear_subsets(train_df, features, label, [lit(True)])[0]


def fit_linear_subsets(
    train_df: DataFrame, features: Sequence[str], label: str, subsets: Sequence[Column]
) -> list[LinearModel | None]:
    """Fit one linear model per filter condition in `subsets`, sharing the passes over the data.

    A single extreme outlier can dominate the covariances of the raw columns. Each pass therefore
    orthogonalises the later columns against one more feature, row by row, and the fit is solved
    on the residuals.
    """
    columns = [col(name).cast("double") for name in (*features, label)]
    bases = [np.eye(len(columns)) for _ in subsets]
    moments = _compute_moments(train_df, [columns] * len(subsets), subsets)
    magnitudes = [
        np.hypot(means, np.sqrt(np.diag(covariance)))
        for _, means, covariance in moments
    ]
    for pivot in range(len(features) - 1):
        bases = [
            _elimination_matrix(stats[2], pivot) @ basis
            for stats, basis in zip(moments, bases)
        ]
        residuals = [[_combine(row, columns) for row in basis] for basis in bases]
        moments = _compute_moments(train_df, residuals, subsets)
    return [
        _fit_from_moments(features, *stats, *rest)
        for stats, *rest in zip(moments, bases, magnitudes)
    ]


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit a maximum-likelihood logistic regression with an intercept to the boolean `label`.

    Newton's method takes one pass per iteration, so cache or materialize `train_df`. Returns None
    if the features are collinear or if class separation is detected, in which case no finite
    solution exists. Raises ArithmeticError if a solution exists but the fit does not converge.
    """
    columns = [col(name).cast("double") for name in (*features, label)]
    [(count, means, covariance)] = _compute_moments(train_df, [columns], [lit(True)])
    centres = means[:-1]
    scales = np.sqrt(np.diag(covariance)[:-1])
    base_rate = means[-1]
    if not 0 < base_rate < 1 or fit_linear(train_df, features, label) is None:
        return None
    inputs = [lit(1.0)] + [
        (col(name) - float(centre)) / float(scale)
        for name, centre, scale in zip(features, centres, scales)
    ]

    def unscale(coefficients: np.ndarray) -> LinearModel:
        weights = coefficients[1:] / scales
        return _build_model(
            features, coefficients[0] - weights @ centres, weights, count
        )

    best_coefs = np.zeros(len(inputs))
    best_loss = np.inf
    direction = step = np.array(
        [np.log(base_rate / (1 - base_rate))] + [0.0] * len(features)
    )
    for _ in range(_NEWTON_STEPS):
        surface = _loss_surface(
            train_df, unscale(best_coefs + step), unscale(direction), inputs, label
        )
        if surface.separates:
            return None
        if surface.loss > best_loss * (1 + _NEWTON_TOLERANCE):
            step = step / 2
            continue
        best_coefs = best_coefs + step
        best_loss = surface.loss
        step = np.linalg.pinv(surface.curvature, hermitian=True) @ surface.gradient
        direction = _divergence_direction(best_coefs, surface.curvature)
        converged = np.abs(step).max() < _NEWTON_TOLERANCE * max(
            1.0, np.abs(best_coefs).max()
        )
        if converged and direction is best_coefs:
            return unscale(best_coefs + step)
    raise ArithmeticError(
        f"the logistic fit has not converged after {_NEWTON_STEPS} steps"
    )


def log_loss(log_odds: Column, outcome: Column) -> Column:
    """Return the negative log-likelihood of a boolean outcome, stable for extreme log-odds."""
    neg_margin = when(outcome, -log_odds).otherwise(log_odds)
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))


def error_metrics(
    scored_df: DataFrame,
    label: str,
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the `examples` count, `mse` and `r2_score`, overall or grouped by `by`."""
    error = col(label) - col(prediction)
    mse = avg(error * error)
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("examples"),
        mse.alias("mse"),
        (1 - try_divide(mse, _variance(col(label)))).alias("r2_score"),
    )


def _variance(value: Column) -> Column:
    """Return the population variance, exactly 0 for a constant column despite rounding error."""
    return when(F.min(value) < F.max(value), var_pop(value)).otherwise(0.0)


def _compute_moments(
    df: DataFrame, columns: Sequence[Sequence[Column]], subsets: Sequence[Column]
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Compute each subset's row count and the means and covariance matrix of its `columns`."""
    summaries = []
    for subset, subset_columns in zip(subsets, columns):
        values = [when(subset, column) for column in subset_columns]
        pairs = itertools.combinations_with_replacement(values, 2)
        covariances = (_variance(a) if a is b else covar_pop(a, b) for a, b in pairs)
        means = array(*map(avg, values))
        summaries.append(struct(count_if(subset), means, array(*covariances)))
    return [
        (count, np.array(means, dtype=float), _symmetric_from_upper(upper, len(means)))
        for count, means, upper in df.agg(array(*summaries).alias("subsets"))
        .first()
        .subsets
    ]


def _combine(weights: np.ndarray, columns: Sequence[Column]) -> Column:
    terms = (
        column * weight for column, weight in zip(columns, weights.tolist()) if weight
    )
    return sum(terms, lit(0.0))


def _elimination_matrix(covariance: np.ndarray, pivot: int) -> np.ndarray:
    """Build the matrix that replaces each later column with its residual on column `pivot`."""
    elimination = np.eye(len(covariance))
    if np.isfinite(covariance).all() and covariance[pivot, pivot] > 0:
        elimination[pivot + 1 :, pivot] = (
            -covariance[pivot + 1 :, pivot] / covariance[pivot, pivot]
        )
    return elimination


def _fit_from_moments(
    features: Sequence[str],
    count: int,
    means: np.ndarray,
    covariance: np.ndarray,
    basis: np.ndarray,
    magnitudes: np.ndarray,
) -> LinearModel | None:
    """Fit a model from the moments of the `basis`-transformed columns and raw RMS `magnitudes`."""
    if not np.isfinite(covariance).all():
        return None
    for pivot in range(len(features)):
        tolerance = (
            _ROUNDING_TOLERANCE * np.abs(basis[pivot]) @ magnitudes if pivot else 0.0
        )
        if covariance[pivot, pivot] <= tolerance**2:
            return None
        elimination = _elimination_matrix(covariance, pivot)
        basis = elimination @ basis
        means = elimination @ means
        covariance = elimination @ covariance @ elimination.T
    return _build_model(features, means[-1], -basis[-1, :-1], count)


class _LossSurface(NamedTuple):
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray
    separates: bool


def _divergence_direction(coefficients: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return the normalised projection of `coefficients` onto the Hessian's numerical null space.

    If the projection is zero, return the `coefficients` object itself.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    null_space = eigenvectors[:, eigenvalues <= _CURVATURE_TOLERANCE * eigenvalues[-1]]
    projection = null_space @ (null_space.T @ coefficients)
    return projection / np.linalg.norm(projection) if projection.any() else coefficients


def _loss_surface(
    train_df: DataFrame,
    model: LinearModel,
    direction: LinearModel,
    inputs: Sequence[Column],
    label: str,
) -> _LossSurface:
    """Compute the mean log loss of `model`, with its negative gradient and Hessian.

    `direction` separates the classes if at least one margin is positive and none is negative.
    """
    scored_df = train_df.withColumn("_log_odds", model.predict())
    log_odds = col("_log_odds")
    prob = 1 / (1 + exp(-log_odds))
    complement = 1 / (1 + exp(log_odds))
    residual = when(col(label), complement).otherwise(-prob)
    margin = when(col(label), direction.predict()).otherwise(-direction.predict())
    pairs = itertools.combinations_with_replacement(inputs, 2)
    loss, gradient, upper, min_margin, max_margin = scored_df.agg(
        avg(log_loss(log_odds, col(label))).alias("loss"),
        array(*(avg(residual * value) for value in inputs)).alias("gradient"),
        array(*(avg(prob * complement * a * b) for a, b in pairs)).alias("curvature"),
        F.min(margin).alias("least"),
        F.max(margin).alias("most"),
    ).first()
    separates = max_margin > 1e-6 and min_margin > -1e-9 * min(max_margin, 1.0)
    return _LossSurface(
        loss, np.array(gradient), _symmetric_from_upper(upper, len(inputs)), separates
    )


def _symmetric_from_upper(upper: Sequence[float | None], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = np.array(upper, dtype=float)
    return matrix + np.triu(matrix, 1).T


def _build_model(
    features: Sequence[str], intercept: float, weights: np.ndarray, num_examples: int
) -> LinearModel:
    return LinearModel(
        float(intercept), dict(zip(features, weights.tolist())), num_examples
    )
