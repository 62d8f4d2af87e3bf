"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting solves a
linear system whose size is independent of the corpus. Each partition computes partial sums of the
normal equations, and isotonic regression calibrates the ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    log1p,
    posexplode,
    sqrt,
    stddev_pop,
)

from flowline.functions.logic import evaluate_once
from flowline.llm.columns import bind, unique_column_name, with_derived_columns
from flowline.llm.text_statistics import text_counts, text_statistics

# Bin width for calibrating ridge scores. The few out-of-range scores are clipped to the edge bins.
_SCORE_STEP = 0.001
_SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot products approximate a Gaussian kernel, plus an intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample features for a kernel with the given length scale per input dimension."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the design matrix: one row per input vector, with the intercept column last."""
        inputs = (
            vectors.flatten().to_numpy().reshape(len(vectors), len(self.frequencies))
        )
        cosines = np.cos(inputs @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityClassifier:
    """Ridge weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, vector: Column) -> Column:
        """Return the calibrated probability of label 1 for a `statistics_vector`."""

        @arrow_udf("double")
        def predict_proba(vectors: pa.Array) -> pa.Array:
            scores = self.features.of(vectors) @ self.weights
            return pa.array(np.interp(scores, self.knots, self.probabilities))

        return predict_proba(vector)


def statistics_vector(text: Column | str) -> Column:
    """Return a text's statistics as an array, transformed by log1p(sqrt(x)) to reduce skew."""

    def log_scale_statistics(counts: Column) -> Column:
        return array(
            *(log1p(sqrt(value)) for value in text_statistics(counts).values())
        )

    return bind(text_counts(text), log_scale_statistics)


def fit_quality_classifier(
    examples: DataFrame,
    vector_col: str = "statistics",
    label_col: str = "label",
    n_features: int = 256,
    bandwidth: float = 1.0,
    ridge: float = 0.3,
    seed: int = 42,
) -> QualityClassifier | None:
    """Fit on all `examples` (a `statistics_vector` and 0/1 label each); return None if there are none.

    Rows with a null in either column are ignored, and rows are not deduplicated. The kernel's
    length scale is `bandwidth` times the typical distance of a standardised example from the mean.
    Calibration uses leave-one-out scores, so no holdout set is needed. `examples` is scanned three
    times and should be persisted.
    """
    train_df = (
        examples.select(vector_col, col(label_col).cast("double"))
        .toDF("x", "y")
        .dropna()
    )
    stddevs = _feature_stddevs(train_df)
    if not stddevs.size:
        return None
    features = FourierFeatures.draw(
        stddevs * bandwidth * np.sqrt(stddevs.size), n_features, seed
    )
    gram, moments = _normal_equations(train_df, features)
    gram_inverse = np.linalg.pinv(
        gram + np.diag([ridge] * n_features + [1e-6]), hermitian=True
    )
    weights = gram_inverse @ moments
    knots, probabilities = fit_isotonic_curve(
        _leave_one_out_histogram(train_df, features, weights, gram_inverse)
    )
    return QualityClassifier(features, weights, knots, probabilities)


def score_quality(
    docs: DataFrame, model: QualityClassifier | None, vector: Column | None = None
) -> DataFrame:
    """Add a `score` in [0, 1] and a `predicted` label: 1 if the score is at least 0.5, else 0.

    `vector` defaults to the `statistics_vector` of the untruncated `text` column. Null text is
    treated as empty, and all statistics of an empty text are 0. If `model` is None, every score is
    0.5. Rows are scored independently, so duplicate rows get the same result, ids may be null, and
    empty input produces empty output. Existing `score` and `predicted` columns are overwritten.
    """
    vector = statistics_vector("text") if vector is None else vector
    vector_col = unique_column_name(docs, "vector")
    scored = with_derived_columns(
        docs.withColumn(vector_col, evaluate_once(vector)),
        lit(0.5) if model is None else model.probability(col(vector_col)),
        lambda score: {"score": score, "predicted": (score >= 0.5).cast("int")},
    )
    return scored.drop(vector_col)


def fit_isotonic_curve(
    bins: Iterable[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a least-squares isotonic regression to ascending `(score, positives, n_examples)` bins.

    Uses the pool adjacent violators algorithm. Returns the scores and their fitted positive rates.
    """
    scores, pools = [], []
    for score, positives, n_examples in bins:
        scores.append(score)
        pool = np.array([positives, n_examples, 1.0])
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    positives, n_examples, pool_sizes = np.transpose(pools)
    return np.array(scores), np.repeat(positives / n_examples, pool_sizes.astype(int))


def _feature_stddevs(train_df: DataFrame) -> np.ndarray:
    """Return each feature's standard deviation, or infinity if constant so the kernel ignores it."""
    feature_stats = (
        train_df.select(posexplode("x")).groupBy("pos").agg(stddev_pop("col"))
    )
    stddevs = np.array([stddev for _, stddev in sorted(feature_stats.collect())])
    return np.where(stddevs > 1e-9, stddevs, np.inf)


def _normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y for the design matrix Z by aggregating per-partition sums."""
    size = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            design = features.of(batch["x"])
            total += design.T @ np.column_stack([design, batch["y"].to_numpy()])
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = train_df.mapInArrow(sum_partition, "cell long, value double")
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    augmented_matrix = sums["value"].to_numpy().reshape(size, size + 1)
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _leave_one_out_histogram(
    train_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Return a histogram of leave-one-out scores as ascending `(score, positives, n_examples)` bins."""

    @arrow_udf("long")
    def bin_loo_scores(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        design = features.of(vectors)
        leverage = np.einsum("ij,ij->i", design @ gram_inverse, design)
        scores = (design @ weights - leverage * labels.to_numpy()) / np.maximum(
            1 - leverage, 1e-9
        )
        return pa.array(
            np.rint(np.clip(scores, *_SCORE_RANGE) / _SCORE_STEP).astype(np.int64)
        )

    binned = train_df.select(bin_loo_scores("x", "y").alias("bin"), "y")
    bins = binned.groupBy("bin").agg(F.sum("y"), F.count("*")).collect()
    return [
        (bin_index * _SCORE_STEP, positives, count)
        for bin_index, positives, count in sorted(bins)
    ]
