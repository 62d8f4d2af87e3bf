import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, expr

from flowline.operators.regression import (
    LinearModel,
    error_metrics,
    fit_linear,
    fit_logistic,
    assign_fold,
    assign_split,
)
from tests.support import assert_rows_equal, create_df

LINEAR_SCHEMA = "a double, b double, y double"
LOGISTIC_SCHEMA = "a double, b double, y boolean"
POINTS = np.random.default_rng(0).uniform(0, 100, (200, 2)).tolist()


def test_fit_linear_recovers_coefficients_from_noise_free_labels(spark):
    train_df = create_df(
        spark, LINEAR_SCHEMA, [(a, b, 2.5 * a + 1.8 * b) for a, b in POINTS]
    )
    model = fit_linear(train_df, ["a", "b"], "y")
    assert dict(model.terms()) == pytest.approx(
        {"intercept": 0, "a": 2.5, "b": 1.8}, abs=1e-9
    )
    assert model.examples == len(POINTS)


def test_fit_linear_handles_extreme_feature_scales_and_offsets(spark):
    train_df = create_df(
        spark, LINEAR_SCHEMA, [(a * 1e-9, 1e8 + b, a + b) for a, b in POINTS]
    )
    assert fit_linear(train_df, ["a", "b"], "y").weights == pytest.approx(
        {"a": 1e9, "b": 1}
    )


@pytest.mark.parametrize(
    "points",
    [
        [],
        POINTS[:2],
        [(a, 0.1) for a, _ in POINTS],
        [(a, 3 * a + 7) for a, _ in POINTS],
    ],
    ids=["none", "too few", "constant", "collinear"],
)
def test_fit_linear_returns_none_without_unique_solution(spark, points):
    train_df = create_df(spark, LINEAR_SCHEMA, [(a, b, a) for a, b in points])
    assert fit_linear(train_df, ["a", "b"], "y") is None


def test_predict_returns_null_for_null_or_infinite_features(spark):
    model = LinearModel(1.0, {"b": 0.1, "a": 2.0})
    df = create_df(
        spark, "a double, b double", [(1.0, 10.0), (None, 1.0), (1.0, math.inf)]
    )
    assert_rows_equal(df.select(model.predict()), [(4.0,), (None,), (None,)])


def test_fit_logistic_matches_mllib(spark):
    uniform_draws = np.random.default_rng(1).uniform(size=len(POINTS)).tolist()
    rows = [
        (a, b, u < 1 / (1 + math.exp(3 - a / 20)))
        for (a, b), u in zip(POINTS, uniform_draws)
    ]
    train_df = create_df(spark, LOGISTIC_SCHEMA, rows)
    vector_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        train_df
    )
    expected = LogisticRegression(tol=1e-12).fit(
        vector_df.withColumn("label", expr("double(y)"))
    )
    model = fit_logistic(train_df, ["a", "b"], "y")
    assert [value for _, value in model.terms()] == pytest.approx(
        [expected.intercept, *expected.coefficients], rel=1e-5
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(a, b, True) for a, b in POINTS],
        [(a, 2 * a, b > 50) for a, b in POINTS],
        [(a, b, a + b > 100) for a, b in POINTS],
        [(a, b, a > 50) for a, b in POINTS] + [(50.0, b, a > 50) for a, b in POINTS],
    ],
    ids=["one class", "collinear", "separated", "separated but for the border"],
)
def test_fit_logistic_returns_none_without_unique_finite_solution(spark, rows):
    assert (
        fit_logistic(
            create_df(spark, LOGISTIC_SCHEMA, rows).coalesce(1), ["a", "b"], "y"
        )
        is None
    )


def test_error_metrics(spark):
    scored_df = create_df(
        spark,
        "part string, y double, prediction double",
        [("fair", 1.0, 2.0), ("fair", 5.0, 4.0)] + [("constant", 0.1, 2.1)] * 3,
    )
    metrics_df = error_metrics(scored_df, "y", by=["part"])
    assert_rows_equal(metrics_df, [("fair", 2, 1.0, 0.75), ("constant", 3, 4.0, None)])
    assert_rows_equal(error_metrics(scored_df.limit(0), "y"), [(0, None, None)])


def test_splits_are_balanced_and_depend_only_on_key_and_seed(spark):
    def get_test_ids(df, seed):
        split = assign_split(col("id"), 0.2, seed)
        return {row.id for row in df.where(split == "test").collect()}

    ids_df = spark.range(10_000)
    test_ids = get_test_ids(ids_df, 42)
    assert len(test_ids) == pytest.approx(2000, abs=200)
    assert get_test_ids(spark.range(5000).repartition(3), 42) == {
        key for key in test_ids if key < 5000
    }
    assert len(test_ids & get_test_ids(ids_df, 43)) == pytest.approx(400, abs=100)
    fold_sizes = dict(ids_df.groupBy(assign_fold(col("id"), 5)).count().collect())
    assert fold_sizes == pytest.approx(dict.fromkeys(range(5), 2000), abs=200)


@pytest.mark.parametrize(
    "outsize", [(1e8, 1e8), (1e9, 1e9), (1e10, 1e10), (1e10, 50.0)]
)
def test_fit_linear_is_numerically_stable_with_high_leverage_point(spark, outsize):
    rows = [(a, b, 2.5 * a + 1.8 * b) for a, b in [*POINTS[:50], outsize]]
    model = fit_linear(create_df(spark, LINEAR_SCHEMA, rows), ["a", "b"], "y")
    assert dict(model.terms()) == pytest.approx(
        {"intercept": 0, "a": 2.5, "b": 1.8}, abs=1e-6
    )


def test_fit_linear_returns_none_for_features_collinear_within_rounding_error(spark):
    rows = [(a, 0.1 * a + 7, b) for a, b in [*POINTS, (1e10, 1.0)]]
    assert fit_linear(create_df(spark, LINEAR_SCHEMA, rows), ["a", "b"], "y") is None


def test_fit_logistic_returns_none_for_quasi_complete_separation(spark):
    boundary_rows = [
        (50.0, b, label) for b in (10.0, 60.0, 70.0) for label in (True, False)
    ]
    rows = [(a, b, a > 50) for a, b in POINTS[:40]] + boundary_rows[1:]
    assert (
        fit_logistic(create_df(spark, LOGISTIC_SCHEMA, rows), ["a", "b"], "y") is None
    )


def test_fit_logistic_raises_when_iteration_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr("flowline.operators.regression._NEWTON_STEPS", 2)
    rows = [(a, b, (a > 50) != (n % 7 == 0)) for n, (a, b) in enumerate(POINTS)]
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_logistic(create_df(spark, LOGISTIC_SCHEMA, rows), ["a", "b"], "y")
