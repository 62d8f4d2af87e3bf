import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from flowline.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_classifier,
    fit_isotonic_curve,
    score_quality,
    statistics_vector,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_labelled_texts,
    generate_edge_case_rows,
)
from tests.support import create_df

EXAMPLE_SCHEMA = "statistics array<double>, label int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(8).normal(size=(30, 3))
    scales = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(scales, 20_000, 1).of(pa.array(points.tolist()))[
        :, :-1
    ]
    squared_distances = (((points[:, None] - points[None]) / scales) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 2)).max() < 0.04


def test_isotonic_regression_pools_adjacent_violators():
    bins = [(0.0, 0, 2), (0.1, 2, 2), (0.2, 1, 2), (0.3, 0, 4), (0.4, 3, 3)]
    scores, rates = fit_isotonic_curve(bins)
    assert scores.tolist() == [0.0, 0.1, 0.2, 0.3, 0.4]
    assert rates.tolist() == [0, 3 / 8, 3 / 8, 3 / 8, 1]


def test_fit_on_circular_boundary_matches_ridge_solution_and_is_calibrated(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(6000, 2))
    probabilities = np.where(np.hypot(*points.T) < 1.2, 0.9, 0.2)
    labels = (rng.random(6000) < probabilities).astype(int)
    rows = list(zip(points.tolist(), labels.tolist()))
    examples = create_df(
        spark, EXAMPLE_SCHEMA, [*rows[:5000], (None, 1), ([0.0, 0.0], None)]
    )
    model = fit_quality_classifier(examples.repartition(5), n_features=64)

    design_matrix = model.features.of(pa.array(points[:5000].tolist()))
    gradient = design_matrix.T @ (labels[:5000] - design_matrix @ model.weights)
    assert gradient[:-1] == pytest.approx(0.3 * model.weights[:-1], abs=1e-5)
    scored = score_quality(
        create_df(spark, EXAMPLE_SCHEMA, rows[5000:]), model, col("statistics")
    )
    assert (
        np.abs([row.score for row in scored.collect()] - probabilities[5000:]).mean()
        < 0.05
    )


def test_classifies_held_out_documents_and_scores_edge_case_rows(spark):
    labelled_rows = generate_labelled_texts(400)
    train_df = create_df(
        spark, "doc_id bigint, text string, label int", labelled_rows[:250]
    )
    model = fit_quality_classifier(
        train_df.withColumn("statistics", statistics_vector("text"))
    )
    docs = documents(
        spark, [row[:2] for row in labelled_rows[250:]] + generate_edge_case_rows()
    )
    rows = score_quality(docs.withColumn("score", lit("replaced")), model).collect()
    predicted, scores = (
        {row.doc_id: row[name] for row in rows} for name in ("predicted", "score")
    )
    assert [predicted[n] for n, _, _ in labelled_rows[250:]] == [
        label for _, _, label in labelled_rows[250:]
    ]
    assert len(rows) == 161 and all(0 <= row.score <= 1 for row in rows)
    assert scores[9001] == scores[9002]
    assert_conflicting_columns_preserved(rows)
    assert score_quality(documents(spark, []), model).count() == 0


def test_empty_and_single_class_training_sets_give_constant_scores(spark):
    docs = documents(spark, [(1, "some text")])
    empty_model = fit_quality_classifier(create_df(spark, EXAMPLE_SCHEMA, []))
    assert empty_model is None and score_quality(docs, empty_model).first().score == 0.5
    single_class_model = fit_quality_classifier(
        create_df(spark, EXAMPLE_SCHEMA, [([1.0] * 10, 0)])
    )
    assert score_quality(docs, single_class_model).first().score == 0
