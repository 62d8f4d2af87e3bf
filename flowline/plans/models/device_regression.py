"""Linear regression of device labels on device features: training, validation and release."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flowline.functions.logic import all_of, first_matching_label
from flowline.functions.numbers import is_finite
from flowline.operators.regression import (
    LinearModel,
    error_metrics,
    fit_linear,
    fit_linear_subsets,
    assign_fold,
    predict_or_null,
    assign_split,
)
from flowline.plans.features.store import FEATURES
from flowline.sources.files import write_parquet
from flowline.sources.models import ModelStore
from flowline.workspace import materialize

log = logging.getLogger(__name__)

MODEL_TYPE = "LinearRegression"
LABEL = "label_value"
TEST_FRACTION = 0.2
SEED = 42

# Coefficients of the production model.
DEPLOYED_MODEL = LinearModel(0.0, {"avg_reading": 2.5, "max_reading": 1.8})


@dataclass(frozen=True)
class TrainingRun:
    """Result of a training run: the fitted model, scored examples and test-set metrics."""

    model: LinearModel | None
    scored: DataFrame
    mse: float | None = None
    r2_score: float | None = None


def build_labelled_examples(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Join features to labels, keeping devices whose features and label are all finite."""
    joined = features.select("device_id", *FEATURES).join(labels, "device_id")
    examples = joined.select(
        "device_id", *(col(name).cast("double") for name in FEATURES), LABEL
    )
    return examples.where(all_of(is_finite(col(name)) for name in (*FEATURES, LABEL)))


def assign_train_test_split(
    examples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a `split` column ("train" or "test") that is deterministic for each device."""
    return examples.withColumn(
        "split", assign_split(col("device_id"), test_fraction, seed)
    )


def train(
    examples: DataFrame,
    store: ModelStore,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> TrainingRun:
    """Fit on the training set, evaluate on the test set, and record the run in `store`."""
    examples = materialize(assign_train_test_split(examples, test_fraction, seed))
    model = release(examples.where(col("split") == "train"), store)
    scored = examples.withColumn("prediction", predict_or_null(model))
    if model is None:
        return TrainingRun(None, scored)
    metrics_df = error_metrics(scored.where(col("split") == "test"), LABEL).select(
        lit(MODEL_TYPE).alias("model_type"),
        lit(seed).alias("seed"),
        lit(test_fraction).alias("test_share"),
        "*",
    )
    metrics = store.record(metrics_df).first()
    return TrainingRun(model, scored, metrics.mse, metrics.r2_score)


def release(examples: DataFrame, store: ModelStore) -> LinearModel | None:
    """Fit and save a model, then return it reloaded from `store`, as a consumer would load it."""
    model = fit_linear(examples, FEATURES, LABEL)
    if model is None:
        log.warning("No model was saved: the examples do not determine one")
        return None
    store.save(model)
    return store.load()


def cross_validate(
    examples: DataFrame, output_path: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Run k-fold cross-validation, write per-fold metrics and return out-of-fold predictions."""
    fold = col("fold")
    examples = materialize(
        examples.withColumn("fold", assign_fold(col("device_id"), folds, seed))
    )
    models = fit_linear_subsets(
        examples, FEATURES, LABEL, [fold != n for n in range(folds)]
    )
    prediction = first_matching_label(
        (fold == n, predict_or_null(model)) for n, model in enumerate(models)
    )
    scored = examples.withColumn("prediction", prediction)
    metrics = write_parquet(
        error_metrics(scored, LABEL, by=["fold"]), f"{output_path}/metrics"
    )
    return scored.join(metrics, "fold").select(
        "device_id", "fold", LABEL, "prediction", col("mse").alias("fold_mse")
    )
