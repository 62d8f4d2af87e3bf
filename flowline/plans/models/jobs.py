"""Entry points for the modelling jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowline.functions.times import DEFAULT_RUN_TIME
from flowline.operators.regression import error_metrics, predict_or_null
from flowline.plans.features.store import current_features
from flowline.plans.models import device_behaviour, device_regression
from flowline.plans.models.device_regression import (
    DEPLOYED_MODEL,
    LABEL,
    MODEL_TYPE,
    SEED,
    TEST_FRACTION,
)
from flowline.sources.catalog import load
from flowline.sources.files import write_parquet
from flowline.sources.models import ModelStore
from flowline.workspace import resolve_output_dir


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled devices with their current features from the feature store."""
    features = current_features(load(spark, data_dir, "feature_writes"))
    return device_regression.build_labelled_examples(
        features, load(spark, data_dir, "device_labels")
    )


def _store(spark: SparkSession, out_dir: str | None, model: str) -> ModelStore:
    return ModelStore(spark, f"{resolve_output_dir(spark, out_dir)}/models/{model}")


def training_set_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write a deterministic train/test split of the labelled devices."""
    examples = device_regression.assign_train_test_split(
        _load_examples(spark, data_dir), test_share, seed
    )
    output_path = f"{resolve_output_dir(spark, out_dir)}/models/training_set"
    return write_parquet(examples, output_path, partition_by=["split"])


def device_model_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Train, evaluate and save the device regression; return no rows if there is no unique fit."""
    store = _store(spark, out_dir, "device_regression")
    run = device_regression.train(
        _load_examples(spark, data_dir), store, test_share, seed
    )
    return run.scored.where(lit(run.model is not None)).select(
        "device_id",
        "split",
        LABEL,
        "prediction",
        lit(run.mse).cast("double").alias("mse"),
        lit(run.r2_score).cast("double").alias("r2_score"),
    )


def model_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the device regression on all labelled devices, release it and return its coefficients."""
    store = _store(spark, out_dir, "release")
    model = device_regression.release(_load_examples(spark, data_dir), store)
    return store.terms.read().where(lit(model is not None)).drop("term_no")


def model_batch_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Release the device regression and score the full feature history with the saved model."""
    out_dir = resolve_output_dir(spark, out_dir)
    model = device_regression.release(
        _load_examples(spark, data_dir), _store(spark, out_dir, "release")
    )
    predictions = load(spark, data_dir, "feature_writes").select(
        "write_id",
        "device_id",
        "feature_time",
        predict_or_null(model).alias("prediction"),
    )
    return write_parquet(predictions, f"{out_dir}/models/batch_predictions")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model against the current labels."""
    scored = _load_examples(spark, data_dir).withColumn(
        "prediction", DEPLOYED_MODEL.predict()
    )
    return error_metrics(scored, LABEL).select(lit(MODEL_TYPE).alias("model_type"), "*")


def model_cross_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return an out-of-fold prediction for every labelled device."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/models/cross_validation"
    return device_regression.cross_validate(
        _load_examples(spark, data_dir), output_path, folds, seed
    )


def device_trend_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Fit a linear trend per device to detect sensors drifting towards the anomaly threshold."""
    trends = device_behaviour.fit_device_trends(
        load(spark, data_dir, "sensor_readings"), run_time
    )
    return write_parquet(
        trends, f"{resolve_output_dir(spark, out_dir)}/models/device_trends"
    )


def device_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 4
) -> DataFrame:
    """Cluster devices by the mean and standard deviation of their readings."""
    centroids_path = f"{resolve_output_dir(spark, out_dir)}/models/cluster_centres"
    return device_behaviour.cluster_devices(
        load(spark, data_dir, "sensor_readings"), centroids_path, k
    )


def next_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    held_out_days: int = 3,
) -> DataFrame:
    """Train a classifier for whether the next reading is an anomaly, and score the holdout days."""
    store = _store(spark, out_dir, "anomaly_risk")
    readings = load(spark, data_dir, "sensor_readings")
    return device_behaviour.anomaly_risk(
        readings, store, run_time - timedelta(held_out_days)
    )
