"""Compare the modelling jobs with reference fits computed in NumPy."""

import numpy as np
import pytest

from flowline.plans.features.sql import CURRENT_FEATURES_CTE, smoothed_average_sql
from flowline.plans.sensors.sql import VALID_EVENTS_CTE
from flowline.registry import JOBS
from flowline.sources.models import ModelStore
from flowline.streaming.sql import DEVICE_FEATURE_STREAM
from tests.support import run_sql, write_tables

FEATURES = ["avg_reading", "max_reading"]


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sort_by_device(pdf):
    return pdf.sort_values("device_id", ignore_index=True)


def load_training_examples(
    data_dir, features_query=f"WITH {CURRENT_FEATURES_CTE} FROM current_features"
):
    query = f"""
        SELECT device_id, avg_reading::DOUBLE AS avg_reading, max_reading::DOUBLE AS max_reading,
               label_value
        FROM ({features_query}) JOIN device_labels USING (device_id)
        WHERE isfinite(avg_reading) AND isfinite(max_reading) AND isfinite(label_value)"""
    return sort_by_device(run_sql(data_dir, query).to_pandas())


def build_design_matrix(pdf, columns):
    return np.column_stack([np.ones(len(pdf)), pdf[columns]])


def predictions(examples, train_mask):
    inputs = build_design_matrix(examples, FEATURES)
    # Scale the columns so NumPy does not treat the intercept as rounding error when features are large.
    inputs /= np.abs(inputs[train_mask]).max(axis=0)
    return (
        inputs
        @ np.linalg.lstsq(inputs[train_mask], examples.label_value[train_mask])[0]
    )


def test_train_test_split_covers_all_examples_and_partitions_output(
    spark, data_dir, tmp_path
):
    examples = load_training_examples(data_dir)
    result = sort_by_device(
        JOBS["training_set_split"](spark, data_dir, str(tmp_path)).toPandas()
    )
    assert result.drop(columns="split").equals(examples)
    for subset in (result, result[: len(result) // 2]):
        assert (
            abs((subset.split == "test").sum() - len(subset) / 5)
            <= 2 * len(subset) ** 0.5
        )
    train_df = spark.read.parquet(f"{tmp_path}/models/training_set/split=train")
    assert train_df.count() == (result.split == "train").sum()


def test_training_excludes_test_devices_and_saves_model_and_metrics(
    spark, data_dir, tmp_path
):
    examples = load_training_examples(data_dir)
    job = JOBS["device_model_training"]
    result = sort_by_device(
        job(spark, data_dir, str(tmp_path), seed=7, test_share=0.4).toPandas()
    )
    test_mask = result.split == "test"
    mse = ((result.label_value - result.prediction)[test_mask] ** 2).mean()
    r2_score = 1 - mse / result.label_value[test_mask].var(ddof=0)
    assert list(result.prediction) == pytest.approx(predictions(examples, ~test_mask))
    assert (result.mse[0], result.r2_score[0]) == pytest.approx((mse, r2_score))

    store = ModelStore(spark, f"{tmp_path}/models/device_regression")
    [metrics] = store.metrics().collect()
    assert metrics == pytest.approx(
        ("LinearRegression", 7, 0.4, test_mask.sum(), mse, r2_score, 1)
    )
    weights = [value for _, value in store.load().terms()]
    assert list(result.prediction) == pytest.approx(
        build_design_matrix(examples, FEATURES) @ weights
    )


def test_model_explains_most_test_set_variance(spark, larger_sample_dir):
    assert (
        JOBS["device_model_training"](spark, larger_sample_dir).first().r2_score > 0.5
    )


def test_collinear_features_produce_no_model(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        feature_writes=[(n, n, float(n), 2.0 * n, 0) for n in range(30)],
        device_labels=[(n, float(n % 4)) for n in range(30)],
    )
    output_dir = tmp_path / "out"
    assert JOBS["device_model_training"](spark, data_dir, str(output_dir)).count() == 0
    assert JOBS["model_coefficients"](spark, data_dir, str(output_dir)).count() == 0
    for job_name in ("model_batch_scoring", "model_cross_validation"):
        scored = JOBS[job_name](spark, data_dir, str(output_dir)).toPandas()
        assert len(scored) == 30 and scored.prediction.isna().all()
    assert not list(output_dir.glob("models/*/model"))


def test_cross_validation_returns_out_of_fold_predictions(spark, data_dir, tmp_path):
    examples = load_training_examples(data_dir)
    result = sort_by_device(
        JOBS["model_cross_validation"](spark, data_dir, str(tmp_path)).toPandas()
    )
    metrics = spark.read.parquet(
        f"{tmp_path}/models/cross_validation/metrics"
    ).toPandas()
    assert result.device_id.equals(examples.device_id)
    assert sorted(metrics.fold) == sorted(set(result.fold))
    for fold, rows in result.groupby("fold"):
        expected = predictions(examples, result.fold != fold)[rows.index]
        assert list(rows.prediction) == pytest.approx(expected)
        assert rows.fold_mse.values == pytest.approx(
            ((rows.label_value - expected) ** 2).mean()
        )


def test_stream_model_is_trained_on_streaming_features(spark, data_dir, tmp_path):
    examples = load_training_examples(data_dir, DEVICE_FEATURE_STREAM)
    job = JOBS["stream_to_trained_model"]
    result = sort_by_device(job(spark, data_dir, str(tmp_path)).toPandas())
    assert result[examples.columns].values == pytest.approx(examples.values)
    assert list(result.prediction) == pytest.approx(
        predictions(examples, result.split == "train")
    )
    assert (
        spark.read.parquet(f"{tmp_path}/models/stream_regression/metrics").count() == 1
    )


def test_devices_are_assigned_to_nearest_centroid(spark, data_dir, tmp_path):
    query = f"""
        WITH {VALID_EVENTS_CTE}
        SELECT device_id, avg(reading_value), stddev_pop(reading_value) FROM events GROUP BY 1"""
    points = sort_by_device(run_sql(data_dir, query).to_pandas()).values[:, 1:]
    result = sort_by_device(
        JOBS["device_clusters"](spark, data_dir, str(tmp_path)).toPandas()
    )
    assert result[["mean_reading", "std_reading"]].values == pytest.approx(
        points, abs=1e-6
    )

    centroids = np.array(
        [points[result.cluster_no == n].mean(axis=0) for n in range(4)]
    )
    nearest_cluster = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == result.cluster_no).mean() >= 0.99
    assert (np.diff(centroids[:, 0]) > 0).all()
    centroids_df = spark.read.parquet(f"{tmp_path}/models/cluster_centres").orderBy(
        "cluster_no"
    )
    assert centroids_df.toPandas().values[:, 1:] == pytest.approx(centroids)


@pytest.mark.usefixtures("cut_heavy_keys")
def test_anomaly_model_is_maximum_likelihood_fit_on_pre_cutoff_data(
    spark, data_dir, tmp_path
):
    query = f"""
        WITH {VALID_EVENTS_CTE}
        SELECT *, {smoothed_average_sql("list(reading_value) OVER device")} AS avg_reading,
               lead(reading_value) OVER device > 70 AS next_is_anomaly,
               lead(event_time) OVER device AS next_time
        FROM events WINDOW device AS (PARTITION BY device_id ORDER BY reading_no)
        QUALIFY next_time IS NOT NULL ORDER BY device_id, reading_no"""
    examples = run_sql(data_dir, query).to_pandas()
    train = examples.query("next_time < 1751068800")
    test_mask = examples.event_time >= 1751068800
    result = JOBS["next_anomaly_model"](spark, data_dir, str(tmp_path))
    result = result.orderBy("device_id", "reading_no").toPandas()

    store = ModelStore(spark, f"{tmp_path}/models/anomaly_risk")
    weights = [value for _, value in store.load().terms()]
    inputs = build_design_matrix(examples, ["reading_value", "avg_reading"])
    probs = 1 / (1 + np.exp(-inputs @ weights))
    gradient = (
        inputs[train.index].T
        @ (train.next_is_anomaly - probs[train.index])
        / len(train)
    )
    assert gradient == pytest.approx(0, abs=1e-9)

    compare_cols = ["device_id", "reading_no", "event_time", "next_is_anomaly"]
    assert result[compare_cols].equals(
        examples[test_mask][compare_cols].reset_index(drop=True)
    )
    assert list(result.probability) == pytest.approx(probs[test_mask])
    likelihood = np.where(examples.next_is_anomaly, probs, 1 - probs)[test_mask]
    [metrics] = store.metrics().collect()
    assert metrics.log_loss == pytest.approx(-np.log(likelihood).mean())
