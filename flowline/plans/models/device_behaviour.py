"""Device behaviour models trained on valid, deduplicated readings."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    stddev_pop,
    when,
)

from flowline.functions.times import DAY, epoch_seconds
from flowline.operators.clustering import k_means
from flowline.operators.literals import literal_table
from flowline.operators.regression import fit_logistic, log_loss
from flowline.plans.features.history import with_avg_reading
from flowline.plans.sensors.readings import (
    is_anomaly,
    build_device_sequences,
    deduplicate_valid_readings,
)
from flowline.sources.files import write_parquet
from flowline.sources.models import ModelStore
from flowline.workspace import materialize

log = logging.getLogger(__name__)

CLUSTERING_FEATURES = ("mean_reading", "std_reading")
RISK_PREDICTORS = ("reading_value", "avg_reading")


def fit_device_trends(
    readings: DataFrame, run_time: datetime, lookback: timedelta = timedelta(days=365)
) -> DataFrame:
    """Fit a least-squares trend per device: `slope_per_day` and `level_now` (value at `run_time`).

    Readings after `run_time` or more than `lookback` before it are excluded as clock errors.
    """
    offset_seconds = col("event_time") - epoch_seconds(run_time)
    return (
        deduplicate_valid_readings(readings)
        .where(offset_seconds.between(-int(lookback.total_seconds()), 0))
        .groupBy("device_id")
        .agg(
            count("*").alias("readings"),
            (regr_slope("reading_value", offset_seconds) * DAY).alias("slope_per_day"),
            regr_intercept("reading_value", offset_seconds).alias("level_now"),
            (F.min(offset_seconds) < F.max(offset_seconds)).alias("has_line"),
        )
        .where("has_line")
        .drop("has_line")
    )


def cluster_devices(readings: DataFrame, centroids_path: str, k: int = 4) -> DataFrame:
    """Run k-means on each device's reading mean and standard deviation, and save the centroids.

    Clusters are numbered from 0 in ascending order of mean reading.
    """
    value = col("reading_value")
    has_variance = F.min(value) < F.max(value)
    device_stats = materialize(
        deduplicate_valid_readings(readings)
        .groupBy("device_id")
        .agg(
            when(has_variance, avg(value))
            .otherwise(F.min(value))
            .alias("mean_reading"),
            when(has_variance, stddev_pop(value)).otherwise(0.0).alias("std_reading"),
        )
    )
    cluster_no, centroids = k_means(device_stats, CLUSTERING_FEATURES, k)
    centroids_df = literal_table(
        readings.sparkSession,
        "cluster_no int, mean_reading double, std_reading double",
        [(index, *centroid) for index, centroid in enumerate(centroids)],
    )
    write_parquet(centroids_df, centroids_path)
    return device_stats.withColumn("cluster_no", cluster_no)


def build_risk_examples(readings: DataFrame) -> DataFrame:
    """Build one example per reading, with its predictors and a `next_is_anomaly` label.

    Each device's last reading is dropped because it has no label.
    """

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "next_is_anomaly": lead(is_anomaly()).over(window),
            "next_time": lead("event_time").over(window),
        }

    labelled = (
        build_device_sequences(readings)
        .numbered("reading_no")
        .sliding(build_lead_columns, after=1)
    )
    return with_avg_reading(labelled.rows().drop("event_id")).where(
        col("next_time").isNotNull()
    )


def anomaly_risk(
    readings: DataFrame, store: ModelStore, holdout_start: datetime
) -> DataFrame:
    """Predict the probability that a device's next reading is an anomaly.

    Trains a logistic regression only on outcomes known before `holdout_start`, and scores the
    readings from that time on. The model is saved to `store` with its holdout log loss.
    """
    cutoff = epoch_seconds(holdout_start)
    examples = materialize(build_risk_examples(readings))
    train_examples = examples.where(col("next_time") < cutoff)
    holdout = examples.where(col("event_time") >= cutoff)
    model = fit_logistic(train_examples, RISK_PREDICTORS, "next_is_anomaly")
    if model is None:
        log.warning(
            "No model was saved: the past readings do not determine a finite one"
        )
        probability = lit(None).cast("double")
    else:
        probability = model.probability()
        store.save(model)
        loss = log_loss(model.predict(), col("next_is_anomaly"))
        store.record(
            holdout.agg(count("*").alias("examples"), avg(loss).alias("log_loss"))
        )
    return holdout.select(
        "device_id",
        "reading_no",
        "event_time",
        "next_is_anomaly",
        probability.alias("probability"),
    )
