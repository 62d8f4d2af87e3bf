"""Entry points for the batch feature jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowline.operators.literals import literal_table
from flowline.operators.unions import union_all
from flowline.plans.features import history, store
from flowline.sources.catalog import load
from flowline.sources.files import write_parquet
from flowline.sources.locations import read_source
from flowline.workspace import resolve_output_dir


def device_features_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the feature table from the full reading history."""
    features = history.compute_latest_features(load(spark, data_dir, "sensor_readings"))
    return write_parquet(
        features, f"{resolve_output_dir(spark, out_dir)}/features/rebuilt"
    )


def device_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each device's feature values after every reading."""
    return history.build_feature_history(load(spark, data_dir, "sensor_readings"))


def feature_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    device_ids: Sequence[int] = (),
    requests: str | None = None,
) -> DataFrame:
    """Look up the current features for the requested devices.

    Specify devices with `device_ids`, `requests` (the location of a table with a `device_id`
    column), or both. Defaults to all devices with at least one reading.
    """
    request_dfs = (
        [] if requests is None else [read_source(spark, requests).select("device_id")]
    )
    if device_ids:
        request_dfs.append(
            literal_table(spark, "device_id bigint", list(zip(device_ids)))
        )
    devices = union_all(request_dfs or [load(spark, data_dir, "sensor_readings")])
    features = store.current_features(load(spark, data_dir, "feature_writes"))
    return store.lookup_features(devices, features)


def feature_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the features as of its event time, with a one-hour lookback."""
    readings = load(spark, data_dir, "sensor_readings")
    return store.join_features_as_of(readings, load(spark, data_dir, "feature_writes"))


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feature store against the readings for missing, stale and idle devices."""
    readings = load(spark, data_dir, "sensor_readings")
    return store.check_feature_freshness(
        readings, load(spark, data_dir, "feature_writes")
    )
