"""Entry points that run the streaming jobs on the input tables.

Each reads its tables as streams, processes all available data and returns its result. Called again
with the same `out_dir`, it resumes from its checkpoint and reads only the files added since.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from flowline.functions.times import DEFAULT_RUN_TIME
from flowline.operators.cleaning import TimePolicy
from flowline.plans.features.store import MAX_FEATURE_AGE, current_features
from flowline.plans.models import device_regression
from flowline.plans.sensors.readings import ANOMALY_THRESHOLD, to_documents
from flowline.plans.series.points import export_measurements, get_latest_points
from flowline.sources.catalog import load, stream, stream_in_batches
from flowline.sources.files import stream_files
from flowline.sources.models import ModelStore
from flowline.streaming.activity import (
    DeviceSessions,
    EventDeduplication,
    HourlyDeviceStats,
)
from flowline.streaming.alerts import (
    AnomalyBatteryJoin,
    AnomalyBurstDetector,
    LateReadingRouter,
)
from flowline.streaming.base import stream_to_files
from flowline.streaming.cached_replay import CachedReplay
from flowline.streaming.enrichment import Enrichment, SnapshotCache
from flowline.streaming.features import FeatureStoreUpdater, FeatureUpkeep, LiveScoring
from flowline.streaming.gate import ReadingQualityGate
from flowline.streaming.hourly_enrichment import HourlyEnrichment
from flowline.streaming.ingest import (
    DEAD_LETTER_SCHEMA,
    DeadLetterReplay,
    PointIngest,
    SensorIngest,
    SensorSinks,
    dead_letters,
)
from flowline.streaming.monitoring import IngestProgress, QualityMonitor
from flowline.streaming.orders import LiveCustomerTotals
from flowline.workspace import resolve_output_dir


def _folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return f"{resolve_output_dir(spark, out_dir)}/streams/{job}"


def _load_current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_features(load(spark, data_dir, "feature_writes"))


def _append_to_files(df: DataFrame, folder: str) -> DataFrame:
    stream_to_files(df, f"{folder}/rows", f"{folder}/checkpoint").awaitTermination()
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def sensor_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Validate the sensor topic and write the clean files, anomaly files and anomaly table."""
    job = SensorIngest(
        spark, _folder(spark, out_dir, "ingest"), threshold=threshold, strict=strict
    )
    return job.catch_up(stream(spark, data_dir, "sensor_messages"))


def sensor_document_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append every message with a device and a value to the document collection."""
    documents = to_documents(stream(spark, data_dir, "sensor_messages"), run_time)
    return _append_to_files(documents, _folder(spark, out_dir, "documents"))


def sensor_point_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the sensor topic into a time-series table with one value per device and second."""
    job = PointIngest(spark, _folder(spark, out_dir, "points"), run_time)
    return job.catch_up(stream(spark, data_dir, "sensor_messages"))


def stream_to_series_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    lookback_hours: float = 24.0,
) -> DataFrame:
    """Stream the topic into a seeded series store and export each measurement's lookback window."""
    out_dir = resolve_output_dir(spark, out_dir)
    job = PointIngest(spark, _folder(spark, out_dir, "series_store"), run_time)
    job.start_from(get_latest_points(load(spark, data_dir, "sensor_points")))
    points = job.catch_up(stream(spark, data_dir, "sensor_messages"))
    lookback = timedelta(hours=lookback_hours)
    return export_measurements(points, f"{out_dir}/iot_data", run_time, lookback)


def stream_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every invalid sensor message with its rejection reason, for repair and replay."""
    invalid_messages = dead_letters(stream(spark, data_dir, "sensor_messages"))
    return _append_to_files(invalid_messages, _folder(spark, out_dir, "dead_letters"))


def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Repair dead letters that only have formatting errors and append them to the ingest sinks."""
    out_dir = resolve_output_dir(spark, out_dir)
    stream_dead_letters(spark, data_dir, out_dir)
    dead_letter_path = f"{_folder(spark, out_dir, 'dead_letters')}/rows"
    sinks = SensorSinks.under(spark, _folder(spark, out_dir, "ingest"))
    job = DeadLetterReplay(
        spark, _folder(spark, out_dir, "dead_letter_replay"), sinks, threshold
    )
    return job.catch_up(stream_files(spark, dead_letter_path, DEAD_LETTER_SCHEMA))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly message, error and anomaly counts for each topic partition."""
    job = QualityMonitor(spark, _folder(spark, out_dir, "quality"))
    return job.catch_up(stream(spark, data_dir, "sensor_messages"))


def stream_progress_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Run the sensor ingest and record throughput, latency and errors for each micro-batch."""
    folder = _folder(spark, out_dir, "monitored_ingest")
    messages = stream_in_batches(
        spark, data_dir, "sensor_messages", batches, f"{folder}/input"
    )
    return IngestProgress(SensorIngest(spark, folder)).catch_up(messages)


def sensor_batch_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grace_minutes: float = 10.0,
) -> DataFrame:
    """Release a device-hour group of readings to the clean table only if all are in range.

    Each batch evaluates the hours that ended at least `grace_minutes` before its latest arrival;
    the remaining hours are evaluated once the stream has caught up.
    """
    gate = ReadingQualityGate(
        spark, _folder(spark, out_dir, "gate"), timedelta(minutes=grace_minutes)
    )
    gate.run(stream(spark, data_dir, "sensor_readings"))
    gate.release()
    return gate.result()


def device_feature_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each device's smoothed average, maximum and last timestamp from the topic."""
    job = FeatureUpkeep(spark, _folder(spark, out_dir, "features"))
    return job.catch_up(stream(spark, data_dir, "sensor_messages")).drop("applied")


def device_feature_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Resume each device's feature updates from its values in an existing feature store."""
    folder = _folder(spark, out_dir, "resumed_features")
    job = FeatureUpkeep(spark, folder, TimePolicy.RUN_TIME, run_time)
    job.start_from(_load_current_features(spark, data_dir))
    return job.catch_up(stream(spark, data_dir, "sensor_messages"))


def feature_store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Maintain the table of current features from the stream of feature writes."""
    folder = _folder(spark, out_dir, "feature_store")
    writes = stream_in_batches(
        spark, data_dir, "feature_writes", batches, f"{folder}/input"
    )
    return FeatureStoreUpdater(spark, folder).catch_up(writes)


def reading_enrichment_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each reading normalised by stored features that are reloaded once an hour."""
    folder = _folder(spark, out_dir, "enrichment")
    cache = SnapshotCache(
        spark, f"{folder}/cache", lambda: _load_current_features(spark, data_dir)
    )
    return Enrichment(spark, folder, cache).catch_up(
        stream(spark, data_dir, "sensor_messages")
    )


def live_cached_enrichment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cache_seconds: int = MAX_FEATURE_AGE,
    steps: int = 2,
) -> DataFrame:
    """Enrich the stored topic through a per-device cache while the feature store is updated."""
    folder = _folder(spark, out_dir, "live_enrichment")
    job = CachedReplay(
        spark, folder, load(spark, data_dir, "feature_writes"), cache_seconds, steps
    )
    return job.catch_up(stream(spark, data_dir, "sensor_messages"))


def features_with_hourly_enrichment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain features and publish enriched readings from one topic, refreshing once an hour."""
    job = HourlyEnrichment(spark, _folder(spark, out_dir, "hourly_enrichment"))
    return job.catch_up(stream(spark, data_dir, "sensor_messages"))


def stream_to_trained_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the features from the topic, then train and save the device regression model."""
    out_dir = resolve_output_dir(spark, out_dir)
    features = device_feature_stream(spark, data_dir, out_dir)
    examples = device_regression.build_labelled_examples(
        features, load(spark, data_dir, "device_labels")
    )
    store = ModelStore(spark, f"{out_dir}/models/stream_regression")
    return device_regression.train(examples, store).scored


def stream_model_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the stream with the device regression model, refreshing predictions as features change.

    The first run releases the model and later runs load it, so all predictions use the same model.
    """
    folder = _folder(spark, out_dir, "scoring")
    store = ModelStore(spark, folder)
    model = store.load()
    if model is None:
        features = _load_current_features(spark, data_dir)
        labels = load(spark, data_dir, "device_labels")
        examples = device_regression.build_labelled_examples(features, labels)
        model = device_regression.release(examples, store)
    return LiveScoring(spark, folder, model).catch_up(
        stream(spark, data_dir, "sensor_readings")
    )


def stream_event_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate readings by event id, keeping each event's first delivery."""
    job = EventDeduplication(spark, _folder(spark, out_dir, "events"))
    return job.catch_up(stream(spark, data_dir, "sensor_readings"))


def stream_hourly_device_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly statistics per device, updating past hours as late readings arrive."""
    job = HourlyDeviceStats(spark, _folder(spark, out_dir, "hourly_stats"))
    return job.catch_up(stream(spark, data_dir, "sensor_readings"))


def stream_device_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each device's activity sessions, merging them when a late reading closes the gap."""
    job = DeviceSessions(spark, _folder(spark, out_dir, "sessions"))
    return job.catch_up(stream(spark, data_dir, "sensor_readings"))


def stream_anomaly_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when a device has three or more distinct anomalies within ten minutes."""
    job = AnomalyBurstDetector(spark, _folder(spark, out_dir, "bursts"))
    return job.catch_up(stream(spark, data_dir, "sensor_readings"))


def stream_late_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route late readings to a separate output, as they distort order-dependent features."""
    job = LateReadingRouter(spark, _folder(spark, out_dir, "late_readings"))
    return job.catch_up(stream(spark, data_dir, "sensor_readings"))


def stream_anomaly_battery_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each anomaly to its device's most recent battery level."""
    job = AnomalyBatteryJoin(spark, _folder(spark, out_dir, "anomaly_battery"))
    readings = stream(spark, data_dir, "sensor_readings")
    return job.catch_up(job.combine(readings, stream(spark, data_dir, "sensor_points")))


def stream_customer_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Incrementally update customer totals as files with new and updated orders arrive."""
    folder = _folder(spark, out_dir, "customer_totals")
    records = stream_in_batches(
        spark, data_dir, "raw_orders", batches, f"{folder}/input"
    )
    return LiveCustomerTotals(spark, folder).catch_up(records)
