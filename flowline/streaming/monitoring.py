"""Metrics for the sensor topic and its ingest job, used by dashboards and alerts."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)

from flowline.functions.times import epoch_hour
from flowline.plans.sensors.readings import (
    ANOMALY_THRESHOLD,
    decode_readings,
    is_anomaly,
)
from flowline.sources.tables import MergeTable, VersionedTable
from flowline.streaming.base import StreamJob
from flowline.streaming.ingest import SensorIngest, outcome
from flowline.workspace import cached

_COUNTS = ("messages", "incomplete", "out_of_range", "accepted", "anomalies")
_COUNTERS_SCHEMA = (
    "".join(f"{name} bigint, " for name in _COUNTS) + "error_share double"
)


def _build_counter_aggregates(threshold: float) -> list[Column]:
    is_accepted = col("outcome") == "accepted"
    return [
        count("*").alias("messages"),
        count_if(col("outcome") == "incomplete").alias("incomplete"),
        count_if(col("outcome") == "out_of_range").alias("out_of_range"),
        count_if(is_accepted).alias("accepted"),
        count_if(is_accepted & is_anomaly(threshold)).alias("anomalies"),
        try_divide(count_if(~is_accepted), count("*")).alias("error_share"),
    ]


class QualityMonitor(StreamJob):
    """Count messages, errors and anomalies per topic partition and arrival hour.

    Each batch's counts are merged into a table, so a message is counted however late it arrives.
    """

    keys = ("partition_no", "arrival_hour")

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = ANOMALY_THRESHOLD
    ) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold
        schema = f"partition_no bigint, arrival_hour timestamp, {_COUNTERS_SCHEMA}"
        self.counters = MergeTable(
            spark, f"{folder}/counters", schema, self.keys, self._add_up
        )

    @classmethod
    def _add_up(cls, counters: DataFrame) -> DataFrame:
        error_count = F.sum("incomplete") + F.sum("out_of_range")
        return counters.groupBy(*cls.keys).agg(
            *(F.sum(name).alias(name) for name in _COUNTS),
            (error_count / F.sum("messages")).alias("error_share"),
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        hour = timestamp_seconds(epoch_hour(col("arrived_at")))
        return decode_readings(source).withColumns(
            {"outcome": outcome(), "arrival_hour": hour}
        )

    def process(self, batch: DataFrame, batch_key: str) -> None:
        counts = batch.groupBy(*self.keys).agg(
            *_build_counter_aggregates(self.threshold)
        )
        self.counters.append(counts, batch_key, merged=True)

    def result(self) -> DataFrame:
        return self.counters.read()


class IngestProgress(StreamJob):
    """Run a `SensorIngest` and record each batch's size, errors, throughput and latency.

    `delay_seconds` is the time from the arrival of the batch's oldest message until it is written.
    """

    def __init__(self, ingest: SensorIngest) -> None:
        super().__init__(ingest.spark, ingest.folder)
        self.ingest = ingest
        self.progress = VersionedTable(
            self.spark,
            f"{self.folder}/progress",
            f"batch_no bigint, finished_at timestamp, {_COUNTERS_SCHEMA}, "
            "processing_seconds double, messages_per_second double, delay_seconds bigint",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return self.ingest.prepare(source)

    def process(self, batch: DataFrame, batch_key: str) -> None:
        start_time = time.perf_counter()
        with cached(batch):
            self.ingest.deliver(batch, batch_key)
            elapsed_seconds = time.perf_counter() - start_time
            now = current_timestamp()
            metrics = batch.agg(
                lit(self.progress.version()).alias("batch_no"),
                now.alias("finished_at"),
                *_build_counter_aggregates(self.ingest.threshold),
                lit(elapsed_seconds).alias("processing_seconds"),
                (count("*") / elapsed_seconds).alias("messages_per_second"),
                (unix_seconds(now) - unix_seconds(F.min("arrived_at"))).alias(
                    "delay_seconds"
                ),
            )
            self.progress.append(metrics, batch_key)

    def result(self) -> DataFrame:
        return self.progress.read()
