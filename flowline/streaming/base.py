"""Base class for streaming jobs and helpers for starting streaming queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowline.errors import DataError
from flowline.workspace import short_lived_scratch

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def _build_stream_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def stream_to_files(
    stream: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once semantics.

    With a trigger `interval` such as "30 seconds", the query runs until stopped. Otherwise it
    processes the data available at startup and terminates.
    """
    return (
        _build_stream_writer(stream, checkpoint, interval)
        .format("parquet")
        .start(folder)
    )


def for_each_batch(
    stream: DataFrame,
    process: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process`, such as a sink's `append`, with each micro-batch and its idempotency key.

    A batch replayed after a restart has the same key, so sinks can detect duplicates. The key
    includes the checkpoint's query ID, so batch IDs from different checkpoints do not collide.
    """

    def process_with_key(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        with short_lived_scratch(batch.sparkSession):
            process(batch, f"{batch_id:08d}-{query_id}")

    return (
        _build_stream_writer(stream, checkpoint, interval)
        .foreachBatch(process_with_key)
        .start()
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._rejection: DataError | None = None

    def prepare(self, source: DataFrame) -> DataFrame:
        """Transform the source stream before micro-batch processing."""
        return source

    @abstractmethod
    def process(self, batch: DataFrame, batch_key: str) -> None:
        """Process one prepared micro-batch. Must be safe to retry after any interruption."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self,
        source: DataFrame,
        interval: str | None = None,
        checkpoint: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the job, triggering every `interval` or using `availableNow` if unset."""
        self._rejection = None
        checkpoint = checkpoint or f"{self.folder}/checkpoint"
        stream = self.prepare(source)
        return for_each_batch(stream, self._on_batch, checkpoint, interval)

    def run(
        self,
        source: DataFrame,
        interval: str | None = None,
        checkpoint: str | None = None,
    ) -> None:
        """Start the job and await termination. Re-raise the `DataError` of a rejected batch."""
        try:
            self.start(source, interval, checkpoint).awaitTermination()
        except StreamingQueryException as exc:
            if self._rejection is not None:
                raise self._rejection from exc
            raise

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all data currently available in `source` and return the result."""
        self.run(source)
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_key: str) -> None:
        try:
            self.process(batch, batch_key)
        except DataError as exc:
            self._rejection = exc
            raise
