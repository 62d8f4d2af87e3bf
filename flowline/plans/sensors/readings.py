"""What a sensor reading is, when it is valid and when it is an anomaly.

Everything here but `timelines` works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan

from flowline.functions.numbers import finite_or_default
from flowline.operators.cleaning import TimePolicy, resolve_event_time, drop_null_rows
from flowline.operators.messages import decode_json, encode_json
from flowline.operators.quality import Between, NotNull
from flowline.operators.sequences import Sequences

# The JSON object that devices send. Its `timestamp` is called `event_time` once decoded.
MESSAGE_SCHEMA = (
    "event_id string, timestamp bigint, device_id bigint, reading_value double"
)
READING_SCHEMA = (
    "event_id string, event_time bigint, device_id bigint, reading_value double"
)
READING_FIELDS = ("event_id", "event_time", "device_id", "reading_value")
# The least that makes a message worth storing or learning from.
MEASUREMENT_FIELDS = ("device_id", "reading_value")
DOCUMENT_FIELDS = (*MEASUREMENT_FIELDS, "event_time")
EVENT_ORDER = ("event_time", "event_id", "reading_value")

# The sensors' range, and the reading above which a device needs attention.
MIN_READING = 0.0
MAX_READING = 100.0
ANOMALY_THRESHOLD = 70.0

RANGE_RULES = (
    Between("event_time", 1),
    Between("device_id", 1),
    Between("reading_value", MIN_READING, MAX_READING),
)
SENSOR_SUITE = (NotNull("event_id"), *RANGE_RULES)
FULL_SENSOR_SUITE = (*SENSOR_SUITE, *(NotNull(rule.column) for rule in RANGE_RULES))


def decode_readings(messages: DataFrame) -> DataFrame:
    """Add the four reading fields and `well_formed` to messages, dropping none."""
    return decode_json(messages, MESSAGE_SCHEMA).withColumnRenamed(
        "timestamp", "event_time"
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings as device messages. JSON has no NaN or infinity, so those become null."""
    fields = readings.select(
        "event_id",
        col("event_time").alias("timestamp"),
        "device_id",
        finite_or_default(col("reading_value")).alias("reading_value"),
    )
    return encode_json(fields)


def decode_measurements(messages: DataFrame) -> DataFrame:
    """The decoded messages that name a device and a value, whatever else is wrong with them."""
    decoded = decode_readings(messages).drop("payload", "well_formed", "event_id")
    return drop_null_rows(decoded, MEASUREMENT_FIELDS)


def to_documents(messages: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """One three-field document per measurement; a missing time becomes the run time."""
    timed = resolve_event_time(
        decode_measurements(messages), TimePolicy.OWN_OR_RUN_TIME, run_time
    )
    return timed.select(*DOCUMENT_FIELDS)


def is_anomaly(
    threshold: float = ANOMALY_THRESHOLD, column: str = "reading_value"
) -> Column:
    """True for a reading strictly above `threshold`, and for NaN.

    Spark ranks NaN above every number anyway, but Parquet statistics leave it out, so a bare
    comparison pushed down to the files could skip it.
    """
    return (col(column) > threshold) | isnan(column)


def detect_anomalies(
    readings: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """The complete readings that are anomalies, in the sensors' range or not."""
    return drop_null_rows(readings, READING_FIELDS).where(is_anomaly(threshold))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """The readings that have all four fields, each a number within its range."""
    return readings.where(
        col("event_id").isNotNull()
        & (col("event_time") >= 1)
        & (col("device_id") >= 1)
        & col("reading_value").between(MIN_READING, MAX_READING)
    )


def deduplicate_valid_readings(readings: DataFrame) -> DataFrame:
    """The four fields of the valid readings, with resent copies counting once."""
    return filter_valid_readings(readings).select(*READING_FIELDS).distinct()


def build_device_sequences(readings: DataFrame) -> Sequences:
    """Each device's `valid_events` in the order in which they happened."""
    events = filter_valid_readings(readings).select(*READING_FIELDS)
    return Sequences.of(
        events, ["device_id"], EVENT_ORDER, distinct=True, sized_by=readings
    )
