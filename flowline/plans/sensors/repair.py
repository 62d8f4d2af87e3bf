"""Recovering the readings of messages that are only misformatted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    json_object_keys,
    lit,
    regexp_substr,
    struct,
    substring_index,
    unix_seconds,
    when,
)

from flowline.operators.cleaning import all_not_null
from flowline.operators.messages import decode_json
from flowline.operators.quality import passes_all_rules
from flowline.plans.sensors.readings import READING_FIELDS, SENSOR_SUITE

_NUMBER_TYPES = {
    "timestamp": "decimal(38,19)",
    "device_id": "bigint",
    "reading_value": "double",
}
_TEXT_TYPES = dict.fromkeys(("event_id", *_NUMBER_TYPES), "string")
_QUOTED_INTEGER_PATTERN = r"\A[0-9]+\z"
_QUOTED_NUMBER_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?\z"
_DATETIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def repair_messages(messages: DataFrame) -> DataFrame:
    """Add `recovered`, and the reading fields of the messages that are usable once repaired.

    An absent key is taken from its upper-case spelling, plain quoted numbers lose their quotes, and
    a time loses its fraction or is read as UTC text such as "2025-06-30 23:59:59". Nothing else is
    guessed: malformed JSON and values out of range stay unusable.
    """
    rows = messages
    for kind, types in (("text", _TEXT_TYPES), ("number", _NUMBER_TYPES)):
        for spell in (str.lower, str.upper):
            schema = ", ".join(
                f"{spell(key)} {type_name}" for key, type_name in types.items()
            )
            fields = struct(*(col(key).alias(key) for key in types))
            decoded = decode_json(rows, schema).withColumn(
                f"_{spell.__name__}_{kind}", fields
            )
            rows = decoded.drop(*types, "well_formed")

    def sent(key: str, kind: str) -> Column:
        """The value of a key if it is of the JSON type `kind`."""
        present = array_contains(json_object_keys("payload"), key)
        return when(present, col(f"_lower_{kind}")[key]).otherwise(
            col(f"_upper_{kind}")[key]
        )

    def text_like(key: str, pattern: str) -> Column:
        return regexp_substr(sent(key, "text"), lit(pattern))

    # A decimal field also accepts quoted numbers, in more forms than may be repaired.
    unquoted_time = sent("timestamp", "text").isNull()
    written = concat(text_like("timestamp", _DATETIME_PATTERN), lit("Z")).try_cast(
        "timestamp"
    )
    repaired = rows.select(
        *messages.columns,
        sent("event_id", "text").alias("event_id"),
        coalesce(
            when(unquoted_time, sent("timestamp", "number").try_cast("bigint")),
            substring_index(
                text_like("timestamp", _QUOTED_NUMBER_PATTERN), ".", 1
            ).try_cast("bigint"),
            unix_seconds(written),
        ).alias("event_time"),
        coalesce(
            sent("device_id", "number"),
            text_like("device_id", _QUOTED_INTEGER_PATTERN).try_cast("bigint"),
        ).alias("device_id"),
        coalesce(
            sent("reading_value", "number"),
            text_like("reading_value", _QUOTED_NUMBER_PATTERN).try_cast("double"),
        ).alias("reading_value"),
    )
    judged = repaired.withColumn(
        "recovered", all_not_null(READING_FIELDS) & passes_all_rules(SENSOR_SUITE)
    )
    values = (when(col("recovered"), col(name)).alias(name) for name in READING_FIELDS)
    return judged.select(*messages.columns, "recovered", *values)
