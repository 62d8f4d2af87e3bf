"""Conversion between JSON messages and typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from flowline.functions.logic import evaluate_once

_CORRUPT_RECORD_COL = "_suspect"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
}
_NON_STRING_JSON = r"\A(?:[\[{]|(?:true|false|-?[0-9][0-9.eE+-]*+)\z)"


def decode_json(messages: DataFrame, schema: str, column: str = "payload") -> DataFrame:
    """Parse JSON into one column per field of the flat DDL `schema`, plus a `well_formed` flag.

    A missing or mistyped field is null and does not affect the other fields. A payload that is
    not a JSON object is flagged as malformed, and all its fields are null. No rows are dropped.
    """
    payload = col(column).cast("string")
    parsed = from_json(payload, f"{schema}, {_CORRUPT_RECORD_COL} string", _STRICT_JSON)
    record = col("_record")
    # from_json ignores trailing text, and marks both type mismatches and malformed JSON as corrupt.
    # Only corrupt records are reparsed to distinguish the two cases.
    ends_with_brace = payload.endswith("}") | payload.rlike(r"\}[ \t\r\n]++\z")
    json_type = schema_of_variant(try_parse_json(payload))
    is_object = record[_CORRUPT_RECORD_COL].isNull() | json_type.startswith(
        "OBJECT"
    ).eqNullSafe(True)
    well_formed = record.isNotNull() & ends_with_brace & is_object
    fields = {
        field.name: when(well_formed, _strict_field(payload, record, field))
        for field in StructType.fromDDL(schema)
    }
    records = messages.withColumn("_record", evaluate_once(parsed))
    return records.withColumns({**fields, "well_formed": well_formed}).drop("_record")


def _strict_field(payload: Column, record: Column, field: StructField) -> Column:
    """Return a parsed field, or null if `from_json` coerced a non-string value to a string."""
    value = record[field.name]
    if not isinstance(field.dataType, StringType):
        return value
    raw_value = try_variant_get(
        try_parse_json(payload), f"$['{field.name}']", "variant"
    )
    is_coerced = value.rlike(_NON_STRING_JSON) & (
        schema_of_variant(raw_value) != "STRING"
    )
    return when(is_coerced, None).otherwise(value)


def encode_json(
    df: DataFrame, column: str = "payload", beside: Sequence[str] = ()
) -> DataFrame:
    """Serialize each row as single-line JSON, including null fields.

    Columns in `beside` are excluded from the payload and passed through unchanged.
    """
    fields = struct(*(name for name in df.columns if name not in beside))
    return df.select(
        *beside, to_json(fields, {"ignoreNullFields": "false"}).alias(column)
    )
