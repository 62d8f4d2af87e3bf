"""DuckDB SQL reference queries for the streaming jobs' final results at default settings.

Tests compare job output against these queries, regardless of micro-batch boundaries and restarts.
"""

from flowline.plans.features.sql import CURRENT_FEATURES_CTE, smoothed_average_sql
from flowline.plans.models.sql import RELEASED_MODEL_CTE
from flowline.plans.orders.sql import TYPED_RECORDS_CTE
from flowline.plans.sensors.sql import DECODED_MESSAGES_CTE, VALID_READINGS_CTE

_ARRIVAL_ORDER = "arrived_at, partition_no, log_offset"

_MEASUREMENTS_CTE = f"""{DECODED_MESSAGES_CTE},
measurements AS (
    SELECT * FROM decoded WHERE device_id IS NOT NULL AND reading_value IS NOT NULL)"""

_VALIDATED_MESSAGES_CTE = f"""{DECODED_MESSAGES_CTE},
checked AS (
    SELECT *,
           CASE WHEN event_id IS NULL THEN 'event_id' WHEN event_time IS NULL THEN 'timestamp'
                WHEN device_id IS NULL THEN 'device_id'
                WHEN reading_value IS NULL THEN 'reading_value' END AS missing,
           CASE WHEN event_time < 1 THEN 'timestamp' WHEN device_id < 1 THEN 'device_id'
                WHEN reading_value NOT BETWEEN 0 AND 100 THEN 'reading_value' END AS outside,
           missing IS NULL AND outside IS NULL AS usable
    FROM decoded)"""


def _normalize_reading_sql(max_expr: str) -> str:
    return f"""CASE WHEN isfinite({max_expr}) AND {max_expr} <> 0
        THEN round_even(reading_value / {max_expr}::DOUBLE * 10000, 0) / 10000 END"""


SENSOR_STREAM_INGEST = f"""
WITH {_VALIDATED_MESSAGES_CTE}
SELECT unnest(if(reading_value > 70, ['clean', 'anomaly_files', 'anomaly_table'], ['clean']))
           AS sink,
       event_id, event_time, device_id, reading_value
FROM checked WHERE usable
"""

SENSOR_DOCUMENT_INGEST = f"""
WITH {_MEASUREMENTS_CTE}
SELECT device_id, reading_value, coalesce(event_time, 1751328000) AS event_time FROM measurements
"""

SENSOR_POINT_INGEST = f"""
WITH {_MEASUREMENTS_CTE}
SELECT 'sensor_readings' AS measurement, device_id::VARCHAR AS device_tag,
       'reading_value' AS field_name, to_timestamp(second) AS point_time,
       last(reading_value ORDER BY {_ARRIVAL_ORDER}) AS field_value
FROM (SELECT *, coalesce(event_time, 1751328000) AS second FROM measurements)
WHERE second BETWEEN 0 AND 9223372036 GROUP BY device_id, second
"""

STREAM_DEAD_LETTERS = f"""
WITH {_VALIDATED_MESSAGES_CTE}
SELECT partition_no, log_offset,
       CASE WHEN NOT well_formed THEN 'malformed' WHEN missing IS NOT NULL THEN 'missing_field'
            ELSE 'out_of_range' END AS reason,
       CASE WHEN well_formed THEN coalesce(missing, outside) END AS field_name, payload
FROM checked WHERE NOT usable
"""

STREAM_QUALITY_MONITOR = f"""
WITH {_VALIDATED_MESSAGES_CTE}
SELECT partition_no, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS messages,
       count(missing) AS incomplete, count(outside) FILTER (missing IS NULL) AS out_of_range,
       count(*) FILTER (usable) AS accepted,
       count(*) FILTER (usable AND reading_value > 70) AS anomalies,
       (incomplete + out_of_range) / messages AS error_share
FROM checked GROUP BY 1, 2
"""

SENSOR_BATCH_GATE = """
SELECT device_id, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS row_count,
       CASE WHEN bool_or(event_time < 1) THEN 'event_time_range'
            WHEN device_id < 1 THEN 'device_id_range'
            WHEN bool_or(NOT isnan(reading_value) AND reading_value NOT BETWEEN 0 AND 100)
                THEN 'reading_value_range' END AS failed_rule,
       if(failed_rule IS NULL, row_count, 0) AS released_rows
FROM sensor_readings
WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND device_id IS NOT NULL
  AND reading_value IS NOT NULL
GROUP BY 1, 2
"""

DEVICE_FEATURE_STREAM = f"""
WITH {_MEASUREMENTS_CTE}
SELECT device_id, {smoothed_average_sql(f"list(reading_value ORDER BY {_ARRIVAL_ORDER})")} AS avg_reading,
       greatest(max(reading_value), 0) AS max_reading,
       last(coalesce(event_time, 0) ORDER BY {_ARRIVAL_ORDER}) AS feature_time
FROM measurements GROUP BY device_id
"""

DEVICE_FEATURE_RESUME = f"""
WITH {_MEASUREMENTS_CTE}, {CURRENT_FEATURES_CTE},
updates AS (
    SELECT device_id, list(reading_value ORDER BY {_ARRIVAL_ORDER}) AS readings
    FROM measurements GROUP BY device_id)
SELECT device_id,
       {smoothed_average_sql("readings", "if(isfinite(c.avg_reading), c.avg_reading, 0)")} AS avg_reading,
       greatest(list_max(readings), if(isfinite(c.max_reading), c.max_reading, 0)) AS max_reading,
       1751328000::BIGINT AS feature_time, len(readings) AS applied
FROM updates LEFT JOIN current_features c USING (device_id)
UNION ALL
SELECT device_id, avg_reading, max_reading, feature_time, 0
FROM current_features ANTI JOIN updates USING (device_id)
"""

FEATURE_STORE_UPSERT = f"""
WITH {CURRENT_FEATURES_CTE}
SELECT device_id, write_id, avg_reading, max_reading, feature_time FROM current_features
"""

READING_ENRICHMENT_STREAM = f"""
WITH {_MEASUREMENTS_CTE}, {CURRENT_FEATURES_CTE}
SELECT device_id, reading_value AS original_reading,
       {_normalize_reading_sql("max_reading")} AS normalized_reading, avg_reading::DOUBLE AS avg_reading
FROM measurements LEFT JOIN current_features USING (device_id)
"""

LIVE_CACHED_ENRICHMENT = f"""
WITH RECURSIVE {_MEASUREMENTS_CTE},
arrivals AS MATERIALIZED (SELECT DISTINCT device_id, arrived_at FROM measurements),
fetches AS (
    SELECT device_id, min(arrived_at) AS fetched_at FROM arrivals GROUP BY device_id
    UNION ALL
    SELECT device_id, min(arrived_at) FROM fetches JOIN arrivals USING (device_id)
    WHERE epoch_us(arrived_at) - epoch_us(fetched_at) >= 3600000000 GROUP BY device_id),
entries AS (
    SELECT f.*, avg_reading, max_reading
    FROM fetches f LEFT JOIN feature_writes w
      ON f.device_id = w.device_id AND feature_time::HUGEINT * 1000000 <= epoch_us(fetched_at)
    QUALIFY row_number() OVER (PARTITION BY f.device_id, fetched_at
                               ORDER BY feature_time DESC, write_id DESC) = 1)
SELECT partition_no, log_offset, m.device_id, reading_value AS original_reading,
       {_normalize_reading_sql("max_reading")} AS normalized_reading, avg_reading::DOUBLE AS avg_reading,
       fetched_at
FROM measurements m ASOF JOIN entries e ON m.device_id = e.device_id AND arrived_at >= fetched_at
"""

STREAM_TO_SERIES_EXPORT = f"""
WITH writes AS (
    SELECT *, false AS streamed FROM sensor_points
    UNION ALL BY NAME SELECT *, true AS streamed FROM ({SENSOR_POINT_INGEST})),
points AS (
    SELECT measurement, device_tag, point_time, field_name,
           last(field_value ORDER BY streamed, write_id) AS field_value
    FROM writes WHERE epoch(point_time) >= 1751241600 AND epoch(point_time) < 1751328000
    GROUP BY ALL)
SELECT measurement, device_tag, point_time, fields.field_name,
       max(field_value) FILTER (points.field_name = fields.field_name) AS field_value
FROM points JOIN (SELECT DISTINCT measurement, field_name FROM points) fields USING (measurement)
GROUP BY ALL
"""


def _extract_json_field_sql(key: str) -> str:
    """Return SQL selecting a key's JSON type and text, using the upper-case key if it is absent."""
    path = f"if(json_exists(object, '$.{key}'), '$.{key}', '$.{key.upper()}')"
    return f"json_type(object, {path}) AS {key}_type, object ->> {path} AS {key}_text"


DEAD_LETTER_REPLAY = f"""
WITH {_VALIDATED_MESSAGES_CTE},
sent AS (
    SELECT partition_no, log_offset, {_extract_json_field_sql("event_id")}, {_extract_json_field_sql("timestamp")},
           {_extract_json_field_sql("device_id")}, {_extract_json_field_sql("reading_value")}
    FROM objects SEMI JOIN (FROM checked WHERE NOT usable) USING (partition_no, log_offset)),
repaired AS (
    SELECT partition_no, log_offset, if(event_id_type = 'VARCHAR', event_id_text, NULL) AS event,
           CASE WHEN regexp_full_match(timestamp_text, '[0-9]+([.][0-9]+)?')
                THEN TRY_CAST(split_part(timestamp_text, '.', 1) AS BIGINT)
                WHEN regexp_replace(timestamp_text, '[0-9]', '0', 'g') = '0000-00-00 00:00:00'
                THEN epoch(try_strptime(timestamp_text, '%Y-%m-%d %H:%M:%S'))::BIGINT END AS second,
           CASE WHEN regexp_full_match(device_id_text, '[0-9]+')
                THEN TRY_CAST(device_id_text AS BIGINT) END AS device,
           CASE WHEN reading_value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(reading_value_text, '[0-9]+([.][0-9]+)?')
                THEN TRY_CAST(reading_value_text AS DOUBLE) END AS reading
    FROM sent)
SELECT partition_no, log_offset,
       coalesce(event IS NOT NULL AND second >= 1 AND device >= 1 AND reading BETWEEN 0 AND 100,
                false) AS recovered,
       if(recovered, event, NULL) AS event_id, if(recovered, second, NULL) AS event_time,
       if(recovered, device, NULL) AS device_id, if(recovered, reading, NULL) AS reading_value
FROM repaired
"""

FEATURES_WITH_HOURLY_ENRICHMENT = f"""
WITH {_MEASUREMENTS_CTE},
history AS (
    SELECT device_id, list(reading_value ORDER BY {_ARRIVAL_ORDER}) AS readings
    FROM measurements GROUP BY device_id),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY device_id ORDER BY date_trunc('hour', arrived_at)) - 1
                  AS seen
    FROM measurements)
SELECT partition_no, log_offset, device_id, reading_value AS original_reading,
       {_normalize_reading_sql("greatest(list_max(readings[1:seen]), 0)")} AS normalized_reading,
       CASE WHEN seen > 0 THEN {smoothed_average_sql("readings[1:seen]")} END AS avg_reading
FROM ranked JOIN history USING (device_id)
"""

STREAM_MODEL_SCORING = f"""
WITH {RELEASED_MODEL_CTE},
live AS (
    SELECT device_id,
           {smoothed_average_sql("list(reading_value ORDER BY arrived_at, reading_value)")} AS avg_reading,
           greatest(max(reading_value), 0) AS max_reading
    FROM sensor_readings WHERE device_id IS NOT NULL AND isfinite(reading_value) GROUP BY device_id)
SELECT live.*, intercept + avg_weight * avg_reading + max_weight * max_reading AS prediction
FROM live LEFT JOIN model ON true
"""

STREAM_EVENT_DEDUP = """
SELECT event_id, event_time, device_id, reading_value, arrived_at FROM sensor_readings
WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND device_id IS NOT NULL
  AND reading_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id
                           ORDER BY arrived_at, event_time, device_id, reading_value) = 1
"""

STREAM_HOURLY_DEVICE_STATS = f"""
WITH {VALID_READINGS_CTE}
SELECT device_id, event_time // 3600 * 3600 AS window_start, count(*) AS readings,
       count(*) FILTER (reading_value > 70) AS anomalies, min(reading_value) AS min_reading,
       max(reading_value) AS max_reading, avg(reading_value) AS mean_reading
FROM valid GROUP BY 1, 2
"""

STREAM_DEVICE_SESSIONS = f"""
WITH {VALID_READINGS_CTE},
paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time)
                  AS pause
    FROM valid),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY device_id ORDER BY event_time)
                  AS session_no
    FROM paused)
SELECT device_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS readings,
       count(*) FILTER (reading_value > 70) AS anomalies, avg(reading_value) AS mean_reading
FROM numbered GROUP BY device_id, session_no
"""

STREAM_ANOMALY_BURSTS = f"""
WITH {VALID_READINGS_CTE}
SELECT device_id, window_start, count(DISTINCT event_id) AS anomalies,
       max(reading_value) AS peak_reading
FROM (SELECT *, event_time // 300 * 300 - unnest([0, 300]) AS window_start
      FROM valid WHERE reading_value > 70)
GROUP BY 1, 2 HAVING anomalies >= 3
"""

STREAM_LATE_READINGS = f"""
WITH {VALID_READINGS_CTE}
SELECT event_id, event_time, device_id, reading_value, arrived_at,
       max(event_time) FILTER (event_time <= epoch(arrived_at))
           OVER (PARTITION BY device_id ORDER BY epoch_us(arrived_at)
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark,
       high_mark - event_time AS seconds_late
FROM valid QUALIFY seconds_late > 600
"""

STREAM_ANOMALY_BATTERY_JOIN = f"""
WITH {VALID_READINGS_CTE}
SELECT event_id, event_time, device_id, reading_value, point_time AS battery_time,
       field_value AS battery_level
FROM (SELECT *, row_number() OVER () AS row_no FROM valid WHERE reading_value > 70)
LEFT JOIN (FROM sensor_points
           WHERE measurement = 'sensor_readings' AND field_name = 'battery_level')
       ON device_tag = device_id::VARCHAR
      AND epoch(point_time) BETWEEN event_time - 300 AND event_time
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY point_time DESC, write_id DESC) = 1
"""

STREAM_CUSTOMER_TOTALS = f"""
WITH {TYPED_RECORDS_CTE},
current_orders AS (
    SELECT * FROM typed
    WHERE order_id IS NOT NULL AND coalesce(customer_id, 1) >= 1 AND coalesce(amount, 1) >= 0.01
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT customer_id, fsum(coalesce(amount, 0)) AS total_spent, count(*) AS order_count
FROM current_orders GROUP BY customer_id
"""
