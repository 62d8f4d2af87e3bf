"""DuckDB reference queries that tests use to verify the sensor jobs at default settings."""

# DuckDB accepts trailing commas, which are invalid JSON.
DECODED_MESSAGES_CTE = r"""
objects AS (
    SELECT *, regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]')
                  AS trailing_comma,
           CASE WHEN json_valid(payload) AND NOT trailing_comma THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS object
    FROM sensor_messages),
decoded AS (
    SELECT partition_no, log_offset, arrived_at, payload, object IS NOT NULL AS well_formed,
           CASE WHEN json_type(object, '$.event_id') = 'VARCHAR'
                THEN object ->> '$.event_id' END AS event_id,
           CASE WHEN json_type(object, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(object ->> '$.timestamp' AS BIGINT) END AS event_time,
           CASE WHEN json_type(object, '$.device_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(object ->> '$.device_id' AS BIGINT) END AS device_id,
           CASE WHEN json_type(object, '$.reading_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(object ->> '$.reading_value' AS DOUBLE) END AS reading_value
    FROM objects)"""

VALID_READINGS_CTE = """
valid AS (
    SELECT * FROM sensor_readings
    WHERE event_id IS NOT NULL AND event_time >= 1 AND device_id >= 1
      AND reading_value BETWEEN 0 AND 100)"""

VALID_EVENTS_CTE = f"""{VALID_READINGS_CTE},
events AS (
    SELECT *, row_number() OVER (PARTITION BY device_id
                                 ORDER BY event_time, event_id, reading_value) AS reading_no
    FROM (SELECT DISTINCT event_id, event_time, device_id, reading_value FROM valid))"""

SENSOR_MESSAGE_DECODE = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT partition_no, log_offset, event_id, event_time, device_id, reading_value FROM decoded
"""

SENSOR_QUALITY_REPORT = " UNION ALL ".join(
    f"""
SELECT {rule_no} AS rule_no, '{rule_name}' AS rule_name, count(*) AS checked_rows,
       count(*) FILTER ({failure_condition}) AS failed_rows, failed_rows = 0 AS passed
FROM sensor_readings WHERE {row_filter}
"""
    for rule_no, rule_name, row_filter, failure_condition in [
        (1, "event_id_not_null", "true", "event_id IS NULL"),
        (2, "event_time_range", "event_time IS NOT NULL", "event_time < 1"),
        (3, "device_id_range", "device_id IS NOT NULL", "device_id < 1"),
        (
            4,
            "reading_value_range",
            "NOT isnan(reading_value)",
            "reading_value NOT BETWEEN 0 AND 100",
        ),
        (5, "event_time_not_null", "true", "event_time IS NULL"),
        (6, "device_id_not_null", "true", "device_id IS NULL"),
        (7, "reading_value_not_null", "true", "reading_value IS NULL"),
    ]
)

SENSOR_DOCUMENT_ARCHIVE = """
SELECT 'iot_data_20250701_000000' AS archive_name, device_id, reading_value, event_time
FROM sensor_readings
"""

ANOMALY_BACKFILL = """
SELECT event_id, event_time, device_id, reading_value,
       (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_day
FROM sensor_readings
WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND device_id IS NOT NULL
  AND (reading_value > 70 OR isnan(reading_value))
"""

READING_ARCHIVE_COMPACTION = """
SELECT (first_arrival AT TIME ZONE 'UTC')::DATE AS arrival_day, count(*) AS row_count,
       sum(copies - 1)::BIGINT AS copies_dropped, count(DISTINCT device_id) AS devices,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time
FROM (SELECT event_id, event_time, device_id, reading_value,
             min(arrived_at) AS first_arrival, count(*) AS copies
      FROM sensor_readings GROUP BY ALL)
GROUP BY 1
"""

TOP_ANOMALOUS_DEVICES = f"""
WITH {VALID_EVENTS_CTE},
daily AS (
    SELECT event_time // 86400 * 86400 AS day_start, device_id, count(*) AS readings,
           count(*) FILTER (reading_value > 70) AS anomalies, max(reading_value) AS peak_reading
    FROM events GROUP BY 1, 2 HAVING anomalies > 0)
SELECT day_start,
       row_number() OVER (PARTITION BY day_start
           ORDER BY anomalies DESC, peak_reading DESC, device_id)::INT AS device_rank,
       device_id, readings, anomalies, peak_reading
FROM daily QUALIFY device_rank <= 10
"""

ANOMALY_EPISODES = f"""
WITH {VALID_EVENTS_CTE},
islands AS (
    SELECT device_id, min(event_time) AS start_time, max(event_time) AS end_time,
           count(*) AS readings, max(reading_value) AS peak_reading, max(reading_no) AS last_no
    FROM (SELECT *, reading_no - row_number() OVER (PARTITION BY device_id ORDER BY reading_no)
                        AS island
          FROM events WHERE reading_value > 70)
    GROUP BY device_id, island)
SELECT i.device_id, row_number() OVER (PARTITION BY i.device_id ORDER BY last_no) AS episode_no,
       start_time, end_time, readings, peak_reading, e.event_time AS recovered_time
FROM islands i LEFT JOIN events e ON e.device_id = i.device_id AND e.reading_no = i.last_no + 1
"""

DEVICE_SILENCES = f"""
WITH {VALID_READINGS_CTE}
SELECT device_id, event_time AS last_seen,
       lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS resumed,
       coalesce(resumed, 1751328000) - event_time AS silent_seconds
FROM (SELECT DISTINCT device_id, event_time FROM valid WHERE event_time < 1751328000)
QUALIFY silent_seconds > 3600
"""

STUCK_SENSOR_RUNS = f"""
WITH {VALID_EVENTS_CTE}
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY min(reading_no)) AS run_no,
       reading_value, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS readings
FROM (SELECT *, reading_no - row_number() OVER (PARTITION BY device_id, reading_value
                                                ORDER BY reading_no) AS island
      FROM events)
GROUP BY device_id, reading_value, island HAVING readings >= 5
"""

READING_SPIKES = f"""
WITH {VALID_EVENTS_CTE}
SELECT device_id, event_time, event_id, reading_value,
       avg(reading_value) OVER recent AS baseline_mean,
       (reading_value - baseline_mean) / greatest(stddev_samp(reading_value) OVER recent, 1)
           AS z_score
FROM events
WINDOW recent AS (PARTITION BY device_id ORDER BY reading_no
                  ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY reading_no > 20 AND abs(z_score) > 3
"""

READING_DRIFT = f"""
WITH {VALID_EVENTS_CTE},
shares AS (
    SELECT *, count(*) FILTER (NOT recent) OVER up_to / count(*) FILTER (NOT recent) OVER device
              - count(*) FILTER (recent) OVER up_to / count(*) FILTER (recent) OVER device AS gap
    FROM (SELECT *, event_time >= 1750723200 AS recent FROM events)
    WINDOW device AS (PARTITION BY device_id),
           up_to AS (PARTITION BY device_id ORDER BY reading_value))
SELECT device_id, count(*) FILTER (NOT recent) AS baseline_count,
       count(*) FILTER (recent) AS recent_count,
       avg(reading_value) FILTER (NOT recent) AS baseline_mean,
       avg(reading_value) FILTER (recent) AS recent_mean, max(abs(gap)) AS ks_distance
FROM shares GROUP BY device_id HAVING baseline_count > 0 AND recent_count > 0
"""

ARRIVAL_DELAY_REPORT = """
SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS readings,
       count(*) FILTER (delay > 600) AS late_readings,
       count(*) FILTER (delay < 0) AS ahead_readings,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM (SELECT arrived_at, floor(epoch(arrived_at))::BIGINT - event_time AS delay
      FROM sensor_readings WHERE event_time >= 1)
GROUP BY 1
"""

ANOMALY_THRESHOLD_SWEEP = f"""
WITH {VALID_READINGS_CTE}
SELECT threshold, count(*) FILTER (reading_value > threshold) AS anomalies,
       anomalies / count(*) AS anomaly_share,
       count(DISTINCT device_id) FILTER (reading_value > threshold) AS devices
FROM (SELECT *, unnest(range(50, 100, 5))::DOUBLE AS threshold FROM valid) GROUP BY threshold
"""
