"""DuckDB reference queries that tests use to verify the series jobs at default settings."""

_LATEST_POINTS_CTE = """
latest AS (
    SELECT measurement, device_tag, field_name, point_time,
           arg_max(field_value, write_id) AS field_value, count(*) AS writes
    FROM sensor_points GROUP BY ALL)"""

POINTS_COMPACTION = f"WITH {_LATEST_POINTS_CTE} SELECT * FROM latest"

SERIES_RECENT_EXPORT = f"""
WITH {_LATEST_POINTS_CTE}
SELECT device_tag, point_time,
       max(field_value) FILTER (field_name = 'reading_value') AS reading_value,
       max(field_value) FILTER (field_name = 'battery_level') AS battery_level,
       max(field_value) FILTER (field_name = 'signal_dbm') AS signal_dbm,
       max(field_value) FILTER (field_name = 'reboot_count') AS reboot_count
FROM latest
WHERE measurement = 'sensor_readings' AND point_time >= TIMESTAMPTZ '2025-06-30 00:00:00+00'
  AND point_time < TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY device_tag, point_time
"""

SERIES_DOWNSAMPLE = f"""
WITH {_LATEST_POINTS_CTE}
SELECT measurement, device_tag, field_name, date_trunc('hour', point_time) AS hour_start,
       count(*) AS points, min(field_value) AS min_value, max(field_value) AS max_value,
       avg(field_value) AS mean_value, arg_min(field_value, point_time) AS open_value,
       arg_max(field_value, point_time) AS close_value
FROM latest WHERE isfinite(field_value) GROUP BY 1, 2, 3, 4
"""

SERIES_GAP_FILL = f"""
WITH {_LATEST_POINTS_CTE},
pairs AS (
    SELECT *, epoch_us(point_time) AS t0, lead(epoch_us(point_time)) OVER series AS t1,
           lead(field_value) OVER series AS next_value
    FROM latest WHERE isfinite(field_value)
    WINDOW series AS (PARTITION BY measurement, device_tag, field_name ORDER BY point_time)),
ticks AS (
    SELECT *, (t0 // 300000000 + unnest(range(14))) * 300000000 AS tick
    FROM pairs WHERE t1 - t0 <= 3600000000)
SELECT measurement, device_tag, field_name, point_time AS grid_time, field_value,
       false AS interpolated
FROM pairs WHERE t0 % 300000000 = 0
UNION ALL
SELECT measurement, device_tag, field_name, to_timestamp(tick // 1000000),
       field_value + (next_value - field_value) * (tick - t0) / (t1 - t0), true
FROM ticks WHERE t0 < tick AND tick < t1
"""
