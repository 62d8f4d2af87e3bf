"""DuckDB reference queries used to test the feature jobs at their default settings."""

from flowline.plans.sensors.sql import VALID_READINGS_CTE


def smoothed_average_sql(values: str, start: str = "0") -> str:
    """Build a SQL expression that reduces a list of readings to its exponential moving average."""
    return f"list_reduce(list_prepend(({start})::DOUBLE, {values}), lambda a, x: (a + x) / 2)"


CURRENT_FEATURES_CTE = """
current_features AS (
    SELECT * FROM feature_writes
    QUALIFY row_number() OVER (PARTITION BY device_id
                               ORDER BY feature_time DESC, write_id DESC) = 1)"""

_APPLIED_READINGS_CTE = """
applied AS (
    SELECT device_id, coalesce(event_time, 0) AS event_time, reading_value,
           row_number() OVER (PARTITION BY device_id ORDER BY coalesce(event_time, 0),
                              event_id NULLS FIRST, reading_value) AS reading_no
    FROM sensor_readings WHERE device_id IS NOT NULL AND isfinite(reading_value))"""

DEVICE_FEATURES_REBUILD = f"""
WITH {_APPLIED_READINGS_CTE}
SELECT device_id, {smoothed_average_sql("list(reading_value ORDER BY reading_no)")} AS avg_reading,
       greatest(max(reading_value), 0) AS max_reading, max(event_time) AS feature_time,
       count(*) AS readings
FROM applied GROUP BY device_id
"""

DEVICE_FEATURE_HISTORY = f"""
WITH {_APPLIED_READINGS_CTE}
SELECT device_id, reading_no, event_time, reading_value,
       {smoothed_average_sql("list(reading_value) OVER so_far")} AS avg_reading,
       greatest(max(reading_value) OVER so_far, 0) AS max_reading
FROM applied WINDOW so_far AS (PARTITION BY device_id ORDER BY reading_no)
"""

FEATURE_LOOKUP = f"""
WITH {CURRENT_FEATURES_CTE}
SELECT device_id, write_id IS NOT NULL AS found, avg_reading, max_reading, feature_time
FROM (SELECT DISTINCT device_id FROM sensor_readings WHERE device_id IS NOT NULL)
LEFT JOIN current_features USING (device_id)
"""

FEATURE_POINT_IN_TIME_JOIN = f"""
WITH {VALID_READINGS_CTE}
SELECT event_id, event_time, r.device_id, reading_value, feature_time, avg_reading, max_reading
FROM (SELECT *, row_number() OVER () AS row_no FROM valid) r
LEFT JOIN feature_writes w
       ON w.device_id = r.device_id AND feature_time BETWEEN event_time - 3600 AND event_time
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY feature_time DESC, write_id DESC) = 1
"""

FEATURE_FRESHNESS = f"""
WITH {VALID_READINGS_CTE}, {CURRENT_FEATURES_CTE}
SELECT device_id, max(event_time) AS last_event_time, feature_time,
       count(event_time) FILTER (feature_time IS NULL OR event_time > feature_time)
           AS pending_readings,
       CASE WHEN feature_time IS NULL THEN 'missing'
            WHEN last_event_time IS NULL THEN 'idle'
            WHEN last_event_time::HUGEINT - feature_time > 3600 THEN 'stale'
            ELSE 'fresh' END AS status
FROM valid FULL JOIN current_features USING (device_id) GROUP BY device_id, feature_time
"""
