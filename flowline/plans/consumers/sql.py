"""DuckDB reference queries used to test the topic health jobs at their default settings."""

_CONSUMER_PARTITION_KEY = "consumer_group, topic, partition_no"

CONSUMER_LAG_MONITOR = f"""
SELECT DISTINCT polled_at, {_CONSUMER_PARTITION_KEY}, coalesce(latest_offset, 0) - committed_offset AS lag_messages,
       CASE WHEN committed_offset IS NULL THEN 'no_commit'
            WHEN lag_messages > 10 THEN 'alert' ELSE 'ok' END AS status
FROM consumer_offsets
"""

LAG_ALERT_EPISODES = f"""
WITH lags AS (
    SELECT *, min(polled_at) FILTER (status = 'ok')
                  OVER (PARTITION BY {_CONSUMER_PARTITION_KEY} ORDER BY polled_at DESC) AS cleared_at
    FROM ({CONSUMER_LAG_MONITOR}))
SELECT {_CONSUMER_PARTITION_KEY}, min(polled_at) AS first_alert, max(polled_at) AS last_alert, count(*) AS polls,
       max(lag_messages) AS peak_lag, cleared_at
FROM lags WHERE status = 'alert' GROUP BY {_CONSUMER_PARTITION_KEY}, cleared_at
"""

TOPIC_THROUGHPUT = f"""
WITH steps AS (
    SELECT *, latest_offset - lag(latest_offset IGNORE NULLS) OVER track AS step_in,
           committed_offset - lag(committed_offset IGNORE NULLS) OVER track AS step_out
    FROM (SELECT DISTINCT * FROM consumer_offsets)
    WINDOW track AS (PARTITION BY {_CONSUMER_PARTITION_KEY} ORDER BY polled_at))
SELECT consumer_group, topic, polled_at, count(*) AS partitions_polled,
       coalesce(sum(step_in) FILTER (step_in > 0), 0)::BIGINT AS messages_in,
       coalesce(sum(step_out) FILTER (step_out > 0), 0)::BIGINT AS messages_out,
       count(*) FILTER (step_in < 0 OR step_out < 0) AS resets
FROM steps GROUP BY ALL
"""

CONSUMER_TIME_BEHIND = f"""
WITH polls AS (
    SELECT DISTINCT *, ({_CONSUMER_PARTITION_KEY}) AS track FROM consumer_offsets
    WHERE committed_offset IS NOT NULL AND latest_offset IS NOT NULL),
broken AS (
    SELECT *, (SELECT max(e.polled_at) FROM polls e
               WHERE e.track = p.track AND e.polled_at <= p.polled_at
                 AND (e.latest_offset <= p.committed_offset OR e.latest_offset > p.latest_offset))
              AS broken_at
    FROM polls p),
started AS (
    SELECT *, (SELECT min(e.polled_at) FROM polls e
               WHERE e.track = p.track AND e.polled_at <= p.polled_at
                 AND e.polled_at > coalesce(p.broken_at, '-infinity')) AS waiting_since
    FROM broken p)
SELECT polled_at, {_CONSUMER_PARTITION_KEY}, waiting_since,
       coalesce((epoch_us(polled_at) - epoch_us(waiting_since)) // 1000000, 0) AS seconds_behind
FROM started
"""

LOG_OFFSET_GAPS = """
SELECT partition_no, lag(log_offset) OVER log + 1 AS first_missing,
       log_offset - 1 AS last_missing, log_offset - first_missing AS missing_count,
       lag(arrived_at) OVER log AS before_gap_at, arrived_at AS after_gap_at
FROM sensor_messages WINDOW log AS (PARTITION BY partition_no ORDER BY log_offset)
QUALIFY missing_count > 0
"""
