"""DuckDB reference queries that tests use to verify the order jobs at their default settings."""

_RUN_TIME = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def _cast_id_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({column}, ' '), '{_DECIMAL_PATTERN}') THEN TRY_CAST(
        regexp_replace(split_part(trim({column}, ' '), '.', 1), '^[+-]?$', '0') AS BIGINT) END"""


def _cast_number_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({column}, ' '), '{_DECIMAL_PATTERN}([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST({column} AS DOUBLE)) THEN TRY_CAST({column} AS DOUBLE) END"""


TYPED_RECORDS_CTE = f"""
typed AS (
    SELECT file_name, line_no, {_cast_id_sql("order_id")} AS order_id,
           {_cast_id_sql("customer_id")} AS customer_id, {_cast_number_sql("amount")} AS amount,
           nullif(order_date, '') AS order_date
    FROM raw_orders)"""

_ACCEPTED_ORDERS_CTE = f"""{TYPED_RECORDS_CTE},
rejected AS (
    SELECT DISTINCT file_name FROM typed
    WHERE order_id IS NULL OR customer_id < 1 OR amount < 0.01),
accepted AS (
    SELECT * FROM typed ANTI JOIN rejected USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1)"""

_VALIDATED_RECORDS_CTE = f"""{TYPED_RECORDS_CTE},
screened AS (
    SELECT *, order_id IS NULL AS bad_id,
           coalesce(amount NOT BETWEEN 0.01 AND 9999999, false) AS bad_amount,
           coalesce(customer_id NOT BETWEEN 1 AND 9999999, false) AS bad_customer
    FROM typed)"""

_CELLS_CTE = """
cells AS (
    SELECT file_name, unnest(['order_id', 'customer_id', 'amount', 'order_date']) AS column_name,
           unnest([order_id, customer_id, amount, order_date]) AS cell
    FROM raw_orders)"""

_DATED_ORDERS_CTE = """
dated AS (
    SELECT *, (order_date AT TIME ZONE 'UTC')::DATE AS order_day,
           date_trunc('month', order_day)::DATE AS order_month
    FROM source_orders WHERE order_date IS NOT NULL)"""

ORDERS_DAILY_INGEST = f"""
SELECT order_id, customer_id, amount, {_RUN_TIME} AS processed_timestamp
FROM source_orders
WHERE NOT EXISTS (
    SELECT 1 FROM source_orders WHERE amount NOT BETWEEN 0.01 AND 9999999 OR customer_id < 1)
"""

ORDERS_BATCH_TRANSFORM = f"""
WITH {_ACCEPTED_ORDERS_CTE}
SELECT order_id, customer_id, coalesce(amount, 0) AS amount, order_date,
       {_RUN_TIME} AS processed_timestamp
FROM accepted
"""

RAW_FILE_VALIDATION = f"""
WITH {_VALIDATED_RECORDS_CTE},
outcomes AS (
    SELECT file_name, rule_no, rule_name, count(*) AS row_count,
           count(*) FILTER ([bad_id, bad_amount, bad_customer][rule_no]) AS failed_rows
    FROM (SELECT *, unnest([1, 2, 3]) AS rule_no,
                 unnest(['order_id_not_null', 'amount_range', 'customer_id_range']) AS rule_name
          FROM screened)
    GROUP BY ALL)
SELECT *, failed_rows = 0 AS passed,
       rule_no IS NOT DISTINCT FROM
           min(rule_no) FILTER (failed_rows > 0) OVER (PARTITION BY file_name) AS first_failure
FROM outcomes
"""

SOURCE_TABLE_SNAPSHOT = """
SELECT 'source_orders/20250701000000' AS snapshot, order_id AS record_id, customer_id, amount,
       order_date
FROM source_orders
UNION ALL BY NAME
SELECT 'shop_customers/20250701000000' AS snapshot, customer_id AS record_id, customer_id,
       customer_name, join_date
FROM shop_customers
"""

BI_ORDERS_EXPORT = """
SELECT order_id, customer_id, amount::DOUBLE AS amount, processed_timestamp FROM warehouse_orders
"""

CUSTOMER_TOTALS = f"""
WITH {_ACCEPTED_ORDERS_CTE}
SELECT customer_id, fsum(coalesce(amount, 0)) AS total_spent, count(*) AS order_count
FROM accepted GROUP BY ALL
"""

ORDERS_ROW_AUDIT = f"""
WITH {_ACCEPTED_ORDERS_CTE}
SELECT t.file_name, count(*) AS initial_count, count(r.file_name) AS rejected_rows,
       count(*) FILTER (r.file_name IS NULL AND a.line_no IS NULL) AS duplicate_rows,
       count(a.line_no) AS final_count,
       count(a.line_no) FILTER (a.amount IS NULL) AS filled_amounts
FROM typed t
LEFT JOIN rejected r ON r.file_name = t.file_name
LEFT JOIN accepted a ON a.file_name = t.file_name AND a.line_no = t.line_no
GROUP BY ALL
"""

ORDERS_ROW_QUARANTINE = f"""
WITH {_VALIDATED_RECORDS_CTE}
SELECT file_name, line_no, order_id, customer_id, amount,
       nullif(concat_ws(',', if(bad_id, 'order_id_not_null', NULL),
                             if(bad_amount, 'amount_range', NULL),
                             if(bad_customer, 'customer_id_range', NULL)), '') AS failed_rules,
       bad_id OR bad_amount OR bad_customer AS quarantined
FROM screened
"""

ORDERS_CONFLICTING_DUPLICATES = f"""
WITH {TYPED_RECORDS_CTE}
SELECT order_id, count(*) AS records, count(DISTINCT file_name) AS files,
       count(DISTINCT (customer_id, amount)) AS versions, versions > 1 AS conflicting,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM typed WHERE order_id IS NOT NULL GROUP BY order_id HAVING records > 1
"""

ORDER_VERSION_HISTORY = f"""
WITH {TYPED_RECORDS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_name, line_no) AS record_no,
           row_number() OVER (PARTITION BY order_id, customer_id, amount
                              ORDER BY file_name, line_no) AS repeat_no
    FROM typed
    WHERE order_id IS NOT NULL AND coalesce(customer_id, 1) >= 1 AND coalesce(amount, 1) >= 0.01)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY min(record_no)) AS version_no,
       customer_id, amount, min(file_name) AS first_file, count(*) AS records,
       version_no = count(*) OVER (PARTITION BY order_id) AS is_current
FROM numbered GROUP BY order_id, customer_id, amount, record_no - repeat_no
"""

CSV_TYPE_INFERENCE = rf"""
WITH {_CELLS_CTE},
trimmed AS (SELECT file_name, column_name, nullif(trim(cell, ' '), '') AS cell FROM cells),
inferred AS (
    SELECT file_name, column_name, count(cell) AS value_count,
           CASE count(cell)
               WHEN 0 THEN 'string'
               WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?[0-9]+'))
                   THEN 'bigint'
               WHEN count({_cast_number_sql("cell")}) THEN 'double'
               WHEN count(*) FILTER (cell NOT LIKE '0000%' AND length(cell) = 19
                   AND strftime(TRY_CAST(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cell)
                   THEN 'timestamp'
               ELSE 'string'
           END AS inferred_type
    FROM trimmed GROUP BY file_name, column_name)
SELECT *, value_count > 0 AND CASE column_name
              WHEN 'order_date' THEN inferred_type <> 'timestamp'
              WHEN 'amount' THEN inferred_type NOT IN ('bigint', 'double')
              ELSE inferred_type <> 'bigint'
          END AS drifted
FROM inferred
"""

RAW_ORDERS_PROFILE = f"""
WITH {_CELLS_CTE},
names AS (SELECT unnest(['order_id', 'customer_id', 'amount', 'order_date']) AS column_name),
commonest AS (
    SELECT column_name, cell AS top_value, count(*) AS top_count
    FROM cells WHERE cell IS NOT NULL GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, cell) = 1)
SELECT column_name, count(file_name) AS row_count, count(file_name) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length,
       max(top_value) AS top_value, coalesce(max(top_count), 0) AS top_count
FROM names LEFT JOIN cells USING (column_name) LEFT JOIN commonest USING (column_name)
GROUP BY column_name
"""

KEY_UNIQUENESS_REPORT = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{key}' AS key_name, count(*) AS row_count,
       count(*) - count({key}) AS null_keys, count(DISTINCT {key}) AS distinct_keys,
       count(DISTINCT {key}) FILTER (copies > 1) AS repeated_keys,
       row_count - null_keys - distinct_keys AS surplus_rows, surplus_rows = 0 AS passed
FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS copies FROM {table})
"""
    for table, key in [
        ("sensor_readings", "event_id"),
        ("source_orders", "order_id"),
        ("raw_orders", "order_id"),
        ("warehouse_orders", "order_id"),
    ]
)

WAREHOUSE_MERGE = f"""
WITH {_VALIDATED_RECORDS_CTE},
changes AS (
    SELECT order_id, customer_id, coalesce(amount, 0)::VARCHAR::DECIMAL(10, 2) AS amount
    FROM screened WHERE NOT (bad_id OR bad_amount OR bad_customer)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1),
target AS (
    SELECT * FROM warehouse_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY processed_timestamp DESC NULLS LAST,
                               amount DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
effective AS (SELECT * FROM changes EXCEPT SELECT order_id, customer_id, amount FROM target)
SELECT *, {_RUN_TIME} AS processed_timestamp,
       if(order_id IN (SELECT order_id FROM target), 'updated', 'inserted') AS merge_action
FROM effective
UNION ALL
SELECT order_id, customer_id, amount, processed_timestamp, 'kept'
FROM target ANTI JOIN effective USING (order_id)
"""

WAREHOUSE_RECONCILIATION = """
SELECT coalesce(s.order_id, w.order_id) AS order_id,
       CASE WHEN count(w.stored) = 0 THEN 'missing'
            WHEN count(s.order_id) = 0 THEN 'extra'
            WHEN count(*) > 1 THEN 'duplicated'
            WHEN bool_or(s.customer_id IS DISTINCT FROM w.customer_id
                         OR s.amount IS DISTINCT FROM w.amount) THEN 'changed'
       END AS issue,
       count(w.stored) AS warehouse_rows,
       (coalesce(sum(w.amount), 0) - coalesce(max(s.amount), 0))::DECIMAL(20, 2) AS amount_gap
FROM source_orders s
FULL JOIN (SELECT *, true AS stored FROM warehouse_orders) w ON s.order_id = w.order_id
GROUP BY 1 HAVING issue IS NOT NULL
"""

WAREHOUSE_QUALITY_REPORT = """
SELECT *, failed_rows = 0 AS passed
FROM (SELECT unnest([1, 2, 3, 4, 5, 6]) AS rule_no,
             unnest(['order_id_not_null', 'customer_id_range', 'amount_range', 'order_id_unique',
                     'customer_id_not_null', 'amount_not_null']) AS rule_name,
             unnest([count(*), count(customer_id), count(amount), count(order_id), count(*),
                     count(*)]) AS checked_rows,
             unnest([count(*) - count(order_id), count(*) FILTER (customer_id < 1),
                     count(*) FILTER (amount < 0.01), count(order_id) - count(DISTINCT order_id),
                     count(*) - count(customer_id), count(*) - count(amount)]) AS failed_rows
      FROM warehouse_orders)
"""

CUSTOMER_SPEND_REPORT = """
SELECT coalesce(c.customer_id, o.customer_id) AS customer_id, c.customer_id IS NOT NULL AS known,
       customer_name, count(order_id) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_spent,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM shop_customers c FULL JOIN source_orders o ON c.customer_id = o.customer_id
GROUP BY 1, 2, 3
"""

TOP_CUSTOMERS_MONTHLY = f"""
WITH {_DATED_ORDERS_CTE},
spend AS (
    SELECT order_month, customer_id, sum(amount)::DECIMAL(20, 2) AS total_spent,
           count(*) AS order_count
    FROM dated GROUP BY ALL)
SELECT order_month,
       row_number() OVER (PARTITION BY order_month ORDER BY total_spent DESC, customer_id)::INT
           AS spend_rank,
       customer_id, customer_name, total_spent, order_count,
       total_spent::DOUBLE / nullif(sum(total_spent) OVER (PARTITION BY order_month), 0)
           AS revenue_share
FROM spend LEFT JOIN shop_customers USING (customer_id)
QUALIFY spend_rank <= 10
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {_DATED_ORDERS_CTE},
members AS (
    SELECT customer_id, date_trunc('month', join_date AT TIME ZONE 'UTC')::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM shop_customers WHERE join_date IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS month_offset,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(amount)::DECIMAL(20, 2) AS revenue
FROM dated JOIN members USING (customer_id)
WHERE order_month >= cohort_month GROUP BY 1, 2, 3
"""

SUSPICIOUS_ORDERS = """
SELECT order_id, customer_id, amount,
       CASE WHEN epoch_us(order_date) - lag(epoch_us(order_date)) OVER alike <= 60000000
            THEN lag(order_id) OVER alike END AS repeat_of,
       quantile_disc(amount, 0.5) OVER (PARTITION BY customer_id) AS median_amount,
       amount > 10 * median_amount AS outsize
FROM source_orders
WINDOW alike AS (PARTITION BY customer_id, amount ORDER BY order_date, order_id)
QUALIFY repeat_of IS NOT NULL OR outsize
"""

DAILY_REVENUE = f"""
WITH {_DATED_ORDERS_CTE},
calendar AS (
    SELECT min(order_day) + unnest(range(max(order_day) - min(order_day) + 1))::INT AS order_day
    FROM dated),
daily AS (
    SELECT order_day, count(order_id) AS order_count, count(DISTINCT customer_id) AS buyers,
           coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM calendar LEFT JOIN dated USING (order_day) GROUP BY order_day)
SELECT *, sum(revenue) OVER (ORDER BY order_day ROWS 6 PRECEDING)::DECIMAL(20, 2) AS revenue_7d,
       sum(revenue) OVER (ORDER BY order_day)::DECIMAL(20, 2) AS revenue_to_date
FROM daily
"""
