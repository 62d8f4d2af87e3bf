"""DuckDB reference queries used to test the modelling jobs at their default settings."""

from flowline.plans.features.sql import CURRENT_FEATURES_CTE
from flowline.plans.sensors.sql import VALID_EVENTS_CTE

_EXAMPLES_CTE = f"""{CURRENT_FEATURES_CTE},
examples AS (
    SELECT avg_reading::DOUBLE AS a, max_reading::DOUBLE AS m, label_value AS y
    FROM current_features JOIN device_labels USING (device_id)
    WHERE isfinite(avg_reading) AND isfinite(max_reading) AND isfinite(label_value))"""

# Solves least squares by Cramer's rule. Returns one row, or none if the solution is not unique.
RELEASED_MODEL_CTE = f"""{_EXAMPLES_CTE},
model AS (
    SELECT count(*) AS examples, var_pop(a) * var_pop(m) - covar_pop(a, m) ^ 2 AS determinant,
           (covar_pop(a, y) * var_pop(m) - covar_pop(m, y) * covar_pop(a, m)) / determinant
               AS avg_weight,
           (covar_pop(m, y) * var_pop(a) - covar_pop(a, y) * covar_pop(a, m)) / determinant
               AS max_weight,
           avg(y) - avg_weight * avg(a) - max_weight * avg(m) AS intercept
    FROM examples HAVING determinant > 1e-13 * var_pop(a) * var_pop(m))"""

MODEL_COEFFICIENTS = f"""
WITH {RELEASED_MODEL_CTE}
SELECT unnest(['intercept', 'avg_reading', 'max_reading']) AS term,
       unnest([intercept, avg_weight, max_weight]) AS coefficient, examples
FROM model
"""

MODEL_BATCH_SCORING = f"""
WITH {RELEASED_MODEL_CTE}
SELECT write_id, device_id, feature_time,
       CASE WHEN isfinite(avg_reading) AND isfinite(max_reading)
            THEN intercept + avg_weight * avg_reading + max_weight * max_reading END AS prediction
FROM feature_writes LEFT JOIN model ON true
"""

REGRESSION_METRICS = f"""
WITH {_EXAMPLES_CTE}
SELECT 'LinearRegression' AS model_type, count(*) AS examples,
       avg((y - 2.5 * a - 1.8 * m) ^ 2) AS mse, 1 - mse / nullif(var_pop(y), 0) AS r2_score
FROM examples
"""

DEVICE_TREND_MODELS = f"""
WITH {VALID_EVENTS_CTE}
SELECT device_id, count(*) AS readings, regr_slope(reading_value, days) AS slope_per_day,
       regr_intercept(reading_value, days) AS level_now
FROM (SELECT *, (event_time - 1751328000) / 86400 AS days FROM events)
WHERE days BETWEEN -365 AND 0 GROUP BY device_id HAVING count(DISTINCT event_time) > 1
"""
