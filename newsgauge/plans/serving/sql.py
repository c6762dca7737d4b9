"""DuckDB SQL versions of the serving queries, run against views named after the input tables."""

from newsgauge.functions.sql import finite_or_null, threshold

_PREDICTIONS = f"""
SELECT run_id, indicator_name, country, pred_date, {finite_or_null("y_pred")} AS y_pred, {finite_or_null("y_real")} AS y_real
FROM stored_predictions
"""
_BY_COUNTRY = "OVER (PARTITION BY country)"

STABILITY_PREDICTIONS = (
    f"SELECT * FROM ({_PREDICTIONS}) WHERE indicator_name = 'goldstein'"
)

CURRENT_COUNTRIES = """
SELECT countrycode AS country, max(entry_no) AS entry_no, arg_max(iso3, entry_no) AS iso3,
       arg_max(country_name, entry_no) AS country_name
FROM country_codes GROUP BY 1
"""


def _alerts(value_col: str, depth: float, side: str) -> str:
    return f"""
    SELECT country, pred_date, run_id, {value_col}, threshold
    FROM (SELECT *, {threshold(value_col, depth, _BY_COUNTRY)} AS threshold FROM ({STABILITY_PREDICTIONS}))
    WHERE pred_date {side} DATE '2024-08-25' AND {value_col} < threshold - 1e-9
    QUALIFY row_number() OVER (PARTITION BY country, pred_date ORDER BY run_id) = 1
    """


FUTURE_ALERTS = _alerts("y_pred", 0.3, ">")

PAST_ALERTS = _alerts("y_real", 0.7, "<")

SERIES_WITH_THRESHOLDS = f"""
SELECT country, row_number() OVER (PARTITION BY country ORDER BY pred_date, run_id) AS point_no,
       coalesce(country_name, 'Unknown Country') AS country_name, pred_date, run_id, y_pred, y_real,
       {threshold("y_pred", 0.3, _BY_COUNTRY)} AS pred_threshold,
       {threshold("y_real", 0.7, _BY_COUNTRY)} AS real_threshold
FROM ({STABILITY_PREDICTIONS}) LEFT JOIN ({CURRENT_COUNTRIES}) USING (country)
"""

MAP_SNAPSHOT = f"""
WITH layers AS (
    SELECT 'real' AS layer, country, run_id, y_real AS map_value
    FROM ({STABILITY_PREDICTIONS}) WHERE pred_date = DATE '2024-07-30'
    UNION ALL
    SELECT 'predicted', country, run_id, y_pred FROM ({STABILITY_PREDICTIONS}) WHERE pred_date = DATE '2024-09-20')
SELECT layer, country, iso3, run_id, map_value
FROM layers LEFT JOIN ({CURRENT_COUNTRIES}) USING (country) WHERE map_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY layer, country ORDER BY run_id DESC) = 1
"""

LAST_WEEK_MAP = f"""
SELECT indicator_name, country, iso3, pred_date, run_id, y_pred, y_real
FROM ({_PREDICTIONS}) LEFT JOIN ({CURRENT_COUNTRIES}) USING (country)
WHERE pred_date BETWEEN DATE '2024-08-19' AND DATE '2024-08-25'
"""

WORLD_AVERAGES = f"""
SELECT indicator_name, count(*) AS total_rows, count(DISTINCT country) AS countries, count(y_real) AS real_rows,
       avg(y_real) AS mean_real
FROM ({_PREDICTIONS}) GROUP BY 1
"""

SERIES_BOUNDS = f"""
SELECT indicator_name, country, min(pred_date) AS first_date, max(pred_date) AS last_date,
       max(pred_date) FILTER (y_real IS NOT NULL) AS last_real_date,
       last(y_real ORDER BY pred_date, run_id) FILTER (y_real IS NOT NULL) AS last_real,
       avg(y_pred) AS mean_pred, min(y_pred) AS min_pred, (avg(y_pred) + min(y_pred)) / 2 AS halfway
FROM ({_PREDICTIONS}) GROUP BY 1, 2
"""

COUNTRY_NAME_LOOKUP = f"""
SELECT search_name, country, count(pred_date) AS series_rows, count(DISTINCT pred_date) AS series_days
FROM (
    SELECT lower(country_name) AS search_name, arg_max(country, entry_no) AS country
    FROM ({CURRENT_COUNTRIES}) GROUP BY 1)
LEFT JOIN ({STABILITY_PREDICTIONS}) USING (country) GROUP BY 1, 2
"""

PREDICTION_ERRORS = f"""
SELECT run_id, indicator_name, country, count(*) AS scored_days, avg(miss * miss) AS mse,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN min(y_real) < max(y_real) THEN 1 - avg(miss * miss) / var_pop(y_real) END AS r2
FROM (SELECT DISTINCT *, y_pred - y_real AS miss FROM ({_PREDICTIONS})) WHERE miss IS NOT NULL GROUP BY 1, 2, 3
"""

PREDICTIONS_UPSERT = f"""
SELECT indicator_name, country, pred_date, run_id, y_pred, y_real FROM ({_PREDICTIONS})
QUALIFY row_number() OVER (PARTITION BY indicator_name, country, pred_date ORDER BY run_id DESC) = 1
"""

PREDICTIONS_CSV_APPEND = f"""
SELECT run_id, indicator_name, country, count(*) AS exported_rows, count(y_real) AS real_rows,
       min(pred_date) AS first_date, max(pred_date) AS last_date, min(y_pred) AS min_pred, max(y_pred) AS max_pred
FROM ({_PREDICTIONS}) GROUP BY 1, 2, 3
"""

ALERT_TRACK_RECORD = f"""
WITH runs AS (SELECT DISTINCT * FROM ({STABILITY_PREDICTIONS})),
series AS (
    SELECT run_id, country, max(pred_date) FILTER (y_real IS NOT NULL) AS origin,
           {threshold("y_pred", 0.3)} - 1e-9 AS low
    FROM runs GROUP BY 1, 2),
checked AS (
    SELECT runs.country, (runs.pred_date - origin)::INTEGER AS lead_days, runs.y_pred, later.y_real AS outcome, low
    FROM runs JOIN series USING (run_id, country)
    JOIN runs later ON later.country = runs.country AND later.pred_date = runs.pred_date AND later.run_id > runs.run_id
    WHERE runs.y_pred IS NOT NULL AND runs.pred_date > origin AND later.y_real IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY runs.run_id, runs.country, runs.pred_date ORDER BY later.run_id DESC) = 1)
SELECT country, lead_days, count(*) AS forecasts, avg(y_pred - outcome) AS bias, avg(abs(y_pred - outcome)) AS mae,
       count(*) FILTER (y_pred < low AND outcome < low) AS hits,
       count(*) FILTER (y_pred < low AND outcome >= low) AS false_alarms,
       count(*) FILTER (y_pred >= low AND outcome < low) AS misses
FROM checked GROUP BY 1, 2
"""
