"""Past and future dashboard alerts across all stored stability runs, and historical alert accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    max_by,
    min_by,
    when,
)

from newsgauge.functions.measures import alert_threshold, is_below, zero_if_tiny
from newsgauge.operators.alerts import (
    PREDICTED_DEPTH,
    observed_alerts,
    predicted_alerts,
)
from newsgauge.operators.sizing import broadcast_aggregate_if_small
from newsgauge.plans.serving.store import STABILITY, read_runs
from newsgauge.settings import AS_OF


def _first_alert_per_day(alerts: DataFrame, value_col: str) -> DataFrame:
    return alerts.groupBy("country", "pred_date").agg(
        F.min("run_id").alias("run_id"),
        min_by(value_col, "run_id").alias(value_col),
        F.min("threshold").alias("threshold"),
    )


def future_alerts(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return future days on which any run predicts stability below the country's alert threshold."""
    alerts = predicted_alerts(read_runs(spark, data_dir, STABILITY), "pred_date", as_of)
    return _first_alert_per_day(alerts, "y_pred")


def past_alerts(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return past days on which observed stability was below the country's alert threshold."""
    alerts = observed_alerts(read_runs(spark, data_dir, STABILITY), "pred_date", as_of)
    return _first_alert_per_day(alerts, "y_real")


def alert_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate forecasts against actuals from later runs: errors, hits, false alarms and misses by lead time.

    A run's forecasts are its predictions after its last observed date. Both forecasts and actuals
    count as alerts when they fall below the forecasting run's own alert threshold.
    """
    runs = read_runs(spark, data_dir, STABILITY)
    series_window = Window.partitionBy("run_id", "country")
    # After deduplication, a run has at most one row per country and day.
    runs_with_thresholds = runs.distinct().withColumns(
        {
            "origin": F.max(when(col("y_real").isNotNull(), col("pred_date"))).over(
                series_window
            ),
            "threshold": alert_threshold("y_pred", PREDICTED_DEPTH, series_window),
        }
    )
    observed_by_day = runs.dropna(subset="y_real").groupBy("country", "pred_date")
    actuals = observed_by_day.agg(
        F.max("run_id").alias("observer"), max_by("y_real", "run_id").alias("outcome")
    )
    forecasts = runs_with_thresholds.filter("y_pred IS NOT NULL AND pred_date > origin")
    matched = forecasts.join(
        broadcast_aggregate_if_small(actuals), ["country", "pred_date"]
    ).filter("observer > run_id")

    error = col("y_pred") - col("outcome")
    is_predicted_alert = is_below("y_pred", "threshold")
    is_actual_alert = is_below("outcome", "threshold")
    return matched.groupBy(
        "country", datediff("pred_date", "origin").alias("lead_days")
    ).agg(
        count("*").alias("forecasts"),
        zero_if_tiny(avg(error)).alias("bias"),
        zero_if_tiny(avg(F.abs(error))).alias("mae"),
        count_if(is_predicted_alert & is_actual_alert).alias("hits"),
        count_if(is_predicted_alert & ~is_actual_alert).alias("false_alarms"),
        count_if(~is_predicted_alert & is_actual_alert).alias("misses"),
    )
