"""Feature engineering for the stability model, covering both training and forecast dates.

Lag features are not available for future dates. Each ``*_inputs`` function implements one imputation
strategy and returns ``country``, ``step_no``, the date as ``event_date`` and the ``HISTORY_FEATURES``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, sequence, when

from newsgauge.functions.calendar import (
    CYCLIC_CALENDAR_COLUMNS,
    CALENDAR_COLUMNS,
    calendar_features,
    cyclic_calendar_features,
)
from newsgauge.operators.series import (
    backfill,
    build_future_rows,
    ordered_series_window,
    drop_short_series,
    rolling_mean,
    series_window,
    with_remaining_row_count,
    with_time_split,
    zero_tiny_values,
)
from newsgauge.plans.events.index import index_of_feed
from newsgauge.settings import HORIZON_DAYS

DAY = "event_date"
MAX_FEATURE_LAG = 30
HISTORY_FEATURES = (
    "goldstein_lag1",
    "goldstein_lag7",
    "goldstein_lag30",
    "tone_lag1",
    "goldstein_roll7",
    "tone_roll7",
)
FEATURES = (*CYCLIC_CALENDAR_COLUMNS, *HISTORY_FEATURES)


def _history_features(leak_free: bool = False) -> dict[str, Column]:
    window = ordered_series_window(DAY)
    offset = int(leak_free)
    return {
        **{
            f"goldstein_lag{lag}": F.lag("goldstein_wa", lag).over(window)
            for lag in (1, 7, MAX_FEATURE_LAG)
        },
        "tone_lag1": F.lag("tone_wa").over(window),
        "goldstein_roll7": rolling_mean("goldstein_wa", window, 7, offset),
        "tone_roll7": rolling_mean("tone_wa", window, 7, offset),
    }


def stability_features(index_df: DataFrame, leak_free: bool = False) -> DataFrame:
    """Build the training table from index rows that have all ``FEATURES``, with a chronological ``split``.

    By default the rolling means include the current row, which leaks the target. Set ``leak_free``
    to end the window at the previous row.
    """
    complete_df = index_df.withColumns(_history_features(leak_free)).dropna()
    features_df = with_time_split(complete_df, DAY).withColumns(
        cyclic_calendar_features(DAY)
    )
    return zero_tiny_values(
        features_df.select(
            "country", DAY, "goldstein_wa", "tone_wa", *FEATURES, "split"
        )
    )


def _select_forecast_inputs(df: DataFrame) -> DataFrame:
    return zero_tiny_values(df.select("country", "step_no", DAY, *HISTORY_FEATURES))


def tail_inputs(features_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Map the lag features of each country's last ``horizon`` rows to the forecast dates, in order.

    Lags are recomputed from the feature rows only. If a lag or a long horizon exceeds the available
    history, the gap is backfilled with the first available value.
    """
    lagged_df = drop_short_series(features_df, MAX_FEATURE_LAG).withColumns(
        _history_features()
    )
    row_step = horizon - col("rows_left")
    backfilled_df = with_remaining_row_count(lagged_df, DAY).withColumns(
        {
            "last_day": F.max(DAY).over(series_window()),
            "first_step": when(
                col(DAY) == F.min(DAY).over(series_window()), 1
            ).otherwise(row_step),
            **{name: backfill(name, DAY) for name in HISTORY_FEATURES},
        }
    )
    steps_df = backfilled_df.filter(row_step >= 1).withColumn(
        "step_no", explode(sequence("first_step", row_step))
    )
    return _select_forecast_inputs(
        steps_df.withColumn(DAY, date_add("last_day", "step_no"))
    )


def frozen_inputs(features_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Set every lag to the latest observed value and forward-fill the rolling means."""
    latest_values = {
        name: col("goldstein_wa")
        for name in HISTORY_FEATURES
        if name.startswith("goldstein_lag")
    }
    return _select_forecast_inputs(
        build_future_rows(
            features_df.withColumns({**latest_values, "tone_lag1": col("tone_wa")}),
            DAY,
            horizon,
        )
    )


def shifted_inputs(features_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Recompute lags and rolling means from the feature rows only, then forward-fill their last values."""
    lagged_df = drop_short_series(features_df, MAX_FEATURE_LAG).withColumns(
        _history_features()
    )
    return _select_forecast_inputs(build_future_rows(lagged_df, DAY, horizon))


def recursive_inputs(features_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Use the last row's features for step 1, and replace the longer lags with trailing means from step 2.

    The model fills in ``goldstein_lag1`` for those later steps from its own predictions.
    """
    window = ordered_series_window(DAY)
    later_features = {
        "goldstein_lag7": rolling_mean("goldstein_wa", window, 7, partial=True),
        "goldstein_lag30": rolling_mean(
            "goldstein_wa", window, MAX_FEATURE_LAG, partial=True
        ),
        "tone_lag1": col("tone_wa"),
    }
    extended_df = features_df.withColumns(
        {f"later_{name}": column for name, column in later_features.items()}
    )
    steps_df = build_future_rows(extended_df, DAY, horizon)
    step_features = {
        name: when(col("step_no") == 1, col(name)).otherwise(col(f"later_{name}"))
        for name in later_features
    }
    return _select_forecast_inputs(steps_df.withColumns(step_features))


def goldstein_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stability model's training table of calendar, lag and rolling features per country and day."""
    return stability_features(index_of_feed(spark, data_dir))


def forecast_inputs_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production forecast inputs for each country's next 30 days."""
    inputs_df = tail_inputs(goldstein_features(spark, data_dir)).withColumns(
        calendar_features(DAY)
    )
    return inputs_df.select(
        "country",
        "step_no",
        col(DAY).alias("forecast_date"),
        *CALENDAR_COLUMNS,
        *HISTORY_FEATURES,
    )
