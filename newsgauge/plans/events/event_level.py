"""Event-level model that uses all complete events as one time-ordered sequence instead of daily means."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col, lag, lit

from newsgauge.functions.calendar import CALENDAR_COLUMNS, calendar_features
from newsgauge.functions.measures import time_split_label
from newsgauge.models.pooled_forest import (
    FOREST_PARTITIONS,
    predict_pooled,
    with_target_encoding,
)
from newsgauge.operators.metrics import regression_metrics
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.sequences import with_lookback_columns, add_row_index
from newsgauge.operators.series import rolling_mean, zero_tiny_values
from newsgauge.plans.events.exploration import events_complete
from newsgauge.reporting import store_report
from newsgauge.settings import SEED

_SEQUENCE_ORDER = (
    "event_date",
    "globaleventid",
    "nummentions",
    "goldsteinscale",
    "avgtone",
    "quadclass",
    "eventcode",
)
_MAX_LAG = 30
_LAGS = {
    "goldstein_lag1": ("goldsteinscale", 1),
    "goldstein_lag7": ("goldsteinscale", 7),
    "goldstein_lag30": ("goldsteinscale", _MAX_LAG),
    "tone_lag1": ("avgtone", 1),
    "mentions_lag1": ("nummentions", 1),
}
_ROLLING_MEANS = {
    "goldstein_roll7": "goldsteinscale",
    "tone_roll7": "avgtone",
    "mentions_roll7": "nummentions",
}
_MODEL_FEATURES = (
    *CALENDAR_COLUMNS,
    *(name for name in _LAGS if name != "goldstein_lag30"),
    *_ROLLING_MEANS,
    "quadclass",
    "eventcode_mean",
)


def _history_features(order: WindowSpec) -> dict[str, Column]:
    return {
        **{
            name: lag(column, offset).over(order)
            for name, (column, offset) in _LAGS.items()
        },
        **{
            name: rolling_mean(column, order, 7, partial=True)
            for name, column in _ROLLING_MEANS.items()
        },
    }


def sequence_features(events: DataFrame) -> DataFrame:
    """Compute lags and rolling means over all events in time order, dropping rows without a full lookback.

    ``row_no`` is a zero-based row index, and ``split`` marks the latest 20% of rows as 'test'.
    """
    indexed_df, row_count = add_row_index(
        events.select(*_SEQUENCE_ORDER), _SEQUENCE_ORDER, "position"
    )
    row_no = col("position") - _MAX_LAG
    features = with_lookback_columns(
        indexed_df, "position", _MAX_LAG, _history_features
    ).filter(row_no >= 0)
    event_cols = (
        "globaleventid",
        "event_date",
        "quadclass",
        "eventcode",
        "goldsteinscale",
    )
    split = time_split_label(row_no, lit(row_count - _MAX_LAG)).alias("split")
    return zero_tiny_values(
        features.select(
            row_no.alias("row_no"), *event_cols, *_LAGS, *_ROLLING_MEANS, split
        )
    )


def predict_event_scores(
    features: DataFrame,
    num_trees: int = 100,
    max_depth: int = 6,
    seed: int = SEED,
    partitions: int = FOREST_PARTITIONS,
) -> DataFrame:
    """Fit one random forest on all training events and add ``y_real`` and ``y_pred``.

    Returns no rows if the training split is empty. The event code is target-encoded with its mean
    training score, so malformed and unseen codes need no special handling.
    """
    input_df = checkpoint_frame(features.withColumnRenamed("goldsteinscale", "y_real"))
    encoded_df = with_target_encoding(
        input_df, "eventcode", "eventcode_mean"
    ).withColumns(calendar_features("event_date"))
    predictions = predict_pooled(
        encoded_df, "row_no", _MODEL_FEATURES, num_trees, max_depth, seed, partitions
    )
    return predictions.dropna(subset="y_pred")


def event_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event-level model's lag and rolling mean features for complete events."""
    return sequence_features(events_complete(spark, data_dir)).drop("split")


def event_time_split(
    spark: SparkSession, data_dir: str, zoom_start: int = 30_000, zoom_end: int = 40_000
) -> DataFrame:
    """Split complete events 80/20 chronologically and flag a range of training rows for inspection."""
    order_cols = ("event_date", "globaleventid", "goldsteinscale")
    indexed_df, row_count = add_row_index(
        events_complete(spark, data_dir).select(*order_cols), order_cols, "row_no"
    )
    row_no = col("row_no")
    split = time_split_label(row_no, lit(row_count))
    in_zoom = (split == "train") & (row_no >= zoom_start) & (row_no < zoom_end)
    return indexed_df.select(
        "row_no",
        "globaleventid",
        "event_date",
        "goldsteinscale",
        split.alias("split"),
        in_zoom.alias("in_zoom"),
    )


def event_row_forest(
    spark: SparkSession,
    data_dir: str,
    report_path: str | None = None,
    partitions: int = FOREST_PARTITIONS,
) -> DataFrame:
    """Return actual and predicted stability scores per event and report train and test error metrics."""
    predictions = predict_event_scores(
        sequence_features(events_complete(spark, data_dir)), partitions=partitions
    )
    predictions = checkpoint_frame(
        predictions.select("row_no", "globaleventid", "split", "y_real", "y_pred")
    )
    store_report(
        "errors of the event-level forest",
        regression_metrics(predictions, ["split"]),
        report_path,
    )
    return predictions
