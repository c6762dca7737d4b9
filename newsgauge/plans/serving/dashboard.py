"""Queries for the dashboard's charts, maps and summary metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lower,
    max_by,
    try_divide,
    when,
)

from newsgauge.functions.measures import alert_threshold
from newsgauge.operators.alerts import OBSERVED_DEPTH, PREDICTED_DEPTH
from newsgauge.operators.metrics import regression_metrics
from newsgauge.operators.ranking import first_per_key
from newsgauge.operators.sequences import with_group_row_number
from newsgauge.operators.series import zero_tiny_values
from newsgauge.operators.sizing import broadcast_aggregate_if_small
from newsgauge.plans.serving.store import (
    STABILITY,
    current_entries,
    read_runs,
    with_country_details,
)
from newsgauge.settings import AS_OF
from newsgauge.sources.lake import read_input

# Default map dates, shown until the user selects others.
MAP_OBSERVED_DAY = date(2024, 7, 30)
MAP_PREDICTED_DAY = date(2024, 9, 20)


def series_with_thresholds(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Return chart points numbered by date, with country name and both alert thresholds, for one or all countries."""
    points = read_runs(spark, data_dir, STABILITY).drop("indicator_name")
    if country is not None:
        points = points.filter(col("country") == country)
    thresholds = points.groupBy("country").agg(
        alert_threshold("y_pred", PREDICTED_DEPTH).alias("pred_threshold"),
        alert_threshold("y_real", OBSERVED_DEPTH).alias("real_threshold"),
    )
    numbered_points = with_group_row_number(
        points, "country", ["pred_date", "run_id"], "point_no"
    )
    chart_data = numbered_points.join(
        broadcast_aggregate_if_small(thresholds), "country"
    )
    return with_country_details(
        chart_data, read_input(spark, data_dir, "country_codes")
    ).select(
        "country",
        "point_no",
        "country_name",
        "pred_date",
        "run_id",
        "y_pred",
        "y_real",
        *thresholds.columns[1:]
    )


def map_snapshot(
    spark: SparkSession,
    data_dir: str,
    observed_day: date = MAP_OBSERVED_DAY,
    predicted_day: date = MAP_PREDICTED_DAY,
) -> DataFrame:
    """Return the 'real' and 'predicted' stability map layers for the given days, from the latest run with a value."""
    runs = read_runs(spark, data_dir, STABILITY).filter(
        col("pred_date").isin(observed_day, predicted_day)
    )
    layers = [
        when(col("pred_date") == observed_day, col("y_real")).alias("real"),
        when(col("pred_date") == predicted_day, col("y_pred")).alias("predicted"),
    ]
    layer_values = runs.unpivot(
        ["country", "run_id"], layers, "layer", "map_value"
    ).dropna(subset="map_value")
    latest_values = layer_values.groupBy("layer", "country").agg(
        F.max("run_id").alias("run_id"),
        max_by("map_value", "run_id").alias("map_value"),
    )
    enriched = with_country_details(
        latest_values, read_input(spark, data_dir, "country_codes")
    )
    return enriched.select("layer", "country", "iso3", "run_id", "map_value")


def last_week_map(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return all stored rows for the seven days ending on ``as_of``, with their ISO3 country code."""
    last_week = read_runs(spark, data_dir).filter(
        col("pred_date").between(as_of - timedelta(days=6), as_of)
    )
    enriched = with_country_details(
        last_week, read_input(spark, data_dir, "country_codes")
    )
    return enriched.select(
        "indicator_name", "country", "iso3", "pred_date", "run_id", "y_pred", "y_real"
    )


def world_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts and the mean observed value per indicator across all countries and runs."""
    by_indicator = read_runs(spark, data_dir).groupBy("indicator_name")
    return by_indicator.agg(
        count("*").alias("total_rows"),
        count_distinct("country").alias("countries"),
        count("y_real").alias("real_rows"),
        avg("y_real").alias("mean_real"),
    )


def series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, latest observation and chart reference lines for each series."""
    is_observed = col("y_real").isNotNull()
    # Pre-aggregate by day so the large aggregation remains a hash aggregate over primitive numeric types.
    by_day = read_runs(spark, data_dir).groupBy(
        "indicator_name", "country", "pred_date"
    )
    daily_stats = by_day.agg(
        max_by("y_real", when(is_observed, col("run_id"))).alias("y_real"),
        F.sum("y_pred").alias("pred_sum"),
        count("y_pred").alias("pred_count"),
        F.min("y_pred").alias("min_pred"),
    )
    observed_day = when(is_observed, col("pred_date"))
    bounds = daily_stats.groupBy("indicator_name", "country").agg(
        F.min("pred_date").alias("first_date"),
        F.max("pred_date").alias("last_date"),
        F.max(observed_day).alias("last_real_date"),
        max_by("y_real", observed_day).alias("last_real"),
        try_divide(F.sum("pred_sum"), F.sum("pred_count")).alias("mean_pred"),
        F.min("min_pred").alias("min_pred"),
    )
    return bounds.withColumn("halfway", (col("mean_pred") + col("min_pred")) / 2)


def country_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each lowercase country name to its feed code and the size of its stability series."""
    entries = current_entries(read_input(spark, data_dir, "country_codes"))
    normalised_entries = entries.withColumn("search_name", lower("country_name"))
    names = first_per_key(normalised_entries, ["search_name"], [desc("entry_no")])
    by_country = read_runs(spark, data_dir, STABILITY).groupBy("country")
    counts = by_country.agg(
        count("*").alias("series_rows"),
        count_distinct("pred_date").alias("series_days"),
    )
    return (
        names.join(counts, "country", "left")
        .select("search_name", *counts.columns)
        .fillna(0)
    )


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R2 per stored run, indicator and country after deduplicating rows."""
    predictions = (
        read_runs(spark, data_dir).dropna(subset=["y_pred", "y_real"]).distinct()
    )
    metrics = regression_metrics(predictions, ["run_id", "indicator_name", "country"])
    return zero_tiny_values(metrics.withColumnRenamed("rows", "scored_days"))
