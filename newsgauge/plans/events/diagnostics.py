"""Time-series diagnostics for the stability index: log differences, autocorrelation and ARMA fits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, when

from newsgauge.models.autoregression import fit_arma, partial_autocorrelation
from newsgauge.operators.metrics import regression_metrics
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.series import (
    autocorrelation,
    with_log_differences,
    drop_short_series,
    running_sum,
    significance_bound,
    zero_tiny_values,
)
from newsgauge.plans.events.features import DAY
from newsgauge.plans.events.index import index_of_feed
from newsgauge.reporting import store_report

MAX_LAG = 20
_ARMA_MIN_POINTS = 30


def _index_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_log_differences(index_of_feed(spark, data_dir), DAY, "goldstein_wa")


def arma_levels(log_diffs: DataFrame) -> DataFrame:
    """Fit ARMA(1,1) to each country's log differences and invert the transform to get ``fitted_level``."""
    series_df = log_diffs.select(
        "country", DAY, "goldstein_wa", "log_diff", "first_log"
    ).dropna(subset="log_diff")
    fitted_df = fit_arma(
        drop_short_series(series_df, _ARMA_MIN_POINTS - 1), DAY, "log_diff"
    )
    fitted_level = exp(col("first_log") + running_sum("fitted_diff", DAY))
    return zero_tiny_values(
        fitted_df.withColumn("fitted_level", fitted_level).drop("first_log")
    )


def arma_scores(fitted_df: DataFrame) -> DataFrame:
    """Return each country's ARMA coefficients and regression metrics for fitted versus actual levels."""
    predictions = fitted_df.withColumnsRenamed(
        {"goldstein_wa": "y_real", "fitted_level": "y_pred"}
    )
    return regression_metrics(predictions, ["country", "mu", "phi", "theta"])


def index_log_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily log index, its differences and the level reconstructed from their cumulative sum."""
    cumulative_df = _index_changes(spark, data_dir).withColumn(
        "running_sum", running_sum("log_diff", DAY)
    )
    reconstructed_level = when(
        col("log_value").isNotNull(), exp(col("first_log") + col("running_sum"))
    )
    return zero_tiny_values(
        cumulative_df.select(
            "country",
            DAY,
            "log_value",
            "log_diff",
            "running_sum",
            reconstructed_level.alias("rebuilt"),
        )
    )


def index_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each country's log-differenced index at lags 1 to 20."""
    acf_df = autocorrelation(
        _index_changes(spark, data_dir), DAY, "log_diff", range(1, MAX_LAG + 1)
    )
    return zero_tiny_values(
        acf_df.withColumn("bound", significance_bound("point_count"))
    )


def index_partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation of each country's log-differenced index, for model order selection."""
    pacf_df = partial_autocorrelation(
        _index_changes(spark, data_dir), DAY, "log_diff", MAX_LAG
    )
    return zero_tiny_values(
        pacf_df.withColumn("bound", significance_bound("point_count"))
    )


def index_arma_fit(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Return each country's daily ARMA(1,1) fitted values and report error metrics for the fitted levels."""
    fitted_df = checkpoint_frame(arma_levels(_index_changes(spark, data_dir)))
    store_report(
        "errors of the levels rebuilt from ARMA fits",
        arma_scores(fitted_df),
        report_path,
    )
    return fitted_df


def index_arma_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country with its ARMA(1,1) coefficients and error metrics for the fitted levels."""
    return arma_scores(arma_levels(_index_changes(spark, data_dir)))
