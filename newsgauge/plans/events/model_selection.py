"""Stability model selection: calendar encoding, forecast method, and hyperparameter tuning for two ensembles."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dense_rank,
    desc,
    expr,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from newsgauge.functions.calendar import (
    CYCLIC_CALENDAR_COLUMNS,
    CALENDAR_COLUMNS,
    calendar_features,
)
from newsgauge.models.country_forests import ForestSettings, predict_per_country
from newsgauge.models.grids import BoostingGrid, ForestGrid, Grid
from newsgauge.models.tuning import cross_validate, refit_and_test
from newsgauge.operators.metrics import metric_aggregates
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.series import (
    drop_short_series,
    with_remaining_row_count,
    with_time_split,
    zero_tiny_values,
)
from newsgauge.plans.events.features import (
    DAY,
    FEATURES,
    HISTORY_FEATURES,
    goldstein_features,
    stability_features,
)
from newsgauge.plans.events.forecast import METHODS, fit_and_forecast, model_rows
from newsgauge.plans.events.index import index_of_feed
from newsgauge.plans.model_reports import report_and_drop_failures
from newsgauge.reporting import report_folder, store_report
from newsgauge.settings import HORIZON_DAYS, SEED

ENCODINGS = {"cyclic": CYCLIC_CALENDAR_COLUMNS, "plain": CALENDAR_COLUMNS}
_FULLY_GROWN_FOREST = ForestSettings(trees=100)


class GridSearchResult(NamedTuple):
    """Cross-validation errors for every hyperparameter combination, and test scores for the best ones."""

    settings: DataFrame
    winners: DataFrame


def compare_encodings(
    features_df: DataFrame, report_path: str, seed: int = SEED
) -> DataFrame:
    """Score a fully grown forest against a training-mean baseline for each country and calendar encoding.

    Countries that are skipped or fail to fit are omitted from the result; the report records the reason.
    """
    features_df = checkpoint_frame(features_df)
    prediction_dfs = []
    model_input_df = model_rows(features_df).withColumns(calendar_features(DAY))
    for encoding, calendar_columns in ENCODINGS.items():
        predictions_df = predict_per_country(
            model_input_df,
            DAY,
            (*calendar_columns, *HISTORY_FEATURES),
            _FULLY_GROWN_FOREST,
            seed,
        )
        successful_df = report_and_drop_failures(
            features_df, predictions_df, f"{report_path}/encoding={encoding}"
        )
        prediction_dfs.append(successful_df.withColumn("encoding", lit(encoding)))
    is_train = col("split") == "train"
    is_test = col("split") == "test"
    train_metrics = metric_aggregates(is_train)
    test_metrics = metric_aggregates(is_test)
    y_train = when(is_train, col("y_real"))
    y_test = when(is_test, col("y_real"))
    return (
        reduce(DataFrame.unionByName, prediction_dfs)
        .groupBy("country", "encoding")
        .agg(
            count(y_train).alias("train_rows"),
            count(y_test).alias("test_rows"),
            var_pop(y_train).alias("train_variance"),
            (var_pop(y_test) + F.pow(avg(y_test) - avg(y_train), 2)).alias(
                "baseline_mse"
            ),
            train_metrics["mse"].alias("train_mse"),
            test_metrics["mse"].alias("test_mse"),
        )
    )


def compare_methods(
    index_df: DataFrame, report_path: str, horizon: int = HORIZON_DAYS, seed: int = SEED
) -> DataFrame:
    """Backtest every forecast method, holding out each country's last ``horizon`` feature rows.

    Each forecast row includes its method's ``mae``, ``rmse`` and rank within the country. The report
    lists the skipped and failed countries for each method.
    """
    min_rows = horizon + max(method.least_rows for method in METHODS.values())
    features_df = checkpoint_frame(
        with_remaining_row_count(
            drop_short_series(stability_features(index_df), min_rows - 1), DAY
        )
    )
    step = (horizon - col("rows_left")).alias("step_no")
    history_df = with_time_split(features_df.filter(step < 1).drop("rows_left"), DAY)
    holdout_df = features_df.filter(step >= 1).select(
        "country", step, DAY, col("goldstein_wa").alias("y_real")
    )

    forecast_dfs = []
    for name, method in METHODS.items():
        future_df = (
            method.inputs(history_df, horizon)
            .drop(DAY)
            .join(holdout_df, ["country", "step_no"])
        )
        predictions_df = fit_and_forecast(history_df, future_df, method, seed)
        successful_df = report_and_drop_failures(
            index_df, predictions_df, f"{report_path}/method_name={name}"
        )
        forecast_dfs.append(
            successful_df.filter("split = 'future'").withColumn(
                "method_name", lit(name)
            )
        )

    # Sum in step order so identical forecasts get identical floating-point metrics and the method name breaks ties.
    window = Window.partitionBy("country", "method_name").orderBy("step_no")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    error = expr("y_pred - y_real")
    metrics = {
        "mae": avg(F.abs(error)).over(window),
        "rmse": sqrt(avg(error * error).over(window)),
    }
    combined_df = reduce(DataFrame.unionByName, forecast_dfs)
    combined_df = combined_df.select(
        "country", "method_name", "step_no", DAY, *HISTORY_FEATURES, "y_real", "y_pred"
    )
    rank = dense_rank().over(
        Window.partitionBy("country").orderBy("rmse", "method_name")
    )
    return zero_tiny_values(combined_df.withColumns(metrics)).withColumn(
        "method_rank", rank
    )


def search_grid(
    features_df: DataFrame,
    grid: Grid,
    criteria: Mapping[str, str],
    country: str | None = None,
    seed: int = SEED,
) -> GridSearchResult:
    """Cross-validate a grid on one country's training rows, defaulting to the country with the most rows.

    ``criteria`` maps each flag column to the metric, ``cv_mse`` or ``cv_mae``, whose minimum it marks.
    The best candidates are refitted and evaluated on the test set only after selection.
    """
    model_input_df = checkpoint_frame(model_rows(features_df))
    if country is None:
        top_country_row = (
            model_input_df.groupBy("country")
            .count()
            .orderBy(desc("count"), "country")
            .first()
        )
        country = top_country_row and top_country_row["country"]
    model_input_df = model_input_df.filter(col("country") == country)
    scores_df = results_df = checkpoint_frame(
        cross_validate(model_input_df, DAY, FEATURES, grid, seed=seed)
    )
    best_grids = []
    for flag_column, metric in criteria.items():
        is_best = lit(False)
        for best_params in (
            scores_df.orderBy(metric, *grid._fields).select(*grid._fields).take(1)
        ):
            best_grids.append(grid._make((value,) for value in best_params))
            is_best = struct(*grid._fields) == struct(*map(lit, best_params))
        results_df = results_df.withColumn(flag_column, is_best)
    return GridSearchResult(
        results_df,
        refit_and_test(model_input_df, DAY, FEATURES, grid, best_grids, seed),
    )


def tune_forest(
    features_df: DataFrame,
    grid: ForestGrid = ForestGrid(),
    country: str | None = None,
    seed: int = SEED,
) -> GridSearchResult:
    """Tune random forest hyperparameters, selecting the best by MSE and by MAE separately."""
    return search_grid(
        features_df,
        grid,
        {"best_by_mse": "cv_mse", "best_by_mae": "cv_mae"},
        country,
        seed,
    )


def tune_boosting(
    features_df: DataFrame,
    grid: BoostingGrid = BoostingGrid(),
    country: str | None = None,
    seed: int = SEED,
) -> GridSearchResult:
    """Tune gradient boosting hyperparameters, selecting the best by MAE."""
    return search_grid(features_df, grid, {"best": "cv_mae"}, country, seed)


def calendar_encoding_comparison(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Compare plain and cyclic (sine/cosine) calendar encodings for each country's model."""
    return compare_encodings(
        goldstein_features(spark, data_dir), report_folder(spark, report_path)
    )


def forecast_method_comparison(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Score and rank the four forecast methods on each country's last 30 observed days."""
    return compare_methods(
        checkpoint_frame(index_of_feed(spark, data_dir)),
        report_folder(spark, report_path),
    )


def forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    grid: ForestGrid = ForestGrid(),
    country: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Return cross-validation errors for 1,260 forest configurations and report the best models' test scores."""
    result = tune_forest(goldstein_features(spark, data_dir), grid, country)
    store_report("test scores of the best forests", result.winners, report_path)
    return result.settings


def boosting_grid_search(
    spark: SparkSession,
    data_dir: str,
    grid: BoostingGrid = BoostingGrid(),
    country: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Return cross-validation MAE for 1,728 boosting configurations and report the best model's test scores."""
    result = tune_boosting(goldstein_features(spark, data_dir), grid, country)
    store_report("test scores of the best boosted trees", result.winners, report_path)
    return result.settings.drop("cv_mse")
