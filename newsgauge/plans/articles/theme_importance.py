"""Theme feature importance from a random forest that predicts negative tone from theme flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from newsgauge.functions.arrays import sparse_vector_indices
from newsgauge.models.flag_forest import fit_flag_forest, prepare_training_rows
from newsgauge.operators.metrics import metric_aggregates
from newsgauge.operators.sizing import create_small_frame
from newsgauge.plans.articles.rows import tone_part
from newsgauge.plans.articles.theme_flags import get_flag_themes, theme_silver_of_feed
from newsgauge.reporting import store_report
from newsgauge.settings import SEED


def _prepare_training_rows(flags_df: DataFrame) -> DataFrame:
    features = flags_df.withColumns(
        {"flags": sparse_vector_indices("flags"), "y_real": tone_part("tone_negative")}
    )
    return prepare_training_rows(features.dropna(subset="y_real"), "article_id")


def _aggregate_by_flag(training_df: DataFrame) -> DataFrame:
    """Return the article count and mean target value for each flag that is set at least once."""
    exploded_df = training_df.select(explode("flags").alias("flag"), "y_real")
    return exploded_df.groupBy("flag").agg(
        count("*").alias("articles"), avg("y_real").alias("flagged_mean")
    )


def rank_themes(
    flags_df: DataFrame, report_path: str | None = None, seed: int = SEED
) -> DataFrame:
    """Rank themes by feature importance (share of error reduction), with their training article counts.

    The ten most important themes are stored as a report.
    """
    spark = flags_df.sparkSession
    themes = get_flag_themes(flags_df)
    training_df = _prepare_training_rows(flags_df)
    importances = fit_flag_forest(training_df, seed=seed).importances(len(themes))
    ranked_flags = sorted(
        range(len(themes)), key=lambda flag: (-importances[flag], themes[flag])
    )
    ranking_df = create_small_frame(
        spark,
        [
            (flag, themes[flag], importances[flag], rank)
            for rank, flag in enumerate(ranked_flags, 1)
        ],
        "flag int, theme string, importance double, importance_rank int",
    )
    top_themes = ranking_df.filter("importance_rank <= 10").drop("flag").coalesce(1)
    store_report("the ten most important themes", top_themes, report_path)
    return ranking_df.join(_aggregate_by_flag(training_df), "flag", "left").select(
        "theme",
        zeroifnull("articles").alias("articles"),
        "importance",
        "importance_rank",
    )


def evaluate_theme_forest(flags_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return one row with the forest's training metrics and the best single-flag R2 as a baseline."""
    training_df = _prepare_training_rows(flags_df)
    metrics = metric_aggregates()
    row_count, target_mean = training_df.agg(count("*"), avg("y_real")).first()
    # The variance explained by a binary flag can be derived from the mean of the rows where it is set.
    odds = try_divide(col("articles"), row_count - col("articles"))
    max_explained_var = (
        _aggregate_by_flag(training_df)
        .agg(zeroifnull(F.max(odds * (col("flagged_mean") - lit(target_mean)) ** 2)))
        .scalar()
    )
    summary_df = (
        fit_flag_forest(training_df, seed=seed)
        .predict(training_df)
        .agg(
            count("*").alias("row_count"),
            avg("y_real").alias("score_mean"),
            var_pop("y_real").alias("score_variance"),
            *(metrics[name].alias(name) for name in ("rmse", "mae", "r2")),
        )
    )
    best_single_r2 = when(
        col("r2").isNotNull(), try_divide(max_explained_var, "score_variance")
    ).alias("best_single_r2")
    return summary_df.select(
        "row_count", "score_mean", "score_variance", best_single_r2, "rmse", "mae", "r2"
    )


def theme_importance(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Rank the 1,000 most frequent themes by importance for predicting negative tone and report the top ten."""
    return rank_themes(theme_silver_of_feed(spark, data_dir), report_path)


def theme_model_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE, MAE and R2 of the forest that predicts negative tone from theme flags."""
    return evaluate_theme_forest(theme_silver_of_feed(spark, data_dir))
