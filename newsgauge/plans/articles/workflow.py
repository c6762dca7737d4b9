"""Entry point for the article pipeline: theme flags, label map, labelled articles and predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, size

from newsgauge.operators.metrics import metric_aggregates
from newsgauge.plans.articles.economic_tone import publish_tone_predictions
from newsgauge.plans.articles.labels import build_labelled_articles
from newsgauge.plans.articles.theme_flags import build_theme_silver
from newsgauge.plans.articles.theme_groups import learn_label_map
from newsgauge.settings import ARTICLES_AFTER, SEED
from newsgauge.sources.lake import input_path, read_table
from newsgauge.sources.storage import new_work_folder
from newsgauge.stages import StageTracker


def run_article_branch(
    spark: SparkSession,
    articles_path: str,
    stop_words_path: str,
    known_labels_path: str,
    run_folder: str,
    after: date = ARTICLES_AFTER,
    seed: int = SEED,
) -> DataFrame:
    """Run or resume the article pipeline in ``run_folder`` and return a per-country summary.

    Articles are labelled with the map learned in this run. Each folder holds a single run, so use
    a new folder for new input.
    """
    (
        counts_path,
        flags_path,
        labels_path,
        words_path,
        labelled_path,
        predictions_path,
        report_path,
    ) = (
        f"{run_folder}/{name}"
        for name in (
            "counts",
            "flags",
            "labels",
            "words",
            "labelled",
            "predictions",
            "report",
        )
    )
    stages = StageTracker(spark, run_folder)
    feed_kwargs = {"articles_path": articles_path, "after": after}
    stages.run(
        build_theme_silver,
        {"counts_path": counts_path, "flags_path": flags_path},
        **feed_kwargs,
    )
    stages.run(
        learn_label_map,
        {"labels_path": labels_path, "words_path": words_path},
        counts_path=counts_path,
        stop_words_path=stop_words_path,
        known_labels_path=known_labels_path,
        seed=seed,
    )
    stages.run(
        build_labelled_articles,
        {"labelled_path": labelled_path},
        labels_path=labels_path,
        **feed_kwargs,
    )
    stages.run(
        publish_tone_predictions,
        {"predictions_path": predictions_path, "report_path": report_path},
        labelled_path=labelled_path,
        seed=seed,
    )

    article_stats = (
        read_table(spark, labelled_path)
        .groupBy("country")
        .agg(
            count("*").alias("articles"),
            F.sum(size("label_names")).alias("label_count"),
            count_distinct("article_date").alias("series_days"),
        )
    )
    test_rmse = metric_aggregates(col("split") == "test")["rmse"].alias("test_rmse")
    prediction_stats = (
        read_table(spark, predictions_path)
        .groupBy("country")
        .agg(count("*").alias("prediction_rows"), test_rmse)
    )
    return article_stats.join(prediction_stats, "country", "left").fillna(
        0, "prediction_rows"
    )


def articles_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the article pipeline from raw data to tone predictions and summarise its output per country."""
    input_paths = (
        input_path(data_dir, name)
        for name in ("news_articles", "stop_words", "theme_labels")
    )
    return run_article_branch(
        spark, *input_paths, new_work_folder(spark, "article-branch")
    )
