"""Economic tone: daily series per country, their prediction model, and a per-article baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, dayofweek, least, lit, when

from newsgauge.functions.calendar import (
    CYCLIC_CALENDAR_COLUMNS,
    cyclic_calendar_features,
)
from newsgauge.functions.measures import deterministic_uniform, zero_if_tiny
from newsgauge.models.country_forests import ForestSettings, predict_per_country
from newsgauge.models.pooled_forest import FOREST_PARTITIONS, predict_pooled
from newsgauge.operators.metrics import regression_metrics
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.series import (
    ordered_series_window,
    drop_short_series,
    rolling_mean,
    series_window,
    zero_tiny_values,
)
from newsgauge.plans.articles.labels import (
    build_labelled_articles,
    build_label_shares,
    label_shares_from_lists,
)
from newsgauge.plans.model_reports import report_and_drop_failures
from newsgauge.reporting import store_report
from newsgauge.settings import SEED
from newsgauge.sources.lake import input_path, read_table, replace_table
from newsgauge.sources.storage import new_work_folder

DATE_COLUMN = "article_date"
FEATURES = (
    *CYCLIC_CALENDAR_COLUMNS,
    "tone_lag1",
    "tone_lag7",
    "tone_lag30",
    "tone_roll7",
)
TONE_FOREST = ForestSettings(trees=200, max_depth=4, feature_rule="onethird")
# A country is modelled only if it has articles on more than this many days.
MIN_DAYS = 100
TRAIN_FRACTION = 0.8
_BASELINE_FEATURES = ("tone_avg", "social_pct", "political_pct")


def aggregate_daily_tone(shares: DataFrame) -> DataFrame:
    """Compute article counts and the mean non-null ``economic_tone`` per country and day."""
    return shares.groupBy("country", DATE_COLUMN).agg(
        count("*").alias("articles"),
        count("economic_tone").alias("scored_articles"),
        zero_if_tiny(avg("economic_tone")).alias("economic_tone"),
    )


def build_daily_tone_features(daily_tone: DataFrame) -> DataFrame:
    """Build the training table: days with a tone and all ``FEATURES``, for countries with enough history."""
    window = ordered_series_window(DATE_COLUMN)
    window_features = {
        **{
            f"tone_lag{lag}": F.lag("economic_tone", lag).over(window)
            for lag in (1, 7, 30)
        },
        "tone_roll7": rolling_mean("economic_tone", window, 7, partial=True),
    }
    complete_rows = (
        drop_short_series(
            daily_tone.select("country", DATE_COLUMN, "economic_tone"), MIN_DAYS
        )
        .withColumns(window_features)
        .dropna()
    )
    features = complete_rows.withColumns(
        cyclic_calendar_features(DATE_COLUMN, weekday=dayofweek)
    )
    return zero_tiny_values(
        features.select("country", DATE_COLUMN, "economic_tone", *FEATURES)
    )


def predict_daily_tone(daily_tone: DataFrame, seed: int = SEED) -> DataFrame:
    """Randomly split each country's days, fit a random forest on the training set and predict all days.

    A country's lowest random value always goes to train and its highest to test, so neither split is empty.
    """
    rand = deterministic_uniform(seed, "country", DATE_COLUMN)
    min_rand = F.min(rand).over(series_window())
    max_rand = F.max(rand).over(series_window())
    is_train = (rand == min_rand) | (rand < least(max_rand, lit(TRAIN_FRACTION)))
    dataset = drop_short_series(
        build_daily_tone_features(daily_tone), 1
    ).withColumnRenamed("economic_tone", "y_real")
    split = when(is_train, "train").otherwise("test")
    return predict_per_country(
        dataset.withColumn("split", split), DATE_COLUMN, FEATURES, TONE_FOREST, seed
    )


def publish_tone_predictions(
    spark: SparkSession,
    labelled_path: str,
    predictions_path: str,
    report_path: str,
    seed: int = SEED,
) -> DataFrame:
    """Overwrite the table of predicted and actual economic tone, computed from the labelled articles.

    The report lists each country's train and test metrics, or marks it as skipped or failed.
    """
    daily_tone = checkpoint_frame(
        aggregate_daily_tone(label_shares_from_lists(read_table(spark, labelled_path)))
    )
    predictions = report_and_drop_failures(
        daily_tone, predict_daily_tone(daily_tone, seed), report_path
    )
    return replace_table(
        predictions.select("country", DATE_COLUMN, "split", "y_real", "y_pred"),
        predictions_path,
    )


def _publish_for_feed(spark: SparkSession, data_dir: str) -> str:
    work_dir = new_work_folder(spark, "economic-tone")
    articles_path = input_path(data_dir, "news_articles")
    labels_path = input_path(data_dir, "theme_labels")
    build_labelled_articles(spark, articles_path, labels_path, f"{work_dir}/labelled")
    publish_tone_predictions(
        spark, f"{work_dir}/labelled", f"{work_dir}/predictions", f"{work_dir}/report"
    )
    return work_dir


def economic_tone_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily economic tone, using the stored theme-to-label mapping."""
    return aggregate_daily_tone(build_label_shares(spark, data_dir))


def tone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tone model's training table: calendar, lag and rolling features per country and day."""
    return build_daily_tone_features(economic_tone_daily(spark, data_dir))


def tone_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual daily economic tone for countries with more than 100 days of data."""
    return read_table(spark, f"{_publish_for_feed(spark, data_dir)}/predictions")


def tone_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled country's train and test metrics, or the reason it has no tone model."""
    return read_table(spark, f"{_publish_for_feed(spark, data_dir)}/report")


def economic_tone_baseline(
    spark: SparkSession,
    data_dir: str,
    report_path: str | None = None,
    seed: int = SEED,
    partitions: int = FOREST_PARTITIONS,
) -> DataFrame:
    """Predict each article's economic tone from its tone and social and political shares; report test errors."""
    split = (
        when(deterministic_uniform(seed, "article_id") < TRAIN_FRACTION, "train")
        .otherwise("test")
        .alias("split")
    )
    shares = build_label_shares(spark, data_dir).withColumnRenamed(
        "economic_tone", "y_real"
    )
    dataset = checkpoint_frame(
        shares.select(
            "article_id", DATE_COLUMN, "country", *_BASELINE_FEATURES, split, "y_real"
        )
    )
    forest_params = {
        "trees": 20,
        "max_depth": 5,
        "seed": seed,
        "partitions": partitions,
    }
    predictions = predict_pooled(
        dataset.dropna(subset="y_real"),
        "article_id",
        _BASELINE_FEATURES,
        **forest_params,
    )
    store_report(
        "test errors of the baseline",
        regression_metrics(predictions.filter("split = 'test'"), []),
        report_path,
    )
    return predictions.drop("article_id")
