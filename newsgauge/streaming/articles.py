"""Running aggregations over the article stream. Neither uses a watermark, so late data is never dropped."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, split

from newsgauge.functions.measures import safe_divide
from newsgauge.functions.parsing import has_text
from newsgauge.plans.articles.labels import label_shares
from newsgauge.plans.articles.rows import low_polarity_articles, themed_articles
from newsgauge.plans.events.rows import filter_watched_countries
from newsgauge.settings import ARTICLES_AFTER
from newsgauge.sources.lake import input_path
from newsgauge.sources.merge_table import MergeTable
from newsgauge.streaming.replay import ARTICLES, replay
from newsgauge.streaming.runtime import (
    ARTICLE_STREAM_SCHEMA,
    BATCH_BYTES,
    for_each_batch,
    read_inbox_stream,
)

_COUNTS_SCHEMA = "theme string, occurrences bigint, first_date date, last_date date"
_TONE_SCHEMA = "country string, article_date date, articles bigint, scored_articles bigint, tone_sum double"
_TONE_KEY = ("country", "article_date")


def update_theme_counts(
    spark: SparkSession,
    inbox: str,
    job_folder: str,
    after: date = ARTICLES_AFTER,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update each theme's occurrence count and its first and last article dates."""
    table = MergeTable(spark, f"{job_folder}/counts", _COUNTS_SCHEMA)
    articles = themed_articles(
        read_inbox_stream(spark, inbox, ARTICLE_STREAM_SCHEMA, batch_bytes), after
    )
    mentions = articles.withColumn("theme", explode(split("themes", ";"))).filter(
        has_text("theme")
    )
    counts = mentions.groupBy("theme").agg(
        count("*").alias("occurrences"),
        F.min("article_date").alias("first_date"),
        F.max("article_date").alias("last_date"),
    )
    for_each_batch(
        counts,
        job_folder,
        lambda batch_df, _: table.upsert(batch_df, ["theme"]),
        small_state=True,
    )
    return table.read()


def _merge_tone_sums(stored: DataFrame, new: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in new.columns if name not in _TONE_KEY
    ]
    return stored.unionByName(new).groupBy(*_TONE_KEY).agg(*sum_exprs)


def update_economic_tone(
    spark: SparkSession,
    inbox: str,
    job_folder: str,
    labels_path: str,
    watched_path: str,
    after: date = ARTICLES_AFTER,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Label new articles for the watched countries and merge them into the daily economic tone table."""
    table = MergeTable(spark, f"{job_folder}/tone", _TONE_SCHEMA)
    labels = spark.read.parquet(labels_path)
    watched_countries = spark.read.parquet(watched_path)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        shares = label_shares(
            filter_watched_countries(batch_df, "country", watched_countries), labels
        )
        tone = col("economic_tone")
        is_scored = tone.isNotNull().cast("int")
        measures = [
            lit(1).alias("articles"),
            is_scored.alias("scored_articles"),
            tone.alias("tone_sum"),
        ]
        table.merge(
            shares.select(*_TONE_KEY, *measures), _merge_tone_sums, str(batch_id)
        )

    articles = low_polarity_articles(
        read_inbox_stream(spark, inbox, ARTICLE_STREAM_SCHEMA, batch_bytes).filter(
            has_text("themes")
        ),
        after,
    )
    for_each_batch(
        articles.select(*_TONE_KEY, "tone_avg", "theme_list"), job_folder, merge_batch
    )
    return table.read().select(
        *_TONE_KEY,
        "articles",
        safe_divide("tone_sum", "scored_articles").alias("economic_tone"),
    )


def stream_theme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full article feed as a stream and return the final theme counts."""
    return replay(spark, data_dir, update_theme_counts, ARTICLES)


def stream_economic_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full article feed as a stream and return the daily economic tone per watched country."""
    labels_path = input_path(data_dir, "theme_labels")
    watched_path = input_path(data_dir, "watched_countries")
    return replay(
        spark,
        data_dir,
        update_economic_tone,
        ARTICLES,
        labels_path=labels_path,
        watched_path=watched_path,
    )
