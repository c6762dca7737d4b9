"""Join the event and article feeds on country and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, count, desc, explode, when

from newsgauge.operators.alerts import OBSERVED_DEPTH, below_threshold
from newsgauge.operators.ranking import top_n_per_group
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.sizing import broadcast_if_small, broadcast_aggregate_if_small
from newsgauge.plans.articles.economic_tone import economic_tone_daily
from newsgauge.plans.articles.rows import parse_articles
from newsgauge.plans.events.index import index_of_feed
from newsgauge.plans.serving.store import with_country_details
from newsgauge.sources.lake import read_input


def country_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily panel per country by full outer joining the event index with article economic tone."""
    index = index_of_feed(spark, data_dir).withColumn("series_date", col("event_date"))
    tone = economic_tone_daily(spark, data_dir).withColumn(
        "series_date", col("article_date")
    )
    found_in = when(col("article_date").isNull(), "events").when(
        col("event_date").isNull(), "articles"
    )
    panel = index.join(tone, ["country", "series_date"], "full").withColumn(
        "found_in", found_in.otherwise("both")
    )
    return with_country_details(
        panel, read_input(spark, data_dir, "country_codes")
    ).select(
        "country",
        "series_date",
        "country_name",
        "found_in",
        "goldstein_wa",
        "tone_wa",
        "economic_tone",
    )


def alert_day_themes(
    spark: SparkSession, data_dir: str, themes_per_day: int = 5
) -> DataFrame:
    """Return the most frequent article themes for each country and day with an index below the alert threshold."""
    keys = ["country", "event_date"]
    index = checkpoint_frame(index_of_feed(spark, data_dir))
    alert_days = below_threshold(index, "goldstein_wa", OBSERVED_DEPTH).select(
        *keys, "goldstein_wa"
    )
    articles = parse_articles(read_input(spark, data_dir, "news_articles"))
    alert_articles = articles.withColumnRenamed("article_date", "event_date").join(
        broadcast_aggregate_if_small(alert_days), keys
    )
    article_themes = alert_articles.withColumn(
        "theme", explode(array_distinct("theme_list"))
    )
    theme_counts = article_themes.groupBy(*keys, "goldstein_wa", "theme").agg(
        count("*").alias("articles")
    )
    top_themes = top_n_per_group(
        theme_counts, keys, [desc("articles"), "theme"], themes_per_day, "theme_rank"
    )
    labelled_themes = top_themes.join(
        broadcast_if_small(read_input(spark, data_dir, "theme_labels")), "theme", "left"
    )
    return labelled_themes.select(
        *keys, "theme_rank", "theme", "cluster_name", "articles", "goldstein_wa"
    )
