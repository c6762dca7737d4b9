"""Theme frequencies: exact counts and ranks, a database export, and approximate distinct counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    lit,
    posexplode_outer,
    split,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    zeroifnull,
)

from newsgauge.functions.parsing import has_text
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.sequences import add_row_index
from newsgauge.plans.articles.rows import recent_articles, themed_articles
from newsgauge.settings import ARTICLES_AFTER
from newsgauge.sources.database import Database, in_process_database
from newsgauge.sources.lake import read_input

# A theta sketch of 2**14 entries is exact up to that cardinality, with about 0.8% relative error beyond it.
_SKETCH_BITS = 14


def count_themes(articles: DataFrame, after: date = ARTICLES_AFTER) -> DataFrame:
    """Count the ``occurrences`` of each ``theme``. Lists have a trailing ';', so the empty theme is included."""
    mentions = themed_articles(articles, after).select(
        explode(split("themes", ";")).alias("theme")
    )
    return mentions.groupBy("theme").agg(count("*").alias("occurrences"))


def themes_of_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of the non-empty themes in the article feed under ``data_dir``."""
    return count_themes(read_input(spark, data_dir, "news_articles")).filter(
        has_text("theme")
    )


def read_frequent_themes(
    spark: SparkSession, database: Database, table: str, threshold: int
) -> DataFrame:
    """Read the published non-empty themes with more than ``threshold`` occurrences, filtering in the database."""
    # Use LIKE rather than <> '': SQL comparisons pad with spaces and do not support long text types.
    predicate = f""""theme" LIKE '_%' AND "occurrences" > {threshold:d}"""
    return database.query(
        spark, f'SELECT "theme", "occurrences" FROM {table} WHERE {predicate}'
    )


def theme_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rank of every theme in recent articles. The empty theme has a null rank."""
    counts = count_themes(read_input(spark, data_dir, "news_articles"))
    indexed, _ = add_row_index(
        counts, [~has_text("theme"), desc("occurrences"), "theme"], "place"
    )
    return indexed.select(
        "theme",
        "occurrences",
        when(has_text("theme"), col("place") + 1).alias("theme_rank"),
    )


def theme_counts_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str = "theme_counts",
    threshold: int = 100,
) -> DataFrame:
    """Overwrite a database table with all theme counts, and read back the frequent themes.

    If ``database`` is omitted, a local session uses an in-process database.
    """
    database = database or in_process_database(spark)
    database.write(count_themes(read_input(spark, data_dir, "news_articles")), table)
    return read_frequent_themes(spark, database, table, threshold)


def approx_frequent_themes(
    spark: SparkSession, data_dir: str, inverse_support: int = 1000
) -> DataFrame:
    """Return the themes that account for at least ``1 / inverse_support`` of all theme mentions.

    With a vocabulary this small, map-side partial aggregation is as cheap as a sketch, so the
    estimates are exact counts.
    """
    counts = checkpoint_frame(themes_of_feed(spark, data_dir))
    total = counts.agg(F.sum("occurrences")).scalar().alias("total_occurrences")
    estimates = counts.select(
        "theme", col("occurrences").alias("estimated_occurrences"), total
    )
    return estimates.filter(
        col("estimated_occurrences") * inverse_support >= col("total_occurrences")
    )


def approx_distinct_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct themes and cited events per country, by month and overall ('all').

    Only sketches are shuffled, and the monthly sketches are merged into the overall one without a second
    scan. Theta sketches depend only on the set of values, not on input order or duplicates.
    """
    articles = recent_articles(read_input(spark, data_dir, "news_articles")).filter(
        has_text("country")
    )
    mentions = articles.withColumn("month", trunc("article_date", "month")).select(
        "country",
        "month",
        posexplode_outer(arrays_zip("theme_list", "event_ids")).alias("place", "item"),
    )
    monthly_sketches = mentions.groupBy("country", "month").agg(
        count_if(zeroifnull("place") == 0).alias("articles"),
        theta_sketch_agg("item.theme_list", _SKETCH_BITS).alias("themes"),
        theta_sketch_agg("item.event_ids", _SKETCH_BITS).alias("events"),
    )
    period_sketches = monthly_sketches.withColumn(
        "time_span", explode(array(date_format("month", "yyyy-MM"), lit("all")))
    )
    return period_sketches.groupBy("country", "time_span").agg(
        F.sum("articles").alias("articles"),
        theta_sketch_estimate(theta_union_agg("themes", _SKETCH_BITS)).alias(
            "distinct_themes"
        ),
        theta_sketch_estimate(theta_union_agg("events", _SKETCH_BITS)).alias(
            "distinct_events"
        ),
    )
