"""Parse the article feed's delimited fields into typed columns and audit missing values."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from newsgauge.functions.parsing import (
    format_feed_date,
    has_text,
    read_date,
    parse_ids,
    read_number,
)
from newsgauge.functions.text import piece, pieces
from newsgauge.operators.profiling import null_counts
from newsgauge.operators.reuse import select_without_pushdown
from newsgauge.settings import ARTICLES_AFTER
from newsgauge.sources.lake import read_input

# The leading numeric components of the tone field, in order.
TONE_PARTS = ("tone_avg", "tone_positive", "tone_negative", "polarity")
# Articles at or above this polarity are too emotionally charged to be a useful signal for a country.
MAX_POLARITY = 50


def tone_part(name: str) -> Column:
    """Extract one of the ``TONE_PARTS`` from the raw ``tone``, or null if it is missing or malformed."""
    return read_number(f"split_part(tone, ',', {TONE_PARTS.index(name) + 1})")


def _with_parsed_fields(articles: DataFrame) -> DataFrame:
    return articles.withColumns(
        {
            "country": piece("locations", "#", 2),
            **{name: tone_part(name) for name in TONE_PARTS},
            "theme_list": pieces("themes", ";"),
            "event_ids": parse_ids("cameoeventids"),
        }
    )


def parse_articles(articles: DataFrame) -> DataFrame:
    """Parse ``article_date`` and add ``country``, the ``TONE_PARTS``, ``theme_list`` and ``event_ids``.

    The country comes from the first location listed. No rows are dropped, and Catalyst's column
    pruning means only the fields used downstream are parsed.
    """
    return _with_parsed_fields(
        articles.withColumn("article_date", read_date("article_date"))
    )


def recent_articles(articles: DataFrame, after: date = ARTICLES_AFTER) -> DataFrame:
    """Return the articles dated later than ``after``, parsed as in ``parse_articles``."""
    recent = articles.filter(col("article_date") > format_feed_date(after))
    other_cols = [name for name in articles.columns if name != "article_date"]
    with_parsed_date = select_without_pushdown(
        recent, other_cols, {"article_date": read_date("article_date")}
    )
    return _with_parsed_fields(with_parsed_date.dropna(subset="article_date"))


def low_polarity_articles(
    articles: DataFrame, after: date = ARTICLES_AFTER
) -> DataFrame:
    """Return the recent articles with a non-null polarity below ``MAX_POLARITY``."""
    return recent_articles(articles, after).filter(col("polarity") < MAX_POLARITY)


def themed_articles(articles: DataFrame, after: date = ARTICLES_AFTER) -> DataFrame:
    """Return the recent articles that have both themes and a tone."""
    return recent_articles(articles.filter(has_text("themes", "tone")), after)


def articles_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every article's date, country, tone, themes and cited event IDs as typed columns."""
    parsed = parse_articles(read_input(spark, data_dir, "news_articles"))
    return parsed.select(
        "article_date", "country", *TONE_PARTS, "theme_list", "event_ids"
    )


def articles_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per field in recent articles, most importantly the event IDs."""
    recent = recent_articles(read_input(spark, data_dir, "news_articles"))
    return null_counts(
        recent, ["themes", "locations", "tone", "cameoeventids", "country"]
    )
