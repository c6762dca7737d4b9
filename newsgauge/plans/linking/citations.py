"""Join articles to the events they cite.

The join key is skewed: a few events are cited by a large share of all articles. Citations are therefore
aggregated per event before the join with the event feed, which is deduplicated to one row per event.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, avg, col, count, explode, trunc

from newsgauge.functions.measures import weighted_mean, zero_if_tiny
from newsgauge.functions.parsing import has_text
from newsgauge.plans.articles.labels import with_label_lists
from newsgauge.plans.articles.rows import recent_articles
from newsgauge.plans.events.rows import current_events
from newsgauge.sources.lake import read_input


def _citing_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_articles(
        read_input(spark, data_dir, "news_articles").filter(has_text("cameoeventids"))
    )


def article_event_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article count, date range and mean tone per cited event, and whether it exists in the event feed."""
    cited_id = explode(array_distinct("event_ids")).alias("globaleventid")
    citations = _citing_articles(spark, data_dir).select(
        cited_id, "article_date", "tone_avg"
    )
    stats = citations.groupBy("globaleventid").agg(
        count("*").alias("articles"),
        F.min("article_date").alias("first_date"),
        F.max("article_date").alias("last_date"),
        zero_if_tiny(avg("tone_avg")).alias("article_tone"),
    )
    events = current_events(read_input(spark, data_dir, "news_events"))
    return stats.join(events, "globaleventid", "left").select(
        *stats.columns,
        col("landed_at").isNotNull().alias("is_known"),
        "country",
        col("tone").alias("event_tone")
    )


def label_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly stability index per country and label from events cited by articles with that label."""
    articles = _citing_articles(spark, data_dir).select("theme_list", "event_ids")
    labelled_articles = with_label_lists(
        articles, read_input(spark, data_dir, "theme_labels")
    )
    # Reduce themes to distinct labels before exploding event IDs to avoid a themes x IDs fan-out per article.
    by_label = labelled_articles.select(
        "event_ids", explode(array_distinct("label_names")).alias("cluster_name")
    )
    links = by_label.select(
        explode(array_distinct("event_ids")).alias("globaleventid"), "cluster_name"
    ).distinct()
    events = current_events(read_input(spark, data_dir, "news_events"))
    valid_events = events.dropna(subset=["event_date", "mentions", "goldstein"]).filter(
        has_text("country")
    )
    return (
        valid_events.join(links, "globaleventid")
        .groupBy(
            "country", trunc("event_date", "month").alias("month_start"), "cluster_name"
        )
        .agg(
            count("*").alias("event_count"),
            weighted_mean("goldstein", "mentions").alias("goldstein_wa"),
        )
    )
