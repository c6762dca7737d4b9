"""Text features for events: normalised event code descriptions and their TF-IDF vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from newsgauge.functions.text import normalise_text, terms
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.sizing import broadcast_if_small, broadcast_aggregate_if_small
from newsgauge.operators.tfidf import compute_tfidf_weights
from newsgauge.plans.events.rows import complete_events
from newsgauge.sources.lake import read_input, replace_table
from newsgauge.sources.storage import new_work_folder

MAX_TERMS = 50_000


def with_descriptions(df: DataFrame, event_codes: DataFrame) -> DataFrame:
    """Add ``event_text`` and ``clean_text`` by joining on ``eventcode``; both are null for unknown codes.

    Codes are strings, so '010' does not match '10'. Each description is normalised once, before the join.
    """
    descriptions = event_codes.select(
        "eventcode", "event_text", normalise_text("event_text").alias("clean_text")
    )
    return df.join(broadcast_if_small(descriptions), "eventcode", "left")


def description_weights(
    events: DataFrame,
    event_codes: DataFrame,
    stop_words: DataFrame,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Compute TF-IDF weights per ``eventcode`` and term, treating each event with a description as a document."""
    event_counts = events.groupBy("eventcode").agg(count("*").alias("copies"))
    descriptions = with_descriptions(event_counts, event_codes).dropna(
        subset="clean_text"
    )
    documents = checkpoint_frame(
        descriptions.select("eventcode", "copies", terms("clean_text").alias("terms"))
    )
    return compute_tfidf_weights(documents, "eventcode", stop_words, max_terms).drop(
        "term_no"
    )


def event_vectors(
    events: DataFrame, event_codes: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return each event that has a known code with its ``vector``, a possibly empty term-to-weight map."""
    entry = when(col("term").isNotNull(), struct("term", "weight"))
    by_code = (
        event_codes.select("eventcode")
        .join(weights, "eventcode", "left")
        .groupBy("eventcode")
    )
    vectors = by_code.agg(
        map_from_entries(sort_array(collect_list(entry))).alias("vector")
    )
    return events.join(broadcast_aggregate_if_small(vectors), "eventcode").select(
        "globaleventid", "eventcode", "vector"
    )


def event_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete event with the raw and normalised description of its code."""
    events = complete_events(read_input(spark, data_dir, "news_events"))
    enriched_df = with_descriptions(events, read_input(spark, data_dir, "event_codes"))
    return enriched_df.select("globaleventid", "eventcode", "event_text", "clean_text")


def event_description_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count codes and complete events per description, grouping unknown codes under null."""
    event_counts = (
        complete_events(read_input(spark, data_dir, "news_events"))
        .groupBy("eventcode")
        .count()
    )
    by_description = with_descriptions(
        event_counts, read_input(spark, data_dir, "event_codes")
    ).groupBy("event_text")
    return by_description.agg(
        count("*").alias("code_count"), F.sum("count").alias("event_count")
    )


def event_description_tfidf(
    spark: SparkSession, data_dir: str, vectors_path: str | None = None
) -> DataFrame:
    """Write TF-IDF vectors for complete events with known codes and return the weights per code and term."""
    events = complete_events(read_input(spark, data_dir, "news_events"))
    events = checkpoint_frame(events.select("globaleventid", "eventcode"))
    event_codes = read_input(spark, data_dir, "event_codes")
    weights = checkpoint_frame(
        description_weights(
            events, event_codes, read_input(spark, data_dir, "stop_words")
        )
    )
    replace_table(
        event_vectors(events, event_codes, weights),
        vectors_path or new_work_folder(spark, "event-vectors"),
    )
    return weights
