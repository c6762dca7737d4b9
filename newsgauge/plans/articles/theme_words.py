"""Text features for theme codes: tokens, top words per label and TF-IDF weights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from newsgauge.functions.text import pieces, terms
from newsgauge.operators.ranking import top_n_per_group
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.sizing import broadcast_if_small
from newsgauge.operators.tfidf import compute_tfidf_weights
from newsgauge.plans.articles.theme_counts import themes_of_feed
from newsgauge.sources.lake import read_input

# Prefixes that identify a theme's source taxonomy rather than its subject.
TAXONOMY_WORDS = ("TAX", "GENERAL", "WB", "EPU", "USPEC", "CRISISLEX")
MAX_TERMS = 5_000


def with_tokens(themes: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Split each distinct theme into ``tokens``, preserving case and order.

    Stop words and ``TAXONOMY_WORDS`` are dropped case-insensitively and counted in ``removed``.
    """
    stop_lookup = broadcast_if_small(
        stop_words.select(lower("word").alias("stop_word")).distinct()
    )
    words = themes.select(
        "*", posexplode_outer(pieces("theme", "_")).alias("place", "word")
    )
    joined_df = words.join(stop_lookup, lower("word") == col("stop_word"), "left")
    is_stop_word = col("stop_word").isNotNull() | lower("word").isin(
        [word.lower() for word in TAXONOMY_WORDS]
    )
    tokens = sort_array(collect_list(when(~is_stop_word, struct("place", "word"))))
    removed_count = count_if(is_stop_word).cast("int")
    return joined_df.groupBy(themes.columns).agg(
        tokens["word"].alias("tokens"), removed_count.alias("removed")
    )


def word_counts(
    themes: DataFrame, group_col: str, words_col: Column | str
) -> DataFrame:
    """Count the occurrences of each word in the ``words_col`` arrays, grouped by ``group_col``."""
    exploded_df = themes.select(group_col, explode(words_col).alias("word"))
    return exploded_df.groupBy(group_col, "word").agg(count("*").alias("word_count"))


def top_words(
    themes: DataFrame, group_col: str, words_col: Column | str, n: int
) -> DataFrame:
    """Return the ``n`` most frequent words per group, ranked in ``word_rank``."""
    counts = word_counts(themes, group_col, words_col)
    return top_n_per_group(
        counts, [group_col], [desc("word_count"), "word"], n, "word_rank"
    )


def theme_weights(
    themes: DataFrame, stop_words: DataFrame, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Compute TF-IDF weights, treating each distinct theme as one document."""
    documents = themes.select(
        "theme", lit(1).alias("copies"), terms("theme").alias("terms")
    )
    return compute_tfidf_weights(documents, "theme", stop_words, max_terms)


def theme_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every theme, removing stop words and taxonomy words."""
    return with_tokens(
        themes_of_feed(spark, data_dir).select("theme"),
        read_input(spark, data_dir, "stop_words"),
    )


def label_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent theme words for each stored label."""
    labels = broadcast_if_small(read_input(spark, data_dir, "theme_labels"))
    labelled_df = theme_tokens(spark, data_dir).join(labels, "theme")
    return top_words(labelled_df, "cluster_name", "tokens", 10)


def theme_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the theme codes over their 5,000 most frequent terms."""
    themes = checkpoint_frame(themes_of_feed(spark, data_dir).select("theme"))
    return theme_weights(themes, read_input(spark, data_dir, "stop_words")).select(
        "theme", "term", "weight"
    )
