"""TF-IDF weights in long format, with one row per document and term."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    col,
    desc,
    explode,
    ln,
    size,
    sqrt,
)

from newsgauge.operators.ranking import top_n_rows
from newsgauge.operators.sizing import broadcast_if_small


def compute_tfidf_weights(
    documents: DataFrame, key: str, stop_words: DataFrame, max_terms: int
) -> DataFrame:
    """Compute L2-normalised TF-IDF vectors over the ``max_terms`` most frequent terms.

    ``documents`` has one row per distinct document: its ``key``, its ``terms`` and its number of
    ``copies`` in the corpus. The smoothed inverse document frequency is ln((1 + n) / (1 + df)) + 1.

    Returns ``key``, ``term``, its 1-based rank ``term_no``, its ``document_count`` and ``weight``.
    """
    stop_terms = broadcast_if_small(stop_words.select(col("word").alias("term")))
    term_counts = (
        documents.withColumn("term", explode(array_distinct("terms")))
        .join(stop_terms, "term", "left_anti")
        .withColumn(
            "term_count", size("terms") - size(array_remove("terms", col("term")))
        )
    )
    term_stats = term_counts.groupBy("term").agg(
        F.sum(col("term_count") * col("copies")).alias("occurrences"),
        F.sum("copies").alias("document_count"),
    )
    vocabulary = top_n_rows(
        term_stats, [desc("occurrences"), "term"], max_terms, "term_no"
    )
    corpus_size = documents.agg(F.sum("copies")).scalar()
    idf = ln((corpus_size + 1) / (col("document_count") + 1)) + 1
    # Safe to broadcast: the vocabulary has at most ``max_terms`` rows.
    counts_with_idf = term_counts.join(
        broadcast(vocabulary.withColumn("rarity", idf)), "term"
    )
    tfidf = col("term_count") * col("rarity")
    l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(key)))
    return counts_with_idf.select(
        key, "term", "term_no", "document_count", (tfidf / l2_norm).alias("weight")
    )
