"""Cluster themes by the tokens in their codes and name the clusters to build the label map."""

from itertools import permutations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from newsgauge.functions.arrays import sparse_vector
from newsgauge.functions.parsing import has_text
from newsgauge.functions.text import pieces
from newsgauge.models.clustering import assign_clusters
from newsgauge.models.embeddings import fit_embeddings, with_principal_components
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.sizing import broadcast_if_small
from newsgauge.plans.articles.theme_counts import count_themes, themes_of_feed
from newsgauge.plans.articles.theme_words import (
    MAX_TERMS,
    theme_tokens,
    theme_weights,
    top_words,
    with_tokens,
    word_counts,
)
from newsgauge.reporting import store_report
from newsgauge.settings import SEED, THEME_LABELS
from newsgauge.sources.lake import input_path, read_input, read_table, replace_table
from newsgauge.sources.storage import new_work_folder


def assign_cluster_names(clustered_df: DataFrame, known_labels: DataFrame) -> Column:
    """Map ``cluster_id`` one-to-one to ``THEME_LABELS``, maximising agreement with the known labels.

    Cluster IDs are arbitrary and change between fits, so the mapping cannot be hard-coded.
    """
    valid_labels = broadcast_if_small(
        known_labels.filter(col("cluster_name").isin(*THEME_LABELS))
    )
    # Safe to collect: at most three clusters by three labels.
    pair_counts = (
        clustered_df.join(valid_labels, "theme")
        .groupBy("cluster_id", "cluster_name")
        .count()
        .collect()
    )
    contingency = {
        (cluster_id, label): count for cluster_id, label, count in pair_counts
    }
    best_labels = max(
        permutations(THEME_LABELS),
        key=lambda labels: sum(contingency.get(pair, 0) for pair in enumerate(labels)),
    )
    return lit(list(best_labels))[col("cluster_id")]


def learn_label_map(
    spark: SparkSession,
    counts_path: str,
    stop_words_path: str,
    known_labels_path: str,
    labels_path: str,
    words_path: str,
    seed: int = SEED,
) -> DataFrame:
    """Group the published themes into three clusters and overwrite the label map with the result.

    Known labels are only used to name the clusters. Per-cluster word counts are written to ``words_path``.
    """
    themes = with_tokens(
        read_table(spark, counts_path).filter(has_text("theme")),
        spark.read.parquet(stop_words_path),
    )
    embeddings = fit_embeddings(themes, "tokens", seed).sentences
    assignments = assign_clusters(
        embeddings,
        array_to_vector(col("embedding")),
        len(THEME_LABELS),
        starts=3,
        seed=seed,
    )
    clustered_df = checkpoint_frame(assignments.drop("embedding"))
    labelled_df = clustered_df.withColumn(
        "cluster_name",
        assign_cluster_names(clustered_df, spark.read.parquet(known_labels_path)),
    )
    replace_table(word_counts(labelled_df, "cluster_name", "tokens"), words_path)
    return replace_table(
        labelled_df.select("theme", "occurrences", "cluster_name"), labels_path
    )


def cluster_by_weights(
    themes: DataFrame, weights: DataFrame, num_clusters: int = 10, seed: int = SEED
) -> DataFrame:
    """Run k-means on TF-IDF ``weights`` and return each theme's cluster and squared distance to its centroid."""
    entry = when(
        col("term_no").isNotNull(),
        struct((col("term_no") - 1).alias("term_no"), "weight"),
    )
    entries_df = (
        themes.join(weights, "theme", "left")
        .groupBy("theme")
        .agg(collect_list(entry).alias("entries"))
    )
    entries = sort_array("entries")
    vectors = checkpoint_frame(
        entries_df.withColumn(
            "vector", sparse_vector(MAX_TERMS, entries["term_no"], entries["weight"])
        )
    )
    assignments = assign_clusters(
        vectors,
        col("vector"),
        num_clusters,
        starts=10,
        max_iterations=500,
        tolerance=0,
        seed=seed,
    )
    return _with_distance_to_mean(checkpoint_frame(assignments.drop("vector")))


def _with_distance_to_mean(assignments: DataFrame) -> DataFrame:
    """Compute the squared distance from each theme vector x to its cluster centroid m.

    Uses |x - m|^2 = |m|^2 + sum(x(x - 2m)), summing only over the theme's terms to keep vectors sparse.
    """
    # Safe to broadcast: each aggregate has at most one row per cluster, or per cluster and vocabulary term.
    cluster_sizes = broadcast(
        assignments.groupBy("cluster_id").agg(F.count("*").alias("size"))
    )
    term_weights = assignments.select(
        "theme", "cluster_id", inline_outer("entries")
    ).join(cluster_sizes, "cluster_id")
    centroids = term_weights.groupBy("cluster_id", "term_no").agg(
        F.sum(col("weight") / col("size")).alias("mean")
    )
    squared_norms = centroids.groupBy("cluster_id").agg(
        zeroifnull(F.sum(col("mean") ** 2)).alias("mean_squared")
    )
    sparse_sum = zeroifnull(F.sum(col("weight") * (col("weight") - 2 * col("mean"))))
    return (
        term_weights.join(broadcast(centroids), ["cluster_id", "term_no"], "left")
        .join(broadcast(squared_norms), "cluster_id")
        .groupBy("theme")
        .agg(
            F.count("weight").cast("int").alias("term_count"),
            F.max("cluster_id").alias("cluster_id"),
            greatest(sparse_sum + F.max("mean_squared"), lit(0.0)).alias(
                "squared_distance"
            ),
        )
    )


def _embedded_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = fit_embeddings(theme_tokens(spark, data_dir), "tokens").sentences
    return embeddings.select("theme", size("tokens").alias("token_count"), "embedding")


def theme_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the mapping from themes to economic, social and political labels, and return the saved table."""
    work_dir = new_work_folder(spark, "label-map")
    replace_table(
        count_themes(read_input(spark, data_dir, "news_articles")), f"{work_dir}/counts"
    )
    stop_words_path = input_path(data_dir, "stop_words")
    known_labels_path = input_path(data_dir, "theme_labels")
    return learn_label_map(
        spark,
        f"{work_dir}/counts",
        stop_words_path,
        known_labels_path,
        f"{work_dir}/labels",
        f"{work_dir}/words",
    )


def theme_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding for each 'word' in the theme codes and each 'theme' (its mean word vector)."""
    word_vectors, theme_vectors = fit_embeddings(
        theme_tokens(spark, data_dir), "tokens"
    )
    embeddings = word_vectors.select(lit("word"), "word", lit(1), "embedding").union(
        theme_vectors.select(lit("theme"), "theme", size("tokens"), "embedding")
    )
    return embeddings.toDF("kind", "term", "token_count", "embedding")


def theme_embedding_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster themes by embedding and add each cluster's size and five most frequent words."""
    clustered_df = assign_clusters(
        _embedded_themes(spark, data_dir),
        array_to_vector(col("embedding")),
        num_clusters,
    )
    assignments = checkpoint_frame(clustered_df.select("theme", "cluster_id"))
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    by_cluster = top_words(assignments, "cluster_id", pieces("theme", "_"), 5).groupBy(
        "cluster_id"
    )
    cluster_words = by_cluster.agg(
        sort_array(collect_list(struct("word_rank", "word")))["word"].alias("top_words")
    )
    # Safe to broadcast: one row per cluster.
    enriched_df = clustered_df.join(broadcast(cluster_sizes), "cluster_id").join(
        broadcast(cluster_words), "cluster_id", "left"
    )
    return enriched_df.select(
        *clustered_df.columns,
        "cluster_size",
        coalesce("top_words", array()).alias("top_words"),
    )


def theme_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the theme embeddings with their projection onto three principal components."""
    return with_principal_components(_embedded_themes(spark, data_dir), "embedding")


def theme_tfidf_clusters(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Group themes into ten clusters by TF-IDF weights and report the cluster sizes."""
    themes = checkpoint_frame(themes_of_feed(spark, data_dir).select("theme"))
    weights = theme_weights(themes, read_input(spark, data_dir, "stop_words"))
    clustered_df = checkpoint_frame(cluster_by_weights(themes, weights))
    cluster_sizes = clustered_df.groupBy("cluster_id").agg(F.count("*").alias("themes"))
    store_report("sizes of the theme clusters", cluster_sizes, report_path)
    return clustered_df
