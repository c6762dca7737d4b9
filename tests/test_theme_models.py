"""Tests for theme embeddings, clustering, learned labels and the random forest on theme flags."""

from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector

from newsgauge.cli import discover_commands
from newsgauge.models.clustering import assign_clusters
from newsgauge.models.flag_forest import fit_flag_forest, prepare_training_rows
from newsgauge.operators.sizing import create_small_frame
from newsgauge.plans.articles.sql import (
    ARTICLES_THEME_SILVER,
    THEME_FREQUENCY,
    THEME_TFIDF,
    THEME_TOKENS,
)
from newsgauge.plans.articles.theme_flags import (
    build_theme_silver,
    column_name_to_theme,
    export_wide_flags,
)
from newsgauge.plans.articles.theme_groups import (
    theme_embedding_clusters,
    theme_embeddings,
    theme_labelling,
    theme_projection,
    theme_tfidf_clusters,
)
from newsgauge.plans.articles.theme_importance import (
    theme_importance,
    theme_model_assessment,
)
from newsgauge.settings import THEME_LABELS
from tests.support import (
    make_article,
    assert_rows,
    create_data_dir,
    physical_plan,
    rows_of,
    run_sql,
    write_rows,
)


@pytest.fixture(scope="module")
def tokens(given) -> dict[str, list[str]]:
    return {theme: words for theme, words, _ in rows_of(run_sql(THEME_TOKENS, given))}


@pytest.fixture(scope="module")
def flags_and_scores(given) -> tuple[np.ndarray, np.ndarray]:
    articles_pdf = run_sql(ARTICLES_THEME_SILVER, given).to_pandas()
    scores = pd.to_numeric(
        articles_pdf.tone.str.split(",").str[2], errors="coerce"
    ).dropna()
    flags = np.zeros((len(scores), 1000))
    for flag_row, ranks in zip(flags, articles_pdf.flag_ranks[scores.index]):
        flag_row[ranks - 1] = 1
    return flags, scores.to_numpy()


def squared_distances_to_centroids(
    vectors: np.ndarray, cluster_ids: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [vectors[cluster_ids == i].mean(axis=0) for i in range(cluster_ids.max() + 1)]
    )
    return (
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def single_flag_r2(flags: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.corrcoef(flags.T, scores)[-1, :-1] ** 2


def test_theme_embedding_is_mean_of_word_embeddings(spark, given, tokens):
    embeddings_pdf = (
        theme_embeddings(spark, given).toArrow().to_pandas().set_index(["kind", "term"])
    )
    word_vectors = dict(embeddings_pdf.embedding["word"])
    theme_vectors = dict(embeddings_pdf.embedding["theme"])
    assert set(word_vectors) == {word for words in tokens.values() for word in words}
    assert all(len(vector) == 100 and vector.any() for vector in word_vectors.values())
    assert set(theme_vectors) == set(tokens)
    for theme, vector in theme_vectors.items():
        assert np.allclose(
            vector,
            np.mean([word_vectors[word] for word in tokens[theme]] or [0], axis=0),
            rtol=0,
            atol=1e-6,
        )


def test_learned_labels_maximize_agreement_with_stored_labels(spark, given, tokens):
    learned_labels = {
        theme: label for theme, _, label in theme_labelling(spark, given).collect()
    }
    assert set(learned_labels) == set(tokens)
    token_label_pairs = {
        (tuple(sorted(tokens[theme])), label) for theme, label in learned_labels.items()
    }
    assert len(token_label_pairs) == len(dict(token_label_pairs))
    stored_labels = rows_of(run_sql("FROM theme_labels", given))
    pair_counts = Counter(
        (learned_labels[theme], label)
        for theme, label in stored_labels
        if theme in learned_labels
    )
    agreements = [
        sum(pair_counts[pair] for pair in zip(THEME_LABELS, order))
        for order in permutations(THEME_LABELS)
    ]
    assert agreements[0] == max(agreements) > 0.75 * pair_counts.total()


def test_embedding_clusters_converge_and_report_size_and_top_words(
    spark, given, tokens
):
    clusters_pdf = theme_embedding_clusters(spark, given).toArrow().to_pandas()
    assert sorted(clusters_pdf.theme) == sorted(tokens)
    assert set(clusters_pdf.cluster_id) == set(range(5))
    distances = squared_distances_to_centroids(
        np.stack(clusters_pdf.embedding), clusters_pdf.cluster_id.to_numpy()
    )
    assert (distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.99
    for _, members_pdf in clusters_pdf.groupby("cluster_id"):
        counts = Counter(
            word for theme in members_pdf.theme for word in theme.split("_") if word
        )
        assert set(members_pdf.cluster_size) == {len(members_pdf)}
        assert (
            list(members_pdf.top_words.iloc[0])
            == sorted(counts, key=lambda word: (-counts[word], word))[:5]
        )


def test_tfidf_clusters_converge_and_report_centroid_distances(
    spark, given, tokens, tmp_path
):
    clusters_pdf = (
        theme_tfidf_clusters(spark, given, f"{tmp_path}/report").toArrow().to_pandas()
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/report"),
        Counter(clusters_pdf.cluster_id.tolist()).items(),
    )
    assert sorted(clusters_pdf.theme) == sorted(tokens)
    assert set(clusters_pdf.cluster_id) == set(range(10))
    weights_pdf = (
        run_sql(THEME_TFIDF, given)
        .to_pandas()
        .pivot(index="theme", columns="term", values="weight")
    )
    vectors = weights_pdf.reindex(clusters_pdf.theme).fillna(0).to_numpy()
    distances = squared_distances_to_centroids(
        vectors, clusters_pdf.cluster_id.to_numpy()
    )
    assert list(clusters_pdf.term_count) == list(np.count_nonzero(vectors, axis=1))
    assert np.allclose(
        clusters_pdf.squared_distance,
        distances[clusters_pdf.index, clusters_pdf.cluster_id],
    )
    assert np.allclose(clusters_pdf.squared_distance, distances.min(axis=1))


@pytest.mark.parametrize("distinct, found", [(1, 1), (4, 4), (10, 10), (11, 10)])
def test_no_empty_clusters_with_heavily_duplicated_points(spark, distinct, found):
    points = [([0.0, 0.0],)] * 3000 + [
        ([10.0**power, 1.0],) for power in range(distinct - 1)
    ]
    clustered_df = assign_clusters(
        create_small_frame(spark, points, "point array<double>"),
        array_to_vector("point"),
        10,
    )
    assert_rows(
        clustered_df.select("cluster_id").distinct(),
        [(cluster_id,) for cluster_id in range(found)],
    )


def test_pca_projection_variances_match_top_eigenvalues(spark, given):
    projection_pdf = theme_projection(spark, given).toArrow().to_pandas()
    coordinates = projection_pdf[["pc1", "pc2", "pc3"]].to_numpy()
    top_eigenvalues = np.linalg.eigvalsh(np.cov(np.stack(projection_pdf.embedding).T))[
        :-4:-1
    ]
    assert np.allclose(coordinates.mean(axis=0), 0)
    assert np.allclose(np.cov(coordinates.T), np.diag(top_eigenvalues))


@pytest.mark.parametrize("themes", ["TAX;", "TAX;WB_EPU;", "ALONE;TAX;"])
def test_labelling_and_projection_handle_themes_with_few_tokens(
    spark, tmp_path, themes
):
    data_dir = create_data_dir(tmp_path, news_articles=[make_article(themes=themes)])
    for query in (theme_labelling, theme_projection):
        assert query(spark, data_dir).dropna().count() == themes.count(";")


def test_flag_forest_recovers_synthetic_effects(spark):
    flags = np.random.default_rng(0).random((2000, 12)) < 0.3
    flags[:, 10], flags[:, 11] = True, False
    scores = 3.0 * flags[:, 4] + 2.0 * (flags[:, 7] & flags[:, 4])
    rows = [
        (row_id, np.flatnonzero(flags[row_id]).tolist(), score)
        for row_id, score in enumerate(scores.tolist())
    ]
    schema = "id int, flags array<int>, y_real double"
    train_df, test_df = (
        prepare_training_rows(create_small_frame(spark, split, schema), "id")
        for split in (rows[:1500], rows[1500:])
    )
    forest = fit_flag_forest(train_df, trees=40)
    importances = forest.importances(12)
    assert list(np.argsort(importances)[-2:]) == [7, 4]
    assert importances[10:] == [0, 0]
    predictions_pdf = forest.predict(test_df).toArrow().to_pandas()
    assert len(predictions_pdf) == 500
    assert (
        (predictions_pdf.y_pred - predictions_pdf.y_real) ** 2
    ).mean() < 0.1 * scores.var()


def test_flag_forest_does_not_explode_rows_per_tree(spark, monkeypatch):
    flags_expr = "filter(array(0, 1, 2), flag -> getbit(id, flag) = 1) AS flags"
    train_df = prepare_training_rows(
        spark.range(12_000, numPartitions=1).selectExpr(
            "id", flags_expr, "id % 2 * 3D AS y_real"
        ),
        "id",
    )
    plans = []
    original_collect = type(train_df).collect
    monkeypatch.setattr(
        type(train_df),
        "collect",
        lambda df: plans.append(physical_plan(df)) or original_collect(df),
    )
    forest = fit_flag_forest(train_df.coalesce(1), trees=10, max_depth=3)
    assert plans and not any("Generate" in plan for plan in plans)
    assert np.argmax(forest.importances(3)) == 0

    prediction_counts = (
        forest.predict(train_df.coalesce(1))
        .groupBy("flags", "y_pred")
        .count()
        .collect()
    )
    assert [count for *_, count in prediction_counts] == [1500] * 8
    for active_flags, y_pred, _ in prediction_counts:
        tree_ids = np.arange(10)
        node_ids = np.ones(10, int)
        for _ in range(3):
            node_ids = 2 * node_ids + np.isin(
                forest.split_flags[tree_ids, node_ids], active_flags
            )
        assert y_pred == pytest.approx(forest.values[tree_ids, node_ids].mean())


def test_themes_are_ranked_by_importance(spark, given, flags_and_scores, tmp_path):
    top_themes_sql = f"SELECT theme FROM ({THEME_FREQUENCY}) WHERE theme_rank <= 1000 ORDER BY theme_rank"
    vocabulary = run_sql(top_themes_sql, given)["theme"].to_pylist()
    ranking_df = theme_importance(spark, given, f"{tmp_path}/report")
    top_ten_df = ranking_df.where("importance_rank <= 10").drop("articles")
    assert_rows(spark.read.parquet(f"{tmp_path}/report"), rows_of(top_ten_df))
    ranking_pdf = ranking_df.toArrow().to_pandas().set_index("theme").loc[vocabulary]
    assert list(ranking_pdf.articles) == list(flags_and_scores[0].sum(axis=0))
    assert ranking_pdf.importance.sum() == pytest.approx(1)
    assert list(
        ranking_pdf.sort_values(
            ["importance", "theme"], ascending=[False, True]
        ).importance_rank
    ) == [*range(1, 1001)]
    assert (
        ranking_pdf.importance_rank.iloc[single_flag_r2(*flags_and_scores).argmax()]
        <= 10
    )


@pytest.mark.parametrize(
    "name", ["theme_labelling", "theme_importance", "economic_tone_baseline"]
)
def test_model_results_are_independent_of_partitioning(
    spark, spark_conf, monkeypatch, given, name
):
    expected = rows_of(discover_commands()[name](spark, given))
    monkeypatch.setattr("newsgauge.operators.sizing._SPLIT_BYTES", 0)
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.shuffle.partitions": "3",
    }
    with spark_conf(
        {**conf_overrides, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(discover_commands()[name](spark, given), expected)


def test_theme_forest_outperforms_best_single_flag(spark, given, flags_and_scores):
    (metrics,), scores = (
        theme_model_assessment(spark, given).collect(),
        flags_and_scores[1],
    )
    assert metrics[:4] == pytest.approx(
        (
            len(scores),
            scores.mean(),
            scores.var(),
            single_flag_r2(*flags_and_scores).max(),
        )
    )
    assert metrics.r2 == pytest.approx(1 - metrics.rmse**2 / metrics.score_variance)
    assert metrics.mae <= metrics.rmse
    assert metrics.r2 > metrics.best_single_r2


def test_theme_forest_handles_empty_input_and_zero_variance(spark, empty, tmp_path):
    assert_rows(theme_model_assessment(spark, empty), [(0, *[None] * 6)])
    constant_score_dir = create_data_dir(
        tmp_path,
        news_articles=[make_article(themes=theme, tone="1,1,0.1") for theme in "AAB"],
    )
    assert_rows(
        theme_importance(spark, constant_score_dir),
        [("A", 2, 0.0, 1), ("B", 1, 0.0, 2)],
    )
    assert_rows(
        theme_model_assessment(spark, constant_score_dir),
        [(3, 0.1, 0.0, None, 0.0, 0.0, None)],
    )


def test_wide_flag_column_names_map_back_to_themes(spark, tmp_path):
    for batch_id, batch_themes in enumerate((["a b;A_B;"], ["A_B;", "a_b;"])):
        path = write_rows(
            tmp_path / f"{batch_id}.parquet",
            "news_articles",
            [make_article(themes=themes) for themes in batch_themes],
        )
        build_theme_silver(spark, path, f"{tmp_path}/counts", f"{tmp_path}/flags")
        export_wide_flags(spark, f"{tmp_path}/flags", f"{tmp_path}/wide")
    wide_df = spark.read.parquet(f"{tmp_path}/wide")
    column_by_theme = {column_name_to_theme(name): name for name in wide_df.columns[3:]}
    flags_df = wide_df.select(
        "themes", *(column_by_theme[theme] for theme in ("a b", "A_B", "a_b"))
    )
    assert_rows(flags_df, [("A_B;", None, 1, 0), ("a_b;", None, 0, 1)])
