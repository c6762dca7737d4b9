"""Test the quality and toxicity models on held-out rows. The junk text and insults are synthetic."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from newsgauge.llm.quality import (
    Risk,
    fit_quality_model,
    non_negative_risk,
    quality_features,
    score_quality,
)
from newsgauge.llm.queries import document_quality, document_toxicity
from newsgauge.llm.toxicity import Sentences, fit_toxicity_model, score_toxicity
from newsgauge.operators.reuse import materialise
from newsgauge.operators.sizing import create_small_frame
from tests.llm.support import (
    index_by_doc_id,
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def junk(seed: int) -> str:
    words = generate_words(("junk", seed), 80)
    return [
        " ".join(f"{word}$$$" for word in words),
        "!! ".join(words).upper(),
        f"{words[0]} " * 80,
    ][seed % 3]


def test_negative_class_risk_is_clamped_at_zero():
    def compute_risk(unlabelled_risk: float) -> float:
        terms = (
            Risk(value, np.zeros(1), np.zeros((1, 1)))
            for value in (0.2, 2.0, unlabelled_risk)
        )
        return non_negative_risk(0.5, *terms).value

    assert [compute_risk(1.7), compute_risk(0.3)] == pytest.approx([0.1 + 0.7, 0.1])


def test_quality_model_estimates_prior_and_detects_junk_without_negative_labels(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60 + doc_id % 90) if doc_id < 420 else junk(doc_id),
        )
        for doc_id in range(700)
    ]
    features_df = materialise(
        quality_features(documents(spark, [*rows, *make_edge_case_rows()])), "test"
    )
    trusted_df = create_small_frame(
        spark,
        [(None,), (0,), (-5,), *((doc_id,) for doc_id in range(0, 420, 2))],
        "doc_id bigint",
    )
    model = fit_quality_model(features_df, trusted_df)
    scores = dict(features_df.select("doc_id", model.score()).collect())
    assert model.prior == pytest.approx(0.6, abs=0.05)
    assert all((scores[doc_id] >= 0.3) == (doc_id < 420) for doc_id in range(700))
    assert set(scores) == set(get_texts_by_id([*rows, *make_edge_case_rows()]))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[9001] == scores[9002] == scores[9003] == 0
    assert scores[9006] == scores[9007] > 0.5 < scores[9004]


def test_quality_scoring_handles_empty_trusted_set_and_empty_corpus(spark):
    empty_trusted_df = create_small_frame(spark, [], "doc_id bigint")
    assert_rows(
        score_quality(
            documents(spark, [(1, "Some text."), (2, None)]), empty_trusted_df
        ),
        [(1, 0.5), (2, 0.0)],
    )
    assert_rows(score_quality(documents(spark, []), empty_trusted_df), [])


@pytest.mark.parametrize("max_training_size", [1_000_000, 600])
def test_toxicity_model_learns_sentence_scores_from_document_labels(
    spark, max_training_size
):
    rng = random.Random(0)

    def generate_insult() -> str:
        word = rng.choice(["blorkhead", "blorky", "Wuxling"])
        return f"{generate_text(rng.random(), 3)[:-1]} {word} {generate_text(rng.random(), 3)} "

    rows = [
        (
            n,
            f"{generate_text(n, 30)} {generate_insult() if n % 5 == 0 else ''}{generate_text(-n, 30)}",
        )
        for n in range(1, 500)
    ]
    unseen_variant_row = (500, "Été 😀 is fine. You BLORKISH thing!\nAll is well.")
    labels = [
        *((n, int(n % 5 == 0)) for n in range(1, 400)),
        (5, 0),
        (None, 1),
        (9001, 0),
        (9002, None),
        (-1, 1),
    ]
    docs_df = documents(spark, [*rows, unseen_variant_row, *make_edge_case_rows()])
    model = fit_toxicity_model(
        docs_df,
        create_small_frame(spark, labels, LABELS_SCHEMA),
        max_training_size=max_training_size,
    )
    result = index_by_doc_id(score_toxicity(docs_df, model))
    assert set(result) == {*range(1, 501), *get_texts_by_id(make_edge_case_rows())}
    assert {doc_id for doc_id, row in result.items() if row["score"] >= 0.3} == set(
        range(5, 501, 5)
    )
    (sentence,) = result[500]["offending"]
    assert (
        unseen_variant_row[1][sentence["start"] : sentence["end"]]
        == "You BLORKISH thing!\n"
    )
    assert (
        result[9001]["score"]
        == result[9002]["score"]
        == min(row["score"] for row in result.values())
    )

    for row in (
        score_toxicity(docs_df, model, offending_score=0)
        .where("doc_id % 5 = 0")
        .collect()
    ):
        non_toxic_prob = np.prod([1 - sentence.score for sentence in row.offending])
        assert row.score == pytest.approx(1 - np.exp(-model.leak) * non_toxic_prob)


def test_broadcast_and_shuffle_joins_fit_same_toxicity_model(spark, request):
    docs_df = documents(
        spark,
        [(n, generate_text(n, 20) + " Blorkhead." * (n % 5 == 0)) for n in range(200)],
    )
    labels_df = create_small_frame(
        spark, [(n, int(n % 5 == 0)) for n in range(100)], LABELS_SCHEMA
    )
    broadcast_model = fit_toxicity_model(docs_df, labels_df)
    request.getfixturevalue("scattered")
    shuffle_model = fit_toxicity_model(docs_df, labels_df)
    assert shuffle_model.cue_keys.tolist() == broadcast_model.cue_keys.tolist() != []
    assert shuffle_model.weights == pytest.approx(broadcast_model.weights)


def test_cue_counts_are_log_scaled():
    _, cue_keys = next(Sentences(pa.array(["wux"])).features())
    sentence_indices, _ = Sentences(
        pa.array(["wux " * count + "end" for count in (1, 2, 0, 3, 4, 1000)])
    ).cues(cue_keys)
    assert np.bincount(sentence_indices).tolist() == [1, 2, 0, 2, 3, 10]


@pytest.mark.parametrize(
    "labels, score",
    [([], 0.1), ([(1, 0)], 0.05), ([(1, 1)], 0.55), ([(1, 1), (2, 0)], 0.5)],
)
def test_toxicity_falls_back_to_smoothed_base_rate_without_cues(spark, labels, score):
    docs_df = documents(spark, [(1, "Some text."), (2, None)])
    model = fit_toxicity_model(
        docs_df, create_small_frame(spark, labels, LABELS_SCHEMA)
    )
    assert [
        row.score for row in score_toxicity(docs_df, model).collect()
    ] == pytest.approx([score] * 2, abs=0.01)
    assert_rows(score_toxicity(documents(spark, []), model), [])


@pytest.mark.parametrize(
    "query, label, folds, fold, accuracy",
    [
        (document_quality, "quality", 5, 0, 0.97),
        (document_toxicity, "toxic", 4, 2, 0.93),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, given, tmp_path, query, label, folds, fold, accuracy
):
    labels = pd.read_parquet(f"{given}/labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    result = query(spark, given).toArrow().to_pandas().set_index("doc_id").sort_index()
    assert list(result.held_out[labels.doc_id]) == list(held_out)
    assert list(result.predicted) == list(result.score >= 0.3)
    assert (result.predicted[labels.doc_id].to_numpy() == labels[label])[
        held_out
    ].mean() >= accuracy

    labels.loc[held_out, label] = 1 - labels[label]
    labels.to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(f"{given}/documents.parquet")[["doc_id", "text"]][::-1].to_parquet(
        tmp_path / "documents.parquet"
    )
    flipped_result = (
        query(spark, str(tmp_path))
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert np.allclose(flipped_result.score, result.score, atol=1e-6)
