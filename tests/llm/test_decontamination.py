"""Test latent semantic retrieval against a dense SVD and brute-force search. The benchmark is synthetic."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from newsgauge.llm import decontamination
from newsgauge.llm.corpus import prepare_documents
from newsgauge.llm.decontamination import (
    BenchmarkItems,
    Retriever,
    SearchConfig,
    benchmark_matches,
    lcs_length,
)
from newsgauge.llm.latent import (
    PADDING_BUCKET,
    LatentSpace,
    Passages,
    _TermMatrix,
    fit_latent_space,
    compute_term_statistics,
    l2_normalise_rows,
)
from newsgauge.llm.queries import benchmark_contamination
from newsgauge.operators.sizing import create_small_frame
from tests.llm.support import (
    index_by_doc_id,
    documents,
    load_document_texts,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id bigint, text string, solution string"
SEQUENCES = st.lists(st.integers(0, 4), max_size=80)


@for_all(SEQUENCES, SEQUENCES)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row = row.copy()
        for j, right_item in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1
                if left_item == right_item
                else max(row[j], prev_row[j + 1])
            )
    assert lcs_length(left, right) == row[-1]


def test_latent_space_approximates_dense_svd(spark, scattered):
    rng = random.Random(0)
    topics = [generate_words(topic, 25) for topic in range(6)]
    texts = [" ".join(rng.choices(topics[i % 6], k=70)) for i in range(60)]
    docs_df = prepare_documents(documents(spark, enumerate(texts)))
    buckets = Passages(pa.array(texts)).buckets()
    statistics = compute_term_statistics(docs_df)
    terms = np.setdiff1d(buckets, PADDING_BUCKET)
    counts = (buckets[:, :, None] == terms).sum(axis=1)
    assert np.allclose(
        statistics.idf[terms],
        np.log((1 + len(buckets)) / (1 + (counts > 0).sum(axis=0))) + 1,
    )

    space = fit_latent_space(docs_df, statistics, buckets[::10], rank=8)
    matrix = l2_normalise_rows(counts * statistics.idf[terms])
    matrix = np.vstack([matrix, np.sqrt(10) * matrix[::10]])
    components = space.project(terms[:, None]) / statistics.idf[terms, None]
    assert np.allclose(components.T @ components, np.eye(8), atol=1e-4)
    actual = np.linalg.norm(matrix @ components, axis=0)
    expected = np.linalg.svd(matrix, compute_uv=False)[:8]
    assert actual[:6] == pytest.approx(expected[:6], rel=0.01)
    assert (actual**2).sum() > 0.98 * (expected**2).sum()


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark):
    rng = random.Random(0)
    words = generate_words("common", 300)
    item_words = rng.sample(words, 16)
    texts = [
        " ".join(rng.choices(words[start : start + 40], k=16_000))
        for start in range(0, 240, 4)
    ]
    texts.append(" ".join(item_words + words[:16]))
    benchmark_df = create_small_frame(
        spark, [(1, " ".join(item_words), None)], ITEMS_SCHEMA
    )
    config = SearchConfig(rank=8, min_overlap=0.9)
    matches_df = benchmark_matches(
        documents(spark, enumerate(texts)), benchmark_df, search=config
    )

    buckets = Passages(pa.array([*texts, " ".join(item_words)])).buckets()
    terms, term_indices = np.unique(buckets, return_inverse=True)
    counts = np.zeros((len(buckets), len(terms)), np.float32)
    np.add.at(
        counts,
        (np.arange(len(buckets))[:, None], term_indices),
        buckets != PADDING_BUCKET,
    )
    matrix = l2_normalise_rows(
        counts * (np.log(len(buckets) / (1 + (counts[:-1] > 0).sum(axis=0))) + 1)
    )
    matrix[-1] *= np.sqrt(len(buckets) - 1)
    passage_vector, query_vector = l2_normalise_rows(
        matrix[-2:] @ np.linalg.eigh(matrix.T @ matrix).eigenvectors[:, -8:]
    )
    assert matches_df.select("doc_id", "cosine").collect() == [
        (60, pytest.approx(passage_vector @ query_vector, abs=0.002))
    ]


def test_gram_product_uses_bounded_memory_with_skewed_terms():
    rng = np.random.default_rng(0)
    blocks = np.where(
        rng.random((8193, 16)) < 0.9, 0, rng.integers(1, 300, (8193, 16))
    ).astype(np.uint16)
    scales = rng.random(8192, np.float32)
    term_vectors = rng.random((300, 112), np.float32)
    term_vectors[-1] = 0
    gram_product = np.zeros(term_vectors.shape)
    tracemalloc.start()
    try:
        _TermMatrix(blocks, scales).add_gram_product(term_vectors, gram_product)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * len(blocks) * term_vectors[0].nbytes

    counts = np.array(
        [np.bincount(block, minlength=len(term_vectors)) for block in blocks]
    )
    matrix = (counts[:-1] + counts[1:]) * scales[:, None]
    assert np.allclose(
        gram_product[:-1], (matrix.T @ matrix @ term_vectors)[:-1], rtol=1e-5
    )


@pytest.mark.parametrize("min_overlap", [0, 0.15, 0.4, 0.95])
def test_candidates_are_all_pairs_meeting_cosine_and_overlap_thresholds(
    monkeypatch, min_overlap
):
    monkeypatch.setattr(decontamination, "_POSTINGS_AT_ONCE", 500)
    rng = random.Random(0)
    np_rng = np.random.default_rng(0)
    words = generate_words("shared", 90)
    questions = [" ".join(rng.choices(words, k=size)) for size in range(6, 40)] + [
        f"{words[0]} " * 16
    ] * 2
    texts = [" ".join(rng.choices(words, k=size)) for size in range(0, 300, 3)] + [
        *questions,
        f"{words[0]} " * 99,
    ]
    items = BenchmarkItems(
        pa.table(
            {
                "item_id": range(len(questions)),
                "text": questions,
                "answer": [""] * len(questions),
            }
        ),
        6,
    )
    passages = Passages(pa.array([*texts, "unrelated " * 20_000]))
    idf = np.append(np_rng.uniform(1, 12, PADDING_BUCKET), 0).astype(np.float32)
    space = LatentSpace(
        np.arange(PADDING_BUCKET + 1),
        idf[:, None] * np_rng.standard_normal((PADDING_BUCKET + 1, 4), np.float32),
    )
    candidates = Retriever(
        items, space, idf, SearchConfig(min_overlap=min_overlap)
    ).candidates(passages)

    buckets = passages.buckets()
    weights = idf[items.queries]
    is_similar = (
        l2_normalise_rows(space.project(buckets))
        @ l2_normalise_rows(space.project(items.queries)).T
        >= SearchConfig().min_cosine
    )
    overlaps = np.array(
        [(weights * np.isin(items.queries, row)).sum(axis=1) for row in buckets]
    ) / weights.sum(axis=1)
    assert [[passage, query] for passage, query, _ in candidates] == np.argwhere(
        is_similar & (overlaps >= min_overlap)
    ).tolist()
    assert len(candidates) > len(questions)


def test_detects_copies_excerpts_and_answered_paraphrases_with_edge_cases(spark):
    question = generate_words("question", 40)
    short_question = generate_words("short", 8)
    paraphrase = [
        f"other{i}" if i % 3 == 1 else word for i, word in enumerate(question)
    ]
    items = [
        (1, " ".join(question), "Quixotic zebras"),
        *[(2, " ".join(short_question), None)] * 2,
    ]
    items += [
        (3, None, None),
        (4, "", "x"),
        (5, "word", None),
        (None, generate_text("unnamed", 20), None),
    ]
    items.append((6, generate_text("long", 40_000)[-20_000:], None))
    injected_texts = [
        ", ".join(question).upper(),
        " ".join(paraphrase) + " Answer: quixotic zebras.",
        " ".join(paraphrase),
        " ".join(question[:18]),
        " ".join(reversed(question)) + " quixotic zebras",
        " ".join(short_question),
        generate_text("unnamed", 20),
    ]
    rows = [
        (n, f"{generate_text(n, 13 + n)} {text} {generate_text(-n, 50)}")
        for n, text in enumerate(injected_texts)
    ]
    benchmark_df = create_small_frame(spark, items, ITEMS_SCHEMA)
    matches_df = benchmark_matches(
        documents(spark, [*rows, *make_edge_case_rows()]),
        benchmark_df,
        "solution",
        SearchConfig(block_bytes=15_000),
    )
    expected_copies = [
        (0, 1, "copy"),
        (5, 2, "copy"),
        (6, None, "copy"),
        (9004, 6, "copy"),
    ]
    assert_rows(
        matches_df.select("doc_id", "item_id", "kind"),
        [*expected_copies, (1, 1, "paraphrase"), (3, 1, "excerpt")],
    )


def test_paraphrase_recall_is_close_to_brute_force(spark):
    rng = random.Random(0)
    items = [generate_words(("item", n), 15 + n % 45) for n in range(300)]
    rows = []
    for i, item in enumerate(items[:150]):
        paraphrase = [
            word if rng.random() < 0.75 else generate_text((i, word), rng.randint(0, 2))
            for word in item
        ]
        rows.append(
            (i, f"{generate_text(i, i)} {' '.join(paraphrase)} {generate_text(-i, 60)}")
        )
        rows.append((1000 + i, generate_text(("clean", i), 200)))
    benchmark_df = create_small_frame(
        spark, [(i, " ".join(item), None) for i, item in enumerate(items)], ITEMS_SCHEMA
    )
    matches, brute_force_matches = (
        set(
            benchmark_matches(documents(spark, rows), benchmark_df, search=config)
            .select("doc_id", "item_id")
            .collect()
        )
        for config in (SearchConfig(), SearchConfig(min_cosine=-2, min_overlap=0.15))
    )
    assert all(doc_id == item_id for doc_id, item_id in matches)
    assert len(matches) >= 0.95 * len(brute_force_matches) > 100


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    item = (1, generate_text(1, 20), None)
    assert_rows(
        benchmark_matches(
            documents(spark, []), create_small_frame(spark, [item], ITEMS_SCHEMA)
        ),
        [],
    )
    assert_rows(
        benchmark_matches(
            documents(spark, [item[:2]]), create_small_frame(spark, [], ITEMS_SCHEMA)
        ),
        [],
    )


def test_contamination_flags_match_substring_search_on_sample_data(spark, given):
    items = pq.read_table(f"{given}/benchmark.parquet")["text"].to_pylist()
    flags = {
        doc_id: row["contaminated"]
        for doc_id, row in index_by_doc_id(
            benchmark_contamination(spark, given)
        ).items()
    }
    assert flags == {
        doc_id: any(item in text for item in items)
        for doc_id, text in load_document_texts(given).items()
    }
    assert any(flags.values())
