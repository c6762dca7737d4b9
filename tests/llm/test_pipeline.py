"""Test each corpus pipeline stage on synthetic and edge-case rows, and the full pipeline end to end."""

import pandas as pd
import pytest

import corpus_pipeline
from newsgauge.llm import latent
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.support import assert_rows

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 3000 if doc_id == 1 else 80 + doc_id))
    for doc_id in range(100)
]
LOW_QUALITY_DOCS = [
    (200 + i, generate_text(("junk", i), 80).replace(" ", "### ")) for i in range(20)
]
COPY = (300, CLEAN_DOCS[0][1].replace(" ", "  ", 3))
NEAR_COPY = (301, f"{CLEAN_DOCS[1][1]} Finis.")
CONTAMINATED_DOC = (
    302,
    f"{generate_text('before', 50)} {BENCHMARK_ITEM} {generate_text('after', 50)}",
)
SYNTHETIC_CORPUS = [*CLEAN_DOCS, *LOW_QUALITY_DOCS, COPY, NEAR_COPY, CONTAMINATED_DOC]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pd.DataFrame(SYNTHETIC_CORPUS, columns=["doc_id", "text"]).to_parquet(
        corpus_dir / "documents.parquet"
    )
    pd.DataFrame({"doc_id": range(80), "quality": 1}).to_parquet(
        corpus_dir / "labels.parquet"
    )
    pd.DataFrame({"item_id": [0], "text": [BENCHMARK_ITEM]}).to_parquet(
        corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "stage, dropped, undecided",
    [
        (
            "quality_classifier",
            {*dict(LOW_QUALITY_DOCS), 9001, 9002, 9003},
            set(get_texts_by_id(make_edge_case_rows())) - {9004, 9006, 9007, 9010},
        ),
        ("exact_dedup", {300, 9002, 9007, 9008}, set()),
        ("simhash_near_dedup", {300, 301, 9002, 9003, 9007, 9008, 9009}, set()),
        ("benchmark_decontamination", {302}, set()),
    ],
)
def test_stage_drops_expected_rows_and_preserves_others(
    spark, data_dir, stage, dropped, undecided
):
    rows = [*SYNTHETIC_CORPUS, *make_edge_case_rows()]
    docs_df = documents(spark, rows)
    output_rows = dict(corpus_pipeline.STAGES)[stage](
        spark, docs_df, data_dir
    ).collect()
    assert list(output_rows[0].asDict()) == docs_df.columns
    assert {tuple(row) for row in output_rows} <= {
        (*row, *["clash"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows
    }
    output_ids = [
        row.doc_id for row in output_rows if row.doc_id not in undecided - dropped
    ]
    assert sorted(output_ids) == sorted(
        set(get_texts_by_id(rows)) - dropped - undecided
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, data_dir, stage):
    assert_rows(
        dict(corpus_pipeline.STAGES)[stage](spark, documents(spark, []), data_dir), []
    )


def test_decontamination_fits_latent_space_on_all_documents(
    spark, data_dir, monkeypatch
):
    rows = [*((doc_id, CLEAN_DOCS[1][1]) for doc_id in range(300)), CONTAMINATED_DOC]
    input_counts = []
    original_map_texts = latent.map_texts

    def count_and_map(texts_df, *args):
        input_counts.append(texts_df.count())
        return original_map_texts(texts_df, *args)

    monkeypatch.setattr(latent, "map_texts", count_and_map)
    clean_df = corpus_pipeline.drop_contaminated(
        spark, documents(spark, rows), data_dir
    )
    assert input_counts == [len(rows)]
    assert_rows(clean_df.select("doc_id"), [(doc_id,) for doc_id in range(300)])


def test_only_clean_documents_are_packed(spark, data_dir):
    assert_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id").distinct(),
        [(doc_id,) for doc_id, _ in CLEAN_DOCS],
    )
