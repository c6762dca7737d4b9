"""Test chunk-based exact deduplication against full-text comparison."""

import re
from collections import defaultdict

import pytest

from newsgauge.llm.exact_dedup import (
    split_content_defined_chunks,
    find_exact_duplicates,
)
from newsgauge.llm.queries import exact_copies
from newsgauge.llm.sql import EXACT_COPIES
from newsgauge.operators.sizing import create_small_frame
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    run_document_sql,
    get_texts_by_id,
)
from tests.support import assert_rows, assert_same_table, physical_plan


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark, scattered, hash_bits
):
    variants = [
        "One.Two.",
        "Two.One.",
        "One.One.Two.",
        "One.Two",
        "one.Two.",
        "One. Two.",
        "One. Two.",
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(variants),
        *((100 + i, "A much copied text.") for i in range(200)),
    ]
    groups = defaultdict(list)
    for doc_id, text in get_texts_by_id(rows).items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    result_df = find_exact_duplicates(
        documents(spark, rows), clauses_per_chunk=1, hash_bits=hash_bits
    ).drop("recipe")
    assert_rows(
        result_df,
        [
            (doc_id, ids[0], len(ids), doc_id == ids[0])
            for ids in groups.values()
            for doc_id in ids
        ],
    )


def test_chunking_is_lossless_and_edit_changes_few_chunks(spark):
    text = generate_text("chunks", 8000)
    texts = [text, f"A new opening {text}", "😀\n" * 900, "", "..."]
    chunks = defaultdict(list)
    for row in sorted(
        split_content_defined_chunks(
            create_small_frame(spark, list(enumerate(texts)), "doc_id int, text string")
        ).collect()
    ):
        chunks[row.doc_id].append(row.chunk)
    assert ["".join(chunks[doc_id]) for doc_id in range(len(texts))] == texts
    assert len(chunks[0]) > 20
    assert len(set(chunks[1]) - set(chunks[0])) <= 2


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_exact_duplicates(documents(spark, [])), [])


def test_matches_sql_on_sample_data_without_python_udfs_or_cross_joins(
    spark, given, written_plans
):
    result_df = exact_copies(spark, given)
    assert_same_table(result_df.toArrow(), run_document_sql(EXACT_COPIES, given))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*written_plans, physical_plan(result_df)]),
    )
