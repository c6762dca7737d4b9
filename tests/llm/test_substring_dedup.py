"""Test repeated passage removal against a naive implementation that stores every sliding window."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from newsgauge.llm.automata import find_passage_occurrences
from newsgauge.llm.queries import repeated_passages
from newsgauge.llm.sql import REPEATED_PASSAGES
from newsgauge.llm.substring_dedup import remove_repeated_passages
from newsgauge.llm.words import Words
from tests.llm.support import (
    index_by_doc_id,
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
    run_document_sql,
    get_texts_by_id,
    split_words,
)
from tests.support import assert_rows, assert_same_table


def assert_matches_naive_dedup(
    spark, rows: list[tuple], window: int, **options: int
) -> None:
    result = index_by_doc_id(
        remove_repeated_passages(documents(spark, rows), window, **options)
    )
    seen = set()
    assert set(result) == set(get_texts_by_id(rows))
    for doc_id, text in get_texts_by_id(rows).items():
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        row = result[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed_indices))
        assert [
            i for span in row["removed"] for i in range(span["start"], span["end"])
        ] == sorted(removed_indices)
        assert split_words(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert removed_indices or row["text"] == text


@for_all(
    st.lists(st.text("abc", min_size=5, max_size=25), min_size=1, max_size=6),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=300)
def test_automaton_reports_each_repeated_window_occurrence_once(texts, window):
    words = Words(pa.array([" ".join(text) for text in texts]))
    corpus = "".join(texts)
    window_starts = [
        offset + pos
        for offset, text in zip(words.offsets, texts)
        for pos in range(len(text) - window + 1)
    ]
    window_counts = Counter(corpus[pos : pos + window] for pos in window_starts)
    passage_ids, starts, ends = find_passage_occurrences(words, window)
    matched_starts = sorted(
        pos
        for start, end in zip(starts, ends)
        for pos in range(start, end - window + 1)
    )
    assert matched_starts == [
        pos for pos in window_starts if window_counts[corpus[pos : pos + window]] > 1
    ]
    passage_texts = {
        (passage_id, corpus[start:end])
        for passage_id, start, end in zip(passage_ids, starts, ends)
    }
    assert len(passage_texts) == len(set(passage_ids))


def test_handles_edge_cases_and_passages_near_window_size(spark):
    shared_words = generate_words("shared", 60)
    texts = [
        " ".join(shared_words[:19]),
        f"{generate_text(1, 30)} {' '.join(shared_words[:20])}",
        f"{' '.join(shared_words[:20])} {generate_text(2, 30)} {' '.join(shared_words[30:49])}",
        "\n".join(shared_words),
        f"{generate_text(3, 40)}\n\n{generate_text(3, 40)} end ",
        " ".join(shared_words).upper(),
        generate_text("long", 40_000)[100_000:200_000],
    ]
    assert_matches_naive_dedup(spark, [*make_edge_case_rows(), *enumerate(texts)], 20)


@pytest.mark.parametrize("window, anchor", [(20, 8), (6, 2)])
def test_deduplicates_hot_passage_across_shards(spark, scattered, window, anchor):
    rng = random.Random(window)
    hot_passage = generate_words("hot", 50)
    excerpts = [
        hot_passage[rng.randint(0, 15) : rng.randint(30, 50)] for _ in range(90)
    ]
    rows = [
        (n, " ".join([generate_text(n, 8), *excerpt, generate_text(-n, 8)]))
        for n, excerpt in enumerate(excerpts)
    ]
    rows += [(n, " ".join(rng.choices("aaaab", k=80))) for n in range(-20, 0)]
    assert_matches_naive_dedup(
        spark, rows, window, anchor_words=anchor, shard_words=150
    )


def test_preserves_whitespace_in_remaining_text(spark):
    result_df = remove_repeated_passages(
        documents(spark, [(1, "a b c"), (2, " x\ty\na  b c\n\nz\n")]), window_words=3
    )
    assert_rows(result_df.select("text"), [("a b c",), (" x\ty\nz\n",)])


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeated_passages(documents(spark, [])), [])


def test_matches_sql_on_sample_data(spark, given):
    assert_same_table(
        repeated_passages(spark, given).toArrow(),
        run_document_sql(REPEATED_PASSAGES, given),
    )
