"""Test chat snapshot deduplication against a pairwise reference implementation. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from newsgauge.llm.chat import ChatTemplate, deduplicate_and_render
from newsgauge.llm.queries import rendered_chats
from newsgauge.operators.sizing import create_small_frame
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, physical_plan, rows_of


def make_chat_log_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_small_frame(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def assert_only_maximal_conversations_are_rendered(
    result_df, rows: list[tuple]
) -> None:
    def sort_key(row: tuple) -> tuple:
        return (
            *row[:3],
            hashlib.sha256(f"{len(row[3])}:{row[3]}:{row[4]}".encode()).digest(),
        )

    distinct_turns = {
        (conv, turn is None, turn or 0, role or "unknown", text or "")
        for conv, turn, role, text in rows
    }
    chats = defaultdict(tuple)
    for conv_id, *_, role, text in sorted(
        (row for row in distinct_turns if row[0] is not None), key=sort_key
    ):
        chats[conv_id] += ((role, text),)
    chat_counts = Counter(chats.values())
    min_conv_ids = {chat: conv_id for conv_id, chat in reversed(chats.items())}
    expected = {
        min_conv_ids[chat]: (
            "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat),
            [f"{text}<|im_end|>\n" for role, text in chat if role == "assistant"],
            len(chat),
            count,
        )
        for chat, count in chat_counts.items()
        if not any(other[: len(chat)] == chat for other in chat_counts if other != chat)
    }
    actual = {}
    for row in sorted(result_df.collect()):
        text, loss_texts, num_turns, _ = actual.get(row.conv_id, ("", [], 0, 0))
        span_texts = [row.text[start:end] for start, end in row.loss_spans]
        actual[row.conv_id] = (
            text + row.text,
            loss_texts + span_texts,
            num_turns + row.n_turns,
            row.copies,
        )
    assert actual == expected


@pytest.mark.parametrize("part_turns", [2, 4096])
def test_handles_snapshots_branches_duplicates_and_edge_cases(
    spark, scattered, part_turns
):
    rng, rows = random.Random(0), []
    for conv_id in range(80):
        first_turn, step = rng.randint(-3, 3), rng.randint(1, 3)
        texts = ["Hello", *rng.choices(["yes", "nö 😀"], k=rng.randint(0, 6))]
        rows += [
            (conv_id, first_turn + step * n, ("user", "assistant")[n % 2], text)
            for n, text in enumerate(texts)
        ]
    rows += rng.sample(rows, 30)
    rows += [
        (None, 0, "user", "lost"),
        (100, None, None, None),
        (101, 0, "unknown", ""),
    ]
    rows += [
        (103, None, "user", "last"),
        (103, 1, "user", "b"),
        (103, 1, "user", "a"),
        (103, 1, "assistant", "z"),
    ]
    rows += [
        (102, 0, "user", "long " * 100_000),
        (104, 0, "a:b", "c"),
        (105, 0, "a", "b:c"),
    ]
    rows += [
        (106, 0, "user", "x"),
        (106, 1, "user", "y"),
        (107, 0, "user", "y"),
        (107, 1, "user", "x"),
    ]
    result_df = deduplicate_and_render(
        make_chat_log_df(spark, rows), part_turns=part_turns
    )
    assert_only_maximal_conversations_are_rendered(result_df, rows)


def test_splits_long_conversations_regardless_of_turn_numbers(spark):
    rows = [(1, None, "user", f"unnumbered {n}") for n in range(25)]
    rows += [
        (conv_id, 1000 * n, "user", f"sparse {n}")
        for conv_id, size in ((2, 10), (3, 11))
        for n in range(size)
    ]
    rows += [(4, 0, "user", "retried")] * 40
    result_df = deduplicate_and_render(make_chat_log_df(spark, rows), part_turns=10)
    expected_parts = [
        (1, 0, 10),
        (1, 1, 10),
        (1, 2, 5),
        (3, 0, 10),
        (3, 1, 1),
        (4, 0, 1),
    ]
    assert_rows(result_df.select("conv_id", "part", "n_turns"), expected_parts)
    assert_only_maximal_conversations_are_rendered(result_df, rows)


def test_rendering_adds_no_shuffle_after_join(spark, scattered):
    plan = physical_plan(
        deduplicate_and_render(make_chat_log_df(spark, [(1, 0, "user", "Hi")]))
    )
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


def test_renders_with_custom_template(spark):
    log_df = make_chat_log_df(
        spark, [(1, 0, "user", "Hi"), (2, 0, "user", "Hi"), (2, 1, "bot", "Ho")]
    )
    result_df = deduplicate_and_render(log_df, ChatTemplate("[", "] ", ";", ("bot",)))
    assert_rows(
        result_df, [(2, 0, 2, "[user] Hi;[bot] Ho;", [{"start": 16, "end": 19}], 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(deduplicate_and_render(make_chat_log_df(spark, [])), [])


def test_rendered_chats_match_reference_on_sample_data(spark, given):
    rows = rows_of(pq.read_table(f"{given}/conversations.parquet"))
    assert_only_maximal_conversations_are_rendered(rendered_chats(spark, given), rows)
