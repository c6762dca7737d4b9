"""Test best-fit packing against a linear scan of bins, and round-trip tokens through the packed sequences."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsgauge.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from newsgauge.llm.queries import PACKING_TOKENIZER, packed_pieces, build_packing_plan
from newsgauge.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    load_document_texts,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.support import assert_rows, rows_of


def expected_pieces(texts: dict[int, str], capacity: int) -> dict[tuple, list[int]]:
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(PACKING_TOKENIZER)
    ).encode_batch(list(texts.values()), False, False)
    return {
        (doc_id, start // capacity): token_ids[start : start + capacity]
        for doc_id, token_ids in zip(
            texts, ([*encoding.ids, 1] for encoding in encodings)
        )
        for start in range(0, len(token_ids), capacity)
    }


@for_all(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_scan(lengths, max_open_bins):
    bins, free_spaces, bin_sizes = OpenBins(12, max_open_bins), [], defaultdict(int)
    for length in lengths:
        best_fit_space = min(
            (space for space in free_spaces if space >= length), default=12
        )
        if best_fit_space < 12:
            free_spaces.remove(best_fit_space)
        elif length < 12 and len(free_spaces) == max_open_bins:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit_space - length] * (best_fit_space > length)
        bin_id, offset = bins.place(length)
        assert offset == bin_sizes[bin_id] == 12 - best_fit_space
        bin_sizes[bin_id] += length


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="13 tokens"):
        OpenBins(12, 2).place(13)


def test_sequences_contain_each_token_exactly_once_with_edge_cases(spark, scattered):
    rows = [
        *make_edge_case_rows(),
        *((n, "a " * n) for n in (126, 127, 128)),
        (1, generate_text(1, 20)),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER), 128, 1
    )
    actual = {}
    for sequence in assemble_sequences(
        pack_pieces(pieces_df, 128, open_bins=4, lane_pieces=100)
    ).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        next_offset = 0
        for segment in sequence.segments:
            assert (
                segment.offset == next_offset
                and (segment.doc_id, segment.piece) not in actual
            )
            next_offset += segment.length
            actual[segment.doc_id, segment.piece] = token_ids[
                segment.offset : next_offset
            ]
        assert next_offset == len(token_ids) <= 128
    assert actual == expected_pieces(get_texts_by_id(rows), 128)


def test_tie_breaking_is_independent_of_partitioning(spark):
    def pack_with_partitions(num_partitions: int) -> list[tuple]:
        pieces_df = spark.range(300, numPartitions=num_partitions)
        pieces_df = pieces_df.selectExpr(
            "id AS doc_id",
            "0 AS piece",
            "1 + id % 7 AS length",
            "'x' AS lane",
            "9 AS offset",
        )
        return rows_of(pack_pieces(pieces_df, 16, lane_pieces=100))

    assert pack_with_partitions(1) == pack_with_partitions(6)


def test_packing_is_near_optimal_on_sample_data(spark, given):
    result = packed_pieces(spark, given).toArrow()
    expected = expected_pieces(load_document_texts(given), 4096)
    assert_rows(
        result.select(["doc_id", "piece", "start", "length", "ids_crc32"]),
        [
            (
                *key,
                key[1] * 4096,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
            )
            for key, token_ids in expected.items()
        ],
    )
    pieces_pdf = result.to_pandas().sort_values(["sequence_id", "offset"])
    end_offsets = pieces_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == pieces_pdf.offset + pieces_pdf.length
    ).all() and end_offsets.max() <= 4096
    assert (
        pieces_pdf.sequence_id.nunique()
        <= math.ceil(pieces_pdf.length.sum() / 4096) + 1
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(build_packing_plan(documents(spark, [])), [])
