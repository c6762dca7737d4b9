"""Test round trips through directly addressable codes (DACs) and complete token stores."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from newsgauge.llm.addressable_codes import Shard, encode_shard
from newsgauge.llm.queries import STORE_TOKENIZER, stored_tokens
from newsgauge.llm.token_store import read_token_store, lookup_tokens, write_token_store
from newsgauge.llm.tokens import resolve_tokenizer_path
from newsgauge.operators.sizing import create_small_frame
from tests.llm.support import (
    documents,
    load_document_texts,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.support import assert_rows


def expected_documents(texts: dict[int, str]) -> list[tuple]:
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(STORE_TOKENIZER)
    ).encode_batch(list(texts.values()), False, False)
    token_arrays = [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]
    starts = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, start, len(token_ids), token_ids.tobytes())
        for doc_id, start, token_ids in zip(texts, starts, token_arrays)
    ]


@pytest.mark.parametrize(
    "symbols, size",
    [(1, 1), (256, 512), (257, 1024), (5000, 20_001), (70_000, 150_000)],
)
def test_shard_supports_point_lookups_and_range_reads(symbols, size):
    rng = np.random.default_rng(size)
    token_ids = (
        rng.permutation(
            np.append(np.arange(symbols), rng.zipf(1.3, size - symbols) % symbols)
        ).astype(np.uint32)
        * 3
    )
    shard = Shard(encode_shard(np.array([5]), np.array([size]), token_ids))
    positions = rng.permutation(size)
    assert np.array_equal(shard.ids_at(positions), token_ids[positions])
    for start, end in [
        (0, size),
        (size, size),
        *np.sort(rng.integers(0, size + 1, (30, 2))),
    ]:
        assert np.array_equal(shard.ids_between(start, end), token_ids[start:end])


def test_frequent_tokens_use_one_byte_regardless_of_id():
    token_ids = (50_000 - np.random.default_rng(0).zipf(1.4, 100_000) % 3000).astype(
        np.uint32
    )
    assert len(
        encode_shard(np.array([0]), np.array([len(token_ids)]), token_ids)
    ) < 1.4 * len(token_ids)


def test_rejects_wrong_format_or_truncated_shard():
    shard_bytes = encode_shard(
        np.array([0]), np.array([100]), np.arange(100, dtype=np.uint32)
    )
    for corrupt_bytes in (b"PAR1" + shard_bytes, shard_bytes[:-20]):
        with pytest.raises(ValueError):
            Shard(corrupt_bytes)


def test_edge_cases_round_trip_with_sequential_and_random_access(
    spark, scattered, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *((300 - 7 * n, generate_text(n, n)) for n in range(60)),
    ]
    store_dir = f"{tmp_path}/a störe"
    manifest_df = write_token_store(
        documents(spark, rows),
        store_dir,
        resolve_tokenizer_path(STORE_TOKENIZER),
        0,
        shard_tokens=500,
    )
    assert manifest_df.count() > 8
    # Simulate a partially written shard left by a failed task.
    (tmp_path / "a störe" / "shards" / "half-written.dac").write_bytes(b"TOK")
    expected = expected_documents(get_texts_by_id(rows))
    assert_rows(read_token_store(spark, store_dir), expected)

    tokens = [
        (doc_id, token)
        for doc_id, *_, token_bytes in expected
        for token in np.frombuffer(token_bytes, "<u4").tolist()
    ]
    valid_positions = {
        *range(0, len(tokens), 499),
        *(start for _, start, *_ in expected),
        len(tokens) - 1,
    }
    positions_df = create_small_frame(
        spark,
        [(pos,) for pos in (*valid_positions, 0, None, -1, len(tokens))],
        "position bigint",
    )
    assert_rows(
        lookup_tokens(positions_df, store_dir),
        [(pos, *tokens[pos]) for pos in valid_positions],
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(STORE_TOKENIZER),
        0,
    )
    write_token_store(*args)
    assert_rows(read_token_store(spark, str(tmp_path)), [])
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_checksums_match_tokenizer_output_on_sample_data(spark, given):
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_documents(load_document_texts(given))
    ]
    assert_rows(stored_tokens(spark, given), expected)
