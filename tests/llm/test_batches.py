"""Test task-level word splitting, tokenization and batching against plain Python and the reference tokenizer."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsgauge.llm.batches import slice_text_batches, rebatch_by_key
from newsgauge.llm.latent import Passages
from newsgauge.llm.quality import _extract_text_features
from newsgauge.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER
from newsgauge.llm.simhash import _compute_fingerprints
from newsgauge.llm.tokens import TextEncoder, resolve_tokenizer_path
from newsgauge.llm.toxicity import Sentences
from newsgauge.llm.words import Words
from tests.llm.support import split_words

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0 　",
    *".,!'<>|=-",
    *"aJIsé1İΣ漢😀\x00̸́̌",
    "  ",
    "\n\n",
    "'ll",
    "word",
    "incomprehensibilities",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
        "".join
    ),
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_words_split_on_ascii_whitespace(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    assert words.joined(words.offsets).to_pylist() == [
        " ".join(split_words(text)) for text in texts
    ]
    word_hash_pairs = set(zip(words.strings().to_pylist(), words.hashes().tolist()))
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len({word_hash for _, word_hash in word_hash_pairs})
    )


def test_terms_ignore_case_and_punctuation():
    terms = Words.terms(pa.array(["«Été» — don’t,STOP…now 42"]))
    assert terms.strings().to_pylist() == ["été", "don", "t", "stop", "now", "42"]


def test_non_ascii_term_delimiters_are_limited_to_punctuation_blocks():
    code_points = [*range(0x80, 0x3100), 0x1F600]
    terms = Words.terms(
        pa.array(
            ["sliced off…", *(f"a{chr(code)}b{chr(code)}" for code in code_points)]
        )[1:]
    )
    delimiters = [code for code, count in zip(code_points, terms.counts) if count != 1]
    assert delimiters == [
        *range(0x80, 0xC0),
        *range(0x2000, 0x2070),
        *range(0x3000, 0x3040),
    ]
    assert terms.strings().to_pylist().count("b") == len(delimiters)


@pytest.mark.parametrize(
    "rows_of",
    [
        lambda texts: Sentences(texts).strings.to_pylist(),
        lambda texts: Passages(texts).buckets().tolist(),
        lambda texts: _compute_fingerprints(texts, 4).tolist(),
        lambda texts: np.transpose(_extract_text_features(texts)).tolist(),
    ],
    ids=["sentences", "passages", "fingerprints", "features"],
)
@given(texts=TEXTS.filter(len))
@example(texts=["End.", " Start", ""])
@settings(deadline=None)
def test_batched_results_match_per_text_results(rows_of, texts):
    assert rows_of(pa.array(texts)) == [
        row for text in texts for row in rows_of(pa.array([text]))
    ]


@cache
def encoders(name: str, prefix_space: bool) -> tuple[TextEncoder, Tokenizer]:
    config = json.loads(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    return TextEncoder(json.dumps(config), cache_bytes=4000), Tokenizer.from_str(
        json.dumps(config)
    )


@pytest.mark.parametrize(
    "name, prefix_space",
    [(STORE_TOKENIZER, False), (PACKING_TOKENIZER, False), (STORE_TOKENIZER, True)],
)
@given(texts=TEXTS)
@example(texts=["\n\n", "."])
@settings(deadline=None, max_examples=400)
def test_chunked_encoding_matches_full_text_encoding(name, prefix_space, texts):
    encoder, tokenizer = encoders(name, prefix_space)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_batch_slicing_never_splits_a_text(lengths, size):
    texts = ["x" * length for length in lengths]
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [rows["text"].to_pylist() for rows in slice_text_batches([batch], size)]
    assert sum(slices, []) == texts
    assert all(rows and len("".join(rows[1:])) < size for rows in slices)


@given(st.lists(st.integers(0, 9)), st.integers(1, 5), st.integers(1, 8))
def test_rebatching_never_splits_a_key_across_batches(keys, batch_rows, limit):
    table = pa.table(
        {
            "key": np.sort(np.array(keys, np.int64)),
            "weight": np.ones(len(keys), np.int64),
        }
    )
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(
            table.to_batches(batch_rows), "key", "weight", limit
        )
    ]
    assert sum(groups, []) == sorted(keys)
    assert sum(len(set(group)) for group in groups) == len(set(keys))
    assert all(group.index(group[-1]) < limit for group in groups)
