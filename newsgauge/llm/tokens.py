"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

Tokenization is the expensive step and words repeat often, so texts are split at boundaries where
the tokenizer is known to split too. Each distinct piece is tokenized once and the ids are gathered
with Arrow. The result is identical to tokenizing the whole text.
"""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from newsgauge.llm.arrays import to_binary_array
from newsgauge.llm.words import byte_class, utf8_bytes

ENCODING_SLICE_BYTES = 4 << 20
CACHE_BYTES = 48 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PIECES_PER_CALL = 4096
# UTF-8 lead bytes of every character that a regex may match as whitespace.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
# Split pattern for vocabularies with end-of-word markers, which discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_SPLIT = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
_WORD_SPLIT = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / file_name)


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether the split points from ``TextEncoder._cuts`` are safe for this tokenizer."""
    steps = []
    for stage, sequence_key in (
        (definition["normalizer"], "normalizers"),
        (definition["pre_tokenizer"], "pretokenizers"),
    ):
        steps += stage.get(sequence_key, [stage]) if stage else []
    is_supported_pipeline = any(
        len(steps) == len(pipeline)
        and all(
            expected.items() <= step.items() for expected, step in zip(pipeline, steps)
        )
        for pipeline in (_BYTE_SPLIT, _WORD_SPLIT)
    )
    return is_supported_pipeline and not any(
        token["content"].split() != [token["content"]]
        or any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        for token in definition["added_tokens"]
    )


class TextEncoder:
    """A tokenizer built from its JSON definition, with a size-bounded cache of tokenized pieces.

    Falls back to tokenizing whole texts if the tokenizer is not known to support word splitting.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._piecewise = _supports_word_splitting(json.loads(definition))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        unsafe_lead_bytes = {
            *_WHITESPACE_LEAD_BYTES,
            *(token.encode()[0] for token in added_tokens),
        }
        self._word_opener = bytes(code not in unsafe_lead_bytes for code in range(256))
        self._punctuation = byte_class(
            "".join(set(string.punctuation).difference(*added_tokens))
        )
        self._cache_bytes = cache_bytes
        self._cache = pa.table(
            {"piece": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which the texts can be split without changing their tokenization.

        Within a text, these are before a space or newline that precedes a word, after such a
        newline, and between a letter and punctuation.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._piecewise and data:
            codes = np.frombuffer(data, np.uint8)[:-1]
            can_start_word, is_letter, is_punctuation = (
                np.frombuffer(data.translate(table), bool)
                for table in (
                    self._word_opener,
                    byte_class(string.ascii_letters),
                    self._punctuation,
                )
            )
            before_word = can_start_word[1:] & ~is_boundary[1:-1]
            newline_before_word = (codes == ord("\n")) & before_word
            is_boundary[:-2] |= newline_before_word | (
                (codes == ord(" ")) & before_word
            )
            is_boundary[1:-1] |= newline_before_word | (
                is_letter[:-1] & is_punctuation[1:]
            )
        return np.flatnonzero(is_boundary)

    def _tokenize(self, pieces: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for begin in range(0, len(pieces), _PIECES_PER_CALL):
            texts = (
                pieces[begin : begin + _PIECES_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        """Look up each distinct piece's token ids in the cache, tokenizing and caching any misses."""
        match_indices = pc.index_in(self._cache["piece"], value_set=distinct_pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(distinct_pieces)) == 0
        )
        new_pieces = distinct_pieces.take(miss_indices)
        new_ids = self._tokenize(new_pieces)
        token_ids = pa.concat_arrays(
            [*self._cache["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )
        if self._cache.get_total_buffer_size() > self._cache_bytes:
            # Evict the newer half, since frequent pieces tend to be cached first.
            self._cache = self._cache[: len(self._cache) // 2]
        self._cache = pa.concat_tables(
            [self._cache, pa.table({"piece": new_pieces, "ids": new_ids})]
        )
        return token_ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and offsets of non-null texts, with ``eos_id`` after each text."""
        data, text_offsets = utf8_bytes(texts)
        boundaries = self._cuts(data, text_offsets)
        pieces = (
            to_binary_array(boundaries, np.frombuffer(data, np.uint8))
            .view(pa.string())
            .dictionary_encode()
        )
        token_ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        return np.insert(
            token_ids.values.to_numpy(), offsets[1:], eos_id
        ), offsets + np.arange(len(offsets))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TextEncoder]:
    """Broadcast the tokenizer and return a getter for the per-worker encoder. Executors don't need the file."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> TextEncoder:
        # Workers keep broadcast values between tasks, so the encoder's cache is reused too.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = TextEncoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder
