"""Represent the words in a batch of texts as byte ranges, to avoid creating a Python object per word."""

import string
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)


def byte_class(chars: str) -> bytes:
    """Build a ``bytes.translate`` table that maps the given ASCII characters to 1 and other bytes to 0."""
    return bytes(chr(code) in chars for code in range(256))


_NON_WHITESPACE = bytes(
    1 - is_whitespace for is_whitespace in byte_class(string.whitespace)
)
_LETTER_OR_DIGIT = (
    byte_class(string.ascii_letters + string.digits)[:128] + b"\x01" * 128
)
# Inclusive character ranges of the Latin-1, general and CJK space and punctuation blocks.
_MULTIBYTE_PUNCTUATION = (("\x80", "\xbf"), ("\u2000", "\u206f"), ("\u3000", "\u303f"))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and byte offsets of non-null texts."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def _replace_multibyte_punctuation(texts: pa.Array) -> pa.StringArray:
    """Find multibyte punctuation in non-null texts by its leading bytes and replace each byte with a space."""
    data, offsets = utf8_bytes(texts)
    codes = np.frombuffer(bytearray(data), np.uint8)
    for first, last in (map(str.encode, block) for block in _MULTIBYTE_PUNCTUATION):
        starts = np.flatnonzero((codes[:-1] == first[0]) & (codes[1:] <= last[1]))
        positions = starts[:, None] + np.arange(len(first))
        characters = codes.take(positions, mode="clip").view(f"S{len(first)}").ravel()
        codes[positions[(first <= characters) & (characters <= last)]] = ord(" ")
    return to_binary_array(offsets, codes).view(pa.string())


class Words:
    """Byte ranges of the words in a batch of texts, split on ASCII whitespace by default.

    Word ``n`` is ``data[starts[n]:ends[n]]``. Text ``t`` contains the words from ``offsets[t]`` to
    ``offsets[t + 1]`` (exclusive) and is followed by a single space in ``data``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = _NON_WHITESPACE):
        self.data, self.byte_offsets = utf8_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        self._edges = np.flatnonzero(np.diff(self.marks(word_bytes), prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self._edges, self.byte_offsets) // 2
        self.counts = np.diff(self.offsets)

    @classmethod
    def terms(cls, texts: pa.Array) -> Self:
        """Split texts into lowercase alphanumeric terms."""
        return cls(
            pc.utf8_lower(_replace_multibyte_punctuation(texts)), _LETTER_OR_DIGIT
        )

    def __len__(self) -> int:
        return len(self.starts)

    def marks(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that match a ``byte_class`` table."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_run_ids(self.counts)

    def load(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian uint64."""
        windows = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        return windows[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all its bytes."""
        lengths = self.ends - self.starts
        hashes = (
            self.load(self.starts, lengths) + lengths.view(np.uint64) * _GOLDEN_RATIO_64
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        blocks = (
            self.load(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
            + offsets.view(np.uint64) * _GOLDEN_RATIO_64
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(blocks), lengths_to_offsets(extra_blocks)[:-1]
        )
        return mix64(hashes)

    def strings(self, indices: np.ndarray | None = None) -> pa.StringArray:
        """Return the words at ``indices`` as strings, or all words by default."""
        words_and_gaps = to_binary_array(
            np.append(self._edges, len(self.data)), np.frombuffer(self.data, np.uint8)
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        ).view(pa.string())

    def joined(
        self, offsets: np.ndarray, indices: np.ndarray | None = None
    ) -> pa.StringArray:
        """Split ``strings(indices)`` into groups at ``offsets`` and join each group with single spaces."""
        return pc.binary_join(to_list_array(offsets, self.strings(indices)), " ")


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` words, including those that cross text boundaries."""
    ngram_count = max(0, len(word_hashes) - ngram_size + 1)
    hashes = np.zeros(ngram_count, np.uint64)
    for offset in range(ngram_size):
        hashes *= _GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + ngram_count]
    return mix64(hashes)
