"""Token store file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token is encoded as its frequency rank within the file, split into 8-bit chunks. Level 0 holds
every token's least significant chunk, and each further level holds the next chunk of the tokens that
have one. A continuation bitmap per level flags those tokens, and a rank directory stores the number of
set bits before each 512-bit block, so a token's position on the next level is found in constant time.

A file is a sequence of little-endian arrays, each padded to a multiple of 8 bytes:

    magic       8 bytes
    header      int64 x 6: document count, symbol count, and the chunk count of each of four levels
    doc_ids     int64 per document, ascending
    offsets     int64 per document plus an end offset: token offsets within this file
    symbols     uint32 per rank: its token id
    per level   uint8 chunks; if a further level is in use, a uint64 bitmap and a uint32 directory
"""

from typing import NamedTuple

import numpy as np

from newsgauge.llm.arrays import lengths_to_offsets

MAGIC = b"TOKDAC01"
_LEVELS = 4
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


def encode_shard(
    doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Encode a shard file from document ids, document lengths and the concatenated ``token_ids``."""
    unique_ids, counts = np.unique(token_ids, return_counts=True)
    symbols = unique_ids[np.argsort(-counts, kind="stable")]
    id_to_rank = np.zeros(
        int(unique_ids[-1]) + 1, np.uint16 if len(unique_ids) <= 1 << 16 else np.uint32
    )
    id_to_rank[symbols] = np.arange(len(symbols))

    remaining = id_to_rank[token_ids]
    sizes = []
    levels = []
    while len(remaining):
        sizes.append(len(remaining))
        levels.append(remaining.astype(np.uint8))
        has_next = remaining > 0xFF
        remaining = remaining[has_next] >> 8
        if len(remaining):
            bitmap = np.packbits(
                np.pad(has_next, (0, -len(has_next) % _BLOCK_BITS)), bitorder="little"
            ).view("<u8")
            popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
            levels += [bitmap, lengths_to_offsets(popcounts)[:-1].astype("<u4")]

    header = np.array(
        [len(doc_ids), len(symbols), *sizes, *[0] * (_LEVELS - len(sizes))], "<i8"
    )
    sections = [
        header,
        doc_ids.astype("<i8"),
        lengths_to_offsets(lengths).astype("<i8"),
        symbols.astype("<u4"),
        *levels,
    ]
    return b"".join(
        [
            MAGIC,
            *(section.tobytes() + bytes(-section.nbytes % 8) for section in sections),
        ]
    )


class _Level(NamedTuple):
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def marks_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position (a bitmap rank query)."""
        blocks = positions // _BLOCK_BITS
        bits = np.clip(
            (positions % _BLOCK_BITS)[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masked_words = self.bitmap.reshape(-1, _BLOCK_WORDS)[blocks] & (
            (np.uint64(1) << bits) - np.uint64(1)
        )
        return self.directory[blocks] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )

    def marked(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the token at each position continues on the next level."""
        return (
            self.bitmap.view(np.uint8)[positions >> 3] >> (positions & 7) & 1
        ).astype(bool)

    def marked_between(self, start: int, end: int) -> np.ndarray:
        """Return the continuation flags for positions in ``[start, end)``."""
        bits = np.unpackbits(
            self.bitmap.view(np.uint8)[start >> 3 : (end + 7) >> 3], bitorder="little"
        )
        return bits[start & 7 :][: end - start].view(bool)


class Shard:
    """A zero-copy view of a shard file that decodes tokens on demand."""

    def __init__(self, content: bytes | memoryview):
        if bytes(content[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a file of a token store")
        self._content, self._read = content, len(MAGIC)
        num_docs, num_symbols, *sizes = self._section("<i8", 2 + _LEVELS).tolist()
        self.doc_ids = self._section("<i8", num_docs)
        self.offsets = self._section("<i8", num_docs + 1)
        self._symbols = self._section("<u4", num_symbols)
        self._levels = []
        for size, next_size in zip(filter(None, sizes), [*sizes[1:], 0]):
            num_blocks = -(-size // _BLOCK_BITS) if next_size else 0
            chunks = self._section("u1", size)
            bitmap = self._section("<u8", num_blocks * _BLOCK_WORDS)
            self._levels.append(
                _Level(chunks, bitmap, self._section("<u4", num_blocks))
            )

    def _section(self, dtype: str, count: int) -> np.ndarray:
        section = np.frombuffer(self._content, dtype, count, self._read)
        self._read += section.nbytes + -section.nbytes % 8
        return section

    def _ranks_at(self, depth: int, positions: np.ndarray) -> np.ndarray:
        level = self._levels[depth]
        ranks = level.chunks[positions].astype(np.uint32)
        if len(level.bitmap):
            has_next = level.marked(positions)
            ranks[has_next] |= (
                self._ranks_at(depth + 1, level.marks_before(positions[has_next])) << 8
            )
        return ranks

    def _ranks_between(self, depth: int, start: int, end: int) -> np.ndarray:
        level = self._levels[depth]
        ranks = level.chunks[start:end].astype(np.uint32)
        if len(level.bitmap) and end > start:
            continued_idx = np.flatnonzero(level.marked_between(start, end))
            (next_start,) = level.marks_before(np.array([start]))
            ranks[continued_idx] |= (
                self._ranks_between(
                    depth + 1, next_start, next_start + len(continued_idx)
                )
                << 8
            )
        return ranks

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at arbitrary positions without decoding any other tokens."""
        return self._symbols[self._ranks_at(0, positions)]

    def ids_between(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, using one rank directory lookup per level."""
        return self._symbols[self._ranks_between(0, start, end)]
