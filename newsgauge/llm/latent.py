"""Latent semantic analysis of TF-IDF passages using distributed randomised SVD (Halko et al., 2011).

Each text is split into blocks of ``BLOCK_TERMS`` terms. A passage is two consecutive blocks, so any
``BLOCK_TERMS`` consecutive terms are fully contained in at least one passage. Terms are hashed into
a fixed number of buckets, which bounds the size of all data collected or sent to tasks.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from newsgauge.llm.arrays import (
    to_binary_array,
    changes,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_bounds,
    sum_partition_arrays,
)
from newsgauge.llm.batches import map_texts, slice_text_batches
from newsgauge.llm.words import Words
from newsgauge.operators.reuse import cached
from newsgauge.operators.sizing import repartition_if_small
from newsgauge.settings import SEED

BLOCK_TERMS = 16
TERM_BUCKETS = 1 << 18
# Zero-weight bucket used to pad a text's last block.
PADDING_BUCKET = TERM_BUCKETS

_COMMON_TERMS = 8192
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_PASSAGE_BATCH_SIZE = 65536
# Small enough for the vectors to stay in the CPU cache between lookup and summation.
_ROW_BATCH_SIZE = 1024


def term_buckets(hashes: np.ndarray) -> np.ndarray:
    """Map each term hash to a bucket using its low-order bits."""
    return hashes.astype(np.int32) & (TERM_BUCKETS - 1)


def _concat_adjacent_blocks(blocks: np.ndarray, first_blocks: np.ndarray) -> np.ndarray:
    """Concatenate each block indexed by ``first_blocks`` with the next block into a single row."""
    return blocks.take(
        np.column_stack([first_blocks, first_blocks + 1]), axis=0
    ).reshape(-1, 2 * BLOCK_TERMS)


def _sort_terms(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row and return the flattened terms with a mask of repeat occurrences within a row."""
    terms = np.sort(rows, axis=1).ravel()
    is_duplicate = ~changes(terms)
    is_duplicate[:: rows.shape[1]] = False
    return terms, is_duplicate


class Passages:
    """The passages of a batch of texts. Passage ``p`` spans rows ``first[p]`` and ``first[p] + 1`` of ``blocks``."""

    def __init__(self, texts: pa.Array):
        self.terms = Words.terms(texts)
        self.hashes = self.terms.hashes()
        term_counts = self.terms.counts
        block_counts = np.where(
            term_counts > 0, np.maximum(-(-term_counts // BLOCK_TERMS), 2), 0
        )
        offsets = lengths_to_offsets(block_counts)
        passage_counts = np.maximum(block_counts - 1, 0)
        self.blocks = np.full((offsets[-1], BLOCK_TERMS), PADDING_BUCKET, np.int32)
        self.blocks.ravel()[concat_ranges(offsets[:-1] * BLOCK_TERMS, term_counts)] = (
            term_buckets(self.hashes)
        )
        self.block_offsets = offsets
        self.first = concat_ranges(offsets[:-1], passage_counts)
        self.text_numbers = lengths_to_run_ids(passage_counts)
        self.term_starts = concat_ranges(0, passage_counts) * BLOCK_TERMS

    def buckets(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return one row of term buckets for each passage selected by ``indices`` (all by default)."""
        return _concat_adjacent_blocks(self.blocks, self.first[indices])


@dataclass(frozen=True, eq=False)
class TermStatistics:
    """A corpus's passage count and the passage-level IDF of each term bucket."""

    passages: int
    idf: np.ndarray


def compute_term_statistics(texts: DataFrame) -> TermStatistics:
    """Count the passages in the ``text`` column and compute each term bucket's IDF across them."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(TERM_BUCKETS + 2, np.int64)
        for batch in slice_text_batches(batches):
            rows = Passages(batch["text"]).buckets()
            terms, is_duplicate = _sort_terms(rows)
            terms[np.flatnonzero(is_duplicate)] = PADDING_BUCKET
            np.add.at(total, terms, 1)
            total[-1] += len(rows)
        return total

    total = sum_partition_arrays(
        repartition_if_small(texts.select("text")), count_partition, (TERM_BUCKETS + 2,)
    )
    idf = np.log((1 + total[-1]) / (1 + total[:TERM_BUCKETS])) + 1
    return TermStatistics(int(total[-1]), np.append(idf, 0).astype(np.float32))


def l2_normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]
    )


def _sum_embeddings(embeddings: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Look up and sum the embeddings for each row of indices."""
    width = rows.shape[1]
    if width > _ROW_BATCH_SIZE:
        return sum(
            _sum_embeddings(embeddings, rows[:, start : start + _ROW_BATCH_SIZE])
            for start in range(0, width, _ROW_BATCH_SIZE)
        )
    sums = np.empty((len(rows), embeddings.shape[1]), embeddings.dtype)
    ones = np.ones(width, embeddings.dtype)
    step = _ROW_BATCH_SIZE // width
    for start in range(0, len(rows), step):
        vectors = embeddings.take(rows[start : start + step].T, axis=0)
        np.dot(ones, vectors.reshape(width, -1), out=sums[start : start + step].ravel())
    return sums


def _inverse_norms(rows: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the inverse L2 norm of the TF-IDF vector for each row of term indices."""
    terms, is_duplicate = _sort_terms(rows)
    squares = np.square(idf, dtype=np.float64).take(terms)
    # A term occurring n times is weighted by n^2, accumulated as 1 + 3 + 5 + ... over its occurrences.
    positions = np.flatnonzero(is_duplicate & (squares > 0))
    starts, ends = run_bounds(np.diff(positions, prepend=-1) > 1)
    squares[positions] *= 2 * concat_ranges(1, ends - starts) + 1
    return (
        1 / np.sqrt(np.maximum(squares.reshape(rows.shape).sum(axis=1), 1e-12))
    ).astype(np.float32)


@dataclass(frozen=True, eq=False)
class _TermMatrix:
    """Rows of a term-count matrix A. Row ``n`` counts the terms in blocks ``n`` and ``n + 1``, times ``scales[n]``."""

    blocks: np.ndarray
    scales: np.ndarray

    def _unscaled_images(
        self, embeddings: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield unscaled ``A @ embeddings`` in row batches. Each block is looked up once for both of its rows."""
        for start in range(0, len(self.scales), _ROW_BATCH_SIZE):
            sums = _sum_embeddings(
                embeddings, self.blocks[start : start + _ROW_BATCH_SIZE + 1]
            )
            yield slice(start, start + len(sums) - 1), sums[:-1] + sums[1:]

    def add_gram_product(self, embeddings: np.ndarray, total: np.ndarray) -> None:
        """Add ``A.T @ A @ embeddings`` to ``total``, skipping the last term (padding)."""
        block_contributions = np.empty(
            (len(self.blocks), embeddings.shape[1]), embeddings.dtype
        )
        block_contributions[0] = 0
        for row_slice, projections in self._unscaled_images(embeddings):
            projections *= self.scales[row_slice, None] ** 2
            block_contributions[1:][row_slice] = projections
            block_contributions[row_slice] += projections
        postings = (
            np.argsort(self.blocks, axis=None, kind="stable") // self.blocks.shape[1]
        )
        counts = np.bincount(self.blocks.ravel(), minlength=len(embeddings))[:-1]
        offsets = lengths_to_offsets(counts)
        terms_by_count = np.argsort(counts, kind="stable")
        # Sum terms with the same frequency in one vectorised step.
        for start, end in zip(*run_bounds(changes(counts[terms_by_count]))):
            terms = terms_by_count[start:end]
            if count := counts[terms[0]]:
                total[terms] += _sum_embeddings(
                    block_contributions,
                    postings.take(offsets[terms, None] + np.arange(count)),
                )

    def add_projected_gram(self, embeddings: np.ndarray, total: np.ndarray) -> None:
        """Add ``embeddings.T @ A.T @ A @ embeddings`` to ``total``."""
        for row_slice, projections in self._unscaled_images(embeddings):
            projections *= self.scales[row_slice, None]
            total += projections.T @ projections


def _iter_term_matrices(
    batches: Iterable[pa.RecordBatch], term_dtype: np.dtype
) -> Iterator[_TermMatrix]:
    """Decode the ``blocks`` and ``scales`` columns into term matrices with a bounded number of rows."""
    for batch in batches:
        blocks = np.frombuffer(
            b"".join(batch["blocks"].to_pylist()), term_dtype
        ).reshape(-1, BLOCK_TERMS)
        scales = np.frombuffer(b"".join(batch["scales"].to_pylist()), np.float32)[:-1]
        for start in range(0, len(scales), _PASSAGE_BATCH_SIZE):
            end = start + _PASSAGE_BATCH_SIZE
            yield _TermMatrix(blocks[start : end + 1], scales[start:end])


def _build_query_matrix(
    queries: np.ndarray, idf: np.ndarray, weight: float
) -> _TermMatrix:
    """Build a term matrix, weighted by ``weight``, that pairs each query's term indices with a padding block."""
    blocks = np.hstack([queries, np.full_like(queries, len(idf) - 1)]).reshape(
        -1, queries.shape[1]
    )
    scales = np.zeros(len(blocks) - 1, np.float32)
    scales[::2] = _inverse_norms(queries, idf) * np.sqrt(weight)
    return _TermMatrix(blocks, scales)


@dataclass(frozen=True, eq=False)
class LatentSpace:
    """A mapping from buckets to term indices, with IDF-weighted right singular vectors as term embeddings."""

    term_numbers: np.ndarray
    term_vectors: np.ndarray

    def project(self, buckets: np.ndarray) -> np.ndarray:
        """Project each row of term buckets into the latent space. A passage vector is the sum of its block vectors."""
        return _sum_embeddings(self.term_vectors, self.term_numbers.take(buckets))


def _orthonormalise(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.qr(matrix.astype(np.float32)).Q


def fit_latent_space(
    texts: DataFrame, statistics: TermStatistics, queries: np.ndarray, rank: int
) -> LatentSpace:
    """Fit the top ``rank`` components of all corpus passages and ``queries`` (rows of term buckets).

    The queries get the same total weight as the corpus so that the space can distinguish them. The
    matrix has a column for each query term and for the most frequent corpus terms. It is never
    materialised: each power iteration is a Spark job in which tasks multiply their own rows. Texts are
    tokenized once, and the term indices are cached on executor disk for the duration of the fit.
    """
    frequent_buckets = np.argsort(statistics.idf[:TERM_BUCKETS], kind="stable")[
        :_COMMON_TERMS
    ]
    vocabulary = np.union1d(np.append(frequent_buckets, PADDING_BUCKET), queries)
    term_indices = np.full(TERM_BUCKETS + 1, len(vocabulary) - 1, np.int32)
    term_indices[vocabulary] = np.arange(len(vocabulary))
    idf = statistics.idf[vocabulary]
    term_dtype = np.min_scalar_type(len(vocabulary))
    query_matrix = _build_query_matrix(
        term_indices[queries], idf, max(1.0, statistics.passages / len(queries))
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        passages = Passages(batch["text"])
        blocks = term_indices.take(passages.blocks)
        first_blocks = passages.first
        offsets = passages.block_offsets
        # No passage begins at a text's last block, so its scale stays 0.
        scales = np.zeros(len(blocks), np.float32)
        scales[first_blocks] = _inverse_norms(
            _concat_adjacent_blocks(blocks, first_blocks), idf
        )
        return [
            to_binary_array(offsets * BLOCK_TERMS, blocks.astype(term_dtype).ravel()),
            to_binary_array(offsets, scales),
        ]

    def aggregate_products(
        corpus: DataFrame,
        accumulate: Callable,
        basis: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        embeddings = np.ascontiguousarray(idf[:, None] * basis)

        def sum_products(matrices: Iterable[_TermMatrix]) -> np.ndarray:
            total = np.zeros(shape)
            for matrix in matrices:
                accumulate(matrix, embeddings, total)
            return total

        # Each task returns a full-size array, so coalesce to one partition per core.
        coalesced = corpus.coalesce(corpus.sparkSession.sparkContext.defaultParallelism)
        corpus_total = sum_partition_arrays(
            coalesced,
            lambda batches: sum_products(_iter_term_matrices(batches, term_dtype)),
            shape,
        )
        return corpus_total + sum_products([query_matrix])

    basis = np.random.default_rng(SEED).standard_normal(
        (len(vocabulary), rank + _OVERSAMPLING), np.float32
    )
    encoded = map_texts(
        texts.select("text"), encode_batch, "blocks binary, scales binary"
    )
    with cached(encoded, StorageLevel.DISK_ONLY) as corpus:
        for _ in range(_POWER_ITERATIONS):
            basis = _orthonormalise(
                idf[:, None]
                * aggregate_products(
                    corpus, _TermMatrix.add_gram_product, basis, basis.shape
                )
            )
        projected_gram = aggregate_products(
            corpus, _TermMatrix.add_projected_gram, basis, (basis.shape[1],) * 2
        )
    top_eigenvectors = np.linalg.eigh(projected_gram).eigenvectors[:, ::-1][:, :rank]
    return LatentSpace(
        term_indices, (idf[:, None] * (basis @ top_eigenvectors)).astype(np.float32)
    )
