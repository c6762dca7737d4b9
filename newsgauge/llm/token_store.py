"""Store a corpus as binary shards of token ids, in document order, with random access to any token.

A store is a directory containing ``shards`` in the ``addressable_codes`` format and a Parquet ``manifest``.
Each task attempt writes to unique file names, and the manifest is written last and lists only files
from successful attempts. A lost executor can therefore only leave orphan files that are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from newsgauge.llm.addressable_codes import Shard, encode_shard
from newsgauge.llm.arrays import to_binary_array, changes, run_bounds
from newsgauge.llm.batches import map_arrow_partitions, slice_text_batches
from newsgauge.llm.corpus import prepare_documents
from newsgauge.llm.tokens import ENCODING_SLICE_BYTES, broadcast_encoder
from newsgauge.operators.reuse import materialise
from newsgauge.operators.sequences import with_exclusive_prefix_sum
from newsgauge.sources.lake import is_complete, read_table, replace_table
from newsgauge.sources.landing import task_file_system
from newsgauge.sources.storage import full_uri, make_folder

SHARD_TOKENS = 1 << 22
_DECODED_TOKENS = 1 << 20
_SHARDS_PER_TASK = 16


def _group_into_shards(
    encoded_slices: Iterable[tuple], shard_tokens: int
) -> Iterator[list[np.ndarray]]:
    """Regroup (doc_ids, token_ids, offsets) slices into one [doc_ids, lengths, token_ids] list per shard."""
    buffer, remaining = [], shard_tokens
    for doc_ids, token_ids, offsets in encoded_slices:
        begin = 0
        while begin < len(doc_ids):
            end = min(
                np.searchsorted(offsets, offsets[begin] + remaining), len(doc_ids)
            )
            chunk = token_ids[offsets[begin] : offsets[end]]
            buffer.append(
                (doc_ids[begin:end].copy(), np.diff(offsets[begin : end + 1]), chunk)
            )
            begin, remaining = end, remaining - len(chunk)
            if remaining <= 0:
                shard = list(map(np.concatenate, zip(*buffer)))
                buffer = []
                remaining = shard_tokens
                yield shard
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


def _open_shard(shards_uri: str, file_name: str) -> Shard:
    """Memory-map a shard on the local file system, or read a remote shard into memory."""
    file_system, folder = task_file_system(shards_uri)
    open_file = (
        pa.memory_map
        if isinstance(file_system, LocalFileSystem)
        else file_system.open_input_file
    )
    with open_file(f"{folder}/{file_name}") as source:
        return Shard(memoryview(source.read_buffer()))


def write_token_store(
    documents: DataFrame,
    store_path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write each document's token ids, followed by ``eos_id``, to a new store in ascending ``doc_id`` order.

    Returns the manifest: ``file``, ``first_doc_id``, ``n_documents``, ``n_tokens``, ``n_bytes`` and
    ``start``, the shard's global token offset. A shard is closed after the document that brings it to
    ``shard_tokens``, so documents never span shards. Null or empty text is encoded as just ``eos_id``,
    and empty input produces an empty store. Input goes through ``prepare_documents``, which drops
    null ids, deduplicates by id and ignores other columns.
    """
    spark = documents.sparkSession
    if shard_tokens < 1:
        raise ValueError("shard_tokens must be positive")
    if is_complete(spark, f"{store_path}/manifest"):
        raise FileExistsError(f"{store_path} holds a token store already")
    make_folder(spark, f"{store_path}/shards")
    shards_uri = full_uri(spark, f"{store_path}/shards")
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = task_file_system(shards_uri)
        slices = slice_text_batches(batches, ENCODING_SLICE_BYTES)
        encoded_slices = (
            (batch["doc_id"].to_numpy(), *get_encoder().encode(batch["text"], eos_id))
            for batch in slices
        )
        for doc_ids, lengths, token_ids in _group_into_shards(
            encoded_slices, shard_tokens
        ):
            file_name = f"{doc_ids[0]:020d}-{uuid.uuid4().hex[:12]}.dac"
            content = encode_shard(doc_ids, lengths, token_ids)
            with file_system.open_output_stream(
                f"{path}/{file_name}", compression=None
            ) as sink:
                sink.write(content)
            stats = {
                "n_documents": [len(doc_ids)],
                "n_tokens": [len(token_ids)],
                "n_bytes": [len(content)],
            }
            yield pa.record_batch(
                {"file": [file_name], "first_doc_id": doc_ids[:1], **stats}
            )

    sorted_df = (
        prepare_documents(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    schema = "file string, first_doc_id bigint, n_documents bigint, n_tokens bigint, n_bytes bigint"
    shards_df = materialise(
        map_arrow_partitions(sorted_df, write_partition, schema), "shard-list"
    )
    return replace_table(
        with_exclusive_prefix_sum(shards_df, ["first_doc_id"], "n_tokens", "start"),
        f"{store_path}/manifest",
    )


def read_token_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    shards_uri = full_uri(spark, f"{store_path}/shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = _open_shard(shards_uri, entry["file"])
            for begin, end in zip(
                *run_bounds(changes(shard.offsets[1:] // _DECODED_TOKENS))
            ):
                offsets = shard.offsets[begin : end + 1]
                token_ids = to_binary_array(
                    offsets - offsets[0], shard.ids_between(offsets[0], offsets[-1])
                )
                columns = [
                    shard.doc_ids[begin:end],
                    entry["start"] + offsets[:-1],
                    np.diff(offsets),
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )

    shards_df = read_table(spark, f"{store_path}/manifest").select("file", "start")
    n_partitions = max(
        spark.sparkContext.defaultParallelism, shards_df.count() // _SHARDS_PER_TASK
    )
    return map_arrow_partitions(
        shards_df.repartition(n_partitions),
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def lookup_tokens(positions: DataFrame, store_path: str) -> DataFrame:
    """Return the ``doc_id`` and ``token_id`` at each distinct zero-based ``position`` in a store.

    Only the requested tokens are decoded. Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    shards_uri = full_uri(spark, f"{store_path}/shards")

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_start = shard = None
        for batch in batches:
            starts = batch["start"].to_numpy()
            for begin, end in pairwise([*np.flatnonzero(changes(starts)), len(batch)]):
                if shard_start != starts[begin]:
                    shard_start = starts[begin]
                    shard = _open_shard(shards_uri, batch["file"][begin].as_py())
                local_positions = batch["position"][begin:end].to_numpy() - shard_start
                doc_ids = shard.doc_ids[
                    np.searchsorted(shard.offsets, local_positions, side="right") - 1
                ]
                columns = [
                    local_positions + shard_start,
                    doc_ids,
                    shard.ids_at(local_positions).astype(np.int64),
                ]
                yield pa.record_batch(columns, names=["position", "doc_id", "token_id"])

    pages = expr(
        f"explode(sequence(start div {SHARD_TOKENS}, (start + n_tokens - 1) div {SHARD_TOKENS}))"
    )
    shards_df = read_table(spark, f"{store_path}/manifest").select(
        "file", "start", "n_tokens", pages.alias("page")
    )
    requested_df = positions.select(col("position").cast("bigint")).distinct()
    joined_df = requested_df.withColumn(
        "page", expr(f"position div {SHARD_TOKENS}")
    ).join(shards_df, "page")
    joined_df = joined_df.filter(
        "position >= start AND position < start + n_tokens"
    ).select("file", "start", "position")
    sorted_df = joined_df.repartition("start").sortWithinPartitions("position")
    return map_arrow_partitions(
        sorted_df, lookup_partition, "position bigint, doc_id bigint, token_id bigint"
    )
