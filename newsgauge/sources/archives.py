"""Inspect and extract downloaded zip archives, stored one per row.

Processing takes two passes so that extracted files are never shuffled: the first validates the
archives and lists their members, the job filters that metadata, and the second writes only the
selected members. Members are streamed in chunks, which bounds memory use at any compression ratio.
"""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list
from pyspark.sql.pandas.types import from_arrow_type

from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.sizing import (
    broadcast_aggregate_if_small,
    repartition_if_small,
)
from newsgauge.sources.landing import (
    CHUNK_BYTES,
    LandingFolder,
    sanitize_file_name,
    landing_manifest,
)
from newsgauge.sources.storage import full_uri, make_folder

_MEMBER_TYPE = pa.struct(
    {
        "member_no": pa.int32(),
        "file_name": pa.string(),
        "stored_name": pa.string(),
        "size_bytes": pa.int64(),
        "content_md5": pa.string(),
    }
)
_INSPECTION_RESULT_TYPE = pa.struct(
    {"problem": pa.string(), "members": pa.list_(_MEMBER_TYPE)}
)
# Errors raised when reading a truncated, corrupt, encrypted or unsupported archive from memory.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _describe_member(
    archive: zipfile.ZipFile, member_no: int, member: zipfile.ZipInfo
) -> dict:
    digest = hashlib.md5(usedforsecurity=False)
    size_bytes = 0
    with archive.open(member) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            digest.update(chunk)
            size_bytes += len(chunk)
    name_fields = {
        "file_name": member.filename,
        "stored_name": sanitize_file_name(member.filename),
    }
    return {
        "member_no": member_no,
        **name_fields,
        "size_bytes": size_bytes,
        "content_md5": digest.hexdigest(),
    }


def _inspect(content: bytes | None) -> dict:
    if content is None:
        return {"problem": "the download failed", "members": []}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = [
                _describe_member(archive, *entry)
                for entry in enumerate(archive.infolist())
            ]
    except _CORRUPT_ARCHIVE_ERRORS as error:
        return {"problem": repr(error), "members": []}
    return {
        "problem": None,
        "members": [
            member for member in members if member["file_name"][-1:] not in ("", "/")
        ],
    }


def inspect_archives(downloads: DataFrame) -> DataFrame:
    """Validate each archive, replacing ``content`` with ``problem`` (null if valid) and ``members``.

    ``members`` lists the files in a valid archive, each with ``member_no``, ``file_name``, ``stored_name``,
    ``size_bytes`` and ``content_md5``. The result is checkpointed to avoid recomputation.
    """

    @arrow_udf(from_arrow_type(_INSPECTION_RESULT_TYPE))
    def inspect(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_inspect(content.as_py()) for content in contents], _INSPECTION_RESULT_TYPE
        )

    passthrough_columns = [name for name in downloads.columns if name != "content"]
    inspected = repartition_if_small(downloads).withColumn(
        "findings", inspect("content")
    )
    return checkpoint_frame(inspected.select(*passthrough_columns, "findings.*"))


def _write_selected_downloads(
    downloads: DataFrame,
    selections: DataFrame,
    folder: str,
    write_fn: Callable[[LandingFolder, bytes, object], None],
) -> None:
    """Call ``write_fn`` on executors with the content and ``pick`` of each ``download_id`` in ``selections``."""
    make_folder(downloads.sparkSession, folder)
    uri = full_uri(downloads.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landing = LandingFolder(uri)
        for batch in batches:
            for content, selection in zip(batch["content"], batch["pick"]):
                write_fn(landing, content.as_py(), selection.as_py())
            yield batch.select(["download_id"])

    selected = repartition_if_small(downloads.select("download_id", "content")).join(
        broadcast_aggregate_if_small(selections), "download_id"
    )
    selected.mapInArrow(write_batches, "download_id bigint").write.save(
        format="noop", mode="append"
    )


def land_members(downloads: DataFrame, members: DataFrame, folder: str) -> None:
    """Extract ``members`` into a landing folder by file name. Each needs ``download_id`` and ``fetched_at``.

    Files already landed with the same checksum are skipped. The manifest is updated last, so it
    never references a missing file.
    """

    def extract_members(
        landing: LandingFolder, content: bytes, member_indices: list[int]
    ) -> None:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for member in (archive.infolist()[index] for index in member_indices):
                with archive.open(member) as stream:
                    landing.put(member.filename, stream)

    manifest = landing_manifest(downloads.sparkSession, folder)
    existing_files = manifest.read()
    changed_members = members.join(
        existing_files, ["file_name", "content_md5"], "left_anti"
    )
    selections = changed_members.groupBy("download_id").agg(
        collect_list("member_no").alias("pick")
    )
    _write_selected_downloads(downloads, selections, folder, extract_members)
    manifest.upsert(members.select(existing_files.columns), ["file_name"])


def copy_archives(downloads: DataFrame, targets: DataFrame, folder: str) -> None:
    """Copy the downloads listed in ``targets`` into a folder unextracted, each under its ``file_name``."""
    selections = targets.select("download_id", col("file_name").alias("pick"))
    _write_selected_downloads(
        downloads,
        selections,
        folder,
        lambda landing, content, name: landing.put(name, io.BytesIO(content)),
    )
