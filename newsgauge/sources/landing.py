"""Write raw files to landing folders under their original names, and read them back as lines.

Spark's writers generate their own file names, so tasks write through Arrow file systems instead. A
hidden manifest in each folder records every file's source download and fetch time.
"""

import codecs
import hashlib
import io
import re
import shutil
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    replace,
    sequence,
    try_url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StructType

from newsgauge.functions.calendar import to_utc_timestamp_ntz
from newsgauge.operators.reuse import materialise
from newsgauge.operators.sizing import broadcast_if_small
from newsgauge.sources.merge_table import MergeTable
from newsgauge.sources.storage import full_uri

CHUNK_BYTES = 1 << 20
_PIECE_BYTES = 4 << 20
_TASK_BYTES = 64 << 20
# Characters that allow path traversal, hide a file from Spark or break a Hadoop path, plus the escape character.
_UNSAFE_IN_NAME = re.compile(r"\A[._]|[%/\\:\x00-\x1f]")
# File names are limited to 255 bytes; leave room for the longer names of Hadoop's checksum files.
_MAX_NAME_LENGTH = 240
_PRESERVED_SUFFIX_LENGTH = 32
_MANIFEST_SCHEMA = (
    "file_name string, stored_name string, download_id bigint, fetched_at timestamp_ntz, member_no int, "
    "size_bytes bigint, content_md5 string"
)
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow file system and path for use on executors."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='%/:@')}"
    )


def sanitize_file_name(name: str) -> str:
    """Return the name to store a file under, with unsafe characters percent-encoded.

    A name over the length limit is replaced by its hash and suffix. The manifest keeps the original.
    """
    escaped = _UNSAFE_IN_NAME.sub(lambda match: f"%{ord(match[0]):02X}", name)
    if len(escaped.encode()) <= _MAX_NAME_LENGTH:
        return escaped
    return f"%-{hashlib.sha256(name.encode()).hexdigest()}-{escaped[-_PRESERVED_SUFFIX_LENGTH:]}"


def landing_manifest(spark: SparkSession, folder: str) -> MergeTable:
    """Return the folder's manifest table, which has one row per landed file."""
    return MergeTable(spark, f"{folder}/_manifest", _MANIFEST_SCHEMA)


class LandingFolder:
    """Executor-side access to an existing landing folder, given its fully qualified URI."""

    def __init__(self, uri: str):
        self._file_system, self._path = task_file_system(uri)

    def put(self, name: str, content: BinaryIO) -> None:
        """Write or overwrite a file via a hidden staging file, so task failures and retries are safe."""
        staging_path = f"{self._path}/.draft-{uuid.uuid4().hex}"
        with self._file_system.open_output_stream(
            staging_path, compression=None
        ) as target:
            shutil.copyfileobj(content, target, CHUNK_BYTES)
        self._file_system.move(staging_path, f"{self._path}/{sanitize_file_name(name)}")

    def lines(self, stored_name: str, start: int, end: int) -> list[bytes]:
        """Read the complete lines that begin in the byte range ``[start, end)`` of a file."""
        with io.BufferedReader(
            self._file_system.open_input_file(f"{self._path}/{stored_name}")
        ) as stream:
            if start:
                stream.seek(start - 1)
                start += len(stream.readline(end - start + 1)) - 1
            text = stream.read(end - start)
            if text and not text.endswith(b"\n"):
                text += stream.readline()
        return text.removeprefix(b"" if start else codecs.BOM_UTF8).split(b"\n")


def _first_line(uri: str) -> bytes | None:
    file_system, path = task_file_system(uri)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None)
    ) as stream:
        for line_no, raw in enumerate(stream):
            if (
                line := raw.removeprefix(b"" if line_no else codecs.BOM_UTF8)
                .removesuffix(b"\n")
                .removesuffix(b"\r")
            ):
                return line
    return None


def _non_empty_lines(
    text_df: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Select ``value`` as ``line``, stripping any trailing carriage return and dropping empty lines."""
    raw = col("value")
    line = (
        when(raw.endswith("\r"), left(raw, length(raw) - 1))
        .otherwise(raw)
        .alias("line")
    )
    return text_df.filter(~raw.isin("", "\r")).select(*passthrough_columns, line)


class LandedFiles:
    """Reader for the files in a landing folder that match a suffix."""

    def __init__(self, spark: SparkSession, folder: str, suffix: str):
        self._spark = spark
        self._folder = folder
        self._suffix = suffix

    def _scan(self, file_format: str, **options: str) -> DataFrame:
        return self._spark.read.load(
            self._folder, file_format, pathGlobFilter=f"*{self._suffix}", **options
        )

    def described(self) -> DataFrame:
        """Return each file's ``uri``, original ``file_name`` and ``landed_at`` (its download's fetch time).

        For files missing from the manifest, ``landed_at`` falls back to the modification time.
        """

        def percent_decode(name: Column | str) -> Column:
            return try_url_decode(replace(name, lit("+"), lit("%2B")))

        files = self._scan("binaryFile").select(
            col("_metadata.file_path").alias("uri"),
            percent_decode("_metadata.file_name").alias("stored_name"),
            to_utc_timestamp_ntz(col("modificationTime")).alias("written_at"),
        )
        return files.join(
            landing_manifest(self._spark, self._folder).read(), "stored_name", "left"
        ).select(
            "uri",
            coalesce("file_name", percent_decode("stored_name"), "stored_name").alias(
                "file_name"
            ),
            coalesce("fetched_at", "written_at").alias("landed_at"),
        )

    def with_headers(self) -> DataFrame:
        """Return the file metadata with each file's first non-empty line as ``header``, reading no further."""

        @arrow_udf("binary")
        def read_headers(uris: pa.Array) -> pa.Array:
            return pa.array(map(_first_line, uris.to_pylist()), pa.binary())

        return self.described().withColumn("header", read_headers("uri").cast("string"))

    def lines(self, file_metadata: DataFrame) -> DataFrame:
        """Read each non-empty ``line`` with its ``file_metadata`` columns. Large files are split across tasks."""
        lines_df = _non_empty_lines(
            self._scan("text", lineSep="\n"), col("_metadata.file_path").alias("uri")
        )
        return lines_df.join(
            broadcast_if_small(materialise(file_metadata, "landed-files")), "uri"
        )


class ListedFiles(LandedFiles):
    """A ``LandedFiles`` reader restricted to the files in the given manifest entries.

    Spark's readers list the entire folder on the driver and assign only a few files to each task,
    however small they are. Here tasks open files by name, so cost scales with the selected files' size.
    """

    def __init__(self, manifest_df: DataFrame, folder: str, suffix: str):
        super().__init__(
            manifest_df.sparkSession, full_uri(manifest_df.sparkSession, folder), suffix
        )
        self._listed = manifest_df.filter(
            col("stored_name").endswith(suffix) & (col("size_bytes") > 0)
        )
        (total_bytes,) = self._listed.agg(zeroifnull(F.sum("size_bytes"))).first()
        self._tasks = max(
            self._spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
        )

    def described(self) -> DataFrame:
        """Return each file's ``uri``, ``file_name``, ``landed_at``, ``stored_name`` and ``size_bytes``."""
        uri = concat(
            lit(f"{self._folder}/"), replace("stored_name", lit("%"), lit("%25"))
        )
        return self._listed.repartition(self._tasks).select(
            uri.alias("uri"),
            "file_name",
            col("fetched_at").alias("landed_at"),
            "stored_name",
            "size_bytes",
        )

    def lines(self, file_metadata: DataFrame) -> DataFrame:
        """Read each non-empty ``line`` with its ``file_metadata`` columns. Large files are split across tasks."""
        folder, split_bytes = self._folder, _PIECE_BYTES

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            landing = LandingFolder(folder)
            for batch in batches:
                buffer, buffered_bytes = [], 0
                for num_read, split in enumerate(
                    batch.select(["stored_name", "start", "end"]).to_pylist(), 1
                ):
                    buffer.append(landing.lines(**split))
                    buffered_bytes += split["end"] - split["start"]
                    if buffered_bytes >= CHUNK_BYTES or num_read == len(batch):
                        yield batch[num_read - len(buffer) : num_read].append_column(
                            "lines", pa.array(buffer)
                        )
                        buffer, buffered_bytes = [], 0

        offsets = explode(sequence(lit(0), col("size_bytes") - 1, lit(split_bytes)))
        splits = file_metadata.withColumn("start", offsets).withColumn(
            "end", least(col("start") + split_bytes, "size_bytes")
        )
        schema = StructType(list(splits.schema)).add("lines", ArrayType(BinaryType()))
        text_df = (
            splits.repartition(self._tasks)
            .mapInArrow(read_splits, schema)
            .withColumn("value", explode("lines"))
        )
        return _non_empty_lines(
            text_df.withColumn("value", col("value").cast("string")),
            *file_metadata.columns,
        )


def landed_files(
    spark: SparkSession, folder: str, suffix: str, manifest_df: DataFrame | None
) -> LandedFiles:
    """Return a reader for the files matching ``suffix``, restricted to those in ``manifest_df`` if given."""
    return (
        LandedFiles(spark, folder, suffix)
        if manifest_df is None
        else ListedFiles(manifest_df, folder, suffix)
    )
