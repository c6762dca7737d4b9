"""Driver-side helpers for shared storage: working folders and small metadata files.

Paths go through the Hadoop FileSystem API, so they resolve the same way as in Spark's readers.
"""

import json
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """List the names of the files and folders directly under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    file_system, destination = _resolve_hadoop_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def write_and_rename(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a hidden staging folder next to ``path``, then rename that folder to ``path``.

    Existing data is backed up in a sibling ``_replaced`` folder and restored if the rename fails.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    parent = file_system.makeQualified(hadoop_path).getParent().toString()
    write_id = uuid.uuid4().hex
    staging_path = f"{parent}/_draft-{write_id}"
    backup_path = f"{parent}/_replaced/{hadoop_path.getName()}-{write_id}"
    write_fn(staging_path)
    if exists(spark, path):
        make_folder(spark, f"{parent}/_replaced")
        move(spark, path, backup_path)
    try:
        move(spark, staging_path, path)
    finally:
        if not exists(spark, path) and exists(spark, backup_path):
            move(spark, backup_path, path)


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Create or replace the folder ``path`` using ``write_fn``, leaving existing data intact on failure."""
    if exists(spark, path):
        write_and_rename(spark, path, write_fn)
    else:
        write_fn(path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, resolved against the cluster's default file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        _resolve_hadoop_path(spark, file_system.makeQualified(hadoop_path).toString())[
            1
        ]
        .toUri()
        .toString()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="newsgauge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/newsgauge/{prefix}-{uuid.uuid4().hex}"


class Journal:
    """An append-only log of versioned JSON records, where the latest holds the current state.

    Records are committed atomically by renaming a staging file. A single writer is assumed; a
    concurrent writer fails instead of overwriting a record it has not read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._length = 0

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        # Versions are contiguous, so an exponential search finds the latest without listing the folder.
        step = 1
        while step:
            if exists(self._spark, self._path(self._length + step)):
                self._length += step
                step *= 2
            else:
                step //= 2
        if not self._length:
            return None
        file_system, hadoop_path = _resolve_hadoop_path(
            self._spark, self._path(self._length)
        )
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append(self, record: dict) -> None:
        """Commit ``record`` as the next version after the one this instance last read or wrote."""
        staging_path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, staging_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        move(self._spark, staging_path, self._path(self._length + 1))
        self._length += 1
