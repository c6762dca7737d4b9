"""Track which files of an input table a job has loaded, so that each row is processed exactly once.

No column works as a watermark, because a late-arriving row may appear long after rows with later timestamps.
"""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from newsgauge.operators.reuse import materialise
from newsgauge.operators.sizing import broadcast_if_small
from newsgauge.sources.storage import Journal

_LOG = logging.getLogger(__name__)


def _file_version() -> Column:
    return struct(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    ).alias("_file")


class AppliedFiles:
    """Track one job's incremental loads in ``folder``. Each load's file list is recorded before its data is read."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._journal = Journal(spark, f"{folder}/_journal")

    def catch_up(
        self,
        path: str,
        apply_load: Callable[[DataFrame, str], None],
        reset: Callable[[], None],
    ) -> None:
        """Call ``apply_load(df, load_name)`` for the unprocessed Parquet files at ``path``.

        An interrupted load is retried first with the same name and rows. If a processed file has been
        modified or deleted, the input is treated as replaced: ``reset`` is called and all files are
        reloaded. ``reset`` is also called before the initial load.
        """
        files = materialise(
            self._spark.read.format("binaryFile").load(path).select(_file_version()),
            "input-files",
        )
        state = self._journal.latest() or {"loads": [], "finished": True}
        loads, new_files = state["loads"], files
        if loads:
            processed = self._spark.read.schema(files.schema).parquet(
                *(f"{self._folder}/{load}" for load in loads)
            )
            if processed.join(files, "_file", "left_anti").isEmpty():
                new_files = files.join(processed, "_file", "left_anti")
            else:
                _LOG.warning(
                    "files of %s were replaced, so all of it is loaded anew", path
                )
                loads = []
                self._journal.append({"loads": loads, "finished": True})
        if not loads:
            reset()
        elif not state["finished"]:
            self._finish(path, loads, apply_load)
        if not new_files.isEmpty():
            loads = [*loads, f"load-{uuid.uuid4().hex}"]
            new_files.write.parquet(f"{self._folder}/{loads[-1]}")
            self._journal.append({"loads": loads, "finished": False})
            self._finish(path, loads, apply_load)

    def _finish(
        self, path: str, loads: list[str], apply_load: Callable[[DataFrame, str], None]
    ) -> None:
        files = self._spark.read.parquet(f"{self._folder}/{loads[-1]}")
        (min_mtime_micros,) = files.agg(
            unix_micros(F.min("_file.file_modification_time"))
        ).first()
        # The semi join selects this load's files; the filter only prunes older files from the scan.
        is_recent = col("_metadata.file_modification_time") >= timestamp_micros(
            lit(min_mtime_micros)
        )
        df = (
            self._spark.read.parquet(path)
            .filter(is_recent)
            .select("*", _file_version())
        )
        apply_load(
            df.join(broadcast_if_small(files), "_file", "left_semi").drop("_file"),
            loads[-1],
        )
        self._journal.append({"loads": loads, "finished": True})
