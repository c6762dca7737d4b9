"""A copy-on-write Parquet table with high-cardinality integer keys, where merge cost scales with batch size.

Rows are sorted by key into files of bounded size, and a journal record lists the live files with
their key ranges. A merge writes inserts to new files and rewrites only the files with changed rows.
As in ``merge_table``, a merge commits when that record is written, and old files are never deleted.
"""

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftright, substring_index
from pyspark.sql.types import StructType

from newsgauge.operators.ranking import first_per_key
from newsgauge.operators.reuse import materialise
from newsgauge.sources.merge_table import Combine
from newsgauge.sources.storage import Journal

FILE_ROWS = 1 << 20
# Files are pruned by the pages (fixed-width key ranges) a batch touches; with too many, pruning is skipped.
_PAGE_BITS = 16
_MAX_PAGES = 100_000


def _file_name() -> Column:
    return substring_index("_metadata.file_path", "/", -2).alias("_file")


class KeyedTable:
    """A keyed table at ``path``, empty until its first merge. Rows must be distinct and ``key`` non-null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        file_rows: int = FILE_ROWS,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._key = key
        self._file_rows = file_rows
        self._journal = Journal(spark, f"{path}/_journal")

    def _state(self) -> dict:
        return self._journal.latest() or {"files": {}, "batches": []}

    def _scan(self, relative_paths: Collection[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{name}" for name in relative_paths)
        )

    def live_files(self) -> list[str]:
        """Return the data files in the current snapshot, relative to the table path."""
        return sorted(self._state()["files"])

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._scan(self.live_files())

    def merge(
        self, changes: DataFrame, combine: Combine, batch_id: str | None = None
    ) -> None:
        """Replace the existing rows whose keys appear in ``changes`` with ``combine(matched rows, changes)``.

        The merge is a no-op if ``batch_id`` has already been committed.
        """
        state = self._state()
        if batch_id in state["batches"]:
            return
        files, candidate_files, stale_files = state["files"], [], set()
        if files:
            changes = materialise(changes, "changes")
            candidate_files = self._files_near(changes, files)
        if candidate_files:
            rows, stale_files = self._rewrite(candidate_files, changes, combine)
        else:
            rows = combine(self._scan([]), changes).to(self._schema)
        files = {
            name: key_range
            for name, key_range in files.items()
            if name not in stale_files
        } | self._write(rows)
        self._journal.append(
            {
                "files": files,
                "batches": state["batches"] + [batch_id] * (batch_id is not None),
            }
        )

    def upsert(self, changes: DataFrame, order_by: Sequence[Column]) -> None:
        """Upsert ``changes``, keeping the first existing or new row per key by ``order_by``, a total ordering."""
        self.merge(
            changes,
            lambda existing, new: first_per_key(
                existing.unionByName(new), [self._key], order_by
            ),
        )

    def _files_near(
        self, changes: DataFrame, key_ranges: dict[str, list[int]]
    ) -> list[str]:
        page_rows = (
            changes.select(shiftright(self._key, _PAGE_BITS))
            .distinct()
            .take(_MAX_PAGES)
        )
        pages = sorted(page for (page,) in page_rows)
        if len(pages) == _MAX_PAGES:
            return list(key_ranges)
        return [
            name
            for name, (low, high) in key_ranges.items()
            if bisect_left(pages, low >> _PAGE_BITS)
            < bisect_right(pages, high >> _PAGE_BITS)
        ]

    def _rewrite(
        self, candidate_files: list[str], changes: DataFrame, combine: Combine
    ) -> tuple[DataFrame, set[str]]:
        """Return the rows to write and the files they replace."""
        columns = self._schema.names
        matched = (
            self._scan(candidate_files)
            .select("*", _file_name())
            .join(changes, self._key, "left_semi")
        )
        merged = combine(matched.select(columns), changes).to(self._schema)
        # Rows on both sides are unchanged. The rest are deletes if they have a source file, otherwise inserts.
        grouped = matched.unionByName(merged, allowMissingColumns=True).groupBy(columns)
        row_counts = grouped.agg(
            F.max("_file").alias("_file"), count("*").alias("_sides")
        )
        diff = materialise(row_counts.filter("_sides = 1"), "difference")
        deletes = diff.dropna(subset="_file")
        stale_files = {name for (name,) in deletes.select("_file").distinct().collect()}
        # Stored rows are already distinct, so an anti join avoids the deduplication shuffle of ``subtract``.
        existing = self._scan(stale_files)
        retained = existing.join(
            deletes,
            [existing[name].eqNullSafe(deletes[name]) for name in columns],
            "left_anti",
        )
        return retained.union(diff.filter("_file IS NULL").select(columns)), stale_files

    def _write(self, df: DataFrame) -> dict[str, list[int]]:
        version = f"version-{uuid.uuid4().hex}"
        sorted_df = df.repartitionByRange(self._key).sortWithinPartitions(self._key)
        sorted_df.write.option("maxRecordsPerFile", self._file_rows).parquet(
            f"{self._path}/{version}"
        )
        by_file = self._scan([version]).select(_file_name(), self._key).groupBy("_file")
        return {
            name: [low, high]
            for name, low, high in by_file.agg(
                F.min(self._key), F.max(self._key)
            ).collect()
        }
