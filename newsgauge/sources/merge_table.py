"""A Parquet table that takes merges, for jobs that update stored rows instead of rebuilding them.

A merge writes the partitions that it changes to a new folder and then records, in one small file,
where each partition now lies. Readers see the old table until that record appears, so a job can
stop at any moment. Superseded folders are never removed here; ``live_folders`` names those in use.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from newsgauge.operators.ranking import first_per_key
from newsgauge.sources.storage import Journal, child_names

_PART = "part"
_DEFAULT_PARTITION = "all"

Combine = Callable[[DataFrame, DataFrame], DataFrame]


class MergeTable:
    """A mergeable table at ``path``, empty until its first merge.

    ``partition_expr`` must map a row's key to a bounded set of non-null integers. If it is given, a
    merge reads and rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._partition = partition_expr
        self._journal = Journal(spark, f"{path}/_journal")

    def _state(self) -> dict:
        return self._journal.latest() or {"folders": {}, "batches": []}

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self._schema
            )
            return self._spark.range(1).selectExpr(*null_exprs).filter("false")
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{name}" for name in folders)
        )

    def live_folders(self) -> list[str]:
        """Return the data folders in the current snapshot, relative to the table path."""
        return sorted(self._state()["folders"].values())

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._scan(self.live_folders())

    def clear(self) -> None:
        """Truncate the table and reset its committed batch IDs."""
        if self._state() != (empty_state := {"folders": {}, "batches": []}):
            self._journal.append(empty_state)

    def merge(
        self, changes: DataFrame, combine: Combine, batch_id: str | None = None
    ) -> None:
        """Write and commit ``combine(existing rows, changes)``.

        ``batch_id`` is committed together with the data, and merging an already committed ID is a
        no-op. This makes non-idempotent merges, such as running sums, safe to retry.
        """
        state = self._state()
        if batch_id in state["batches"]:
            return
        folders = state["folders"]
        affected_partitions = set(folders)
        if self._partition is not None and folders:
            affected_partitions &= {
                str(part)
                for (part,) in changes.select(self._partition).distinct().collect()
            }
        existing = self._scan(
            [folders.pop(part) for part in sorted(affected_partitions)]
        )
        folders |= self._write_version(combine(existing, changes).to(self._schema))
        batch_ids = (
            state["batches"] if batch_id is None else [*state["batches"], batch_id]
        )
        self._journal.append({"folders": folders, "batches": batch_ids})

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column] = (),
        keep: Column | None = None,
    ) -> None:
        """Upsert ``changes``, keeping the first row per key by ``order_by`` and preferring new rows on ties.

        A key is deleted if its selected row does not satisfy the ``keep`` predicate.
        """

        def combine(existing: DataFrame, new: DataFrame) -> DataFrame:
            unioned = existing.withColumn("is_new", lit(False)).unionByName(
                new.withColumn("is_new", lit(True))
            )
            deduplicated = first_per_key(unioned, keys, [*order_by, desc("is_new")])
            return deduplicated if keep is None else deduplicated.filter(keep)

        self.merge(changes, combine)

    def _write_version(self, df: DataFrame) -> dict[str, str]:
        version = f"version-{uuid.uuid4().hex}"
        folder = f"{self._path}/{version}"
        if self._partition is None:
            df.write.parquet(folder)
            return {_DEFAULT_PARTITION: version}
        df.withColumn(_PART, self._partition).hint("rebalance", _PART).write.parquet(
            folder, partitionBy=_PART
        )
        partition_folders = [
            name
            for name in child_names(self._spark, folder)
            if name.startswith(f"{_PART}=")
        ]
        return {
            name.removeprefix(f"{_PART}="): f"{version}/{name}"
            for name in partition_folders
        }
