"""Run workflow stages in order, tracking progress so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from newsgauge.sources.lake import is_complete
from newsgauge.sources.storage import Journal

_LOG = logging.getLogger(__name__)


class StageTracker:
    """Track the completed stages of the run in ``folder``.

    A stage is skipped only if it completed with the same arguments, its outputs are still complete
    and all preceding stages were also skipped. An exception aborts the run before any later stage.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._journal = Journal(spark, f"{folder}/_stages")
        self._finished = (self._journal.latest() or {"finished": []})["finished"]
        self._position = 0

    def run(
        self,
        job: Callable[..., object],
        outputs: Mapping[str, str],
        **arguments: object,
    ) -> None:
        """Run ``job(spark, **outputs, **arguments)`` as the next stage, unless it has already completed."""
        stage = {
            "job": job.__name__,
            "arguments": {name: str(value) for name, value in arguments.items()},
        }
        preceding = self._finished[: self._position]
        remaining = self._finished[self._position :]
        self._position += 1
        if remaining[:1] == [stage] and all(
            is_complete(self._spark, path) for path in outputs.values()
        ):
            _LOG.info("stage %s is finished already", job.__name__)
            return
        if remaining:
            self._record(preceding)
        job(self._spark, **outputs, **arguments)
        self._record([*preceding, stage])

    def _record(self, finished_stages: list[dict]) -> None:
        self._journal.append({"finished": finished_stages})
        self._finished = finished_stages
