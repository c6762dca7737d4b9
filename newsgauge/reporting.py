"""Helpers for writing reports alongside a job's output."""

import logging

from pyspark.sql import DataFrame, SparkSession

from newsgauge.sources.lake import replace_table
from newsgauge.sources.storage import new_work_folder

_LOG = logging.getLogger(__name__)


def report_folder(spark: SparkSession, report_path: str | None) -> str:
    """Return ``report_path`` if set, otherwise a new work folder."""
    return report_path or new_work_folder(spark, "report")


def store_report(title: str, report: DataFrame, report_path: str | None) -> None:
    """Overwrite the table in ``report_folder`` with the full report and log its path."""
    path = report_folder(report.sparkSession, report_path)
    replace_table(report, path)
    _LOG.info("%s: see %s", title, path)
