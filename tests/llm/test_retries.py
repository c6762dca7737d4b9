"""Test that results are unchanged when Python tasks fail after producing their output and are retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from newsgauge.llm.queries import (
    near_copies,
    packed_pieces,
    repeated_passages,
    stored_tokens,
)
from newsgauge.session import build_session
from tests.support import assert_rows, get_test_data_dir, rows_of

QUERIES = (stored_tokens, packed_pieces, near_copies, repeated_passages)


def results_after_retries(data_dir: str, shared_folder: str) -> list[list[tuple]]:
    """Run the queries in a new session that allows one retry, failing each mapInArrow task's first attempt."""
    original_map_in_arrow = DataFrame.mapInArrow

    def map_and_fail_once(df, func, schema):
        def fail_once(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError

        return original_map_in_arrow(df, fail_once, schema)

    conf = {"spark.sql.shuffle.partitions": "3", "spark.checkpoint.dir": shared_folder}
    with build_session(
        "local[3,2]", conf
    ) as spark, pytest.MonkeyPatch.context() as patch:
        spark.sparkContext.setLogLevel("OFF")
        patch.setattr(DataFrame, "mapInArrow", map_and_fail_once)
        return [rows_of(query(spark, data_dir)) for query in QUERIES]


def test_task_retries_do_not_change_results(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.001")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_results = pool.submit(
            results_after_retries, data_dir, str(tmp_path)
        ).result()
    for query, rows in zip(QUERIES, retry_results):
        assert_rows(query(spark, data_dir), rows)
    first_ids = [shard.name.split("-")[0] for shard in tmp_path.rglob("*.dac")]
    assert len(first_ids) == 2 * len(set(first_ids)) > 0
