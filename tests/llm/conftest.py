"""Fixtures for the corpus operator tests."""

import pytest


@pytest.fixture
def scattered(spark_conf):
    """Simulate large inputs with tiny Arrow batches, no partition coalescing and no broadcast joins."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
    }
    with spark_conf(settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr("newsgauge.operators.sizing.BROADCAST_LIMIT_BYTES", 0)
        yield
