"""Tests for streaming job output across incremental loads and after crash recovery."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from newsgauge.sources.storage import Journal
from newsgauge.streaming.articles import update_economic_tone, update_theme_counts
from newsgauge.streaming.events import update_event_coverage
from newsgauge.streaming.index import publish_closed_days, update_index_alerts
from tests.support import make_article, assert_rows, make_event, write_rows

DAY = date(2024, 1, 10)


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes rows to a new file in a table's input directory and returns the directory."""

    def write_input_file(table: str, *rows: dict) -> str:
        input_dir = tmp_path / table
        write_rows(input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, rows)
        return str(input_dir)

    return write_input_file


@pytest.fixture
def watched(tmp_path) -> str:
    return write_rows(tmp_path / "watched.parquet", "watched_countries", [("AA",)])


def crash_after_next_merge(monkeypatch) -> None:
    """Fail the job once, after a batch is merged into its table but before the checkpoint is committed."""
    original_append = Journal.append

    def append_and_crash(journal, record):
        original_append(journal, record)
        monkeypatch.undo()
        raise InterruptedError

    monkeypatch.setattr(Journal, "append", append_and_crash)


def test_day_closes_exactly_at_cutoff_and_is_never_revised(
    spark, tmp_path, deliver, watched
):
    cutoff = datetime(2024, 1, 13)

    def publish(*rows: dict):
        return publish_closed_days(
            spark, deliver("news_events", *rows), f"{tmp_path}/job", watched
        )

    early_event = make_event(1, landed_at=datetime(2023, 12, 1))
    on_time_event = make_event(
        2, goldsteinscale="3", landed_at=cutoff - timedelta(microseconds=1)
    )
    unwatched_event = make_event(3, actiongeo_countrycode="ZZ", landed_at=cutoff)
    assert_rows(publish(early_event, on_time_event, unwatched_event), [])
    assert_rows(publish(make_event(4, landed_at=cutoff)), [(DAY, "AA", 2, 2.0, 1.0)])
    assert_rows(
        publish(make_event(5, landed_at=datetime(2034, 1, 1))),
        [(DAY, "AA", 2, 2.0, 1.0)],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/job/late").select("globaleventid"), [(4,), (5,)]
    )


def test_events_for_published_day_are_routed_to_late_table(
    spark, tmp_path, deliver, watched
):
    input_dir = deliver(
        "news_events", make_event(1), make_event(2, landed_at=datetime(2024, 2, 1))
    )
    publish_closed_days(spark, input_dir, f"{tmp_path}/job", watched)
    deliver("news_events", make_event(3, landed_at=datetime(2024, 2, 1)), make_event(4))
    assert_rows(
        publish_closed_days(spark, input_dir, f"{tmp_path}/job", watched),
        [(DAY, "AA", 1, 1.0, 1.0)],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/job/late").select("globaleventid"),
        [(2,), (3,), (4,)],
    )


def test_out_of_order_backlog_is_processed_in_multiple_batches(
    spark, tmp_path, deliver, watched, monkeypatch
):
    for row in (
        make_event(1, landed_at=datetime(2024, 2, 1)),
        make_event(2),
        make_event(3, goldsteinscale="3"),
    ):
        input_dir = deliver("news_events", row)
    crash_after_next_merge(monkeypatch)
    with pytest.raises(StreamingQueryException):
        publish_closed_days(spark, input_dir, f"{tmp_path}/job", watched, batch_bytes=1)
    closed_days_df = publish_closed_days(
        spark, input_dir, f"{tmp_path}/job", watched, batch_bytes=1
    )
    assert_rows(closed_days_df, [(DAY, "AA", 2, 2.0, 1.0)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/job/late").select("globaleventid"), [(1,)]
    )
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]"))) == 3


def test_alert_is_raised_and_then_cleared(spark, tmp_path, deliver, watched):
    rows = [
        (run_id, "goldstein", "AA", DAY, None, actual)
        for run_id, actual in enumerate([-10.0, 10.0])
    ]
    history_path = write_rows(tmp_path / "history.parquet", "stored_predictions", rows)

    def update_alerts(score: str):
        input_dir = deliver("news_events", make_event(goldsteinscale=score))
        return update_index_alerts(
            spark, input_dir, f"{tmp_path}/job", watched, history_path
        )

    assert_rows(update_alerts("-8"), [("AA", DAY, -8.0, -7.0)])
    assert_rows(update_alerts("-10"), [("AA", DAY, -9.0, -7.0)])
    assert_rows(update_alerts("-3"), [])


def test_coverage_counts_citations_that_arrive_before_their_event(
    spark, tmp_path, deliver
):
    articles = [
        make_article(article_date=f"202401{day}", cameoeventids="1,1")
        for day in ("09", "10", "17", "17", "18")
    ]
    input_dirs = deliver("news_events"), deliver("news_articles", *articles)
    assert_rows(update_event_coverage(spark, *input_dirs, f"{tmp_path}/job"), [])
    deliver("news_events", make_event(1), make_event(1))
    assert_rows(
        update_event_coverage(spark, *input_dirs, f"{tmp_path}/job"),
        [(1, DAY, 3, date(2024, 1, 17))],
    )


def test_theme_count_state_is_idempotent_on_batch_replay(
    spark, tmp_path, deliver, monkeypatch
):
    input_dir = deliver("news_articles", make_article(themes="A;A;"))
    crash_after_next_merge(monkeypatch)
    with pytest.raises(StreamingQueryException):
        update_theme_counts(spark, input_dir, f"{tmp_path}/job")
    deliver("news_articles", make_article(themes="A;"))
    assert_rows(
        update_theme_counts(spark, input_dir, f"{tmp_path}/job"), [("A", 3, DAY, DAY)]
    )


def test_stored_tone_sums_are_idempotent_on_batch_replay(
    spark, tmp_path, deliver, watched, monkeypatch
):
    labels_path = write_rows(
        tmp_path / "labels.parquet",
        "theme_labels",
        [("TRADE", "ECONOMIC"), ("STRIKE", "SOCIAL")],
    )
    job_args = (
        deliver("news_articles", make_article(), make_article()),
        f"{tmp_path}/job",
        labels_path,
        watched,
    )
    crash_after_next_merge(monkeypatch)
    with pytest.raises(StreamingQueryException):
        update_economic_tone(spark, *job_args)
    deliver("news_articles", make_article(themes="TRADE;", tone="5,1,1,1"))
    assert_rows(update_economic_tone(spark, *job_args), [("AA", DAY, 3, 1.0)])


def test_small_state_uses_few_partitions_and_preserves_session_conf(
    spark, spark_conf, tmp_path, deliver
):
    with spark_conf({"spark.sql.shuffle.partitions": "2000"}):
        update_theme_counts(
            spark, deliver("news_articles", make_article()), f"{tmp_path}/job"
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    assert 0 < len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) < 100
