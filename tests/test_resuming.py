"""Tests for workflows and incremental loads under interruptions, reruns and out-of-order input."""

import functools
from datetime import date, datetime

import pytest

from newsgauge.plans.articles import workflow as article_workflow
from newsgauge.plans.articles.sql import RECENT_ARTICLES, TOP_COUNTRIES
from newsgauge.plans.events import workflow as event_workflow
from newsgauge.plans.events.index import update_gold_index
from newsgauge.plans.events.redelivery import load_event_deliveries, upsert_events
from newsgauge.plans.events.sql import EVENTS_GOLD_INDEX, EVENTS_SILVER
from newsgauge.settings import AS_OF
from newsgauge.sources.lake import input_path, replace_table
from newsgauge.sources.merge_table import MergeTable
from newsgauge.stages import StageTracker
from tests.support import (
    assert_rows,
    group_by_country,
    make_event,
    rows_of,
    run_sql,
    write_rows,
)


def inject_failure(monkeypatch, module, function_name: str) -> None:
    @functools.wraps(getattr(module, function_name))
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError(function_name)

    monkeypatch.setattr(module, function_name, raise_interrupted)


def test_stages_rerun_from_first_changed_or_incomplete_stage(spark, tmp_path):
    executed_stages = []

    def write(spark, path, rows):
        executed_stages.append(path[-1])
        replace_table(spark.range(rows), path)

    def run_stages(middle_row_count: int) -> str:
        executed_stages.clear()
        tracker = StageTracker(spark, str(tmp_path))
        for name, row_count in zip("abc", (1, middle_row_count, 1)):
            tracker.run(write, {"path": f"{tmp_path}/{name}"}, rows=row_count)
        return "".join(executed_stages)

    assert [run_stages(1), run_stages(1), run_stages(2)] == ["abc", "", "bc"]
    (tmp_path / "c" / "_SUCCESS").unlink()
    assert run_stages(2) == "c"


def test_event_branch_resumes_after_failed_stage(spark, given, tmp_path, monkeypatch):
    paths = (
        input_path(given, "news_events"),
        input_path(given, "watched_countries"),
        str(tmp_path),
    )
    inject_failure(monkeypatch, event_workflow, "publish_forecast")
    with pytest.raises(InterruptedError):
        event_workflow.run_event_branch(spark, *paths)
    assert not (tmp_path / "alerts").exists()
    files_before_resume = set(tmp_path.glob("*/part-*"))
    monkeypatch.undo()
    summary_df = event_workflow.run_event_branch(spark, *paths)
    assert files_before_resume < set(tmp_path.glob("*/part-*"))
    assert_rows(event_workflow.events_workflow(spark, given), rows_of(summary_df))

    def count_alert_days(values, threshold_ratio, date_mask):
        return int(
            (
                date_mask
                & (
                    values
                    < values.mean()
                    - threshold_ratio * (values.mean() - values.min())
                    - 1e-9
                )
            ).sum()
        )

    forecast_counts = {
        country: (
            len(pdf),
            count_alert_days(pdf.y_real, 0.7, pdf.series_date < AS_OF),
            count_alert_days(pdf.y_pred, 0.3, pdf.series_date > AS_OF),
        )
        for country, pdf in group_by_country(
            spark.read.parquet(f"{tmp_path}/predictions"), "series_date"
        ).items()
    }
    silver_counts = rows_of(
        run_sql(
            f"SELECT actiongeo_countrycode, count(*) FROM ({EVENTS_SILVER}) GROUP BY 1",
            given,
        )
    )
    index_counts = dict(
        rows_of(
            run_sql(
                f"SELECT country, count(*) FROM ({EVENTS_GOLD_INDEX}) GROUP BY 1", given
            )
        )
    )
    assert_rows(
        summary_df,
        [
            (
                code,
                count,
                index_counts.get(code, 0),
                *forecast_counts.get(code, (0, 0, 0)),
            )
            for code, count in silver_counts
        ],
    )


def test_article_branch_resumes_after_failed_stage(spark, given, tmp_path, monkeypatch):
    paths = (
        *(
            input_path(given, name)
            for name in ("news_articles", "stop_words", "theme_labels")
        ),
        str(tmp_path),
    )
    inject_failure(monkeypatch, article_workflow, "build_labelled_articles")
    with pytest.raises(InterruptedError):
        article_workflow.run_article_branch(spark, *paths)
    files_before_resume = set(tmp_path.glob("*/part-*"))
    monkeypatch.undo()
    summary_df = article_workflow.run_article_branch(spark, *paths)
    assert files_before_resume < set(tmp_path.glob("*/part-*"))
    reference_sql = f"""
        SELECT country, count(*), sum(len(theme_list))::BIGINT, count(DISTINCT article_date) FROM ({RECENT_ARTICLES})
        WHERE polarity < 50 AND themes <> '' AND country IN (SELECT country FROM ({TOP_COUNTRIES})) GROUP BY 1"""
    assert_rows(
        summary_df.drop("prediction_rows", "test_rmse"),
        rows_of(run_sql(reference_sql, given)),
    )
    assert_rows(
        article_workflow.articles_workflow(spark, given).drop("test_rmse"),
        rows_of(summary_df.drop("test_rmse")),
    )
    outcomes_df = summary_df.selectExpr(
        "series_days > 100", "prediction_rows > 0", "test_rmse IS NOT NULL"
    ).distinct()
    assert_rows(outcomes_df, [(True, True, True), (False, False, False)])


def test_incremental_index_processes_each_file_exactly_once(spark, tmp_path):
    countries_path = write_rows(
        tmp_path / "watched.parquet", "watched_countries", [("AA",)]
    )
    paths = (f"{tmp_path}/events", countries_path, f"{tmp_path}/index")
    write_rows(tmp_path / "events" / "early.parquet", "news_events", [make_event()])
    assert_rows(
        update_gold_index(spark, *paths),
        [(date(2024, 1, 10), "AA", 1.0, 1.0, 1, 1, date(2024, 1, 1))],
    )
    same_month_event = make_event(landed_at=datetime(2024, 1, 20))
    late_event = make_event(
        goldsteinscale="7",
        nummentions="2",
        landed_at=datetime(2024, 3, 1, microsecond=5),
    )
    write_rows(
        tmp_path / "events" / "later.parquet",
        "news_events",
        [same_month_event, late_event],
    )
    for _ in range(2):
        assert_rows(
            update_gold_index(spark, *paths),
            [(date(2024, 1, 10), "AA", 4.0, 1.0, 4, 2, date(2024, 3, 1))],
        )


def test_incremental_index_matches_full_rebuild_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch
):
    countries_path = write_rows(
        tmp_path / "watched.parquet", "watched_countries", [("AA",)]
    )

    def update_index(table_name: str = "index"):
        return update_gold_index(
            spark, f"{tmp_path}/the events", countries_path, f"{tmp_path}/{table_name}"
        )

    def write_events(file_name: str, *rows: dict) -> None:
        write_rows(tmp_path / "the events" / file_name, "news_events", rows)

    write_events("first.parquet", make_event())
    update_index()
    write_events("same time.parquet", make_event(goldsteinscale="9", nummentions="5"))
    write_events(
        "earlier.parquet", make_event(nummentions="2", landed_at=datetime(2023, 12, 1))
    )
    original_merge = MergeTable.merge

    def fail_after_merge(*args):
        original_merge(*args)
        raise InterruptedError

    monkeypatch.setattr(MergeTable, "merge", fail_after_merge)
    with pytest.raises(InterruptedError):
        update_index()
    monkeypatch.undo()
    write_events(
        "meanwhile.parquet",
        make_event(nummentions="2", landed_at=datetime(2023, 12, 1)),
    )
    for table_name in ("index", "rebuilt"):
        assert_rows(
            update_index(table_name),
            [(date(2024, 1, 10), "AA", 5.0, 1.0, 10, 2, date(2024, 1, 1))],
        )
    write_events("same time.parquet", make_event(), make_event())
    assert_rows(
        update_index(), [(date(2024, 1, 10), "AA", 1.0, 1.0, 7, 2, date(2024, 1, 1))]
    )


@pytest.fixture
def deliveries(tmp_path) -> list[str]:
    """Return out-of-order delivery paths: a file's redelivery, its original plus another file, then the redelivery again."""
    redelivered_event = make_event(1, nummentions="2", landed_at=datetime(2024, 1, 15))
    redelivery_path = write_rows(
        tmp_path / "second.parquet",
        "news_events",
        [redelivered_event, redelivered_event],
    )
    original_rows = [
        make_event(1, nummentions="9"),
        make_event(2),
        make_event(3, dateadded="20240109"),
    ]
    return [
        redelivery_path,
        write_rows(tmp_path / "first.parquet", "news_events", original_rows),
        redelivery_path,
    ]


def test_older_delivery_does_not_overwrite_newer_delivery(spark, tmp_path, deliveries):
    for path in deliveries:
        stored_df = load_event_deliveries(spark, path, f"{tmp_path}/table")
    assert_rows(
        stored_df.select("globaleventid", "nummentions"), [(1, "2"), (1, "2"), (3, "1")]
    )


def test_upsert_keeps_latest_event_version(spark, tmp_path, deliveries):
    for path in deliveries:
        stored_df = upsert_events(spark, path, f"{tmp_path}/table")
    assert_rows(stored_df.select("globaleventid", "mentions"), [(1, 2), (2, 1), (3, 1)])
