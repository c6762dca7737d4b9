"""Tests for large-input code paths, with the size thresholds lowered so that small tables exercise them."""

import pytest

from newsgauge.cli import discover_commands
from newsgauge.operators import sizing
from newsgauge.plans.articles.sql import (
    ARTICLES_THEME_SILVER,
    LABELLED_ARTICLES_WITHOUT_IDS,
)
from newsgauge.plans.articles.theme_flags import build_theme_silver, get_flag_themes
from newsgauge.plans.events.sql import (
    EVENT_DESCRIPTION_TFIDF,
    EVENTS_FILE_OVERWRITE,
    EVENTS_GOLD_INDEX,
)
from newsgauge.plans.linking.sql import ALERT_DAY_THEMES
from newsgauge.plans.serving.sql import SERIES_WITH_THRESHOLDS
from newsgauge.sources.lake import read_table
from newsgauge.streaming.sql import STREAM_CLOSED_DAYS, STREAM_ECONOMIC_TONE
from tests.support import make_article, assert_same_table, run_sql, write_rows

CASES = {
    "alert_day_themes": ALERT_DAY_THEMES,
    "articles_labelled": LABELLED_ARTICLES_WITHOUT_IDS,
    "articles_theme_silver": ARTICLES_THEME_SILVER,
    "event_description_tfidf": EVENT_DESCRIPTION_TFIDF,
    "events_file_overwrite": EVENTS_FILE_OVERWRITE,
    "events_gold_index": EVENTS_GOLD_INDEX,
    "series_with_thresholds": SERIES_WITH_THRESHOLDS,
    "stream_closed_days": STREAM_CLOSED_DAYS,
    "stream_economic_tone": STREAM_ECONOMIC_TONE,
}


@pytest.fixture(autouse=True)
def everything_is_large(monkeypatch, spark_conf):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 0)
    with spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("name", CASES)
def test_shuffle_joins_match_reference_sql(spark, awkward, name):
    result_df = discover_commands()[name](spark, awkward).drop("article_id")
    assert_same_table(result_df.toArrow(), run_sql(CASES[name], awkward))


def test_partitioned_flag_table_preserves_theme_names(spark, tmp_path):
    articles_path = write_rows(
        tmp_path / "articles.parquet", "news_articles", [make_article(themes="B;B;A;")]
    )
    build_theme_silver(spark, articles_path, f"{tmp_path}/counts", f"{tmp_path}/flags")
    assert (tmp_path / "flags" / "partition_month=202401").is_dir()
    assert get_flag_themes(read_table(spark, f"{tmp_path}/flags")) == ["B", "A"]
