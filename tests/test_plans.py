"""Tests for physical plans: scans, column pruning, predicate pushdown and shuffles."""

import re
from datetime import date

import pytest

from newsgauge.cli import discover_commands
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, spark_conf, given):
    def get_plan(name: str, **kwargs: object) -> str:
        with spark_conf({"spark.sql.maxMetadataStringLength": "5000"}):
            return physical_plan(discover_commands()[name](spark, given, **kwargs))

    return get_plan


def test_index_prunes_columns_and_aggregates_before_shuffle(plan_of):
    plan = plan_of("index_of_feed")
    columns = (
        "sqldate",
        "goldsteinscale",
        "nummentions",
        "avgtone",
        "actiongeo_countrycode",
    )
    assert (
        f"ReadSchema: struct<{','.join(f'{name}:string' for name in columns)}>" in plan
    )
    assert "GreaterThan(sqldate,20230813)" in plan
    assert "partial_sum" in plan
    assert plan.count("RLIKE") == 4


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("events_complete", 0),
        ("event_descriptions", 0),
        ("articles_parsed", 0),
        ("index_of_feed", 1),
        ("themes_of_feed", 1),
        ("goldstein_features", 2),
        ("forecast_inputs_tail", 2),
        ("index_autocorrelation", 2),
        ("article_event_links", 2),
    ],
)
def test_queries_stay_in_jvm_and_reuse_partitioning(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_event_versions_are_partially_deduplicated_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("article_event_links"))


def test_dashboard_filters_are_pushed_down(plan_of):
    assert "GreaterThanOrEqual(pred_date,2024-08-19)" in plan_of("last_week_map")
    assert "GreaterThan(pred_date,2024-08-25)" in plan_of("future_alerts")


def test_country_and_day_filters_are_pushed_down(plan_of):
    plan = plan_of("events_complete", actor_country="XZE", day=date(2024, 8, 5))
    assert "EqualTo(actor1countrycode,XZE), EqualTo(sqldate,20240805)" in plan


@pytest.mark.parametrize(
    "name", ["article_label_shares", "economic_tone_daily", "label_event_impact"]
)
def test_labelling_does_not_shuffle_articles(plan_of, name):
    shuffle_keys = set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"hashpartitioning\((.*?)\)", plan_of(name)))
        )
    )
    assert shuffle_keys <= {
        "country",
        "article_date",
        "globaleventid",
        "cluster_name",
        "_groupingexpression",
    }


def test_theme_forest_prediction_does_not_shuffle_by_row_id(plan_of):
    assert "row_id" not in "".join(
        re.findall(r"Exchange .*", plan_of("theme_model_assessment"))
    )
