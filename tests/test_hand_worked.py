"""Test queries on small synthetic inputs against hand-computed results, independently of the reference SQL."""

from datetime import date, datetime
from math import hypot, inf, log, nan, sqrt

import pytest

from newsgauge.cli import discover_commands
from tests.support import (
    make_article,
    assert_rows,
    create_data_dir,
    make_event,
    rows_of,
)


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_commands()[name](
        spark, create_data_dir(tmp_path, **tables)
    )


def test_event_correlations(run):
    measures = [("1", "2", "1", "3"), ("2", "4", "3", "2"), ("3", "6", "2", "1")]
    events = [
        make_event(goldsteinscale=g, nummentions=m, numsources=s, avgtone=t)
        for g, m, s, t in measures
    ]
    result = run("event_correlations", news_events=[*events, make_event(avgtone="n/a")])
    assert result.count() == 25
    expected = {
        "goldsteinscale": 1.0,
        "nummentions": 1.0,
        "numsources": 0.5,
        "numarticles": None,
        "avgtone": -1.0,
    }
    assert_rows(
        result.filter("column_b = 'goldsteinscale'").drop("column_b"),
        [(*pair, 3) for pair in expected.items()],
    )


def make_coded_events() -> list[dict]:
    """Build complete events (code '10' twice, '010' and '100' to '119' once each) plus two incomplete events."""
    codes = ["10", "10", "010", *map(str, range(100, 120))]
    complete_events = [
        make_event(event_id, eventcode=code, eventrootcode=code)
        for event_id, code in enumerate(codes)
    ]
    return [
        *complete_events,
        make_event(90, eventcode="010", actor1name=""),
        make_event(91, eventcode="119", actor1name=None),
    ]


def test_event_value_counts(run):
    ranked_codes = [
        ("10", 2, 1),
        ("010", 1, 2),
        *((str(97 + rank), 1, rank) for rank in range(3, 23)),
    ]
    expected = [
        *(("eventcode", *row) for row in ranked_codes[:20]),
        *(("eventrootcode", *row) for row in ranked_codes),
    ]
    assert_rows(
        run("event_value_counts", news_events=make_coded_events()),
        [("actor1countrycode", "XAA", 23, 1), *expected],
    )


def test_events_in_top_codes(run):
    expected = [
        (0, "10", 1),
        (1, "10", 1),
        (2, "010", 2),
        (90, "010", 2),
        *((n, str(97 + n), n) for n in range(3, 21)),
    ]
    assert_rows(
        run("events_in_top_codes", news_events=make_coded_events()).drop("sqldate"),
        expected,
    )


def test_instability_index(run):
    events = [
        *[make_event(goldsteinscale="-4", numarticles="3")] * 2,
        make_event(goldsteinscale="8", numarticles="2"),
    ]
    result = run(
        "instability_index",
        news_events=[*events, make_event(actor1countrycode="xaa", numarticles="0")],
    )
    assert_rows(result, [("XAA", day(10), 3, 8, -1.0), ("xaa", day(10), 1, 0, None)])


def test_events_typed_validation(run):
    events = [
        make_event(
            sqldate="20240231", monthyear="202413", nummentions=" +7 ", avgtone="NaN"
        ),
        make_event(sqldate="", nummentions="2147483648", avgtone="-1e2"),
        make_event(sqldate=None, nummentions="1.0", avgtone="1,5"),
    ]
    counts = {
        name: tuple(rest)
        for name, *rest in rows_of(run("events_typed_validation", news_events=events))
    }
    expected = {
        "sqldate": (2, 1, 0),
        "monthyear": (0, 1, 2),
        "nummentions": (0, 2, 1),
        "avgtone": (0, 2, 1),
    }
    assert len(counts) == 21
    assert {
        **expected,
        "event_year": (3, 0, 0),
        "dateadded": (0, 0, 3),
    }.items() <= counts.items()


def test_event_null_profile(run):
    result = run(
        "event_null_profile",
        news_events=[make_event(actor1name=name) for name in ("A", "a", " ", "", None)],
    )
    profile = {name: tuple(rest) for name, *rest in rows_of(result)}
    expected = {
        "actor1name": (5, 2, 40.0, 4),
        "globaleventid": (5, 0, 0.0, 1),
        "sourceurl": (5, 5, 100.0, 1),
    }
    assert len(profile) == 58
    assert expected.items() <= profile.items()


def test_feed_delivery_report(run):
    redelivered_at = datetime(2024, 1, 14)
    late_arrival_at = datetime(2024, 1, 16)
    events = [
        make_event(1),
        make_event(1, landed_at=redelivered_at),
        make_event(2, sqldate="20240103"),
        make_event(3, dateadded="soon"),
    ]
    result = run(
        "feed_delivery_report",
        news_events=[
            *events,
            make_event(4, dateadded="20240112", landed_at=late_arrival_at),
        ],
    )
    assert_rows(
        result,
        [
            (day(10), 3, 2, 2, 0, 1, 7),
            (day(11), 0, 0, 0, None, 0, 0),
            (day(12), 1, 1, 1, 3, 1, 2),
        ],
    )


LABELS = [("TRADE", "ECONOMIC"), ("STRIKE", "SOCIAL"), ("VOTE", "POLITICAL")]


def test_article_label_shares(run):
    articles = [
        make_article(themes="TRADE;VOTE;trade;TRADE;STRIKE"),
        make_article(themes="OTHER;"),
        make_article(themes=""),
    ]
    articles += [
        make_article(themes="TRADE;", tone="x,1,1,1"),
        make_article(tone="1,1,1,50"),
    ]
    assert_rows(
        run("article_label_shares", news_articles=articles, theme_labels=LABELS).drop(
            "article_date", "country"
        ),
        [
            (-2.0, 4, 25.0, 25.0, 50.0, -1.0),
            (-2.0, 0, None, None, None, None),
            (None, 1, 0.0, 0.0, 100.0, None),
        ],
    )


def test_frequent_country_shares(run):
    high_volume_rows = [
        make_article("AA", themes=theme)
        for theme in ["TRADE"] * 600 + ["VOTE"] * 200 + ["OTHER"] * 200
    ]
    low_volume_rows = [make_article("CC")] * 999 + [make_article("BB", themes="VOTE")]
    assert_rows(
        run(
            "frequent_country_shares",
            news_articles=high_volume_rows + low_volume_rows,
            theme_labels=LABELS,
        ),
        [
            ("frequent", ["AA"], 1000, 0.0, 25.0, 75.0),
            ("thin", ["BB", "CC"], 1000, 49.95, 0.1, 49.95),
        ],
    )


def test_theme_tfidf(run):
    articles = [make_article(themes="OIL_OIL_PRICE;THE_OIL;X;THE_OIL;")]
    oil_tfidf = 2 * (log(4 / 3) + 1)
    price_tfidf = log(4 / 2) + 1
    weights = [
        ("OIL_OIL_PRICE", term, tfidf / hypot(oil_tfidf, price_tfidf))
        for term, tfidf in (("oil", oil_tfidf), ("price", price_tfidf))
    ]
    assert_rows(
        run("theme_tfidf", news_articles=articles, stop_words=[("the",)]),
        [*weights, ("THE_OIL", "oil", 1.0)],
    )


def test_event_description_tfidf(run):
    events = [make_event(eventcode=code) for code in ("010", "010", "020", "10")]
    codes = [("010", "Make a  statement!"), ("020", "MAKE the 2")]
    statement_tfidf = log(4 / 3) + 1
    l2_norm = hypot(1, statement_tfidf)
    assert_rows(
        run(
            "event_description_tfidf",
            news_events=events,
            event_codes=codes,
            stop_words=[("the",)],
        ),
        [
            ("010", "make", 3, 1 / l2_norm),
            ("010", "statement", 2, statement_tfidf / l2_norm),
            ("020", "make", 3, 1.0),
        ],
    )


def test_map_snapshot(run):
    observed_date = date(2024, 7, 30)
    forecast_date = date(2024, 9, 20)
    predictions = [
        (1, "goldstein", "AA", observed_date, 9.0, 1.0),
        (2, "goldstein", "AA", observed_date, 9.0, 2.0),
    ]
    predictions += [
        (3, "goldstein", "AA", observed_date, 9.0, nan),
        (4, "tone", "AA", observed_date, 9.0, 4.0),
    ]
    predictions += [(1, "goldstein", "BB", forecast_date, 5.0, None)] * 2
    result = run(
        "map_snapshot",
        stored_predictions=predictions,
        country_codes=[(2, "AA", "NEW", "A"), (1, "AA", "OLD", "A")],
    )
    assert_rows(
        result, [("real", "AA", "NEW", 2, 2.0), ("predicted", "BB", None, 1, 5.0)]
    )


def test_series_bounds(run):
    values = [
        (1, 1, 1.0, 7.0),
        (1, 2, 3.0, 8.0),
        (2, 2, 8.0, 9.0),
        (3, 2, inf, nan),
        (3, 5, None, None),
    ]
    predictions = [
        (run_id, "tone", "AA", day(day_of_month), *rest)
        for run_id, day_of_month, *rest in values
    ]
    result = run("series_bounds", stored_predictions=predictions)
    assert_rows(result, [("tone", "AA", day(1), day(5), day(2), 9.0, 4.0, 1.0, 2.5)])


def test_country_name_lookup(run):
    codes = [
        (1, "AA", "-", "Old Name"),
        (2, "BB", "-", "élan"),
        (3, "AA", "-", "ÉLAN"),
        (4, "CC", "-", "Elan"),
    ]
    predictions = [
        (n, indicator, "AA", day(1 + n // 2), 0.0, 0.0)
        for n, indicator in enumerate([*["goldstein"] * 3, "tone", "tone"])
    ]
    result = run(
        "country_name_lookup", country_codes=codes, stored_predictions=predictions
    )
    assert_rows(result, [("élan", "AA", 3, 2), ("elan", "CC", 0, 0)])


def test_prediction_errors(run):
    values = [
        (1, 1, 1.0, 0.0),
        (1, 1, 1.0, 0.0),
        (1, 2, 1.0, 4.0),
        (1, 3, 1.0, nan),
        (2, 1, 3.0, 1.0),
    ]
    predictions = [
        (run_id, "tone", "AA", day(day_of_month), *rest)
        for run_id, day_of_month, *rest in values
    ]
    result = run("prediction_errors", stored_predictions=predictions).drop(
        "indicator_name", "country"
    )
    assert_rows(result, [(1, 2, 5.0, sqrt(5), 2.0, -0.25), (2, 1, 4.0, 2.0, 2.0, None)])


def test_alert_track_record(run):
    # Run 1 has an observed value for day 1. Its predictions have mean 0 and minimum -10, so its alert threshold is -3.
    values = [
        (1, 1, 10.0, 0.0),
        *[(1, 2, -10.0, None)] * 2,
        (1, 3, -5.0, nan),
        (1, 4, 3.0, None),
        (1, 5, 2.0, None),
    ]
    values += [
        (0, 5, None, -9.0),
        (2, 2, None, 5.0),
        (3, 2, None, -4.0),
        (2, 3, None, -3.0),
        (2, 4, None, -6.0),
    ]
    predictions = [
        (run_id, "goldstein", "AA", day(day_of_month), *rest)
        for run_id, day_of_month, *rest in values
    ]
    assert_rows(
        run("alert_track_record", stored_predictions=predictions).drop("country"),
        [
            (1, 1, -6.0, 6.0, 1, 0, 0),
            (2, 1, -2.0, 2.0, 0, 1, 0),
            (3, 1, 9.0, 9.0, 0, 0, 1),
        ],
    )


def test_article_event_links(run):
    articles = [
        make_article(cameoeventids="1,1,x,2"),
        make_article(article_date="20240112", tone="6", cameoeventids="1"),
    ]
    events = [
        make_event(1),
        make_event(
            1, avgtone="5", actiongeo_countrycode="BB", landed_at=datetime(2024, 2, 1)
        ),
        make_event(3),
    ]
    assert_rows(
        run("article_event_links", news_articles=articles, news_events=events),
        [
            (1, 2, day(10), day(12), 2.0, True, "BB", 5.0),
            (2, 1, day(10), day(10), -2.0, False, None, None),
        ],
    )


def test_label_event_impact(run):
    articles = [
        make_article(cameoeventids="1,1"),
        *[make_article(themes="TRADE;TRADE;", cameoeventids="1,2,3")] * 2,
    ]
    events = [
        make_event(1, goldsteinscale="2"),
        make_event(2, goldsteinscale="6", nummentions="3"),
        make_event(3, nummentions=""),
    ]
    result = run(
        "label_event_impact",
        news_articles=articles,
        news_events=events,
        theme_labels=LABELS,
    )
    assert_rows(
        result, [("AA", day(1), "ECONOMIC", 2, 5.0), ("AA", day(1), "SOCIAL", 1, 2.0)]
    )


def test_country_indicator_panel(run):
    result = run(
        "country_indicator_panel",
        news_events=[
            make_event(goldsteinscale="3"),
            make_event(sqldate="20240111", nummentions="0"),
        ],
        news_articles=[make_article(), make_article("BB", themes="OTHER;")],
        watched_countries=[("AA",)],
        theme_labels=LABELS,
        country_codes=[(1, "AA", "-", "Aland")],
    )
    expected = [
        ("AA", day(10), "Aland", "both", 3.0, 1.0, -1.0),
        ("AA", day(11), "Aland", "events", None, None, None),
    ]
    assert_rows(
        result,
        [*expected, ("BB", day(10), "Unknown Country", "articles", None, None, None)],
    )


def test_alert_day_themes(run):
    # The mean is 0 and the minimum is -10, so only the day below the -7 threshold triggers an alert.
    events = [
        make_event(sqldate=f"2024011{n}", goldsteinscale=score)
        for n, score in enumerate(["-10", "-7", "8", "9"])
    ]
    articles = [
        make_article(themes="E;E;E;D;C;B;A;TRADE;"),
        make_article(themes="TRADE;", tone="1,1,1,99"),
    ]
    tables = {
        "news_articles": [*articles, make_article(article_date="20240111")],
        "theme_labels": LABELS,
    }
    ranked_themes = [
        (1, "TRADE", "ECONOMIC", 2),
        *((rank, theme, None, 1) for rank, theme in enumerate("ABCD", 2)),
    ]
    result = run(
        "alert_day_themes", news_events=events, watched_countries=[("AA",)], **tables
    )
    assert_rows(result, [("AA", day(10), *row, -10.0) for row in ranked_themes])
