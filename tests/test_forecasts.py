"""Tests for the per-country stability and tone models: row coverage, inputs and accuracy."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from newsgauge.operators.sizing import create_small_frame
from newsgauge.plans.articles.economic_tone import (
    predict_daily_tone,
    publish_tone_predictions,
    tone_prediction,
    tone_prediction_report,
)
from newsgauge.plans.articles.sql import TONE_FEATURES
from newsgauge.plans.events.features import HISTORY_FEATURES
from newsgauge.plans.events.model_selection import calendar_encoding_comparison
from newsgauge.plans.events.sql import EVENTS_GOLD_INDEX, GOLDSTEIN_FEATURES
from tests.support import (
    assert_rows,
    group_by_country,
    format_feed_date,
    create_data_dir,
    make_event,
    run_sql,
)

HISTORY = list(HISTORY_FEATURES)


@pytest.fixture(scope="module")
def features(given) -> dict[str, pd.DataFrame]:
    return group_by_country(run_sql(GOLDSTEIN_FEATURES, given), "event_date")


def make_seasonal_index(country: str, num_days: int, scale: float = 1.0) -> list[tuple]:
    """Generate a daily index series with weekly seasonality and a small amount of Gaussian noise."""
    values = scale * (
        np.sin(np.arange(num_days) * math.tau / 7)
        + np.random.default_rng(num_days).normal(0, 0.1, num_days)
    )
    return [
        (date(2024, 1, 1) + timedelta(day), country, value, -value)
        for day, value in enumerate(values.tolist())
    ]


def get_countries_with_min_rows(
    features: dict[str, pd.DataFrame], min_rows: int
) -> set[str]:
    return {
        country
        for country, country_pdf in features.items()
        if len(country_pdf) >= min_rows
    }


def assert_beats_mean_baseline(predictions_pdf: pd.DataFrame) -> None:
    train_pdf = predictions_pdf[predictions_pdf.split == "train"]
    assert predictions_pdf.y_pred.between(
        train_pdf.y_real.min(), train_pdf.y_real.max()
    ).all()
    if len(train_pdf) >= 100:
        assert (
            (train_pdf.y_pred - train_pdf.y_real) ** 2
        ).mean() < 0.9 * train_pdf.y_real.var(ddof=0)


def assert_report_matches_predictions(
    report_df: DataFrame, predictions: dict[str, pd.DataFrame]
) -> None:
    """Assert that the RMSEs reported by a second run match those of the first run's predictions."""
    expected = []
    for country, country_pdf in predictions.items():
        rmse = ((country_pdf.y_pred - country_pdf.y_real) ** 2).groupby(
            country_pdf.split
        ).mean() ** 0.5
        expected.append((country, "fitted", rmse["train"], rmse["test"]))
    assert_rows(
        report_df.where("status != 'skipped'").select(
            "country", "status", "train_rmse", "test_rmse"
        ),
        expected,
    )
    assert report_df.count() > len(expected)


def assert_forecast_horizon(
    forecast_dates: pd.Series, history_pdf: pd.DataFrame
) -> None:
    assert list(forecast_dates) == [
        history_pdf.event_date.iloc[-1] + timedelta(step) for step in range(1, 31)
    ]


@pytest.mark.parametrize("query", [calendar_encoding_comparison])
def test_query_reports_per_country_fit_failures(spark, tmp_path, query):
    rows = make_seasonal_index("AA", 60) + make_seasonal_index("CC", 60, 1e200)
    events = [
        make_event(
            sqldate=format_feed_date(d),
            actiongeo_countrycode=code,
            goldsteinscale=str(x),
        )
        for d, code, x, _ in rows
    ]
    data_dir = create_data_dir(
        tmp_path, news_events=events, watched_countries=[("AA",), ("CC",)]
    )
    assert_rows(
        query(spark, data_dir, f"{tmp_path}/report").select("country").distinct(),
        [("AA",)],
    )
    report_df = (
        spark.read.parquet(f"{tmp_path}/report")
        .selectExpr("country", "status", "failure IS NOT NULL")
        .distinct()
    )
    assert_rows(report_df, [("AA", "fitted", False), ("CC", "failed", True)])


def test_both_calendar_encodings_are_evaluated(spark, given, features):
    result = group_by_country(calendar_encoding_comparison(spark, given), "encoding")
    assert set(result) == get_countries_with_min_rows(features, 2)
    for country, country_pdf in result.items():
        y_train, y_test = (
            features[country].goldstein_wa[features[country].split == split]
            for split in ("train", "test")
        )
        expected_stats = [
            len(y_train),
            len(y_test),
            y_train.var(ddof=0),
            ((y_test - y_train.mean()) ** 2).mean(),
        ]
        assert list(country_pdf.encoding) == ["cyclic", "plain"]
        assert np.allclose(
            country_pdf[["train_rows", "test_rows", "train_variance", "baseline_mse"]],
            expected_stats,
        )
        assert (country_pdf.test_mse >= 0).all()
        assert (
            len(y_train) < 100
            or (country_pdf.train_mse <= country_pdf.train_variance / 2).all()
        )


def test_tone_is_predicted_for_every_feature_row(spark, given):
    expected = group_by_country(run_sql(TONE_FEATURES, given), "article_date")
    result = group_by_country(tone_prediction(spark, given), "article_date")
    assert set(result) == get_countries_with_min_rows(expected, 2)
    assert (pd.concat(result).split == "train").mean() == pytest.approx(0.8, abs=0.05)
    for country, country_pdf in result.items():
        assert np.allclose(country_pdf.y_real, expected[country].economic_tone)
        assert_beats_mean_baseline(country_pdf)
    assert_report_matches_predictions(tone_prediction_report(spark, given), result)


def test_every_modelled_tone_series_has_train_and_test_rows(spark):
    # The series is long enough to be modelled, but only two days have all their lag features.
    daily_tones = [
        (date(2024, 1, 1) + timedelta(day), float(day) if day < 32 else None)
        for day in range(101)
    ]
    rows = [(f"C{i}", *row) for i in range(20) for row in daily_tones] + [
        ("SHORT", *row) for row in daily_tones[:100]
    ]
    predictions_df = predict_daily_tone(
        create_small_frame(
            spark, rows, "country string, article_date date, economic_tone double"
        )
    )
    expected = [(f"C{i}", split) for i in range(20) for split in ("train", "test")]
    assert_rows(predictions_df.select("country", "split"), expected)


def test_tone_prediction_raises_if_labelled_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="labelled"):
        publish_tone_predictions(
            spark,
            f"{tmp_path}/labelled",
            f"{tmp_path}/predictions",
            f"{tmp_path}/report",
        )
