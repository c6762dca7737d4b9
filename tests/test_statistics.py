"""Tests for model fits and estimates with no SQL equivalent, checked against brute-force results or error bounds."""

from datetime import date, timedelta

import numpy as np
import pytest

from newsgauge.models.autoregression import partial_autocorrelation
from newsgauge.models.pooled_forest import predict_pooled, with_target_encoding
from newsgauge.operators.sizing import create_small_frame
from newsgauge.plans.articles.economic_tone import economic_tone_baseline
from newsgauge.plans.articles.sql import ARTICLE_LABEL_SHARES, RECENT_ARTICLES
from newsgauge.plans.articles.theme_counts import approx_distinct_themes
from newsgauge.plans.events.diagnostics import (
    index_arma_fit,
    index_arma_report,
    index_partial_autocorrelation,
)
from newsgauge.plans.events.event_level import event_row_forest, event_time_split
from newsgauge.plans.events.exploration import approx_event_quartiles
from newsgauge.plans.events.sql import (
    EVENT_ROW_FEATURES,
    EVENT_VERSIONS,
    INDEX_LOG_DIFFERENCES,
)
from tests.support import (
    make_article,
    assert_rows,
    group_by_country,
    create_data_dir,
    make_event,
    rows_of,
    run_sql,
)


@pytest.fixture(scope="module")
def changes(given):
    return group_by_country(run_sql(INDEX_LOG_DIFFERENCES, given), "event_date")


def predict_arma_one_step(values, mu, phi, theta) -> np.ndarray:
    """Return one-step-ahead ARMA(1, 1) predictions. Coefficients may be scalars or arrays."""
    fitted = [mu]
    for value in values[:-1]:
        fitted.append(mu + phi * (value - mu) + theta * (value - fitted[-1]))
    return np.array(fitted)


def test_partial_autocorrelation_solves_normal_equations(spark, given, changes):
    pacf_by_country = group_by_country(
        index_partial_autocorrelation(spark, given), "lag_no"
    )
    assert set(pacf_by_country) == {
        country for country, pdf in changes.items() if pdf.log_diff.count() >= 42
    }
    for country, pdf in pacf_by_country.items():
        values = changes[country].log_diff.dropna().to_numpy()
        for lag, coefficient in zip(
            range(1, 21), pdf.partial_autocorrelation, strict=True
        ):
            design = np.array(
                [[1, *values[end - lag : end]] for end in range(lag, len(values))]
            )
            assert coefficient == pytest.approx(
                np.linalg.solve(design.T @ design, design.T @ values[lag:])[1]
            )
        assert np.allclose(pdf.bound, 1.96 / np.sqrt(len(values)))


def test_partial_autocorrelation_is_null_without_unique_solution(spark):
    days = [date(2024, 1, 1) + timedelta(step) for step in range(10)]
    rows = [("FLAT", day, 0.1) for day in days] + [
        ("SAW", day, (-1.0) ** day.day) for day in days
    ]
    result_df = partial_autocorrelation(
        create_small_frame(spark, rows, "country string, day date, x double"),
        "day",
        "x",
        2,
    )
    assert_rows(
        result_df,
        [
            ("FLAT", 1, 10, None),
            ("FLAT", 2, 10, None),
            ("SAW", 1, 10, -1.0),
            ("SAW", 2, 10, None),
        ],
    )


def test_arma_fit_matches_recursion_and_beats_random_search(
    spark, given, changes, tmp_path
):
    fits_by_country = group_by_country(
        index_arma_fit(spark, given, f"{tmp_path}/report"), "event_date"
    )
    assert set(fits_by_country) == {
        country for country, pdf in changes.items() if pdf.log_diff.count() >= 30
    }
    random_params = (
        np.random.default_rng(0)
        .uniform([-0.3, -0.99, -0.99], [0.3, 0.99, 0.99], (20_000, 3))
        .T
    )
    for country, pdf in fits_by_country.items():
        values, (mu, phi, theta) = (
            changes[country].log_diff.dropna().to_numpy(),
            pdf.loc[0, ["mu", "phi", "theta"]],
        )
        assert max(abs(phi), abs(theta)) <= 0.99
        assert np.allclose(
            pdf.fitted_diff, predict_arma_one_step(values, mu, phi, theta)
        )
        first_log = changes[country].log_value.dropna().iloc[0]
        assert np.allclose(
            np.log(pdf.fitted_level), first_log + pdf.fitted_diff.cumsum()
        )
        random_search_sse = (
            (predict_arma_one_step(values, *random_params) - values[:, None]) ** 2
        ).sum(axis=0)
        assert ((pdf.fitted_diff - values) ** 2).sum() <= random_search_sse.min()
    expected_rmse = [
        (code, ((pdf.fitted_level - pdf.goldstein_wa) ** 2).mean() ** 0.5)
        for code, pdf in fits_by_country.items()
    ]
    assert_rows(
        index_arma_report(spark, given).select("country", "rmse"), expected_rmse
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/report").select("country", "rmse"),
        expected_rmse,
    )


@pytest.mark.parametrize("tables", ["given", "awkward"])
def test_approximate_quartiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reference_sql = f"""
        SELECT country, name, list(value ORDER BY value) FROM (
            SELECT country, goldstein AS goldsteinscale, tone AS avgtone, mentions::DOUBLE AS nummentions
            FROM ({EVENT_VERSIONS}) WHERE country <> '')
        UNPIVOT (value FOR name IN (goldsteinscale, avgtone, nummentions)) GROUP BY 1, 2"""
    groups = {
        (country, name): np.array(values)
        for country, name, values in rows_of(run_sql(reference_sql, data_dir))
    }
    for country, name, count, *quartiles in approx_event_quartiles(
        spark, data_dir
    ).collect():
        values = groups.pop((country, name))
        assert count == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                abs(np.flatnonzero(values == estimate) + 1 - quantile * count).min()
                <= 0.01 * count + 1
            )
    assert not groups


def test_distinct_estimates_are_exact_below_sketch_capacity(spark, awkward):
    reference_sql = f"""
        SELECT country, span, count(*), len(list_distinct(flatten(list(theme_list)))),
               len(list_distinct(flatten(list(event_ids))))
        FROM (SELECT *, unnest([strftime(article_date, '%Y-%m'), 'all']) AS span FROM ({RECENT_ARTICLES}))
        WHERE country <> '' GROUP BY 1, 2"""
    assert_rows(
        approx_distinct_themes(spark, awkward), rows_of(run_sql(reference_sql, awkward))
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    rows = [
        make_article(cameoeventids=",".join(map(str, range(start, start + 500))))
        for start in range(0, 100_000, 500)
    ]
    estimates, estimates_with_duplicates = (
        rows_of(
            approx_distinct_themes(
                spark, create_data_dir(tmp_path / name, news_articles=articles)
            )[["distinct_events"]]
        )
        for name, articles in (("once", rows), ("twice", rows[::-1] + rows))
    )
    assert estimates == estimates_with_duplicates
    assert estimates[0][0] == pytest.approx(100_000, rel=0.03)


def test_event_forest_halves_baseline_mse_on_test_split(spark, given, tmp_path):
    result_df = event_row_forest(spark, given, f"{tmp_path}/report")
    expected = run_sql(
        f"SELECT row_no, globaleventid, goldsteinscale FROM ({EVENT_ROW_FEATURES})",
        given,
    )
    assert_rows(
        result_df.select("row_no", "globaleventid", "y_real"), rows_of(expected)
    )
    pdf = result_df.toArrow().to_pandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert test.row_no.min() == len(train) == len(pdf) * 4 // 5
    assert ((test.y_pred - test.y_real) ** 2).mean() < (
        (train.y_real.mean() - test.y_real) ** 2
    ).mean() / 2
    report_df = (
        spark.read.parquet(f"{tmp_path}/report")
        .where("split = 'test'")
        .select("rows", "mse")
    )
    assert_rows(report_df, [(len(test), ((test.y_pred - test.y_real) ** 2).mean())])


@pytest.mark.parametrize(
    "events, expected",
    [(31, []), (32, [(0, 30, "train", 1.0, 1.0), (1, 31, "test", 1.0, 1.0)])],
)
def test_event_forest_requires_two_feature_rows(spark, tmp_path, events, expected):
    rows = [
        make_event(event_id, eventcode=f"-{event_id}") for event_id in range(events)
    ]
    assert_rows(
        event_row_forest(spark, create_data_dir(tmp_path, news_events=rows)), expected
    )


def test_zoom_slice_is_limited_to_train_split(spark, tmp_path):
    split_df = event_time_split(
        spark,
        create_data_dir(tmp_path, news_events=[make_event()] * 10),
        zoom_start=6,
        zoom_end=9,
    )
    assert_rows(split_df.where("in_zoom").select("row_no"), [(6,), (7,)])


def test_target_encoding_uses_only_train_split(spark):
    rows = [
        ("a", "train", 1.0),
        ("b", "train", 3.0),
        ("a", "test", 9.0),
        ("c", "test", 9.0),
    ]
    df = create_small_frame(spark, rows, "code string, split string, y_real double")
    encoded_df = with_target_encoding(df, "code", "mean").where("split = 'test'")
    assert_rows(encoded_df.select("code", "mean"), [("a", 1.0), ("c", 2.0)])
    assert_rows(
        predict_pooled(encoded_df, "code", ["mean"], 2, 2).select("y_pred"),
        [(None,), (None,)],
    )


def test_baseline_learns_economic_tone(spark, given, tmp_path):
    result_df = economic_tone_baseline(spark, given, f"{tmp_path}/report")
    reference_sql = f"""SELECT article_date, country, tone_avg, social_pct, political_pct, economic_tone
        FROM ({ARTICLE_LABEL_SHARES}) WHERE economic_tone IS NOT NULL"""
    assert_rows(
        result_df.drop("split", "y_pred"), rows_of(run_sql(reference_sql, given))
    )
    pdf = result_df.toArrow().to_pandas()
    assert (pdf.split == "train").mean() == pytest.approx(0.8, abs=0.03)
    for _, split_pdf in pdf.groupby("split"):
        assert (
            (split_pdf.y_pred - split_pdf.y_real) ** 2
        ).mean() < 0.6 * split_pdf.y_real.var()
    test = pdf[pdf.split == "test"]
    expected = [(len(test), ((test.y_pred - test.y_real) ** 2).mean() ** 0.5)]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/report").select("rows", "rmse"), expected
    )
