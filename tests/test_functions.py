"""Tests for column expressions on synthetic valid and malformed values."""

import math
from datetime import date, datetime

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, timestamp_seconds

from newsgauge.functions.arrays import sparse_vector_indices, sparse_vector
from newsgauge.functions.calendar import (
    calendar_features,
    cyclic_calendar_features,
    to_utc_timestamp_ntz,
)
from newsgauge.functions.measures import (
    finite_or_null,
    time_split_label,
    deterministic_uniform,
)
from newsgauge.functions.parsing import (
    read_date,
    parse_ids,
    read_month,
    read_number,
    read_whole_number,
)
from newsgauge.functions.text import normalise_text, piece, pieces, terms
from newsgauge.operators.sizing import create_small_frame


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
):
    input_df = create_small_frame(
        spark, [(value,) for value in cases], f"x {data_type}"
    )
    assert [row[0] for row in input_df.select(expression).collect()] == list(
        cases.values()
    )


def test_number_parsing_accepts_only_finite_decimal_notation(spark):
    valid = {"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "5.": 5.0, "1.25E-2": 0.0125}
    invalid = [
        "",
        " ",
        ".",
        "1e",
        "NaN",
        "inf",
        "1e999",
        "-1,75",
        "1f",
        "0x1p3",
        "1\n",
        "\t1",
        "1 2",
        "١",
        None,
    ]
    assert_expression_results(
        spark, read_number("x"), {**valid, **dict.fromkeys(invalid)}
    )


def test_malformed_or_out_of_range_integers_parse_to_null(spark):
    valid = {"007": 7, " +3 ": 3, "-2147483648": -(2**31)}
    assert_expression_results(
        spark,
        read_whole_number("x"),
        {**valid, **dict.fromkeys(["2147483648", "2.0", "1e2", "3\n", "-"])},
    )
    assert_expression_results(
        spark, read_whole_number("x", "bigint"), {"2147483648": 2**31, "9" * 19: None}
    )


def test_parse_ids_drops_invalid_tokens(spark):
    assert_expression_results(
        spark, parse_ids("x"), {"5, 7 ,none,,5": [5, 7, 5], "": [], None: []}
    )


def test_invalid_dates_and_months_parse_to_null(spark):
    invalid = [
        "20230229",
        "20241301",
        "2024-03-05",
        "202403",
        "2024031",
        "20240305 ",
        "00000101",
        "",
        None,
    ]
    assert_expression_results(
        spark, read_date("x"), {"20240229": date(2024, 2, 29), **dict.fromkeys(invalid)}
    )
    assert_expression_results(
        spark,
        read_month("x"),
        {"202402": date(2024, 2, 1), "2024": None, "202413": None},
    )


def test_non_finite_values_become_null(spark):
    assert_expression_results(
        spark,
        finite_or_null("x"),
        {-1e308: -1e308, math.nan: None, -math.inf: None, None: None},
        "double",
    )


def test_splitting_distinguishes_missing_from_empty_fields(spark):
    assert_expression_results(
        spark,
        piece("x", "#", 2),
        {"a#b#c#d#e": "c", "a#b#": "", "a#b": None, None: None},
    )
    assert_expression_results(
        spark, pieces("x", ";"), {"a;; a;a;": ["a", " a", "a"], ";": [], None: []}
    )


def test_text_normalisation_is_idempotent(spark):
    cases = {
        " Co-sign 2nd\tCOMMUNIQUÉ, now ": "cosign nd communiqu now",
        "42 ?": "",
        None: None,
    }
    assert_expression_results(spark, normalise_text("x"), cases)
    assert_expression_results(spark, normalise_text(normalise_text("x")), cases)


def test_terms_extracts_alphanumeric_tokens(spark):
    assert_expression_results(
        spark, terms("x"), {"WB_12_ÉLAN_V2.1_X": ["wb", "12", "élan", "v2"]}
    )


def test_calendar_features_for_known_date(spark):
    date_df = create_small_frame(spark, [(date(2024, 8, 14),)], "x date")
    assert date_df.select(*calendar_features("x").values()).first() == (
        14,
        33,
        8,
        2024,
        2,
    )
    cyclic_features = date_df.withColumns(cyclic_calendar_features("x")).first()
    expected = [
        0.299363,
        -0.954139,
        -0.748511,
        -0.663123,
        -0.866025,
        -0.5,
        0.587785,
        -0.809017,
        0.974928,
        -0.222521,
    ]
    assert cyclic_features[1:] == pytest.approx(expected, abs=1e-6)


def test_utc_conversion_ignores_session_time_zone(spark):
    # This midnight falls in a daylight saving gap in the session time zone.
    midnight = timestamp_seconds(lit(1693699200))
    assert spark.range(1).select(to_utc_timestamp_ntz(midnight)).first()[0] == datetime(
        2023, 9, 3
    )


@pytest.mark.parametrize("total, tested", [(1, 1), (2, 1), (5, 1), (6, 2), (15, 3)])
def test_time_split_holds_out_last_20_percent_rounded_up(spark, total, tested):
    splits = [
        row[0]
        for row in spark.range(total)
        .select(time_split_label(col("id"), lit(total)))
        .collect()
    ]
    assert splits == ["train"] * (total - tested) + ["test"] * tested


def test_deterministic_uniform_is_uniformly_distributed(spark):
    sample = deterministic_uniform(42, "id")
    min_value, max_value, fraction = (
        spark.range(20_000)
        .agg(F.min(sample), F.max(sample), avg((sample < 0.8).cast("int")))
        .first()
    )
    assert 0 <= min_value < max_value < 1
    assert fraction == pytest.approx(0.8, abs=0.01)


def test_sparse_vectors_round_trip(spark):
    vector = sparse_vector(5, lit([1, 4]), lit([0.1, 1 / 3]))
    assert spark.range(1).select(vector, sparse_vector_indices(vector)).first() == (
        SparseVector(5, {1: 0.1, 4: 1 / 3}),
        [1, 4],
    )
