"""Boundary-value tests for column expressions."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.functions import csv_text, dates, geo, numbers, text
from martwright.functions.vectors import vector_validation_error
from martwright.plans.churn.marts import AGE_BANDS, PREMIUM_BANDS, TENURE_BANDS
from tests.odd_tables import INF, NAN


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates an expression over column ``v``, preserving input order."""

    def evaluate_expression(expression, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
        return [result for (result,) in df.select(expression).collect()]

    return evaluate_expression


def test_non_finite_values_become_null(evaluate):
    values = [-1.5, NAN, INF, -INF, None]
    assert evaluate(numbers.finite_or_null("v"), "double", values) == [
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_clamp_preserves_null(evaluate):
    clamped = numbers.clamp(F.col("v"), 0, 100)
    assert evaluate(clamped, "double", [-1.0, 50.0, 101.0, None]) == [0, 50, 100, None]


def test_z_score_for_confidence():
    assert numbers.z_score_for_confidence(0.95) == 1.959964
    with pytest.raises(ValueError):
        numbers.z_score_for_confidence(95)


@pytest.mark.parametrize(
    ("bands", "values", "labels"),
    [
        (AGE_BANDS, [24.9, 25.0, 65.0, None], ["Under 25", "25-34", "65+", "65+"]),
        (
            TENURE_BANDS,
            [90.0, 91.0, 730.0],
            ["0-3 months", "4-6 months", "13-24 months"],
        ),
        (
            PREMIUM_BANDS,
            [999.99, 1000.0, NAN],
            ["Under $1,000", "$1,000-$1,999", "$3,000+"],
        ),
    ],
)
def test_band_boundaries(evaluate, bands, values, labels):
    assert evaluate(bands.label("v"), "double", values) == labels


@pytest.mark.parametrize("count", [1, 5, 7])
def test_add_weekdays_matches_business_day_offset(evaluate, count):
    week = [date(2025, 3, 3) + timedelta(days) for days in range(7)]
    expected = np.busday_offset(week, count, roll="backward").tolist()
    assert (
        evaluate(dates.add_weekdays(F.col("v"), F.lit(count)), "date", week) == expected
    )


def test_timestamp_arithmetic_ignores_daylight_saving(evaluate):
    dst_gap_times = [datetime(2025, 3, 9, 2, 30, 0, 500_000)]
    since_midnight = dates.seconds_between(
        dates.timestamp_ntz_lit(date(2025, 3, 9)), F.col("v")
    )
    assert evaluate(dates.hour_start("v"), "timestamp_ntz", dst_gap_times)[0].hour == 2
    assert evaluate(since_midnight, "timestamp_ntz", dst_gap_times) == [9000.5]


def test_preview_truncates_by_character_count(evaluate):
    assert evaluate(text.preview("v"), "string", ["", "😀" * 51]) == [
        "...",
        "😀" * 50 + "...",
    ]


def test_tokenizer_splits_on_combining_accent(evaluate):
    tokens = evaluate(text.words("v"), "string", ["Cafés ÉTÉ_42"])
    assert tokens == [["cafe", "s", "été", "42"]]


def test_vector_validation_errors(evaluate):
    vectors = [
        [0.0, 0.0],
        None,
        [1.0],
        [1.0, NAN],
        [-INF, 1.0],
        [None, 1.0],
        [None, None],
    ]
    expected_errors = [
        None,
        "missing",
        "wrong_dimension",
        *["not_finite"] * 2,
        *["null_value"] * 2,
    ]
    assert (
        evaluate(vector_validation_error("v", 2), "array<float>", vectors)
        == expected_errors
    )


def test_haversine_distance_across_antimeridian(evaluate):
    distance = geo.haversine_distance_m("0", "v", "0", "-v")
    assert evaluate(distance, "double", [179.5]) == [pytest.approx(111_194.93)]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a," \\é', max_size=5), min_size=1, max_size=4), min_size=25
    )
)
def test_split_fields_round_trips_csv_writer_output(evaluate, records):
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        lines = buffer.getvalue().splitlines()
        assert evaluate(F.expr(csv_text.split_fields("v")), "string", lines) == records


def test_split_fields_handles_long_fields_without_stack_overflow(evaluate):
    line = '"' + 'a""' * 100_000 + '"' + "," * 20_000
    field_count = F.expr(f"size({csv_text.split_fields('v')})")
    assert evaluate(field_count, "string", [line, line + '"']) == [20_001, None]
