"""Test the money and time column expressions."""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.tables import INF, NAN, at, frame
from txlens.functions.money import (
    is_finite,
    is_positive,
    money_sum,
    rounded_mean,
    to_cents,
)
from txlens.functions.times import (
    format_iso,
    parse_iso,
    shift_timestamp,
    utc_date,
    utc_hour,
    utc_week,
)

BEFORE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)


def evaluate(spark, expression, values, data_type):
    df = frame(spark, [{"x": value} for value in values], f"x {data_type}")
    return df.select(expression.alias("result")).toArrow()["result"].to_pylist()


def test_is_finite_and_is_positive_reject_nan_and_infinities(spark):
    values = [1.0, 0.0, -1.0, NAN, INF, -INF, None]
    assert evaluate(spark, is_finite("x"), values, "double") == [True] * 3 + [
        False
    ] * 3 + [None]
    assert evaluate(spark, is_positive("x"), values, "double") == [True] + [
        False
    ] * 5 + [None]


def test_to_cents_rounds_half_away_from_zero(spark):
    cases = {
        1.005: 101,
        2.675: 268,
        -0.125: -13,
        0.004: 0,
        19.99: 1999,
        1e12: 10**14,
        NAN: None,
        -INF: None,
    }
    assert evaluate(spark, to_cents("x"), cases, "double") == list(cases.values())


@settings(max_examples=15, deadline=None, database=None)
@given(cents=st.lists(st.integers(-(10**10), 10**10), min_size=1, max_size=40))
def test_sum_and_mean_match_decimal_arithmetic(spark, cents):
    amounts_df = frame(spark, [{"x": value / 100} for value in cents], "x double")
    total, mean = amounts_df.agg(
        money_sum("x"), rounded_mean(money_sum("x"), F.count("*"))
    ).first()
    assert total == sum(cents) / 100
    assert mean == float(
        (Decimal(sum(cents)) / len(cents)).quantize(1, ROUND_HALF_UP) / 100
    )


def test_rounded_mean_handles_edge_case_totals(spark):
    means = evaluate(
        spark,
        rounded_mean("x", F.lit(2)),
        [2.01, -2.01, 5.35, 0.009, INF, NAN],
        "double",
    )
    assert means[:5] == [1.01, -1.01, 2.68, 0.0, INF] and math.isnan(means[5])


def test_parse_iso_defaults_to_utc_and_returns_null_for_invalid_input(spark):
    cases = {
        "2025-03-03T10:00:00Z": at(hours=10),
        "2025-03-03T10:00:00": at(hours=10),
        "2025-03-03 10:00:00": at(hours=10),
        "2025-03-03T10:00:00.250Z": at(hours=10, milliseconds=250),
        "2025-03-03T10:00:00+02:00": at(hours=8),
        "2025-03-03T10:00:00-0330": at(hours=13.5),
        "2025-03-09T02:30:00": at(days=6, hours=2.5),
        "2025-03-03": at(),
        **dict.fromkeys(
            [
                "2025-02-30T10:00:00Z",
                "2025-03-03T25:00:00Z",
                "03/03/2025 10:00",
                "now",
                "2025",
                "",
            ]
        ),
        None: None,
    }
    assert evaluate(spark, parse_iso("x"), cases, "string") == list(cases.values())


def test_calendar_functions_ignore_session_time_zone(spark):
    timestamps = [at(minutes=1), at(days=6, hours=23, seconds=1.9), BEFORE_EPOCH]

    def eval_expr(expression):
        return evaluate(spark, expression, timestamps, "timestamp")

    assert eval_expr(utc_date("x")) == [
        date(2025, 3, 3),
        date(2025, 3, 9),
        date(1969, 12, 31),
    ]
    assert eval_expr(utc_week("x")) == [
        date(2025, 3, 3),
        date(2025, 3, 3),
        date(1969, 12, 29),
    ]
    assert eval_expr(utc_hour("x")) == [0, 23, 23]
    assert eval_expr(format_iso("x")) == [
        "2025-03-03T00:01:00Z",
        "2025-03-09T23:00:01Z",
        "1969-12-31T23:59:59Z",
    ]
    assert eval_expr(shift_timestamp("x", timedelta(days=7))) == [
        ts + timedelta(days=7) for ts in timestamps
    ]
