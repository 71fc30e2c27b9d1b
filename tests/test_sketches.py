"""Tests that sketch estimates match exact results within their error bounds."""

import math

import pytest

from tests.compare import assert_close_counts, run_sql
from tests.tables import collect_rows
from txlens.operators.sketches import find_heavy_hitters
from txlens.queries import estimates, estimates_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rolling_threshold_rank_error_is_within_half_percent(spark, data_dir):
    exact = run_sql(estimates_sql.SORTED_AMOUNTS_PER_WEEK, data_dir).to_pylist()
    approx = collect_rows(
        estimates.approx_amount_threshold(spark, data_dir),
        "event_date",
        "tx_count",
        "threshold",
    )
    assert [row[:2] for row in approx] == [
        (week["event_date"], len(week["amounts"])) for week in exact
    ]
    for (_, n, threshold), week in zip(approx, exact):
        min_rank = n if n <= 5 else math.floor(0.945 * n)
        assert (
            week["amounts"][min_rank - 1]
            <= threshold
            <= week["amounts"][min(n, math.ceil(0.955 * n) + 1) - 1]
        )


def test_monthly_counterparties_from_daily_summaries(spark, data_dir):
    approx = estimates.approx_counterparties_from_summaries(spark, data_dir)
    exact = run_sql(estimates_sql.EXACT_MONTHLY_COUNTERPARTIES, data_dir)
    assert_close_counts(
        approx, exact, approx.columns[:3], ["distinct_counterparties"], share=0.05
    )


def test_active_users_per_sliding_week(spark, data_dir):
    approx = estimates.approx_active_users(spark, data_dir)
    exact = run_sql(estimates_sql.EXACT_ACTIVE_NETWORK, data_dir)
    assert_close_counts(approx, exact, ["window_start"], approx.columns[2:], share=0.06)


def _check_heavy_hitters(approx, exact):
    estimates_by_key = {
        row[:3]: row[3:] for row in collect_rows(approx, *approx.columns)
    }
    for *key, leg_count, daily_total in exact:
        if tuple(key) in estimates_by_key:
            estimate, reported_total = estimates_by_key.pop(tuple(key))
            assert reported_total == daily_total and leg_count >= 0.015 * daily_total
            assert abs(estimate - leg_count) <= 0.005 * daily_total
        else:
            assert leg_count <= 0.02 * daily_total
    assert not estimates_by_key


def test_heavy_hitters_per_day(spark, data_dir):
    exact = run_sql(estimates_sql.EXACT_DAILY_LEGS, data_dir).to_pylist()
    _check_heavy_hitters(
        estimates.approx_busiest_users(spark, data_dir),
        [tuple(row.values()) for row in exact],
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    sender_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 33 = 1 THEN 'just' WHEN id % 69 = 2 THEN 'not' ELSE string(id) END"
    transfers = spark.range(198_000).selectExpr(
        f"{sender_expr} AS send_id",
        "string(id) AS receive_id",
        "timestamp_seconds(0) AS event_time",
    )
    heavy_hitters = dict(
        collect_rows(find_heavy_hitters(transfers), "user_id", "leg_estimate")
    )
    assert heavy_hitters == pytest.approx(
        {"": 66_000, "just": 6000}, abs=0.005 * 198_000
    )
