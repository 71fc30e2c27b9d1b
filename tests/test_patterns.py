"""Tests for overflow handling in fraud patterns, using synthetic extreme amounts."""

import pytest

from tests.tables import at, frame, collect_rows, transfer
from txlens.operators.patterns import (
    compute_outflow_after_alerts,
    with_sender_history,
    find_velocity_spikes,
)

# Overflow cases for 64-bit cents: a single amount, a sum of two, and opposite signs that must not cancel out.
EXTREME_AMOUNTS = {"a": [1e18], "b": [9e16, 9e16], "c": [1e30, -1e300]}


@pytest.fixture
def history(spark):
    rows = [
        transfer(sender, "z", amount, at(hours=1))
        for sender, amounts in EXTREME_AMOUNTS.items()
        for amount in amounts
    ]
    for sender in EXTREME_AMOUNTS:
        rows += [
            transfer(sender, "z", 0.125, at(days=2)),
            transfer(sender, "z", 2.0, at(days=2, hours=1)),
        ]
    return frame(spark, rows)


def test_sender_history_sum_is_null_only_for_overflowing_windows(history):
    latest = with_sender_history(history).filter("amount = 2")
    assert collect_rows(
        latest, "send_id", "count_3h", "cents_3h", "count_7d", "cents_7d"
    ) == [
        (sender, 1, 13, len(amounts) + 1, None)
        for sender, amounts in EXTREME_AMOUNTS.items()
    ]


def test_outflow_after_alert_is_null_only_on_overflow(spark, history):
    alerts = [
        transfer("x", receiver, 1.0, at(hours=hour), tx_type="fraud_alert")
        for receiver in EXTREME_AMOUNTS
        for hour in (0, 47)
    ]
    outflows = compute_outflow_after_alerts(history.union(frame(spark, alerts)))
    assert collect_rows(outflows, "receive_id", "event_time", "onward_cents") == [
        (receiver, at(hours=hour), cents)
        for receiver in EXTREME_AMOUNTS
        for hour, cents in ((0, None), (47, 213))
    ]


def test_overflowing_velocity_spike_is_reported_with_null_sum(spark, history):
    refund_history = frame(
        spark, [transfer("d", "z", -1e18), transfer("d", "z", 5.0, at(hours=10))]
    )
    spikes = find_velocity_spikes(history.union(refund_history))
    actual = collect_rows(
        spikes, "send_id", "tx_count", "window_cents", "spike_ratio", "hourly_cents"
    )
    assert [row[:4] for row in actual[:-1]] == [
        (sender, len(amounts), None, None)
        for sender, amounts in EXTREME_AMOUNTS.items()
    ]
    assert actual[-1] == ("d", 1, 500, None, -1e19)
