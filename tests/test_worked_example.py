"""Worked example with eight transfers among three users, small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from tests.tables import at, frame, collect_rows, transfer
from txlens.model import ACCOUNT_SCHEMA, SEVEN_DAYS, THREE_HOURS
from txlens.operators import activity, anomalies, ledger, summary, windows
from txlens.operators.legs import to_legs
from txlens.operators.lifetime import lifetime_metrics
from txlens.sources.datasets import register_views

LAST = at(days=2, hours=10, seconds=12)
TRANSFERS = [
    transfer("A", "B", 100.0, at(hours=10), tx_id="t1"),
    transfer("A", "C", 50.0, at(hours=10, minutes=29, seconds=59), tx_id="t2"),
    transfer("A", "B", 30.0, at(hours=10, minutes=30), tx_id="t3"),
    transfer("B", "A", 20.0, at(hours=12), tx_id="t4"),
    transfer("C", "A", 5000.0, at(hours=13), tx_id="t5", tx_type="fraud_alert"),
    transfer("A", "B", 60.0, at(days=2, hours=10), tx_id="t6"),
    transfer("B", "C", 10.0, at(days=2, hours=10, seconds=2), tx_id="t7"),
    transfer("B", "C", 900.0, LAST, tx_id="t8"),
]
A_SENT = "user_id = 'A' AND direction = 'sent'"


@pytest.fixture(scope="module")
def history(spark):
    return frame(spark, TRANSFERS)


def test_lifetime_rates_divide_total_by_at_least_one_period(history):
    columns = (
        "tx_count",
        "total_amount",
        "distinct_counterparties",
        "avg_hourly_lifetime",
        "avg_daily_lifetime",
    )
    sent = lifetime_metrics(history).filter(A_SENT)
    assert collect_rows(sent, *columns, "avg_weekly_lifetime") == [
        (4, 240.0, 2, 5.0, 120.0, 240.0)
    ]


def test_windows_are_half_open(history):
    first_day = (
        windows.compute_window_metrics(history, THREE_HOURS)
        .filter(A_SENT)
        .filter(F.col("window_end") < at(days=1))
    )
    assert collect_rows(
        first_day, "window_start", "total_amount", "distinct_counterparties"
    ) == [
        (at(hours=7.5), 150.0, 2),
        *((at(hours=hour), 180.0, 2) for hour in (8, 8.5, 9, 9.5, 10)),
        (at(hours=10.5), 30.0, 1),
    ]


def test_every_leg_counts_once_per_overlapping_window(history):
    by_label = windows.compute_labelled_window_metrics(to_legs(history)).groupBy(
        "window_label"
    )
    counts = by_label.agg(F.count("*").alias("rows"), F.sum("tx_count").alias("legs"))
    assert collect_rows(counts, "window_label", "rows", "legs") == [
        ("3h", 64, 16 * 6),
        ("3mo", 548, 16 * 90),
        ("3w", 535, 16 * 84),
        ("7d", 1199, 16 * 168),
    ]


def test_latest_window_covers_one_slide_and_trailing_window_covers_full_duration(
    history,
):
    def collect_sent_totals(metrics):
        return collect_rows(metrics.filter(A_SENT), "tx_count", "total_amount")

    assert collect_sent_totals(
        windows.compute_latest_windows(history, [SEVEN_DAYS])
    ) == [(1, 60.0)]
    assert collect_sent_totals(
        windows.compute_trailing_metrics(history, specs=[SEVEN_DAYS])
    ) == [(4, 240.0)]
    assert collect_sent_totals(
        windows.compute_trailing_metrics(history, F.lit(at(hours=13)), [THREE_HOURS])
    ) == [(2, 80.0)]


def test_live_view_falls_back_to_older_transfers(history):
    def collect_live_view(clock):
        return collect_rows(
            activity.build_live_view(history, [F.lit(clock)]),
            "row_no",
            "tx_id",
            "anomaly",
        )

    assert collect_live_view(LAST) == [(1, "t8", "HIGH"), (2, "t7", "")]
    fallback_rows = collect_live_view(at(days=3))
    assert len(fallback_rows) == 8 and [row for row in fallback_rows if row[2]] == [
        (4, "t5", "FRAUD")
    ]


def test_flag_anomalies_handles_missing_and_renamed_columns(history):
    without_amount = history.drop("amount")
    assert anomalies.flag_anomalies(without_amount) is without_amount
    unlabelled = anomalies.flag_anomalies(
        history.selectExpr("tx_id", "amount AS paid"), amount="paid"
    )
    assert collect_rows(
        unlabelled.filter("anomaly != ''"), "tx_id", "anomaly", "threshold"
    ) == [("t5", "HIGH", pytest.approx(3565))]


def test_window_detail_falls_back_to_all_users_when_none_are_recent(history):
    metrics = windows.compute_labelled_window_metrics(to_legs(history))
    users = activity.recent_users(history, 1)
    detail = summary.window_detail(metrics, users)
    assert collect_rows(detail.groupBy("user_id").count(), "user_id", "count") == [
        ("B", 4 * 20)
    ]
    fallback = summary.window_detail(metrics, users.limit(0))
    assert (
        fallback.count() == 4 * 15
        and fallback.select("user_id").distinct().count() == 3
    )


def test_summary_includes_users_without_metrics(spark, history):
    users = frame(spark, [{"user_id": "B"}, {"user_id": "nobody"}], "user_id string")
    summary_df = summary.build_user_summary(
        lifetime_metrics(history), windows.compute_latest_windows(history), users
    )
    assert len(summary_df.columns) == 31
    rows = collect_rows(summary_df, "user_id", "lifetime_received_avg", "3h_sent_count")
    assert rows == [("B", 63.33, 2), ("nobody", None, None)]


def test_overdrafts_are_reported_and_still_applied_to_balances(spark, history):
    opening = [
        {"account_id": user, "opening_balance": balance}
        for user, balance in zip("ABC", (150.0, 0.0, 6000.0))
    ]
    accounts = frame(spark, opening, ACCOUNT_SCHEMA)
    assert collect_rows(
        ledger.find_overdrafts(ledger.running_balance(history, accounts)), "tx_id"
    ) == [("t3",), ("t8",)]
    closing = collect_rows(
        ledger.closing_balances(history, accounts), "user_id", "closing_cents"
    )
    assert closing == [("A", 493_000), ("B", -74_000), ("C", 196_000)]


def test_registered_views_are_queryable_with_sql(spark, history):
    register_views(example_legs=to_legs(history))
    assert (
        spark.sql(f"SELECT sum(amount) FROM example_legs WHERE {A_SENT}").first()[0]
        == 240
    )
