"""Temporal fraud patterns: velocity spikes, bursts, fan-in/fan-out, new payees and rapid pass-through.

Sums in cents are null on 64-bit overflow, so an extreme amount affects only the aggregates that include it.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.messages import is_fraud
from txlens.functions.money import is_finite, rounded_cents, to_decimal_cents
from txlens.functions.times import to_micros, slot, whole_seconds_between
from txlens.model import (
    PAIR_KEY,
    SEVEN_DAYS,
    USER_DIRECTION_KEY,
    STANDARD_WINDOWS,
    THREE_HOURS,
    TRANSFER_CORE_COLUMNS,
    WindowSpec,
)
from txlens.operators.anomalies import HIGH_PERCENTILE, compute_global_threshold
from txlens.operators.legs import explode_directions
from txlens.operators.lifetime import transfer_total_aggs
from txlens.operators.windows import compute_transfer_runs
from txlens.plans.look_back import aggregate_lookback
from txlens.plans.lookup import salted_lookup
from txlens.plans.running import with_running_aggregates
from txlens.plans.sliding import to_panes, to_runs

# Period after a fraud alert during which the receiver's payments count as pass-through.
ONWARD_PERIOD = timedelta(hours=3)


def _filter_measurable(transfers: DataFrame) -> DataFrame:
    """Keep transfers with a non-null event time and a finite amount."""
    return transfers.filter(F.col("event_time").isNotNull() & is_finite("amount"))


def _to_sender_events(transfers: DataFrame, time_expr: str) -> DataFrame:
    """Convert transfers to `aggregate_lookback` events keyed by sender."""
    with_cents = transfers.withColumn("value", to_decimal_cents("amount"))
    return with_cents.selectExpr(
        "send_id AS key", f"{time_expr} AS at", "receive_id AS member", "value"
    )


def with_sender_history(
    transfers: DataFrame,
    specs: Sequence[WindowSpec] = STANDARD_WINDOWS,
    receivers_spec: WindowSpec = SEVEN_DAYS,
) -> DataFrame:
    """Enrich each measurable transfer with its sender's trailing metrics as of just before the transfer.

    Adds `count_<label>` and `cents_<label>` over the length of each spec, the distinct count `receivers_<label>`
    over the length of `receivers_spec`, and `previous_at`, the time of the sender's most recent earlier transfer.
    """
    measurable = _filter_measurable(transfers)
    time_expr = "unix_micros(event_time)"
    probes = measurable.selectExpr(
        "send_id AS key", f"{time_expr} AS at", "tx_id", "receive_id", "amount"
    )
    periods = {spec.label: spec.length for spec in specs}
    return aggregate_lookback(
        probes, _to_sender_events(measurable, time_expr), periods, receivers_spec.length
    ).selectExpr(
        "tx_id",
        "key AS send_id",
        "receive_id",
        "amount",
        "timestamp_micros(at) AS event_time",
        *(f"`count_{label}`" for label in periods),
        *(f"try_cast(`sum_{label}` AS bigint) AS `cents_{label}`" for label in periods),
        f"members AS `receivers_{receivers_spec.label}`",
        "timestamp_micros(previous_at) AS previous_at",
    )


def compute_outflow_after_alerts(
    transfers: DataFrame, period: timedelta = ONWARD_PERIOD
) -> DataFrame:
    """For each measurable fraud alert, aggregate the receiver's payments to others in the following `period`."""
    measurable = _filter_measurable(transfers).withColumn(
        "_slot", slot("event_time", period)
    )
    alerts = measurable.filter(is_fraud())
    alert_keys = alerts.selectExpr(
        "receive_id AS send_id", "explode(array(_slot, _slot + 1)) AS _slot"
    ).distinct()
    outflows = salted_lookup(
        measurable.filter("send_id != receive_id"),
        alert_keys,
        ["send_id", "_slot"],
        "left_semi",
    )

    # Negate the timestamps so that the lookback covers the period after each alert.
    time_expr = "-unix_micros(event_time)"
    probes = alerts.selectExpr(
        "receive_id AS key", f"{time_expr} AS at", *TRANSFER_CORE_COLUMNS
    )
    return aggregate_lookback(
        probes, _to_sender_events(outflows, time_expr), {"onward": period}, period
    ).selectExpr(
        *TRANSFER_CORE_COLUMNS,
        "count_onward AS onward_count",
        "try_cast(sum_onward AS bigint) AS onward_cents",
        "members AS onward_receivers",
        "if(count_onward > 0, timestamp_micros(-previous_at), NULL) AS first_onward_at",
    )


def find_velocity_spikes(
    transfers: DataFrame, spec: WindowSpec = THREE_HOURS
) -> DataFrame:
    """Compare each sender's peak window by total amount (earliest on ties) with their lifetime hourly rate."""
    measurable = _filter_measurable(transfers)
    panes = to_panes(
        measurable, ["send_id"], [spec], {"cents": to_decimal_cents("amount")}
    )
    peaks = (
        to_runs(panes, ["send_id"], ["cents"])
        .groupBy("send_id")
        .agg(
            F.expr(
                "max_by(struct(_start, row_count, cents), struct(cents, -_start)) AS peak"
            )
        )
    )
    lifetime_hours = (
        whole_seconds_between(F.min("event_time"), F.max("event_time")) / 3600
    )
    hourly_cents = F.sum(rounded_cents("amount")) / F.greatest(
        F.lit(1.0), lifetime_hours
    )
    rates = measurable.groupBy("send_id").agg(hourly_cents.alias("hourly_cents"))
    window_hours = spec.length / timedelta(hours=1)
    return peaks.join(rates, "send_id").selectExpr(
        "send_id",
        "timestamp_micros(peak._start) AS window_start",
        "peak.row_count AS tx_count",
        "try_cast(peak.cents AS bigint) AS window_cents",
        "hourly_cents",
        f"if(hourly_cents > 0, window_cents / ({window_hours}D * hourly_cents), NULL) AS spike_ratio",
    )


def find_peak_fan_in_out(
    transfers: DataFrame, spec: WindowSpec = SEVEN_DAYS
) -> DataFrame:
    """Find the window with the most distinct counterparties (earliest on ties) per user and direction."""
    dated_transfers = transfers.filter("event_time IS NOT NULL")
    peaks = (
        compute_transfer_runs(dated_transfers, [spec])
        .groupBy(*USER_DIRECTION_KEY)
        .agg(
            F.expr(
                "max_by(struct(_start, row_count, members), struct(members, -_start)) AS peak"
            )
        )
    )
    counterparty_counts = (
        explode_directions(dated_transfers.select(*PAIR_KEY).distinct())
        .groupBy(*USER_DIRECTION_KEY)
        .count()
    )
    return peaks.join(counterparty_counts, list(USER_DIRECTION_KEY)).selectExpr(
        *USER_DIRECTION_KEY,
        "timestamp_micros(peak._start) AS window_start",
        "peak.members AS peak_counterparties",
        "peak.row_count AS tx_count",
        "count AS all_counterparties",
    )


def find_new_payee_high_amounts(
    transfers: DataFrame, percentile: float = HIGH_PERCENTILE
) -> DataFrame:
    """Find high-amount first payments to a new payee, with the sender's count of `earlier_payees`."""
    measurable = _filter_measurable(transfers)
    first_payments = measurable.groupBy(*PAIR_KEY).agg(
        F.min("event_time").alias("event_time")
    )
    with_threshold = measurable.select(
        *TRANSFER_CORE_COLUMNS,
        "tx_type",
        compute_global_threshold(measurable, percentile).alias("threshold"),
    )
    flagged = salted_lookup(
        with_threshold.filter("amount >= threshold"),
        first_payments,
        [*PAIR_KEY, "event_time"],
        "left_semi",
    )

    # A flagged transfer sorts before payees first paid at the same timestamp, so they do not count as earlier.
    timeline = flagged.selectExpr("*", "0 AS _payee").unionByName(
        first_payments.selectExpr("send_id", "event_time", "1 AS _payee"),
        allowMissingColumns=True,
    )
    with_payee_counts = with_running_aggregates(
        timeline,
        ["send_id"],
        ["event_time", "_payee"],
        sums={"earlier_payees": "_payee"},
    )
    return with_payee_counts.filter("_payee = 0").select(
        *with_threshold.columns, "earlier_payees"
    )


def detect_bursts(
    transfers: DataFrame,
    max_gap: timedelta = timedelta(minutes=5),
    min_transfers: int = 3,
) -> DataFrame:
    """Find sessions of at least `min_transfers` transfers by one sender, each within `max_gap` of the previous one.

    Transfers are pre-aggregated into time buckets of width `max_gap`, which cannot span two sessions. Only the
    buckets are sorted and merged, so a sender's rows per task are bounded by the time range, regardless of volume.
    """
    bucket_key = ("send_id", "_cell")
    dated_transfers = transfers.filter("event_time IS NOT NULL").withColumn(
        "_cell", slot("event_time", max_gap)
    )
    buckets = dated_transfers.groupBy(*bucket_key).agg(*transfer_total_aggs())

    sender_window = Window.partitionBy("send_id").orderBy("_cell")
    gap_micros = F.unix_micros("first_event") - F.unix_micros(
        F.lag("last_event").over(sender_window)
    )
    burst_buckets = (
        buckets.withColumn(
            "_opening",
            F.when(gap_micros <= to_micros(max_gap), None).otherwise(
                F.col("first_event")
            ),
        )
        .withColumn(
            "burst_start",
            F.max("_opening").over(
                sender_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            "_size",
            F.sum("tx_count").over(Window.partitionBy("send_id", "burst_start")),
        )
        .filter(F.col("_size") >= min_transfers)
    )
    burst_transfers = salted_lookup(
        dated_transfers,
        burst_buckets.select(*bucket_key, "burst_start"),
        bucket_key,
        "inner",
    )
    return (
        burst_transfers.groupBy("send_id", "burst_start")
        .agg(
            *transfer_total_aggs(),
            F.count_distinct("receive_id").alias("distinct_receivers"),
            F.count_if(is_fraud()).alias("fraud_count"),
        )
        .selectExpr(
            "send_id",
            "burst_start",
            "last_event AS burst_end",
            "tx_count",
            "total_amount",
            "distinct_receivers",
            "fraud_count",
        )
    )
