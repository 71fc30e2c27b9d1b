"""Metrics per user and direction over sliding windows and trailing periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.columns import window_by_keys
from txlens.functions.money import to_hundredths, money_sum
from txlens.functions.times import shift_timestamp
from txlens.model import PAIR_KEY, USER_DIRECTION_KEY, STANDARD_WINDOWS, WindowSpec
from txlens.operators.legs import explode_directions
from txlens.plans.lookup import salted_lookup
from txlens.plans.newest import get_latest_per_key
from txlens.plans.sliding import (
    SPEC_COLUMNS,
    explode_windows,
    explode_specs,
    merge_panes,
    to_panes,
    to_runs,
    to_window_deltas,
)

MEASURES = ("avg_amount", "tx_count", "total_amount", "distinct_counterparties")
WINDOW_COLUMNS = (*USER_DIRECTION_KEY, *MEASURES, "window_start", "window_end")
WINDOW_KEY = (*USER_DIRECTION_KEY, "window_start")
WINDOW_SCHEMA = (
    "user_id string, direction string, avg_amount double, tx_count bigint, total_amount double, "
    "distinct_counterparties bigint, window_start timestamp, window_end timestamp"
)


def max_event_time(transfers: DataFrame) -> Column:
    """Return the maximum `event_time` as a scalar subquery."""
    return transfers.agg(F.max("event_time")).scalar()


def _build_counterparty_panes(
    df: DataFrame, party_keys: Sequence[str], specs: Sequence[WindowSpec]
) -> DataFrame:
    """Build panes for each pair of parties, flagging where the pair enters and leaves the window."""
    return to_panes(df, party_keys, specs, {"value": to_hundredths("amount")})


def compute_user_runs(
    counterparty_panes: DataFrame, *counters: str, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `MEASURES` and the sums of `counters` per user, direction and run of identical windows.

    If the panes are already partitioned by user, direction and any columns derived from them, pass those columns
    as `partition_keys` to avoid a shuffle.
    """
    keys = partition_keys or USER_DIRECTION_KEY
    panes = merge_panes(
        counterparty_panes, keys, ("row_count", "value", "gained", "lost", *counters)
    )
    return to_runs(panes, keys, counters, dealt=bool(partition_keys)).selectExpr(
        "*",
        "value / 100 / row_count AS avg_amount",
        "row_count AS tx_count",
        "value / 100 AS total_amount",
        "members AS distinct_counterparties",
    )


def compute_transfer_runs(
    transfers: DataFrame, specs: Sequence[WindowSpec]
) -> DataFrame:
    """Compute `MEASURES` per user, direction and run of identical windows (see `txlens.plans.sliding`).

    Both parties of a pair share the same panes, so these are computed once and then exploded by direction.
    """
    return compute_user_runs(
        explode_directions(_build_counterparty_panes(transfers, PAIR_KEY, specs))
    )


def compute_window_metrics(transfers: DataFrame, spec: WindowSpec) -> DataFrame:
    """Compute average, count, total and exact distinct counterparties per user, direction and non-empty window."""
    return explode_windows(compute_transfer_runs(transfers, [spec])).select(
        *WINDOW_COLUMNS
    )


def compute_labelled_window_metrics(
    legs: DataFrame, specs: Sequence[WindowSpec] = STANDARD_WINDOWS
) -> DataFrame:
    """Compute window metrics over `legs` for several specs in one pass, identifying each by `window_label`."""
    runs = compute_user_runs(
        _build_counterparty_panes(legs, (*USER_DIRECTION_KEY, "counterparty_id"), specs)
    )
    return explode_windows(runs).select("window_label", *WINDOW_COLUMNS)


def compute_latest_windows(
    transfers: DataFrame, specs: Sequence[WindowSpec] = STANDARD_WINDOWS
) -> DataFrame:
    """Compute the latest non-empty window per spec, user and direction, without building the window tables.

    That window starts in the slide interval of the user's latest leg, so only legs in that interval are aggregated.
    """
    if any(spec.length < spec.slide for spec in specs):
        raise ValueError(
            "the latest leg may lie in no window if there are gaps between windows"
        )
    legs = explode_directions(
        transfers.filter("event_time IS NOT NULL").select(
            *PAIR_KEY, "amount", "event_time"
        )
    )
    latest = legs.groupBy(*USER_DIRECTION_KEY).agg(
        F.max(F.unix_micros("event_time")).alias("_latest")
    )
    last_slide_legs = (
        explode_specs(salted_lookup(legs, latest, USER_DIRECTION_KEY, "inner"), specs)
        .selectExpr("*", "_latest - pmod(_latest, _slide) AS _start")
        .filter("unix_micros(event_time) >= _start")
    )
    keys = (*SPEC_COLUMNS, *USER_DIRECTION_KEY, "_start")
    return _aggregate_measures(
        _totals(last_slide_legs, *keys, "counterparty_id"), *keys
    ).selectExpr(
        "window_label",
        *USER_DIRECTION_KEY,
        *MEASURES,
        "timestamp_micros(_start) AS window_start",
        "timestamp_micros(_start + _length) AS window_end",
    )


def get_latest_window_rows(windows: DataFrame) -> DataFrame:
    """Return the row with the latest `window_end` per label, user and direction from labelled window tables."""
    return get_latest_per_key(
        windows, ("window_label", *USER_DIRECTION_KEY), "window_end"
    ).drop("versions")


def deduplicate_snapshots(
    snapshots: DataFrame, version_column: str = "processed_at"
) -> DataFrame:
    """Keep the latest row per window from overlapping snapshots, with the input row count in `versions`."""
    return get_latest_per_key(
        snapshots, (*USER_DIRECTION_KEY, "window_end"), version_column
    )


def compute_trailing_metrics(
    transfers: DataFrame,
    as_of: Column | None = None,
    specs: Sequence[WindowSpec] = STANDARD_WINDOWS,
) -> DataFrame:
    """Compute `MEASURES` over `as_of - length < event_time <= as_of`. `as_of` defaults to the latest event time."""
    as_of = max_event_time(transfers) if as_of is None else as_of
    max_length = max(spec.length for spec in specs)
    recent = transfers.filter(
        F.col("event_time").between(shift_timestamp(as_of, -max_length), as_of)
    )
    period_transfers = explode_specs(recent, specs).filter(
        F.unix_micros("event_time") > F.unix_micros(as_of) - F.col("_length")
    )
    counterparty_totals = explode_directions(
        _totals(period_transfers, "window_label", *PAIR_KEY)
    )
    measures = _aggregate_measures(
        counterparty_totals, "window_label", *USER_DIRECTION_KEY
    )
    return measures.select(
        "window_label", *USER_DIRECTION_KEY, as_of.alias("as_of"), *MEASURES
    )


def compute_counterparty_deltas(
    transfers: DataFrame, specs: Sequence[WindowSpec] = STANDARD_WINDOWS
) -> DataFrame:
    """Count counterparties gained and lost since the window one slide earlier, omitting windows with neither."""
    panes = _build_counterparty_panes(transfers, PAIR_KEY, specs)
    changes = explode_directions(
        to_window_deltas(panes).filter("if(_sign > 0, gained, lost) > 0")
    )
    deltas = changes.groupBy("window_label", *USER_DIRECTION_KEY, "_start").agg(
        F.expr("count_if(_sign > 0) AS gained"), F.expr("count_if(_sign < 0) AS lost")
    )
    running_window = (
        window_by_keys(*USER_DIRECTION_KEY, "window_label")
        .orderBy("_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return deltas.select(
        "window_label",
        *USER_DIRECTION_KEY,
        F.timestamp_micros("_start").alias("window_start"),
        F.sum(F.expr("gained - lost"))
        .over(running_window)
        .alias("distinct_counterparties"),
        "gained",
        "lost",
    ).filter("gained > 0 OR lost > 0")


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("tx_count"), money_sum("amount").alias("total_amount")
    )


def _aggregate_measures(counterparty_totals: DataFrame, *keys: str) -> DataFrame:
    """Compute `MEASURES` from totals that have one row per key and counterparty."""
    totals = counterparty_totals.groupBy(*keys).agg(
        F.sum("tx_count").alias("tx_count"),
        money_sum("total_amount").alias("total_amount"),
        F.count("*").alias("distinct_counterparties"),
    )
    return totals.selectExpr("*", "total_amount / tx_count AS avg_amount")
