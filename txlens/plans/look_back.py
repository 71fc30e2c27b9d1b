"""Per-row lookback aggregates, computed without a range join."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.columns import window_by_keys
from txlens.functions.times import to_micros
from txlens.plans.running import with_running_aggregates

# Row kinds on a key's timeline. Probes sort first, so they exclude events with the same timestamp.
_PROBE, _MEMBER, _ENTRY, _FIRST_EXIT = range(4)


def aggregate_lookback(
    probes: DataFrame,
    events: DataFrame,
    periods: Mapping[str, timedelta],
    member_period: timedelta,
) -> DataFrame:
    """For each probe, aggregate the events with the same `key` and `probe.at - length <= event.at < probe.at`.

    Both inputs have `key` and `at` (microseconds); events also have `member` and an integer `value`. The result
    adds `count_<label>` and `sum_<label>` for each of `periods`, the exact distinct count `members` over
    `member_period`, and `previous_at`, the time of the latest earlier event regardless of its age.

    Joining probes to events would be quadratic for a hot key. Instead, each event is added to the key's
    timeline at its timestamp and subtracted one period later, and probes read the running sums.
    """
    exit_kinds = {label: _FIRST_EXIT + index for index, label in enumerate(periods)}
    delays = {
        _ENTRY: 0,
        **{exit_kinds[label]: to_micros(length) for label, length in periods.items()},
    }
    delay_structs = ", ".join(
        f"struct({kind} AS _kind, {delay}L AS _delay)" for kind, delay in delays.items()
    )
    deltas = events.selectExpr("*", f"inline(array({delay_structs}))").selectExpr(
        "key", "at + _delay AS at", "_kind", "value AS _value"
    )

    timeline = (
        probes.withColumn("_kind", F.lit(_PROBE))
        .unionByName(deltas, allowMissingColumns=True)
        .unionByName(
            _compute_membership_deltas(events, to_micros(member_period)),
            allowMissingColumns=True,
        )
    )
    sums = {"members": F.col("_joined")}
    for label, kind in exit_kinds.items():
        for name, value in (("count", "1"), ("sum", "_value")):
            sums[f"{name}_{label}"] = F.expr(
                f"CASE _kind WHEN {_ENTRY} THEN {value} WHEN {kind} THEN -{value} END"
            )
    maxima = {"previous_at": F.expr(f"if(_kind = {_ENTRY}, at, NULL)")}
    aggregated = with_running_aggregates(
        timeline, ["key"], ["at", "_kind"], sums=sums, maxima=maxima
    )
    return aggregated.filter(f"_kind = {_PROBE}").drop("_kind", "_value", "_joined")


def _compute_membership_deltas(events: DataFrame, length: int) -> DataFrame:
    """Build timeline rows with `_joined` set to 1 when a member enters the lookback period and -1 when it expires.

    A member cannot expire between two events in the same time bucket of size `length`, so only the first and last
    event of each bucket are sorted.
    """
    buckets = events.groupBy("key", "member", F.expr(f"at - pmod(at, {length})")).agg(
        F.expr("min(at) AS first_at"), F.expr("max(at) AS last_at")
    )
    member_window = window_by_keys("key", "member").orderBy("first_at")
    adjacent_times = {
        "before": F.lag("last_at").over(member_window),
        "after": F.lead("first_at").over(member_window),
    }
    deltas = buckets.withColumns(adjacent_times).selectExpr(
        "key",
        f"{_MEMBER} AS _kind",
        f"""stack(2, if(first_at - before <= {length}, NULL, first_at), 1L,
                     if(after - last_at <= {length}, NULL, last_at + {length}), -1L) AS (at, _joined)""",
    )
    return deltas.filter("at IS NOT NULL")
