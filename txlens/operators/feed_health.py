"""Health metrics for the message feed: offset gaps, throughput and late arrivals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.columns import floor_div
from txlens.functions.times import to_micros, slot, slot_start, utc_date
from txlens.model import SEVEN_DAYS, THREE_HOURS, THREE_MONTHS, THREE_WEEKS
from txlens.plans.running import with_running_aggregates
from txlens.plans.sizing import get_min_chunk_rows

# Maps each lateness counter to its watermark delay.
LATENESS_LIMITS = {
    "over_20m": THREE_HOURS.delay,
    "over_2h": SEVEN_DAYS.delay,
    "over_12h": THREE_WEEKS.delay,
    "over_2d": THREE_MONTHS.delay,
}


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between consecutive records of a topic partition."""
    with_previous = with_running_aggregates(
        records.select("partition_id", "record_offset", "appended_at"),
        ["partition_id"],
        ["record_offset"],
        maxima={"before": F.struct("record_offset", "appended_at")},
        inclusive=False,
    )
    return with_previous.filter("record_offset > before.record_offset + 1").selectExpr(
        "partition_id",
        "before.record_offset + 1 AS first_missing",
        "record_offset - 1 AS last_missing",
        "record_offset - before.record_offset - 1 AS missing_count",
        "before.appended_at AS before_at",
        "appended_at AS after_at",
    )


def compute_throughput(
    records: DataFrame,
    interval: timedelta = timedelta(seconds=10),
    time_col: str = "appended_at",
) -> DataFrame:
    """Count the records in each non-empty interval of `time_col`, with a running total."""
    counts = records.groupBy(slot(time_col, interval).alias("_slot")).count()
    running_totals = with_running_aggregates(
        counts,
        [],
        ["_slot"],
        sums={"running_total": "count"},
        chunk=floor_div("_slot", get_min_chunk_rows(counts)),
    )
    return running_totals.select(
        slot_start("_slot", interval).alias("interval_start"),
        F.col("count").alias("message_count"),
        "running_total",
    )


def count_late_arrivals(transfers: DataFrame) -> DataFrame:
    """Count, per day of `appended_at`, the timestamped transfers whose lag exceeds each watermark delay.

    A transfer's lag is how far its event time falls behind the maximum event time among earlier arrivals.
    """
    timestamped = transfers.filter("event_time IS NOT NULL").selectExpr(
        "appended_at", "unix_micros(event_time) AS at"
    )
    # Order simultaneous arrivals by event time, so that none of them makes another look late.
    with_running_max = with_running_aggregates(
        timestamped, [], ["appended_at", "at"], maxima={"newest": "at"}
    )
    return with_running_max.groupBy(utc_date("appended_at").alias("arrival_date")).agg(
        F.count("*").alias("record_count"),
        *(
            F.expr(f"count_if(newest - at > {to_micros(delay)}) AS {name}")
            for name, delay in LATENESS_LIMITS.items()
        ),
        F.expr("max(newest - at) DIV 1000000 AS max_lag_seconds"),
    )
