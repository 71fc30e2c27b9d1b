"""Lifetime metrics per user and direction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.functions.money import money_sum
from txlens.functions.times import whole_seconds_between
from txlens.model import DAY, HOUR, MONTH, PAIR_KEY, USER_DIRECTION_KEY, WEEK
from txlens.operators.legs import explode_directions

# Maps each rate column to its period.
RATE_PERIODS = {
    "avg_hourly_lifetime": HOUR,
    "avg_daily_lifetime": DAY,
    "avg_weekly_lifetime": WEEK,
    "avg_monthly_lifetime": MONTH,
}

LIFETIME_SCHEMA = (
    "user_id string, direction string, avg_amount double, tx_count bigint, total_amount double, "
    "distinct_counterparties bigint, first_event timestamp, last_event timestamp, "
    + ", ".join(f"{name} double" for name in RATE_PERIODS)
)


def transfer_total_aggs() -> list[Column]:
    """Return aggregate expressions over transfers: `tx_count`, `total_amount`, `first_event` and `last_event`."""
    return [
        F.count("*").alias("tx_count"),
        money_sum("amount").alias("total_amount"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    ]


def merge_total_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial `transfer_total_aggs` results."""
    return [
        F.sum("tx_count").alias("tx_count"),
        money_sum("total_amount").alias("total_amount"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    ]


def compute_pair_totals(transfers: DataFrame) -> DataFrame:
    """Compute `transfer_total_aggs` for each ordered (sender, receiver) pair."""
    return transfers.groupBy(*PAIR_KEY).agg(*transfer_total_aggs())


def lifetime_metrics(transfers: DataFrame) -> DataFrame:
    """Compute count, total, average, exact distinct counterparties and rates per user and direction.

    Transfers are pre-aggregated by (sender, receiver) pair. This spreads a hot key across its counterparties,
    halves the row count compared with grouping legs, and turns the distinct count into a plain count.
    """
    return merge_lifetime_metrics(
        explode_directions(compute_pair_totals(transfers)).withColumn(
            "distinct_counterparties", F.lit(1)
        )
    )


def approx_lifetime_metrics(
    transfers: DataFrame, relative_error: float = 0.05
) -> DataFrame:
    """Compute `lifetime_metrics` with approximate distinct counts, in one fixed-size aggregate suited to streaming."""
    distinct_count = F.approx_count_distinct("counterparty_id", relative_error).alias(
        "distinct_counterparties"
    )
    return _with_rates(
        explode_directions(transfers)
        .groupBy(*USER_DIRECTION_KEY)
        .agg(*transfer_total_aggs(), distinct_count)
    )


def merge_lifetime_metrics(partial_metrics: DataFrame) -> DataFrame:
    """Merge partial lifetime metrics. Their `distinct_counterparties` must count disjoint sets of counterparties."""
    distinct_count = F.sum("distinct_counterparties").alias("distinct_counterparties")
    return _with_rates(
        partial_metrics.groupBy(*USER_DIRECTION_KEY).agg(
            *merge_total_aggs(), distinct_count
        )
    )


def _with_rates(totals: DataFrame) -> DataFrame:
    """Add the average amount and the amount per period. A span shorter than the period counts as one period."""
    return totals.withColumn(
        "_span", whole_seconds_between("first_event", "last_event")
    ).selectExpr(
        *USER_DIRECTION_KEY,
        "total_amount / tx_count AS avg_amount",
        "tx_count",
        "total_amount",
        "distinct_counterparties",
        "first_event",
        "last_event",
        *(
            f"total_amount / greatest(1, _span / {period.total_seconds()}D) AS {name}"
            for name, period in RATE_PERIODS.items()
        ),
    )
