"""Recent activity: the latest transfers, recently active users and the live view."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.messages import is_fraud
from txlens.functions.times import shift_timestamp
from txlens.operators.anomalies import flag_anomalies_per_page
from txlens.operators.legs import explode_directions

ACTIVITY_COLUMNS = (
    "tx_id",
    "send_id",
    "receive_id",
    "amount",
    "date",
    "tx_type",
    "event_time",
)
ACTIVITY_SCHEMA = (
    "tx_id string, send_id string, receive_id string, amount double, date string, tx_type string, "
    "event_time timestamp"
)
LAST_SEEN_SCHEMA = "user_id string, last_seen timestamp"

# Number of transfers and users the monitor retains, and the live view's row limit and lookback window.
RECENT_TRANSFERS_LIMIT = 200
RECENT_USERS_LIMIT = 20
LIVE_ROW_LIMIT = 50
LIVE_HORIZON = timedelta(seconds=10)


def _latest_first_order() -> list[Column]:
    """Return a deterministic latest-first sort order. Timestamps often tie, so the other columns are tiebreakers."""
    tiebreakers = (
        F.asc_nulls_last(name) for name in ACTIVITY_COLUMNS if name != "event_time"
    )
    return [F.desc_nulls_last("event_time"), *tiebreakers]


def recent_activity(
    transfers: DataFrame, limit: int = RECENT_TRANSFERS_LIMIT
) -> DataFrame:
    """Return the latest `limit` transfers, numbered from 1 in `row_no`."""
    order = _latest_first_order()
    latest = transfers.select(*ACTIVITY_COLUMNS).orderBy(*order).limit(limit)
    return latest.select(
        F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*"
    )


def last_seen(transfers: DataFrame) -> DataFrame:
    """Return each user's latest `event_time` as sender or receiver, or null if none of their transfers has one."""
    return (
        explode_directions(transfers)
        .groupBy("user_id")
        .agg(F.max("event_time").alias("last_seen"))
    )


def recent_users(transfers: DataFrame, limit: int = RECENT_USERS_LIMIT) -> DataFrame:
    """Return the `limit` most recently active users."""
    return (
        last_seen(transfers)
        .orderBy(F.desc_nulls_last("last_seen"), "user_id")
        .limit(limit)
    )


def get_fresh_activity(
    transfers: DataFrame,
    as_of_times: Sequence[Column],
    horizon: timedelta = LIVE_HORIZON,
    fallback_limit: int = LIVE_ROW_LIMIT,
) -> DataFrame:
    """Return all transfers at most `horizon` old at each of `as_of_times`, with `as_of` and `is_fraud` columns.

    An `as_of` time with no such transfers gets the latest `fallback_limit` transfers instead, marked by `is_fallback`.
    """

    def explode_as_of(df: DataFrame, is_fallback: bool) -> DataFrame:
        flags = is_fraud().alias("is_fraud"), F.lit(is_fallback).alias("is_fallback")
        return df.select(
            F.explode(F.array(*as_of_times)).alias("as_of"), *ACTIVITY_COLUMNS, *flags
        )

    is_fresh = F.coalesce(
        F.col("event_time") >= shift_timestamp("as_of", -horizon), F.lit(False)
    )
    recent = transfers.filter(
        F.col("event_time")
        >= shift_timestamp(F.array_min(F.array(*as_of_times)), -horizon)
    )
    # Checking the latest transfers is sufficient: if any transfer is fresh, the most recent one is too.
    latest = explode_as_of(recent_activity(transfers, fallback_limit), True)
    fallback = latest.withColumn(
        "_any", F.bool_or(is_fresh).over(Window.partitionBy("as_of"))
    )
    return (
        explode_as_of(recent, False)
        .filter(is_fresh)
        .union(fallback.filter("as_of IS NOT NULL AND NOT _any").drop("_any"))
    )


def build_live_view(
    transfers: DataFrame,
    as_of_times: Sequence[Column],
    horizon: timedelta = LIVE_HORIZON,
    limit: int = LIVE_ROW_LIMIT,
) -> DataFrame:
    """Return the live view's transfers, with anomaly flags, at each of `as_of_times` (column `as_of`).

    These are the latest `limit` transfers that are at most `horizon` old or, if there are none, the latest `limit`
    of any age. Both are a prefix of the same top-N result, so the table is scanned only once.
    """
    snapshots = recent_activity(transfers, limit).select(
        F.explode(F.array(*as_of_times)).alias("as_of"), "*"
    )
    is_fresh = F.coalesce(
        F.col("event_time") >= shift_timestamp("as_of", -horizon), F.lit(False)
    )
    visible = (
        snapshots.filter("as_of IS NOT NULL")
        .withColumn(
            "_shown", is_fresh | ~F.bool_or(is_fresh).over(Window.partitionBy("as_of"))
        )
        .filter("_shown")
    )
    return flag_anomalies_per_page(visible.drop("_shown"), "as_of")


def build_live_view_by_batch(
    history: DataFrame, limit: int = LIVE_ROW_LIMIT
) -> DataFrame:
    """Return the live view's fallback rows for each stored micro-batch: the latest transfers, with anomaly flags."""
    # Spark also applies the `row_number` limit before the shuffle, so a large batch is never shuffled in full.
    row_no = F.row_number().over(
        Window.partitionBy("batch_id").orderBy(*_latest_first_order())
    )
    ranked = history.select("batch_id", row_no.alias("row_no"), *ACTIVITY_COLUMNS)
    return flag_anomalies_per_page(ranked.filter(F.col("row_no") <= limit), "batch_id")
