"""Approximate metrics computed from mergeable, bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.columns import floor_div
from txlens.functions.money import is_finite
from txlens.functions.times import epoch_day_to_date, slot, slot_start, utc_date
from txlens.model import DAY, PAIR_KEY, SEVEN_DAYS, USER_DIRECTION_KEY, WindowSpec
from txlens.operators.anomalies import SMALL_SAMPLE_MAX_ROWS, HIGH_PERCENTILE
from txlens.operators.legs import explode_directions

# A KLL sketch of this size has a rank error of about 0.07%.
_KLL_SIZE = 4096


def _hll_sketch_agg(*columns: str) -> Column:
    """Build a HyperLogLog sketch (1.6% standard error). Inputs are hashed because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(*columns))


def estimate_rolling_threshold(
    transfers: DataFrame, days: int = 7, percentile: float = HIGH_PERCENTILE
) -> DataFrame:
    """For each day with transfers, estimate the high-amount threshold over the trailing `days`, including that day."""
    measurable = transfers.filter(F.col("event_time").isNotNull() & is_finite("amount"))
    daily_sketches = measurable.groupBy(slot("event_time", DAY).alias("day")).agg(
        F.count("*").alias("tx_count"),
        F.max("amount").alias("maximum"),
        F.kll_sketch_agg_double("amount", _KLL_SIZE).alias("sketch"),
    )
    rolling_sketches = (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(day, day + {days - 1})) AS last_day"
        )
        .groupBy("last_day")
        .agg(
            F.max("day").alias("day"),
            F.sum("tx_count").alias("tx_count"),
            F.max("maximum").alias("maximum"),
            F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    approx_quantile = F.kll_sketch_get_quantile_double("sketch", F.lit(percentile))
    return rolling_sketches.filter("day = last_day").select(
        epoch_day_to_date("day").alias("event_date"),
        "tx_count",
        F.when(F.col("tx_count") > SMALL_SAMPLE_MAX_ROWS, approx_quantile)
        .otherwise(F.col("maximum"))
        .alias("threshold"),
    )


def daily_summaries(transfers: DataFrame) -> DataFrame:
    """Compute the leg count and a counterparty sketch (at most 4 KB) per user, direction and UTC day."""
    legs = explode_directions(transfers.filter("event_time IS NOT NULL"))
    return legs.groupBy(
        *USER_DIRECTION_KEY, utc_date("event_time").alias("event_date")
    ).agg(
        F.count("*").alias("tx_count"),
        _hll_sketch_agg("counterparty_id").alias("counterparties"),
    )


def estimate_counterparties_by_period(
    summaries: DataFrame, *period_exprs: Column
) -> DataFrame:
    """Merge daily summaries by `period_exprs` (derived from `event_date`), or across all days if none are given."""
    return summaries.groupBy(*USER_DIRECTION_KEY, *period_exprs).agg(
        F.sum("tx_count").alias("tx_count"),
        F.count("*").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("counterparties")).alias(
            "distinct_counterparties"
        ),
    )


def estimate_active_network(
    transfers: DataFrame, spec: WindowSpec = SEVEN_DAYS
) -> DataFrame:
    """Count transfers exactly and estimate distinct senders, receivers, users and links per sliding window.

    Each slide is sketched once. A window is a suffix of one block of slides plus a prefix of the next, so
    two running unions per block cover all windows, instead of one union per slide and window.
    """
    if spec.length % spec.slide:
        raise ValueError("sketched windows need a slide that divides their length")
    block_size = spec.length // spec.slide
    sketch_columns = {
        "senders": ("send_id",),
        "receivers": ("receive_id",),
        "links": PAIR_KEY,
    }
    merge_aggs = {
        "tx_count": F.sum("tx_count"),
        **{name: F.hll_union_agg(name) for name in sketch_columns},
    }

    dated_transfers = transfers.filter("event_time IS NOT NULL").withColumn(
        "slide", slot("event_time", spec.slide)
    )
    slides = dated_transfers.groupBy("slide").agg(
        F.count("*").alias("tx_count"),
        *(
            _hll_sketch_agg(*columns).alias(name)
            for name, columns in sketch_columns.items()
        ),
    )
    slides = slides.withColumn("block", floor_div("slide", block_size) * block_size)

    def compute_running_unions(
        sort_order: Column, window_starts_expr: str
    ) -> DataFrame:
        block_window = Window.partitionBy("block").orderBy(sort_order)
        running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
        running_aggs = {
            name: agg.over(running_window) for name, agg in merge_aggs.items()
        }
        unions = slides.withColumns(
            {"next": F.lead("slide").over(block_window), **running_aggs}
        )
        return unions.selectExpr(f"explode({window_starts_expr}) AS start", *merge_aggs)

    block_prefixes = compute_running_unions(
        F.asc("slide"),
        f"sequence(slide - {block_size} + 1, coalesce(next - {block_size}, block))",
    )
    # A block-aligned window is fully covered by its prefix, so exclude its suffix to avoid double counting.
    block_suffixes = compute_running_unions(
        F.desc("slide"), "sequence(coalesce(next + 1, block), slide)"
    )
    partial_windows = block_prefixes.unionByName(
        block_suffixes.filter(f"pmod(start, {block_size}) != 0")
    )
    return (
        partial_windows.groupBy("start")
        .agg(*(agg.alias(name) for name, agg in merge_aggs.items()))
        .select(
            slot_start("start", spec.slide).alias("window_start"),
            "tx_count",
            F.hll_sketch_estimate("senders").alias("active_senders"),
            F.hll_sketch_estimate("receivers").alias("active_receivers"),
            F.hll_sketch_estimate(F.hll_union("senders", "receivers")).alias(
                "active_users"
            ),
            F.hll_sketch_estimate("links").alias("active_links"),
        )
    )


def find_heavy_hitters(
    transfers: DataFrame, share: float = 0.02, tolerance: float = 0.005
) -> DataFrame:
    """Find users with more than `share` of a day's legs in one direction, using a frequent-items sketch.

    No user below `share - tolerance` is returned. The error in `leg_estimate` is under `tolerance` of the day's legs.
    """
    if not 0 < tolerance < share:
        raise ValueError("the tolerance must be positive and below the share")
    # The sketch error is at most 3.5 / `max_items_tracked` of all legs. Keep it within half the tolerance.
    cutoff = share - tolerance / 2
    max_items_tracked = math.ceil(3.5 / (tolerance / 2))
    top_k = math.ceil(1 / (share - tolerance))
    legs = explode_directions(transfers.filter("event_time IS NOT NULL"))
    daily_top_users = legs.groupBy(
        utc_date("event_time").alias("event_date"), "direction"
    ).agg(
        F.count("*").alias("day_legs"),
        F.expr(f"approx_top_k(user_id, {top_k}, {max_items_tracked}) AS top"),
    )
    return daily_top_users.selectExpr(
        "event_date", "direction", "inline(top) AS (user_id, leg_estimate)", "day_legs"
    ).filter(F.col("leg_estimate") >= F.col("day_legs") * cutoff)
