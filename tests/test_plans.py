"""Tests that reusable plans match their naive implementations and stay balanced under data skew."""

import math
import os
import random
import tempfile
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, executed_plan
from tests.tables import INF, NAN, at, frame, collect_rows, transfer
from txlens.model import SEVEN_DAYS, THREE_HOURS, WindowSpec
from txlens.operators.ingest import decode_transfers
from txlens.operators.legs import explode_directions, to_legs
from txlens.operators.windows import (
    WINDOW_COLUMNS,
    deduplicate_snapshots,
    compute_window_metrics,
)
from txlens.plans.lookup import find_hot_keys, lookup, salted_lookup
from txlens.plans.quantiles import exact_percentile
from txlens.plans.running import (
    CHUNK_COLUMN,
    assign_balanced_chunks,
    with_running_aggregates,
)
from txlens.plans.scratch import new_scratch_path, stage
from txlens.sources import datasets

ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has two thirds of the rows, half of them exact duplicates."""
    return spark.range(ROWS, numPartitions=12).selectExpr(
        "if(id % 3 < 2, 0, id % 500) AS key",
        "if(id % 3 = 0, 5, nullif(hash(id) % 4000, 7)) AS position",
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_window_functions(spark, skewed, inclusive):
    measures = {
        "sums": {"sum": "position", "number": F.lit(1)},
        "totals": {"total": "position"},
    }
    actual = with_running_aggregates(
        skewed,
        ["key"],
        ["position"],
        maxima={"max": "position"},
        inclusive=inclusive,
        **measures,
    )
    key_window = Window.partitionBy("key")
    running_window = key_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    expected = skewed.select(
        "*",
        F.zeroifnull(F.sum("position").over(running_window)).alias("sum"),
        F.count("*").over(running_window).alias("number"),
        F.sum("position").over(key_window).alias("total"),
        F.max("position").over(running_window).alias("max"),
    )
    assert_same_rows(actual, expected)


def test_chunking_splits_hot_key_and_duplicate_rows(skewed):
    chunk_sizes = (
        assign_balanced_chunks(skewed, ["key"], ["position"])
        .groupBy("key", CHUNK_COLUMN)
        .count()
    )
    max_size, total = chunk_sizes.agg(F.max("count"), F.sum("count")).first()
    assert total == ROWS and max_size < ROWS / 8


def test_chunking_stages_only_large_tie_groups(spark, skewed):
    distinct = spark.range(ROWS).selectExpr("0 AS key", "id AS position")
    assert assign_balanced_chunks(distinct, ["key"], ["position"]).inputFiles() == []
    staged = spark.read.parquet(
        *assign_balanced_chunks(skewed, ["key"], ["position"]).inputFiles()
    )
    assert ROWS / 3 <= staged.count() < ROWS / 3 + 100


def test_chunk_bounds_stay_ordered_with_many_shuffle_partitions(configure, skewed):
    configure("spark.sql.shuffle.partitions", "2000")
    chunked = assign_balanced_chunks(skewed, ["key"], ["position"], min_rows=1)
    configure("spark.sql.shuffle.partitions", "8")
    ranges = (
        chunked.filter("key = 0")
        .groupBy(CHUNK_COLUMN)
        .agg(F.min("position"), F.max("position"))
    )
    bounds = [
        bound
        for row in collect_rows(ranges.dropna(), *ranges.columns)
        for bound in row[1:]
    ]
    assert len(bounds) > 16_000 and bounds == sorted(bounds)


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.95, 1.0])
def test_exact_percentile_matches_spark_builtin(skewed, fraction):
    values = skewed.selectExpr("key", "position / 8 AS value")
    expected = values.groupBy("key").agg(
        F.percentile("value", fraction).alias("percentile"),
        F.max("value").alias("maximum"),
        F.count("*").alias("row_count"),
    )
    assert_same_rows(exact_percentile(values, ["key"], "value", fraction), expected)


def test_exact_percentile_skips_nan_and_keeps_infinity(spark):
    groups = {
        "all nan": [NAN, NAN],
        "some nan": [1.0, 3.0, NAN],
        "infinite": [1.0, INF, INF],
        "low": [-INF, 1.0],
    }
    df = frame(
        spark,
        [{"k": k, "v": v} for k, values in groups.items() for v in values],
        "k string, v double",
    )
    medians = dict(
        collect_rows(exact_percentile(df, ["k"], "v", 0.5), "k", "percentile")
    )
    assert medians == {"all nan": None, "some nan": 2.0, "infinite": INF, "low": -INF}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize(
    ("broadcast_limit", "adaptive"), [("10m", "true"), ("-1", "true"), ("-1", "false")]
)
def test_lookup_matches_plain_join_for_each_strategy(
    spark, configure, skewed, how, broadcast_limit, adaptive
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    configure("spark.sql.adaptive.enabled", adaptive)
    dimension = spark.range(0, 400).selectExpr("id AS key", "id * 2 AS double")
    assert_same_rows(
        lookup(skewed, dimension, ["key"], how), skewed.join(dimension, "key", how)
    )


def test_small_batch_lookup_prefilters_large_dimension_before_shuffle(spark):
    dimension = spark.range(2_000_000).selectExpr("id AS key", "id * 2 AS double")
    joined = lookup(spark.range(-1, 2).selectExpr("id AS key"), dimension, ["key"])
    assert collect_rows(joined, "key", "double") == [(-1, None), (0, 0), (1, 2)]
    assert "LeftSemi, BuildRight" in executed_plan(joined)


def test_lookup_allows_aqe_skew_join_between_aggregations(
    spark, configure, without_broadcast, skewed
):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    joined = lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(
        joined.groupBy("key").agg(F.sum("position"), F.max("count"))
    )


def test_salting_spreads_hot_key_and_duplicates_across_partitions(
    configure, without_broadcast, skewed
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert collect_rows(find_hot_keys(skewed, ["key"]), "key") == [(0,)]
    joined = salted_lookup(
        skewed, skewed.groupBy("key").agg(F.max("position").alias("top")), ["key"]
    )
    partition_sizes = [
        size
        for _, size in joined.groupBy(F.spark_partition_id())
        .agg(F.count("top"))
        .collect()
    ]
    assert sum(partition_sizes) == ROWS and max(partition_sizes) < ROWS / 3


@pytest.mark.parametrize(
    ("length", "slide"), [(60, 60), (100, 30), (61, 60), (20, 45), (300, 7)]
)
def test_window_metrics_match_naive_explode_and_aggregate(
    spark, awkward_dir, length, slide
):
    history = datasets.history(spark, awkward_dir)
    length_us = length * 60_000_000
    slide_us = slide * 60_000_000
    last_start = f"unix_micros(event_time) - pmod(unix_micros(event_time), {slide_us})"
    expected = (
        explode_directions(history)
        .selectExpr(
            "*",
            f"explode(sequence({last_start}, {last_start} - {length_us}, -{slide_us}L)) AS start",
        )
        .filter(f"unix_micros(event_time) < start + {length_us}")
        .groupBy("user_id", "direction", "start")
        .agg(
            F.avg("amount").alias("avg_amount"),
            F.count("*").alias("tx_count"),
            F.sum("amount").alias("total_amount"),
            F.count_distinct("counterparty_id").alias("distinct_counterparties"),
        )
        .selectExpr(
            "*",
            "timestamp_micros(start) AS window_start",
            f"timestamp_micros(start + {length_us}) AS window_end",
        )
    )
    spec = WindowSpec("odd", timedelta(minutes=length), timedelta(minutes=slide))
    assert_same_rows(
        compute_window_metrics(history, spec), expected.select(*WINDOW_COLUMNS)
    )


def test_extreme_amounts_do_not_affect_later_windows(spark):
    amounts = {0: 1e300, 1: 3e20, 2: NAN, 3: INF, 4: -INF, 6: 0.1, 7.5: 0.2}
    history = frame(
        spark,
        [
            transfer("a", "b", amount, at(hours=hour))
            for hour, amount in amounts.items()
        ],
    )
    totals = dict(
        collect_rows(
            compute_window_metrics(history, THREE_HOURS).filter("user_id = 'a'"),
            "window_start",
            "total_amount",
        )
    )
    assert [totals[at(hours=hour)] for hour in (-2, 4, 4.5, 5, 7)] == [
        1e300,
        -INF,
        0.1,
        0.3,
        0.2,
    ]


def test_window_totals_match_fsum_for_mixed_magnitudes(spark):
    rng = random.Random(1)
    rows = [
        transfer("a", "b", amount, at(hours=hour))
        for hour, amount in ((0, 1e35), (1, 1e15), (720, 0.125))
    ]
    for _ in range(1500):
        amount = rng.choice(
            [round(rng.uniform(0, 99), 2), rng.random() * 10 ** rng.randint(-30, 60)]
        )
        rows.append(
            transfer(
                f"u{rng.randrange(40)}", "b", amount, at(minutes=rng.randrange(3000))
            )
        )
    expected = defaultdict(list)
    for row in rows:
        last_start = row["event_time"] - (row["event_time"] - at()) % THREE_HOURS.slide
        for offset in range(6):
            expected[row["send_id"], last_start - offset * THREE_HOURS.slide].append(
                row["amount"]
            )
    sent = compute_window_metrics(frame(spark, rows), THREE_HOURS).filter(
        "direction = 'sent'"
    )
    totals = {
        (user, start): total
        for user, start, total in collect_rows(
            sent, "user_id", "window_start", "total_amount"
        )
    }
    assert (totals["a", at(hours=1)], totals["a", at(hours=720)]) == (1e15, 0.125)
    assert totals == pytest.approx(
        {key: math.fsum(amounts) for key, amounts in expected.items()}, rel=1e-12, abs=0
    )


def test_deduplicate_snapshots_keeps_latest_row_per_window(spark):
    columns = ("user_id", "direction", "window_end", "processed_at", "total_amount")
    rows = [
        ("a", "sent", 1, 5, 1.0),
        ("a", "sent", 1, 7, None),
        ("a", "sent", 2, 5, 3.0),
    ]
    rows.append(("a", "received", 1, 6, 4.0))
    deduplicated = deduplicate_snapshots(
        spark.createDataFrame([*rows, rows[0]], columns).coalesce(2)
    )
    assert collect_rows(deduplicated, *columns, "versions") == [
        (*rows[3], 1),
        (*rows[1], 3),
        (*rows[2], 1),
    ]


def test_windows_are_exploded_after_last_shuffle(spark, awkward_dir):
    plan = executed_plan(
        compute_window_metrics(datasets.history(spark, awkward_dir), SEVEN_DAYS)
    )
    assert plan.index("explode(sequence") < plan.index("Exchange")
    assert plan.count("FileScan") == 1 and "Python" not in plan and "tx_id" not in plan


def test_legs_scan_once_and_messages_are_parsed_once(spark, awkward_dir):
    assert (
        executed_plan(to_legs(datasets.history(spark, awkward_dir))).count("FileScan")
        == 1
    )
    assert (
        executed_plan(decode_transfers(datasets.records(spark, awkward_dir))).count(
            "from_json"
        )
        == 1
    )


def test_staged_tables_persist_in_scratch_dir_until_released(spark):
    staged = stage(spark.range(5))
    scratch_dir = spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    files = [path.removeprefix("file://") for path in staged.frame.inputFiles()]
    assert files and all(path.startswith(scratch_dir) for path in files)
    assert staged.succeeded_by(staged.frame.filter("id > 1")).frame.count() == 3
    assert not any(map(os.path.exists, files))
    assert new_scratch_path(spark, "table") != new_scratch_path(spark, "table")


def test_window_spec_rejects_zero_slide():
    with pytest.raises(ValueError):
        WindowSpec("stuck", timedelta(hours=1), timedelta(0))
