"""Tests that memory, shuffle and disk usage stay bounded, even without the recommended session config."""

from datetime import timedelta

import pytest

from tests.compare import assert_same_rows, executed_plan
from tests.tables import NAN, at, frame, collect_rows, transfer
from txlens.jobs import results
from txlens.model import SEVEN_DAYS, STANDARD_WINDOWS, THREE_HOURS, WindowSpec
from txlens.network import communities
from txlens.network.links import PartitionedEdges
from txlens.operators.windows import compute_window_metrics
from txlens.plans import scratch
from txlens.plans.settings import by_default
from txlens.plans.sliding import to_panes
from txlens.streaming import windows

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture
def plain_session(spark):
    """Temporarily unset the config options specific to the CLI session."""
    conf_keys = (
        STATE_STORE,
        "spark.sql.maxConcurrentOutputFileWriters",
        "spark.sql.parquet.outputTimestampType",
    )
    original_conf = {key: spark.conf.get(key) for key in conf_keys}
    for key in conf_keys:
        spark.conf.unset(key)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_defaults_respect_session_config_and_persist_until_last_context_exits(
    spark, configure
):
    configure("spark.txlens.chosen", "mine")
    first, second = (
        by_default(spark, {"spark.txlens.chosen": "other", "spark.txlens.open": "1"})
        for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert (
            spark.conf.get("spark.txlens.chosen"),
            spark.conf.get("spark.txlens.open"),
        ) == ("mine", "1")
    assert (
        spark.conf.get("spark.txlens.chosen"),
        spark.conf.get("spark.txlens.open", None),
    ) == ("mine", None)


def collect_stages(spark, action):
    """Run an action and return the stages of the Spark jobs it triggers."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    last_stage_id = iter_stages().next().stageId()
    action()
    stages, newest_first = [], iter_stages()
    while (stage := newest_first.next()).stageId() > last_stage_id:
        stages.append(stage)
    return stages


def count_shuffled_rows(spark, action):
    """Run an action and return the total number of shuffle records written."""
    return sum(stage.shuffleWriteRecords() for stage in collect_stages(spark, action))


def test_updated_windows_merge_without_shuffling_every_window(spark, tmp_path):
    rows = [transfer("a", "b", 1.0), transfer("a", "b", 2.0, at(days=2))]
    sliding = results.SlidingWindows(spark, str(tmp_path), [SEVEN_DAYS])
    for batch_id, row in enumerate(rows):
        sliding.advance(frame(spark, [row]), batch_id)
    stored = sliding.tables[0].read().drop("processed_at")
    assert count_shuffled_rows(spark, stored.toArrow) < 50
    assert_same_rows(stored, compute_window_metrics(frame(spark, rows), SEVEN_DAYS))


def test_compaction_preserves_window_runs_across_periods_and_before_epoch(
    spark, tmp_path
):
    spec = WindowSpec("odd", timedelta(days=40), timedelta(hours=7), timedelta(0))
    table = results.WindowTable(spark, str(tmp_path), spec)
    expected_by_key = {}
    table._max_changes = 2
    for batch_id, days in enumerate(
        [(0, -30_000), (9, -30_011), (4,), (50, -29_990), (-20,)]
    ):
        batch_df = frame(
            spark, [transfer("a", "b", batch_id or NAN, at(days=day)) for day in days]
        )
        updates = results.pane_windows(
            results.leg_panes(batch_df, timedelta(hours=1)), spec
        )
        table.upsert(results.with_processed_at(updates), batch_id)
        batch_metrics = compute_window_metrics(batch_df, spec).toArrow()
        expected_by_key |= {
            (row["user_id"], row["window_start"]): row
            for row in batch_metrics.to_pylist()
        }
        expected = batch_metrics.from_pylist(
            list(expected_by_key.values()), batch_metrics.schema
        )
        assert_same_rows(table.read().drop("processed_at"), expected)


def test_late_event_is_stored_only_in_open_windows(spark, tmp_path):
    watermarked = windows.WatermarkedWindows(spark, str(tmp_path), THREE_HOURS)
    rows = [transfer("x", "y", time=at(hours=2))]
    watermarked.process(frame(spark, rows), 0)
    watermarked.process(frame(spark, [transfer("a", "b")]), 1)
    window_ends = collect_rows(
        watermarked.windows.read().filter("user_id = 'a'"), "window_end"
    )
    assert window_ends == [(at(hours=hours),) for hours in (2, 2.5, 3)]


def get_last_plan(spark):
    """Return the physical plan of the most recent action."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )


def test_partitioned_window_write_avoids_sort(spark, plain_session, tmp_path):
    metrics = spark.createDataFrame(
        compute_window_metrics(frame(spark, [transfer("a", "b")]), SEVEN_DAYS).toArrow()
    )
    original_conf = spark.conf.getAll
    results.WindowTable(spark, str(tmp_path), SEVEN_DAYS).replace(
        results.with_processed_at(metrics), 0
    )
    assert "InsertIntoHadoopFsRelation" in get_last_plan(
        spark
    ) and "Sort " not in get_last_plan(spark)
    assert spark.conf.getAll == original_conf


def test_pane_windows_uses_three_shuffles(spark):
    transfers = frame(
        spark, [transfer("a", "b", time=at(days=day)) for day in range(10)]
    )
    panes = spark.createDataFrame(
        results.leg_panes(transfers, SEVEN_DAYS.slide).toArrow()
    )
    assert (
        count_shuffled_rows(spark, results.pane_windows(panes, SEVEN_DAYS).toArrow)
        == 3 * 20
    )


def test_rebuild_shares_shuffles_across_window_tables(spark, tmp_path):
    history = frame(
        spark,
        [
            transfer(f"a{n % 7}", f"b{n % 5}", n / 8, at(hours=5 * n))
            for n in range(200)
        ],
    )
    history.count()
    single_window = results.SlidingWindows(spark, str(tmp_path / "one"), [THREE_HOURS])
    multi_window = results.SlidingWindows(
        spark, str(tmp_path / "four"), STANDARD_WINDOWS
    )
    baseline = count_shuffled_rows(spark, lambda: single_window.rebuild(history, 0))
    assert (
        count_shuffled_rows(spark, lambda: multi_window.rebuild(history, 0))
        < 1.2 * baseline
    )
    for table in multi_window.tables:
        assert_same_rows(
            table.read().drop("processed_at"),
            compute_window_metrics(history, table.spec),
        )


def test_rebuild_shuffles_each_leg_once_for_windows_and_panes(spark, tmp_path):
    history = frame(
        spark,
        [
            transfer(f"a{n % 7}", f"b{n % 5}", n / 8, at(hours=2 * n))
            for n in range(500)
        ],
    )
    history.count()
    sliding = results.SlidingWindows(spark, str(tmp_path), [THREE_HOURS, SEVEN_DAYS])
    assert count_shuffled_rows(spark, lambda: sliding.rebuild(history, 0)) < 4 * 500
    panes = sliding.panes.read()
    assert_same_rows(
        panes, results.leg_panes(history, sliding.width).select(*panes.columns)
    )


def test_lifetime_metrics_and_pairs_share_one_history_scan(spark, tmp_path):
    write_transfers(spark, tmp_path / "pairs", 50).crossJoin(
        spark.range(200)
    ).write.parquet(str(tmp_path / "history"))
    history = spark.read.parquet(str(tmp_path / "history"))
    table = results.LifetimeTable(spark, str(tmp_path))
    stages = collect_stages(spark, lambda: table.rebuild(history, 0))
    assert sum(stage.inputRecords() for stage in stages) < 1.5 * 10_000
    assert_same_rows(
        table.read().drop("processed_at"), results.lifetime_metrics(history)
    )
    assert table._pairs.read().count() == 50


def test_history_compresses_rows_below_raw_tx_id_size(spark, tmp_path):
    transfers = (
        spark.range(20_000, numPartitions=1)
        .crossJoin(frame(spark, [transfer("a", "b")]))
        .coalesce(1)
    )
    transfers = transfers.selectExpr("* EXCEPT (tx_id)", "md5(string(id)) AS tx_id")
    stored = results.history_table(spark, str(tmp_path)).append(transfers, 0)
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 24 * 20_000
    )
    assert_same_rows(stored, transfers.select(*stored.columns))


def test_window_lookup_prunes_unrelated_windows(spark, tmp_path):
    sliding = results.SlidingWindows(spark, str(tmp_path), [THREE_HOURS])
    sliding.advance(
        frame(spark, [transfer("a", "b", time=at(days=3 * n)) for n in range(100)]), 0
    )
    sliding.advance(frame(spark, [transfer("a", "b")]), 1)
    (table,) = sliding.tables
    previous_windows = table.read_around(table.read_last_write(), as_of=0).drop(
        "processed_at"
    )
    assert count_shuffled_rows(spark, previous_windows.toArrow) < 50
    assert_same_rows(
        previous_windows,
        compute_window_metrics(frame(spark, [transfer("a", "b")]), THREE_HOURS),
    )


def test_large_graph_iteration_does_not_broadcast_node_tables(spark):
    ring = spark.range(20_000).selectExpr("id", "explode(array(1, -1)) AS step")
    endpoints = (
        "md5(string(id)) AS user_id",
        "md5(string(pmod(id + step, 20000))) AS counterparty_id",
    )
    nodes = spark.range(20_000).selectExpr(
        endpoints[0], "2L AS strength", "md5(string(id)) AS group_id"
    )
    with communities._with_node_strengths(
        ring.selectExpr(*endpoints, "1L AS weight")
    ) as edges:
        best_moves = communities._find_best_moves(edges, nodes, 1 / 40_000)
        joins = [
            line
            for line in executed_plan(best_moves).splitlines()
            if "Join" in line and "Inner" in line
        ]
        assert joins and not any("Broadcast" in line for line in joins)
        assert (
            best_moves.filter("best != group_id AND volume = 2 AND inside = 0").count()
            == 20_000
        )
        assert (
            count_shuffled_rows(
                spark, edges.leaving_often(nodes.select("user_id", "group_id")).toArrow
            )
            == 20_000
        )


def make_disjoint_edges(spark, count):
    endpoints = ("md5(string(id)) AS user_id", "md5(string(id ^ 1)) AS counterparty_id")
    return scratch.stage(
        spark.range(2 * count).selectExpr(*endpoints, "3L AS weight")
    ).frame


@pytest.mark.parametrize("splits_skew", ["true", "false"])
def test_large_graph_node_strengths_are_not_collected_to_driver(
    spark, configure, splits_skew
):
    configure("spark.sql.adaptive.skewJoin.enabled", splits_skew)
    weighted_edges = make_disjoint_edges(spark, 40_000)
    outputs = []
    stages = collect_stages(
        spark, lambda: outputs.append(communities._with_node_strengths(weighted_edges))
    )
    with outputs[0] as edges:
        assert edges.table.filter("strength = 3").count() == 80_000
    assert max(stage.resultSize() for stage in stages) < 1_000_000


def test_iteration_task_count_depends_on_graph_size_not_shuffle_partitions(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", "300")
    weighted_edges = make_disjoint_edges(spark, 10_000)
    with PartitionedEdges(weighted_edges) as edges:
        edges.leaving_often(weighted_edges.select("user_id")).count()
        stages = collect_stages(
            spark, edges.leaving_often(weighted_edges.select("user_id")).toArrow
        )
    assert (
        max(stage.numCompleteTasks() for stage in stages)
        <= spark.sparkContext.defaultParallelism
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) == 20_000


def write_transfers(spark, path, count):
    endpoints = ("md5(string(id % 999)) AS send_id", "md5(string(id)) AS receive_id")
    spark.range(count).selectExpr(
        *endpoints, "1D AS amount", "timestamp_seconds(id) AS event_time"
    ).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_window_partition_count_scales_with_transfer_count(spark, configure, tmp_path):
    configure(
        "spark.txlens.storedBytesPerTask",
        str(100_000 // spark.sparkContext.defaultParallelism),
    )
    small_input_partitions, large_input_partitions = (
        compute_window_metrics(
            write_transfers(spark, tmp_path / str(count), count), SEVEN_DAYS
        ).rdd.getNumPartitions()
        for count in (2_000, 12_000)
    )
    assert large_input_partitions >= 3 * small_input_partitions


def test_pane_partition_count_scales_with_pair_count(spark, configure, tmp_path):
    configure(
        "spark.txlens.storedBytesPerTask",
        str(100_000 // spark.sparkContext.defaultParallelism),
    )
    tables = (
        write_transfers(spark, tmp_path / str(count), count)
        for count in (2_000, 12_000)
    )
    small_input_partitions, large_input_partitions = (
        to_panes(
            df, ["send_id", "receive_id"], [THREE_HOURS], {}
        ).rdd.getNumPartitions()
        for df in tables
    )
    assert large_input_partitions >= 3 * small_input_partitions
