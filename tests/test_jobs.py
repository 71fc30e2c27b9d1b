"""Test the persisted output and idempotency of the batch jobs."""

from dataclasses import fields

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.tables import at, frame, transfer
from txlens.jobs import upkeep
from txlens.jobs.archive import Archive
from txlens.jobs.dashboard import load_dashboard
from txlens.jobs.results import LifetimeTable, SlidingWindows
from txlens.model import SEVEN_DAYS
from txlens.operators.lifetime import lifetime_metrics
from txlens.operators.windows import compute_window_metrics
from txlens.sources import datasets


def test_dashboard_is_empty_before_monitor_writes_output(spark, tmp_path):
    panels = load_dashboard(spark, str(tmp_path / "nothing"))
    assert all(getattr(panels, panel.name).collect() == [] for panel in fields(panels))
    assert len(panels.summary.columns) == 31


def test_incremental_updates_match_full_recompute_and_are_idempotent(
    spark, awkward_dir, tmp_path
):
    history_df = datasets.history(spark, awkward_dir)
    lifetime = LifetimeTable(spark, str(tmp_path))
    weekly = SlidingWindows(spark, str(tmp_path), [SEVEN_DAYS])
    for batch_id in (2, 7, 7, 20, 3, 20):
        lifetime.catch_up(history_df, batch_id)
        weekly.catch_up(history_df, batch_id)
    assert_same_rows(lifetime.read().drop("processed_at"), lifetime_metrics(history_df))
    assert_same_rows(
        weekly.tables[0].read().drop("processed_at"),
        compute_window_metrics(history_df, SEVEN_DAYS),
    )


def test_lifetime_update_needs_only_new_batch_and_recovers_from_partial_write(
    spark, awkward_dir, tmp_path
):
    history_df = datasets.history(spark, awkward_dir)
    lifetime = LifetimeTable(spark, str(tmp_path))
    lifetime.catch_up(history_df, 8)
    lifetime.catch_up(history_df.filter("batch_id = 20"), 20)
    (max((tmp_path / "lifetime").iterdir()) / "_SUCCESS").unlink()
    assert lifetime.last_batch() == 8
    lifetime.catch_up(history_df.filter("batch_id = 20"), 20)
    assert_same_rows(lifetime.read().drop("processed_at"), lifetime_metrics(history_df))


def test_feed_merge_is_idempotent(spark, awkward_dir, tmp_path):
    merged = upkeep.MergedHistory(spark, str(tmp_path))
    row_counts = []
    for _ in range(2):
        merged.start_from(datasets.history(spark, awkward_dir))
        merged.merge(datasets.records(spark, awkward_dir))
        row_counts.append(
            (merged.transfers.read().count(), merged.unmatched.read().count())
        )
    assert row_counts[0] == row_counts[1] and row_counts[0][1] > 0
    assert merged.unmatched.read().filter("tx_id IS NOT NULL").isEmpty()


def test_repair_history_is_idempotent(spark, awkward_dir, tmp_path):
    history_df = datasets.history(spark, awkward_dir)
    repaired_df = upkeep.repair_history(history_df, str(tmp_path / "once")).select(
        *history_df.columns
    )
    assert_same_rows(
        upkeep.repair_history(repaired_df, str(tmp_path / "twice")).drop("copies"),
        repaired_df,
    )


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, awkward_dir, tmp_path
):
    history_df = datasets.history(spark, awkward_dir)
    compacted_df = upkeep.compact_history(history_df, str(tmp_path / "compact"))
    assert_same_rows(compacted_df.drop("event_day"), history_df)
    file_counts = {
        path.name: len(list(path.glob("*.parquet")))
        for path in (tmp_path / "compact").glob("event_day=*")
    }
    assert "event_day=undated" in file_counts and set(file_counts.values()) == {1}


def test_rearchiving_from_live_or_full_history_does_not_double_count(
    spark, awkward_dir, tmp_path
):
    history_df = datasets.history(spark, awkward_dir)
    archive = Archive(spark, str(tmp_path))
    assert archive.take_from(history_df, kept_days=10) == archive.take_from(
        history_df, kept_days=10
    )
    initial_count = archive.archived().count()
    late_df = frame(spark, [transfer("a", "b", time=at(days=-900), batch_id=99)])
    archive.take_from(archive.live().union(late_df), kept_days=10)
    assert archive.archived().count() == initial_count + 1 > 1
    archive.take_from(history_df.union(late_df), kept_days=0)
    assert_same_rows(
        archive.archived().union(archive.live()), history_df.union(late_df)
    )
    metrics_df = archive.lifetime_metrics().drop("archived_count", "live_count")
    assert_same_rows(
        metrics_df,
        lifetime_metrics(history_df.union(late_df)).select(*metrics_df.columns),
    )
