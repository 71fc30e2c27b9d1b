"""Analyst dashboard queries: recent activity, flagged transfers and dashboard panels."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.functions.times import shift_timestamp
from txlens.jobs.backfill import backfill
from txlens.jobs.dashboard import load_dashboard
from txlens.operators import activity, anomalies, summary
from txlens.operators.legs import explode_directions
from txlens.operators.windows import compute_labelled_window_metrics, max_event_time
from txlens.plans.scratch import new_scratch_path, stage
from txlens.sources.datasets import history, history_path, register_views


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recent transfers."""
    return activity.recent_activity(history(spark, data_dir))


def recent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 users most recently active as sender or receiver."""
    return activity.recent_users(history(spark, data_dir))


def user_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest event time and register the history as the `transfers` view for ad hoc SQL."""
    register_views(transfers=history(spark, data_dir))
    return activity.last_seen(spark.table("transfers"))


def live_activity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live view as of 0, 10 and 60 seconds after the latest transfer."""
    transfers = history(spark, data_dir)
    max_ts = max_event_time(transfers)
    return activity.build_live_view(
        transfers,
        [shift_timestamp(max_ts, timedelta(seconds=offset)) for offset in (0, 10, 60)],
    )


def fresh_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transfers at most ten seconds old, as of -5, 10 and 60 seconds from the latest transfer."""
    transfers = history(spark, data_dir)
    # Use a literal timestamp so predicate pushdown can skip older data.
    max_ts = F.timestamp_micros(
        F.lit(transfers.selectExpr("unix_micros(max(event_time))").first()[0]).cast(
            "bigint"
        )
    )
    return activity.get_fresh_activity(
        transfers,
        [shift_timestamp(max_ts, timedelta(seconds=offset)) for offset in (-5, 10, 60)],
    )


def replay_flags_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the live view for each past micro-batch: its latest 50 transfers with anomaly flags."""
    return activity.build_live_view_by_batch(history(spark, data_dir))


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each transfer as fraud, high-amount or neither, using a global threshold."""
    return anomalies.flag_anomalies(
        history(spark, data_dir).select(*activity.ACTIVITY_COLUMNS)
    )


def flag_anomalies_per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers flagged as fraud or high-amount, using per-sender thresholds."""
    flagged = anomalies.flag_anomalies_per_sender(history(spark, data_dir))
    return flagged.filter("anomaly != ''").select(
        *activity.ACTIVITY_COLUMNS, "threshold", "anomaly"
    )


def window_detail_recent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drill-down view: the latest 20 rows of each window table, computed for recent users only."""
    transfers = history(spark, data_dir)
    users = stage(activity.recent_users(transfers)).frame
    return summary.window_detail(
        compute_labelled_window_metrics(
            summary.filter_by_users(explode_directions(transfers), users)
        ),
        users,
    )


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all seven result tables, load the dashboard from them and return its summary."""
    output_path = new_scratch_path(spark, "dashboard")
    backfill(spark, history_path(data_dir), output_path, include_recent=True)
    return load_dashboard(
        spark, output_path, clock=max_event_time(history(spark, data_dir))
    ).summary
