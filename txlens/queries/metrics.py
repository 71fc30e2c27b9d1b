"""Per-user metrics over the stored transfer history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from txlens.model import SEVEN_DAYS, THREE_HOURS, THREE_MONTHS, THREE_WEEKS, WindowSpec
from txlens.operators import legs, lifetime, summary, windows
from txlens.sources.datasets import history


def transfer_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each transfer into sent and received legs, the input to all per-user metrics."""
    return legs.to_legs(history(spark, data_dir))


def lifetime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime totals, distinct counterparties and average rates per user and direction."""
    return lifetime.lifetime_metrics(history(spark, data_dir))


def window_metrics_3h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics over 3-hour windows sliding every 30 minutes, to detect sudden bursts."""
    return windows.compute_window_metrics(history(spark, data_dir), THREE_HOURS)


def window_metrics_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics over 7-day windows sliding every hour, to track weekly behaviour."""
    return windows.compute_window_metrics(history(spark, data_dir), SEVEN_DAYS)


def window_metrics_3w(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics over 21-day windows sliding every 6 hours, to detect gradual changes."""
    return windows.compute_window_metrics(history(spark, data_dir), THREE_WEEKS)


def window_metrics_3mo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics over 90-day windows sliding every day, as the long-term baseline."""
    return windows.compute_window_metrics(history(spark, data_dir), THREE_MONTHS)


def window_metrics_custom(
    spark: SparkSession,
    data_dir: str,
    length: timedelta = timedelta(hours=24),
    slide: timedelta = timedelta(hours=10),
) -> DataFrame:
    """Compute metrics over custom sliding windows; `length` need not be a multiple of `slide`."""
    return windows.compute_window_metrics(
        history(spark, data_dir), WindowSpec("custom", length, slide)
    )


def trailing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's trailing 3-hour, 7-day, 3-week and 3-month metrics as of the latest transfer."""
    return windows.compute_trailing_metrics(history(spark, data_dir))


def latest_window_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per user and direction from each of the four window tables."""
    return windows.compute_latest_windows(history(spark, data_dir))


def counterparty_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's counterparties gained and lost between consecutive windows, for all four window lengths."""
    return windows.compute_counterparty_deltas(history(spark, data_dir))


def user_summary_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's wide summary for every user, using trailing periods instead of sliding windows."""
    transfers = history(spark, data_dir)
    return summary.build_user_summary(
        lifetime.lifetime_metrics(transfers),
        windows.compute_trailing_metrics(transfers),
    )
