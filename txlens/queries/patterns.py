"""Queries that detect fraud patterns in user behaviour over time."""

from pyspark.sql import DataFrame, SparkSession

from txlens.operators import anomalies, patterns
from txlens.sources.datasets import accounts, history


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the two high-amount rules and the profile screening rule against fraud labels."""
    return anomalies.backtest_rules(history(spark, data_dir), accounts(spark, data_dir))


def sender_history_at_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transfer with its sender's point-in-time trailing metrics, using only earlier transfers."""
    return patterns.with_sender_history(history(spark, data_dir))


def velocity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sender's peak three-hour total with their lifetime hourly rate."""
    return patterns.find_velocity_spikes(history(spark, data_dir))


def peak_fan_in_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's seven-day windows of peak fan-in and fan-out, to detect collection or dispersal of funds."""
    return patterns.find_peak_fan_in_out(history(spark, data_dir))


def new_payee_high_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-amount transfers to payees the sender has never paid before."""
    return patterns.find_new_payee_high_amounts(history(spark, data_dir))


def outflow_after_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the receiver's outflow and first outgoing transfer time within three hours after each fraud alert."""
    return patterns.compute_outflow_after_alerts(history(spark, data_dir))


def transfer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's transfers to detect bursts that fixed windows would split or dilute."""
    return patterns.detect_bursts(history(spark, data_dir))
