"""Sketch-based approximate queries and machine learning scores."""

from pyspark.sql import DataFrame, SparkSession

from txlens.jobs.upkeep import summarise_days
from txlens.learning import anomaly, fraud, segments, spending
from txlens.model import TRANSFER_CORE_COLUMNS
from txlens.operators import sketches
from txlens.plans.scratch import new_scratch_path
from txlens.sources.datasets import accounts, history


def approx_amount_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's high-amount threshold as the rolling seven-day 95th percentile."""
    return sketches.estimate_rolling_threshold(history(spark, data_dir))


def approx_counterparties_from_summaries(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Write daily summaries and roll them up to estimate distinct counterparties per user and calendar month."""
    summaries = summarise_days(
        history(spark, data_dir), new_scratch_path(spark, "daily-summaries")
    )
    return sketches.estimate_counterparties_by_period(summaries, summaries.month_start)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active users and edges in each seven-day sliding window."""
    return sketches.estimate_active_network(history(spark, data_dir))


def approx_busiest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with more than 2% of a day's sent or received legs."""
    return sketches.find_heavy_hitters(history(spark, data_dir))


def train_fraud_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fraud model, holding out the last three weeks, and return the scored holdout set."""
    model_path = new_scratch_path(spark, "fraud-scorer")
    return fraud.train_and_test(
        history(spark, data_dir), accounts(spark, data_dir), model_path
    )


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transfer's deviation from its sender's normal behaviour using an unsupervised model."""
    return anomaly.anomaly_scores(
        history(spark, data_dir).select(*TRANSFER_CORE_COLUMNS)
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments for peer comparison."""
    return segments.segment_users(history(spark, data_dir))


def estimate_spending_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sender's typical spending from their transfers, including senders with no account record."""
    return spending.estimate_spending(
        history(spark, data_dir), accounts(spark, data_dir)
    )


def screen_unprofiled_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually large transfers that profile screening misses because the sender has no account record."""
    transfers = history(spark, data_dir).select(*TRANSFER_CORE_COLUMNS, "tx_type")
    return spending.screen_unprofiled(transfers, accounts(spark, data_dir))
