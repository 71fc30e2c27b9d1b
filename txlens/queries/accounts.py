"""Account queries over transfers and orders: profiles, balances and settlement."""

from pyspark.sql import DataFrame, SparkSession

from txlens.model import TRANSFER_CORE_COLUMNS
from txlens.operators import accounts as profiles
from txlens.operators import ledger, settlement
from txlens.sources.datasets import accounts, history, orders


def enrich_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transfer with the bank, income and typical spending of both parties."""
    return profiles.enrich_parties(
        history(spark, data_dir).select(*TRANSFER_CORE_COLUMNS),
        accounts(spark, data_dir),
    )


def unlisted_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parties with no matching account record, which bypass all profile and balance checks."""
    return profiles.find_unmatched_parties(
        history(spark, data_dir), accounts(spark, data_dir)
    )


def misstated_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose messages specify the wrong bank, which misroutes interbank settlement."""
    return profiles.find_bank_mismatches(
        history(spark, data_dir), accounts(spark, data_dir)
    )


def screen_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers above the sender's normal maximum, with the ratio of the amount to the sender's income."""
    screened = profiles.screen_amounts(
        history(spark, data_dir), accounts(spark, data_dir)
    )
    return screened.select(
        *TRANSFER_CORE_COLUMNS, "tx_type", "normal_bound", "income_ratio"
    )


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's observed and expected payment counts for peak and off-peak hours."""
    return profiles.build_activity_profile(
        history(spark, data_dir), accounts(spark, data_dir)
    )


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running balance after every debit and credit."""
    return ledger.running_balance(history(spark, data_dir), accounts(spark, data_dir))


def overdraft_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that were sent despite insufficient funds."""
    return ledger.find_overdrafts(running_balance(spark, data_dir))


def daily_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inflow, outflow and closing balance per account for the last 90 days, including inactive days."""
    return ledger.daily_balances(history(spark, data_dir), accounts(spark, data_dir))


def interbank_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily gross and net flows between each pair of banks."""
    return ledger.compute_interbank_flows(history(spark, data_dir))


def settle_payment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds check result for each order, as if orders were processed sequentially."""
    return settlement.settle_orders(orders(spark, data_dir), accounts(spark, data_dir))
