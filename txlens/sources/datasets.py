"""Readers for the bank's four input tables, stored as `<name>.parquet` files or directories under `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from txlens.model import ACCOUNT_SCHEMA, HISTORY_SCHEMA, ORDER_SCHEMA, RECORD_SCHEMA


def history_path(data_dir: str) -> str:
    """Return the path of the transfer history table."""
    return f"{data_dir}/tx_history.parquet"


def records_path(data_dir: str) -> str:
    """Return the path of the archived feed records."""
    return f"{data_dir}/feed_records.parquet"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all successfully ingested transfers, each with the ID of the micro-batch that wrote it."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_path(data_dir))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed records, including invalid ones."""
    return spark.read.schema(RECORD_SCHEMA).parquet(records_path(data_dir))


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accounts table, in which `account_id` and `account_no` are each unique."""
    return spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{data_dir}/accounts.parquet")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unpublished payment orders, one row per `order_id`."""
    return spark.read.schema(ORDER_SCHEMA).parquet(f"{data_dir}/payment_orders.parquet")


def register_views(**dataframes: DataFrame) -> None:
    """Register each DataFrame as a temporary view named after its keyword argument."""
    for name, df in dataframes.items():
        df.createOrReplaceTempView(name)
