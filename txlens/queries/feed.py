"""Batch queries over the message feed: publishing, decoding and health checks."""

from pyspark.sql import DataFrame, SparkSession

from txlens.jobs import publish, upkeep
from txlens.model import RECORD_KEY
from txlens.operators import feed_health, ingest
from txlens.plans.scratch import new_scratch_path
from txlens.sources.datasets import accounts, orders, records
from txlens.sources.feed import FolderFeed


def publish_transfer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish payment orders to a directory as JSON messages and return those messages."""
    target = FolderFeed(new_scratch_path(spark, "published"), "text")
    return publish.publish_orders(
        orders(spark, data_dir), accounts(spark, data_dir), target
    )


def decode_transfer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid transfers from the feed, keeping each record's partition and offset."""
    return ingest.decode_transfers(records(spark, data_dir), keep=RECORD_KEY)


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records rejected at ingestion, with the reason, to the quarantine table and return it."""
    return upkeep.quarantine(
        records(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing offsets, which consumers skip silently."""
    return feed_health.find_offset_gaps(records(spark, data_dir))


def feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per ten-second interval, with a running total, to measure load on the monitor."""
    return feed_health.compute_throughput(records(spark, data_dir))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving transfers per day for each of the four watermark delays."""
    return feed_health.count_late_arrivals(
        ingest.decode_transfers(records(spark, data_dir), keep=["appended_at"])
    )
