"""Table maintenance jobs. Each job writes a new table and leaves its input unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.jobs.results import MonitorHistory
from txlens.model import RECORD_KEY, RECORD_KEY_SCHEMA, TRANSFER_SCHEMA
from txlens.operators.history import drop_repeats, event_day, unseen_transfers
from txlens.operators.ingest import decode_transfers, get_rejected_records
from txlens.operators.sketches import daily_summaries
from txlens.plans.scratch import stage
from txlens.sources.folders import Folder
from txlens.sources.tables import AppendTable


def _write_new_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine(records: DataFrame, path: str) -> DataFrame:
    """Write the records rejected during ingestion, with the rejection reason, for inspection and replay."""
    return _write_new_table(get_rejected_records(records), path)


def repair_history(history: DataFrame, path: str) -> DataFrame:
    """Write a deduplicated copy of the history, with one row per transfer."""
    return _write_new_table(drop_repeats(history), path)


def compact_history(history: DataFrame, path: str) -> DataFrame:
    """Write the history partitioned by `event_day`, so time-range scans can prune partitions."""
    # Rebalancing writes one file per low-volume day and splits larger days into files of the advisory partition size.
    rebalanced = history.withColumn("event_day", event_day()).hint(
        "rebalance", "event_day"
    )
    return _write_new_table(
        rebalanced.sortWithinPartitions("event_day", "event_time"), path, "event_day"
    )


def consolidate_history(spark: SparkSession, output: str, path: str) -> None:
    """Compact all of a monitor's transfers into the new folder `path` and register it as the inherited history.

    This is safe while the monitor is running. The compacted micro-batch folders are never read again and can be
    deleted.
    """
    history = MonitorHistory(spark, output)
    if (last_batch_id := history.last_batch()) is not None:
        compact_history(history.read().filter(F.col("batch_id") <= last_batch_id), path)
        history.inherit(Folder(spark, path).uri, up_to=last_batch_id)


def summarise_days(history: DataFrame, path: str) -> DataFrame:
    """Write the daily counterparty summaries, partitioned by `month_start`."""
    summaries = daily_summaries(history).withColumn(
        "month_start", F.trunc("event_date", "month")
    )
    return _write_new_table(summaries, path, "month_start")


class MergedHistory:
    """A history into which feeds are merged on `tx_id`. The `origin` column is either 'history' or 'feed'.

    Valid records with a null `tx_id` cannot be matched and are written to the `unmatched` table instead.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        metadata_schema = f"{RECORD_KEY_SCHEMA}, appended_at timestamp"
        self.transfers = AppendTable(
            spark, f"{output}/merged_history", f"{TRANSFER_SCHEMA}, origin string"
        )
        self.unmatched = AppendTable(
            spark, f"{output}/without_tx_id", f"{metadata_schema}, {TRANSFER_SCHEMA}"
        )

    def start_from(self, history: DataFrame) -> None:
        """Initialise the table with a copy of an existing history. No-op if already initialised."""
        self.transfers.append(history.withColumn("origin", F.lit("history")), 0)

    def merge(self, records: DataFrame) -> None:
        """Append the transfers that are not already stored. This operation is idempotent."""
        decoded = stage(decode_transfers(records, keep=(*RECORD_KEY, "appended_at")))
        new_transfers = unseen_transfers(
            decoded.frame, self.transfers.read()
        ).withColumn("origin", F.lit("feed"))
        unmatched = decoded.frame.filter("tx_id IS NULL").join(
            self.unmatched.read(), list(RECORD_KEY), "left_anti"
        )
        for table, df in ((self.transfers, new_transfers), (self.unmatched, unmatched)):
            table.append(df, (table.last_batch() or 0) + 1)
        decoded.release()
