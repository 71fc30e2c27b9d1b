"""Standalone streaming consumers of the transfer feed, each maintaining one output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txlens.jobs.results import (
    LifetimeTable,
    history_table,
    recent_users_table,
    with_processed_at,
)
from txlens.model import (
    RECORD_KEY,
    RECORD_KEY_SCHEMA,
    TRANSFER_CORE_COLUMNS,
    TRANSFER_CORE_SCHEMA,
    TRANSFER_SCHEMA,
)
from txlens.operators.activity import recent_users
from txlens.operators.ingest import decode_transfers
from txlens.operators.lifetime import approx_lifetime_metrics
from txlens.sources.tables import AppendTable
from txlens.streaming.job import StreamJob


def start_history(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Write valid transfers to the typed, append-only history table."""
    table = history_table(spark, job.output)
    return job.run(decode_transfers(job.records(spark)), table.append, [table])


def consumed_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of valid transfers with their source partition and offset."""
    return AppendTable(
        spark, f"{output}/consumed_transfers", f"{RECORD_KEY_SCHEMA}, {TRANSFER_SCHEMA}"
    )


def start_consumer(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Append valid transfers with their partition and offset to record exactly what was consumed."""
    table = consumed_table(spark, job.output)
    return job.run(
        decode_transfers(job.records(spark), keep=RECORD_KEY), table.append, [table]
    )


def start_recent_users(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Overwrite the recent users table using only the current micro-batch, skipping empty batches."""
    table = recent_users_table(spark, job.output)

    def overwrite_recent_users(records: DataFrame, batch_id: int) -> None:
        if not records.isEmpty():
            table.replace(recent_users(decode_transfers(records)), batch_id)

    return job.run(job.records(spark), overwrite_recent_users, [table])


def start_lifetime(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Overwrite the lifetime metrics table after each micro-batch from checkpointed running totals.

    Individual transfers are not retained. The state holds one fixed-size row per user and direction.
    """
    table = LifetimeTable(spark, job.output)

    def overwrite_lifetime_metrics(metrics: DataFrame, batch_id: int) -> None:
        table.replace(with_processed_at(metrics), batch_id)

    metrics = approx_lifetime_metrics(decode_transfers(job.records(spark)))
    return job.run(metrics, overwrite_lifetime_metrics, [table], "complete")


def deduplicated_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of deduplicated transfers."""
    return AppendTable(spark, f"{output}/unique_transfers", TRANSFER_CORE_SCHEMA)


def start_dedupe(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Append the first occurrence of each transfer and drop duplicates, no matter how late they arrive.

    The deduplication key is the ID, parties, amount and time. Transfers with a null ID are always appended.
    """
    table = deduplicated_table(spark, job.output)
    # `dropDuplicates` would shuffle all duplicates of a transfer to one task, while an aggregation combines them
    # map-side. The batch timestamp, which is stable across replays, identifies first occurrences.
    transfers = decode_transfers(job.records(spark)).withColumn(
        "batch_time", F.current_timestamp()
    )
    flagged_transfers = (
        transfers.filter("tx_id IS NOT NULL")
        .groupBy(*TRANSFER_CORE_COLUMNS)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    # Transfers with a null ID never count as duplicates, so they bypass the state store.
    null_id_transfers = transfers.filter("tx_id IS NULL").select(*TRANSFER_CORE_COLUMNS)
    return job.run(
        flagged_transfers.filter("is_new").drop("is_new").union(null_id_transfers),
        table.append,
        [table],
        "update",
    )
