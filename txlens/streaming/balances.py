"""Streaming job that incrementally updates account balances from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txlens.operators.ingest import decode_transfers
from txlens.operators.ledger import closing_balances, aggregate_money_flows, to_postings
from txlens.plans.lookup import salted_lookup
from txlens.plans.scratch import stage
from txlens.sources.tables import AppendTable, VersionedTable
from txlens.streaming.job import StreamJob


def balances_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of each account's starting balance, streamed debit and credit totals, and current balance."""
    schema = "account_id string, start_cents bigint, debit_cents bigint, credit_cents bigint, balance_cents bigint"
    return VersionedTable(spark, f"{output_dir}/balances", schema, ["account_id"])


def quarantine_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of legs not posted because their amount or resulting account totals overflow 64-bit cents."""
    schema = "account_id string, direction string, tx_id string, amount double, event_time timestamp"
    return AppendTable(spark, f"{output_dir}/legs_set_aside", schema)


def start_balances(
    spark: SparkSession, job: StreamJob, accounts: DataFrame, history: DataFrame
) -> StreamingQuery:
    """Start a query that upserts changed balances per micro-batch. The first run initializes them from `history`.

    Legs that overflow are quarantined, since they would otherwise fail the query on every restart.
    See `quarantine_table`.
    """
    balances = balances_table(spark, job.output)
    quarantine = quarantine_table(spark, job.output)
    if balances.last_batch() is None:
        initial_balances = closing_balances(history, accounts).selectExpr(
            "user_id AS account_id",
            "closing_cents AS start_cents",
            "0L AS debit_cents",
            "0L AS credit_cents",
            "closing_cents AS balance_cents",
        )
        balances.replace(initial_balances, batch_id=-1)

    def update_balances(transfers: DataFrame, batch_id: int) -> None:
        legs = stage(to_postings(transfers, "tx_id", "amount", "event_time"))
        affected = (
            balances.read()
            .withColumnRenamed("account_id", "user_id")
            .join(aggregate_money_flows(legs.frame), "user_id")
        )
        totals = affected.selectExpr(
            "user_id AS account_id",
            "is_whole",
            "start_cents",
            "try_add(debit_cents, out_cents) AS debit_cents",
            "try_add(credit_cents, in_cents) AS credit_cents",
        )
        balance_expr = "try_add(start_cents, try_subtract(credit_cents, debit_cents)) AS balance_cents"
        updated_balances = stage(totals.selectExpr("*", balance_expr))
        overflows = updated_balances.frame.filter(
            "NOT is_whole OR balance_cents IS NULL"
        )
        if not overflows.isEmpty():
            candidate_legs = salted_lookup(
                legs.frame,
                overflows.selectExpr("*", "account_id AS user_id"),
                ["user_id"],
                "inner",
            )
            quarantine.append(
                candidate_legs.filter("cents IS NULL OR balance_cents IS NULL"),
                batch_id,
            )
        balances.upsert(
            updated_balances.frame.filter("balance_cents IS NOT NULL"), batch_id
        )
        legs.release()
        updated_balances.release()

    return job.run(decode_transfers(job.records(spark)), update_balances, [balances])
