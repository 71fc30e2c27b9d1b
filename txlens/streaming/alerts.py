"""Streaming jobs that flag suspicious transfers as they arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txlens.functions.messages import is_fraud
from txlens.functions.times import to_micros, slot
from txlens.learning.fraud import FraudScorer
from txlens.model import RECORD_KEY, RECORD_KEY_SCHEMA, TRANSFER_CORE_SCHEMA
from txlens.operators.accounts import generate_alerts
from txlens.operators.ingest import decode_transfers
from txlens.operators.patterns import ONWARD_PERIOD
from txlens.sources.tables import AppendTable
from txlens.streaming.job import StreamJob

# Transfers whose event time and arrival time differ by more than this are excluded from the onward payment join.
CLOCK_SKEW_TOLERANCE = timedelta(days=2)


def alerts_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of transfers that triggered an alert."""
    alert_fields = "sender_bank string, income_ratio double, alert string"
    return AppendTable(
        spark,
        f"{output_dir}/alerts",
        f"{RECORD_KEY_SCHEMA}, {TRANSFER_CORE_SCHEMA}, {alert_fields}",
    )


def start_screening(
    spark: SparkSession, job: StreamJob, accounts: DataFrame
) -> StreamingQuery:
    """Start a query that flags transfers labelled as fraud or exceeding the sender's normal spending."""
    alerts = alerts_table(spark, job.output)

    def screen_batch(transfers: DataFrame, batch_id: int) -> None:
        alerts.append(generate_alerts(transfers, accounts), batch_id)

    return job.run(
        decode_transfers(job.records(spark), keep=RECORD_KEY), screen_batch, [alerts]
    )


def scores_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of fraud probabilities, one row per valid record."""
    return AppendTable(
        spark,
        f"{output_dir}/fraud_scores",
        f"{RECORD_KEY_SCHEMA}, tx_id string, score double",
    )


def start_scoring(
    spark: SparkSession, job: StreamJob, model_path: str
) -> StreamingQuery:
    """Start a query that scores every transfer with the saved `FraudScorer`."""
    scorer = FraudScorer.load(spark, model_path)
    scores = scores_table(spark, job.output)

    def score_batch(transfers: DataFrame, batch_id: int) -> None:
        scores.append(scorer.score(transfers), batch_id)

    return job.run(
        decode_transfers(job.records(spark), keep=RECORD_KEY), score_batch, [scores]
    )


def onward_payments_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table that pairs fraud alerts with onward payments made by their receivers."""
    schema = (
        "alert_tx_id string, alert_time timestamp, alert_amount double, via_id string, "
        "onward_tx_id string, onward_time timestamp, onward_amount double, onward_receive_id string"
    )
    return AppendTable(spark, f"{output_dir}/onward_transfers", schema)


def join_onward_payments(
    transfers: DataFrame,
    period: timedelta = ONWARD_PERIOD,
    tolerance: timedelta = CLOCK_SKEW_TOLERANCE,
    num_salts: int = 16,
) -> DataFrame:
    """Join each fraud alert to its receiver's payments to others within `period`, regardless of arrival order.

    `transfers` must be a stream ordered by `appended_at`. Eligible transfers are then out of order by at most
    twice the `tolerance`, so a watermark with that delay evicts state without dropping matches. The join key
    includes a time bucket and a salt to reduce skew from hot accounts; only alerts, which are rare, are replicated.
    """
    watermark_delay = f"{to_micros(2 * tolerance + timedelta(seconds=1))} microseconds"
    eligible = transfers.filter(
        f"abs(unix_micros(event_time) - unix_micros(appended_at)) <= {to_micros(tolerance)}"
    )
    eligible = eligible.withColumn("slot", slot("event_time", period))

    alerts = (
        eligible.filter(is_fraud())
        .selectExpr("*", "explode(array(slot, slot + 1)) AS alert_slot")
        .selectExpr(
            "tx_id AS alert_tx_id",
            "event_time AS alert_time",
            "amount AS alert_amount",
            "receive_id AS via_id",
            "alert_slot",
            f"explode(sequence(0, {num_salts - 1})) AS alert_salt",
        )
        .withWatermark("alert_time", watermark_delay)
    )
    payments = (
        eligible.filter("send_id != receive_id")
        .selectExpr(
            "tx_id AS onward_tx_id",
            "event_time AS onward_time",
            "amount AS onward_amount",
            "receive_id AS onward_receive_id",
            "send_id",
            "slot",
            f"pmod(hash(tx_id, receive_id, record_offset), {num_salts}) AS salt",
        )
        .withWatermark("onward_time", watermark_delay)
    )
    join_condition = F.expr(
        f"""via_id = send_id AND alert_slot = slot AND alert_salt = salt AND onward_time > alert_time
            AND onward_time <= alert_time + INTERVAL {to_micros(period)} MICROSECONDS"""
    )
    return alerts.join(payments, join_condition).drop(
        "alert_slot", "alert_salt", "send_id", "slot", "salt"
    )


def start_onward_matching(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Start a query that writes each `join_onward_payments` match once, as soon as both transfers have arrived."""
    matches = onward_payments_table(spark, job.output)
    transfers = decode_transfers(
        job.records(spark), keep=("record_offset", "appended_at")
    )
    return job.run(join_onward_payments(transfers), matches.append, [matches])
