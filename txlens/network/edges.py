"""Nodes, edges and non-iterative metrics of the transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.messages import is_fraud
from txlens.functions.money import is_positive, money_sum
from txlens.model import PAIR_KEY
from txlens.operators.legs import explode_directions
from txlens.operators.lifetime import transfer_total_aggs
from txlens.plans.lookup import lookup
from txlens.plans.running import with_running_aggregates


def get_distinct_users(transfers: DataFrame) -> DataFrame:
    """Return each distinct `user_id` that appears as a sender or receiver."""
    return transfers.selectExpr(
        "explode(array(send_id, receive_id)) AS user_id"
    ).distinct()


def build_amount_weighted_edges(transfers: DataFrame) -> DataFrame:
    """Build directed edges whose `weight` is the sum of positive amounts sent, excluding self-transfers."""
    payments = transfers.filter(is_positive("amount")).filter("send_id != receive_id")
    return payments.groupBy(*PAIR_KEY).agg(money_sum("amount").alias("weight"))


def build_counterparty_edges(transfers: DataFrame) -> DataFrame:
    """Return each sender-receiver pair's totals, reverse transfer count and rank among the sender's payees."""
    edges = transfers.groupBy(*PAIR_KEY).agg(
        *transfer_total_aggs(), F.count_if(is_fraud()).alias("fraud_count")
    )
    reverse_edges = edges.selectExpr(
        "receive_id AS send_id", "send_id AS receive_id", "tx_count AS reverse_count"
    )
    joined = edges.join(reverse_edges, list(PAIR_KEY), "left").fillna(
        0, ["reverse_count"]
    )
    ranked = with_running_aggregates(
        joined,
        ["send_id"],
        [-F.col("tx_count"), "receive_id"],
        sums={"payee_rank": F.lit(1)},
    )
    return ranked.select(
        *PAIR_KEY,
        "tx_count",
        "total_amount",
        "fraud_count",
        "first_event",
        "last_event",
        "reverse_count",
        "payee_rank",
    )


def compute_degrees(transfers: DataFrame) -> DataFrame:
    """Count each user's counterparties: payees, payers, mutual, total, and those who received a fraud transfer."""
    fraud_receivers = (
        transfers.filter(is_fraud())
        .filter("send_id != receive_id")
        .selectExpr("receive_id AS counterparty_id", "true AS flagged")
        .distinct()
    )
    counterparties = (
        explode_directions(transfers)
        .groupBy("user_id", "counterparty_id")
        .agg(
            F.expr("bool_or(direction = 'sent') AS payee"),
            F.expr("bool_or(direction = 'received') AS payer"),
        )
    )
    conditions = {
        "out_degree": "payee",
        "in_degree": "payer",
        "mutual_count": "payee AND payer",
        "degree": "true",
        "flagged_partners": "flagged",
    }
    count_exprs = (
        f"count_if(user_id != counterparty_id AND {cond}) AS {name}"
        for name, cond in conditions.items()
    )
    return (
        lookup(counterparties, fraud_receivers, ["counterparty_id"])
        .groupBy("user_id")
        .agg(*map(F.expr, count_exprs))
    )
