"""Reachability from fraud receivers in the transfer graph."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.functions.messages import is_fraud
from txlens.functions.money import is_positive
from txlens.network.edges import get_distinct_users
from txlens.network.links import PartitionedEdges
from txlens.plans.lookup import lookup
from txlens.plans.scratch import stage

_EDGE_EXPRS = ("send_id AS user_id", "receive_id AS counterparty_id")


def _propagate_min_label(
    edges: DataFrame, seeds: DataFrame, offer: Column, is_spent: Column | None = None
) -> DataFrame:
    """Propagate labels from `seeds` and return the minimum `label` that reaches each user.

    `offer` computes the message sent along an edge from its source's `label`; null sends nothing. Only users whose
    label just improved send messages, until convergence. `is_spent`, evaluated on the target's `label`, marks edges
    that can never improve it. These edges are pruned each time the iteration count doubles.
    """
    with ExitStack() as stack:
        graph = stack.enter_context(PartitionedEdges(edges))
        state, iteration = (
            stage(seeds.selectExpr("user_id", "label", "true AS improved")),
            0,
        )
        while not (frontier := state.frame.filter("improved")).isEmpty():
            if is_spent is not None and iteration.bit_count() == 1:
                target_labels = state.frame.selectExpr(
                    "user_id AS counterparty_id", "label"
                )
                active_edges = lookup(
                    graph.table, target_labels, ["counterparty_id"]
                ).filter(~is_spent.eqNullSafe(True))
                with stack.pop_all():
                    graph = stack.enter_context(
                        PartitionedEdges(active_edges.drop("label"))
                    )
            iteration += 1
            messages = graph.leaving(frontier).select(
                F.col("counterparty_id").alias("user_id"), offer.alias("offer")
            )
            next_state = (
                state.frame.unionByName(
                    messages.filter("offer IS NOT NULL"), allowMissingColumns=True
                )
                .groupBy("user_id")
                .agg(
                    F.expr("min(label) AS held"),
                    F.expr("min(coalesce(label, offer)) AS label"),
                )
                .selectExpr(
                    "user_id", "label", "held IS DISTINCT FROM label AS improved"
                )
            )
            state = state.succeeded_by(next_state)
    return state.frame.drop("improved")


def compute_hops_from_fraud(transfers: DataFrame) -> DataFrame:
    """Compute each user's shortest-path distance in `hops` from a fraud receiver, and that `nearest_source`.

    Both are null for unreachable users.
    """
    sources = (
        transfers.filter(is_fraud()).selectExpr("receive_id AS user_id").distinct()
    )
    reached = _propagate_min_label(
        transfers.selectExpr(*_EDGE_EXPRS).distinct(),
        sources.selectExpr(
            "user_id", "struct(0 AS hops, user_id AS nearest_source) AS label"
        ),
        offer=F.expr("struct(label.hops + 1 AS hops, label.nearest_source)"),
    )
    return (
        get_distinct_users(transfers)
        .join(reached, "user_id", "left")
        .select("user_id", "label.*")
    )


def trace_flagged_funds(transfers: DataFrame) -> DataFrame:
    """Find the users that flagged funds could have reached via time-ordered payments, with the earliest arrival time.

    `direct` is true if the user received a fraud transfer at exactly that time.
    """
    valid_transfers = transfers.filter(
        F.col("event_time").isNotNull() & is_positive("amount")
    )
    fraud_by_receiver = valid_transfers.filter(is_fraud()).groupBy(
        F.col("receive_id").alias("user_id")
    )
    seeds = fraud_by_receiver.agg(F.min("event_time").alias("label"))
    reached = _propagate_min_label(
        valid_transfers.selectExpr(*_EDGE_EXPRS, "event_time").distinct(),
        seeds,
        offer=F.expr("if(event_time >= label, event_time, NULL)"),
        is_spent=F.expr("event_time >= label"),
    )
    return reached.join(
        seeds.withColumnRenamed("label", "alerted_at"), "user_id", "left"
    ).selectExpr("user_id", "label AS reached_at", "alerted_at <=> label AS direct")
