"""Connected components of the transfer graph."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.messages import is_fraud
from txlens.model import PAIR_KEY
from txlens.network.edges import get_distinct_users
from txlens.operators.legs import explode_directions
from txlens.operators.lifetime import merge_total_aggs, compute_pair_totals
from txlens.plans.lookup import lookup, lookup_often, salted_lookup
from txlens.plans.scratch import stage


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = (
        "least(send_id, receive_id) AS send_id",
        "greatest(send_id, receive_id) AS receive_id",
    )
    return (
        edges.filter("send_id != receive_id").selectExpr(*sorted_endpoints).distinct()
    )


def map_ids_to_groups(
    df: DataFrame, column: str, groups: DataFrame, often: bool = False
) -> DataFrame:
    """Replace each ID in `column` that matches a `user_id` in `groups` with its `group_id`.

    Set `often` in jobs that repeat this lookup many times, so that `groups` is broadcast only if it is tiny.
    """
    mapping = groups.selectExpr(f"user_id AS {column}", "group_id AS _name")
    joined = (lookup_often if often else lookup)(df, mapping, [column])
    return joined.withColumn(column, F.coalesce("_name", column)).drop("_name")


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Assign each user in `edges` a `group_id` that identifies their connected component.

    Uses graph contraction (Bögeholz, Brand and Todor, ICDE 2020): each node is merged into a nearby node, and
    this repeats on the contracted graph until no edges remain. High-degree nodes are preferred as merge targets,
    so a hub's neighbours merge into it in one step. Ties are broken by hash, which shrinks even a path graph by a
    constant factor per step.
    """
    groups = get_distinct_users(edges).selectExpr("user_id", "user_id AS group_id")
    remaining = stage(_to_undirected_edges(edges))
    seeds = itertools.count()
    while not remaining.frame.isEmpty():
        targets = _find_merge_targets(remaining.frame, next(seeds))
        groups = map_ids_to_groups(groups, "group_id", targets)
        contracted = map_ids_to_groups(
            map_ids_to_groups(remaining.frame, "send_id", targets),
            "receive_id",
            targets,
        )
        remaining = remaining.succeeded_by(_to_undirected_edges(contracted))
    return stage(groups).frame


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Point each node to the highest-degree node among itself and its neighbours, then follow two such pointers."""
    directed_edges = explode_directions(edges)
    degrees = directed_edges.groupBy("counterparty_id").agg(
        F.count("*").alias("degree")
    )
    self_priority = (
        f"struct(count(1) AS degree, xxhash64({seed}, user_id) AS luck, user_id AS id)"
    )
    neighbour_priority = f"struct(degree, xxhash64({seed}, counterparty_id) AS luck, counterparty_id AS id)"
    neighbours = lookup(directed_edges, degrees, ["counterparty_id"], "inner").groupBy(
        "user_id"
    )
    parents = stage(
        neighbours.agg(
            F.expr(
                f"greatest({self_priority}, max({neighbour_priority})).id AS group_id"
            )
        )
    )
    return parents.succeeded_by(
        map_ids_to_groups(parents.frame, "group_id", parents.frame)
    ).frame


def canonicalize_groups(groups: DataFrame, prefix: str) -> DataFrame:
    """Replace `group_id` with `<prefix>_id`, the group's minimum `user_id`, and add `<prefix>_size`."""
    labels = groups.groupBy("group_id").agg(
        F.min("user_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    # Salt the join to handle skew: one group usually contains most users.
    return salted_lookup(groups, labels, ["group_id"], "inner").drop("group_id")


def find_connected_components(transfers: DataFrame) -> DataFrame:
    """Return each user's connected component and its size, ignoring transfer direction."""
    return canonicalize_groups(
        assign_component_ids(transfers.select(*PAIR_KEY)), "component"
    )


def find_fraud_rings(transfers: DataFrame) -> DataFrame:
    """Return one row per set of fraud alerts that are connected through shared parties."""
    alerts = stage(compute_pair_totals(transfers.filter(is_fraud()))).frame
    legs = lookup(
        explode_directions(alerts), assign_component_ids(alerts), ["user_id"], "inner"
    )
    member_counts = legs.groupBy("group_id").agg(
        F.expr("min(user_id) AS ring_id"),
        F.expr("count(DISTINCT user_id) AS member_count"),
        F.expr(
            "count(DISTINCT user_id) FILTER (WHERE direction = 'sent') AS sender_count"
        ),
        F.expr(
            "count(DISTINCT user_id) FILTER (WHERE direction = 'received') AS receiver_count"
        ),
    )
    totals = (
        legs.filter("direction = 'sent'").groupBy("group_id").agg(*merge_total_aggs())
    )
    return (
        member_counts.join(totals, "group_id")
        .drop("group_id")
        .withColumnRenamed("tx_count", "alert_count")
    )
