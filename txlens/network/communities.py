"""Community detection on the transfer graph, and money flows between communities.

This is the Louvain method (Blondel et al., 2008) with parallel moves. It optimizes modularity, which discounts
edges to high-degree nodes; plain label propagation would merge the whole graph through those hubs.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.messages import is_fraud
from txlens.functions.money import money_sum
from txlens.model import PAIR_KEY
from txlens.network.components import canonicalize_groups, map_ids_to_groups
from txlens.network.edges import get_distinct_users
from txlens.network.links import PartitionedEdges
from txlens.operators.legs import explode_directions
from txlens.plans.lookup import lookup_often
from txlens.plans.scratch import Staged, stage

_ENDPOINT_COLUMNS = ("user_id", "counterparty_id")


def detect_communities(
    transfers: DataFrame, resolution: float = 1.0, tolerance: float = 1e-4
) -> DataFrame:
    """Return each user's `community_id`, `community_size` and share of intra-community transfers (`internal_share`).

    Edges are weighted by transfer count in both directions; self-transfers are ignored. The first level clusters
    users and each later level clusters the resulting communities, until modularity improves by at most `tolerance`.
    Modularity never decreases. A higher `resolution` gives smaller communities. The result is deterministic.
    """
    pair_counts = (
        explode_directions(transfers.filter("send_id != receive_id"))
        .groupBy(*_ENDPOINT_COLUMNS)
        .count()
    )
    user_edges = stage(pair_counts.withColumnRenamed("count", "weight")).frame
    members = get_distinct_users(transfers).selectExpr("user_id", "user_id AS group_id")
    for groups, _ in levels(user_edges, resolution, tolerance):
        members = _map_nodes_to_groups(members, groups, "group_id")
    members = stage(members).frame

    edges = _map_nodes_to_groups(
        user_edges.selectExpr("*", "user_id AS own"), members, "counterparty_id", "own"
    )
    internal_shares = edges.groupBy("user_id").agg(
        F.expr(
            "sum(if(own = counterparty_id, weight, 0)) / sum(weight) AS internal_share"
        )
    )
    return canonicalize_groups(members, "community").join(
        internal_shares.hint("merge"), "user_id", "left"
    )


def _map_nodes_to_groups(df: DataFrame, groups: DataFrame, *columns: str) -> DataFrame:
    """Replace the node IDs in `columns` with their group IDs, avoiding large broadcasts through the driver."""
    for column in columns:
        df = map_ids_to_groups(df, column, groups, often=True)
    return df


def levels(
    weighted_edges: DataFrame, resolution: float, tolerance: float
) -> Iterator[tuple[DataFrame, list[float]]]:
    """Yield each Louvain level's `group_id` assignments and its modularity initially and after each accepted pass."""
    edges = _with_node_strengths(weighted_edges)
    while True:
        with edges:
            groups, modularities = _move_nodes(edges, resolution, tolerance)
            yield groups, modularities
            if modularities[-1] - modularities[0] <= tolerance:
                return
            merged = _map_nodes_to_groups(edges.table, groups, *_ENDPOINT_COLUMNS)
            coarsened = _with_node_strengths(
                merged.groupBy(*_ENDPOINT_COLUMNS).agg(F.sum("weight").alias("weight"))
            )
        edges = coarsened


def _with_node_strengths(weighted_edges: DataFrame) -> PartitionedEdges:
    """Add the target node's `strength` (weighted degree) to each edge, to avoid a lookup in every pass."""
    strengths = weighted_edges.groupBy(F.col("user_id").alias("counterparty_id")).agg(
        F.sum("weight").alias("strength")
    )
    return PartitionedEdges(
        lookup_often(weighted_edges, strengths, ["counterparty_id"])
    )


def _move_nodes(
    edges: PartitionedEdges, resolution: float, tolerance: float
) -> tuple[DataFrame, list[float]]:
    """Starting from singleton groups, move each node to the neighbouring group with the highest modularity gain.

    Within a pass, all moves go toward larger groups or all toward smaller ones, so that neighbours cannot swap.
    Parallel moves can still conflict, so a pass is accepted only if it increases modularity. The level ends after
    two consecutive passes without a gain above `tolerance`.
    """
    total_weight = edges.table.agg(F.sum("weight")).first()[0] or 1
    move_conditions = {
        to_larger: f"best != group_id AND is_larger = {to_larger}"
        for to_larger in (True, False)
    }

    def evaluate_assignment(nodes: DataFrame) -> tuple[Staged, float, dict[bool, bool]]:
        best_moves = stage(_find_best_moves(edges, nodes, resolution / total_weight))
        # Use exact sums so that row order cannot affect whether a pass is accepted.
        sum_exprs = ("sum(inside)", "sum(CAST(strength AS decimal(19)) * volume)")
        totals = best_moves.frame.selectExpr(
            *sum_exprs, *(f"bool_or({cond})" for cond in move_conditions.values())
        )
        internal_weight, expected, *has_moves = totals.first()
        modularity = (internal_weight or 0) / total_weight - resolution * int(
            expected or 0
        ) / total_weight**2
        return (
            best_moves,
            modularity,
            dict(zip(move_conditions, has_moves, strict=True)),
        )

    strengths = edges.table.groupBy("user_id").agg(F.sum("weight").alias("strength"))
    state, modularity, can_move = evaluate_assignment(
        strengths.selectExpr("*", "user_id AS group_id")
    )
    modularities, to_larger, stalled_passes = [modularity], False, 0
    while stalled_passes < 2:
        stalled_passes, to_larger = stalled_passes + 1, not to_larger
        if not can_move[to_larger]:
            continue
        moved = state.frame.selectExpr(
            "user_id",
            "strength",
            f"if({move_conditions[to_larger]}, best, group_id) AS group_id",
        )
        candidate, modularity, candidate_can_move = evaluate_assignment(moved)
        if modularity > modularities[-1] + tolerance:
            stalled_passes = 0
        if modularity > modularities[-1]:
            state, candidate, can_move = candidate, state, candidate_can_move
            modularities.append(modularity)
        candidate.release()
    return state.frame.select("user_id", "group_id"), modularities


def _find_best_moves(
    edges: PartitionedEdges, nodes: DataFrame, penalty: float
) -> DataFrame:
    """Find each node's `best` group by modularity gain, and whether it `is_larger` than the current group.

    Also returns the node's edge weight `inside` its current group and that group's `volume`.
    """
    volumes = nodes.groupBy("group_id").agg(F.expr("sum(strength) AS volume"))
    # Each edge carries everything needed to score a candidate. The hint avoids broadcasting the volumes in every pass.
    nodes = nodes.join(volumes.hint("shuffle_hash"), "group_id")
    out_edges = edges.leaving_often(nodes.select("user_id", "group_id", "volume"))
    candidate_cols = ("group_id", "volume", "strength")
    neighbour_weight = "if(user_id = counterparty_id, 0, weight) AS pull"
    candidates = (
        out_edges.selectExpr(
            "counterparty_id AS user_id",
            *candidate_cols,
            "weight",
            neighbour_weight,
            "false AS is_home",
        )
        .unionByName(
            nodes.selectExpr(
                "user_id",
                *candidate_cols,
                "0L AS weight",
                "0L AS pull",
                "true AS is_home",
            )
        )
        .groupBy("user_id", *candidate_cols)
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(pull) AS pull"),
            F.expr("bool_or(is_home) AS is_home"),
        )
    )
    gain = f"pull - {penalty}D * strength * (volume - if(is_home, strength, 0))"
    best_moves = candidates.groupBy("user_id", "strength").agg(
        F.expr(f"max(struct({gain}, is_home, volume, group_id)) AS top"),
        F.expr("max(if(is_home, group_id, NULL)) AS home"),
        F.expr("max(if(is_home, volume, NULL)) AS volume"),
        F.expr("max(if(is_home, weight, NULL)) AS inside"),
    )
    is_larger = "top.volume > volume OR top.volume = volume AND top.group_id > home AS is_larger"
    passthrough_cols = ("user_id", "strength", "inside", "volume")
    return best_moves.selectExpr(
        *passthrough_cols, "home AS group_id", "top.group_id AS best", is_larger
    )


def compute_community_flows(transfers: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate counts, amounts and fraud alerts for each ordered pair of different communities.

    `members` is the output of `detect_communities`.
    """
    groups = stage(members.selectExpr("user_id", "community_id AS group_id")).frame
    pair_totals = transfers.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("tx_count"),
        money_sum("amount").alias("total_amount"),
        F.count_if(is_fraud()).alias("fraud_count"),
    )
    cross_edges = _map_nodes_to_groups(pair_totals, groups, *PAIR_KEY).filter(
        "send_id != receive_id"
    )
    return cross_edges.groupBy(
        F.col("send_id").alias("from_community"),
        F.col("receive_id").alias("to_community"),
    ).agg(
        F.count("*").alias("link_count"),
        F.sum("tx_count").alias("tx_count"),
        money_sum("total_amount").alias("total_amount"),
        F.sum("fraud_count").alias("fraud_count"),
    )
