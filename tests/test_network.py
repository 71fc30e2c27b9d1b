"""Stress tests for graph algorithms on long chains, hubs and planted communities."""

import os
import random
from collections import Counter, defaultdict

import pytest

from tests.compare import executed_plan
from tests.tables import frame, collect_rows, transfer
from txlens.network.communities import (
    detect_communities,
    compute_community_flows,
    levels,
)
from txlens.network.components import find_connected_components
from txlens.network.cycles import find_payment_cycles
from txlens.network.links import PartitionedEdges
from txlens.operators.legs import explode_directions
from txlens.sources import datasets


def make_network_df(spark, edges):
    return frame(spark, [transfer(sender, receiver) for sender, receiver in edges])


def modularity(edges, community_by_user):
    internal_edge_count = sum(
        community_by_user[sender] == community_by_user[receiver]
        for sender, receiver in edges
    )
    volumes = Counter(community_by_user[user] for edge in edges for user in edge)
    return internal_edge_count / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def test_long_chain_is_one_connected_component(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(499)]
    components = find_connected_components(
        make_network_df(spark, [*chain, ("x", "y"), ("z", "z")])
    )
    assert Counter(collect_rows(components, "component_id", "component_size")) == {
        ("n000", 500): 500,
        ("x", 2): 2,
        ("z", 1): 1,
    }


def test_cycle_detection_avoids_join_explosion_on_hub(spark):
    # Joining the hub's 40,000 payers with its 40,000 payees would produce 1.6 billion paths.
    spokes = spark.range(40_000).selectExpr(
        "stack(2, 'hub', concat('u', id), concat('u', id), 'hub') AS (send_id, receive_id)",
        "5D AS amount",
    )
    cycles = find_payment_cycles(spokes.union(spark.sql("SELECT 'u1', 'u2', 3D")))
    assert collect_rows(cycles, "user_1", "user_2", "user_3", "circled_amount") == [
        ("hub", "u1", "u2", 3.0)
    ]


def test_partitioned_edges_split_hub_and_join_without_reshuffling(
    spark, without_broadcast
):
    star = spark.range(9000).selectExpr(
        "if(id % 3 < 2, 'hub', string(id)) AS user_id", "string(id) AS counterparty_id"
    )
    with PartitionedEdges(star) as edges:
        outgoing_edges = edges.leaving(star.select("user_id").distinct())
        partition_sizes = Counter(
            collect_rows(
                outgoing_edges.selectExpr("spark_partition_id() AS task"), "task"
            )
        )
        assert partition_sizes.total() == 9000 and max(partition_sizes.values()) < 3000
        assert (
            "Exchange"
            not in executed_plan(outgoing_edges).partition("InMemoryTableScan")[0]
        )
    assert not any(
        os.path.exists(path.removeprefix("file://"))
        for path in edges.table.inputFiles()
    )


def test_detects_planted_communities_despite_hub(spark):
    rng = random.Random(5)
    clusters = [[f"{prefix}{i}" for i in range(10)] for prefix in "abcde"]
    edges = [tuple(rng.sample(cluster, 2)) for cluster in clusters for _ in range(150)]
    edges += [("hub", user) for cluster in clusters for user in cluster] + [
        ("a1", "b1"),
        ("a1", "b1"),
        ("alone", "alone"),
    ]
    tx_types = {"a1": "fraud_alert"}
    transfers = frame(
        spark,
        [
            transfer(*edge, 2.5, tx_type=tx_types.get(edge[0], "transfer"))
            for edge in edges
        ],
    )

    communities = detect_communities(transfers)
    community_by_user = dict(collect_rows(communities, "user_id", "community_id"))
    assert all(
        community_by_user[user] == cluster[0]
        for cluster in clusters
        for user in cluster
    )
    assert collect_rows(
        communities.filter("user_id = 'alone'"), "community_size", "internal_share"
    ) == [(1, None)]

    edges_by_community_pair = defaultdict(list)
    for edge in edges:
        edges_by_community_pair[tuple(map(community_by_user.get, edge))].append(edge)
    flows = compute_community_flows(transfers, communities)
    assert collect_rows(flows, *flows.columns) == sorted(
        (
            *pair,
            len(set(group)),
            len(group),
            2.5 * len(group),
            sum(sender in tx_types for sender, _ in group),
        )
        for pair, group in edges_by_community_pair.items()
        if pair[0] != pair[1]
    )


def test_modularity_is_non_decreasing_and_levels_run_until_convergence(spark):
    ring = [(f"n{i * 37 % 61}", f"n{(i + 1) * 37 % 61}") for i in range(61)]
    weighted_edges = explode_directions(make_network_df(spark, ring)).selectExpr(
        "user_id", "counterparty_id", "1L AS weight"
    )
    community_by_user, scores_by_level = {user: user for user, _ in ring}, []
    for groups, scores in levels(weighted_edges, resolution=1.0, tolerance=0.0):
        group_by_node = dict(collect_rows(groups, "user_id", "group_id"))
        community_by_user = {
            user: group_by_node[node] for user, node in community_by_user.items()
        }
        assert scores[-1] == pytest.approx(modularity(ring, community_by_user))
        scores_by_level.append(scores)
    assert (
        len(scores_by_level) > 2
        and len(scores_by_level[-1]) == 1
        and sum(scores_by_level, []) == sorted(sum(scores_by_level, []))
    )


def test_sample_network_communities_have_high_modularity(spark, sample_dir):
    history = datasets.history(spark, sample_dir)
    edges = collect_rows(
        history.filter("send_id != receive_id"), "send_id", "receive_id"
    )
    communities = detect_communities(history)
    community_by_user = dict(collect_rows(communities, "user_id", "community_id"))
    assert modularity(edges, community_by_user) > 0.6

    user, share = collect_rows(
        communities.filter("internal_share < 1"), "user_id", "internal_share"
    )[0]
    is_internal = [
        community_by_user[sender] == community_by_user[receiver]
        for sender, receiver in edges
        if user in (sender, receiver)
    ]
    assert share == pytest.approx(sum(is_internal) / len(is_internal))
