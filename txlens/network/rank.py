"""Amount-weighted PageRank on the transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.model import PAIR_KEY
from txlens.network.edges import get_distinct_users, build_amount_weighted_edges
from txlens.network.links import PartitionedEdges
from txlens.plans.lookup import lookup
from txlens.plans.scratch import stage

# Virtual node that collects the score to redistribute uniformly. User IDs are prefixed to avoid colliding with it.
_TELEPORT_NODE = "'pool'"
_USER_PREFIX = "u"

# Number of iterations chained into one query plan before the scores are materialized.
_ITERATIONS_PER_STAGE = 7


def compute_pagerank(
    transfers: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each user's PageRank `score` over edges weighted by the amount sent. The scores sum to 1.

    Each user distributes a `damping` fraction of their score to their payees. The remainder, and the entire score
    of dangling nodes (users with no payees), is redistributed uniformly.
    """
    prefixed = transfers.selectExpr(
        "amount",
        *(f"concat('{_USER_PREFIX}', {party}) AS {party}" for party in PAIR_KEY),
    )
    with PartitionedEdges(_build_transitions(prefixed, damping)) as edges:
        # The first iteration distributes the teleport node's score, which initializes all users uniformly.
        state = stage(
            transfers.sparkSession.sql(
                f"SELECT {_TELEPORT_NODE} AS user_id, 1D AS score"
            )
        )
        for completed in range(0, iterations + 1, _ITERATIONS_PER_STAGE):
            scores = state.frame
            for _ in range(min(_ITERATIONS_PER_STAGE, iterations + 1 - completed)):
                by_receiver = edges.leaving(scores).groupBy(
                    F.expr("counterparty_id AS user_id")
                )
                scores = by_receiver.agg(F.expr("sum(score * share) AS score"))
            state = state.succeeded_by(scores)
    user_scores = state.frame.filter(f"user_id != {_TELEPORT_NODE}")
    return user_scores.selectExpr(
        f"substring(user_id, {len(_USER_PREFIX) + 1}) AS user_id", "score"
    )


def _build_transitions(transfers: DataFrame, damping: float) -> DataFrame:
    """Build edges with the `share` of its score that each source passes on, so an iteration is one join and sum.

    Whenever a user receives score, the part that will not go to their payees is also credited to the teleport node.
    That node always holds the score to redistribute next, so no iteration needs a global sum over the previous one.
    """
    edges = build_amount_weighted_edges(transfers)
    out_weights = edges.groupBy("send_id").agg(F.sum("weight").alias("paid"))
    users = stage(
        get_distinct_users(transfers)
        .selectExpr("user_id AS send_id")
        .join(out_weights, "send_id", "left")
    ).frame

    to_payees = lookup(edges, users, ["send_id"]).selectExpr(
        *PAIR_KEY, f"{damping}D * (weight / paid) AS share"
    )
    from_teleport = users.selectExpr(
        _TELEPORT_NODE, "send_id", f"1 / {max(users.count(), 1)}"
    )
    to_users = to_payees.union(from_teleport)

    teleport_shares = users.selectExpr(
        "send_id AS receive_id", f"if(paid IS NULL, 1, 1 - {damping}D) AS withheld"
    )
    to_teleport = lookup(to_users, teleport_shares, ["receive_id"]).groupBy(
        "send_id", F.expr(_TELEPORT_NODE)
    )
    transitions = to_users.union(to_teleport.agg(F.expr("sum(share * withheld)")))
    return transitions.toDF("user_id", "counterparty_id", "share")
