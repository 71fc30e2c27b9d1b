"""Detection of payment cycles."""

from pyspark.sql import DataFrame

from txlens.network.edges import build_amount_weighted_edges
from txlens.operators.legs import explode_directions
from txlens.plans.lookup import lookup
from txlens.plans.scratch import stage


def find_payment_cycles(transfers: DataFrame) -> DataFrame:
    """Find every cycle `user_1` -> `user_2` -> `user_3` -> `user_1`, with the minimum weight of its three edges.

    Each cycle is found once, at its lowest-degree node, by checking whether one of that node's higher-degree
    payees pays one of its higher-degree payers. With m edges, no node has more than sqrt(2m) higher-degree
    neighbours and hubs have almost none, so the join never enumerates all pairs of a hub's neighbours.
    """
    edges = stage(build_amount_weighted_edges(transfers)).frame
    degrees = stage(explode_directions(edges).groupBy("user_id").count()).frame
    ranked = edges
    for role in ("send", "receive"):
        role_degrees = degrees.selectExpr(
            f"user_id AS {role}_id", f"count AS {role}_degree"
        )
        ranked = lookup(ranked, role_degrees, [f"{role}_id"], "inner")

    ascending = "send_degree < receive_degree OR send_degree = receive_degree AND send_id < receive_id"
    out_edges = ranked.filter(ascending).selectExpr(
        "send_id AS pivot", "receive_id AS payee", "weight AS paid"
    )
    in_edges = ranked.filter(f"NOT ({ascending})").selectExpr(
        "receive_id AS pivot", "send_id AS payer", "weight AS repaid"
    )
    paths = out_edges.join(in_edges, "pivot").filter("payee != payer")
    closing_edges = edges.selectExpr(
        "send_id AS payee", "receive_id AS payer", "weight AS passed"
    )
    cycles = lookup(paths, closing_edges, ["payee", "payer"], "inner").selectExpr(
        "least(array(pivot, payee, payer), array(payee, payer, pivot), array(payer, pivot, payee)) AS users",
        "least(paid, passed, repaid) AS circled_amount",
    )
    return cycles.selectExpr(
        "users[0] AS user_1",
        "users[1] AS user_2",
        "users[2] AS user_3",
        "circled_amount",
    )
