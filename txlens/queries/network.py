"""Graph queries over the payment network built from the transfer history."""

from pyspark.sql import DataFrame, SparkSession

from txlens.network import communities, components, cycles, edges, rank, reach
from txlens.sources.datasets import history


def counterparty_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one weighted edge per sender-receiver pair, ranked among the sender's payees."""
    return edges.build_counterparty_edges(history(spark, data_dir))


def counterparty_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's exact out-degree, in-degree and counts of mutual and fraud-receiving counterparties."""
    return edges.compute_degrees(history(spark, data_dir))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's connected component, to identify isolated groups."""
    return components.find_connected_components(history(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fraud alerts that share parties into rings for investigation."""
    return components.find_fraud_rings(history(spark, data_dir))


def money_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's amount-weighted PageRank, a measure of direct and indirect inflow."""
    return rank.compute_pagerank(history(spark, data_dir))


def hops_from_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's shortest-path distance in hops from the nearest fraud receiver."""
    return reach.compute_hops_from_fraud(history(spark, data_dir))


def trace_flagged_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all users that flagged funds could have reached, with the earliest arrival time."""
    return reach.trace_flagged_funds(history(spark, data_dir))


def payment_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-user payment cycles, a money laundering pattern."""
    return cycles.find_payment_cycles(history(spark, data_dir))


def network_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's community, its size and the fraction of the user's transfers that are intra-community."""
    return communities.detect_communities(history(spark, data_dir))


def community_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfer counts, amounts and fraud alerts between communities."""
    transfers = history(spark, data_dir)
    return communities.compute_community_flows(
        transfers, communities.detect_communities(transfers)
    )
