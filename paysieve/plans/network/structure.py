"""Structure of the payment graph: connected components, communities and centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.draws import DEFAULT_SEED
from paysieve.functions.money import safe_divide
from paysieve.functions.rules import succeeded
from paysieve.operators.graph.communities import find_communities
from paysieve.operators.graph.components import connected_components
from paysieve.operators.graph.edges import symmetrize_edges, hash_endpoints, relabel
from paysieve.operators.graph.pagerank import pagerank
from paysieve.operators.joins import lookup_join
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import materialize


def build_transfer_edges(payments: DataFrame) -> DataFrame:
    """Return successful payments as edges from sender (``src``) to receiver (``dst``), excluding self-loops."""
    edges = payments.filter(succeeded()).withColumnsRenamed(
        {"sender_user_id": "src", "receiver_user_id": "dst"}
    )
    return edges.filter(F.col("src") != F.col("dst"))


def find_user_communities(payments: DataFrame, seed: int) -> DataFrame:
    """Return each user's community id (its minimum user id), the community's size and its internal payment share."""
    edges = materialize(
        build_transfer_edges(payments).select("src", "dst", F.lit(1).alias("weight"))
    )
    members = materialize(find_communities(edges, seed))
    # Node names with the same hash share a community, so the much smaller hash is safe to use as the join key.
    community_by_hash = members.select(F.xxhash64("name"), "community").distinct()
    community_edges = symmetrize_edges(
        relabel(hash_endpoints(edges), community_by_hash)
    ).withColumnRenamed("src", "community")
    internal_weight = F.when(
        F.col("community") == F.col("dst"), F.col("weight")
    ).otherwise(0)
    shares = community_edges.groupBy("community").agg(
        safe_divide(F.sum(internal_weight), F.sum("weight")).alias("internal_share")
    )
    sizes = members.groupBy("community").agg(
        F.min("name").alias("community_id"), F.count("*").alias("community_size")
    )
    communities = sizes.join(shares, "community")
    return lookup_join(
        members.withColumnRenamed("name", "user_id"), communities, "community"
    ).drop("community")


def payment_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the graph of successful payments."""
    edges = (
        build_transfer_edges(Inputs(spark, data_dir).clean_payments)
        .select("src", "dst")
        .distinct()
    )
    return connected_components(edges).toDF("user_id", "component_id", "component_size")


def payment_network_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score accounts with PageRank, weighting each edge by the total amount sent."""
    edges = build_transfer_edges(Inputs(spark, data_dir).clean_payments)
    weighted_edges = edges.groupBy("src", "dst").agg(F.sum("amount").alias("weight"))
    return pagerank(weighted_edges, iterations, damping).toDF("user_id", "score")


def payment_communities(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Detect communities of users who mostly pay each other.

    ``internal_share`` is the fraction of the members' payments, sent or received, whose counterparty is also a member.
    """
    return find_user_communities(Inputs(spark, data_dir).clean_payments, seed)
