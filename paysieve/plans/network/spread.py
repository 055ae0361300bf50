"""Propagation through the payment graph: feature adoption chains and distance from KYC-rejected accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.frames import explode_records
from paysieve.operators.graph.paths import find_nearest_sources, find_tree_roots
from paysieve.operators.ranking import first_per_group
from paysieve.plans.inputs import Inputs
from paysieve.plans.network.structure import build_transfer_edges


def find_referrers(payments: DataFrame) -> DataFrame:
    """Return each user as ``node``, with the sender of their first payment as ``parent`` (null if they sent it)."""
    endpoints = explode_records(
        [
            {"node": F.col("src"), "parent": F.lit(None).cast("string")},
            {"node": F.col("dst"), "parent": F.col("src")},
        ]
    )
    user_payments = build_transfer_edges(payments).select(
        endpoints, "created_ts", "transaction_id"
    )
    return first_per_group(
        user_payments, ["node"], [F.asc("created_ts"), F.asc("transaction_id")]
    )


def adoption_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each user's referral chain back to its root, a user who sent a payment before receiving one."""
    chains = find_tree_roots(find_referrers(Inputs(spark, data_dir).clean_payments))
    return chains.toDF("user_id", "introducer_id", "root_id", "depth")


def hops_from_rejected_kyc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length, in payments, from any KYC-rejected account to each reachable account."""
    inputs = Inputs(spark, data_dir)
    rejected = (
        inputs.users.filter(F.col("kyc_status") == "rejected")
        .select(F.col("user_id").alias("node"))
        .dropna()
    )
    return find_nearest_sources(
        build_transfer_edges(inputs.clean_payments), rejected
    ).toDF("user_id", "hops", "source_user_id")
