"""Stratified sampling of payments for manual audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.draws import DEFAULT_SEED, random_bits
from paysieve.operators.ranking import top_n_per_group
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import materialize

STRATUM_COLUMNS = ["currency", "status"]


def stratified_sample(payments: DataFrame, per_stratum: int, seed: int) -> DataFrame:
    """Sample each stratum uniformly without replacement, taking the payments with the smallest seeded id hashes."""
    population = materialize(
        payments.select("transaction_id", *STRATUM_COLUMNS, "amount")
    )
    order = [random_bits(seed, "audit", "transaction_id"), F.col("transaction_id")]
    sampled = top_n_per_group(
        population, STRATUM_COLUMNS, order, per_stratum, "position"
    )
    stratum_sizes = population.groupBy(*STRATUM_COLUMNS).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sampled.join(stratum_sizes, STRATUM_COLUMNS).select(
        *population.columns, "stratum_size", weight.alias("weight")
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    per_stratum: int = 100,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible sample of clean payments, stratified by currency and status.

    ``weight`` is the number of payments each sampled row represents, so weighted sums estimate population totals.
    """
    return stratified_sample(Inputs(spark, data_dir).clean_payments, per_stratum, seed)
