"""Anomaly detection for payments that pass all cleaning rules."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.money import times
from paysieve.functions.rules import succeeded
from paysieve.functions.time import SECOND, elapsed_time
from paysieve.operators.accounts import explode_parties, with_account_status
from paysieve.operators.joins import lookup_join
from paysieve.operators.ranking import exact_percentiles
from paysieve.operators.timeline import filter_close_to_previous
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import materialize


def find_repeated_payments(payments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return payments made at most ``max_gap`` after another with the same sender, receiver, amount and currency."""
    match_keys = ["sender_user_id", "receiver_user_id", "amount", "currency"]
    candidates = payments.select(*match_keys, "created_ts", "transaction_id")
    return filter_close_to_previous(
        candidates, match_keys, "created_ts", "transaction_id", max_gap
    ).select(
        "transaction_id",
        "previous_transaction_id",
        "sender_user_id",
        "amount",
        elapsed_time("previous_created_ts", "created_ts").alias("gap_seconds"),
    )


def find_oversized_payments(
    payments: DataFrame, factor: int, min_payments: int
) -> DataFrame:
    """Return payments above ``factor`` times the exact lower median amount for their sender and currency."""
    group_keys = ["sender_user_id", "currency"]
    amounts = materialize(payments.select("transaction_id", *group_keys, "amount"))
    medians = exact_percentiles(
        amounts, group_keys, "amount", {"median_amount": 50}
    ).filter(F.col("n") >= min_payments)
    is_outlier = F.col("amount") > times(F.col("median_amount"), F.lit(factor))
    return lookup_join(amounts, medians.drop("n"), group_keys, where=is_outlier)


def suspected_double_payments(
    spark: SparkSession, data_dir: str, *, within_seconds: int = 60
) -> DataFrame:
    """Find successful payments that were probably sent twice. Each has its own id, so deduplication keeps both."""
    return find_repeated_payments(
        Inputs(spark, data_dir).clean_payments.filter(succeeded()),
        within_seconds * SECOND,
    )


def sender_amount_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 10, min_payments: int = 5
) -> DataFrame:
    """Find valid amounts far above the sender's median, a common symptom of unit and conversion bugs.

    Senders with fewer than ``min_payments`` payments in a currency have no baseline and are skipped for that currency.
    """
    return find_oversized_payments(
        Inputs(spark, data_dir).clean_payments, factor, min_payments
    )


def payments_of_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful payments sent or received by an account after its deletion, with one row per deleted party.

    Cleaning checks deletions for events only, so these payments count towards the trusted volume.
    """
    inputs = Inputs(spark, data_dir)
    successful_payments = inputs.clean_payments.filter(succeeded())
    payment_parties = successful_payments.select(
        "transaction_id", explode_parties(), "created_ts", "amount", "currency"
    )
    return (
        with_account_status(payment_parties, inputs.clean_users, "created_ts")
        .filter(F.col("standing") == "closed")
        .drop("standing")
    )
