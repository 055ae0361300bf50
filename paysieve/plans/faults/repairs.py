"""Data repairs that preserve every row. Each job returns the raw payments with the corrected value in a new column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.draws import DEFAULT_SEED, random_integer
from paysieve.functions.money import cap_amount, round_to_cents
from paysieve.functions.time import DEFAULT_MONTH, MINUTE, Month, shift_timestamp
from paysieve.operators.joins import lookup_join
from paysieve.plans.inputs import Inputs

MAX_MINUTES_AFTER_SIGNUP = 60


def shift_after_signup(payments: DataFrame, users: DataFrame, seed: int) -> DataFrame:
    """Add ``repaired`` and ``new_created_ts``, shifting timestamps before the sender's signup into the hour after it.

    If a user id has multiple signups, the latest is used, so the new timestamp is valid for all of the sender's rows.
    """
    signups = users.groupBy("user_id").agg(F.max("signup_ts").alias("latest_signup_ts"))
    is_before_signup = F.coalesce(
        F.col("created_ts") < F.col("latest_signup_ts"), F.lit(False)
    )
    # Hashing only the transaction id would give all rows with a null id the same offset.
    hash_cols = ("transaction_id", "created_ts", "sender_user_id")
    minutes = random_integer(
        seed, "signup repair", *hash_cols, low=1, high=MAX_MINUTES_AFTER_SIGNUP
    )
    new_ts = F.when(
        is_before_signup, shift_timestamp("latest_signup_ts", minutes, MINUTE)
    ).otherwise(F.col("created_ts"))
    return (
        lookup_join(payments, signups, {"sender_user_id": "user_id"}, "left")
        .withColumns({"repaired": is_before_signup, "new_created_ts": new_ts})
        .drop("latest_signup_ts")
    )


def repair_before_signup(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shift payment timestamps that precede the sender's signup to shortly after it."""
    inputs = Inputs(spark, data_dir)
    return shift_after_signup(inputs.transactions, inputs.users, seed)


def clamp_to_month(
    spark: SparkSession, data_dir: str, *, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Add ``clamped_ts``: the payment timestamp clamped between the first and last second of the reporting month."""
    return Inputs(spark, data_dir).transactions.withColumn(
        "clamped_ts", Month.parse(month).clamp(F.col("created_ts"))
    )


def round_and_cap_amounts(
    spark: SparkSession, data_dir: str, *, ceiling: int = 2500
) -> DataFrame:
    """Add ``capped_amount``: the amount rounded to whole cents and capped at ``ceiling``."""
    capped = cap_amount(round_to_cents(F.col("amount")), ceiling).cast("decimal(38,2)")
    return Inputs(spark, data_dir).transactions.withColumn("capped_amount", capped)
