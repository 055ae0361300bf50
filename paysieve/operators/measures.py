"""Aggregate measures shared by the gold layer and the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.money import money_or_zero, safe_divide, times
from paysieve.functions.rules import succeeded
from paysieve.functions.time import utc_date, utc_midnight
from paysieve.operators.accounts import explode_parties
from paysieve.operators.cleaning import count_user_pairs, filter_valid_payments


def aggregate_volume(payments: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the count (``payments``) and total amount (``volume``) of successful payments per group.

    Rows are weighted by the ``copies`` column if present. Amounts are summed without currency conversion, and
    reversed payments are excluded rather than subtracted.
    """
    copies = F.col("copies") if "copies" in payments.columns else F.lit(1)
    return (
        payments.filter(succeeded())
        .groupBy(*keys)
        .agg(
            F.sum(copies).alias("payments"),
            F.sum(times(F.col("amount"), copies)).alias("volume"),
        )
    )


def daily_volume(payments: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_volume` per UTC ``day``."""
    return aggregate_volume(payments, utc_date("created_ts").alias("day"))


def compute_daily_volume_delta(
    replacements: DataFrame, clean_users: DataFrame
) -> DataFrame:
    """Compute the change in clean :func:`daily_volume` from added (``sign`` 1) and retracted (``sign`` -1) versions."""
    weighted_payments = count_user_pairs(
        filter_valid_payments(replacements), clean_users
    )
    return daily_volume(
        weighted_payments.withColumn("copies", F.col("copies") * F.col("sign"))
    )


def aggregate_by_sender(payments: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_volume` per sender ``user_id`` and add the sender's ``mean_amount``."""
    totals = aggregate_volume(payments, F.col("sender_user_id").alias("user_id"))
    return totals.withColumn(
        "mean_amount", safe_divide(F.col("volume"), F.col("payments"))
    )


def aggregate_by_party(payments: DataFrame) -> DataFrame:
    """Aggregate successful payments per user: sent and received counts and amounts, plus ``first_sent_ts``."""
    is_sender = F.col("role") == "sender"
    amount = F.col("amount")
    return (
        payments.filter(succeeded())
        .select(explode_parties(), "amount", "created_ts")
        .groupBy("user_id")
        .agg(
            F.count_if(is_sender).alias("sent_payments"),
            money_or_zero(F.sum(F.when(is_sender, amount))).alias("sent_amount"),
            F.count_if(~is_sender).alias("received_payments"),
            money_or_zero(F.sum(F.when(~is_sender, amount))).alias("received_amount"),
            F.min(F.when(is_sender, F.col("created_ts"))).alias("first_sent_ts"),
        )
    )


def get_distinct_user_days(events: DataFrame) -> DataFrame:
    """Return the distinct pairs of UTC ``day`` and ``user_id``, ignoring events with a null timestamp or user."""
    valid_events = events.filter(
        F.col("event_ts").isNotNull() & F.col("user_id").isNotNull()
    )
    return valid_events.select(utc_date("event_ts").alias("day"), "user_id").distinct()


def daily_active_users(events: DataFrame) -> DataFrame:
    """Count exact distinct users per UTC ``day``. Deduplication shuffles by day and user to avoid skew on busy days."""
    return get_distinct_user_days(events).groupBy("day").agg(F.count("*").alias("dau"))


def count_active_users_by_day_start(events: DataFrame) -> DataFrame:
    """Return :func:`daily_active_users` with ``day`` as a UTC midnight timestamp, for use as a chart's time axis."""
    return daily_active_users(events).withColumn("day", utc_midnight("day"))
