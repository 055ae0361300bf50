"""Funnel and conversion reports, from app session to recorded payment."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.money import safe_divide
from paysieve.functions.rules import PAYMENT_LAG_SECONDS
from paysieve.functions.time import SECOND, elapsed_time, utc_date
from paysieve.operators.joins import lookup_join
from paysieve.operators.timeline import join_next_within
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import materialize
from paysieve.schemas import CONFIRM_EVENT, INITIATE_EVENT, PAGE_VIEW_EVENT


def compute_daily_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per start date, and how many reached the view, initiate and confirm steps in that order.

    Events with equal timestamps count as in order. A session is confirmed if and only if an initiation falls between
    its first view and its last confirmation. This takes one aggregation and one join, and avoids sorting or
    collecting each session's events.
    """
    session_keys = ["user_id", "session_id"]

    def event_ts_for(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("event_ts"))

    # One row per session and initiation timestamp, plus one row for all of the session's other events.
    step_timestamps = materialize(
        events.filter(F.col("session_id").isNotNull())
        .groupBy(*session_keys, event_ts_for(INITIATE_EVENT).alias("initiated_ts"))
        .agg(
            F.min("event_ts").alias("began_ts"),
            F.min(event_ts_for(PAGE_VIEW_EVENT)).alias("viewed_ts"),
            F.max(event_ts_for(CONFIRM_EVENT)).alias("confirmed_ts"),
        )
    )
    sessions = step_timestamps.groupBy(*session_keys).agg(
        utc_date(F.min("began_ts")).alias("day"),
        F.min("viewed_ts").alias("first_view"),
        F.max("initiated_ts").alias("last_initiation"),
        F.max("confirmed_ts").alias("last_confirmation"),
    )
    upper_funnel_counts = sessions.groupBy("day").agg(
        F.count("*").alias("sessions"),
        F.count("first_view").alias("viewed"),
        F.count_if(F.col("last_initiation") >= F.col("first_view")).alias("initiated"),
    )
    is_in_order = F.col("initiated_ts").between(
        F.col("first_view"), F.col("last_confirmation")
    )
    confirmed_counts = (
        lookup_join(
            step_timestamps.select(*session_keys, "initiated_ts"),
            sessions,
            session_keys,
            where=is_in_order,
        )
        .groupBy("day")
        .agg(F.count_distinct(*session_keys).alias("confirmed"))
    )
    funnel = upper_funnel_counts.join(confirmed_counts, "day", "left").fillna(0)
    return funnel.withColumn(
        "conversion", safe_divide(F.col("confirmed"), F.col("initiated"))
    )


def match_confirmations(
    events: DataFrame, payments: DataFrame, max_lag: timedelta
) -> DataFrame:
    """Match each distinct confirmation to the first payment, if any, its user sent up to ``max_lag`` later."""
    confirmations = (
        events.filter(F.col("event_type") == CONFIRM_EVENT)
        .select("event_id", "user_id", "event_ts")
        .distinct()
    )
    sent_payments = payments.select(
        F.col("sender_user_id").alias("user_id"),
        "created_ts",
        "transaction_id",
        "status",
    )
    matched = join_next_within(
        confirmations, sent_payments, "user_id", "event_ts", "created_ts", max_lag
    )
    return matched.withColumn(
        "lag_seconds", elapsed_time("event_ts", "created_ts")
    ).drop("created_ts")


def payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily funnel of clean app sessions: page view, payment initiation and confirmation."""
    return compute_daily_funnel(Inputs(spark, data_dir).clean_events)


def confirm_to_payment_match(
    spark: SparkSession, data_dir: str, *, within_seconds: int = PAYMENT_LAG_SECONDS
) -> DataFrame:
    """Reconcile app confirmations with the payments that followed them. Unmatched rows have null payment columns."""
    inputs = Inputs(spark, data_dir)
    return match_confirmations(
        inputs.clean_events, inputs.clean_payments, within_seconds * SECOND
    )
