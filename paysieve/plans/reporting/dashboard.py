"""Daily metrics table for the payments health dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.money import money_or_zero, safe_divide, times
from paysieve.functions.rules import is_incomplete, succeeded, is_valid_amount
from paysieve.functions.time import DEFAULT_MONTH, Month, utc_date
from paysieve.operators.accounts import (
    has_unknown_user,
    with_account,
    with_account_status,
)
from paysieve.operators.cleaning import clean_users, counted_payments
from paysieve.operators.frames import build_date_spine
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import resolve_output_folder
from paysieve.schemas import APP_EVENTS
from paysieve.sources.tables import write_table

TABLE = "payments_health"


def compute_daily_health(
    users: DataFrame, transactions: DataFrame, events: DataFrame, month: Month
) -> DataFrame:
    """Compute one row per day of the month from the raw tables. With no data, sums and counts are 0 and rates null."""
    return (
        build_date_spine(users.sparkSession, month.start.date(), month.days)
        .join(_aggregate_trusted_payments(transactions, users, month), "day", "left")
        .join(_aggregate_raw_payments(transactions, month), "day", "left")
        .join(_aggregate_app_usage(events, users, month), "day", "left")
        .select(
            "day",
            money_or_zero("volume").alias("volume"),
            "success_rate",
            F.zeroifnull("dau").alias("dau"),
            F.zeroifnull("raw_dau").alias("raw_dau"),
            "invalid_amount_rate",
            "orphan_event_rate",
        )
    )


def payments_health_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    output: str | None = None
) -> DataFrame:
    """Write a month of trusted volume and active users alongside raw metrics and anomaly rates.

    Only that month's partition of the ``payments_health`` table is overwritten.
    """
    inputs = Inputs(spark, data_dir)
    target_month = Month.parse(month)
    daily_health = compute_daily_health(
        inputs.users, inputs.transactions, inputs.events, target_month
    )
    return write_table(
        daily_health, resolve_output_folder(spark, output), TABLE, month=target_month
    )


def _aggregate_trusted_payments(
    transactions: DataFrame, users: DataFrame, month: Month
) -> DataFrame:
    success_count = F.when(succeeded(), F.col("copies")).otherwise(0)
    return (
        counted_payments(transactions, clean_users(users))
        .filter(month.contains(F.col("created_ts")))
        .groupBy(utc_date("created_ts").alias("day"))
        .agg(
            F.sum(times(F.col("amount"), success_count)).alias("volume"),
            safe_divide(F.sum(success_count), F.sum("copies")).alias("success_rate"),
        )
    )


def _aggregate_raw_payments(transactions: DataFrame, month: Month) -> DataFrame:
    return (
        transactions.filter(month.contains(F.col("created_ts")))
        .groupBy(utc_date("created_ts").alias("day"))
        .agg(
            safe_divide(F.count_if(~is_valid_amount()), F.count("*")).alias(
                "invalid_amount_rate"
            )
        )
    )


def _aggregate_app_usage(
    events: DataFrame, users: DataFrame, month: Month
) -> DataFrame:
    """Compute trusted and raw metrics in a single pass over the events, which are by far the largest input."""
    is_clean = ~is_incomplete(APP_EVENTS) & (F.col("standing") == "open")
    user_days = (
        with_account_status(
            events.filter(month.contains(F.col("event_ts"))),
            clean_users(users),
            "event_ts",
        )
        .groupBy(utc_date("event_ts").alias("day"), "user_id")
        .agg(F.count("*").alias("events"), F.some(is_clean).alias("is_active"))
    )
    orphan_count = F.when(
        F.col("user_id").isNotNull() & has_unknown_user("user"), F.col("events")
    ).otherwise(0)
    return (
        with_account(user_days, users, "user_id", "user")
        .groupBy("day")
        .agg(
            F.count_if("is_active").alias("dau"),
            F.count("user_id").alias("raw_dau"),
            safe_divide(F.sum(orphan_count), F.sum("events")).alias(
                "orphan_event_rate"
            ),
        )
    )
