"""Account-level payment and activity reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.money import money_or_zero
from paysieve.functions.time import HOUR, elapsed_time, utc_date
from paysieve.operators.accounts import build_account_index, get_earliest_profiles
from paysieve.operators.joins import lookup_join
from paysieve.operators.measures import aggregate_by_party
from paysieve.operators.timeline import join_as_of
from paysieve.operators.versions import deduplicate_changes
from paysieve.plans.inputs import Inputs


def summarize_accounts(
    clean_users: DataFrame, payments: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one summary row per account. Payments and events are each aggregated per user before joining."""
    app_usage = events.groupBy("user_id").agg(
        F.count_distinct(utc_date("event_ts")).alias("active_days"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return (
        build_account_index(clean_users)
        .join(aggregate_by_party(payments), "user_id", "left")
        .join(app_usage, "user_id", "left")
        .select(
            "user_id",
            "signup_ts",
            F.zeroifnull("sent_payments").alias("sent_payments"),
            money_or_zero("sent_amount").alias("sent_amount"),
            F.zeroifnull("received_payments").alias("received_payments"),
            money_or_zero("received_amount").alias("received_amount"),
            elapsed_time("signup_ts", "first_sent_ts", HOUR).alias(
                "hours_to_first_payment"
            ),
            F.zeroifnull("active_days").alias("active_days"),
            "last_event_ts",
        )
    )


def sender_kyc_as_of(
    payments: DataFrame, clean_users: DataFrame, user_feed: DataFrame
) -> DataFrame:
    """As-of join each payment to its sender's KYC status, using the signup status if no change was yet in effect."""
    signup_statuses = get_earliest_profiles(clean_users).select(
        "user_id", F.col("kyc_status").alias("status_at_signup")
    )
    sent_payments = payments.select("transaction_id", "sender_user_id", "created_ts")
    with_signup_status = lookup_join(
        sent_payments, signup_statuses, {"sender_user_id": "user_id"}, "left"
    )
    changes = deduplicate_changes(user_feed).select(
        F.col("user_id").alias("sender_user_id"), "changed_ts", "kyc_status"
    )
    kyc_status = F.when(
        F.col("changed_ts").isNull(), F.col("status_at_signup")
    ).otherwise(F.col("kyc_status"))
    joined = join_as_of(
        with_signup_status, changes, "sender_user_id", "created_ts", "changed_ts"
    )
    return joined.select(
        *sent_payments.columns, kyc_status.alias("kyc_status"), "changed_ts"
    )


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's trusted sent and received payments, app usage and time to first payment."""
    inputs = Inputs(spark, data_dir)
    return summarize_accounts(
        inputs.clean_users, inputs.clean_payments, inputs.clean_events
    )


def kyc_status_at_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender's KYC status at the time of each clean payment, accounting for late-arriving changes."""
    inputs = Inputs(spark, data_dir)
    return sender_kyc_as_of(
        inputs.clean_payments, inputs.clean_users, inputs.table("user_feed")
    )
