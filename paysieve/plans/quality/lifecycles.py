"""Record lifecycle checks for inconsistent account deletions and payments with multiple versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.rules import join_matching_labels
from paysieve.functions.time import elapsed_time
from paysieve.operators.versions import PAYMENT_VERSION_POLICY
from paysieve.plans.inputs import Inputs


def find_deletion_conflicts(users: DataFrame) -> DataFrame:
    """Return user rows whose deletion flag, deletion time and signup time disagree, listing all ``conflicts``."""
    is_deleted = F.col("is_deleted")
    deleted_ts = F.col("deleted_ts")
    conflicts = {
        "flag_without_time": is_deleted & deleted_ts.isNull(),
        "time_with_false_flag": ~is_deleted & deleted_ts.isNotNull(),
        "time_with_unknown_flag": is_deleted.isNull() & deleted_ts.isNotNull(),
        "deleted_before_signup": deleted_ts < F.col("signup_ts"),
    }
    return users.withColumn("conflicts", join_matching_labels(conflicts)).filter(
        F.col("conflicts") != ""
    )


def summarize_status_transitions(transactions: DataFrame) -> DataFrame:
    """Count payments with versions at different timestamps by first and current status, with mean and max duration."""
    updated_payments = (
        transactions.filter(F.col("created_ts").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.min(F.struct("created_ts", "status")).alias("first"),
            F.max("created_ts").alias("last_ts"),
        )
        .filter(F.col("first.created_ts") < F.col("last_ts"))
    )
    duration = elapsed_time("first.created_ts", "last_ts")
    return (
        PAYMENT_VERSION_POLICY.latest(transactions)
        .join(updated_payments, "transaction_id")
        .groupBy(
            F.col("first.status").alias("first_status"),
            F.col("status").alias("current_status"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.avg(duration).alias("mean_seconds"),
            F.max(duration).alias("max_seconds"),
        )
    )


def account_deletion_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw accounts with inconsistent deletion fields.

    Cleaning has to guess whether later events from these accounts are valid, so they should be fixed at the source.
    """
    return find_deletion_conflicts(Inputs(spark, data_dir).users)


def payment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and delay of raw payment retries and reversals, which deduplication hides.

    The maximum delay indicates how long a published day's volume can still change.
    """
    return summarize_status_transitions(Inputs(spark, data_dir).transactions)
