"""Restatement of published daily metrics to account for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.money import money_or_zero
from paysieve.operators import cleaning
from paysieve.operators.frames import union_all
from paysieve.operators.joins import anti_join
from paysieve.operators.measures import (
    daily_active_users,
    daily_volume,
    compute_daily_volume_delta,
    get_distinct_user_days,
)
from paysieve.operators.versions import PAYMENT_VERSION_POLICY
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import materialize, resolve_output_folder
from paysieve.schemas import LONG, DATE, MONEY, build_schema
from paysieve.sources.stored import MergeOnReadTable

DAILY_METRICS_SCHEMA = build_schema(day=DATE, volume=MONEY, dau=LONG)


def sum_daily_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Sum ``volume`` and ``dau`` by ``day`` across DataFrames that contain either or both columns."""
    combined = union_all(df.to(DAILY_METRICS_SCHEMA) for df in metric_dfs)
    return combined.groupBy("day").agg(
        money_or_zero(F.sum("volume")).alias("volume"),
        F.zeroifnull(F.sum("dau")).alias("dau"),
    )


def compute_volume_corrections(
    transactions: DataFrame, late_payments: DataFrame, clean_users: DataFrame
) -> DataFrame:
    """Compute the daily volume delta caused by ``late_payments``. Only the affected payments are revalidated."""
    return compute_daily_volume_delta(
        PAYMENT_VERSION_POLICY.replacements(transactions, late_payments), clean_users
    )


def compute_active_user_corrections(
    events: DataFrame, late_events: DataFrame, clean_users: DataFrame
) -> DataFrame:
    """Count, per day, the users whose only activity that day is in ``late_events``."""
    already_active = get_distinct_user_days(cleaning.clean_events(events, clean_users))
    newly_active = anti_join(
        get_distinct_user_days(cleaning.clean_events(late_events, clean_users)),
        already_active,
        "day",
        "user_id",
    )
    return newly_active.groupBy("day").agg(F.count("*").alias("dau"))


def compare_daily_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the before and after metrics for every day in either input, flagging changed days as ``restated``."""
    joined = before.alias("before").join(after.alias("after"), "day", "full")
    comparison = joined.select(
        "day",
        *(
            money_or_zero(f"{side}.volume").alias(f"volume_{side}")
            for side in ("before", "after")
        ),
        *(
            F.zeroifnull(f"{side}.dau").alias(f"dau_{side}")
            for side in ("before", "after")
        ),
    )
    is_restated = (F.col("volume_before") != F.col("volume_after")) | (
        F.col("dau_before") != F.col("dau_after")
    )
    return comparison.withColumn("restated", is_restated)


def restate_daily_metrics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Restate the stored daily volume and active users from both feeds, and compare them with the published values.

    ``daily_metrics`` is initialized from the bronze tables. Each run recomputes the published and corrected metrics
    from the current bronze tables and feeds, and replaces only the days whose stored values differ, so the job is
    idempotent.
    """
    inputs = Inputs(spark, data_dir)
    metrics_table = MergeOnReadTable(
        spark,
        f"{resolve_output_folder(spark, output)}/daily_metrics",
        DAILY_METRICS_SCHEMA,
        ["day"],
    )
    published = materialize(
        sum_daily_metrics(
            daily_volume(inputs.counted_payments),
            daily_active_users(inputs.clean_events),
        )
    )
    metrics_table.create(published)
    corrected = sum_daily_metrics(
        published,
        compute_volume_corrections(
            inputs.transactions, inputs.table("transaction_feed"), inputs.clean_users
        ),
        compute_active_user_corrections(
            inputs.events, inputs.table("event_feed"), inputs.clean_users
        ),
    )
    metrics_table.align(corrected.filter((F.col("volume") > 0) | (F.col("dau") > 0)))
    return compare_daily_metrics(published, metrics_table.read())
