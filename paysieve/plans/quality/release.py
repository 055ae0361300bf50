"""Quality gate for the gold layer: a day's metrics are published only if its raw data passes the checks."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.money import money_or_zero, safe_divide
from paysieve.functions.rules import join_matching_labels, any_of
from paysieve.functions.time import utc_date
from paysieve.operators.accounts import with_parties
from paysieve.operators.measures import daily_volume
from paysieve.plans.inputs import Inputs
from paysieve.plans.quality.quarantine import (
    validate_events,
    get_payment_reject_conditions,
)
from paysieve.runtime.workspace import materialize, resolve_output_folder
from paysieve.schemas import APP_EVENTS, TRANSACTIONS
from paysieve.sources.tables import write_table

PUBLISHED_TABLE = "published_days"
HELD_TABLE = "held_days"


def count_daily_payment_rejects(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Count ``payment_rows`` and ``payment_rejects`` per UTC ``day``. Being superseded does not make a row a reject."""
    is_rejected = any_of(
        get_payment_reject_conditions(superseded=F.lit(False)).values()
    )
    return (
        with_parties(transactions.filter(F.isnotnull("created_ts")), users)
        .groupBy(utc_date("created_ts").alias("day"))
        .agg(
            F.count("*").alias("payment_rows"),
            F.count_if(is_rejected).alias("payment_rejects"),
        )
    )


def count_daily_event_rejects(events: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Count ``event_rows`` and ``event_rejects`` per UTC ``day``, and compute trusted ``dau`` from accepted rows."""
    return (
        validate_events(events.filter(F.isnotnull("event_ts")), clean_users)
        .groupBy(utc_date("event_ts").alias("day"), "user_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("reasons") != "").alias("rejects"),
        )
        .groupBy("day")
        .agg(
            F.sum("rows").alias("event_rows"),
            F.sum("rejects").alias("event_rejects"),
            F.count_if(F.col("rejects") < F.col("rows")).alias("dau"),
        )
    )


def evaluate_quality_gates(
    counts: DataFrame, max_payment_rejects: float, max_event_rejects: float
) -> DataFrame:
    """Return each day's reject rates, ``failed_checks``, ``published`` flag and metrics."""
    checks = {
        TRANSACTIONS.name: _exceeds_limit(
            "payment_rejects", "payment_rows", max_payment_rejects
        ),
        APP_EVENTS.name: _exceeds_limit(
            "event_rejects", "event_rows", max_event_rejects
        ),
    }
    return counts.select(
        "day",
        safe_divide(F.col("payment_rejects"), F.col("payment_rows")).alias(
            "payment_reject_rate"
        ),
        safe_divide(F.col("event_rejects"), F.col("event_rows")).alias(
            "event_reject_rate"
        ),
        join_matching_labels(checks).alias("failed_checks"),
        (~any_of(checks.values())).alias("published"),
        money_or_zero("volume").alias("volume"),
        F.zeroifnull("dau").alias("dau"),
    )


def gated_gold_release(
    spark: SparkSession,
    data_dir: str,
    *,
    max_payment_rejects: float = 0.10,
    max_event_rejects: float = 0.07,
    output: str | None = None,
) -> DataFrame:
    """Publish trusted volume and active users for days whose reject rates are within limits, and hold the rest.

    A day with no raw payments or no raw events fails the corresponding check. Each run re-evaluates all days before
    writing anything, so a day can move between ``published_days`` and ``held_days`` as its data changes.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output)
    counts = (
        count_daily_payment_rejects(inputs.transactions, inputs.users)
        .join(daily_volume(inputs.counted_payments), "day", "left")
        .join(
            count_daily_event_rejects(inputs.events, inputs.clean_users), "day", "full"
        )
    )
    gate_results = materialize(
        evaluate_quality_gates(counts, max_payment_rejects, max_event_rejects)
    )
    published = write_table(gate_results.filter("published"), output, PUBLISHED_TABLE)
    return published.unionByName(
        write_table(gate_results.filter(~F.col("published")), output, HELD_TABLE)
    )


def _exceeds_limit(count_col: str, total_col: str, limit: float) -> Column:
    """Check whether a rate is null or above the limit. Integers are compared, so a rate exactly at the limit passes."""
    numerator, denominator = Fraction(str(limit)).as_integer_ratio()
    is_above_limit = (
        F.col(count_col).cast("decimal(19,0)") * denominator
        > F.col(total_col).cast("decimal(19,0)") * numerator
    )
    return F.coalesce(is_above_limit, F.lit(True))
