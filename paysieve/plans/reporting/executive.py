"""Metrics for the executive report.

These favor speed over accuracy: payments are validated only for status and amount range, and events are not
validated. Superseded versions, duplicates and unknown users are all included. ``volume_reconciliation`` explains the
difference from the gold metrics.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.integers import integer_divide
from paysieve.functions.money import (
    cap_amount,
    format_whole_number,
    money_or_zero,
    times,
)
from paysieve.functions.rules import succeeded, is_valid_amount
from paysieve.functions.time import utc_midnight
from paysieve.operators.measures import count_active_users_by_day_start, daily_volume
from paysieve.plans.inputs import Inputs
from paysieve.schemas import MONEY

# Multiplying a decimal amount by this factor gives an exact integer.
_MONEY_SCALE_FACTOR = 10**MONEY.scale


def filter_plausible_payments(transactions: DataFrame) -> DataFrame:
    """Return raw payments that succeeded and have a valid amount."""
    return transactions.filter(succeeded() & is_valid_amount())


def build_amount_histogram(payments: DataFrame, ceiling: int, bins: int) -> DataFrame:
    """Build an equal-width histogram over the observed range of amounts, capped at ``ceiling``.

    The last bin includes its upper edge. Bins are assigned with integer arithmetic, so an amount on any other edge
    always falls in the bin that starts there.
    """
    amounts = payments.select(cap_amount(F.col("amount"), ceiling).alias("amount"))
    scaled_min, scaled_max = (
        int(bound * _MONEY_SCALE_FACTOR) for bound in _get_histogram_range(amounts)
    )
    offset = (
        times(F.col("amount"), F.lit(_MONEY_SCALE_FACTOR)).cast("long") - scaled_min
    )
    bin_index = F.least(
        integer_divide(offset * bins, scaled_max - scaled_min), F.lit(bins - 1)
    )
    counts = amounts.groupBy(bin_index.alias("id")).count()

    def get_bin_edge(edge_index: Column) -> Column:
        return (edge_index * (scaled_max - scaled_min) + scaled_min * bins) / (
            bins * _MONEY_SCALE_FACTOR
        )

    return (
        payments.sparkSession.range(bins, numPartitions=1)
        .join(counts, "id", "left")
        .select(
            F.col("id").cast("int").alias("bin"),
            get_bin_edge(F.col("id")).alias("bin_lo"),
            get_bin_edge(F.col("id") + 1).alias("bin_hi"),
            F.zeroifnull("count").alias("n"),
        )
        .orderBy("bin")
    )


def compute_headline_metrics(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row with the plausible payment volume and distinct event user count, each also as a display string."""
    volume = filter_plausible_payments(transactions).agg(
        money_or_zero(F.sum("amount")).alias("total_volume")
    )
    active_users = events.agg(F.count_distinct("user_id")).scalar()
    metrics = volume.withColumn("active_users", active_users)
    return metrics.withColumns(
        {f"{name}_text": format_whole_number(name) for name in metrics.columns}
    )


def report_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum plausible raw payments by UTC day for the daily volume chart, excluding rows with a null timestamp."""
    dated_payments = filter_plausible_payments(
        Inputs(spark, data_dir).transactions
    ).filter(F.col("created_ts").isNotNull())
    return (
        daily_volume(dated_payments)
        .select(utc_midnight("day").alias("day"), "volume")
        .orderBy("day")
    )


def report_raw_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct user ids in raw events per UTC day for the active users chart, including unknown ids."""
    return count_active_users_by_day_start(Inputs(spark, data_dir).events).orderBy(
        "day"
    )


def report_amount_histogram(
    spark: SparkSession, data_dir: str, *, ceiling: int = 500, bins: int = 40
) -> DataFrame:
    """Bin plausible raw amounts for the payment size chart, capping the long tail and including empty bins."""
    return build_amount_histogram(
        filter_plausible_payments(Inputs(spark, data_dir).transactions), ceiling, bins
    )


def report_headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two executive summary metrics: plausible raw volume and raw active users."""
    inputs = Inputs(spark, data_dir)
    return compute_headline_metrics(inputs.transactions, inputs.events)


def _get_histogram_range(amounts: DataFrame) -> tuple[Decimal, Decimal]:
    """Return the minimum and maximum amount, or a range of width one if they are equal or there are no amounts."""
    min_amount, max_amount = amounts.agg(F.min("amount"), F.max("amount")).first()
    if min_amount is None:
        return Decimal(0), Decimal(1)
    margin = Decimal("0.5") if min_amount == max_amount else 0
    return min_amount - margin, max_amount + margin
