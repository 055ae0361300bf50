"""Trusted volume by corridor, in the reporting currency, and over time. Silver duplicates are counted, as in gold."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions.money import money_or_zero, safe_divide, times
from paysieve.functions.rules import join_matching_labels, failed, succeeded
from paysieve.functions.time import DAY, DEFAULT_MONTH, Month, utc_date
from paysieve.operators.cleaning import counted_payments
from paysieve.operators.frames import build_date_spine
from paysieve.operators.joins import lookup_join
from paysieve.operators.measures import daily_volume, aggregate_volume
from paysieve.plans.inputs import Inputs

BREAKDOWN_DIMENSIONS = ("sender_country", "receiver_country", "channel")
REPORTING_CURRENCY = "GBP"
_DAYS_PER_WEEK = 7


def build_volume_cube(payments: DataFrame) -> DataFrame:
    """Aggregate payment count, failures, volume and distinct senders for every subset of the dimensions.

    ``payments`` must have a ``copies`` column. Rows are pre-aggregated per sender because the cube expands each
    input row into eight.
    """
    copies = F.col("copies")
    sender_totals = payments.groupBy(*BREAKDOWN_DIMENSIONS, "sender_user_id").agg(
        F.sum(copies).alias("payments"),
        F.sum(F.when(failed(), copies)).alias("failed_payments"),
        F.sum(F.when(succeeded(), times(F.col("amount"), copies))).alias("volume"),
    )
    cube = sender_totals.cube(*BREAKDOWN_DIMENSIONS).agg(
        join_matching_labels(
            {name: F.grouping(name) == 0 for name in BREAKDOWN_DIMENSIONS}
        ).alias("grouped_by"),
        *(
            F.sum(name).alias(name)
            for name in ("payments", "failed_payments", "volume")
        ),
        F.count_distinct(
            F.when(F.col("volume").isNotNull(), F.col("sender_user_id"))
        ).alias("senders"),
    )
    # A cube over empty input has no grand total row, so union in a placeholder.
    grand_total = payments.sparkSession.range(1).select(F.lit("").alias("grouped_by"))
    return (
        cube.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("grouped_by", *BREAKDOWN_DIMENSIONS)
        .agg(
            F.zeroifnull(F.sum("payments")).alias("payments"),
            F.zeroifnull(F.sum("failed_payments")).alias("failed_payments"),
            money_or_zero(F.sum("volume")).alias("volume"),
            F.zeroifnull(F.sum("senders")).alias("senders"),
        )
    )


def convert_daily_volume(payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert daily volume to GBP at the latest FX rate on or before each day. Rates are joined after aggregation."""
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    rates = fx_rates.filter(F.col("gbp_per_unit").isNotNull()).withColumn(
        "replaced_on", next_rate_date
    )
    day = F.col("day")
    is_effective = (F.col("rate_date") <= day) & (
        F.col("replaced_on").isNull() | (day < F.col("replaced_on"))
    )
    rate = F.when(F.col("currency") == REPORTING_CURRENCY, 1.0).otherwise(
        F.col("gbp_per_unit").cast("double")
    )
    daily_totals = aggregate_volume(
        payments, utc_date("created_ts").alias("day"), "currency"
    )
    return (
        lookup_join(daily_totals, rates, "currency", "left", is_effective)
        .groupBy("day")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum(F.when(rate.isNull(), F.col("payments")).otherwise(0)).alias(
                "unconverted"
            ),
            F.zeroifnull(F.sum(F.col("volume").cast("double") * rate)).alias(
                "volume_gbp"
            ),
        )
    )


def compute_volume_trend(payments: DataFrame, month: Month) -> DataFrame:
    """Compute volume, month-to-date total, 7-day moving average and week-over-week change for each day of the month."""
    date_spine = build_date_spine(
        payments.sparkSession,
        (month.start - _DAYS_PER_WEEK * DAY).date(),
        _DAYS_PER_WEEK + month.days,
    )
    daily_totals = daily_volume(
        payments.filter(
            month.contains(F.col("created_ts"), lead_in_days=_DAYS_PER_WEEK)
        )
    )
    volume = F.col("volume")
    in_month = F.col("day") >= F.lit(month.start.date())
    day_window = Window.orderBy("day")
    return (
        date_spine.join(daily_totals, "day", "left")
        .withColumn("volume", money_or_zero(volume))
        .select(
            "day",
            volume,
            F.sum(F.when(in_month, volume)).over(day_window).alias("month_to_date"),
            F.avg(volume.cast("double"))
            .over(day_window.rowsBetween(1 - _DAYS_PER_WEEK, 0))
            .alias("mean_7d"),
            (
                safe_divide(volume, F.lag(volume, _DAYS_PER_WEEK).over(day_window)) - 1
            ).alias("week_over_week"),
        )
        .filter(in_month)
    )


def volume_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trusted volume and failures by sender country, receiver country and channel, with all subtotals.

    ``grouped_by`` lists each row's grouping dimensions, which distinguishes a subtotal from a group with a null key.
    """
    inputs = Inputs(spark, data_dir)
    return build_volume_cube(
        counted_payments(inputs.payment_versions, inputs.clean_users, ["country"])
    )


def daily_volume_in_gbp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trusted daily volume in GBP, with the number of payments that had no FX rate."""
    inputs = Inputs(spark, data_dir)
    return convert_daily_volume(inputs.counted_payments, inputs.table("fx_rates"))


def daily_volume_trend(
    spark: SparkSession, data_dir: str, *, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Report trusted daily volume for a month, with metrics that separate growth from weekday and payday effects."""
    return compute_volume_trend(
        Inputs(spark, data_dir).counted_payments, Month.parse(month)
    )
