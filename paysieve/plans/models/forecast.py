"""Hourly payment traffic forecast, used as a baseline for capacity planning and outage alerts."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.time import (
    DAY,
    HOUR,
    WEEK,
    elapsed_time,
    shift_timestamp,
    start_of_day,
    time_floor,
    utc_date,
    utc_hour,
)
from paysieve.operators import convergence
from paysieve.plans.inputs import Inputs
from paysieve.plans.models.features import DEFAULT_CUTOFF, to_feature_array, typical_day
from paysieve.runtime.workspace import materialize
from paysieve.schemas import CATEGORICAL_VALUES

CHANNELS = CATEGORICAL_VALUES["channel"]
_MID_MONTH = 15
_FRIDAY = 4
# Traffic starts on the first day that reaches this fraction of the typical daily payment count.
_MIN_TRAFFIC_SHARE = 0.1


def count_hourly_payments(payments: DataFrame) -> DataFrame:
    """Count payments as ``actual`` per known ``channel`` and ``hour_start``. Hours without payments are omitted."""
    return (
        payments.filter(F.col("channel").isin(*CHANNELS))
        .groupBy("channel", time_floor("created_ts", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("actual"))
    )


def find_traffic_start(hourly_counts: DataFrame) -> datetime | None:
    """Return the first day with significant traffic, ignoring the few payments that clock skew dates before launch."""
    daily_counts = hourly_counts.groupBy(utc_date("hour_start").alias("day")).agg(
        F.sum("actual").alias("count")
    )
    first_day = (
        daily_counts.filter(
            F.col("count") >= _MIN_TRAFFIC_SHARE * typical_day(daily_counts)
        )
        .agg(F.min("day"))
        .first()[0]
    )
    return first_day and start_of_day(first_day)


def fill_missing_hours(
    hourly_counts: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return a count for every channel and hour in ``[start, end)``, filling gaps with zero."""
    hours = hourly_counts.sparkSession.range((end - start) // HOUR, numPartitions=1)
    grid = hours.select(
        F.explode(F.lit(list(CHANNELS))).alias("channel"),
        shift_timestamp(F.lit(start), F.col("id"), HOUR).alias("hour_start"),
    )
    return grid.join(hourly_counts, ["channel", "hour_start"], "left").fillna(0)


def is_pay_day(day: Column) -> Column:
    """Check whether a date is a typical payday: the 15th or month end, or the preceding Friday if that is a weekend."""

    def roll_back_to_weekday(due_date: Column) -> Column:
        return F.date_sub(due_date, F.greatest(F.weekday(due_date) - _FRIDAY, F.lit(0)))

    mid_month = F.date_add(F.trunc(day, "month"), _MID_MONTH - 1)
    return (day == roll_back_to_weekday(mid_month)) | (
        day == roll_back_to_weekday(F.last_day(day))
    )


def forecast_counts(
    payments: DataFrame, cutoff: datetime, horizon_days: int
) -> DataFrame:
    """Return hourly counts from ``cutoff`` onward, with a ``forecast`` trained on the hours from traffic start to then.

    The model is a Poisson regression with multiplicative effects for channel, hour of day, weekday, payday and trend.
    """
    is_train = F.col("hour_start") < F.lit(cutoff)
    hourly_counts = materialize(count_hourly_payments(payments))
    traffic_start = find_traffic_start(hourly_counts.filter(is_train))
    filled_counts = materialize(
        fill_missing_hours(
            hourly_counts, traffic_start or cutoff, cutoff + horizon_days * DAY
        )
    )
    if not traffic_start:
        return filled_counts.filter(~is_train).withColumn("forecast", F.lit(0.0))
    day = utc_date("hour_start")
    features = [
        *(F.col("channel") == channel for channel in CHANNELS),
        *(utc_hour("hour_start") == hour for hour in range(24)),
        *(F.weekday(day) == weekday for weekday in range(7)),
        is_pay_day(day),
        elapsed_time(F.lit(cutoff), "hour_start", WEEK),
    ]
    features_df = filled_counts.withColumn(
        "features", array_to_vector(to_feature_array(features))
    )
    estimator = GeneralizedLinearRegression(
        family="poisson",
        labelCol="actual",
        predictionCol="forecast",
        regParam=1e-4,
        tol=1e-3,
        maxIter=convergence.SAFETY_LIMIT,
    )
    model = estimator.fit(features_df.filter(is_train))
    convergence.require_convergence("Poisson regression", model.summary.numIterations)
    return model.transform(features_df.filter(~is_train)).drop("features")


def payment_count_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = DEFAULT_CUTOFF,
    horizon_days: int = 7
) -> DataFrame:
    """Forecast clean payment counts per channel and hour from the ``cutoff`` date onward, alongside the actuals."""
    return forecast_counts(
        Inputs(spark, data_dir).clean_payments, start_of_day(cutoff), horizon_days
    )
