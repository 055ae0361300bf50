"""User engagement and retention metrics computed from clean events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.integers import bit_mask
from paysieve.functions.money import safe_divide
from paysieve.functions.time import DEFAULT_MONTH, Month, utc_date, week_start
from paysieve.operators.accounts import build_account_index
from paysieve.operators.frames import build_date_spine
from paysieve.plans.inputs import Inputs

# Trailing window length in days for each metric, including the reporting day.
ROLLING_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 28}


def count_rolling_active_users(events: DataFrame, month: Month) -> DataFrame:
    """Count exact distinct users over each window in ``ROLLING_WINDOW_DAYS`` for every day of the month.

    A month plus its lookback period is at most 58 days, so each user's activity fits in a 64-bit bitmap. The bitmap
    is built in a single aggregation, and each window is then evaluated with a bitmask.
    """
    lookback_days = max(ROLLING_WINDOW_DAYS.values()) - 1
    first_day = F.lit(month.start.date())

    def get_bit_index(day: Column) -> Column:
        return F.datediff(day, first_day) + lookback_days

    def count_users_in_window(window_days: int) -> Column:
        mask = bit_mask(get_bit_index(F.col("day")) - (window_days - 1), window_days)
        return F.count_if(F.col("active_days").bitwiseAND(mask) != 0)

    counts = (
        events.filter(month.contains(F.col("event_ts"), lookback_days))
        .groupBy("user_id")
        .agg(
            F.bit_or(bit_mask(get_bit_index(utc_date("event_ts")))).alias("active_days")
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(month.days - 1))))
        .withColumn("day", F.date_add(first_day, "offset"))
        .groupBy("day")
        .agg(
            *(
                count_users_in_window(window_days).alias(name)
                for name, window_days in ROLLING_WINDOW_DAYS.items()
            )
        )
    )
    return (
        build_date_spine(events.sparkSession, month.start.date(), month.days)
        .join(counts, "day", "left")
        .fillna(0)
        .withColumn("stickiness", safe_divide(F.col("dau"), F.col("mau")))
    )


def compute_cohort_retention(events: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Compute active users and retention per signup week and week offset. Weeks with no activity are omitted."""
    user_cohorts = build_account_index(clean_users).select(
        "user_id", week_start(utc_date("signup_ts")).alias("cohort_week")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_users")
    )
    user_weeks = events.select(
        "user_id", week_start(utc_date("event_ts")).alias("week")
    ).distinct()
    active_counts = (
        user_weeks.join(user_cohorts, "user_id")
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    retention = safe_divide(F.col("active_users"), F.col("cohort_users"))
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        "cohort_users",
        "active_users",
        retention.alias("retention"),
    )


def rolling_active_users(
    spark: SparkSession, data_dir: str, *, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Return trusted DAU, WAU, MAU and stickiness (DAU / MAU) for each day of a month."""
    return count_rolling_active_users(
        Inputs(spark, data_dir).clean_events, Month.parse(month)
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention by signup cohort, which distinguishes sustained adoption from a launch spike."""
    inputs = Inputs(spark, data_dir)
    return compute_cohort_retention(inputs.clean_events, inputs.clean_users)
