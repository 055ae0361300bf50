"""Daily failure rates for data quality checks, with alerts on spikes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions.money import safe_divide
from paysieve.functions.rules import any_of, is_incomplete, is_valid_amount
from paysieve.functions.time import utc_date
from paysieve.operators.accounts import (
    before_signup,
    has_unknown_user,
    with_account,
    with_parties,
)
from paysieve.plans.inputs import Inputs
from paysieve.schemas import APP_EVENTS, PARTIES, TRANSACTIONS, Entity

BASELINE_DAYS = 7


def count_daily_check_failures(
    users: DataFrame, transactions: DataFrame, events: DataFrame
) -> DataFrame:
    """Count ``total_rows`` and ``bad_rows`` per table, UTC day and check."""
    payment_checks = {
        "missing_field": is_incomplete(TRANSACTIONS),
        "unknown_user": any_of(
            F.col(f"{role}_user_id").isNotNull() & has_unknown_user(role)
            for role in PARTIES
        ),
        "before_signup": before_signup("created_ts", *PARTIES),
        "invalid_amount": ~is_valid_amount(),
    }
    event_checks = {
        "missing_field": is_incomplete(APP_EVENTS),
        "unknown_user": F.col("user_id").isNotNull() & has_unknown_user("user"),
        "before_signup": before_signup("event_ts", "user"),
    }
    return _count_by_day(
        with_parties(transactions, users), TRANSACTIONS, payment_checks
    ).unionByName(
        _count_by_day(
            with_account(events, users, "user_id", "user"), APP_EVENTS, event_checks
        )
    )


def flag_alerts(counts: DataFrame, min_rows: int, factor: int) -> DataFrame:
    """Add the daily failure ``rate``, the pooled ``baseline_rate`` of the previous seven days and an ``alert`` flag."""
    baseline_window = (
        Window.partitionBy("table_name", "check_name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    bad_rows = F.col("bad_rows")
    total_rows = F.col("total_rows")
    baseline_bad = F.sum(bad_rows).over(baseline_window)
    baseline_total = F.sum(total_rows).over(baseline_window)
    # Cross-multiply as decimals to stay exact at the threshold and avoid overflow at any row count.
    is_spike = (
        bad_rows.cast("decimal(19,0)") * baseline_total
        > total_rows.cast("decimal(19,0)") * baseline_bad * factor
    )
    return counts.withColumns(
        {
            "rate": safe_divide(bad_rows, total_rows),
            "baseline_rate": safe_divide(baseline_bad, baseline_total),
            "alert": F.coalesce((bad_rows >= min_rows) & is_spike, F.lit(False)),
        }
    )


def daily_anomaly_alerts(
    spark: SparkSession, data_dir: str, *, min_rows: int = 5, factor: int = 2
) -> DataFrame:
    """Flag daily spikes in duplicates, missing fields, unknown users, pre-signup activity and invalid amounts.

    A check alerts when at least ``min_rows`` rows fail it and its failure rate exceeds ``factor`` times the rate
    over the previous seven days. Rows with a null timestamp cannot be assigned to a day and are excluded.
    """
    inputs = Inputs(spark, data_dir)
    return flag_alerts(
        count_daily_check_failures(inputs.users, inputs.transactions, inputs.events),
        min_rows,
        factor,
    )


def _count_by_day(
    df: DataFrame, entity: Entity, checks: dict[str, Column]
) -> DataFrame:
    daily_counts = (
        df.filter(F.col(entity.time).isNotNull())
        .groupBy(
            F.lit(entity.name).alias("table_name"), utc_date(entity.time).alias("day")
        )
        .agg(
            F.count("*").alias("total_rows"),
            (F.count(entity.key) - F.count_distinct(entity.key)).alias("duplicate"),
            *(
                F.count_if(fails_check).alias(name)
                for name, fails_check in checks.items()
            ),
        )
    )
    return daily_counts.unpivot(
        ["table_name", "day", "total_rows"], None, "check_name", "bad_rows"
    ).select("table_name", "day", "check_name", "total_rows", "bad_rows")
