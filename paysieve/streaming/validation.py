"""Streaming row-level validation of payment deliveries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions.rules import (
    first_matching_label,
    is_incomplete,
    is_valid_amount,
)
from paysieve.functions.time import HOUR, shift_timestamp, utc_date
from paysieve.operators.accounts import before_signup, has_missing_signup, with_parties
from paysieve.operators.joins import lookup_join
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import materialize, resolve_output_folder
from paysieve.schemas import (
    DATE,
    TIMESTAMP,
    PARTIES,
    STRING,
    TRANSACTIONS,
    TRANSACTION_FEED_SCHEMA,
    build_schema,
)
from paysieve.sources.stored import AppendTable, RoutedAppendTables
from paysieve.streaming.runner import read_stream, run_micro_batches


class PaymentValidator:
    """Accepts valid deliveries and quarantines the rest, recording the first rule each one failed."""

    def __init__(self, spark: SparkSession, output: str, users: DataFrame) -> None:
        self.users = users
        schema = build_schema(TRANSACTION_FEED_SCHEMA, reason=STRING)
        is_valid = F.col("reason").isNull()
        self.deliveries = RoutedAppendTables(
            spark,
            f"{output}/gated_deliveries",
            schema,
            accepted=is_valid,
            quarantined=~is_valid,
        )

    def merge(self, label: str, deliveries: DataFrame) -> None:
        reason = first_matching_label(
            {
                "missing_field": is_incomplete(TRANSACTIONS),
                "invalid_amount": ~is_valid_amount(),
                "unknown_party": has_missing_signup(*PARTIES),
                "before_signup": before_signup("created_ts", *PARTIES),
            }
        )
        self.deliveries.append(
            label, with_parties(deliveries, self.users).withColumn("reason", reason)
        )

    def outcomes(self) -> DataFrame:
        """Return each delivery's validation outcome: ``accepted`` or its quarantine reason."""
        outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
        return self.deliveries.read().select("delivery_id", "transaction_id", outcome)


class ReportingWatermark:
    """Routes deliveries to on-time or flagged tables and tracks the latest valid payment timestamp per arrival day.

    Spark's built-in watermark would advance with every batch, jump ahead on a single skewed clock, and silently drop
    late rows. This watermark advances once per arrival day and ignores timestamps later than their arrival time.
    """

    def __init__(
        self, spark: SparkSession, output: str, grace_period: timedelta
    ) -> None:
        self.grace = grace_period
        self.progress = AppendTable(
            spark,
            f"{output}/arrival_progress",
            build_schema(arrival_day=DATE, newest_ts=TIMESTAMP),
        )
        schema = build_schema(
            TRANSACTION_FEED_SCHEMA, watermark_ts=TIMESTAMP, flag=STRING
        )
        is_on_time = F.col("flag").isNull()
        self.deliveries = RoutedAppendTables(
            spark,
            f"{output}/timed_deliveries",
            schema,
            on_time=is_on_time,
            flagged=~is_on_time,
        )

    def note_progress(self, label: str, deliveries: DataFrame) -> None:
        """Record the latest valid payment timestamp per arrival day. Processing a delivery twice is safe."""
        valid_ts = F.when(
            F.col("created_ts") <= F.col("arrived_ts"), F.col("created_ts")
        )
        by_arrival_day = deliveries.groupBy(utc_date("arrived_ts").alias("arrival_day"))
        self.progress.append(
            label, by_arrival_day.agg(F.max(valid_ts).alias("newest_ts"))
        )

    def merge(self, label: str, deliveries: DataFrame) -> None:
        self.note_progress(f"routed-{label}", deliveries)
        created_ts = F.col("created_ts")
        is_future_dated = created_ts > F.col("arrived_ts")
        flag = first_matching_label(
            {
                "undated": created_ts.isNull(),
                "ahead": is_future_dated,
                "late": created_ts < F.col("watermark_ts"),
            }
        )
        arrivals = deliveries.withColumn("arrival_day", utc_date("arrived_ts"))
        watermarked_df = lookup_join(
            arrivals, materialize(self.watermarks()), "arrival_day", "left"
        )
        self.deliveries.append(label, watermarked_df.withColumn("flag", flag))

    def watermarks(self) -> DataFrame:
        """Return one row per arrival day seen so far, with the ``watermark_ts`` in effect on that day."""
        prior_days_window = Window.orderBy("arrival_day").rowsBetween(
            Window.unboundedPreceding, -1
        )
        daily_max_df = (
            self.progress.read()
            .groupBy("arrival_day")
            .agg(F.max("newest_ts").alias("newest_ts"))
        )
        watermark = shift_timestamp(
            F.max("newest_ts").over(prior_days_window), -1, self.grace
        )
        return daily_max_df.select("arrival_day", watermark.alias("watermark_ts"))


def stream_validate_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Route each payment delivery to the accepted or the quarantine table, and return every delivery's outcome.

    Each delivery is validated independently for required fields, amount range, known parties and signup times.
    Versions are not compared.
    """
    output = resolve_output_folder(spark, output)
    validator = PaymentValidator(spark, output, Inputs(spark, data_dir).users)
    run_micro_batches(
        read_stream(spark, data_dir, "transaction_feed"),
        validator.merge,
        output,
        "payment_gate",
        interval,
    )
    return validator.outcomes()


def stream_late_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_hours: int = 2,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Flag payment deliveries for review if they have no timestamp, are dated after their arrival, or are late.

    A delivery is late if it is more than ``grace_hours`` older than the latest payment from all earlier arrival days.
    Backlog files are processed in no guaranteed order, so a first pass over the two timestamp columns determines each
    day's watermark. Deliveries can then be routed in batches of any size.
    """
    output = resolve_output_folder(spark, output)
    watermark = ReportingWatermark(spark, output, grace_hours * HOUR)
    deliveries = read_stream(spark, data_dir, "transaction_feed")
    timestamps = deliveries.select("arrived_ts", "created_ts")
    run_micro_batches(
        timestamps, watermark.note_progress, output, "arrival_progress", interval=None
    )
    run_micro_batches(
        deliveries, watermark.merge, output, "reporting_watermark", interval
    )
    flagged_df = watermark.deliveries.table("flagged")
    return flagged_df.select(
        "delivery_id", "transaction_id", "created_ts", "watermark_ts", "flag"
    )
