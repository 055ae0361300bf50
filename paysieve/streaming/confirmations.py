"""Detect in-app confirmations with no subsequent payment record."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.rules import PAYMENT_LAG_SECONDS
from paysieve.functions.time import SECOND, shift_timestamp, time_bucket, utc_date
from paysieve.operators.joins import semi_join
from paysieve.operators.timeline import explode_days, join_next_within, build_day_filter
from paysieve.runtime.workspace import materialize, resolve_output_folder
from paysieve.schemas import CONFIRM_EVENT, LONG, DATE, TIMESTAMP, STRING, build_schema
from paysieve.sources.stored import DayPartitionedTable, MergeOnReadTable
from paysieve.streaming.runner import read_stream, run_micro_batches

CONFIRMATIONS_SCHEMA = build_schema(
    delivery_id=LONG, event_id=STRING, user_id=STRING, event_ts=TIMESTAMP
)


class UnmatchedConfirmations:
    """Tracks unmatched confirmations and stores all payment timestamps to match confirmations that arrive later."""

    def __init__(self, spark: SparkSession, output: str, within: timedelta) -> None:
        self.within = within
        self.payments = DayPartitionedTable(
            spark,
            f"{output}/payment_times",
            build_schema(user_id=STRING, created_ts=TIMESTAMP, day=DATE),
        )
        schema = build_schema(CONFIRMATIONS_SCHEMA, day=DATE)
        self.unpaid = MergeOnReadTable(
            spark,
            f"{output}/unpaid_confirmations",
            schema,
            ["day", "delivery_id"],
            daily=True,
        )

    def merge(self, label: str, batch_df: DataFrame) -> None:
        """Process a :func:`union_feeds` batch: delete newly matched confirmations and store new unmatched ones."""
        self.payments.append(
            label,
            batch_df.filter(F.isnotnull("created_ts")).withColumn(
                "day", utc_date("created_ts")
            ),
        )
        payments = self.payments.read_batch(label)
        lookback = self._reach(payments, "created_ts", -1)
        rechecked_df = self._matched(
            self._in_reach(
                self.unpaid.read(build_day_filter(lookback)), "event_ts", lookback
            ),
            payments,
        )

        confirmations = materialize(
            batch_df.filter(F.isnotnull("event_ts")).select(
                *CONFIRMATIONS_SCHEMA.fieldNames()
            )
        )
        lookahead = self._reach(confirmations, "event_ts", 1)
        candidates = self._in_reach(
            self.payments.read().filter(build_day_filter(lookahead)),
            "created_ts",
            lookahead,
        )
        unmatched_df = (
            self._matched(confirmations, candidates)
            .filter(~F.col("paid"))
            .withColumn("day", utc_date("event_ts"))
        )
        self.unpaid.merge(label, unmatched_df, replacing=rechecked_df.filter("paid"))

    def _reach(self, df: DataFrame, ts: str, direction: int) -> DataFrame:
        """Return each ``user_id``, ``day`` and time bucket (``slot``) that may contain a match for a row in ``df``."""
        bounds = F.col(ts), shift_timestamp(ts, direction, self.within)
        exploded_df = df.withColumn("day", explode_days(*bounds))
        return exploded_df.select(
            "user_id", "day", F.explode(F.array(*map(self._slot, bounds))).alias("slot")
        )

    def _in_reach(self, df: DataFrame, ts: str, buckets: DataFrame) -> DataFrame:
        return semi_join(
            df.withColumn("slot", self._slot(F.col(ts))), buckets, "user_id", "slot"
        ).drop("slot")

    def _slot(self, ts: Column) -> Column:
        return time_bucket(ts, max(self.within, SECOND))

    def _matched(self, confirmations: DataFrame, payments: DataFrame) -> DataFrame:
        candidates = semi_join(
            payments.select("user_id", "created_ts"), confirmations, "user_id"
        ).distinct()
        joined_df = join_next_within(
            confirmations, candidates, "user_id", "event_ts", "created_ts", self.within
        )
        return joined_df.withColumn("paid", F.col("created_ts").isNotNull())


def union_feeds(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Union confirmations and payments so they share a checkpoint. Each row has an ``event_ts`` or a ``created_ts``."""
    confirmations = events.filter(F.col("event_type") == CONFIRM_EVENT).select(
        *CONFIRMATIONS_SCHEMA.fieldNames()
    )
    payment_times = payments.select(
        F.col("sender_user_id").alias("user_id"), "created_ts"
    )
    return confirmations.unionByName(payment_times, allowMissingColumns=True).filter(
        F.col("user_id").isNotNull()
    )


def stream_unpaid_confirmations(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = PAYMENT_LAG_SECONDS,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of confirmation deliveries whose user sent no payment in the following ``within_seconds``.

    Any payment delivery counts, valid or not. Either side may arrive first: a late payment removes its confirmation.
    """
    output = resolve_output_folder(spark, output)
    state = UnmatchedConfirmations(spark, output, within_seconds * SECOND)
    stream = union_feeds(
        read_stream(spark, data_dir, "event_feed"),
        read_stream(spark, data_dir, "transaction_feed"),
    )
    run_micro_batches(stream, state.merge, output, "unpaid_confirmations", interval)
    return state.unpaid.read().drop("day")
