"""Streaming metrics for the health dashboard. Each batch updates stored totals incrementally, with no recomputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.money import safe_divide
from paysieve.functions.rules import any_of, is_incomplete, is_valid_amount
from paysieve.functions.time import utc_date
from paysieve.operators.accounts import has_unknown_user, with_parties
from paysieve.operators.cleaning import (
    clean_events,
    count_user_pairs,
    filter_valid_payments,
)
from paysieve.operators.frames import cached
from paysieve.operators.joins import semi_join, anti_join
from paysieve.operators.measures import get_distinct_user_days, aggregate_volume
from paysieve.operators.timeline import build_day_filter
from paysieve.operators.versions import PAYMENT_VERSION_POLICY
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import materialize, resolve_output_folder
from paysieve.schemas import (
    APP_EVENTS,
    LONG,
    DATE,
    TIMESTAMP,
    MONEY,
    PARTIES,
    STRING,
    TRANSACTIONS,
    build_schema,
)
from paysieve.sources.stored import DayPartitionedTable, MergeOnReadTable
from paysieve.streaming.runner import (
    read_stream,
    run_micro_batches,
    run_aggregation_updates,
)


class StreamingVolume:
    """Maintains trusted daily volume and stores each payment's contribution so a newer version can retract it."""

    DAYS = build_schema(day=DATE, payments=LONG, volume=MONEY)

    def __init__(
        self, spark: SparkSession, output: str, clean_users: DataFrame
    ) -> None:
        self.clean_users = clean_users
        schema = build_schema(self.DAYS, transaction_id=STRING)
        self.shares = MergeOnReadTable(
            spark,
            f"{output}/payment_shares",
            schema,
            ["day", TRANSACTIONS.key],
            daily=True,
        )
        self.days = MergeOnReadTable(
            spark, f"{output}/daily_volume", self.DAYS, ["day"]
        )

    def merge(self, label: str, current_versions: DataFrame) -> None:
        """Update daily volume from the :func:`get_current_versions` output for the payments in a batch."""
        valid_payments = count_user_pairs(
            filter_valid_payments(current_versions.drop("revised_days")),
            self.clean_users,
        )
        new_contributions = materialize(
            aggregate_volume(
                valid_payments, utc_date("created_ts").alias("day"), TRANSACTIONS.key
            )
        )
        revised_keys = current_versions.select(
            TRANSACTIONS.key, F.explode("revised_days").alias("day")
        )
        old_contributions = materialize(
            semi_join(
                self.shares.read(build_day_filter(revised_keys)),
                revised_keys,
                *self.shares.keys,
            )
        )
        retractions = old_contributions.withColumns(
            {name: -F.col(name) for name in ("payments", "volume")}
        )
        # Write the totals first: a retry computes the same retractions only until the new contributions are committed.
        self.days.add(label, new_contributions.unionByName(retractions))
        self.shares.merge(label, new_contributions, replacing=old_contributions)


class StreamingActiveUsers:
    """Maintains trusted daily active user counts and tracks the (day, user) pairs already counted."""

    def __init__(
        self, spark: SparkSession, output: str, clean_users: DataFrame
    ) -> None:
        self.clean_users = clean_users
        self.counted = DayPartitionedTable(
            spark, f"{output}/active_user_days", build_schema(day=DATE, user_id=STRING)
        )
        self.days = MergeOnReadTable(
            spark,
            f"{output}/daily_active_users",
            build_schema(day=DATE, dau=LONG),
            ["day"],
        )

    def merge(self, label: str, events: DataFrame) -> None:
        with cached(
            get_distinct_user_days(clean_events(events, self.clean_users))
        ) as user_days:
            existing_df = semi_join(
                self.counted.read().filter(build_day_filter(user_days)),
                user_days,
                "day",
                "user_id",
            )
            self.counted.append(
                label, anti_join(user_days, existing_df, "day", "user_id")
            )
        self.days.add(
            label, self.counted.read_batch(label).select("day", F.lit(1).alias("dau"))
        )


class StreamingAnomalyCounts:
    """Maintains delivery and anomaly counts over one-hour sliding windows of arrival time."""

    SCHEMA = build_schema(
        window_start=TIMESTAMP,
        deliveries=LONG,
        missing_field=LONG,
        invalid_amount=LONG,
        unknown_party=LONG,
        anomalous=LONG,
    )

    def __init__(self, spark: SparkSession, output: str, users: DataFrame) -> None:
        self.users = users
        self.windows = MergeOnReadTable(
            spark, f"{output}/anomaly_windows", self.SCHEMA, ["window_start"]
        )

    def merge(self, label: str, deliveries: DataFrame) -> None:
        anomaly_checks = {
            "missing_field": is_incomplete(TRANSACTIONS),
            "invalid_amount": ~is_valid_amount(),
            "unknown_party": has_unknown_user(*PARTIES),
        }
        counts = (
            with_parties(deliveries, self.users)
            .groupBy(
                F.window("arrived_ts", "1 hour", "15 minutes")["start"].alias(
                    "window_start"
                )
            )
            .agg(
                F.count("*").alias("deliveries"),
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in anomaly_checks.items()
                ),
                F.count_if(any_of(anomaly_checks.values())).alias("anomalous"),
            )
        )
        self.windows.add(label, counts)

    def rates(self) -> DataFrame:
        """Return each window with the fraction of its deliveries that have at least one anomaly."""
        rate = safe_divide(F.col("anomalous"), F.col("deliveries"))
        return self.windows.read().withColumn("anomaly_rate", rate).drop("anomalous")


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return each payment's current version. If it has multiple versions, ``revised_days`` lists all their dates."""
    sort_keys = [
        -F.unix_micros(TRANSACTIONS.time),
        *map(F.col, PAYMENT_VERSION_POLICY.tiebreak),
    ]
    nulls_last_order = F.struct(
        *(field for sort_key in sort_keys for field in (sort_key.isNull(), sort_key))
    )
    return (
        versions.filter(F.col(TRANSACTIONS.key).isNotNull())
        .groupBy(TRANSACTIONS.key)
        .agg(
            F.min_by(F.struct(*TRANSACTIONS.columns), nulls_last_order).alias("winner"),
            F.when(F.count("*") > 1, F.collect_set(utc_date(TRANSACTIONS.time))).alias(
                "revised_days"
            ),
        )
        .select("winner.*", "revised_days")
    )


def stream_daily_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update trusted daily volume from the payment feed.

    A newer version retracts the previous version's contribution, even across days. Days with no payments are deleted.
    """
    output = resolve_output_folder(spark, output)
    volume = StreamingVolume(spark, output, Inputs(spark, data_dir).clean_users)
    current_versions = get_current_versions(
        read_stream(spark, data_dir, "transaction_feed")
    )
    run_aggregation_updates(
        current_versions, volume.merge, output, "daily_volume", interval
    )
    return volume.days.read()


def stream_daily_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update exact trusted daily active users from new bronze events. Late events count toward their event date."""
    output = resolve_output_folder(spark, output)
    active_users = StreamingActiveUsers(
        spark, output, Inputs(spark, data_dir).clean_users
    )
    events = read_stream(spark, data_dir, APP_EVENTS.bronze).select(
        *APP_EVENTS.required
    )
    run_micro_batches(
        events, active_users.merge, output, "daily_active_users", interval
    )
    return active_users.days.read()


def stream_anomaly_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update anomaly rates for incoming payments over one-hour windows that slide every 15 minutes."""
    output = resolve_output_folder(spark, output)
    anomalies = StreamingAnomalyCounts(spark, output, Inputs(spark, data_dir).users)
    run_micro_batches(
        read_stream(spark, data_dir, "transaction_feed"),
        anomalies.merge,
        output,
        "anomaly_windows",
        interval,
    )
    return anomalies.rates()
