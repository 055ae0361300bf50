"""Sessionize events into visits by per-user inactivity gaps, because client-provided session ids are unreliable."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.time import MINUTE, shift_timestamp, utc_date
from paysieve.operators.cleaning import clean_events
from paysieve.operators.joins import lookup_join
from paysieve.operators.timeline import (
    build_activity_spans,
    explode_days,
    join_spans,
    merge_spans,
    build_day_filter,
)
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import materialize, resolve_output_folder
from paysieve.schemas import APP_EVENTS, LONG, DATE, TIMESTAMP, STRING, build_schema
from paysieve.sources.stored import DayPartitionedTable, MergeOnReadTable
from paysieve.streaming.runner import read_stream, run_micro_batches

VISITS_SCHEMA = build_schema(
    user_id=STRING, start_ts=TIMESTAMP, end_ts=TIMESTAMP, event_count=LONG, day=DATE
)
VISIT_EVENTS_SCHEMA = build_schema(
    user_id=STRING, event_ts=TIMESTAMP, event_id=STRING, day=DATE
)


class VisitSessionizer:
    """Maintains visits and their underlying cleaned events. A visit is stored in every day partition it spans.

    Events are retained because counts are not additive: two visits merged by a late event may share an event id.
    """

    def __init__(
        self, spark: SparkSession, output: str, clean_users: DataFrame, gap: timedelta
    ) -> None:
        self.clean_users = clean_users
        self.gap = gap
        self.events = DayPartitionedTable(
            spark, f"{output}/visit_events", VISIT_EVENTS_SCHEMA
        )
        self.visits = MergeOnReadTable(
            spark,
            f"{output}/visits",
            VISITS_SCHEMA,
            ["day", "user_id", "start_ts"],
            daily=True,
        )

    def merge(self, batch_label: str, batch_df: DataFrame) -> None:
        """Upsert only the visits that the batch creates, extends or merges, reading only their day partitions."""
        self.events.append(
            batch_label,
            clean_events(batch_df, self.clean_users).withColumn(
                "day", utc_date("event_ts")
            ),
        )
        new_spans = materialize(
            build_activity_spans(
                self.events.read_batch(batch_label), "user_id", "event_ts", self.gap
            )
        )
        affected_visits = materialize(self._visits_near(new_spans))
        spans = materialize(
            merge_spans(affected_visits.unionByName(new_spans), "user_id", self.gap)
        )
        events = self.events.read().filter(build_day_filter(_explode_by_day(spans)))
        updated_visits = (
            join_spans(events, spans, "user_id", "event_ts", self.gap)
            .groupBy(*spans.columns)
            .agg(F.count_distinct("event_id").alias("event_count"))
        )
        self.visits.merge(
            batch_label,
            _explode_by_day(updated_visits),
            replacing=_explode_by_day(affected_visits),
        )

    def read(self) -> DataFrame:
        """Return one row per visit."""
        return (
            self.visits.read().filter(F.col("day") == utc_date("start_ts")).drop("day")
        )

    def _visits_near(self, spans: DataFrame) -> DataFrame:
        """Return stored visits within one gap of the spans. Joining on user and day bounds each side's rows per key."""
        bounds = shift_timestamp("start_ts", -1, self.gap).alias(
            "from_ts"
        ), shift_timestamp("end_ts", 1, self.gap).alias("to_ts")
        padded_spans = spans.select("user_id", *bounds).withColumn(
            "day", explode_days("from_ts", "to_ts")
        )
        overlaps = (F.col("start_ts") <= F.col("to_ts")) & (
            F.col("end_ts") >= F.col("from_ts")
        )
        matches = lookup_join(
            self.visits.read(build_day_filter(padded_spans)),
            padded_spans,
            ["user_id", "day"],
            "left_semi",
            overlaps,
        )
        return matches.select(*spans.columns).distinct()


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 30,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the visits table from the event feed. Inactivity over ``gap_minutes`` ends a visit."""
    output = resolve_output_folder(spark, output)
    sessionizer = VisitSessionizer(
        spark, output, Inputs(spark, data_dir).clean_users, gap_minutes * MINUTE
    )
    events = read_stream(spark, data_dir, "event_feed").select(*APP_EVENTS.required)
    run_micro_batches(events, sessionizer.merge, output, "visits", interval)
    return sessionizer.read()


def _explode_by_day(spans: DataFrame) -> DataFrame:
    return spans.withColumn("day", explode_days("start_ts", "end_ts"))
