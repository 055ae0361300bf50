"""Account history as a Type 2 slowly changing dimension (SCD): each state with its validity interval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.joins import semi_join
from paysieve.operators.ranking import carry_forward
from paysieve.operators.versions import deduplicate_changes
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import resolve_output_folder
from paysieve.schemas import TIMESTAMP, USERS, USER_FEED_SCHEMA, build_schema
from paysieve.sources.feeds import find_pending_batches
from paysieve.sources.stored import AppendTable, MergeOnReadTable

HISTORY_SCHEMA = build_schema(USERS.schema, valid_from=TIMESTAMP, valid_to=TIMESTAMP)


def drop_noop_changes(changes: DataFrame) -> DataFrame:
    """Keep only the changes whose state differs from the account's previous state."""
    states = deduplicate_changes(changes).select(
        "user_id", "changed_ts", F.struct(*USERS.columns[1:]).alias("state")
    )
    with_previous = carry_forward(
        states, ["user_id"], [F.asc("changed_ts")], "state", "previous_state"
    )
    has_changed = ~F.col("state").eqNullSafe(F.col("previous_state"))
    return with_previous.filter(has_changed).select("user_id", "state.*", "changed_ts")


def to_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert changes to ``[valid_from, valid_to)`` intervals. Each account's latest interval is open-ended."""
    interval_starts = changes.withColumnRenamed("changed_ts", "valid_from")
    return carry_forward(
        interval_starts, ["user_id"], [F.desc("valid_from")], "valid_from", "valid_to"
    )


class AccountHistory:
    """The account history table and the full change log it is derived from.

    The log is needed because a no-op change becomes a real change if a late-arriving record is ordered before it.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.log = AppendTable(spark, f"{output}/user_deliveries", USER_FEED_SCHEMA)
        self.intervals = MergeOnReadTable(
            spark, f"{output}/user_history", HISTORY_SCHEMA, [USERS.key]
        )

    def merge(self, feed: DataFrame) -> None:
        """Append new daily batches from ``feed`` to the log, then rebuild history for the affected accounts only."""
        if backlog := find_pending_batches(feed, self.log.labels):
            self.log.append_series(*backlog)
        # Each history batch is labelled with the number of log batches it covers.
        applied_count = int(self.intervals.labels[-1]) if self.intervals.labels else 0
        if applied_count < len(self.log.labels):
            affected_changes = semi_join(
                self.log.read(), self.log.read(applied_count), USERS.key
            )
            self.intervals.merge(
                str(len(self.log.labels)),
                to_validity_intervals(drop_noop_changes(affected_changes)),
            )


def user_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain ``user_history`` for point-in-time lookups of an account's state when a payment was made.

    Each run merges the changes received since the last run. A late-arriving change splits the interval it falls in.
    """
    feed = Inputs(spark, data_dir).table("user_feed")
    history = AccountHistory(spark, resolve_output_folder(spark, output))
    history.merge(feed)
    return history.intervals.read()
