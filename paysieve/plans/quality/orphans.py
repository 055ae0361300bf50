"""Identity resolution for orphaned user ids in payments and events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.categories import normalize_text
from paysieve.operators.accounts import get_user_references
from paysieve.operators.joins import semi_join, anti_join, lookup_join
from paysieve.plans.inputs import Inputs


def find_unknown_user_ids(
    users: DataFrame, transactions: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each referenced id missing from ``users``, with its row count per role and first-seen timestamp."""
    role = F.col("role")
    reference_counts = (
        get_user_references(transactions, events)
        .groupBy("user_id")
        .agg(
            F.count_if(role == "sender").alias("sent_rows"),
            F.count_if(role == "receiver").alias("received_rows"),
            F.count_if(role == "event_user").alias("event_rows"),
            F.min("ts").alias("first_seen_ts"),
        )
    )
    return anti_join(reference_counts, users, "user_id")


def infer_session_owners(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return sessions that have exactly one known user, with that user as ``proposed_user_id``."""
    session_users = semi_join(
        events.select("session_id", "user_id").dropna().distinct(), users, "user_id"
    )
    return _find_sole_user(session_users, "session_id")


def reconcile_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user ids in payments or events that are missing from bronze, with their first arrival in the user feed."""
    inputs = Inputs(spark, data_dir)
    first_arrivals = (
        inputs.table("user_feed")
        .groupBy("user_id")
        .agg(F.min("arrived_ts").alias("resolved_ts"))
    )
    return find_unknown_user_ids(inputs.users, inputs.transactions, inputs.events).join(
        first_arrivals, "user_id", "left"
    )


def rebind_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a user for each event with a null or unknown user id whose session has exactly one known user."""
    inputs = Inputs(spark, data_dir)
    orphan_events = anti_join(inputs.events, inputs.users, "user_id")
    return lookup_join(
        orphan_events, infer_session_owners(inputs.events, inputs.users), "session_id"
    )


def mangled_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown ids that match exactly one known account when case, surrounding spaces and dashes are ignored.

    These rows belong to real users and indicate a client that reformats ids rather than a missing account.
    """
    inputs = Inputs(spark, data_dir)
    known_ids = (
        inputs.users.select("user_id")
        .dropna()
        .distinct()
        .withColumn("spelling", _normalize_user_id())
    )
    unknown_ids = find_unknown_user_ids(
        inputs.users, inputs.transactions, inputs.events
    ).withColumn("spelling", _normalize_user_id())
    return lookup_join(
        unknown_ids, _find_sole_user(known_ids, "spelling"), "spelling"
    ).select("user_id", "proposed_user_id", "sent_rows", "received_rows", "event_rows")


def _normalize_user_id() -> Column:
    return F.replace(normalize_text("user_id"), F.lit("-"))


def _find_sole_user(distinct_pairs: DataFrame, group_key: str) -> DataFrame:
    return (
        distinct_pairs.groupBy(group_key)
        .agg(F.count("*").alias("users"), F.min("user_id").alias("proposed_user_id"))
        .filter(F.col("users") == 1)
        .drop("users")
    )
