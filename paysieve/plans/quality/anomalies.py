"""The anomaly report for the raw tables, and drill-down queries for the rows it counts.

A user id counts as known if it has any user row, even a deleted one or one without a signup timestamp. Checks may
overlap and rows are not deduplicated, so the counts do not sum to what cleaning removes; see the quarantine jobs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.rules import is_valid_amount
from paysieve.operators.accounts import has_unknown_user, with_account, with_parties
from paysieve.operators.frames import repeat_rows, explode_records, union_all
from paysieve.operators.joins import anti_join
from paysieve.plans.inputs import Inputs
from paysieve.schemas import APP_EVENTS, PARTIES, TRANSACTIONS, USERS, Entity

# Values of the report's anomaly_type column.
TOTAL_ROWS = "total_rows"
INVALID_AMOUNT = "invalid_amount_(<=0_or_too_large)"
UNKNOWN_PARTY = "sender_or_receiver_not_in_users"
UNKNOWN_EVENT_USER = "event_user_not_in_users"


def find_unknown_user_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the events whose ``user_id`` has no match in ``users``. Events with a null ``user_id`` are excluded."""
    return anti_join(events.filter(F.col("user_id").isNotNull()), users, "user_id")


def find_unknown_party_payments(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the payments with a null or unknown party, flagged by role, once per user row of the counterparty."""
    orphans = repeat_rows(
        with_parties(transactions, users).filter(has_unknown_user(*PARTIES)),
        _known_party_row_count(),
    )
    return orphans.select(
        *transactions.columns,
        *(has_unknown_user(role).alias(f"{role}_missing") for role in PARTIES),
    )


def count_anomalies(
    users: DataFrame, transactions: DataFrame, events: DataFrame
) -> DataFrame:
    """Build the six rows of the anomaly report, including zero counts.

    Each table is scanned once and pre-aggregated by user or sender/receiver pair before the join to users.
    """
    row_count = F.col("rows")
    party_pairs = transactions.groupBy("sender_user_id", "receiver_user_id").agg(
        F.count("*").alias("rows"), F.count_if(~is_valid_amount()).alias("invalid")
    )
    payment_counts = {
        TOTAL_ROWS: row_count,
        INVALID_AMOUNT: F.col("invalid"),
        UNKNOWN_PARTY: F.when(
            has_unknown_user(*PARTIES), row_count * _known_party_row_count()
        ),
    }
    event_users = events.groupBy("user_id").agg(F.count("*").alias("rows"))
    event_counts = {
        TOTAL_ROWS: row_count,
        UNKNOWN_EVENT_USER: F.when(
            F.isnotnull("user_id") & has_unknown_user("user"), row_count
        ),
    }
    table_reports = [
        _totals(users, USERS, {TOTAL_ROWS: F.lit(1)}),
        _totals(with_parties(party_pairs, users), TRANSACTIONS, payment_counts),
        _totals(
            with_account(event_users, users, "user_id", "user"),
            APP_EVENTS,
            event_counts,
        ),
    ]
    return union_all(table_reports).orderBy("table_name", "anomaly_type")


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total rows, invalid amounts and orphaned user references in the raw tables."""
    inputs = Inputs(spark, data_dir)
    return count_anomalies(inputs.users, inputs.transactions, inputs.events)


def invalid_amount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw payments whose amount is zero, negative or above the maximum. Null amounts are excluded."""
    return Inputs(spark, data_dir).transactions.filter(~is_valid_amount())


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw payments whose sender or receiver is missing from the user table, with a flag for each."""
    inputs = Inputs(spark, data_dir)
    return find_unknown_party_payments(inputs.transactions, inputs.users)


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events whose user is missing from the user table."""
    inputs = Inputs(spark, data_dir)
    return find_unknown_user_events(inputs.events, inputs.users)


def _known_party_row_count() -> Column:
    """Return the join fan-out of an orphan payment: the known party's user row count, or 1 if neither is known."""
    return F.coalesce("sender_rows", "receiver_rows", F.lit(1))


def _totals(df: DataFrame, entity: Entity, counts: dict[str, Column]) -> DataFrame:
    report_rows = (
        {
            "table_name": F.lit(entity.name),
            "anomaly_type": F.lit(label),
            "bad_rows": F.zeroifnull(F.sum(count)),
        }
        for label, count in counts.items()
    )
    return df.select(explode_records(report_rows))
