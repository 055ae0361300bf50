"""Cleaning rules that turn raw (bronze) rows into validated (silver) rows.

Users are not deduplicated, so the silver tables repeat a payment or event once per matching user row. Jobs rarely
need those duplicates materialized, so clean rows are available in three forms:

* :func:`silver_transaction_rows` and :func:`silver_event_rows` return the silver tables, including duplicates;
* :func:`counted_payments` returns one row per payment, with its silver row count in ``copies``;
* :func:`clean_payments` and :func:`clean_events` return rows without the join fan-out.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.rules import after_deletion, is_incomplete, is_valid_amount
from paysieve.operators.accounts import (
    build_account_index,
    within_interval,
    build_account_lifetimes,
    resolve_with_skew_handling,
    build_signup_intervals,
    with_open_lifetime_count,
    within_lifetime,
)
from paysieve.operators.joins import lookup_join
from paysieve.operators.timeline import total_as_of
from paysieve.operators.versions import PAYMENT_VERSION_POLICY
from paysieve.schemas import APP_EVENTS, PARTIES, TRANSACTIONS, USERS

# Adds one party's attributes and its count of signed-up ``user_rows`` to payments, dropping payments with none.
_RowCounter = Callable[[DataFrame, DataFrame, str, Sequence[str]], DataFrame]


def clean_users(users: DataFrame, keep_unknown_flags: bool = False) -> DataFrame:
    """Keep users with an id and a signup time. A null ``is_deleted`` becomes false unless ``keep_unknown_flags``."""
    complete_users = users.select(*USERS.columns).filter(~is_incomplete(USERS))
    return (
        complete_users
        if keep_unknown_flags
        else complete_users.fillna({"is_deleted": False})
    )


def filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Keep payments that have all required fields and a valid amount."""
    return payments.filter(~is_incomplete(TRANSACTIONS) & is_valid_amount())


def get_latest_valid_payments(transactions: DataFrame) -> DataFrame:
    """Return the latest version of each payment if it is valid, without falling back to an older valid version."""
    return filter_valid_payments(
        PAYMENT_VERSION_POLICY.latest(transactions.select(*TRANSACTIONS.columns))
    )


def filter_signed_up_parties(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Keep payments whose sender and receiver had both signed up by ``created_ts``."""
    signups = build_account_index(users).select("user_id", "signup_ts")
    return _join_parties(payments, signups, "left_semi")


def repeat_per_user_pair(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Repeat each payment once per pair of sender and receiver rows that had signed up by ``created_ts``."""
    return _join_parties(payments, users.select("user_id", "signup_ts"), "inner")


def count_user_pairs(
    payments: DataFrame, users: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`repeat_per_user_pair`, but store the number of pairs in ``copies`` instead of repeating rows.

    User ``attributes`` are added for both parties (e.g. ``sender_country``), giving one row per payment and
    combination of attribute values.
    """

    def count_pairs(
        facts: DataFrame, accounts: DataFrame, row_counter: _RowCounter
    ) -> DataFrame:
        counted_df = facts.withColumn("copies", F.lit(1))
        for role in PARTIES:
            counted_df = row_counter(
                counted_df, accounts, f"{role}_user_id", attributes
            )
            counted_df = counted_df.withColumn(
                "copies", F.col("copies") * F.col("user_rows")
            ).drop("user_rows")
            counted_df = counted_df.withColumnsRenamed(
                {name: f"{role}_{name}" for name in attributes}
            )
        return counted_df

    resolvers = (
        partial(count_pairs, row_counter=counter)
        for counter in (_count_user_rows_by_join, _count_user_rows_by_timeline)
    )
    return resolve_with_skew_handling(
        payments, users, [f"{role}_user_id" for role in PARTIES], *resolvers
    )


def silver_transaction_rows(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Build the silver payment table given clean ``users``, without filtering by status or reporting month."""
    return repeat_per_user_pair(get_latest_valid_payments(transactions), users)


def counted_payments(
    transactions: DataFrame, users: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the silver payment table with duplicates collapsed into a count. See :func:`count_user_pairs`."""
    return count_user_pairs(get_latest_valid_payments(transactions), users, attributes)


def clean_payments(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per payment in the silver table."""
    return filter_signed_up_parties(get_latest_valid_payments(transactions), users)


def silver_event_rows(events: DataFrame, users: DataFrame) -> DataFrame:
    """Build the silver event table: each complete event, once per clean user row that was active at ``event_ts``.

    A user row whose deletion flag is still null does not match events after its ``deleted_ts``.
    """
    is_active = (F.col("signup_ts") <= F.col("event_ts")) & ~after_deletion(
        F.col("event_ts")
    )
    return lookup_join(
        events.filter(~is_incomplete(APP_EVENTS)), users, "user_id", where=is_active
    ).select(*events.columns)


def clean_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the raw events that qualify for the silver table, without fan-out from duplicate user rows."""

    def filter_by_join(facts: DataFrame, accounts: DataFrame) -> DataFrame:
        return lookup_join(
            facts,
            build_account_lifetimes(accounts),
            "user_id",
            "left_semi",
            within_lifetime("event_ts"),
        )

    def filter_by_timeline(facts: DataFrame, accounts: DataFrame) -> DataFrame:
        return (
            with_open_lifetime_count(facts, accounts, "event_ts")
            .filter("open_lifetimes > 0")
            .drop("open_lifetimes")
        )

    return resolve_with_skew_handling(
        events.filter(~is_incomplete(APP_EVENTS)),
        users,
        ["user_id"],
        filter_by_join,
        filter_by_timeline,
    )


def _count_user_rows_by_join(
    payments: DataFrame, users: DataFrame, party: str, attributes: Sequence[str]
) -> DataFrame:
    intervals = build_signup_intervals(users, attributes)
    return lookup_join(
        payments, intervals, {party: "user_id"}, where=within_interval("created_ts")
    ).drop("since", "until")


def _count_user_rows_by_timeline(
    payments: DataFrame, users: DataFrame, party: str, attributes: Sequence[str]
) -> DataFrame:
    keys = [party, *attributes]
    signups = users.select("user_id", *attributes, "signup_ts", F.lit(1)).toDF(
        *keys, "since", "change"
    )
    probe_df = lookup_join(payments, signups.select(*keys).distinct(), party)
    return total_as_of(probe_df, signups, keys, "created_ts", "user_rows").filter(
        F.col("user_rows") > 0
    )


def _join_parties(payments: DataFrame, signups: DataFrame, how: str) -> DataFrame:
    is_signed_up = F.col("signup_ts") <= F.col("created_ts")
    for role in PARTIES:
        payments = lookup_join(
            payments, signups, {f"{role}_user_id": "user_id"}, how, is_signed_up
        ).drop("signup_ts")
    return payments
