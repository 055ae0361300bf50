"""Account lookups for the users referenced by payments and events.

A user id may have any number of rows. These are aggregated before joining, so a lookup never duplicates fact rows.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.rules import any_of, first_matching_label
from paysieve.functions.time import MICROSECOND, shift_timestamp
from paysieve.operators.frames import explode_records, union_all
from paysieve.operators.joins import semi_join, anti_join, lookup_join
from paysieve.operators.ranking import first_per_group
from paysieve.operators.screening import build_key_filter, passing, stopped
from paysieve.operators.timeline import total_as_of
from paysieve.runtime.workspace import materialize
from paysieve.schemas import PARTIES

# An id with more user rows than this is treated as skewed: joining its facts to its user rows would be quadratic.
CROWDED_ROWS = 32

Resolver = Callable[[DataFrame, DataFrame], DataFrame]


def explode_parties() -> Column:
    """Return a generator that explodes a payment into sender and receiver rows of ``role`` and ``user_id``."""
    return explode_records(
        {"role": F.lit(role), "user_id": F.col(f"{role}_user_id")} for role in PARTIES
    )


def get_user_references(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row of ``role``, ``user_id`` and ``ts`` per non-null user reference in a payment or event."""
    payment_refs = transactions.select(
        explode_parties(), F.col("created_ts").alias("ts")
    )
    event_refs = events.select(
        F.lit("event_user").alias("role"), "user_id", F.col("event_ts").alias("ts")
    )
    return payment_refs.unionByName(event_refs).filter(F.col("user_id").isNotNull())


def explode_user_ids(
    facts: DataFrame, id_columns: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Explode ``id_columns`` into one ``user_id`` row each, keeping ``extra_columns``."""
    return facts.select(
        F.explode(F.array(*id_columns)).alias("user_id"), *extra_columns
    )


def build_account_index(users: DataFrame) -> DataFrame:
    """Return the ``user_rows`` count and earliest ``signup_ts`` (possibly null) for each non-null ``user_id``."""
    return (
        users.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("user_rows"), F.min("signup_ts").alias("signup_ts"))
    )


def with_account(
    facts: DataFrame, users: DataFrame, id_column: str, role: str
) -> DataFrame:
    """Add ``{role}_rows`` and ``{role}_signup_ts`` for the user in ``id_column``. Both are null for an unknown id."""
    account_index = build_account_index(users).toDF(
        "user_id", f"{role}_rows", f"{role}_signup_ts"
    )
    return lookup_join(facts, account_index, {id_column: "user_id"}, "left")


def with_parties(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Apply :func:`with_account` for both the sender and the receiver."""
    for role in PARTIES:
        payments = with_account(payments, users, f"{role}_user_id", role)
    return payments


def has_unknown_user(*roles: str) -> Column:
    """Check whether any role has no matching user row. Requires :func:`with_account`."""
    return any_of(F.col(f"{role}_rows").isNull() for role in roles)


def has_missing_signup(*roles: str) -> Column:
    """Check whether any role has no user row with a signup time. Requires :func:`with_account`."""
    return any_of(F.col(f"{role}_signup_ts").isNull() for role in roles)


def before_signup(ts: str, *roles: str) -> Column:
    """Check whether ``ts`` precedes the earliest signup of any role. Requires :func:`with_account`."""
    return any_of(F.col(ts) < F.col(f"{role}_signup_ts") for role in roles)


def get_earliest_profiles(clean_users: DataFrame) -> DataFrame:
    """Deduplicate users, keeping the row with the earliest signup for each ``user_id``."""
    sort_columns = (
        "signup_ts",
        "kyc_status",
        "country",
        "device_os",
        "is_deleted",
        "deleted_ts",
    )
    return first_per_group(
        clean_users, ["user_id"], [F.asc_nulls_last(name) for name in sort_columns]
    )


def resolve_with_skew_handling(
    facts: DataFrame,
    users: DataFrame,
    id_columns: Sequence[str],
    join_resolver: Resolver,
    timeline_resolver: Resolver,
) -> DataFrame:
    """Look up ``facts`` in ``users``, routing each fact to one of two equivalent resolvers that take facts and users.

    Facts that reference a skewed id use ``timeline_resolver``, which sorts them with that id's user rows across as many
    tasks as needed. The rest use the cheaper ``join_resolver``, which compares a fact with at most ``CROWDED_ROWS`` rows.
    """
    skewed_ids = users.groupBy("user_id").count().filter(F.col("count") > CROWDED_ROWS)
    if skewed_ids.isEmpty():
        return join_resolver(facts, users)
    skewed_ids = materialize(skewed_ids)
    flagged_facts = facts
    for column in id_columns:
        flagged_facts = lookup_join(
            flagged_facts,
            skewed_ids.toDF("user_id", f"_{column}_rows"),
            {column: "user_id"},
            "left",
        )
    is_skewed = any_of(F.isnotnull(f"_{column}_rows") for column in id_columns)
    skewed_facts = materialize(flagged_facts.filter(is_skewed).select(*facts.columns))
    referenced_ids = skewed_facts.select(
        F.explode(F.array(*id_columns)).alias("user_id")
    )
    unskewed_result = join_resolver(
        flagged_facts.filter(~is_skewed).select(*facts.columns),
        anti_join(users, skewed_ids, "user_id"),
    )
    return unskewed_result.unionByName(
        timeline_resolver(skewed_facts, semi_join(users, referenced_ids, "user_id"))
    )


def split_by_ambiguity(
    facts: DataFrame, clean_users: DataFrame, id_columns: Sequence[str], ts: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into unambiguous rows, which an account join would keep exactly once, and all other rows.

    Each id in an unambiguous fact has a single user row that is signed up and not deleted at ``ts``. Only ids and
    timestamps are shuffled, so unambiguous facts stay in their partitions. ``facts`` is scanned several times.
    """
    single_row_users = (
        clean_users.groupBy("user_id")
        .agg(
            F.count("*").alias("rows"),
            F.min("signup_ts").alias("opened_ts"),
            F.min("deleted_ts").alias("closed_ts"),
        )
        .filter(F.col("rows") == 1)
    )
    unmatched_keys = lookup_join(
        explode_user_ids(facts, id_columns, ts),
        single_row_users,
        "user_id",
        "left_anti",
        within_lifetime(ts),
    )
    key_filter = materialize(build_key_filter(unmatched_keys))
    ambiguous_dfs = []
    for column in id_columns:
        ambiguous_dfs.append(passing(facts, key_filter, column, ts))
        facts = stopped(facts, key_filter, column, ts)
    return facts, materialize(union_all(ambiguous_dfs))


def build_signup_intervals(
    clean_users: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Build ``[since, until)`` intervals between consecutive signups for each id and combination of ``attributes``.

    ``user_rows`` is the cumulative number of rows signed up as of ``since``. Join on :func:`within_interval`.
    """
    signup_window = Window.partitionBy("user_id", *attributes).orderBy("since")
    return (
        clean_users.groupBy("user_id", *attributes, F.col("signup_ts").alias("since"))
        .agg(F.count("*").alias("user_rows"))
        .withColumns(
            {
                "user_rows": F.sum("user_rows").over(signup_window),
                "until": F.lead("since").over(signup_window),
            }
        )
    )


def within_interval(ts: str) -> Column:
    """Check whether ``ts`` falls in ``[since, until)``. A null ``until`` means the interval is open-ended."""
    return F.expr(f"since <= {ts} AND (until IS NULL OR {ts} < until)")


def build_account_lifetimes(clean_users: DataFrame) -> DataFrame:
    """Return the longest periods in which an account may be active, from ``opened_ts`` to ``closed_ts`` (null if open).

    ``deleted_ts`` applies unless ``is_deleted`` is false, so it also applies when cleaning left the flag null.
    """
    closed_ts = F.when(F.expr("is_deleted IS NOT FALSE"), F.col("deleted_ts"))
    return clean_users.groupBy("user_id", closed_ts.alias("closed_ts")).agg(
        F.min("signup_ts").alias("opened_ts")
    )


def within_lifetime(ts: str) -> Column:
    """Return the join condition for :func:`build_account_lifetimes`. Both bounds are inclusive."""
    return F.expr(f"opened_ts <= {ts} AND (closed_ts IS NULL OR {ts} <= closed_ts)")


def with_account_status(facts: DataFrame, clean_users: DataFrame, ts: str) -> DataFrame:
    """Add the account status at ``ts`` as ``standing``: ``unknown``, ``not_yet_open``, ``closed`` or ``open``."""
    return resolve_with_skew_handling(
        facts,
        clean_users,
        ["user_id"],
        partial(_account_status_by_join, ts=ts),
        partial(_account_status_by_timeline, ts=ts),
    )


def with_open_lifetime_count(
    facts: DataFrame, clean_users: DataFrame, ts: str
) -> DataFrame:
    """Add ``open_lifetimes``, the number of account lifetimes that contain ``ts``. Scales to any number of lifetimes."""
    open_event = {"since": F.col("opened_ts"), "change": F.lit(1)}
    close_event = {
        "since": shift_timestamp("closed_ts", 1, MICROSECOND),
        "change": F.lit(-1),
    }
    deltas = (
        build_account_lifetimes(clean_users)
        .filter(within_lifetime("opened_ts"))
        .select("user_id", explode_records([open_event, close_event]))
    )
    return total_as_of(facts, deltas.dropna(), ["user_id"], ts, "open_lifetimes")


def _account_status_by_timeline(
    facts: DataFrame, clean_users: DataFrame, ts: str
) -> DataFrame:
    enriched_df = with_account(
        with_open_lifetime_count(facts, clean_users, ts),
        clean_users,
        "user_id",
        "_account",
    )
    is_closed = F.isnotnull(ts) & (F.col("open_lifetimes") == 0)
    status = first_matching_label(
        {"not_yet_open": before_signup(ts, "_account"), "closed": is_closed},
        otherwise="open",
    )
    return enriched_df.select(*facts.columns, status.alias("standing"))


def _account_status_by_join(
    facts: DataFrame, clean_users: DataFrame, ts: str
) -> DataFrame:
    before_first_interval = F.col("is_first_step") & (
        F.col(ts).isNull() | (F.col(ts) < F.col("since"))
    )
    status = first_matching_label(
        {
            "unknown": F.col("since").isNull(),
            "not_yet_open": F.col(ts) < F.col("since"),
            "closed": F.col(ts) > F.col("closed_ts"),
        },
        otherwise="open",
    )
    joined_df = lookup_join(
        facts,
        _build_lifetime_intervals(clean_users),
        "user_id",
        "left",
        within_interval(ts) | before_first_interval,
    )
    return joined_df.select(*facts.columns, status.alias("standing"))


def _build_lifetime_intervals(clean_users: DataFrame) -> DataFrame:
    """Build one interval per lifetime that is not contained in another.

    Each such lifetime closes later than the preceding ones, so it alone determines the status within its interval.
    """
    latest_closed_first = Window.partitionBy("user_id").orderBy(
        F.desc_nulls_first("closed_ts")
    )
    # The next interval starts at the earliest ``opened_ts`` among the lifetimes that close later than this one.
    until = F.min("opened_ts").over(
        latest_closed_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_first = F.col("opened_ts") == F.min("opened_ts").over(
        Window.partitionBy("user_id")
    )
    intervals = build_account_lifetimes(clean_users).withColumns(
        {"until": until, "is_first_step": is_first}
    )
    return intervals.withColumnRenamed("opened_ts", "since").filter(
        within_interval("since")
    )
