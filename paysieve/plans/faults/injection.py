"""Deterministic fault injection for existing tables.

Faults are sampled by record id, so all versions and duplicates of a record are affected consistently. Rows with a null
id are never affected. A seed gives the same faults regardless of row order, and each fault type is sampled independently.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.draws import DEFAULT_SEED, is_sampled, random_integer
from paysieve.functions.time import DAY, shift_timestamp
from paysieve.plans.inputs import Inputs
from paysieve.schemas import APP_EVENTS, MONEY, TRANSACTIONS, Entity

# Default fraction of records affected by each fault.
INVALID_AMOUNT_RATE = 0.01
ORPHAN_RECEIVER_RATE = 0.01
TIME_DRIFT_RATE = 0.02
ORPHAN_EVENT_USER_RATE = 0.02

# Fault magnitudes.
MAX_NEGATIVE_CENTS = 5000
OVERSIZED_AMOUNT = 250000
MAX_DRIFT_DAYS = 7


@dataclass(frozen=True)
class Fault:
    """A fault that overwrites ``column`` with ``value`` in rows matching the ``hits`` predicate."""

    column: str
    hits: Column
    value: Column

    @property
    def outcome(self) -> Column:
        return F.when(self.hits, self.value).otherwise(F.col(self.column))

    def apply(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the fault applied to the column."""
        return df.withColumn(self.column, self.outcome)

    def preview(self, df: DataFrame) -> DataFrame:
        """Add an ``injected`` flag and the resulting value as ``new_{column}``, leaving the original column unchanged."""
        return df.withColumns(
            {"injected": self.hits, f"new_{self.column}": self.outcome}
        )


def make_invalid_amount_fault(seed: int, rate: float = INVALID_AMOUNT_RATE) -> Fault:
    """Create a fault that sets amounts to a zero, small negative or oversized value with equal probability."""
    kind = random_integer(seed, "amount kind", TRANSACTIONS.key, low=0, high=2)
    cents = random_integer(
        seed, "amount cents", TRANSACTIONS.key, low=1, high=MAX_NEGATIVE_CENTS
    )
    invalid_amount = (
        F.when(kind == 0, 0)
        .when(kind == 1, -cents.cast("decimal(9,0)") / 100)
        .otherwise(OVERSIZED_AMOUNT)
    )
    return Fault(
        "amount",
        is_sampled(seed, "amount", TRANSACTIONS.key, rate),
        invalid_amount.cast(MONEY),
    )


def make_time_drift_fault(seed: int, rate: float = TIME_DRIFT_RATE) -> Fault:
    """Create a fault that shifts payment timestamps by one to seven whole days in either direction."""
    offset = random_integer(
        seed,
        "drift days",
        TRANSACTIONS.key,
        low=-MAX_DRIFT_DAYS,
        high=MAX_DRIFT_DAYS - 1,
    )
    days = F.when(offset < 0, offset).otherwise(offset + 1)
    return Fault(
        "created_ts",
        is_sampled(seed, "drift", TRANSACTIONS.key, rate),
        shift_timestamp("created_ts", days, DAY),
    )


def make_orphan_receiver_fault(
    id_prefix: str, seed: int, rate: float = ORPHAN_RECEIVER_RATE
) -> Fault:
    """Create a fault that gives payments nonexistent receivers, using a prefix from :func:`find_unused_id_prefix`."""
    return _make_orphan_fault(TRANSACTIONS, "receiver_user_id", id_prefix, seed, rate)


def make_orphan_event_user_fault(
    id_prefix: str, seed: int, rate: float = ORPHAN_EVENT_USER_RATE
) -> Fault:
    """Create a fault that gives events nonexistent users, using a prefix from :func:`find_unused_id_prefix`."""
    return _make_orphan_fault(APP_EVENTS, "user_id", id_prefix, seed, rate)


def find_unused_id_prefix(users: DataFrame) -> str:
    """Return a prefix that no user id starts with: ``orphan`` plus one more underscore than follows it in any id."""
    max_underscores = users.agg(
        F.max(F.length(F.regexp_extract("user_id", r"\Aorphan(_*)", 1)))
    ).first()[0]
    return "orphan" + "_" * ((max_underscores or 0) + 1)


def inject_invalid_amounts(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    rate: float = INVALID_AMOUNT_RATE,
) -> DataFrame:
    """Inject an out-of-range ``new_amount`` into a fraction of raw payments, to test range checks."""
    return make_invalid_amount_fault(seed, rate).preview(
        Inputs(spark, data_dir).transactions
    )


def inject_time_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    rate: float = TIME_DRIFT_RATE,
) -> DataFrame:
    """Inject a ``new_created_ts`` shifted by whole days into a fraction of raw payments, to test reporting windows."""
    return make_time_drift_fault(seed, rate).preview(
        Inputs(spark, data_dir).transactions
    )


def inject_orphan_receivers(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    rate: float = ORPHAN_RECEIVER_RATE,
) -> DataFrame:
    """Inject a nonexistent ``new_receiver_user_id`` into a fraction of raw payments, to test referential integrity."""
    inputs = Inputs(spark, data_dir)
    return make_orphan_receiver_fault(
        find_unused_id_prefix(inputs.users), seed, rate
    ).preview(inputs.transactions)


def inject_orphan_event_users(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    rate: float = ORPHAN_EVENT_USER_RATE,
) -> DataFrame:
    """Inject a nonexistent ``new_user_id`` into a fraction of raw events, to test identity checks."""
    inputs = Inputs(spark, data_dir)
    return make_orphan_event_user_fault(
        find_unused_id_prefix(inputs.users), seed, rate
    ).preview(inputs.events)


def _make_orphan_fault(
    entity: Entity, column: str, id_prefix: str, seed: int, rate: float
) -> Fault:
    # The synthetic id includes the record's own key, so it is unique per record.
    return Fault(
        column,
        is_sampled(seed, f"orphan {column}", entity.key, rate),
        F.concat(F.lit(id_prefix), entity.key),
    )
