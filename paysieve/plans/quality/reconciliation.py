"""Reconcile the executive report's headline volume with the trusted volume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.money import money_or_zero, times
from paysieve.functions.rules import (
    first_matching_label,
    is_incomplete,
    succeeded,
    is_valid_amount,
)
from paysieve.operators.accounts import before_signup, has_missing_signup, with_parties
from paysieve.operators.cleaning import count_user_pairs, filter_valid_payments
from paysieve.operators.frames import explode_records, union_all
from paysieve.operators.versions import PAYMENT_VERSION_POLICY
from paysieve.plans.inputs import Inputs
from paysieve.schemas import PARTIES, TRANSACTIONS

RECONCILIATION_ITEMS = (
    "headline",
    "no_id",
    "superseded",
    "missing_field",
    "unknown_party",
    "before_signup",
    "repeated_users",
    "trusted",
)


def reconcile_volume(transactions: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Return the row count and volume for each item in ``RECONCILIATION_ITEMS``.

    ``headline`` minus the five exclusions plus ``repeated_users`` equals ``trusted``.

    Each row contributes signed ledger entries. Every headline row with an id adds a ``superseded`` entry and each
    latest version reverses one, which avoids ranking the superseded versions.
    """
    in_headline = succeeded() & is_valid_amount()
    latest_payments = PAYMENT_VERSION_POLICY.latest(transactions).filter(in_headline)
    provisional_reason = first_matching_label(
        {"no_id": F.col("transaction_id").isNull()}, otherwise="superseded"
    )
    exclusion_reason = first_matching_label(
        {
            "missing_field": is_incomplete(TRANSACTIONS),
            "unknown_party": has_missing_signup(*PARTIES),
            "before_signup": before_signup("created_ts", *PARTIES),
        }
    )
    copies = F.col("copies")
    entries = [
        _build_ledger_entries(
            transactions.sparkSession.range(1).withColumn("amount", F.lit(0)),
            *((item, 0) for item in RECONCILIATION_ITEMS)
        ),
        _build_ledger_entries(
            transactions.filter(in_headline), ("headline", 1), (provisional_reason, 1)
        ),
        _build_ledger_entries(
            with_parties(latest_payments, clean_users),
            ("superseded", -1),
            (exclusion_reason, 1),
        ),
        _build_ledger_entries(
            count_user_pairs(filter_valid_payments(latest_payments), clean_users),
            ("trusted", copies),
            ("repeated_users", copies - 1),
        ),
    ]
    return (
        union_all(entries)
        .filter(F.col("item").isNotNull())
        .groupBy("item")
        .agg(
            F.sum("rows").alias("payment_rows"),
            money_or_zero(F.sum("volume")).alias("volume"),
        )
    )


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between headline and trusted volume into row counts and amounts by cause."""
    inputs = Inputs(spark, data_dir)
    return reconcile_volume(inputs.transactions, inputs.clean_users)


def _build_ledger_entries(
    payments: DataFrame, *entries: tuple[Column | str, Column | int]
) -> DataFrame:
    ledger = payments.select(
        "amount",
        explode_records(
            {"item": F.lit(item), "rows": F.lit(row_count).cast("long")}
            for item, row_count in entries
        ),
    )
    return ledger.select(
        "item", "rows", times(F.col("amount"), F.col("rows")).alias("volume")
    )
