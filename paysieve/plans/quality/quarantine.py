"""Split raw rows into accepted and quarantined tables using the cleaning rules, recording every rejection reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.rules import (
    join_matching_labels,
    is_incomplete,
    is_valid_amount,
)
from paysieve.operators.accounts import (
    before_signup,
    has_missing_signup,
    with_parties,
    with_account_status,
)
from paysieve.operators.ranking import flag_first_per_group
from paysieve.operators.versions import PAYMENT_VERSION_POLICY
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import resolve_output_folder
from paysieve.schemas import APP_EVENTS, PARTIES, TRANSACTIONS, Entity
from paysieve.sources.tables import write_routed_tables


def get_payment_reject_conditions(superseded: Column) -> dict[str, Column]:
    """Return reject conditions, keyed by reason, for raw payments already joined to their sender and receiver."""
    return {
        "missing_field": is_incomplete(TRANSACTIONS),
        "superseded": superseded,
        "invalid_amount": ~is_valid_amount(),
        **{
            f"unknown_{role}": F.col(f"{role}_user_id").isNotNull()
            & has_missing_signup(role)
            for role in PARTIES
        },
        **{
            f"before_{role}_signup": before_signup("created_ts", role)
            for role in PARTIES
        },
    }


def validate_transactions(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each raw payment row once, with its failed rules in ``reasons`` (an empty string if valid)."""
    ranked = flag_first_per_group(
        transactions,
        [PAYMENT_VERSION_POLICY.key],
        PAYMENT_VERSION_POLICY.order,
        "is_latest",
    )
    reject_conditions = get_payment_reject_conditions(
        superseded=F.col("transaction_id").isNotNull() & ~F.col("is_latest")
    )
    return with_parties(ranked, users).select(
        *transactions.columns, join_matching_labels(reject_conditions).alias("reasons")
    )


def validate_events(events: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Return each raw event row once, with its failed rules in ``reasons`` (an empty string if valid)."""
    account_status = F.col("standing")
    reject_conditions = {
        "missing_field": is_incomplete(APP_EVENTS),
        "unknown_user": F.col("user_id").isNotNull() & (account_status == "unknown"),
        "before_signup": account_status == "not_yet_open",
        "after_deletion": account_status == "closed",
    }
    return with_account_status(events, clean_users, "event_ts").select(
        *events.columns, join_matching_labels(reject_conditions).alias("reasons")
    )


def write_accepted_and_quarantined(
    validated_df: DataFrame, entity: Entity, output: str
) -> DataFrame:
    """Write the ``accepted`` and ``quarantined`` tables under ``screened_{entity}`` and return the quarantined rows."""
    is_valid = F.col("reasons") == ""
    _, quarantined = write_routed_tables(
        validated_df,
        f"{output}/screened_{entity.name}",
        accepted=is_valid,
        quarantined=~is_valid,
    )
    return quarantined


def quarantine_transactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write accepted and rejected payments to separate tables and return the rejected rows with all their reasons.

    Each clean payment is accepted once; its other versions and duplicates are rejected as superseded.
    """
    inputs = Inputs(spark, data_dir)
    return write_accepted_and_quarantined(
        validate_transactions(inputs.transactions, inputs.users),
        TRANSACTIONS,
        resolve_output_folder(spark, output),
    )


def quarantine_app_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write accepted and rejected events to separate tables and return the rejected rows with all their reasons."""
    inputs = Inputs(spark, data_dir)
    return write_accepted_and_quarantined(
        validate_events(inputs.events, inputs.clean_users),
        APP_EVENTS,
        resolve_output_folder(spark, output),
    )
