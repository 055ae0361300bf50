"""Silver layer: the bronze rows that pass validation. Bronze tables are never modified.

Each job publishes a view named after its dataset and, if an ``output`` directory is given, writes a table there.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.time import Month
from paysieve.operators import cleaning
from paysieve.operators.versions import PAYMENT_VERSION_POLICY
from paysieve.plans.inputs import Inputs
from paysieve.schemas import APP_EVENTS, ENTITIES, TRANSACTIONS, USERS
from paysieve.sources.catalog import publish_view


class Layer(NamedTuple):
    """The three datasets of a medallion layer."""

    users: DataFrame
    transactions: DataFrame
    app_events: DataFrame


def read_bronze_layer(inputs: Inputs) -> Layer:
    """Read the raw tables of a data directory."""
    return Layer(inputs.users, inputs.transactions, inputs.events)


def clean_layer(bronze: Layer, keep_unknown_flags: bool = False) -> Layer:
    """Apply all cleaning rules to the three datasets."""
    users = cleaning.clean_users(bronze.users, keep_unknown_flags)
    return Layer(
        users,
        cleaning.silver_transaction_rows(bronze.transactions, users),
        cleaning.silver_event_rows(bronze.app_events, users),
    )


def publish_layer(layer: Layer, prefix: str, output: str | None = None) -> Layer:
    """Publish the three datasets as ``{prefix}_users`` and so on."""
    return Layer(
        *(
            publish_view(df, f"{prefix}_{entity.name}", output)
            for entity, df in zip(ENTITIES, layer)
        )
    )


def silver_users(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the accounts that have an id and a signup timestamp.

    A null deletion flag defaults to false. Deleted accounts, KYC failures and duplicate ids are all retained.
    """
    return publish_view(Inputs(spark, data_dir).clean_users, USERS.silver, output)


def silver_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish the latest version of each payment, if it is complete, in range and between signed-up users.

    A payment appears once per matching pair of user rows, so duplicate user ids cause join fan-out. No date filter is
    applied unless a reporting ``month`` is given.
    """
    inputs = Inputs(spark, data_dir)
    payments = cleaning.silver_transaction_rows(inputs.transactions, inputs.clean_users)
    if month:
        payments = payments.filter(Month.parse(month).contains(payments.created_ts))
    return publish_view(payments, TRANSACTIONS.silver, output)


def silver_app_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the complete events that fall between their user's signup and deletion timestamps, inclusive.

    Events are not deduplicated, and appear once per matching user row.
    """
    inputs = Inputs(spark, data_dir)
    return publish_view(
        cleaning.silver_event_rows(inputs.events, inputs.clean_users),
        APP_EVENTS.silver,
        output,
    )


def clean_datasets_standalone(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish a stricter variant of silver as ``clean_users``, ``clean_transactions`` and ``clean_app_events``.

    The only difference from the silver layer is that null deletion flags stay null, so events after the deletion
    timestamp of such an account are dropped as well. Returns the clean events.
    """
    cleaned = clean_layer(
        read_bronze_layer(Inputs(spark, data_dir)), keep_unknown_flags=True
    )
    return publish_layer(cleaned, "clean", output).app_events


def latest_payment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each raw payment, before any validation is applied."""
    return PAYMENT_VERSION_POLICY.latest(Inputs(spark, data_dir).transactions)
