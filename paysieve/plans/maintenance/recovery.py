"""Recovery of orphan payments that were rejected only because an account had not been loaded yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators import cleaning
from paysieve.operators.accounts import has_unknown_user, with_parties
from paysieve.operators.joins import anti_join
from paysieve.operators.versions import ACCOUNT_VERSION_POLICY
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import resolve_output_folder
from paysieve.schemas import BOOLEAN, PARTIES, TRANSACTIONS, USERS, build_schema
from paysieve.sources.stored import MergeOnReadTable

RECOVERED_SILVER_SCHEMA = build_schema(TRANSACTIONS.schema, recovered=BOOLEAN)


def find_late_accounts(users: DataFrame, user_feed: DataFrame) -> DataFrame:
    """Return the latest state of each account that is in the feed but missing from ``users``."""
    return anti_join(ACCOUNT_VERSION_POLICY.latest(user_feed), users, USERS.key).select(
        *USERS.columns
    )


def find_recoverable_payments(
    transactions: DataFrame, users: DataFrame, user_feed: DataFrame
) -> DataFrame:
    """Return payments with an unknown sender or receiver that pass cleaning once late-arriving accounts are added."""
    orphans = with_parties(
        cleaning.get_latest_valid_payments(transactions), users
    ).filter(has_unknown_user(*PARTIES))
    all_users = users.unionByName(find_late_accounts(users, user_feed))
    return cleaning.filter_signed_up_parties(
        orphans.select(*TRANSACTIONS.columns), all_users
    )


def get_recovered_silver_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the table of silver payments plus recovered payments, which are flagged as ``recovered``."""
    path = f"{output}/silver_transactions_recovered"
    return MergeOnReadTable(
        spark, path, RECOVERED_SILVER_SCHEMA, [TRANSACTIONS.key], bucketed=True
    )


def recover_orphan_payments(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Add payments whose missing account has arrived in the feed to a stored silver table, and return them.

    The job is idempotent: after each run the table matches a fresh run on the same input, and only changed payments
    are rewritten. No payment is added twice, a payment whose account has reached bronze remains as a regular
    payment, and a payment is removed only when it no longer passes cleaning.
    """
    inputs = Inputs(spark, data_dir)
    silver = get_recovered_silver_table(spark, resolve_output_folder(spark, output))
    recovered = find_recoverable_payments(
        inputs.transactions, inputs.users, inputs.table("user_feed")
    )
    already_clean = inputs.silver_payments.withColumn("recovered", F.lit(False))
    silver.align(
        already_clean.unionByName(recovered.withColumn("recovered", F.lit(True)))
    )
    return silver.read().filter("recovered").drop("recovered")
