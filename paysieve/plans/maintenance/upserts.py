"""Upserts from the feeds into stored tables, with one batch per UTC arrival day.

Rerun a job with the same ``output`` to merge newly arrived days or to resume an interrupted run. The latest version
of a record is kept regardless of arrival order, so replaying or reordering batches produces the same table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.cleaning import repeat_per_user_pair, filter_valid_payments
from paysieve.operators.versions import (
    ACCOUNT_VERSION_POLICY,
    PAYMENT_VERSION_POLICY,
    VersionPolicy,
)
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import resolve_output_folder
from paysieve.schemas import TRANSACTIONS, USERS
from paysieve.sources.feeds import find_pending_batches
from paysieve.sources.maintained import ACCOUNTS_SCHEMA, silver_payments_table
from paysieve.sources.stored import MergeOnReadTable


def get_current_payments_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the table holding the latest version of every payment, whether valid or not."""
    return MergeOnReadTable(
        spark,
        f"{output}/current_transactions",
        TRANSACTIONS.schema,
        [TRANSACTIONS.key],
        bucketed=True,
    )


def get_current_accounts_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the table holding the current state of every account and the metadata of its latest change."""
    return MergeOnReadTable(
        spark, f"{output}/current_users", ACCOUNTS_SCHEMA, [USERS.key]
    )


def merge_feed(
    table: MergeOnReadTable, feed: DataFrame, version_policy: VersionPolicy
) -> None:
    """Merge each unprocessed day of ``feed`` into the table as a separate batch of inserts and updates.

    The batches are the same as if the job had run daily, but a backlog needs only one scan of the table.
    """
    if backlog := find_pending_batches(feed, table.labels):
        table.merge_series(
            backlog.labels,
            version_policy.advances(table.read_with_outdated(), backlog.deliveries),
        )


def sync_silver_with_versions(
    silver: MergeOnReadTable, versions: MergeOnReadTable, clean_users: DataFrame
) -> None:
    """Apply each pending batch of ``versions`` to ``silver``. Updated payments are revalidated and may be removed."""

    def to_silver_rows(latest_payments: DataFrame) -> DataFrame:
        return repeat_per_user_pair(filter_valid_payments(latest_payments), clean_users)

    silver.create(to_silver_rows(versions.read_initial()))
    applied_count = len(silver.labels)
    if pending_labels := versions.labels[applied_count:]:
        latest_payments = versions.read_series(applied_count)
        silver.merge_series(
            pending_labels, to_silver_rows(latest_payments), replacing=latest_payments
        )


def upsert_transactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain ``current_transactions``: the latest version of every payment in bronze or the feed, unvalidated."""
    return _update_current_payments(
        Inputs(spark, data_dir), resolve_output_folder(spark, output)
    ).read()


def incremental_silver_transactions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the stored silver payments as the feed adds, corrects and invalidates them.

    The latest versions are stored separately, because a stale valid version must not replace a newer invalid one.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output)
    silver = silver_payments_table(spark, output)
    sync_silver_with_versions(
        silver, _update_current_payments(inputs, output), inputs.clean_users
    )
    return silver.read()


def upsert_users(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain ``current_users``: the bronze accounts, each replaced by its latest change from the feed.

    Accounts that never changed keep all their bronze rows. Deletes are soft deletes that only set the flag.
    """
    inputs = Inputs(spark, data_dir)
    accounts = get_current_accounts_table(spark, resolve_output_folder(spark, output))
    accounts.create(
        inputs.users.withColumns(
            {"changed_ts": F.lit(None), "delivery_id": F.lit(None)}
        )
    )
    merge_feed(accounts, inputs.table("user_feed"), ACCOUNT_VERSION_POLICY)
    return accounts.read().drop("delivery_id")


def _update_current_payments(inputs: Inputs, output: str) -> MergeOnReadTable:
    current_payments = get_current_payments_table(inputs.spark, output)
    current_payments.create(PAYMENT_VERSION_POLICY.latest(inputs.transactions))
    merge_feed(
        current_payments, inputs.table("transaction_feed"), PAYMENT_VERSION_POLICY
    )
    return current_payments
