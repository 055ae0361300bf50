"""Job inputs: the tables in a data folder and the cleaned DataFrames derived from them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators import cleaning
from paysieve.runtime import files
from paysieve.runtime.session import configure
from paysieve.schemas import APP_EVENTS, TRANSACTIONS, USERS, Entity
from paysieve.sources.maintained import read_incremental_table
from paysieve.sources.tables import read_table, table_path


class Inputs:
    """Lazy access to one data folder. Tables are opened only when a job requests them.

    Clean rows are derived from bronze. If the folder has a silver table but no matching bronze table, the silver
    table is used without revalidation, so that multiple reports can share one cleaning run.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = configure(spark)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a table by name, whether it is a plain table or an incrementally maintained one."""
        incremental_df = (
            None
            if self._is_plain(name)
            else read_incremental_table(self.spark, self.data_dir, name)
        )
        return incremental_df or read_table(self.spark, self.data_dir, name)

    def has(self, name: str) -> bool:
        """Return whether the table exists in either plain or incremental form."""
        return (
            self._is_plain(name)
            or read_incremental_table(self.spark, self.data_dir, name) is not None
        )

    @cached_property
    def users(self) -> DataFrame:
        return self.table(USERS.bronze)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.table(TRANSACTIONS.bronze)

    @cached_property
    def events(self) -> DataFrame:
        return self.table(APP_EVENTS.bronze)

    @cached_property
    def clean_users(self) -> DataFrame:
        """The silver users."""
        if self._has_only_silver(USERS):
            return self.table(USERS.silver)
        return cleaning.clean_users(self.users)

    @cached_property
    def payment_versions(self) -> DataFrame:
        """The input rows for payment cleaning: bronze if available, otherwise silver."""
        return (
            self.table(TRANSACTIONS.silver)
            if self._has_only_silver(TRANSACTIONS)
            else self.transactions
        )

    @cached_property
    def silver_payments(self) -> DataFrame:
        """The silver payments, including duplicate rows."""
        if self._has_only_silver(TRANSACTIONS):
            return self.table(TRANSACTIONS.silver)
        return cleaning.silver_transaction_rows(self.transactions, self.clean_users)

    @cached_property
    def clean_payments(self) -> DataFrame:
        """The deduplicated silver payments."""
        if self._has_only_silver(TRANSACTIONS):
            return self.table(TRANSACTIONS.silver).distinct()
        return cleaning.clean_payments(self.transactions, self.clean_users)

    @cached_property
    def counted_payments(self) -> DataFrame:
        """The silver payments, with ``copies`` giving the number of silver rows that each row represents."""
        if self._has_only_silver(TRANSACTIONS):
            return self.table(TRANSACTIONS.silver).withColumn("copies", F.lit(1))
        return cleaning.counted_payments(self.transactions, self.clean_users)

    @cached_property
    def clean_events(self) -> DataFrame:
        """The silver events, for jobs whose results are unaffected by duplicate rows."""
        if self._has_only_silver(APP_EVENTS):
            return self.table(APP_EVENTS.silver)
        return cleaning.clean_events(self.events, self.clean_users)

    def _has_only_silver(self, entity: Entity) -> bool:
        return not self.has(entity.bronze) and self.has(entity.silver)

    def _is_plain(self, name: str) -> bool:
        return files.exists(self.spark, table_path(self.data_dir, name))
