"""Definitions of the bronze and silver tables that incremental jobs maintain, so that other jobs can read them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from paysieve.schemas import (
    APP_EVENTS,
    LONG,
    ENTITIES,
    TIMESTAMP,
    TABLE_SCHEMAS,
    STRING,
    TRANSACTIONS,
    USERS,
    Entity,
    build_schema,
)
from paysieve.sources.stored import AppendTable, MergeOnReadTable

# User columns plus the timestamp and delivery ID of the last applied change, if any.
ACCOUNTS_SCHEMA = build_schema(USERS.schema, changed_ts=TIMESTAMP, delivery_id=LONG)


def open_bronze_append_table(
    spark: SparkSession, folder: str, entity: Entity, **lineage_columns: DataType
) -> AppendTable:
    """Return an entity's append-only bronze table, with ``lineage_columns`` added to record each row's source."""
    return AppendTable(
        spark,
        f"{folder}/{entity.bronze}",
        build_schema(entity.schema, **lineage_columns),
    )


def bronze_accounts_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the bronze users table, where a change replaces all earlier rows for that user."""
    return MergeOnReadTable(
        spark, f"{folder}/{USERS.bronze}", ACCOUNTS_SCHEMA, [USERS.key]
    )


def silver_users_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the silver users table, stored as merge-on-read to support incremental updates."""
    return MergeOnReadTable(
        spark, f"{folder}/{USERS.silver}", USERS.schema, [USERS.key]
    )


def silver_payments_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the silver payments table, stored as merge-on-read to support incremental updates."""
    return MergeOnReadTable(
        spark,
        f"{folder}/{TRANSACTIONS.silver}",
        TRANSACTIONS.schema,
        [TRANSACTIONS.key],
        bucketed=True,
    )


def silver_events_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the silver events table. Events have no unique key, so the merge key is the user and delivery batch."""
    schema = build_schema(APP_EVENTS.schema, delivered_in=STRING)
    return MergeOnReadTable(
        spark,
        f"{folder}/{APP_EVENTS.silver}",
        schema,
        [USERS.key, "delivered_in"],
        screened=True,
    )


def read_incremental_table(
    spark: SparkSession, folder: str, name: str
) -> DataFrame | None:
    """Read a table's current rows with its declared schema, or return None if no job maintains it in ``folder``."""
    merge_table_factories = {
        USERS.bronze: bronze_accounts_table,
        USERS.silver: silver_users_table,
        TRANSACTIONS.silver: silver_payments_table,
        APP_EVENTS.silver: silver_events_table,
    }
    candidates = [
        open_bronze_append_table(spark, folder, entity)
        for entity in ENTITIES
        if name == entity.bronze
    ]
    if name in merge_table_factories:
        candidates.append(merge_table_factories[name](spark, folder))
    return next(
        (
            table.read().select(*TABLE_SCHEMAS[name].fieldNames())
            for table in candidates
            if table.exists
        ),
        None,
    )
