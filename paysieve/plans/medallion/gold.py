"""Gold layer: the three business metrics, computed over all clean data with no reporting month filter.

The payment metrics accept either the silver table or its compact form with a ``copies`` column.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.cleaning import clean_events, clean_users, counted_payments
from paysieve.operators.frames import union_all
from paysieve.operators.measures import (
    count_active_users_by_day_start,
    daily_active_users,
    aggregate_by_sender,
    aggregate_volume,
)
from paysieve.plans.inputs import Inputs
from paysieve.plans.medallion import silver
from paysieve.runtime.parallel import run_concurrently
from paysieve.schemas import APP_EVENTS, TRANSACTIONS, USERS, Entity
from paysieve.sources.catalog import publish_view
from paysieve.sources.tables import read_table

TOTAL_VOLUME = "gold_total_volume_transacted"
DAILY_ACTIVE_USERS = "gold_daily_active_users"
AVG_TRANSACTION_SIZE = "gold_avg_transaction_size_per_user"


def total_volume(silver_payments: DataFrame) -> DataFrame:
    """Return one row with the exact sum of successful payments, or null if there are none."""
    return aggregate_volume(silver_payments).select(
        F.col("volume").alias("total_volume_transacted")
    )


def compute_avg_transaction_size(silver_payments: DataFrame) -> DataFrame:
    """Return one row with the average of each sender's mean successful payment, or null if there are none."""
    return aggregate_by_sender(silver_payments).agg(
        F.avg("mean_amount").alias("avg_transaction_size_per_user")
    )


def build_gold_tables(
    silver_payments: DataFrame, silver_events: DataFrame
) -> dict[str, DataFrame]:
    """Build the three gold datasets, keyed by table name."""
    return {
        TOTAL_VOLUME: total_volume(silver_payments),
        DAILY_ACTIVE_USERS: daily_active_users(silver_events),
        AVG_TRANSACTION_SIZE: compute_avg_transaction_size(silver_payments),
    }


def figures(df: DataFrame, layer: str, item: Column | str, value: Column) -> DataFrame:
    """Project a DataFrame to the run summary schema: ``layer``, ``item`` and ``value``."""
    return df.select(
        F.lit(layer).alias("layer"),
        F.lit(item).alias("item"),
        value.cast("double").alias("value"),
    )


def read_gold_metrics(spark: SparkSession, directory: str) -> DataFrame:
    """Read the gold tables in a directory as run summary rows (see :func:`figures`)."""
    scalars = {
        TOTAL_VOLUME: "total_volume_transacted",
        AVG_TRANSACTION_SIZE: "avg_transaction_size_per_user",
    }
    scalar_dfs = [
        figures(read_table(spark, directory, table), "gold", name, F.col(name))
        for table, name in scalars.items()
    ]
    dau_label = F.concat(F.lit("dau:"), F.col("day").cast("string"))
    return union_all(
        [
            *scalar_dfs,
            figures(
                read_table(spark, directory, DAILY_ACTIVE_USERS),
                "gold",
                dau_label,
                F.col("dau"),
            ),
        ]
    )


def compute_all_metrics(
    silver_payments: DataFrame, silver_events: DataFrame
) -> DataFrame:
    """Return the three metrics as ``metric``, ``day`` and ``value`` rows. Both payment metrics share a single pass."""
    payment_metrics = aggregate_by_sender(silver_payments).agg(
        F.sum("volume").cast("double").alias("total_volume_transacted"),
        F.avg("mean_amount").alias("avg_transaction_size_per_user"),
    )
    dau_metrics = count_active_users_by_day_start(silver_events).select(
        F.lit("dau").alias("metric"), "day", F.col("dau").cast("double").alias("value")
    )
    return dau_metrics.unionByName(
        payment_metrics.unpivot([], None, "metric", "value"), allowMissingColumns=True
    )


def gold_total_volume_transacted(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the total volume of successful clean payments, summed across currencies without conversion."""
    return publish_view(
        total_volume(Inputs(spark, data_dir).counted_payments), TOTAL_VOLUME, output
    )


def gold_daily_active_users(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the exact number of users with a clean event on each UTC day."""
    return publish_view(
        daily_active_users(Inputs(spark, data_dir).clean_events),
        DAILY_ACTIVE_USERS,
        output,
    )


def gold_avg_transaction_size_per_user(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the average transaction size, weighting senders equally regardless of their payment count."""
    return publish_view(
        compute_avg_transaction_size(Inputs(spark, data_dir).counted_payments),
        AVG_TRANSACTION_SIZE,
        output,
    )


def avg_amount_per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's mean successful payment amount, the input to the average transaction size metric."""
    sender_totals = aggregate_by_sender(Inputs(spark, data_dir).counted_payments)
    return sender_totals.select(
        "user_id", F.col("mean_amount").alias("avg_txn_amount_sent")
    )


def dau_preview(spark: SparkSession, data_dir: str, *, days: int = 5) -> DataFrame:
    """Preview daily active users for the earliest ``days`` days with clean events."""
    return (
        count_active_users_by_day_start(Inputs(spark, data_dir).clean_events)
        .orderBy("day")
        .limit(days)
    )


def metrics_revalidated(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Recompute all three metrics after reapplying the cleaning rules to the stored silver tables.

    The results match gold as long as silver is valid, so this is an independent check of the silver layer. Each silver
    table is looked up in ``data_dir`` and then in ``output``, and an existing table is never modified. A table missing
    from both is derived from bronze, and written to ``output`` if one is given.
    """
    inputs = Inputs(spark, data_dir)
    sources = [inputs, Inputs(spark, output)] if output else [inputs]

    def read_silver(
        entity: Entity,
        publish: Callable[..., DataFrame],
        derive: Callable[[], DataFrame],
    ) -> DataFrame:
        for source in sources:
            if source.has(entity.silver):
                return source.table(entity.silver)
        return publish(spark, data_dir, output=output) if output else derive()

    users = clean_users(
        read_silver(USERS, silver.silver_users, lambda: inputs.clean_users),
        keep_unknown_flags=True,
    )

    # The second cleaning pass restores duplicate rows, so silver data that is not stored need not expand them first.
    def revalidate_payments() -> DataFrame:
        silver_payments = read_silver(
            TRANSACTIONS, silver.silver_transactions, lambda: inputs.clean_payments
        )
        return counted_payments(silver_payments, users)

    def revalidate_events() -> DataFrame:
        return clean_events(
            read_silver(
                APP_EVENTS, silver.silver_app_events, lambda: inputs.clean_events
            ),
            users,
        )

    return compute_all_metrics(
        *run_concurrently(spark, revalidate_payments, revalidate_events)
    )
