"""Reports on how trusted volume is distributed across senders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions.integers import integer_divide
from paysieve.functions.money import safe_divide
from paysieve.operators.measures import aggregate_by_sender, aggregate_volume
from paysieve.operators.ranking import with_row_number, top_n_per_group
from paysieve.plans.inputs import Inputs


def compute_sender_deciles(payments: DataFrame) -> DataFrame:
    """Group senders into deciles by descending volume, with volume share, mean amount and mean of sender means."""
    ranked = with_row_number(
        aggregate_by_sender(payments), [F.desc("volume"), F.asc("user_id")]
    )
    decile = integer_divide((F.col("position") - 1) * 10, F.col("row_count")) + 1
    deciles = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("senders"),
        F.sum("payments").alias("payments"),
        F.sum("volume").alias("volume"),
        F.avg("mean_amount").alias("mean_of_sender_means"),
    )
    volume = F.col("volume")
    return deciles.select(
        "decile",
        "senders",
        "payments",
        volume,
        safe_divide(volume, F.sum(volume).over(Window.partitionBy())).alias(
            "volume_share"
        ),
        safe_divide(volume, F.col("payments")).alias("mean_amount"),
        "mean_of_sender_means",
    )


def get_top_senders(payments: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` senders by volume in each currency, breaking ties by user ID."""
    totals = aggregate_volume(
        payments, "currency", F.col("sender_user_id").alias("user_id")
    )
    top_senders = top_n_per_group(
        totals, ["currency"], [F.desc("volume"), F.asc("user_id")], top_n, "position"
    )
    return top_senders.select("currency", "position", "user_id", "volume", "payments")


def sender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume concentration by sender decile, and how much high-volume senders skew the mean amount upwards."""
    return compute_sender_deciles(Inputs(spark, data_dir).counted_payments)


def top_senders_per_currency(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Report the senders with the highest trusted volume in each currency."""
    return get_top_senders(Inputs(spark, data_dir).counted_payments, top)
