"""Estimates from mergeable sketches. Each task aggregates its rows into a bounded-size sketch before any shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.rules import succeeded
from paysieve.functions.time import utc_date, week_start
from paysieve.operators.accounts import get_user_references
from paysieve.operators.bloom import build_bloom_filter, filter_definitely_absent
from paysieve.operators.frames import explode_records
from paysieve.operators.ranking import exact_percentiles
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import resolve_output_folder
from paysieve.sources.tables import write_table

PERCENTILES = (1, 25, 50, 75, 90, 95, 99)

# A HyperLogLog sketch with 2^16 registers takes 64 KiB and has a standard error of 0.4%.
_SKETCH_BITS = 16
# Tracking this many ids per possible heavy hitter keeps the frequent-items error below a fifth of the share threshold.
_TRACKED_PER_HEAVY_HITTER = 20
# Per-task sketches are first merged into this many shards, which limits the fan-in of the final single-task merge.
_MERGE_SHARDS = 512


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active users per UTC ``day``."""
    sketch = F.hll_sketch_agg(
        F.xxhash64("user_id"), _SKETCH_BITS
    )  # Hash first: the sketch ignores empty strings.
    return events.groupBy(utc_date("event_ts").alias("day")).agg(sketch.alias("sketch"))


def estimate_active_users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week and month by merging the daily sketches."""
    period_starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "month": F.trunc("day", "month"),
    }
    periods = explode_records(
        {"grain": F.lit(grain), "period_start": start}
        for grain, start in period_starts.items()
    )
    return (
        sketches.select(periods, "sketch")
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_users"))
    )


def estimate_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Return the amount at each of the ``PERCENTILES`` per currency, with the weighted count of ``payments``."""
    by_currency = exact_percentiles(
        payments,
        ["currency"],
        "amount",
        {f"p{p}": p for p in PERCENTILES},
        weight="copies",
    )
    quantiles = (
        {"percentile": F.lit(p), "payments": F.col("n"), "amount": F.col(f"p{p}")}
        for p in PERCENTILES
    )
    return by_currency.select("currency", explode_records(quantiles))


def find_heavy_hitters(user_references: DataFrame, share: float) -> DataFrame:
    """Find frequent ids per role: includes every id with at least ``share`` of the rows, and none below half of that."""
    max_heavy_hitters = math.ceil(1 / share)
    max_items_tracked = F.lit(_TRACKED_PER_HEAVY_HITTER * max_heavy_hitters)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("user_id"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * max_heavy_hitters)
    )
    return (
        user_references.withColumn("shard", F.spark_partition_id() % _MERGE_SHARDS)
        .groupBy("role", "shard")
        .agg(sketch.alias("sketch"), F.count("*").alias("total_rows"))
        .groupBy("role")
        .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(
            "role", F.inline(top_k).alias("user_id", "estimated_rows"), "total_rows"
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * (0.75 * share))
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write daily user sketches from clean events, then use them to estimate daily, weekly and monthly active users."""
    sketches = daily_user_sketches(Inputs(spark, data_dir).clean_events)
    return estimate_active_users_by_period(
        write_table(
            sketches, resolve_output_folder(spark, output), "daily_user_sketches"
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per currency for successful silver payments."""
    return estimate_amount_quantiles(
        Inputs(spark, data_dir).counted_payments.filter(succeeded())
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find the senders, receivers and app users that dominate raw traffic, such as test or automated accounts."""
    inputs = Inputs(spark, data_dir)
    return find_heavy_hitters(
        get_user_references(inputs.transactions, inputs.events), share
    )


def approx_orphan_screen(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of all user ids and return the event deliveries whose user is definitely absent from it.

    Known users are never reported. About 0.1% of unknown ids are missed because of Bloom filter false positives.
    """
    inputs = Inputs(spark, data_dir)
    id_filter = write_table(
        build_bloom_filter(inputs.users, "user_id"),
        resolve_output_folder(spark, output),
        "user_id_filter",
    )
    deliveries = inputs.table("event_feed").select("delivery_id", "event_id", "user_id")
    return filter_definitely_absent(deliveries, "user_id", id_filter)
