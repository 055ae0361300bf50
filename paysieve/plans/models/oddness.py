"""Unsupervised payment anomaly detection with histogram-based outlier scores (HBOS; Goldstein and Dengel, 2012).

Each payment is represented by a few features, each discretized into a small number of bins. The model is the frequency
of each bin, and a payment's score is the sum of the surprisals of its bins.
"""

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.rules import any_of
from paysieve.functions.time import HOUR, elapsed_time, time_bucket, utc_date, utc_hour
from paysieve.operators.accounts import with_account, with_account_status
from paysieve.operators.joins import lookup_join
from paysieve.operators.measures import get_distinct_user_days
from paysieve.plans.inputs import Inputs
from paysieve.plans.models.features import typical_day
from paysieve.runtime.workspace import materialize
from paysieve.schemas import CATEGORICAL_VALUES

SurprisalTable = dict[str, dict[int, float]]

# Columns that identify a payment. Every other column in the feature DataFrame is a feature.
PAYMENT_COLUMNS = [
    "transaction_id",
    "sender_user_id",
    "created_ts",
    "amount",
    "currency",
]

# Account age is capped at this many hours, so all older accounts share one bin.
_NEW_ACCOUNT_HOURS = 63
# Grouping keys for each payment count feature.
_COUNT_FEATURE_KEYS = {
    "payments_that_day": ("day",),
    "payments_that_hour": ("user_id", "hour"),
    "equal_payments_that_hour": ("user_id", "hour", "receiver_user_id", "amount"),
}


def extract_payment_features(
    payments: DataFrame, clean_users: DataFrame, events: DataFrame
) -> DataFrame:
    """Return ``PAYMENT_COLUMNS`` plus one integer bin column per feature. Amounts and counts use log2 bins."""
    amount = F.col("amount")
    log_amount = F.log2("amount")
    # Use the leave-one-out mean of the sender's payments, so an outlier does not skew its own baseline.
    sender_baseline = F.try_divide(
        F.col("log_amount_sum") - log_amount, F.col("sender_payments") - 1
    )
    account_age_hours = F.least(
        elapsed_time("sender_signup_ts", "created_ts", HOUR), F.lit(_NEW_ACCOUNT_HOURS)
    )
    features = {
        "size": F.floor(log_amount),
        "size_for_sender": F.zeroifnull(F.rint(log_amount - sender_baseline)),
        "fraction_of_cent": amount != F.round(amount, 2),
        "time_of_day": F.floor(utc_hour("created_ts") / 3),
        "sender_burst": F.floor(F.log2("payments_that_hour")),
        "repeat_of_same_payment": F.floor(F.log2("equal_payments_that_hour")),
        "self_transfer": F.col("user_id") == F.col("receiver_user_id"),
        "new_account": F.floor(F.log2(account_age_hours + 1)),
        "closed_account": F.col("standing") == "closed",
        "app_use_that_day": F.col("used_app").isNotNull(),
        "traffic_that_day": F.rint(
            F.log2(F.col("payments_that_day") / F.col("typical_day"))
        ),
        "unlisted_category": any_of(
            ~F.col(name).isin(*CATEGORICAL_VALUES[name])
            for name in ("currency", "status", "channel")
        ),
    }
    enriched_df = _with_activity_context(payments, clean_users, events)
    return enriched_df.select(
        *PAYMENT_COLUMNS,
        *(expr.cast("int").alias(name) for name, expr in features.items()),
    )


def fit_surprisals(features_df: DataFrame) -> SurprisalTable:
    """Compute the surprisal of each feature bin as ``log(count of the feature's most frequent bin / bin count)``.

    Bins are logarithmic or boolean, so the collected histograms have a few hundred rows regardless of data volume.
    """
    bin_counts = (
        features_df.unpivot(PAYMENT_COLUMNS, None, "trait", "level")
        .groupBy("trait", "level")
        .count()
    )
    histograms = defaultdict(dict)
    for feature, bin_id, count in sorted(bin_counts.collect()):
        histograms[feature][bin_id] = count
    return {
        feature: {
            bin_id: math.log(max(histogram.values()) / count)
            for bin_id, count in histogram.items()
        }
        for feature, histogram in histograms.items()
    }


def score_payments(features_df: DataFrame, surprisals: SurprisalTable) -> DataFrame:
    """Return each payment's ``anomaly_score`` and ``main_reason``, its top contributing feature (null if none)."""
    contributions = [
        F.struct(
            F.lit(0.0).alias("surprise"), F.lit(None).cast("string").alias("trait")
        )
    ]
    for feature, bin_surprisals in surprisals.items():
        surprisal_map = F.map_from_arrays(
            F.lit(list(bin_surprisals)), F.lit(list(bin_surprisals.values()))
        )
        # An unseen bin is at least as anomalous as the rarest observed bin, so fall back to the maximum surprisal.
        surprisal = F.coalesce(
            F.try_element_at(surprisal_map, F.col(feature)),
            F.lit(max(bin_surprisals.values())),
        )
        contributions.append(
            F.struct(
                surprisal.alias("surprise"),
                F.when(surprisal > 0, feature).alias("trait"),
            )
        )
    return features_df.select(
        *PAYMENT_COLUMNS,
        sum(contribution["surprise"] for contribution in contributions).alias(
            "anomaly_score"
        ),
        F.array_max(F.array(*contributions))["trait"].alias("main_reason"),
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every clean payment, to detect leaked test traffic and faults that rules miss.

    A score of 0 means every feature is in its most frequent bin; each additional unit means about 2.7 times rarer.
    """
    inputs = Inputs(spark, data_dir)
    features_df = materialize(
        extract_payment_features(
            inputs.clean_payments, inputs.clean_users, inputs.clean_events
        )
    )
    return score_payments(features_df, fit_surprisals(features_df))


def _with_activity_context(
    payments: DataFrame, clean_users: DataFrame, events: DataFrame
) -> DataFrame:
    """Enrich payments with the account and activity of the sender (as ``user_id``) and with overall daily traffic."""
    key_columns = {
        "user_id": F.col("sender_user_id"),
        "day": utc_date("created_ts"),
        "hour": time_bucket("created_ts", HOUR),
    }
    keyed_df = materialize(payments.withColumns(key_columns))
    sender_stats = keyed_df.groupBy("user_id").agg(
        F.count("*").alias("sender_payments"),
        F.sum(F.log2("amount")).alias("log_amount_sum"),
    )
    df = with_account_status(
        with_account(keyed_df, clean_users, "user_id", "sender"),
        clean_users,
        "created_ts",
    )
    df = lookup_join(df, sender_stats, "user_id")
    df = df.withColumn(
        "typical_day", F.lit(typical_day(keyed_df.groupBy("day").count()))
    )
    for name, keys in _COUNT_FEATURE_KEYS.items():
        # Most payments are the only row in their group, so join only the larger groups and default the rest to 1.
        group_counts = (
            keyed_df.groupBy(*keys)
            .agg(F.count("*").alias(name))
            .filter(F.col(name) > 1)
        )
        df = lookup_join(df, group_counts, keys, "left").fillna({name: 1})
    return lookup_join(
        df,
        get_distinct_user_days(events).withColumn("used_app", F.lit(True)),
        ["user_id", "day"],
        "left",
    )
