"""Churn prediction for active users."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.integers import bit_mask
from paysieve.functions.time import (
    DAY,
    elapsed_time,
    start_of_day,
    utc_date,
    utc_hour,
    utc_midnight,
)
from paysieve.operators.accounts import get_earliest_profiles
from paysieve.plans.inputs import Inputs
from paysieve.plans.models import classifier
from paysieve.plans.models.features import DEFAULT_CUTOFF, one_hot_encode
from paysieve.runtime.workspace import materialize, resolve_output_folder
from paysieve.schemas import CONFIRM_EVENT

# A user is active with an event in the ACTIVE_DAYS before a cutoff, and churns with none in the CHURN_DAYS from it.
ACTIVE_DAYS = 14
CHURN_DAYS = 7
# Days from each training cutoff to the scoring cutoff. Must be at least CHURN_DAYS, so the labels are known by then.
TRAINING_LEAD_DAYS = (7, 10)


def compute_activity_at_cutoffs(
    events: DataFrame, clean_users: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return one row per ``cutoff`` and active user, with the profile, prior activity and ``lapsed`` churn label."""
    start = start_of_day(min(cutoffs) - ACTIVE_DAYS * DAY)
    end = start_of_day(max(cutoffs) + CHURN_DAYS * DAY)
    daily_activity = (
        events.filter(
            (F.col("event_ts") >= F.lit(start)) & (F.col("event_ts") < F.lit(end))
        )
        .groupBy("user_id", utc_date("event_ts").alias("day"))
        .agg(
            F.bit_count(F.bit_or(bit_mask(utc_hour("event_ts")))).alias("hours"),
            F.some(F.col("event_type") == CONFIRM_EVENT).alias("paid"),
        )
    )
    days_ago = F.datediff("cutoff", "day")
    is_before_cutoff = days_ago > 0
    activity = (
        daily_activity.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .filter(days_ago.between(1 - CHURN_DAYS, ACTIVE_DAYS))
        .groupBy("user_id", "cutoff")
        .agg(
            F.every(is_before_cutoff).alias("lapsed"),
            F.count_if(is_before_cutoff).alias("active_days"),
            F.count_if(days_ago.between(1, CHURN_DAYS)).alias("recent_days"),
            F.min(F.when(is_before_cutoff, days_ago)).alias("idle_days"),
            F.sum(F.when(is_before_cutoff, F.col("hours"))).alias("active_hours"),
            F.count_if(is_before_cutoff & F.col("paid")).alias("paying_days"),
        )
    )
    return activity.filter(F.col("active_days") > 0).join(
        get_earliest_profiles(clean_users), "user_id"
    )


def build_churn_features() -> list[Column]:
    """Build features for :func:`compute_activity_at_cutoffs` rows, as of the start of each row's cutoff day."""
    cutoff_ts = utc_midnight("cutoff")
    account_age_days = elapsed_time("signup_ts", cutoff_ts, DAY)
    return [
        *(
            F.log1p(name)
            for name in ("active_days", "recent_days", "active_hours", "paying_days")
        ),
        F.col("active_days"),
        F.col("idle_days"),
        F.log1p(account_age_days),
        F.log1p(F.least(account_age_days, F.lit(ACTIVE_DAYS))),
        F.col("is_deleted") & (F.col("deleted_ts") < cutoff_ts),
        *one_hot_encode("kyc_status", "kyc_status"),
        *one_hot_encode("device_os", "device_os"),
    ]


def user_lapse_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Train and save a 7-day churn classifier on earlier cutoffs, then score the users active at ``cutoff``."""
    inputs = Inputs(spark, data_dir)
    cutoff_date = date.fromisoformat(cutoff)
    cutoffs = [
        cutoff_date,
        *(cutoff_date - lead_days * DAY for lead_days in TRAINING_LEAD_DAYS),
    ]
    activity = materialize(
        compute_activity_at_cutoffs(inputs.clean_events, inputs.clean_users, cutoffs)
    )
    is_train = F.col("cutoff") < F.lit(cutoff_date)
    model_path = f"{resolve_output_folder(spark, output)}/user_lapse_model"
    features = build_churn_features()
    model = classifier.train_classifier(
        activity.filter(is_train), features, "lapsed", model_path
    )
    probability = classifier.probability(features, model)
    return activity.filter(~is_train).select(
        "user_id", "lapsed", probability.alias("lapse_probability")
    )
