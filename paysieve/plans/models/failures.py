"""Payment failure prediction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.categories import normalize_text
from paysieve.functions.rules import failed, succeeded
from paysieve.functions.time import DAY, elapsed_time, start_of_day, utc_hour
from paysieve.operators.accounts import get_earliest_profiles
from paysieve.operators.joins import lookup_join
from paysieve.plans.inputs import Inputs
from paysieve.plans.models import classifier
from paysieve.plans.models.features import DEFAULT_CUTOFF, one_hot_encode
from paysieve.runtime.workspace import materialize, resolve_output_folder
from paysieve.schemas import PARTIES

_PROFILE_COLUMNS = ("signup_ts", "country", "kyc_status")
_NIGHT_END_HOUR = 6


def build_labeled_payments(payments: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Return successful and failed payments, replacing status with a ``failed`` label and user ids with profiles."""
    profiles = get_earliest_profiles(clean_users)
    labeled_df = (
        payments.filter(succeeded() | failed())
        .withColumn("failed", failed())
        .drop("status")
    )
    for role in PARTIES:
        role_profiles = profiles.select(
            "user_id",
            *(F.col(name).alias(f"{role}_{name}") for name in _PROFILE_COLUMNS),
        )
        labeled_df = lookup_join(
            labeled_df, role_profiles, {f"{role}_user_id": "user_id"}, "left"
        ).drop(f"{role}_user_id")
    return labeled_df


def build_failure_features() -> list[Column]:
    """Build features for :func:`build_labeled_payments` rows, using only data available at payment time."""
    return [
        F.log("amount"),
        normalize_text("sender_country") != normalize_text("receiver_country"),
        utc_hour("created_ts") < _NIGHT_END_HOUR,
        *(
            F.log1p(elapsed_time(f"{role}_signup_ts", "created_ts", DAY))
            for role in PARTIES
        ),
        *one_hot_encode("currency", "currency"),
        *one_hot_encode("channel", "channel"),
        *one_hot_encode("sender_kyc_status", "kyc_status"),
        *one_hot_encode("receiver_kyc_status", "kyc_status"),
    ]


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Train and save a failure classifier on payments before the ``cutoff`` date, then score the remaining ones."""
    inputs = Inputs(spark, data_dir)
    payments = materialize(
        build_labeled_payments(inputs.clean_payments, inputs.clean_users)
    )
    is_train = F.col("created_ts") < F.lit(start_of_day(cutoff))
    model_path = f"{resolve_output_folder(spark, output)}/payment_failure_model"
    features = build_failure_features()
    model = classifier.train_classifier(
        payments.filter(is_train), features, "failed", model_path
    )
    probability = classifier.probability(features, model)
    return payments.filter(~is_train).select(
        "transaction_id", "failed", probability.alias("failure_probability")
    )
