"""Behavioral segmentation of paying users."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.draws import DEFAULT_SEED
from paysieve.operators import convergence
from paysieve.operators.measures import aggregate_by_party
from paysieve.plans.inputs import Inputs
from paysieve.runtime.workspace import materialize

# Maps each log-transformed feature to its source aggregate column.
FEATURES = {
    "log_sent_count": "sent_payments",
    "log_sent_amount": "sent_amount",
    "log_received_count": "received_payments",
    "log_received_amount": "received_amount",
}


def segment_users(payments: DataFrame, segments: int, seed: int) -> DataFrame:
    """Return each user's ``FEATURES`` and ``segment``, assigned by k-means on features scaled to unit variance."""
    log_features = (
        F.log1p(source_col).alias(feature) for feature, source_col in FEATURES.items()
    )
    users = materialize(aggregate_by_party(payments).select("user_id", *log_features))
    stddevs = users.agg(*(F.stddev_pop(feature) for feature in FEATURES)).first()
    if not any(stddevs):
        return users.withColumn("segment", F.lit(0))
    scaled_features = F.array(
        *(
            F.col(feature) / (stddev or 1.0)
            for feature, stddev in zip(FEATURES, stddevs)
        )
    )
    features_df = users.withColumn("features", array_to_vector(scaled_features))
    kmeans = KMeans(
        k=segments,
        seed=seed,
        maxIter=convergence.SAFETY_LIMIT,
        tol=1e-2,
        predictionCol="segment",
    )
    model = kmeans.fit(features_df)
    convergence.require_convergence("k-means", model.summary.numIter)
    return model.transform(features_df).drop("features")


def user_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster users by the count and total amount of the successful payments they send and receive."""
    return segment_users(Inputs(spark, data_dir).clean_payments, segments, seed)
