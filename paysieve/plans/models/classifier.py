"""Shared training, persistence and scoring helpers for the binary classifiers."""

import operator

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators import convergence
from paysieve.plans.models.features import to_feature_array


def train_classifier(
    train_df: DataFrame, features: list[Column], label_col: str, path: str
) -> LogisticRegressionModel:
    """Fit a logistic regression on the boolean ``label_col`` and save it to ``path``, overwriting any existing model.

    One all-zero example is added per class, so a model can be fitted even if the training data is missing a class.
    """
    placeholder_df = train_df.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), len(features))),
        F.col("id").cast("double"),
    )
    labeled_df = train_df.select(
        array_to_vector(to_feature_array(features)), F.col(label_col).cast("double")
    )
    estimator = LogisticRegression(
        regParam=1e-3, maxIter=convergence.SAFETY_LIMIT, tol=1e-4
    )
    model = estimator.fit(labeled_df.union(placeholder_df).toDF("features", "label"))
    convergence.require_convergence(
        "logistic regression", model.summary.totalIterations
    )
    model.write().overwrite().save(path)
    return model


def probability(features: list[Column], model: LogisticRegressionModel) -> Column:
    """Return the predicted probability as a column expression, so executors need neither ML vectors nor the model."""
    terms = F.zip_with(
        to_feature_array(features),
        F.lit(model.coefficients.toArray().tolist()),
        operator.mul,
    )
    return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(model.intercept), operator.add)))
