"""Feature engineering helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.categories import normalize_text
from paysieve.schemas import CATEGORICAL_VALUES

# Default train/test split date: models train on earlier data and predict from this day onward.
DEFAULT_CUTOFF = "2026-01-25"


def one_hot_encode(col_name: str, category: str) -> list[Column]:
    """Return one indicator column per known value of the category. A null or unseen value sets none of them."""
    normalized = normalize_text(col_name)
    return [normalized == value.lower() for value in CATEGORICAL_VALUES[category]]


def typical_day(daily_counts: DataFrame) -> float:
    """Return the median daily ``count``, weighted by that count so that near-empty days do not skew it."""
    return (
        daily_counts.agg(F.percentile("count", 0.5, F.col("count"))).first()[0] or 1.0
    )


def to_feature_array(features: list[Column]) -> Column:
    """Assemble the features into an array of doubles, replacing nulls with zero."""
    return F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))
