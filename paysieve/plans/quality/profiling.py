"""Data profiling for raw tables: column statistics, duplicate keys and unknown categorical values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from paysieve.functions.categories import normalize_category
from paysieve.functions.rules import join_matching_labels
from paysieve.operators.frames import union_entity_results, explode_records
from paysieve.operators.joins import lookup_join
from paysieve.plans.inputs import Inputs
from paysieve.schemas import CATEGORICAL_VALUES, TIMESTAMP, STRING


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, empty-string and exact distinct counts, and the frequency of its most common value."""
    value = F.col("value")
    row_count = F.col("row_count")
    # Add a zero-count row per column so that every column is profiled even when the table is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name"),
        F.lit(None).alias("value"),
        F.lit(0).alias("row_count"),
    )
    return (
        _count_values(df)
        .unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_rows"),
            F.sum(F.when(value == "", row_count).otherwise(0)).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias(
                "top_value_rows"
            ),
        )
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their total and distinct row counts and the columns whose values differ."""

    def has_conflicting_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    # Counting by key alone is cheap and avoids comparing all columns for the many rows with a unique key.
    duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1)
    variants = (
        lookup_join(df, duplicate_keys, key, "left_semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )
    return variants.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        join_matching_labels(
            {name: has_conflicting_values(name) for name in df.columns if name != key}
        ).alias("differing_columns"),
    )


def find_unknown_categories(df: DataFrame) -> DataFrame:
    """Return categorical values that are not in the allowed lists, with a suggested correction."""
    category_cols = [name for name in df.columns if name in CATEGORICAL_VALUES]
    unknown_values = df.select(
        *(
            F.when(~F.col(name).isin(*CATEGORICAL_VALUES[name]), F.col(name)).alias(
                name
            )
            for name in category_cols
        )
    )
    suggestion = F.coalesce(
        *(
            F.when(F.col("column_name") == name, normalize_category("value", name))
            for name in category_cols
        )
    )
    return (
        _count_values(unknown_values.dropna(how="all"))
        .dropna(subset="value")
        .withColumn("suggestion", suggestion)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all columns of the raw tables for nulls, empty strings, distinct values and skew."""
    inputs = Inputs(spark, data_dir)
    return union_entity_results(
        lambda entity: profile_columns(inputs.table(entity.bronze))
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the raw tables. Exact duplicates are harmless; ``differing_columns`` shows conflicts."""
    inputs = Inputs(spark, data_dir)
    return union_entity_results(
        lambda entity: find_duplicate_keys(inputs.table(entity.bronze), entity.key)
    )


def unknown_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unexpected categorical values, such as a misspelled status that every metric would silently skip."""
    inputs = Inputs(spark, data_dir)
    return union_entity_results(
        lambda entity: find_unknown_categories(inputs.table(entity.bronze))
    )


def _count_values(df: DataFrame) -> DataFrame:
    """Compute the ``row_count`` of each ``value`` in each column in a single scan."""
    column_values = explode_records(
        {"column_name": F.lit(field.name), "value": _cast_to_string(field)}
        for field in df.schema
    )
    return (
        df.select(column_values)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def _cast_to_string(field: StructField) -> Column:
    # Use epoch microseconds because distinct instants can share a local time string when daylight saving time ends.
    return (
        F.unix_micros(field.name) if field.dataType == TIMESTAMP else F.col(field.name)
    ).cast(STRING)
