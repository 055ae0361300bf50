"""Helpers for building and combining DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.schemas import ENTITIES, Entity

_COPIES_PER_BLOCK = 1 << 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_entity_results(build_result: Callable[[Entity], DataFrame]) -> DataFrame:
    """Union the results for all three entities, prepending the entity name as ``table_name``."""
    return union_all(
        build_result(entity).select(F.lit(entity.name).alias("table_name"), "*")
        for entity in ENTITIES
    )


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator that explodes each input row into one row per record. Records must have the same fields."""
    structs = (
        F.struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, which must be positive. Explodes in blocks to avoid large arrays."""
    blocks_df = df.withColumn(
        "_left", F.explode(F.sequence(num_copies, F.lit(1), F.lit(-_COPIES_PER_BLOCK)))
    )
    copy_indices = F.sequence(F.lit(1), F.least("_left", F.lit(_COPIES_PER_BLOCK)))
    return blocks_df.withColumn("_left", F.explode(copy_indices)).drop("_left")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .filter(F.lit(False))
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
    )


def build_date_spine(spark: SparkSession, start_date: date, num_days: int) -> DataFrame:
    """Return one row per ``day``, for reports that must include days without data."""
    return spark.range(num_days, numPartitions=1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the context so that several outputs can reuse it."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
