"""Materialize an operator's results and join them back to wide, skewed DataFrames with arbitrary schemas."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.runtime.workspace import materialize_with_metric

BROADCAST_BYTES = 32 << 20

_FIELD_BYTES = 16
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class SideTable:
    """A lookup table of scalar columns, materialized to scratch storage with its size measured during the write.

    The table is broadcast only if its measured size is at most ``BROADCAST_BYTES``. Larger tables use a shuffle join,
    where adaptive query execution splits skewed keys on the other side.
    """

    def __init__(self, df: DataFrame) -> None:
        variable_width_cols = [
            name for name, dtype in df.dtypes if dtype in ("string", "binary")
        ]
        lengths = (
            F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_width_cols
        )
        row_bytes = sum(lengths, F.lit(_FIELD_BYTES * len(df.columns)).cast("long"))
        self.rows, self.bytes = materialize_with_metric(df, F.sum(row_bytes))

    def attach(self, rows: DataFrame, how: str = "left", **keys: Column) -> DataFrame:
        """Join this table's non-key columns onto ``rows``.

        ``keys`` maps each join key in this table to an expression on ``rows``. The join is null-safe.
        """
        prefix = f"side_{uuid4().hex[:8]}_"
        side_df = self.rows.toDF(*(prefix + name for name in self.rows.columns))
        join_conditions = [
            key_expr.eqNullSafe(F.col(prefix + name)) for name, key_expr in keys.items()
        ]
        joined_df = rows.join(
            F.broadcast(side_df) if self.bytes <= BROADCAST_BYTES else side_df,
            join_conditions,
            how,
        )
        value_cols = {
            name: F.col(prefix + name) for name in self.rows.columns if name not in keys
        }
        return joined_df.withColumns(value_cols).drop(*side_df.columns)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, for pipelines in which every step materializes its result."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
