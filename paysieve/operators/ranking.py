"""Exact ranking, lag and percentile operators that never sort an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paysieve.functions.rules import any_of
from paysieve.operators.joins import lookup_join
from paysieve.runtime.workspace import materialize

# Values within about 0.1% of each other share a histogram bin.
_BINS_PER_LOG_UNIT = 1000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit before the
    shuffle, so each map task emits at most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order, 1, "_position").drop("_position")


def flag_first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true only for the first row of each group.

    Rows are ranked within each input partition, then the first rows of all partitions are ranked against each other.
    Only identical rows may tie in ``order``; otherwise a retried task could select a different row.
    """
    window = Window.partitionBy(*keys, "_heat").orderBy(*order)
    is_first = F.row_number().over(window) == 1
    return (
        df.withColumn("_heat", F.spark_partition_id())
        .withColumn("_heat", F.when(~is_first, F.col("_heat")))
        .withColumn(flag_col, F.col("_heat").isNull() & is_first)
        .drop("_heat")
    )


def with_row_number(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add each row's global 1-based ``position`` under a total ``order``, and the DataFrame's ``row_count``."""
    partitioned = _partition_by_range(df, order)
    range_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    offsets = range_stats.select(
        "_range",
        (F.sum("size").over(Window.orderBy("_range")) - F.col("last_serial")).alias(
            "_offset"
        ),
        F.sum("size").over(Window.partitionBy()).alias("row_count"),
    )
    position = F.col("_serial") + F.col("_offset")
    return _join_range_summaries(partitioned, offsets).select(
        *df.columns, position.alias("position"), "row_count"
    )


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col`` with the last non-null ``value_col`` among the group's preceding rows in ``order``.

    Equivalent to ``lag`` ignoring nulls, but scales to groups of any size. A window runs within each range partition,
    and a group that spans partitions carries over its last value from the earlier ones.
    """

    def lag_non_null(column: str, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partitioned = _partition_by_range(df, [*keys, *order])
    group_key = F.struct(*keys)
    last_entry = F.max_by(
        F.struct(group_key.alias("group"), value_col),
        F.when(F.isnotnull(value_col), F.col("_serial")),
    )
    carryovers = (
        partitioned.groupBy("_range")
        .agg(last_entry.alias("closing"))
        .select(
            "_range",
            lag_non_null("closing", Window.orderBy("_range")).alias("_handover"),
        )
    )
    carried = F.when(
        F.col("_handover.group") == group_key, F.col("_handover")[value_col]
    )
    local_lag = lag_non_null(
        value_col, Window.partitionBy("_range", *keys).orderBy("_serial")
    )
    return _join_range_summaries(partitioned, carryovers).select(
        *df.columns, F.coalesce(local_lag, carried).alias(out_col)
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col`` with the inclusive cumulative sum of ``value_col`` per group. Scales to groups of any size."""
    partitioned = _partition_by_range(df, [*keys, *order]).withColumn(
        "_group", F.struct(*keys)
    )
    subtotals = partitioned.groupBy("_range", "_group").agg(
        F.sum(value_col).alias("share"), F.max("_serial").alias("_serial")
    )
    last_groups = subtotals.groupBy("_range").agg(
        F.max_by(F.struct("_group", "share"), "_serial").alias("closing")
    )
    cumulative_sum = F.sum("closing.share").over(
        Window.partitionBy("closing._group").orderBy("_range")
    )
    carryovers = last_groups.withColumn("so_far", cumulative_sum).select(
        "_range",
        F.lag(F.struct("closing._group", "so_far"))
        .over(Window.orderBy("_range"))
        .alias("_handover"),
    )
    carried = F.when(
        F.col("_handover._group") == F.col("_group"), F.col("_handover.so_far")
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range", *keys).orderBy("_serial")
    )
    total = F.zeroifnull(carried) + F.zeroifnull(local_sum)
    return _join_range_summaries(partitioned, carryovers).select(
        *df.columns, total.alias(out_col)
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Compute per group the non-null count ``n`` and, for each named ``p``, the value at rank ``ceil(n p / 100)``.

    A fine-grained histogram locates the bins containing the target ranks, and only the distinct values in those bins
    are sorted. ``weight`` optionally names a frequency column. Groups with a null key or no non-null values are
    omitted.
    """
    as_double = F.col(value_col).cast("double")
    bin_id = F.floor(
        F.signum(as_double) * F.log1p(F.abs(as_double)) * _BINS_PER_LOG_UNIT
    )
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight or F.lit(1)).alias("_count"))
        .withColumn("_band", bin_id)
    )

    def contains_percentile(percentile: int) -> Column:
        scaled_rank = F.greatest(F.col("n") * percentile, F.lit(1))
        return (F.col("_below") * 100 < scaled_rank) & (
            scaled_rank <= (F.col("_below") + F.col("_count")) * 100
        )

    def count_below(window: WindowSpec) -> Column:
        return F.sum("_count").over(window) - F.col("_count")

    group_window = Window.partitionBy(*keys)
    target_bins = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_count"))
        .withColumns(
            {
                "_below": count_below(group_window.orderBy("_band")),
                "n": F.sum("_count").over(group_window),
            }
        )
        .filter(
            any_of(
                contains_percentile(percentile) for percentile in percentiles.values()
            )
        )
        .drop("_count")
    )
    return (
        lookup_join(value_counts, target_bins, [*keys, "_band"])
        .withColumn(
            "_below",
            F.col("_below")
            + count_below(Window.partitionBy(*keys, "_band").orderBy(value_col)),
        )
        .groupBy(*keys, "n")
        .agg(
            *(
                F.max(F.when(contains_percentile(p), F.col(value_col))).alias(name)
                for name, p in percentiles.items()
            )
        )
    )


def _partition_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, adding the partition id ``_range`` and a ``_serial`` consecutive within it.

    Partitions are roughly equal in size, and a large group can be split wherever its rows differ in ``order``.
    Partition boundaries come from random sampling, so the result is materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _join_range_summaries(partitioned: DataFrame, summaries: DataFrame) -> DataFrame:
    # Safe to broadcast: there is at most one summary row per shuffle partition, regardless of data size.
    return partitioned.join(F.broadcast(summaries), "_range")
