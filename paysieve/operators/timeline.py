"""Time-series operators: as-of joins, previous-row lookups and sessionization.

A window partitioned only by key would put the busiest account in a single task. To avoid that skew, these operators
range-partition each key's rows or pre-aggregate them by time bucket. Keys and timestamps must not be null.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.time import shift_timestamp, time_bucket, utc_date
from paysieve.operators.joins import lookup_join
from paysieve.operators.ranking import carry_forward, running_total


def join_as_of(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row for its key at or before ``left_ts``, with no lookback limit.

    Timestamp ties go to the row that sorts first by its other columns. Unmatched rows get nulls in the added columns.
    """
    return _with_nearest_match(left, right, key, left_ts, right_ts, F.asc).select(
        *left.columns, "_match.*"
    )


def total_as_of(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], as_of_ts: str, out_col: str
) -> DataFrame:
    """Add ``out_col`` with the sum of the key's ``change`` values whose ``since`` is at or before ``as_of_ts``."""
    net_changes = changes.groupBy(*keys, F.col("since").alias("_ts")).agg(
        F.sum("change").alias("_change")
    )
    timeline = df.withColumn("_ts", F.col(as_of_ts)).unionByName(
        net_changes, allowMissingColumns=True
    )
    order = [F.asc("_ts"), F.asc_nulls_last("_change"), F.xxhash64(*df.columns)]
    return (
        running_total(timeline, keys, order, "_change", out_col)
        .filter(F.isnull("_change"))
        .drop("_ts", "_change")
    )


def join_next_within(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each ``left`` row to the earliest ``right`` row for its key within ``tolerance`` after ``left_ts``.

    Both bounds are inclusive. Ties are broken by the other columns. Unmatched rows get nulls in the added columns.
    """
    within_tolerance = F.col("_match")[right_ts] <= shift_timestamp(
        left_ts, 1, tolerance
    )
    matched = _with_nearest_match(left, right, key, left_ts, right_ts, F.desc)
    return matched.withColumn(
        "_match", F.when(within_tolerance, F.col("_match"))
    ).select(*left.columns, "_match.*")


def filter_close_to_previous(
    df: DataFrame, keys: Sequence[str], ts: str, id_col: str, tolerance: timedelta
) -> DataFrame:
    """Keep rows at most ``tolerance`` after the previous row in their group, ordered by ``ts``, then ``id_col``.

    The previous row's timestamp and id are added as ``previous_{ts}`` and ``previous_{id_col}``.
    """
    lag_fields = F.struct(
        *(F.col(name).alias(f"previous_{name}") for name in (ts, id_col))
    )
    return (
        carry_forward(
            df.withColumn("_mark", lag_fields),
            keys,
            [F.asc(ts), F.asc(id_col)],
            "_mark",
            "_previous",
        )
        .select(*df.columns, "_previous.*")
        .filter(F.col(ts) <= shift_timestamp(f"previous_{ts}", 1, tolerance))
    )


def build_activity_spans(df: DataFrame, key: str, ts: str, gap: timedelta) -> DataFrame:
    """Build one span (``start_ts``, ``end_ts``) per key and time bucket, with no internal gap longer than ``gap``."""
    return (
        df.groupBy(key, time_bucket(ts, gap).alias("_slot"))
        .agg(F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"))
        .drop("_slot")
    )


def merge_spans(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart.

    A per-key window is safe here: :func:`build_activity_spans` emits at most one span per time bucket, even for hot keys.
    """
    window = Window.partitionBy(key).orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens",
            F.coalesce(
                F.col("start_ts") > shift_timestamp(prev_max_end, 1, gap), F.lit(True)
            ),
        )
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(key, "_run")
        .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
        .drop("_run")
    )


def join_spans(
    df: DataFrame, spans: DataFrame, key: str, ts: str, gap: timedelta
) -> DataFrame:
    """Inner-join each row to its containing span from :func:`merge_spans`, adding ``start_ts`` and ``end_ts``."""
    bucketed = spans.withColumn(
        "_slot",
        F.explode(F.sequence(time_bucket("start_ts", gap), time_bucket("end_ts", gap))),
    )
    in_span = F.col(ts).between(F.col("start_ts"), F.col("end_ts"))
    return lookup_join(
        df.withColumn("_slot", time_bucket(ts, gap)),
        bucketed,
        [key, "_slot"],
        where=in_span,
    ).drop("_slot")


def explode_days(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Explode a span into one row per UTC day that it overlaps."""
    return F.explode(F.sequence(utc_date(start_ts), utc_date(end_ts)))


def build_day_filter(df: DataFrame) -> Column:
    """Build a predicate matching the ``day`` values in ``df``. They are collected eagerly so scans can prune other days."""
    # Collect epoch days, because Python dates cannot represent the day after a sentinel timestamp in the year 9999.
    epoch_days = df.select(F.unix_date("day")).distinct().collect()
    return F.col("day").isin(
        [F.date_from_unix_date(F.lit(day)) for (day,) in epoch_days]
    )


def _with_nearest_match(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    direction: Callable[[str], Column],
) -> DataFrame:
    """Add ``_match`` to each ``left`` row: the key's nearest preceding ``right`` row with time sorted in ``direction``."""
    payload = F.struct(*(name for name in right.columns if name != key))
    timeline = left.withColumn("_ts", F.col(left_ts)).unionByName(
        right.select(key, F.col(right_ts).alias("_ts"), payload.alias("_other")),
        allowMissingColumns=True,
    )
    # Left rows sort last on equal timestamps. The hash lets many such rows be split across range partitions.
    order = [direction("_ts"), F.desc_nulls_last("_other"), F.xxhash64(*left.columns)]
    return carry_forward(timeline, [key], order, "_other", "_match").filter(
        F.col("_other").isNull()
    )
