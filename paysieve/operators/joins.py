"""Skew-tolerant equi-joins, used by all jobs for lookups on large fact tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` so that Spark can split a hot key in ``facts`` across tasks.

    ``on`` lists the join keys, or maps key columns of ``facts`` to those of ``dimension``. ``where`` is an additional
    join condition. The result has the columns of ``facts``, followed by the non-key columns of ``dimension``.

    No broadcast hint is set: Spark chooses a broadcast or shuffle join from the measured size of the dimension.
    Adaptive query execution only splits a skewed join if *both* sides read directly from a shuffle. A dimension that
    was just grouped by the join key is already partitioned and skips that shuffle, leaving the hot key in one task.
    Wrapping the key in a no-op hides the partitioning from the optimizer, at the cost of reshuffling the dimension.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_map = (
        dict(join_keys)
        if isinstance(join_keys, Mapping)
        else {name: name for name in join_keys}
    )
    wrapped_keys = {f"_{key}_key": F.greatest(key, key) for key in key_map.values()}
    conditions = [
        F.col(fact_key) == F.col(f"_{key}_key") for fact_key, key in key_map.items()
    ]
    if where is not None:
        conditions.append(where)
    return facts.join(
        dimension.withColumns(wrapped_keys).drop(*key_map.values()), conditions, how
    ).drop(*wrapped_keys)


def semi_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left`` whose key is null or does not exist in ``right``."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_anti")
