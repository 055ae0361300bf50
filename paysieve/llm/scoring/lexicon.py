"""Word and byte lookups against a table that grows with the corpus."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.side_tables import SideTable
from paysieve.operators.joins import lookup_join


class Lexicon:
    """A lookup table of materialized ``entries`` (``key``, ``value``, ``count``), split into a head and a tail.

    ``head`` is an Arrow table to broadcast to the workers. It holds the most frequent keys in ascending order of
    ``count``, up to ``head_bytes`` at ``entry_bytes`` each. Only infrequent keys remain in the tail, so the join that
    looks them up is small and has no hot keys. The split point does not affect results.
    """

    def __init__(
        self, entries: DataFrame, entry_bytes: Column, head_bytes: int
    ) -> None:
        in_head = F.col("count") >= _find_head_min_count(
            entries, entry_bytes, head_bytes
        )
        self.head = entries.filter(in_head).toArrow().sort_by("count")
        self._tail = entries.filter(~in_head).select("key", "value")

    def look_up_rest(self, df: DataFrame, keys: str) -> SideTable:
        """Join ``keys`` to the tail and return the match count (``found``) and value sum (``total``) per ``row``."""
        matched_df = lookup_join(
            df.select("row", F.explode(keys).alias("key")), self._tail, "key"
        )
        return SideTable(
            matched_df.groupBy("row").agg(
                F.count("*").alias("found"), F.sum("value").alias("total")
            )
        )


def _find_head_min_count(
    entries: DataFrame, entry_bytes: Column, head_bytes: int
) -> float:
    """Return the smallest power of two such that the entries with at least that count fit in ``head_bytes``."""
    bucket_sizes_df = entries.groupBy(
        (F.length(F.bin("count")) - 1).alias("magnitude")
    ).agg(F.sum(entry_bytes))
    min_count = math.inf
    for magnitude, bucket_bytes in sorted(bucket_sizes_df.collect(), reverse=True):
        head_bytes -= bucket_bytes
        if head_bytes >= 0:
            min_count = 1 << magnitude
    return min_count
