"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as a DataFrame to scale beyond one machine.

Each value hashes to one block and sets one bit in each of the block's words. Building is a grouped ``bit_or`` and
probing is an equi-join, which Spark runs as a broadcast join when the filter is small enough.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.integers import bit_mask
from paysieve.functions.rules import any_of
from paysieve.operators.joins import lookup_join

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
# Two bytes per value, for a false positive rate of about 0.1%.
_VALUES_PER_BLOCK = 32


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a filter of the non-null values in ``column``, with one row per non-empty ``block`` out of ``blocks``."""
    non_null_df = df.filter(F.col(column).isNotNull())
    num_blocks = max(1, math.ceil(non_null_df.count() / _VALUES_PER_BLOCK))
    return (
        non_null_df.groupBy(_block_index(column, num_blocks).alias("block"))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in _bits(column).items()))
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def filter_definitely_absent(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return rows whose non-null value is definitely not in the filter. False positives omit a few absent values."""
    first_row = bloom_filter.select("blocks").first()
    probe_df = df.filter(F.col(column).isNotNull()).withColumn(
        "block", _block_index(column, first_row[0] if first_row else 1)
    )
    all_bits_set = ~any_of(
        F.col(word).bitwiseAND(mask) == 0 for word, mask in _bits(column).items()
    )
    return lookup_join(probe_df, bloom_filter, "block", "left_anti", all_bits_set).drop(
        "block"
    )


def _block_index(column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), column), F.lit(num_blocks))


def _bits(column: str) -> dict[str, Column]:
    digest = F.xxhash64(F.lit("bits"), column)
    return {
        word: bit_mask(F.shiftrightunsigned(digest, 6 * index).bitwiseAND(63))
        for index, word in enumerate(_WORD_COLUMNS)
    }
