"""Prefilter a large table by join key, dropping rows that cannot match before the shuffle.

The key filter is a blocked Bloom filter: all bits for a key fall in one 64-bit word, stored as one row per non-empty
word. Unlike the filters in :mod:`~paysieve.operators.bloom`, its size is bounded, so it can always be broadcast. False
positives become common above roughly ten million keys, but there are no false negatives, and all rows with the same
key get the same result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.integers import bit_mask
from paysieve.operators.joins import semi_join

_WORD_BITS = 20
_BITS_PER_KEY = 3


def build_key_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter from the rows of ``keys``. Probe columns must have the same types, in the same order."""
    word, mask = _get_word_and_mask(keys.columns)
    return keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def passing(rows: DataFrame, screen: DataFrame, *keys: str) -> DataFrame:
    """Return the ``rows`` whose key may be in the Bloom filter ``screen``, including false positives."""
    return _probe_filter(rows, screen, keys, "left_semi")


def stopped(rows: DataFrame, screen: DataFrame, *keys: str) -> DataFrame:
    """Return the ``rows`` whose key is definitely not in ``screen``: the complement of :func:`passing`."""
    return _probe_filter(rows, screen, keys, "left_anti")


def prefiltered_semi_join(rows: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Run an exact :func:`semi_join` with a Bloom prefilter, which reduces the shuffle when few ``rows`` match."""
    key_filter = build_key_filter(
        right.select(
            *(F.col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys)
        )
    )
    return semi_join(passing(rows, key_filter, *keys), right, *keys)


def _probe_filter(
    rows: DataFrame, screen: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    word, mask = _get_word_and_mask(keys)
    return rows.join(
        F.broadcast(screen),
        (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        how,
    )


def _get_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index (from the high bits of its hash) and bit mask (from the low bits)."""
    key_hash = F.xxhash64(*keys)
    bits = (
        bit_mask(F.shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63))
        for index in range(_BITS_PER_KEY)
    )
    return F.shiftrightunsigned(key_hash, 64 - _WORD_BITS), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
