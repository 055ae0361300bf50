"""Deterministic, hash-based random values and sampling.

Each value is a hash of the seed, a salt and the row's key columns. Unlike ``rand``, it does not depend on row order,
partitioning or task retries. Different salts produce independent values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def random_integer(
    seed: int, salt: str, *keys: Column | str, low: int, high: int
) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return F.pmod(random_bits(seed, salt, *keys), F.lit(high - low + 1)) + low


def is_sampled(seed: int, salt: str, key: str, rate: float) -> Column:
    """Return true for a fraction ``rate`` of the values of ``key``. Null keys always return false."""
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, got {rate}")
    uniform = F.shiftrightunsigned(
        random_bits(seed, salt, key), 64 - _DOUBLE_BITS
    ) / float(2**_DOUBLE_BITS)
    return F.col(key).isNotNull() & (uniform < rate)
