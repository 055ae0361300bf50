"""Integer operations available in Spark SQL but missing from the Python API."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, truncating toward zero. The ``/`` operator would cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def bit_mask(start_bit: Column, width: int = 1) -> Column:
    """Return a 64-bit mask with ``width`` consecutive bits set, from ``start_bit`` upward."""
    return F.call_function(
        "shiftleft", F.lit(2**width - 1).cast("long"), start_bit.cast("int")
    )
