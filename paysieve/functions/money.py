"""Monetary arithmetic. Amounts remain exact decimals until a mean or ratio is computed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.schemas import MONEY


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places using banker's rounding (half to even)."""
    return F.bround(amount, 2)


def cap_amount(amount: Column, max_amount: int) -> Column:
    """Cap ``amount`` at ``max_amount``. Unlike ``least``, this preserves nulls."""
    return F.when(amount > max_amount, max_amount).otherwise(amount)


def times(amount: Column, count: Column) -> Column:
    """Multiply an amount below one billion by a count without losing precision.

    Multiplying the full-precision decimal type directly would make Spark reduce the scale from 9 to 6.
    """
    return (amount.cast("decimal(18,9)") * count.cast("decimal(19,0)")).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return F.coalesce(amount, F.lit(0).cast(MONEY))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def format_whole_number(number: Column | str) -> Column:
    """Round half to even and format as an integer with thousands separators, e.g. ``1,234,568``."""
    return F.format_number(number, 0)
