"""Numeric helpers that avoid division-by-zero and floating-point rounding errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, try_divide, when, zeroifnull


def exact(value: Column | str) -> Column:
    """Cast an integer to decimal(38,0) so that sums and products don't overflow on large tables."""
    column = col(value) if isinstance(value, str) else value
    return column.cast("decimal(38,0)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null if the denominator is 0."""
    return try_divide(numerator, denominator)


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum the values, optionally filtered by a condition. Return 0 if there are none."""
    column = col(value) if isinstance(value, str) else value
    return zeroifnull(F.sum(column if condition is None else when(condition, column)))


def divide_to_one_decimal(numerator: Column, denominator: Column) -> Column:
    """Divide two integers exactly and round half-even to one decimal; null unless the denominator is positive.

    Rounding a floating-point quotient would miss ties such as 0.15, which has no exact binary representation.
    """
    scaled = exact(numerator) * 10
    divisor = exact(when(denominator > 0, denominator))
    remainder = pmod(scaled, divisor)
    tenths = (scaled - remainder) / divisor
    should_round_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & (pmod(tenths, 2) == 1)
    )
    return (tenths + should_round_up.cast("int")).cast("double") / 10
