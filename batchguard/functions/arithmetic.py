"""Exact arithmetic on counts, for results that must not be affected by floating-point error."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER_TYPE = "decimal(38,0)"


def as_fraction(value: float) -> Fraction:
    """Convert a decimal setting to an exact fraction, e.g. 0.01 to 1/100."""
    return Fraction(value).limit_denominator(1_000_000)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient of two non-negative integers."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_fraction_of(count: Column, fraction: float) -> Column:
    """Return ``floor(count * fraction)``."""
    numerator, denominator = as_fraction(fraction).as_integer_ratio()
    return integer_divide(count * numerator, denominator)


def ceil_fraction_of(count: Column, fraction: float) -> Column:
    """Return ``ceil(count * fraction)``."""
    numerator, denominator = as_fraction(fraction).as_integer_ratio()
    return integer_divide(count * numerator + (denominator - 1), denominator)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half-even to two decimals, or null if the denominator is zero."""
    scaled = numerator.cast(WIDE_INTEGER_TYPE) * 100
    divisor = F.when(denominator != 0, denominator.cast(WIDE_INTEGER_TYPE))
    quotient = integer_divide(scaled, divisor)
    # Adding the quotient's parity only affects exact ties, which round up when it is odd.
    rounds_up = (scaled % divisor) * 2 + quotient % 2 > divisor
    return (quotient + rounds_up.cast("long")) / 100
