"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down."""
    return truncating_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half-even to two decimals, or null for a count of 0.

    Uses decimal division, because a floating-point result can fall on either side of a tie such
    as 0.175.
    """
    quotient = F.try_divide(total.cast("decimal(19,0)"), count.cast("decimal(19,0)"))
    return F.bround(quotient, 2).cast("double")


def unit_hash(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)
