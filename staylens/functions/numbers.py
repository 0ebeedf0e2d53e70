"""Numeric parsing and arithmetic helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_SMALL_INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"


def plain_number(text: Column) -> Column:
    """Parse a plain decimal such as ``-12.50`` as a double. Padding, exponents, ``NaN`` and ``12,50`` yield null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def small_integer(text: Column) -> Column:
    """Parse an integer of up to nine digits with an optional minus sign; anything else yields null."""
    return F.when(text.rlike(_SMALL_INTEGER_PATTERN), text.try_cast("int"))


def is_finite(number: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0.0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def two_decimals(number: Column) -> Column:
    """Format a double to two decimal places, applying half-even rounding to its exact binary value."""
    return F.call_function("format_number", number, F.lit("0.00"))
