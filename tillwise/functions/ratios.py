"""Division helpers that return null for a zero divisor and stay exact where ties or rounding require it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, column
from tillwise.functions.money import MONEY_TYPE


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return F.call_function("div", numerator, F.when(denominator != 0, denominator))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 0
) -> Column:
    """Return the quotient rounded half to even, using the exact remainder to avoid double rounding."""
    numerator_col = column(numerator)
    denominator_col = column(denominator)
    dividend = F.abs(numerator_col) * 10**places
    divisor = F.abs(denominator_col)
    quotient = integer_divide(dividend, divisor)
    midpoint_offset = F.try_mod(dividend, divisor) * 2 - divisor
    should_round_up = (midpoint_offset > 0) | (
        (midpoint_offset == 0) & (quotient % 2 == 1)
    )
    sign = (F.signum(numerator_col) * F.signum(denominator_col)).cast("long")
    return sign * (quotient + should_round_up.cast("long")) / 10**places


def comparable_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double that is identical for equal ratios, for use where ties matter.

    Floating-point division breaks ties arbitrarily: 0.1 / 0.3 and 0.3 / 0.9 differ in their last bit. This
    uses decimal division to 18 places, falling back to doubles if the numerator is too large.
    """
    scale_factor = 10**12
    scaled = F.try_multiply(column(numerator).cast(MONEY_TYPE), F.lit(scale_factor))
    quotient = (
        F.try_divide(scaled, column(denominator).cast(MONEY_TYPE)).cast("double")
        / scale_factor
    )
    return F.coalesce(quotient, ratio(numerator, denominator))
