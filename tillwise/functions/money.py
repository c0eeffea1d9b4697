"""Exact money arithmetic.

Prices, costs and discounts arrive as doubles representing values with at most two decimal places. They are
converted to fixed point before aggregation, so totals, ties and bin edges do not depend on how Spark
partitions the rows. Reports cast to double once, at the end.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, column, total

MONEY_TYPE = "decimal(38,4)"
# For amounts parsed from text feeds, which may have more than two decimal places.
HIGH_PRECISION_MONEY_TYPE = "decimal(38,10)"

_MAX_AMOUNT = 1e24
_SUBUNITS_PER_WON = 10_000
_SUBUNIT = 1 / Decimal(_SUBUNITS_PER_WON)


def to_hundredths(value: ColumnOrName) -> Column:
    """Convert a double with two decimal places to integer hundredths; much cheaper than a decimal cast."""
    return F.rint(column(value) * 100).cast("long")


def fits_two_decimals(value: ColumnOrName) -> Column:
    """Return whether :func:`to_hundredths` converts the value without loss of precision."""
    return F.rint(column(value) * 100) / 100 == column(value)


def scaled_unit_price(
    price: ColumnOrName, discount: ColumnOrName | None = None
) -> Column:
    """Compute ``price * (1 - discount)`` as an integer scaled by 10,000."""
    return to_hundredths(price) * (
        100 if discount is None else 100 - to_hundredths(discount)
    )


def amount(
    quantity: ColumnOrName, price: ColumnOrName, discount: ColumnOrName | None = None
) -> Column:
    """Compute ``quantity * price * (1 - discount)`` exactly, as ``MONEY_TYPE``."""
    subunits = scaled_unit_price(price, discount).cast("decimal(19,0)") * column(
        quantity
    ).cast("decimal(16,0)")
    return (subunits * _SUBUNIT).cast(MONEY_TYPE)


def line_amount_from_strings(
    quantity: Column, price: Column, discount: Column
) -> Column:
    """Compute ``quantity * price * (1 - discount)`` as ``HIGH_PRECISION_MONEY_TYPE``.

    ``price`` and ``discount`` are strings. They are multiplied as unscaled integers and rescaled afterwards,
    so any number of decimal places is supported. Only products over 38 digits fall back to double
    arithmetic. Returns null if the amount is large enough to overflow when summed.
    """

    def get_scale(text: Column) -> Column:
        return F.length(F.regexp_extract(text, r"\.(.*)", 1))

    def to_unscaled(text: Column) -> Column:
        return F.replace(text, F.lit(".")).try_cast("decimal(38,0)")

    one = to_unscaled(F.concat(F.lit("1"), F.repeat(F.lit("0"), get_scale(discount))))
    product = F.try_multiply(
        F.try_multiply(to_unscaled(price), F.try_subtract(one, to_unscaled(discount))),
        quantity,
    )
    exponent = -(get_scale(price) + get_scale(discount))
    exact_text = F.concat(product.cast("string"), F.lit("E"), exponent.cast("string"))
    approx_amount = (
        quantity * price.try_cast("double") * (1 - discount.try_cast("double"))
    )
    result = F.coalesce(
        exact_text.try_cast(HIGH_PRECISION_MONEY_TYPE),
        approx_amount.try_cast(HIGH_PRECISION_MONEY_TYPE),
    )
    return F.when(F.abs(approx_amount) < _MAX_AMOUNT, result)


def sum_scaled_amounts(quantity: ColumnOrName, scaled_price: Column) -> Column:
    """Sum ``quantity`` times a :func:`scaled_unit_price` exactly, as ``MONEY_TYPE``; 0 for empty input.

    Whole won and fractional subunits are summed separately. This keeps per-row arithmetic in 64-bit
    integers, which are much faster than decimals and still hold 9 * 10^18 won.
    """
    whole_won = total(
        F.call_function("div", scaled_price, F.lit(_SUBUNITS_PER_WON))
        * column(quantity)
    )
    subunits = total(scaled_price % _SUBUNITS_PER_WON * column(quantity))
    return (whole_won + subunits * _SUBUNIT).cast(MONEY_TYPE)


def to_money(price: ColumnOrName) -> Column:
    """Convert a double with two decimal places to an exact ``MONEY_TYPE`` value."""
    return amount(F.lit(1), price)


def margin(
    revenue: ColumnOrName, quantity: ColumnOrName, unit_cost: ColumnOrName
) -> Column:
    """Compute revenue minus cost of goods sold, returning 0 if the cost is unknown."""
    return F.coalesce(column(revenue) - amount(quantity, unit_cost), F.lit(0)).cast(
        MONEY_TYPE
    )


def cast_to_doubles(*column_names: str) -> list[Column]:
    """Cast the named columns to double for a report's final projection."""
    return [F.col(name).cast("double").alias(name) for name in column_names]
