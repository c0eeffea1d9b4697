"""Helpers shared by the other column functions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with nulls treated as false."""
    return F.coalesce(column(condition), F.lit(False))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if there are none."""
    filtered = column(value) if where is None else F.when(where, column(value))
    return F.coalesce(F.sum(filtered), F.lit(0))


def map_literal_values(value: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up the value in a small literal mapping, returning null if no key matches."""
    return F.coalesce(
        *[
            F.when(column(value) == key, F.lit(mapped))
            for key, mapped in mapping.items()
        ]
    )
