"""Date and time arithmetic on timezone-naive, shop-local timestamps, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, column

SECONDS_PER_DAY = 86_400


def shop_time(moment: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in shop-local time. A date maps to the start of that day."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(column(timestamp).cast("date"), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.date_format(month_start(timestamp), "yyyy-MM")


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate to the Monday of the week."""
    return F.trunc(column(timestamp).cast("date"), "week")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounded down: 0 for +12 hours, -1 for -12 hours."""
    return F.floor((column(end) - column(start)).cast("long") / SECONDS_PER_DAY).cast(
        "int"
    )


def elapsed_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
