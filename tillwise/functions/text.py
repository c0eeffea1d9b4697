"""Strict parsers for manually entered or exported strings. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, column

# The lookbehind limits the trailing match to one attempt per whitespace run, keeping matching linear.
_PADDING_PATTERN = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(\.[0-9]++)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]++(\.0)?\z"
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Formatting characters to strip from list prices: the thousands separator and the won sign.
_PRICE_FORMATTING_CHARS = ",원"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, _PADDING_PATTERN, "")


def parse_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double."""
    return _null_unless_matches(text, _NUMBER_PATTERN).try_cast("double")


def parse_integer(text: ColumnOrName, integer_type: str = "bigint") -> Column:
    """Parse an integer that fits ``integer_type``, allowing the ``.0`` on IDs exported from float columns."""
    return F.substring_index(
        _null_unless_matches(text, _INTEGER_PATTERN), ".", 1
    ).try_cast(integer_type)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid shop-local timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return _null_unless_matches(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_price(text: ColumnOrName) -> Column:
    """Parse a list price such as ``8200``, ``8,200`` or ``8,200 원``."""
    return parse_number(trim_whitespace(F.translate(text, _PRICE_FORMATTING_CHARS, "")))


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    return F.when(column(text).rlike(pattern), column(text))
