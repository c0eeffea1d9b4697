"""Age and gender definitions used by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.bands import Bins
from tillwise.functions.columns import ColumnOrName, map_literal_values
from tillwise.functions.text import parse_date

AGE_GROUPS = Bins({"1-29": 29, "30-49": 49, "50-100": 100}, lowest=1)
AGE_DECADES = Bins(
    {"1-19": 19, "20-29": 29, "30-39": 39, "40-49": 49, "50-59": 59, "60-200": 200},
    lowest=1,
)

GENDERS = ("F", "M")
# Latin and Korean gender values found in the customer master data.
_GENDER_SPELLINGS = {"F": "F", "여": "F", "M": "M", "남": "M"}


def age_in_year(year: int, birth_date: ColumnOrName) -> Column:
    """Return the age reached during ``year``, or null if the birth date is invalid."""
    return year - F.year(parse_date(birth_date))


def normalize_gender(gender: ColumnOrName) -> Column:
    """Normalize gender to ``F`` or ``M``, returning null for unrecognized values."""
    return map_literal_values(gender, _GENDER_SPELLINGS)
