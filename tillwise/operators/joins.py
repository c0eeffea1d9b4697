"""Many-to-one joins that handle skewed join keys and lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.sizes import fits_broadcast
from tillwise.operators.skew import split_hot_keys


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table to ``df``, deduplicating it on the join key to prevent fan-out.

    The lookup table is broadcast if it is small enough, and otherwise joined as in :func:`skew_join`.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df.dropDuplicates([key])), key, how)
    return split_hot_keys(df, key).join_distinct(lookup_df, how)


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``other``."""
    return lookup_join(df, other.select(key), key, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key does not occur in ``other``."""
    return lookup_join(df, other.select(key), key, "left_anti")


def skew_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``df.join(other, on, how)`` without shuffling all rows of a hot key to one task.

    ``df`` should be a table scan, and ``other`` must have only a few rows per value of the first join key.
    """
    return split_hot_keys(df, *on).join(other, how)
