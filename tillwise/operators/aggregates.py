"""Per-group selection using partial aggregation, so no group is ever sorted in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName


def min_struct(*fields: ColumnOrName, where: Column | None = None) -> Column:
    """Return an aggregate for the smallest struct of ``fields``, compared in field order."""
    candidate = F.struct(*fields)
    return F.min(candidate if where is None else F.when(where, candidate))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null mode, given one row per value. Ties go to the smallest value."""
    return min_struct(-F.col(count_col), value_col, where=F.col(value_col).isNotNull())[
        value_col
    ]


def get_latest_versions(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the full row with the highest ``version_col`` for each key, preserving null values."""
    non_key_cols = [name for name in df.columns if name != key]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*non_key_cols), version_col).alias("_latest")
    )
    return latest.select(key, "_latest.*").select(df.columns)
