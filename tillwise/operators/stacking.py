"""Union tables by column name and compare their rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tables(
    tables: Iterable[DataFrame], *, common_columns_only: bool = False
) -> DataFrame:
    """Union tables by column name, keeping duplicates.

    Columns missing from a table are filled with nulls, or dropped if ``common_columns_only`` is set.
    """
    tables = list(tables)
    if common_columns_only:
        common_cols = [
            name
            for name in tables[0].columns
            if all(name in table.columns for table in tables)
        ]
        tables = [table.select(common_cols) for table in tables]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_tagged(
    tables: Mapping[str, DataFrame], tag_col: str, *, common_columns_only: bool = False
) -> DataFrame:
    """Union tables with :func:`union_tables`, recording each row's source table name in ``tag_col``."""
    tagged = [
        table.select(F.lit(name).alias(tag_col), "*") for name, table in tables.items()
    ]
    return union_tables(tagged, common_columns_only=common_columns_only)


def count_occurrences(**tables: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row, with one count column per table.

    Union, intersection and both differences can be derived from this one aggregation. Nulls compare equal.
    """
    unioned = union_tagged(tables, "_table")
    counts = [F.count_if(F.col("_table") == name).alias(name) for name in tables]
    return unioned.groupBy(unioned.drop("_table").columns).agg(*counts)
