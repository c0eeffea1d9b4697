"""Reshape small reports: generate rows, fill in missing key combinations and densify date ranges."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Return a generator column that expands each input row into the given rows of columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))


def build_grid(spark: SparkSession, **axes: Iterable[object]) -> DataFrame:
    """Return the Cartesian product of the axis values, with one column per axis."""
    grid = spark.range(1, numPartitions=1)
    for name, values in axes.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.drop("id")


def fill_grid(
    df: DataFrame, zero_fill_cols: Sequence[str], **axes: Iterable[object]
) -> DataFrame:
    """Return one row per combination of axis values, filling nulls in ``zero_fill_cols`` with 0."""
    return (
        build_grid(df.sparkSession, **axes)
        .join(df, list(axes), "left")
        .fillna(0, list(zero_fill_cols))
    )


def ensure_row(
    df: DataFrame, zero_fill_cols: Sequence[str], **keys: object
) -> DataFrame:
    """Add a row for the given keys if it is missing, and fill nulls in ``zero_fill_cols`` with 0."""
    key_df = build_grid(
        df.sparkSession, **{name: [value] for name, value in keys.items()}
    )
    return df.join(key_df, list(keys), "full").fillna(0, list(zero_fill_cols))


def fill_axis(
    df: DataFrame, group_cols: Sequence[str], axis: str, values: Column
) -> DataFrame:
    """Return one row per group and element of the array ``values``, with nulls for missing rows.

    ``values`` is a literal or a per-group aggregate, such as the group's date range.
    ``df`` must have at most one row per group and axis value, so the axis length bounds the group size.
    """
    value_cols = [
        name for name in df.columns if name != axis and name not in group_cols
    ]
    rows_by_axis = F.map_from_entries(
        F.collect_list(F.struct(axis, F.struct(*value_cols)))
    )
    groups = df.groupBy(*group_cols).agg(
        rows_by_axis.alias("_cells"), values.alias("_axis")
    )
    exploded = groups.withColumn(axis, F.explode("_axis"))
    return exploded.withColumn("_cell", F.try_element_at("_cells", axis)).select(
        *group_cols, axis, "_cell.*"
    )


def fill_combinations(df: DataFrame, group_cols: Sequence[str], axis: str) -> DataFrame:
    """Give each group of a small report a row for every ``axis`` value that occurs in any group."""
    with_axis_values = df.withColumn(
        "_occurring", F.collect_set(axis).over(Window.partitionBy())
    )
    return fill_axis(with_axis_values, group_cols, axis, F.first("_occurring")).drop(
        "_occurring"
    )


def report_total(value: ColumnOrName, *partition_cols: str) -> Column:
    """Return the window sum of ``value`` over a small report, optionally per ``partition_cols``."""
    return F.sum(value).over(Window.partitionBy(*partition_cols))
