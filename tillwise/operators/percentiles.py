"""Exact interpolated percentiles without collecting the values in one task.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory and interpolates in
doubles. Here the values are ranked first, so a percentile is a plain aggregate that selects the two
values around its position and interpolates in decimals.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, column
from tillwise.functions.ratios import integer_divide
from tillwise.sources.workspace import materialize

BLOCK_BITS = 16


def percentile(value_col: ColumnOrName, percent: int) -> Column:
    """Return an aggregate for the value at position ``1 + percent / 100 * (n - 1)`` of n sorted values.

    The result is null for empty input. Requires ascending ``position`` and ``population`` columns from
    ``with_position``, ``rank_measures`` or :func:`build_histogram`.
    """
    position_x100 = _percentile_position_x100(percent)
    floor_position = _percentile_floor_position(percent)
    lower = F.max(F.when(F.col("position") <= floor_position, column(value_col)))
    upper = F.max(F.when(F.col("position") <= floor_position + 1, column(value_col)))
    fraction = F.max(position_x100 % 100).cast("decimal(2,0)") * F.lit(Decimal("0.01"))
    return lower + (upper - lower) * fraction


def build_histogram(
    df: DataFrame, value_col: str, weight: ColumnOrName, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per value with its ``observations``, starting ``position`` and group ``population``.

    Intended for low-cardinality values, such as days within a period, which need no distributed sort.
    """
    value_counts = df.groupBy(*within, value_col).agg(
        F.sum(weight).alias("observations")
    )
    window = Window.partitionBy(*within)
    return value_counts.filter(F.col("observations") > 0).withColumns(
        {
            "position": F.sum("observations").over(window.orderBy(value_col))
            - F.col("observations")
            + 1,
            "population": F.sum("observations").over(window),
        }
    )


def compute_percentile_edges(
    ranked: DataFrame, percents: Sequence[int]
) -> dict[str, list[Decimal]]:
    """Return the percentiles of each measure in the output of ``rank_measures``; empty if it has no rows."""
    edges = ranked.groupBy("measure").agg(
        F.array(*[percentile("value", percent) for percent in percents])
    )
    return dict(edges.collect())


def percentile_per_group(
    df: DataFrame, group_col: str, value_col: str, percent: int
) -> DataFrame:
    """Compute the ``percentile`` of an integer column per group, for any number of groups.

    A skewed group can hold a large share of all distinct values. Values are therefore bucketed into a
    histogram first, and only the one or two buckets containing the percentile are sorted.
    """
    value_counts = materialize(df.groupBy(group_col, value_col).count())
    bucketed = value_counts.withColumn("block", F.shiftright(value_col, BLOCK_BITS))
    start = F.col("position")
    floor_position = _percentile_floor_position(percent)
    histogram = build_histogram(bucketed, "block", "count", [group_col])
    target_buckets = histogram.filter(
        (start <= floor_position + 1) & (start + F.col("observations") > floor_position)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col, "block").orderBy(value_col)
    )
    position = start + cumulative_count - F.col("count")
    ranked = bucketed.join(target_buckets, [group_col, "block"]).withColumn(
        "position", position
    )
    return ranked.groupBy(group_col).agg(
        percentile(value_col, percent).alias("percentile")
    )


def _percentile_position_x100(percent: int) -> Column:
    return (F.col("population") - 1) * percent + 100


def _percentile_floor_position(percent: int) -> Column:
    """Return the position of the last value at or before the percentile."""
    return integer_divide(_percentile_position_x100(percent), F.lit(100))
