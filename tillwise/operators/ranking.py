"""Row numbering and ranking for large DataFrames and small aggregated reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName
from tillwise.sources.workspace import materialize


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` in the given order and its group's row count as ``population``.

    A ``row_number`` window would shuffle a whole group to one task. Instead, this runs a distributed sort,
    numbers each partition independently and adds the row counts of earlier partitions as an offset. End
    ``order_by`` with a unique column to break ties and let equal values span partitions.

    ``within`` lists low-cardinality grouping columns, such as measure or month; numbering restarts per group.
    The broadcast table of offsets has at most one row per shuffle partition plus one per group.
    """
    numbered = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_block": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    window = Window.partitionBy(*within)
    partition_stats = numbered.groupBy("_block", *within).agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last_serial")
    )
    offsets = partition_stats.select(
        "_block",
        *within,
        (F.sum("_rows").over(window.orderBy("_block")) - F.col("_last_serial")).alias(
            "_offset"
        ),
        F.sum("_rows").over(window).alias("population"),
    )
    return numbered.join(F.broadcast(offsets), ["_block", *within]).select(
        *df.columns,
        (F.col("_serial") + F.col("_offset")).alias("position"),
        "population",
    )


def rank_measures(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Rank the rows by several measures in one ascending sort, breaking ties by ``key``.

    Returns one row per key and ``measure`` with its ``value``, ``position`` and ``population``.
    """
    return with_position(
        df.unpivot(key, list(measures), "measure", "value"), ["value", key], ["measure"]
    )


def get_top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def is_first(*order_by: ColumnOrName) -> Column:
    """Flag the first row in the given order. For small reports only, as the window is unpartitioned."""
    return F.row_number().over(Window.orderBy(*order_by)) == 1


def average_rank(order_by: ColumnOrName) -> Column:
    """Return the 1-based rank, averaged over ties. For small reports only, as the window is unpartitioned."""
    window = Window.orderBy(order_by)
    return (F.rank().over(window) + F.count("*").over(window)) / 2
