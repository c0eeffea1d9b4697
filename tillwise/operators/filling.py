"""Forward fill and backward fill within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.skew import KeySplit
from tillwise.sources.workspace import materialize

_FILL_DIRECTIONS = {"previous": F.asc, "next": F.desc}


def with_nearest_non_null(
    groups: KeySplit, value_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``next``: the forward fill and backward fill of ``value_col`` within each group.

    Both include the current row. The keys must not be null, and ``order_by`` must end in a unique column.
    """
    keys = groups.keys

    def fill_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return df.withColumns(
            {
                direction: _nearest_non_null(direction, value_col, group_cols, order_by)
                for direction in _FILL_DIRECTIONS
            }
        )

    def fill_hot_groups(df: DataFrame) -> DataFrame:
        """Range-partition hot groups, fill each partition, then propagate values across partition boundaries.

        The broadcast table has at most one row per shuffle partition plus one per hot key.
        """
        partitioned = df.repartitionByRange(*keys, *order_by)
        with_block_id = materialize(
            partitioned.withColumn("_block", F.spark_partition_id())
        )
        block_keys = [*keys, "_block"]
        non_null_entry = F.when(F.isnotnull(value_col), F.struct(*order_by, value_col))
        boundary_values = with_block_id.groupBy(block_keys).agg(
            F.max(non_null_entry)[value_col].alias("previous"),
            F.min(non_null_entry)[value_col].alias("next"),
        )
        fallback_values = boundary_values.select(
            *block_keys,
            *[
                _nearest_non_null(
                    direction, direction, keys, ["_block"], distance=1
                ).alias(f"_{direction}")
                for direction in _FILL_DIRECTIONS
            ],
        )
        joined = fill_groups(with_block_id, block_keys).join(
            F.broadcast(fallback_values), block_keys
        )
        return joined.select(
            *df.columns,
            *[
                F.coalesce(direction, f"_{direction}").alias(direction)
                for direction in _FILL_DIRECTIONS
            ],
        )

    return groups.transform(lambda df: fill_groups(df, keys), fill_hot_groups).rows()


def _nearest_non_null(
    direction: str,
    value_col: str,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    distance: int = 0,
) -> Column:
    """Return the nearest non-null value at least ``distance`` rows away in the given direction.

    Backward fill uses a running frame in reverse order, as an unbounded following frame takes quadratic time.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        *map(_FILL_DIRECTIONS[direction], order_by)
    )
    return F.last(value_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -distance)
    )
