"""A table partitioned by key range, so operations on a few keys read and write only their partitions."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.stored import StoredTable

ROWS_PER_RANGE = 4_000_000
# New keys add partitions up to this multiple of the initial count, then wrap around to existing partitions.
GROWTH_HEADROOM = 16

_RANGE_COLUMN = "key_range"


class RangePartitionedTable:
    """A table partitioned on a non-null integer ``key``, using equal-width ranges fixed at creation."""

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self.stored = StoredTable(spark, path, split_by=_RANGE_COLUMN)
        self.key = key

    def create(self, rows: DataFrame, sized_like: DataFrame, **notes) -> None:
        """Create or replace the table with ``rows``, sizing the ranges by scanning the keys in ``sized_like``."""
        count, percentiles = sized_like.agg(
            F.count("*"), F.percentile_approx(self.key, [0.01, 0.99], 1000)
        ).first()
        low, high = percentiles or (0, 0)
        num_ranges = max(1, math.ceil(count / ROWS_PER_RANGE))
        layout = {
            "width": max(ROWS_PER_RANGE, min((high - low) // num_ranges, 2**62)),
            "ranges": num_ranges,
        }
        self.stored.write(
            _rebalance_by_range(rows.withColumn(_RANGE_COLUMN, self._range(layout))),
            layout=layout,
            **notes,
        )

    def read(self) -> DataFrame:
        return self.stored.read().drop(_RANGE_COLUMN)

    def read_near(self, lookup_keys: DataFrame) -> DataFrame:
        """Read all rows from the partitions that cover ``lookup_keys``."""
        return self.stored.read(parts=self._ranges_of(lookup_keys)).drop(_RANGE_COLUMN)

    def append(self, rows: DataFrame, **notes) -> None:
        self.stored.append(
            rows.withColumn(_RANGE_COLUMN, self._range()),
            arrange=_rebalance_by_range,
            **notes,
        )

    def update(
        self, changes: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that cover the keys in ``changes`` by applying ``transform`` to their rows."""
        affected_partitions = self._ranges_of(changes)
        rows = transform(
            self.stored.read(parts=affected_partitions).drop(_RANGE_COLUMN)
        )
        self.stored.write(
            _rebalance_by_range(rows.withColumn(_RANGE_COLUMN, self._range())),
            parts=affected_partitions,
        )

    def _ranges_of(self, rows: DataFrame) -> list[int]:
        return [row[0] for row in rows.select(self._range()).distinct().collect()]

    def _range(self, layout: dict[str, int] | None = None) -> Column:
        layout = layout or self.stored.version().notes["layout"]
        range_index = F.call_function("div", F.col(self.key), F.lit(layout["width"]))
        return F.pmod(range_index, F.lit(layout["ranges"] * GROWTH_HEADROOM))


def _rebalance_by_range(rows: DataFrame) -> DataFrame:
    """Rebalance to limit the files per range. Unlike repartition, the hint splits a skewed range across tasks."""
    return rows.hint("rebalance", _RANGE_COLUMN)
