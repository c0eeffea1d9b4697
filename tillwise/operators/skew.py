"""Skew-aware joins and per-key transformations.

A single shuffle by key can be reused by every deduplication, aggregation and join on that key, but it sends
all rows of a *hot* key to one task. Adaptive query execution (AQE) cannot split that task if it also
aggregates. Hot-key rows are therefore handled separately: they stay distributed across the cluster, use
partial aggregation like any ``groupBy``, and are joined by broadcasting the other side.

The remaining rows use a partition count that scales with the row count. AQE would size these partitions by
compressed bytes, but narrow rows take tens of times more space after repeated hashing and sorting.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.sizes import estimate_max_rows

# Fewer rows than a single scan task reads. A table this small cannot skew a stage, so it is not sampled.
FEW_ROWS = 500_000
MIN_HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 10_000
PROBED_SHARE = 0.001
ROWS_PER_TASK = 250_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, eq=False)
class KeySplit:
    """A DataFrame split into ``ordinary`` rows, partitioned by ``keys``, and optional ``hot`` rows.

    ``tasks`` is the partition count of the ordinary rows, or None to let Spark choose.
    """

    keys: list[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    is_hot: Column | None = None
    tasks: int | None = None

    def align(self, other: DataFrame) -> DataFrame:
        """Co-partition ``other`` with the ordinary rows so that a join does not reshuffle them."""
        return other.repartition(self.tasks, *self.keys) if self.tasks else other

    def transform(
        self, step: Transform, hot_step: Transform | None = None
    ) -> "KeySplit":
        """Apply a per-key transformation to both parts, using ``hot_step`` for the hot rows if given."""
        hot = None if self.hot is None else (hot_step or step)(self.hot)
        return replace(self, ordinary=step(self.ordinary), hot=hot)

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join all rows to ``other`` on the keys, using an inner, left, left_semi or left_anti join.

        ``other`` must have only a few rows per value of the first key. Together with the ``MAX_HOT_KEYS``
        limit, this bounds the size of the broadcast.
        """
        return self.transform(
            lambda ordinary: ordinary.join(self.align(other), self.keys, how),
            lambda hot: hot.join(
                F.broadcast(other.filter(self.is_hot)), self.keys, how
            ),
        ).rows()

    def join_distinct(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Deduplicate ``other`` by key, then :meth:`join` to it. Deduplication adds no extra shuffle."""
        return self.join(self.align(other).dropDuplicates(self.keys), how)

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def split_hot_keys(rows: DataFrame, *keys: str) -> KeySplit:
    """Split rows by whether their first key is hot. Pass a plain scan, as it is read up to three times."""
    row_count, hot_keys = _estimate_key_stats(rows, keys[0])
    tasks = _choose_partition_count(rows.sparkSession, row_count)
    partitioning = [tasks, *keys] if tasks else keys
    if not hot_keys:
        return KeySplit(list(keys), rows.repartition(*partitioning), tasks=tasks)
    is_hot = F.isnull(keys[0]) | F.col(keys[0]).isin(
        [F.lit(key) for key in hot_keys if key is not None]
    )
    return KeySplit(
        list(keys),
        rows.filter(~is_hot).repartition(*partitioning),
        rows.filter(is_hot),
        is_hot,
        tasks,
    )


def repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed partition count before an operation that multiplies rows.

    Without an explicit count, AQE coalesces partitions based on their size before the expansion.
    """
    return rows.repartition(_get_shuffle_partitions(rows.sparkSession), *keys)


def find_hot_keys(rows: DataFrame, key: str) -> list[object]:
    """Return the keys with more than ``MIN_HOT_KEY_ROWS`` rows and over ``1 / MAX_HOT_KEYS`` of all rows.

    Counts are estimated from a sample of the key column. They affect the execution strategy, never results.
    """
    return _estimate_key_stats(rows, key)[1]


def _estimate_key_stats(rows: DataFrame, key: str) -> tuple[float, list[object]]:
    """Return the estimated row count and the hot keys (see :func:`find_hot_keys`)."""
    if (max_rows := estimate_max_rows(rows)) < FEW_ROWS:
        return max_rows, []
    sample_threshold = MIN_HOT_KEY_ROWS * PROBED_SHARE
    sample = rows.select(key).sample(PROBED_SHARE, seed=0)
    counts = sample.rollup(key).agg(
        F.grouping(key).alias("_is_total"), F.count("*").alias("_rows")
    )
    frequent = counts.filter(F.col("_rows") > sample_threshold)
    top = frequent.orderBy(F.desc("_is_total"), F.desc("_rows")).take(MAX_HOT_KEYS + 1)
    # If the grand total was filtered out, it may still be nonzero, so use the threshold as an upper bound.
    sample_size = top[0]["_rows"] if top else sample_threshold
    return sample_size / PROBED_SHARE, [
        row[key] for row in top[1:] if row["_rows"] > sample_size / MAX_HOT_KEYS
    ]


def _choose_partition_count(spark: SparkSession, count: float) -> int | None:
    """Return a partition count targeting ``ROWS_PER_TASK`` rows each, or None if one per core is enough.

    The result is never below the session's shuffle partition count, since wide rows may need that many.
    """
    required = math.ceil(count / ROWS_PER_TASK)
    shuffle_partitions = _get_shuffle_partitions(spark)
    if required <= min(spark.sparkContext.defaultParallelism, shuffle_partitions):
        return None
    return max(required, shuffle_partitions)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
