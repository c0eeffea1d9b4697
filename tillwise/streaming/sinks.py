"""Sinks that apply each micro-batch to a versioned table exactly once.

Rows can arrive arbitrarily late, so state must never be evicted by a watermark. State that grows with
the data is therefore kept in date-partitioned tables instead of the state store, and each batch reads
only the dates it affects.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.clock import month_start
from tillwise.operators.aggregates import get_latest_versions
from tillwise.sources.stored import StoredTable


class DatePartitionedTable:
    """An append-only table queried by the date column named by ``day``.

    Unless the underlying table is already partitioned by that column, it is partitioned by month and sorted
    by date, so that date filters benefit from partition pruning and row group skipping.
    """

    def __init__(self, table: StoredTable, day: str) -> None:
        self.by_month = table.split_by != day
        monthly_table = replace(
            table, schema=f"{table.schema}, month date", split_by="month"
        )
        self.stored = monthly_table if self.by_month else table
        self.day = day

    def read(self) -> DataFrame:
        return self.stored.read().drop("month")

    def on(self, dates: Collection[date], before: int) -> DataFrame:
        """Read the rows for the given dates from batches with an ID less than ``before``."""
        partitions = {day.replace(day=1) for day in dates} if self.by_month else dates
        return (
            self.stored.read(before, partitions)
            .filter(F.col(self.day).isin(set(dates)))
            .drop("month")
        )

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        output_rows = (
            rows.withColumn("month", month_start(self.day)) if self.by_month else rows
        )
        return self.stored.append(output_rows, batch_id, self._arrange).drop("month")

    def unseen(self, rows: DataFrame, keys: Sequence[str], batch_id: int) -> DataFrame:
        """Deduplicate rows on ``keys`` and exclude keys written by earlier batches.

        Keys must be non-null, and rows with equal keys must be exact duplicates so that they share a date.
        The scan of existing rows is limited to the batch's dates and the min/max range of its first key.
        """
        deduplicated = rows.dropDuplicates(list(keys))
        if batch_id == 0:
            return deduplicated
        key_ranges = rows.groupBy(self.day).agg(
            F.min(keys[0]).alias("low"), F.max(keys[0]).alias("high")
        )
        dates, min_key, max_key = key_ranges.agg(
            F.collect_list(self.day), F.min("low"), F.max("high")
        ).first()
        existing = self.on(dates, before=batch_id).filter(
            F.col(keys[0]).between(min_key, max_key)
        )
        return deduplicated.join(existing, list(keys), "left_anti").select(rows.columns)

    def append_unseen(
        self, rows: DataFrame, keys: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Append and return the new, deduplicated rows; see :meth:`unseen`."""
        return self.append(self.unseen(rows, keys, batch_id), batch_id)

    def append_changes(
        self, before: DataFrame, after: DataFrame, batch_id: int
    ) -> None:
        """Append the diff from ``before`` to ``after``: ``change`` is 1 for inserts, -1 for retractions."""
        changes = after.withColumn("change", F.lit(1)).unionByName(
            before.withColumn("change", F.lit(-1))
        )
        self.append(_compute_net_changes(changes), batch_id)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort by date to limit the number of files per date.

        Unlike ``repartition``, the rebalance hint splits a skewed date across multiple tasks.
        """
        return rows.hint("rebalance", self.day).sortWithinPartitions(
            self.stored.split_by, self.day
        )


def get_active_rows(changes: DataFrame) -> DataFrame:
    """Return the rows of a change log that were inserted and have not been retracted."""
    return _compute_net_changes(changes).drop("change")


def collect_distinct_dates(rows: DataFrame, column: str) -> set[date]:
    """Collect a date column's distinct values to the driver, which is safe as dates have low cardinality."""
    return {row[column] for row in rows.select(column).distinct().collect()}


def add_to_totals(
    table: StoredTable, increments: DataFrame, key: str, batch_id: int
) -> None:
    """Add the batch's increments to a small table of running totals per key."""
    sums = [F.sum(name).alias(name) for name in increments.columns if name != key]
    table.write(
        increments.unionByName(table.read(before=batch_id)).groupBy(key).agg(*sums),
        batch_id,
    )


def upsert_rows(
    table: StoredTable, updates: DataFrame, key: str, batch_id: int
) -> None:
    """Upsert rows into a small table by ``key``."""
    versions = updates.withColumn("_is_new", F.lit(True)).unionByName(
        table.read(before=batch_id).withColumn("_is_new", F.lit(False))
    )
    table.write(get_latest_versions(versions, key, "_is_new").drop("_is_new"), batch_id)


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    net_changes = changes.groupBy(changes.drop("change").columns).agg(
        F.sum("change").alias("change")
    )
    return net_changes.filter(F.col("change") != 0)
