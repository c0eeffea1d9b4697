"""Sessionization of customer events into visits, split on inactivity gaps of more than 30 minutes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.shop import Shop, ShopData, exclude_guests
from tillwise.sources.workspace import cached
from tillwise.streaming.backfill import DEFAULT_BATCHES, backfill
from tillwise.streaming.job import StreamJob
from tillwise.streaming.sinks import (
    DatePartitionedTable,
    collect_distinct_dates,
    get_active_rows,
)

SESSION_GAP_MINUTES = 30
STAGE_FLAGS = {"viewed": "view", "carted": "cart", "purchased": "purchase"}

_SESSION_GAP = timedelta(minutes=SESSION_GAP_MINUTES)
_CHANGE_SCHEMA = """customer_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, events bigint,
    viewed boolean, carted boolean, purchased boolean, day date, change bigint"""


def stream_visit_funnel(
    spark: SparkSession,
    data: ShopData,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Return all customer visits, including open ones, with the funnel stages each one reached.

    Unlike a browser session, a visit ends after 30 minutes of inactivity; see :class:`VisitFunnel`.
    """
    return backfill(VisitFunnel(Shop.of(spark, data), out_dir), batches)


class VisitFunnel(StreamJob):
    """Maintains a change log of visits. A late event retracts the visits that it extends or merges.

    ``session_window`` would drop events behind its watermark and sort all of a customer's events in one
    task. Instead, events are pre-aggregated into one interval per customer and half-hour bucket, so even the
    busiest customer contributes at most 48 rows per day to the interval merge. Each visit is stored under
    every date it spans, so a batch reads only the dates within 30 minutes of its own events.
    """

    def __init__(self, shop: Shop, out_dir: str | None = None) -> None:
        super().__init__(shop, out_dir)
        self.changes = DatePartitionedTable(
            self.table("visit_changes", _CHANGE_SCHEMA), "day"
        )

    def prepare(self, logs: DataFrame) -> DataFrame:
        return exclude_guests(logs).select(
            "customer_id",
            F.col("event_time").alias("visit_start"),
            F.col("event_time").alias("visit_end"),
            F.lit(1).alias("events"),
            *[
                (F.col("event_type") == stage).alias(flag)
                for flag, stage in STAGE_FLAGS.items()
            ],
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            _merged(batch, _half_hour_bucket(F.col("visit_start")))
        ) as intervals:
            affected_dates = _explode_date_range(
                F.col("visit_start") - _SESSION_GAP, F.col("visit_end") + _SESSION_GAP
            )
            change_log = self.changes.on(
                collect_distinct_dates(
                    intervals.select(affected_dates.alias("day")), "day"
                ),
                before=batch_id,
            )
            existing_visits = (
                get_active_rows(change_log.join(intervals, "customer_id", "left_semi"))
                .drop("day")
                .distinct()
            )
            updated_visits = _merge_intervals(intervals.unionByName(existing_visits))
            self.changes.append_changes(
                _explode_visits_by_day(existing_visits),
                _explode_visits_by_day(updated_visits),
                batch_id,
            )

    def result(self) -> DataFrame:
        start_date_changes = self.changes.read().filter(
            F.col("day") == F.col("visit_start").cast("date")
        )
        visits = get_active_rows(start_date_changes).drop("day")
        return visits.withColumn(
            "direct_purchase", F.col("purchased") & ~F.col("carted")
        )


def _explode_date_range(start: Column, end: Column) -> Column:
    """Return a generator column that emits one row per date from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(start.cast("date"), end.cast("date")))


def _explode_visits_by_day(visits: DataFrame) -> DataFrame:
    return visits.withColumn(
        "day", _explode_date_range(F.col("visit_start"), F.col("visit_end"))
    )


def _half_hour_bucket(ts: Column) -> Column:
    """Return the timestamp's bucket index. A customer's events in one bucket always share a visit."""
    epoch_minutes = (
        F.unix_date(ts.cast("date")).cast("long") * 24 * 60
        + F.hour(ts) * 60
        + F.minute(ts)
    )
    return F.floor(epoch_minutes / SESSION_GAP_MINUTES)


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each customer's intervals that overlap or are separated by at most the session gap."""
    window = Window.partitionBy("customer_id").orderBy("visit_start")
    previous_max_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.col("visit_start") > previous_max_end + _SESSION_GAP
    return _merged(
        intervals.withColumn("opens_visit", is_new_visit),
        F.count_if("opens_visit").over(window),
    )


def _merged(intervals: DataFrame, group_key: Column) -> DataFrame:
    grouped = intervals.withColumn("group", group_key).groupBy("customer_id", "group")
    return grouped.agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("events").alias("events"),
        *[F.bool_or(flag).alias(flag) for flag in STAGE_FLAGS],
    ).drop("group")
