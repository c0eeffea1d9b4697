"""Streaming engagement metrics: daily active customers and product interest scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.checks import check, log_metrics
from tillwise.functions.clock import shop_time
from tillwise.operators.stacking import count_occurrences
from tillwise.plans.engagement import InterestScore, daily_active_customers
from tillwise.shop import Shop, ShopData, with_event_date, exclude_guests
from tillwise.sources.schemas import FUNNEL_STAGES
from tillwise.sources.workspace import cached
from tillwise.streaming.arrivals import EVENT_SCHEMA, ArrivalTracker
from tillwise.streaming.backfill import DEFAULT_BATCHES, backfill
from tillwise.streaming.job import StreamJob
from tillwise.streaming.sinks import DatePartitionedTable, add_to_totals, upsert_rows

GRACE_DAYS = 7


def stream_daily_active_customers(
    spark: SparkSession,
    data: ShopData,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Compute exact daily active customer counts incrementally and reconcile them against the full log.

    Returns one row per day. Late events still count toward their event date; see :class:`DailyActiveCustomers`.
    """
    shop = Shop.of(spark, data)
    streamed = backfill(DailyActiveCustomers(shop, out_dir), batches)
    comparison = count_occurrences(
        streamed=streamed, whole_log=daily_active_customers(spark, shop)
    )
    mismatches = comparison.filter(F.col("streamed") != F.col("whole_log"))
    check(
        mismatches.isEmpty(),
        "the streamed active customers differ from a count over the whole log",
    )
    return streamed


def stream_settled_active_customers(
    spark: SparkSession,
    data: ShopData,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Publish each day's active customer count once its ``grace_days`` for late events have elapsed.

    Returns one row per finalized day, for counts that must not change; see :class:`FinalizedActiveCustomers`.
    Events that arrive after the grace period are stored separately, and their count is logged.
    """
    job = FinalizedActiveCustomers(Shop.of(spark, data), out_dir, grace_days)
    finalized_counts = backfill(job, batches)
    log_metrics(
        "settled active customers", dropped_events=job.dropped_events.read().count()
    )
    return finalized_counts


def stream_interest_scores(
    spark: SparkSession,
    data: ShopData,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update a stored table of event counts and interest scores per product.

    Returns one row per product, so that a site can feature trending products; see :class:`InterestScores`.
    """
    return backfill(InterestScores(Shop.of(spark, data), out_dir), batches)


class DailyActiveCustomers(StreamJob):
    """Count distinct customers per day, incrementing the count for each new (customer, date) pair."""

    def __init__(self, shop: Shop, out_dir: str | None = None) -> None:
        super().__init__(shop, out_dir)
        customer_days_table = self.table(
            "customer_days", "customer_id bigint, event_date date"
        )
        self.customer_days = DatePartitionedTable(customer_days_table, "event_date")
        self.counts = self.table("counts", "event_date date, active_customers bigint")

    def prepare(self, logs: DataFrame) -> DataFrame:
        return with_event_date(exclude_guests(logs)).select("customer_id", "event_date")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_customer_days = self.customer_days.append_unseen(
            batch, batch.columns, batch_id
        )
        increments = new_customer_days.groupBy("event_date").agg(
            F.count("*").alias("active_customers")
        )
        add_to_totals(self.counts, increments, "event_date", batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class FinalizedActiveCustomers(DailyActiveCustomers):
    """A variant of :class:`DailyActiveCustomers` for consumers that need counts that are never revised.

    A day is finalized when the first event dated more than ``grace_days`` after it arrives. Later arrivals for
    that day are excluded and stored in ``dropped_events``. Results do not depend on batch boundaries.
    """

    needs_arrival_order = True

    def __init__(
        self, shop: Shop, out_dir: str | None = None, grace_days: int = GRACE_DAYS
    ) -> None:
        super().__init__(shop, out_dir)
        self.grace_days = grace_days
        self.arrivals = ArrivalTracker(self)
        self.dropped_events = self.table("dropped_events", EVENT_SCHEMA)

    def prepare(self, logs: DataFrame) -> DataFrame:
        return with_event_date(logs)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_too_late = self._is_closed(F.col("latest"))
        with cached(self.arrivals.first_sightings(batch, batch_id)) as events:
            self.dropped_events.append(
                events.filter(is_too_late).drop("latest"), batch_id
            )
            super().store(super().prepare(events.filter(~is_too_late)), batch_id)

    def result(self) -> DataFrame:
        max_time = self.arrivals.time_after(self.counts.version().number)
        return (
            self.counts.read().filter(self._is_closed(shop_time(max_time)))
            if max_time
            else self.counts.read()
        )

    def _is_closed(self, max_time: Column) -> Column:
        return F.datediff(max_time.cast("date"), "event_date") > self.grace_days


class InterestScores(StreamJob):
    """Aggregate interest scores over a stream. State is one row per product, so no watermark is needed."""

    output_mode = "update"
    uses_state_store = True

    def __init__(self, shop: Shop, out_dir: str | None = None) -> None:
        super().__init__(shop, out_dir)
        self.scores = self.table(
            "scores",
            "product_id bigint, views bigint, carts bigint, purchases bigint, score double",
        )

    def prepare(self, logs: DataFrame) -> DataFrame:
        by_product = logs.filter(F.col("product_id").isNotNull()).groupBy("product_id")
        return by_product.agg(
            *[
                F.count_if(F.col("event_type") == stage).alias(f"{stage}s")
                for stage in FUNNEL_STAGES
            ],
            InterestScore(self.shop.period.last_month.month)
            .aggregate()
            .cast("double")
            .alias("score"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        upsert_rows(self.scores, batch, "product_id", batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()
