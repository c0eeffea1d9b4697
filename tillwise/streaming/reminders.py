"""Abandoned cart reminders."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.clock import shop_time
from tillwise.functions.columns import is_true
from tillwise.operators.joins import skew_join
from tillwise.shop import Shop, ShopData, with_event_date, exclude_guests
from tillwise.streaming.backfill import DEFAULT_BATCHES, backfill
from tillwise.streaming.job import StreamJob
from tillwise.streaming.sinks import (
    DatePartitionedTable,
    collect_distinct_dates,
    get_active_rows,
)

_ONE_DAY = timedelta(days=1)
_ID_COLUMNS_DDL = "log_id bigint, customer_id bigint, product_id bigint"
_EVENT_SCHEMA = (
    f"{_ID_COLUMNS_DDL}, event_time timestamp_ntz, event_type string, event_date date"
)
_NOTICE_SCHEMA = f"{_ID_COLUMNS_DDL}, cart_time timestamp_ntz, remind_at timestamp_ntz, event_date date, change bigint"


def stream_cart_reminders(
    spark: SparkSession,
    data: ShopData,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Generate a reminder for each cart event whose customer makes no purchase in the next 24 hours.

    Returns one row per active reminder. A late-arriving purchase retracts it; see :class:`CartReminders`.
    """
    return backfill(CartReminders(Shop.of(spark, data), out_dir), batches)


class CartReminders(StreamJob):
    """Writes a change log to ``notices``: ``change`` is 1 when a reminder is due and -1 when it is retracted.

    The current time is the maximum event time seen. Each batch re-evaluates only the carts it can affect:
    those from the same day as its cart and purchase events or the day before, and those still pending.
    """

    def __init__(self, shop: Shop, out_dir: str | None = None) -> None:
        super().__init__(shop, out_dir)
        self.clock = self.table("clock", "event_time timestamp_ntz")
        self.events = DatePartitionedTable(
            self.table("events", _EVENT_SCHEMA), "event_date"
        )
        self.notices = DatePartitionedTable(
            self.table("notices", _NOTICE_SCHEMA), "event_date"
        )

    def prepare(self, logs: DataFrame) -> DataFrame:
        return with_event_date(logs).drop("session_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        previous_clock = self.clock.read(before=batch_id)
        event_times = batch.select("event_time").unionByName(previous_clock)
        as_of = _get_max_event_time(
            self.clock.write(
                event_times.agg(F.max("event_time").alias("event_time")), batch_id
            )
        )
        relevant_events = exclude_guests(batch).filter(
            F.col("event_type").isin("cart", "purchase")
        )
        affected_dates = collect_distinct_dates(
            self.events.append_unseen(relevant_events, ["log_id"], batch_id),
            "event_date",
        )
        if previous_max_time := _get_max_event_time(previous_clock):
            affected_dates.add(previous_max_time.date())
        if cart_dates := affected_dates | {day - _ONE_DAY for day in affected_dates}:
            events = self.events.on(
                cart_dates | {day + _ONE_DAY for day in cart_dates}, before=batch_id + 1
            )
            active_reminders = get_active_rows(
                self.notices.on(cart_dates, before=batch_id)
            )
            self.notices.append_changes(
                active_reminders,
                _get_due_reminders(events, cart_dates, as_of),
                batch_id,
            )

    def result(self) -> DataFrame:
        return get_active_rows(self.notices.read()).drop("event_date")


def _get_max_event_time(clock: DataFrame) -> datetime | None:
    row = clock.first()
    return row and row.event_time


def _get_due_reminders(
    events: DataFrame, cart_dates: set[date], as_of: datetime
) -> DataFrame:
    """Return the reminders due at ``as_of`` for cart events on the given dates.

    The 24 hours after a cart event span the rest of that day and the start of the next. Only the last
    purchase of that day and the first of the next matter, which avoids joining carts to every purchase.
    """
    event_time = F.col("event_time")
    event_type = F.col("event_type")
    event_date = F.col("event_date")
    remind_at = event_time + _ONE_DAY
    carts = events.filter(
        (event_type == "cart")
        & event_date.isin(cart_dates)
        & (remind_at < shop_time(as_of))
    )
    purchases = events.filter(event_type == "purchase")
    purchase_bounds = (
        purchases.withColumn("days_ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            "customer_id", F.date_sub(event_date, "days_ahead").alias("event_date")
        )
        .agg(
            F.max(F.when(F.col("days_ahead") == 0, event_time)).alias("last_that_day"),
            F.min(F.when(F.col("days_ahead") == 1, event_time)).alias("first_next_day"),
        )
    )
    has_purchase = is_true(
        (F.col("last_that_day") >= event_time) | (F.col("first_next_day") <= remind_at)
    )
    abandoned_carts = skew_join(
        carts, purchase_bounds, ["customer_id", "event_date"], "left"
    ).filter(~has_purchase)
    return abandoned_carts.select(
        "log_id",
        "customer_id",
        "product_id",
        event_time.alias("cart_time"),
        remind_at.alias("remind_at"),
        event_date,
    )
