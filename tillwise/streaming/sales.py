"""Streaming sales metrics: sliding four-week revenue and reconciliation of web orders with purchase events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.clock import week_start
from tillwise.functions.columns import total
from tillwise.functions.money import MONEY_TYPE
from tillwise.functions.ratios import ratio
from tillwise.ledger import (
    filter_headers_by_period,
    net_sale_date,
    has_price,
    priced_lines,
)
from tillwise.operators.joins import semi_join
from tillwise.operators.skew import split_hot_keys
from tillwise.operators.stacking import union_tables
from tillwise.shop import Shop, ShopData, exclude_guests
from tillwise.sources.keyed import RangePartitionedTable
from tillwise.sources.schemas import ORDER_ITEMS, ORDERS, WEB_LOGS
from tillwise.sources.workspace import cached, materialize
from tillwise.streaming.backfill import DEFAULT_BATCHES, backfill
from tillwise.streaming.inputs import InputFiles
from tillwise.streaming.job import StreamJob
from tillwise.streaming.sinks import (
    DatePartitionedTable,
    add_to_totals,
    collect_distinct_dates,
    upsert_rows,
)

WINDOW_WEEKS = 4

_LINE_COLUMNS = ("order_item_id", "line_amount")
_MATCH_RECORD_SCHEMA = (
    "customer_id bigint, order_date date, logged boolean, order_id bigint"
)


def stream_four_week_revenue(
    spark: SparkSession,
    data: ShopData,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Compute net revenue over four-week windows starting every Monday, updated as order lines arrive.

    Returns one row per window. Four full weeks smooth out day-of-week and payday effects; see
    :class:`FourWeekRevenue`.
    """
    return backfill(FourWeekRevenue(Shop.of(spark, data), out_dir), batches)


def stream_order_log_match(
    spark: SparkSession,
    data: ShopData,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Count each day's net web orders that match a purchase event on customer and date.

    A drop in ``match_rate`` indicates broken tracking; see :class:`OrderLogMatch`.
    """
    return backfill(OrderLogMatch(Shop.of(spark, data), out_dir), batches)


class FourWeekRevenue(StreamJob):
    """Joins incoming order lines to order headers and adds each new net sale line to its four windows.

    The order date lookup is range-partitioned by ``order_id``, so a batch reads only the ranges it needs.
    Unmatched lines are stored in ``parked`` and included in the result as soon as their header arrives.
    """

    sources = (ORDER_ITEMS,)

    def __init__(self, shop: Shop, out_dir: str | None = None) -> None:
        super().__init__(shop, out_dir)
        lines_table = self.table(
            "lines", f"order_item_id bigint, line_amount {MONEY_TYPE}, day date"
        )
        self.lines = DatePartitionedTable(lines_table, "day")
        self.parked = self.table(
            "parked", f"order_item_id bigint, line_amount {MONEY_TYPE}, order_id bigint"
        )
        self.order_days = RangePartitionedTable(
            shop.spark, f"{self.out_dir}/order_days", "order_id"
        )
        self.windows = self.table(
            "windows", f"window_start date, lines bigint, net_revenue {MONEY_TYPE}"
        )

    def prepare(self, order_items: DataFrame) -> DataFrame:
        return order_items.filter(has_price())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._take_new_headers()
        headers = self.order_days.read_near(batch).withColumn("has_header", F.lit(True))
        joined = (
            split_hot_keys(batch, "order_id")
            .transform(priced_lines)
            .join(headers, "left")
        )
        with cached(
            joined.select(*_LINE_COLUMNS, "order_id", "day", "has_header")
        ) as lines:
            self.parked.append(
                lines.filter(F.isnull("has_header")).select(*_LINE_COLUMNS, "order_id"),
                batch_id,
            )
            net_lines = lines.select(*_LINE_COLUMNS, "day").dropna()
            new_lines = self.lines.append_unseen(net_lines, ["order_item_id"], batch_id)
        add_to_totals(
            self.windows,
            _compute_window_increments(new_lines),
            "window_start",
            batch_id,
        )

    def result(self) -> DataFrame:
        self._order_files()
        by_window = (
            self.windows.read()
            .unionByName(_compute_window_increments(self._unparked()))
            .groupBy("window_start")
        )
        return by_window.agg(
            F.date_add("window_start", 7 * WINDOW_WEEKS - 1).alias("window_end"),
            F.sum("lines").alias("lines"),
            F.sum("net_revenue").cast("double").alias("net_revenue"),
            ratio(F.sum("net_revenue"), F.lit(WINDOW_WEEKS)).alias("weekly_average"),
        )

    def _unparked(self) -> DataFrame:
        """Return previously unmatched lines that are now net sales, excluding duplicates of counted lines."""
        next_batch_id = self.windows.version().number + 1
        pending_lines = self.parked.read(before=next_batch_id)
        order_dates = (
            self._days(semi_join(self.shop.raw(ORDERS), pending_lines, "order_id"))
            .dropna()
            .distinct()
        )
        matched_lines = materialize(
            pending_lines.join(order_dates, "order_id").select(*_LINE_COLUMNS, "day")
        )
        return self.lines.unseen(matched_lines, ["order_item_id"], next_batch_id)

    def _take_new_headers(self) -> None:
        inputs, new_paths = self._order_files()
        if not self.order_days.stored.exists():
            orders = self.shop.raw(ORDERS)
            self.order_days.create(
                self._days(orders).distinct(), sized_like=orders, files=inputs.listing
            )
        elif new_paths:
            self.order_days.append(
                self._days(inputs.read(new_paths)).distinct(), files=inputs.listing
            )

    def _order_files(self) -> tuple[InputFiles, list[str]]:
        """Return the orders file listing and its new paths. Raises if an ingested file has changed."""
        inputs = InputFiles.of(self.shop, ORDERS)
        return inputs, inputs.new_since(self.order_days.stored)

    def _days(self, orders: DataFrame) -> DataFrame:
        return orders.select("order_id", net_sale_date(self.shop.period).alias("day"))


class OrderLogMatch(StreamJob):
    """Stores orders and purchase events in one table and recomputes counts for the dates a batch affects.

    A stream-stream outer join would need a watermark and could not update an order emitted as unmatched.
    """

    sources = (ORDERS, WEB_LOGS)

    def __init__(self, shop: Shop, out_dir: str | None = None) -> None:
        super().__init__(shop, out_dir)
        self.sightings = DatePartitionedTable(
            self.table("sightings", _MATCH_RECORD_SCHEMA), "order_date"
        )
        self.days = self.table(
            "days", "order_date date, orders bigint, matched_orders bigint"
        )

    def prepare(self, orders: DataFrame, logs: DataFrame) -> DataFrame:
        """Union net web orders with purchase events, which are marked ``logged`` and given ``order_id`` 0."""
        headers = filter_headers_by_period(orders, self.shop.period)
        web_orders = headers.filter(F.col("is_net") & (F.col("channel") == "web"))
        combined = exclude_guests(
            union_tables([web_orders, logs.filter(F.col("event_type") == "purchase")])
        )
        order_date = F.to_date(F.coalesce("order_time", "event_time"))
        return combined.select(
            "customer_id",
            order_date.alias("order_date"),
            F.isnull("order_id").alias("logged"),
            F.zeroifnull("order_id").alias("order_id"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        affected_dates = collect_distinct_dates(
            self.sightings.append_unseen(batch, batch.columns, batch_id), "order_date"
        )
        daily_counts = (
            self.sightings.on(affected_dates, before=batch_id + 1)
            .groupBy("order_date", "customer_id")
            .agg(
                F.count_if(~F.col("logged")).alias("orders"),
                F.bool_or("logged").alias("logged"),
            )
            .groupBy("order_date")
            .agg(
                total("orders").alias("orders"),
                total("orders", F.col("logged")).alias("matched_orders"),
            )
        )
        upsert_rows(
            self.days, daily_counts.filter(F.col("orders") > 0), "order_date", batch_id
        )

    def result(self) -> DataFrame:
        return self.days.read().withColumns(
            {
                "unmatched_orders": F.col("orders") - F.col("matched_orders"),
                "match_rate": ratio("matched_orders", "orders"),
            }
        )


def _compute_window_increments(lines: DataFrame) -> DataFrame:
    """Aggregate order lines by week and emit each week's totals for every sliding window containing it."""
    weekly_totals = lines.groupBy(week_start("day").alias("week")).agg(
        F.count("*").alias("lines"), F.sum("line_amount").alias("net_revenue")
    )
    window_starts = F.array(
        *[F.date_sub("week", 7 * weeks_back) for weeks_back in range(WINDOW_WEEKS)]
    )
    return weekly_totals.select(
        F.explode(window_starts).alias("window_start"), "lines", "net_revenue"
    )
