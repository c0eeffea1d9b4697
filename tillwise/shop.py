"""One shop's data for one reporting period: the raw tables and the cleaned views that reports share."""

import os
from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import ledger
from tillwise.functions.clock import elapsed_days, shop_time
from tillwise.functions.demographics import age_in_year, normalize_gender
from tillwise.functions.text import parse_price, trim_whitespace
from tillwise.operators.aggregates import min_struct
from tillwise.operators.baskets import build_baskets
from tillwise.operators.joins import lookup_join
from tillwise.operators.skew import KeySplit, split_hot_keys
from tillwise.period import FIRST_HALF_2024, Period
from tillwise.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    WEB_LOGS,
    Source,
)
from tillwise.sources.tables import resolve_source_path, read_source
from tillwise.sources.workspace import materialize

BASKET_ATTRIBUTES = ("customer_id", "month")


@dataclass(frozen=True, eq=False)
class Shop:
    """A shop's raw table locations and reporting period.

    Tables are looked up by name in ``tables``, as a path or a DataFrame, falling back to ``data_dir``.
    The sales views clean the raw tables on every use. To run many reports, see :meth:`cleaned_once`.
    """

    spark: SparkSession
    data_dir: str | None = None
    tables: Mapping[str, str | os.PathLike | DataFrame] = field(default_factory=dict)
    period: Period = FIRST_HALF_2024

    @staticmethod
    def of(spark: SparkSession, data: "ShopData") -> "Shop":
        """Return ``data`` if it is already a shop; otherwise create one that reads from that directory."""
        return data if isinstance(data, Shop) else Shop(spark, os.fspath(data))

    def with_sales(self, orders: DataFrame, items: DataFrame) -> "Shop":
        """Return a copy with the raw order headers and lines replaced. Any precomputed ledger is dropped."""
        tables = {**self.tables, ORDERS.name: orders, ORDER_ITEMS.name: items}
        return Shop(self.spark, self.data_dir, tables, self.period)

    def with_ledger(self, lines: DataFrame) -> "LedgerShop":
        """Return a copy whose sales views read from a precomputed ledger, skipping the cleaning steps."""
        return LedgerShop(
            self.spark, self.data_dir, self.tables, self.period, ledger=lines
        )

    def cleaned_once(self) -> "LedgerShop":
        """Return a copy with the ledger and order totals eagerly materialized to scratch tables."""
        return self.with_ledger(materialize(self.lines(net=False))).cleaned_once()

    def location(self, source: Source) -> str | DataFrame:
        """Return the path of a raw table, or the DataFrame supplied for it."""
        if source.name in self.tables:
            table = self.tables[source.name]
            return table if isinstance(table, DataFrame) else os.fspath(table)
        if self.data_dir is None:
            raise ValueError(
                f"the shop has neither a table {source.name} nor a data folder"
            )
        return resolve_source_path(self.spark, self.data_dir, source)

    def raw(self, source: Source) -> DataFrame:
        """Return a raw table, including duplicates and invalid rows."""
        location = self.location(source)
        return (
            location
            if isinstance(location, DataFrame)
            else read_source(self.spark, location, source)
        )

    def events(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return web log events in ``[start, end)``, including duplicates, with an ``event_date`` column.

        If the log is partitioned by ``event_date``, only the partitions in that range are read.
        """

        def in_date_range(column: str, to_bound: Callable[[date], Column]) -> Column:
            start_filter = F.col(column) >= to_bound(start) if start else F.lit(True)
            return (
                start_filter & (F.col(column) < to_bound(end)) if end else start_filter
            )

        logs = self.location(WEB_LOGS)
        if not isinstance(logs, DataFrame):
            partition_filters = {"event_date": in_date_range("event_date", F.lit)}
            logs = read_source(self.spark, logs, WEB_LOGS, folders=partition_filters)
        return with_event_date(logs.filter(in_date_range("event_time", shop_time)))

    def shared(self, compute: Callable[..., DataFrame], *args: Hashable) -> DataFrame:
        """Return ``compute(shop, *args)``, a table shared by several reports. A review computes it once."""
        return compute(self, *args)

    def customers(self) -> DataFrame:
        """Return one row per registered customer, with ``age`` and a normalized ``gender``."""
        age = age_in_year(self.period.last_day.year, "birth_date")
        cleaned = self.raw(CUSTOMERS).withColumns(
            {"age": age, "gender": normalize_gender("gender")}
        )
        return cleaned.dropDuplicates(["customer_id"])

    def products(self) -> DataFrame:
        """Return the deduplicated product master, with a trimmed ``category`` and numeric ``list_price``."""
        return clean_products(self.raw(PRODUCTS).dropDuplicates(["product_id"]))

    def with_product(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Join the given product master columns onto order lines. Unmatched products get nulls."""
        master = clean_products(self.raw(PRODUCTS)).select("product_id", *columns)
        return lookup_join(lines, master, "product_id")

    def headers(self, *, net: bool) -> DataFrame:
        """Return the period's deduplicated headers, with or without lines; only net orders if ``net``."""
        return self._header_copies(net).dropDuplicates(["order_id"])

    def ledger_headers(self, *, net: bool) -> DataFrame:
        """Return the :meth:`headers` with a priced line: :meth:`orders` without the cost of aggregation."""
        priced_order_ids = (
            self.raw(ORDER_ITEMS)
            .filter(ledger.has_price())
            .select("order_id")
            .distinct()
        )
        return self.headers(net=net).join(priced_order_ids, "order_id")

    def lines(self, *, net: bool) -> DataFrame:
        """Return the sales ledger, one row per priced line in the period; only net lines if ``net``."""
        lines = self._lines_by_order().transform(ledger.priced_lines)
        return lines.join_distinct(self._header_copies(net)).select(
            *ledger.LEDGER_TYPES
        )

    def orders(self, *, net: bool, with_margin: bool = False) -> DataFrame:
        """Return one row per order in the ledger, with its header columns and line totals."""
        lines = self._lines_by_order().transform(ledger.priced_lines)
        if with_margin:
            lines = lines.transform(lambda df: self.with_product(df, "cost"))
        return lines.transform(ledger.order_totals).join_distinct(
            self._header_copies(net)
        )

    def order_categories(self, *, net: bool) -> DataFrame:
        """Return :meth:`orders` with margins, at one row per order and ``category``, which may be null."""

        def aggregate_by_category(items: DataFrame) -> DataFrame:
            lines = self.with_product(ledger.priced_lines(items), "cost", "category")
            return ledger.order_totals(lines, "category")

        return (
            self._lines_by_order()
            .transform(aggregate_by_category)
            .join_distinct(self._header_copies(net))
        )

    def baskets(self, item_column: str = "product_id") -> DataFrame:
        """Return net orders with their distinct ``items``, in the format produced by ``build_baskets``.

        ``item_column`` is ``product_id`` or another column of the product master, such as ``category``.
        """
        headers = self._header_copies(net=True).select("order_id", *BASKET_ATTRIBUTES)
        return build_baskets(
            self._with_item(self._lines_by_order(), item_column), item_column
        ).join_distinct(headers)

    def customer_orders(self, *, net: bool, with_margin: bool = False) -> DataFrame:
        """Return :meth:`orders`, excluding guest orders."""
        return exclude_guests(self.orders(net=net, with_margin=with_margin))

    def buyers(self, *, with_margin: bool = False) -> DataFrame:
        """Return RFM metrics for each customer with net orders, registered or not.

        ``recency`` is whole days from the last order to the end of the period, ``frequency`` the order count
        and ``monetary`` the total amount. ``first_time`` and ``first_channel`` describe the first order.
        """
        orders = self.customer_orders(net=True, with_margin=with_margin)
        return orders.groupBy("customer_id").agg(
            elapsed_days(F.max("order_time"), shop_time(self.period.end)).alias(
                "recency"
            ),
            F.count("*").alias("frequency"),
            F.sum("amount").alias("monetary"),
            F.min("order_time").alias("first_time"),
            min_struct("order_time", "order_id", "channel")["channel"].alias(
                "first_channel"
            ),
            *[
                F.sum(name).alias(name)
                for name in ("margin", "uncosted_lines")
                if with_margin
            ],
        )

    def _header_copies(self, net: bool) -> DataFrame:
        period_headers = ledger.filter_headers_by_period(self.raw(ORDERS), self.period)
        return period_headers.filter("is_net") if net else period_headers

    def _lines_by_order(self) -> KeySplit:
        """Return the raw priced lines, partitioned so that cleaning and the header join share one shuffle."""
        return split_hot_keys(
            self.raw(ORDER_ITEMS).filter(ledger.has_price()), "order_id"
        )

    def _with_item(self, lines: KeySplit, item_column: str) -> KeySplit:
        return (
            lines
            if item_column == "product_id"
            else lines.transform(lambda df: self.with_product(df, item_column))
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class LedgerShop(Shop):
    """A shop whose sales views read from a precomputed ledger, filtered to the months of its period.

    ``totals`` optionally holds that ledger's materialized :meth:`orders` with margins.
    """

    ledger: DataFrame
    totals: DataFrame | None = None

    def cleaned_once(self) -> "LedgerShop":
        if self.totals is not None:
            return self
        return replace(
            self, totals=materialize(self.orders(net=False, with_margin=True))
        )

    def lines(self, *, net: bool) -> DataFrame:
        return self._of_period(self.ledger, net)

    def orders(self, *, net: bool, with_margin: bool = False) -> DataFrame:
        if self.totals is not None:
            return self._of_period(self.totals, net)
        lines = self.lines(net=net)
        return ledger.aggregate_ledger_orders(
            self.with_product(lines, "cost") if with_margin else lines
        )

    def ledger_headers(self, *, net: bool) -> DataFrame:
        return self.orders(net=net).select(ledger.HEADER_COLUMNS)

    def order_categories(self, *, net: bool) -> DataFrame:
        def aggregate_by_category(lines: DataFrame) -> DataFrame:
            return ledger.aggregate_ledger_orders(
                self.with_product(lines, "cost", "category"), "category"
            )

        return (
            split_hot_keys(self.lines(net=net), "order_id")
            .transform(aggregate_by_category)
            .rows()
        )

    def baskets(self, item_column: str = "product_id") -> DataFrame:
        lines = self._with_item(
            split_hot_keys(self.lines(net=True), "order_id"), item_column
        )
        return build_baskets(lines, item_column, *BASKET_ATTRIBUTES).rows()

    def _of_period(self, sales: DataFrame, net: bool) -> DataFrame:
        period_sales = sales.filter(
            F.col("month").between(self.period.start, self.period.last_month)
        )
        return period_sales.filter("is_net") if net else period_sales


ShopData = Shop | str | os.PathLike
Report = Callable[[SparkSession, ShopData], DataFrame]


def clean_products(products: DataFrame) -> DataFrame:
    """Trim ``category`` and parse the ``price`` string into a numeric ``list_price``."""
    return products.withColumns(
        {"category": trim_whitespace("category"), "list_price": parse_price("price")}
    )


def with_event_date(logs: DataFrame) -> DataFrame:
    return logs.withColumn("event_date", F.col("event_time").cast("date"))


def exclude_guests(df: DataFrame) -> DataFrame:
    """Filter out orders, lines or events with a null ``customer_id``."""
    return df.filter(F.col("customer_id").isNotNull())
