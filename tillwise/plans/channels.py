"""Sales channel reports: order volume, revenue, cancellations and customer acquisition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import total
from tillwise.functions.money import cast_to_doubles
from tillwise.functions.ratios import ratio, rounded_ratio
from tillwise.ledger import sum_line_amounts
from tillwise.operators.ranking import is_first
from tillwise.operators.reshape import ensure_row, report_total
from tillwise.shop import Shop, ShopData
from tillwise.sources.schemas import CHANNELS, ORDERS, STATUSES


def channel_status_rates(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count orders by channel and status across all dates, flagging the highest cancellation rate.

    Returns one row per channel. Only order headers are read, so orders without lines are included. Orders
    with a null status are excluded; unrecognized statuses count only toward ``orders``.
    """
    orders = Shop.of(spark, data).raw(ORDERS).filter(F.col("status").isNotNull())
    distinct_orders = orders.select("order_id", "channel", "status").distinct()
    counts = distinct_orders.groupBy("channel").agg(
        *[F.count_if(F.col("status") == status).alias(status) for status in STATUSES],
        F.count("*").alias("orders"),
    )
    rates = counts.withColumns(
        {
            "cancel_rate": ratio("canceled", "orders"),
            "return_rate": ratio("returned", "orders"),
        }
    )
    return rates.withColumn("is_worst", is_first(F.desc("cancel_rate"), "channel"))


def channel_status_revenue(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute line count, revenue and mean line amount by channel and order status.

    Shows the value of pending, canceled and returned orders. Orders with a null status are excluded.
    Amounts are rounded once to whole won (KRW), half to even.
    """
    orders = Shop.of(spark, data).orders(net=False).filter(F.col("status").isNotNull())
    return orders.groupBy("channel", "status").agg(
        F.sum("lines").alias("lines"),
        F.bround(F.sum("amount")).cast("double").alias("revenue"),
        rounded_ratio(F.sum("amount"), F.sum("lines")).alias("mean_line_amount"),
    )


def channel_summary_report(spark: SparkSession, data: ShopData) -> DataFrame:
    """Summarize orders, customers, net revenue, average order value and revenue share by channel.

    Returns one row per channel and flags the one with the highest net revenue. Customers are counted in
    every channel they use; guest orders count as orders but add no customers. Amounts are in whole won (KRW).
    """
    orders = Shop.of(spark, data).orders(net=True)
    channels = orders.groupBy("channel").agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.bround(F.sum("amount")).alias("net_revenue"),
        rounded_ratio(F.sum("amount"), F.count("*")).alias("aov"),
    )
    return channels.select(
        "channel",
        "orders",
        "customers",
        *cast_to_doubles("net_revenue"),
        "aov",
        rounded_ratio("net_revenue", report_total("net_revenue"), 3).alias(
            "revenue_share"
        ),
        is_first(F.desc("net_revenue"), "channel").alias("is_best"),
    )


def first_channel_repeat_rate(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute the repeat purchase rate by acquisition channel, counting repeat orders in any channel.

    Returns one row per channel of the first net order. A low-volume channel can still be worth its cost if
    the customers it acquires are retained.
    """
    buyers = Shop.of(spark, data).buyers()
    channels = buyers.groupBy("first_channel").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("frequency") > 1).alias("repeat_customers"),
    )
    return channels.withColumn(
        "repeat_rate", rounded_ratio("repeat_customers", "customers", 3)
    )


def month_channel_pivot(spark: SparkSession, data: ShopData) -> DataFrame:
    """Pivot monthly net revenue by channel, grouping unknown channels under ``other``.

    Returns one row per month with sales, suitable for a stacked chart: missing values are 0, and each row
    sums to the month's net revenue.
    """
    orders = Shop.of(spark, data).orders(net=True)
    pivot_key = F.when(F.col("channel").isin(*CHANNELS), F.col("channel")).otherwise(
        "other"
    )
    pivoted = (
        orders.withColumn("heading", pivot_key)
        .groupBy("month")
        .pivot("heading", [*CHANNELS, "other"])
    )
    return pivoted.agg(F.sum("amount").cast("double")).fillna(0)


def category_channel_pivot(spark: SparkSession, data: ShopData) -> DataFrame:
    """Pivot gross revenue by category and channel, with totals and each row's top channel.

    Returns one row per category plus a grand total flagged ``is_total``, for planning promotions. Lines with
    a null category are excluded. The ``total`` column also includes channels that have no pivot column.
    """
    shop = Shop.of(spark, data)
    lines = shop.with_product(shop.lines(net=False), "category").dropna(
        subset=["category"]
    )
    revenue = lines.groupBy("category", "channel").agg(
        sum_line_amounts().alias("revenue")
    )
    pivoted = revenue.rollup("category").agg(
        (F.grouping("category") == 1).alias("is_total"),
        *[
            total("revenue", F.col("channel") == channel).alias(channel)
            for channel in CHANNELS
        ],
        total("revenue").alias("total"),
    )
    amount_cols = [*CHANNELS, "total"]
    report = ensure_row(
        pivoted.fillna("total", ["category"]),
        amount_cols,
        category="total",
        is_total=True,
    )
    top_channels = [
        F.when(F.col(channel) == F.greatest(*CHANNELS), channel)
        for channel in sorted(CHANNELS)
    ]
    return report.select(
        "category",
        "is_total",
        *cast_to_doubles(*amount_cols),
        F.coalesce(*top_channels).alias("top_channel"),
    )
