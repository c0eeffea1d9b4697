"""Tracking loss: reconciliation of web log purchase events against web orders in the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.clock import month_label
from tillwise.functions.columns import total
from tillwise.functions.ratios import ratio
from tillwise.operators.reshape import ensure_row
from tillwise.operators.stacking import count_occurrences
from tillwise.shop import Shop, ShopData, exclude_guests


def log_order_monthly_reconciliation(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compare net web orders with known customers' purchase events, by month and in total.

    Shows how reliable the log is as a proxy for the ledger. Customer counts are distinct within the row's
    period; customer-days are the sum of daily distinct customer counts.
    """
    shop = Shop.of(spark, data)
    daily_counts = count_occurrences(
        orders=_web_orders(shop), events=_logged_purchases(shop)
    )
    has_order = F.col("customer_id").isNotNull() & (F.col("orders") > 0)
    has_event = F.col("events") > 0
    customer_totals = (
        daily_counts.withColumn(
            "period", F.explode(F.array(month_label("day"), F.lit("total")))
        )
        .groupBy("period", "customer_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("events").alias("events"),
            F.count_if(has_order).alias("order_days"),
            F.count_if(has_event).alias("log_days"),
        )
    )
    period_totals = customer_totals.groupBy("period").agg(
        F.sum("orders").alias("orders"),
        F.count_if(has_order).alias("order_customers"),
        F.sum("order_days").alias("order_customer_days"),
        F.sum("events").alias("purchase_events"),
        F.count_if(has_event).alias("log_customers"),
        F.sum("log_days").alias("log_customer_days"),
    )
    return ensure_row(period_totals, period_totals.columns[1:], period="total")


def log_order_customer_day_match(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count the customer-days with a net web order, a purchase event or both.

    Returns one row. The log has no order ids, so customer and date are the only match key. ``match_rate``
    is the share of customer-days with an order that also have a purchase event. ``anonymous_log_rows``
    counts the log rows that cannot be matched because they have no customer id.
    """
    shop = Shop.of(spark, data)
    is_known = F.col("customer_id").isNotNull()
    anonymous = (
        shop.events()
        .filter(~is_known)
        .select("customer_id", F.col("event_date").alias("day"))
    )
    daily_counts = count_occurrences(
        orders=_web_orders(shop), events=_logged_purchases(shop), anonymous=anonymous
    )
    has_order = is_known & (F.col("orders") > 0)
    has_event = F.col("events") > 0
    return daily_counts.agg(
        F.count_if(has_order & ~has_event).alias("order_only"),
        F.count_if(has_event & ~has_order).alias("log_only"),
        F.count_if(has_order & has_event).alias("in_both"),
        ratio(F.count_if(has_order & has_event), F.count_if(has_order)).alias(
            "match_rate"
        ),
        total("anonymous").alias("anonymous_log_rows"),
    )


def _web_orders(shop: Shop) -> DataFrame:
    orders = shop.ledger_headers(net=True).filter(F.col("channel") == "web")
    return orders.select("customer_id", F.col("order_time").cast("date").alias("day"))


def _logged_purchases(shop: Shop) -> DataFrame:
    purchases = exclude_guests(shop.events()).filter(F.col("event_type") == "purchase")
    return purchases.select("customer_id", F.col("event_date").alias("day"))
