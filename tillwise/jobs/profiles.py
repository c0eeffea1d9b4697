"""Customer profile data mart for campaign targeting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.clock import elapsed_days, shop_time
from tillwise.operators.aggregates import min_struct, most_frequent
from tillwise.shop import Shop, ShopData, exclude_guests
from tillwise.sources.stored import StoredTable
from tillwise.sources.workspace import new_scratch_path


def customer_profile_mart(
    spark: SparkSession, data: ShopData, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the profile table with one row per customer in the customer master, net orders or web log.

    Denormalized for targeting without further joins: age, net orders, revenue, margin, first channel,
    recency, top category by line count, session count and last visit.
    """
    shop = Shop.of(spark, data)
    master = shop.customers().select(
        "customer_id", F.lit(True).alias("registered"), "age"
    )
    profiles = master.join(
        _aggregate_purchase_history(shop), "customer_id", "full"
    ).join(_aggregate_site_activity(shop), "customer_id", "full")
    filled = profiles.fillna(
        {"registered": False, "orders": 0, "revenue": 0, "margin": 0, "sessions": 0}
    )
    return StoredTable(
        spark, f"{out_dir or new_scratch_path(spark, 'profiles')}/customer_profiles"
    ).write(filled)


def _aggregate_purchase_history(shop: Shop) -> DataFrame:
    """Aggregate purchases by customer and category, then by customer. Each order counts in only one category."""
    order_categories = exclude_guests(shop.order_categories(net=True))
    is_first_category = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    category_totals = (
        order_categories.withColumn("counts_order", is_first_category)
        .groupBy("customer_id", "category")
        .agg(
            F.count_if("counts_order").alias("orders"),
            *[F.sum(name).alias(name) for name in ("lines", "amount", "margin")],
            min_struct("order_time", "order_id", "channel").alias("first_order"),
            F.max("order_time").alias("last_time"),
        )
    )
    return category_totals.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("amount").cast("double").alias("revenue"),
        F.sum("margin").cast("double").alias("margin"),
        F.min("first_order")["channel"].alias("first_channel"),
        elapsed_days(F.max("last_time"), shop_time(shop.period.end)).alias("recency"),
        most_frequent("category", "lines").alias("top_category"),
    )


def _aggregate_site_activity(shop: Shop) -> DataFrame:
    events = exclude_guests(shop.events())
    return events.groupBy("customer_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.max("event_time").alias("last_seen"),
    )
