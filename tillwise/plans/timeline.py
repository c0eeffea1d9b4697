"""Per-customer order timelines that avoid sorting all of a customer's orders in a single task.

One purchasing account can place a large share of all orders, causing skew. Windows therefore run over a
customer's order *dates*, which are few per period, and joins on customer handle hot keys separately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.clock import elapsed_days, elapsed_months
from tillwise.operators.aggregates import min_struct
from tillwise.operators.joins import skew_join
from tillwise.sources.workspace import materialize


def order_days(orders: DataFrame, *first_order_columns: str) -> DataFrame:
    """Aggregate orders to one row per customer and order date.

    Includes the day's ``orders`` count, its ``last_time``, its ``first_order`` as a struct, an
    ``is_first_day`` flag, and the ``next_time`` the customer orders on a later day. This is enough to
    compute all gaps in whole days, since orders on the same date are less than a day apart.
    """
    daily_orders = orders.groupBy(
        "customer_id", F.col("order_time").cast("date").alias("order_date")
    ).agg(
        F.count("*").alias("orders"),
        F.min("order_time").alias("first_time"),
        F.max("order_time").alias("last_time"),
        min_struct("order_time", "order_id", *first_order_columns).alias("first_order"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    return daily_orders.withColumns(
        {
            "is_first_day": F.row_number().over(customer_window) == 1,
            "next_time": F.lead("first_time").over(customer_window),
        }
    )


def get_first_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return each customer's first order, by time and then id, with the given columns.

    ``days_to_second`` is the number of whole days until their second order, or null if there is none.
    """
    days_to_second = F.when(F.col("orders") > 1, 0).otherwise(
        elapsed_days("first_time", "next_time")
    )
    first_days = order_days(orders, *columns).filter("is_first_day")
    return first_days.select(
        "customer_id", "first_order.*", days_to_second.alias("days_to_second")
    )


def anchor_orders(orders: DataFrame, anchors: DataFrame) -> DataFrame:
    """Inner join orders to their customer's ``anchor_time`` and add ``days_since``, in whole days."""
    anchored = skew_join(orders, anchors, ["customer_id"])
    return anchored.withColumn("days_since", elapsed_days("anchor_time", "order_time"))


def orders_since_first(orders: DataFrame, *columns: str) -> DataFrame:
    """Return orders with the given columns, using each customer's first order time as ``anchor_time``.

    The first order's value for each given column is added as ``first_<name>``.
    """
    orders = materialize(
        orders.select("customer_id", "order_id", "order_time", *columns)
    )
    first_order = min_struct("order_time", "order_id", *columns)
    anchors = orders.groupBy("customer_id").agg(
        F.min("order_time").alias("anchor_time"),
        *[first_order[name].alias(f"first_{name}") for name in columns],
    )
    return anchor_orders(orders, anchors)


def aggregate_customer_months(orders: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate orders to one row per customer and ``month``, with the given measures.

    ``cohort`` is the customer's first order month (null for guests); ``months_since`` is the offset from it.
    """
    monthly_orders = orders.groupBy("customer_id", "month").agg(
        F.count("*").alias("orders"), *measures
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    with_cohort = monthly_orders.withColumn(
        "cohort", F.when(F.col("customer_id").isNotNull(), first_month)
    )
    return with_cohort.withColumn("months_since", elapsed_months("cohort", "month"))
