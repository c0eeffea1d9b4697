"""Supporting metrics for assessing the reliability of the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.clock import shop_time
from tillwise.functions.columns import total
from tillwise.functions.ratios import ratio
from tillwise.operators.aggregates import min_struct
from tillwise.plans.cohorts import FIRST_MONTH_DAYS
from tillwise.plans.timeline import get_first_orders
from tillwise.shop import Shop, ShopData, exclude_guests
from tillwise.sources.stored import StoredTable
from tillwise.sources.workspace import materialize, new_scratch_path


def review_side_figures(
    spark: SparkSession, data: ShopData, out_dir: str | None = None
) -> DataFrame:
    """Save and return the metrics that quantify the limitations of the review's reports.

    Returns a single row with: the overlap between buyers and the customer master; single-order customers,
    who contribute no repurchase interval; customers excluded from second-purchase rates because they first
    ordered in the final month; the channel with the lowest second-purchase rate; and net lines that
    contribute no margin because their cost is missing.
    """
    table = StoredTable(
        spark, f"{out_dir or new_scratch_path(spark, 'figures')}/side_figures"
    )
    return table.write(side_figures(Shop.of(spark, data)))


def side_figures(shop: Shop) -> DataFrame:
    """Compute the :func:`review_side_figures` row without saving it."""
    sales = shop.orders(net=True, with_margin=True)
    orders = materialize(
        sales.select(
            "order_id", "customer_id", "order_time", "channel", "uncosted_lines"
        )
    )
    master = shop.customers().select("customer_id", F.lit(True).alias("registered"))
    customers = get_first_orders(exclude_guests(orders), "channel").join(
        master, "customer_id", "full"
    )

    is_buyer = F.isnotnull("order_id")
    is_registered = F.isnotnull("registered")
    is_eligible = F.col("order_time") < shop_time(shop.period.last_month)
    group_conditions = {
        "buyers": is_buyer,
        "registered_customers": is_registered,
        "buyer_only": ~is_registered,
        "master_only": ~is_buyer,
        "single_order_customers": is_buyer & F.isnull("days_to_second"),
        "left_out_customers": ~is_eligible,
    }
    converted_count = F.count_if(
        is_eligible & (F.col("days_to_second") <= FIRST_MONTH_DAYS)
    )
    channel_metrics = customers.groupBy("channel").agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in group_conditions.items()
        ],
        ratio(converted_count, F.count_if(is_eligible)).alias("rate"),
    )
    weakest = min_struct("rate", "channel", where=F.isnotnull("rate"))
    return channel_metrics.agg(
        *[total(name).alias(name) for name in group_conditions],
        weakest["channel"].alias("weakest_channel"),
        weakest["rate"].alias("weakest_rate"),
        F.lit(orders.agg(total("uncosted_lines")).first()[0])
        .cast("long")
        .alias("lines_without_cost"),
    )
