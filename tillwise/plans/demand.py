"""Demand reports: weekly revenue trend and peak order hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.clock import week_start
from tillwise.functions.money import cast_to_doubles
from tillwise.functions.ratios import ratio
from tillwise.operators.reshape import fill_axis, fill_combinations
from tillwise.shop import Shop, ShopData

SATURDAY = 5
PEAK_QUANTILE = 0.75


def weekly_revenue_trend(
    spark: SparkSession, data: ShopData, weeks: int = 4
) -> DataFrame:
    """Compute weekly net revenue (Monday to Sunday) with a moving average over ``weeks`` weeks.

    Returns one row per week from the first sale to the last, keyed by its Sunday. Weeks without sales are
    zero-filled. Growth compares the first and last full-window averages, because single weeks are noisy.
    """
    orders = Shop.of(spark, data).orders(net=True)
    weekly = orders.groupBy(
        F.date_add(week_start("order_time"), 6).alias("week_end")
    ).agg(F.sum("amount").alias("net_revenue"))
    week_ends = F.sequence(
        F.min("week_end"), F.max("week_end"), F.expr("INTERVAL 7 DAYS")
    )
    series = fill_axis(weekly, [], "week_end", week_ends).fillna(0)

    rolling_window = Window.orderBy("week_end").rowsBetween(1 - weeks, 0)
    average = ratio(F.sum("net_revenue").over(rolling_window), F.lit(weeks))
    smoothed = series.withColumn(
        "moving_average", F.when(F.count("*").over(rolling_window) == weeks, average)
    )
    full_window = Window.orderBy("week_end").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first, last = (
        fn("moving_average", ignorenulls=True).over(full_window)
        for fn in (F.first, F.last)
    )
    return smoothed.select(
        "week_end",
        *cast_to_doubles("net_revenue"),
        "moving_average",
        (ratio(last, first) - 1).alias("trend_growth")
    )


def hourly_demand_profile(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute average hourly net orders for weekdays and weekends, and flag peak hours for staffing.

    Returns one row per hour with orders. Averages include only days with at least one order, so closed days
    do not lower them. An hour is a peak if its order count is at or above the 75th percentile.
    """
    orders = Shop.of(spark, data).ledger_headers(net=True)
    day = F.col("order_time").cast("date").alias("day")
    hour = F.hour("order_time").alias("hour")
    hourly_counts = (
        orders.groupBy(day, hour)
        .count()
        .withColumn("weekend", F.weekday("day") >= SATURDAY)
    )
    days_per_type = F.size(F.collect_set("day").over(Window.partitionBy("weekend")))
    day_filters = {
        "weekday_average": ~F.col("weekend"),
        "weekend_average": F.col("weekend"),
    }
    averages = [
        ratio(
            F.sum(F.when(condition, F.col("count"))),
            F.max(F.when(condition, F.col("days"))),
        ).alias(name)
        for name, condition in day_filters.items()
    ]
    by_hour = hourly_counts.withColumn("days", days_per_type).groupBy("hour")
    peak_threshold = F.percentile("orders", PEAK_QUANTILE).over(Window.partitionBy())
    return by_hour.agg(F.sum("count").alias("orders"), *averages).withColumn(
        "is_peak", F.col("orders") >= peak_threshold
    )


def channel_peak_hours(spark: SparkSession, data: ShopData, top: int = 3) -> DataFrame:
    """Each channel's ``top`` busiest hours among those in which any channel has net orders.

    One row per channel and ``position``, to time that channel's staff and campaigns. Ties go to the earlier
    hour.
    """
    orders = Shop.of(spark, data).ledger_headers(net=True)
    counts = orders.groupBy("channel", F.hour("order_time").alias("hour")).agg(
        F.count("*").alias("orders")
    )
    channel_hours = fill_combinations(counts, ["channel"], "hour").fillna(0, ["orders"])
    position = F.row_number().over(
        Window.partitionBy("channel").orderBy(F.desc("orders"), "hour")
    )
    ranked = channel_hours.select(
        "channel", position.alias("position"), "hour", "orders"
    )
    return ranked.filter(F.col("position") <= top)
