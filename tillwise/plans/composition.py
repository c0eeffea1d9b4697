"""Average order value (AOV) for app vs. web, adjusted for customer demographics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.bands import Bins
from tillwise.functions.columns import total
from tillwise.functions.demographics import AGE_DECADES, AGE_GROUPS
from tillwise.functions.ratios import ratio
from tillwise.operators.balancing import rake
from tillwise.operators.reshape import report_total
from tillwise.shop import Shop, ShopData

RAKING_PASSES = 20
# Relative tolerance for AOV comparisons; smaller differences are treated as floating-point noise.
AOV_TOLERANCE = 1e-12


def channel_age_strata(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute order share and AOV for app and web, stratified by age band.

    Returns one row per channel and age band, so channels can be compared while controlling for age. Net
    orders from customers with an unknown age are excluded.
    """
    strata = _build_strata(Shop.of(spark, data)).dropna(subset=["age_band"])
    return strata.select("channel", "age_band", "orders", "order_share", "aov")


def channel_adjusted_aov(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compare app and web AOV before and after standardizing to the web age distribution.

    Returns one row per channel with the observed ``aov`` and the standardized ``adjusted_aov``.
    ``reversal`` flags Simpson's paradox: the adjustment changes which channel has the higher AOV.
    """
    strata = _build_strata(Shop.of(spark, data))
    weighted = strata.withColumn(
        "web_share", _channel_total("web", "order_share", "age_band")
    )
    aov = ratio(F.sum("revenue"), F.sum("orders"))
    channels = weighted.groupBy("channel").agg(
        F.sum("orders").alias("orders"),
        aov.alias("aov"),
        ratio(F.sum("customer_orders"), F.sum("customers")).alias(
            "orders_per_customer"
        ),
        total("orders", F.isnull("age_band")).alias("unbanded_orders"),
        F.when(F.col("channel") == "web", aov)
        .otherwise(total(F.col("aov") * F.col("web_share")))
        .alias("adjusted_aov"),
    )
    web_aov = _channel_total("web", "aov")
    threshold = web_aov + AOV_TOLERANCE * F.abs(web_aov)
    higher_before, higher_after = (
        _channel_total("app", name) > threshold for name in ("aov", "adjusted_aov")
    )
    return channels.withColumn("reversal", higher_before != higher_after)


def channel_raked_aov(
    spark: SparkSession, data: ShopData, passes: int = RAKING_PASSES
) -> DataFrame:
    """Compute app AOV after raking app orders to the web age group and city distributions.

    Returns one row per age group and city with app orders, including its ``weight`` and the overall
    ``raked_aov``. Raking matches the marginal distributions, so it works even when individual cells are too
    sparse to compare.
    """
    dimensions = ["age_group", "city"]
    buyers = _aggregate_by_customer_channel(
        Shop.of(spark, data), AGE_GROUPS
    ).withColumnRenamed("age_band", "age_group")
    is_app = F.col("channel") == "app"
    cells = (
        buyers.dropna(subset=dimensions)
        .groupBy(dimensions)
        .agg(
            total("orders", is_app).alias("app_orders"),
            total("orders", ~is_app).alias("web_orders"),
            total("revenue", is_app).cast("double").alias("app_revenue"),
        )
    )
    raked = rake(cells, *dimensions, "app_orders", "web_orders", passes).filter(
        F.col("app_orders") > 0
    )
    revenue, orders = (
        F.sum(F.col("weight") * F.col(name)) for name in ("app_revenue", "app_orders")
    )
    return raked.select(
        *dimensions,
        "app_orders",
        "weight",
        ratio("app_revenue", "app_orders").alias("aov"),
        F.lit(raked.agg(ratio(revenue, orders)).first()[0])
        .cast("double")
        .alias("raked_aov"),
    )


def _aggregate_by_customer_channel(shop: Shop, age_bands: Bins) -> DataFrame:
    """Aggregate net app and web orders by customer and channel, then join the customer master."""
    orders = shop.orders(net=True).filter(F.col("channel").isin("app", "web"))
    buyers = orders.groupBy("customer_id", "channel").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("revenue")
    )
    return buyers.join(shop.customers(), "customer_id", "left").withColumn(
        "age_band", age_bands.label("age")
    )


def _build_strata(shop: Shop) -> DataFrame:
    """Aggregate by channel and age band. Rows with a null band are kept with a null order share."""
    buyers = _aggregate_by_customer_channel(shop, AGE_DECADES)
    strata = buyers.groupBy("channel", "age_band").agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.count("customer_id").alias("customers"),
        total("orders", F.col("customer_id").isNotNull()).alias("customer_orders"),
    )
    banded_orders = F.when(F.col("age_band").isNotNull(), F.col("orders"))
    return strata.withColumns(
        {
            "order_share": ratio(banded_orders, report_total(banded_orders, "channel")),
            "aov": ratio("revenue", "orders"),
        }
    )


def _channel_total(channel: str, col_name: str, *partition_cols: str) -> Column:
    return report_total(
        F.when(F.col("channel") == channel, F.col(col_name)), *partition_cols
    )
