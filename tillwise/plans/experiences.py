"""Repurchase rates after a return or a first-order discount."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.bands import Bins, quantile_bin
from tillwise.functions.clock import shop_time
from tillwise.functions.ratios import ratio
from tillwise.operators.aggregates import min_struct
from tillwise.operators.ranking import with_position
from tillwise.plans.timeline import anchor_orders, orders_since_first
from tillwise.shop import Shop, ShopData, exclude_guests
from tillwise.sources.workspace import materialize

RETURN_FOLLOW_UP_MONTHS = 2
RETURN_FOLLOW_UP_DAYS = 60
DISCOUNT_FOLLOW_UP_MONTHS = 3
DISCOUNT_FOLLOW_UP_DAYS = 90
ACTIVITY_STRATA = 3
# Bin edges are discount percentages.
FIRST_DISCOUNT_BANDS = Bins({"none": 0, "low": 10, "high": 100}, lowest=0)


def return_experience_effect(
    spark: SparkSession, data: ShopData, seed: int = 42
) -> DataFrame:
    """Compare 60-day repurchase rates for customers with and without a return.

    Returns one row per ``study_group`` and ``stratum``, to assess whether returns lead to churn. Follow-up
    starts at the first returned order or, for the control group, at a delivered order sampled by hashing its
    ID with ``seed``. Frequent buyers both return and repurchase more, so the groups are also stratified by
    tertile of prior order count; stratum 0 is the whole group.
    """
    shop = Shop.of(spark, data)
    headers = exclude_guests(shop.ledger_headers(net=False))
    orders = materialize(
        headers.select("customer_id", "order_id", "order_time", "status")
    )
    cutoff = shop_time(shop.period.months_before_end(RETURN_FOLLOW_UP_MONTHS))
    anchored = anchor_orders(
        orders, _assign_study_anchors(orders.filter(F.col("order_time") < cutoff), seed)
    )
    customers = anchored.groupBy("customer_id", "study_group").agg(
        F.count_if(F.col("order_time") < F.col("anchor_time")).alias("earlier_orders"),
        repurchased_within(RETURN_FOLLOW_UP_DAYS).alias("repurchased"),
    )
    ranked = with_position(customers, ["earlier_orders", "customer_id"])
    stratum = F.explode(
        F.array(F.lit(0), quantile_bin("position", "population", ACTIVITY_STRATA))
    )
    return (
        ranked.withColumn("stratum", stratum)
        .groupBy("study_group", "stratum")
        .agg(*_repurchase_aggregates())
    )


def discount_first_purchase_effect(
    spark: SparkSession, data: ShopData, bands: Bins = FIRST_DISCOUNT_BANDS
) -> DataFrame:
    """Compute the 90-day repurchase rate by first-order discount band.

    Returns one row per band, to assess whether welcome offers retain customers or only attract discount
    seekers. ``discount_use`` is the discounted share of subsequent orders, averaged over repurchasers.
    """
    orders = get_observed_new_customer_orders(
        Shop.of(spark, data), "discount_percent", "discounted"
    )
    banded = orders.withColumn("band", bands.label("first_discount_percent")).dropna(
        subset=["band"]
    )
    is_subsequent = F.col("order_time") > F.col("anchor_time")
    customers = banded.groupBy("band", "customer_id").agg(
        repurchased_within(DISCOUNT_FOLLOW_UP_DAYS).alias("repurchased"),
        ratio(
            F.count_if(is_subsequent & F.col("discounted")), F.count_if(is_subsequent)
        ).alias("discount_use"),
    )
    discount_use = F.avg(F.when(F.col("repurchased"), F.col("discount_use")))
    return customers.groupBy("band").agg(
        *_repurchase_aggregates(), discount_use.alias("discount_use")
    )


def get_observed_new_customer_orders(shop: Shop, *columns: str) -> DataFrame:
    """Return ``orders_since_first`` across all statuses for customers with a full 90-day follow-up window."""
    cutoff = shop_time(shop.period.months_before_end(DISCOUNT_FOLLOW_UP_MONTHS))
    return orders_since_first(shop.customer_orders(net=False), *columns).filter(
        F.col("anchor_time") < cutoff
    )


def repurchased_within(days: int) -> Column:
    """Build an aggregate that checks for a repurchase within ``days`` days of the anchor order.

    Orders in the first 24 hours count as part of the original purchase.
    """
    return F.bool_or(F.col("days_since").between(1, days))


def _assign_study_anchors(orders: DataFrame, seed: int) -> DataFrame:
    """Assign a ``study_group`` and ``anchor_time`` to each customer with a returned or delivered order."""
    status = F.col("status")
    sampling_hash = F.md5(F.concat(F.col("order_id").cast("string"), F.lit(f"-{seed}")))
    first_return_time = F.min(F.when(status == "returned", F.col("order_time")))
    sampled_order_time = min_struct(
        sampling_hash, "order_time", where=status == "delivered"
    )["order_time"]
    candidates = orders.filter(status.isin("returned", "delivered"))
    return candidates.groupBy("customer_id").agg(
        F.when(first_return_time.isNotNull(), "returned")
        .otherwise("control")
        .alias("study_group"),
        F.coalesce(first_return_time, sampled_order_time).alias("anchor_time"),
    )


def _repurchase_aggregates() -> list[Column]:
    return [
        F.count("*").alias("customers"),
        F.count_if("repurchased").alias("repurchasers"),
        ratio(F.count_if("repurchased"), F.count("*")).alias("repurchase_rate"),
    ]
