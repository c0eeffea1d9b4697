"""Product reports: category portfolio grading and price anomalies in the product master."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.bands import quantile_bin
from tillwise.functions.columns import is_true, total
from tillwise.functions.money import (
    amount,
    cast_to_doubles,
    to_money,
    to_hundredths,
    sum_scaled_amounts,
    scaled_unit_price,
)
from tillwise.functions.ratios import comparable_ratio, ratio
from tillwise.operators.percentiles import percentile_per_group
from tillwise.operators.ranking import average_rank, get_top_rows
from tillwise.operators.reshape import ensure_row
from tillwise.shop import Shop, ShopData

# Weights of the revenue, margin rate and return rate ranks in a category's score.
PORTFOLIO_WEIGHTS = (Decimal("0.3"), Decimal("0.4"), Decimal("0.3"))
GRADES = ["reduce", "keep", "expand"]


def category_portfolio_matrix(
    spark: SparkSession, data: ShopData, weights: Sequence[Decimal] = PORTFOLIO_WEIGHTS
) -> DataFrame:
    """Grade categories as expand, keep or reduce from their revenue, margin rate and return rate.

    One row per category with positive net revenue. ``score`` is the weighted sum of its ranks on the three
    measures, and scores are binned into tertiles. ``grade_changed`` flags where grading by revenue alone
    would differ. The return rate is returned orders divided by all non-canceled orders.
    """
    orders = (
        Shop.of(spark, data).order_categories(net=False).dropna(subset=["category"])
    )
    is_net, status = F.col("is_net"), F.col("status")
    categories = orders.groupBy("category").agg(
        total("amount", is_net).alias("net_revenue"),
        total("margin", is_net).alias("margin"),
        comparable_ratio(total("margin", is_net), total("amount", is_net)).alias(
            "margin_rate"
        ),
        ratio(
            F.count_if(status == "returned"), F.count_if(~status.eqNullSafe("canceled"))
        ).alias("return_rate"),
    )
    ranks = [
        average_rank("net_revenue"),
        average_rank("margin_rate"),
        average_rank(F.desc("return_rate")),
    ]
    score = sum(
        rank.cast("decimal(12,1)") * weight
        for rank, weight in zip(ranks, weights, strict=True)
    )
    scored = categories.filter(F.col("net_revenue") > 0).withColumn("score", score)
    graded = scored.withColumns(
        {"grade": _grade_by("score"), "revenue_grade": _grade_by("net_revenue")}
    )
    return graded.select(
        "category",
        *cast_to_doubles(
            "net_revenue", "margin", "margin_rate", "return_rate", "score"
        ),
        "grade",
        "revenue_grade",
        (F.col("grade") != F.col("revenue_grade")).alias("grade_changed"),
    )


def price_anomaly_diagnosis(
    spark: SparkSession, data: ShopData, fix_first: int = 10
) -> DataFrame:
    """Classify each list price and distinguish products sold at a loss from data entry errors.

    One row per product in the master, as a work list for its maintainers. A product is sold at a loss if
    its median transaction price is below cost. ``fix_priority`` ranks the ``fix_first`` highest-cost
    products with an invalid list price.
    """
    shop = Shop.of(spark, data)
    products = _classify_product_anomalies(shop)
    unit_prices = shop.lines(net=False).select(
        "product_id", to_hundredths("unit_price").alias("cents")
    )
    medians = percentile_per_group(unit_prices, "product_id", "cents", 50).toDF(
        "product_id", "median_cents"
    )
    anomalies = products.filter(F.col("anomaly") != "normal")
    priorities = get_top_rows(
        anomalies, [F.desc("cost"), "product_id"], fix_first
    ).select("product_id", "position")
    diagnosed = products.join(medians, "product_id", "left").join(
        priorities, "product_id", "left"
    )
    return diagnosed.select(
        "product_id",
        "product_name",
        "category",
        "cost",
        "list_price",
        "anomaly",
        (F.col("median_cents").cast("double") / 100).alias("median_unit_price"),
        is_true(F.col("median_cents") < to_hundredths("cost")).alias("below_cost"),
        F.col("position").alias("fix_priority"),
    )


def price_anomaly_margin_impact(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count products by price anomaly type, with their margin at transaction prices and at list prices.

    One row per type plus a ``total``, to show how reliable margins derived from the master are.
    ``traded_margin`` covers all lines, before discount. ``master_margin`` counts each product once.
    """
    shop = Shop.of(spark, data)
    lines = shop.lines(net=False)
    sales = lines.groupBy("product_id").agg(
        sum_scaled_amounts("quantity", scaled_unit_price("unit_price")).alias("sales"),
        F.sum("quantity").alias("units"),
    )
    products = _classify_product_anomalies(shop).join(sales, "product_id", "left")
    summary = products.rollup("anomaly").agg(
        F.count("*").alias("products"),
        total(F.col("sales") - amount("units", "cost"))
        .cast("double")
        .alias("traded_margin"),
        total(F.col("list_price").try_cast("decimal(38,6)") - to_money("cost"))
        .cast("double")
        .alias("master_margin"),
    )
    return ensure_row(
        summary.fillna("total", ["anomaly"]), summary.columns[1:], anomaly="total"
    )


def _classify_product_anomalies(shop: Shop) -> DataFrame:
    list_price = F.col("list_price")
    anomaly = (
        F.when(F.isnull("price"), "missing")
        .when(list_price.isNull(), "format")
        .when(list_price == 0, "zero")
        .when(list_price < 0, "negative")
        .otherwise("normal")
    )
    return shop.products().withColumn("anomaly", anomaly)


def _grade_by(measure: str) -> Column:
    """Assign a grade by tertile of ``measure``. Ties share their lowest rank, so they get the same grade."""
    rank = F.rank().over(Window.orderBy(measure))
    category_count = F.count("*").over(Window.partitionBy())
    return F.element_at(F.lit(GRADES), quantile_bin(rank, category_count, len(GRADES)))
