"""Discount reports: revenue and margin impact, and discount-dependent products."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.bands import Bins
from tillwise.functions.columns import total
from tillwise.functions.money import amount, cast_to_doubles, to_hundredths, margin
from tillwise.functions.ratios import comparable_ratio, ratio
from tillwise.operators.ranking import is_first
from tillwise.operators.reshape import explode_rows
from tillwise.shop import Shop, ShopData

# Bin edges are discount percentages.
DISCOUNT_BANDS = Bins({"none": 0, "low": 10, "mid": 20, "high": 100}, lowest=0)


def discount_band_profit(
    spark: SparkSession, data: ShopData, bands: Bins = DISCOUNT_BANDS
) -> DataFrame:
    """Aggregate units, revenue and margin by discount band, and flag the band with the lowest margin rate.

    Returns one row per band with net sales, showing where extra volume no longer offsets the discount.
    """
    sales = _aggregate_sales_by_price(Shop.of(spark, data)).withColumn(
        "band", bands.label(to_hundredths("discount"))
    )
    profit = (
        sales.dropna(subset=["band"])
        .groupBy("band")
        .agg(
            F.min("discount").alias("depth"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("net_revenue"),
            F.sum("margin").alias("margin"),
            ratio(
                F.sum(amount("lines", "unit_price", "discount")), F.sum("lines")
            ).alias("mean_sale_price"),
        )
        .withColumn("margin_rate", comparable_ratio("margin", "net_revenue"))
    )
    is_worst = F.col("margin_rate").isNotNull() & is_first(
        F.asc_nulls_last("margin_rate"), "depth"
    )
    return profit.select(
        "band",
        "units",
        *cast_to_doubles("net_revenue", "margin"),
        "mean_sale_price",
        "margin_rate",
        is_worst.alias("is_worst"),
    )


def discount_dependent_products(
    spark: SparkSession,
    data: ShopData,
    min_units: int = 50,
    min_share: float = 0.8,
    min_full_price_units: int = 5,
) -> DataFrame:
    """Find products with at least ``min_units`` units sold and a discounted share of at least ``min_share``.

    Returns one row per matching product; these are candidates for a list price cut or delisting.
    ``comparable`` indicates whether enough units sold at full price to assess the effect of the discount.
    """
    shop = Shop.of(spark, data)
    lines = shop.lines(net=True)
    is_discounted = F.col("discount") > 0
    units = F.sum("quantity")
    sales = lines.groupBy("product_id").agg(
        units.alias("units"),
        total("quantity", is_discounted).alias("discounted_units"),
        total("quantity", ~is_discounted).alias("full_price_units"),
        ratio(total("quantity", is_discounted), units).alias("discounted_share"),
        ratio(F.sum(to_hundredths("discount") * F.col("quantity")), units * 100).alias(
            "weighted_discount"
        ),
        (total("quantity", ~is_discounted) >= min_full_price_units).alias("comparable"),
    )
    dependent_products = sales.filter(
        (F.col("units") >= min_units) & (F.col("discounted_share") >= min_share)
    )
    enriched = dependent_products.join(shop.products(), "product_id", "left")
    return enriched.select("product_id", "product_name", "category", *sales.columns[1:])


def discount_erosion_scenarios(
    spark: SparkSession, data: ShopData, kept_percents: Sequence[int] = (100, 80, 50)
) -> DataFrame:
    """Compare actual revenue and margin with scenarios that have no discounts or fewer discounted units.

    Returns one row per scenario. Full-price demand is unknown, so the scenarios give a range for the cost
    of discounting: ``keep_80``, for example, retains 80% of the discounted units. ``breakeven_ratio`` is the
    share of the discounted units that would have to sell at full price to earn the same margin.
    """
    sales = _aggregate_sales_by_price(Shop.of(spark, data)).withColumn(
        "full_revenue", amount("units", "unit_price")
    )
    is_discounted = F.col("discount") > 0
    full_margin = margin("full_revenue", "units", "cost")
    scenarios = {
        "actual": (total("revenue"), total("margin")),
        "no_discount": (total("full_revenue"), total(full_margin)),
    }
    for percent in kept_percents:
        loss_rate = Decimal(100 - percent) / 100
        scenarios[f"keep_{percent}"] = tuple(
            total(name) - total(name, is_discounted) * loss_rate
            for name in ("revenue", "margin")
        )
    shared_metrics = {
        "forgone_revenue": (total("full_revenue") - total("revenue")).cast("double"),
        "breakeven_ratio": ratio(
            total("margin", is_discounted), total(full_margin, is_discounted)
        ),
    }
    rows = [
        {
            "scenario": scenario,
            "revenue": revenue.cast("double"),
            "margin": profit.cast("double"),
            **shared_metrics,
        }
        for scenario, (revenue, profit) in scenarios.items()
    ]
    return sales.select(explode_rows(*rows))


def discount_response_fit(
    spark: SparkSession, data: ShopData, min_lines: int = 30
) -> DataFrame:
    """Fit a least-squares regression of line quantity on discount for each product.

    The fit shows association, not causation. Products sold at a single discount level have an undefined
    slope and are excluded.
    """
    lines = Shop.of(spark, data).lines(net=True)
    quantity_varies = F.min("quantity") < F.max("quantity")
    fits = lines.groupBy("product_id").agg(
        F.count("*").alias("lines"),
        F.regr_intercept("quantity", "discount").alias("intercept"),
        F.when(quantity_varies, F.regr_slope("quantity", "discount"))
        .otherwise(0.0)
        .alias("slope"),
        F.when(quantity_varies, F.regr_r2("quantity", "discount")).alias("r_squared"),
        (F.min("discount") < F.max("discount")).alias("discount_varies"),
    )
    return fits.filter((F.col("lines") >= min_lines) & F.col("discount_varies")).drop(
        "discount_varies"
    )


def _aggregate_sales_by_price(shop: Shop) -> DataFrame:
    """Pre-aggregate net lines by product, price and discount to compute costs and amounts once per group."""
    grouped = shop.lines(net=True).groupBy("product_id", "unit_price", "discount")
    sales = grouped.agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    revenue = amount("units", "unit_price", "discount")
    return shop.with_product(sales, "cost").withColumns(
        {"revenue": revenue, "margin": margin(revenue, "units", "cost")}
    )
