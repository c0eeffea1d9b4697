"""Revenue reports: ledger contents, gross-to-net reconciliation and growth drivers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.checks import with_row_assertion
from tillwise.functions.bands import Bins
from tillwise.functions.columns import total, map_literal_values
from tillwise.functions.money import cast_to_doubles
from tillwise.functions.ratios import comparable_ratio, ratio, rounded_ratio
from tillwise.ledger import cleaning_losses
from tillwise.operators.ranking import is_first
from tillwise.operators.reshape import explode_rows, fill_grid, report_total
from tillwise.shop import Shop, ShopData
from tillwise.sources.schemas import ORDER_ITEMS, ORDERS

ORDER_VALUE_BANDS = Bins(
    {
        "up_to_50k": 50_000,
        "up_to_100k": 100_000,
        "up_to_200k": 200_000,
        "over_200k": None,
    }
)
IDENTITY_TOLERANCE = 1e-9


def ledger_loss_report(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count the rows checked and dropped in each of the six sales ledger cleaning steps.

    One row per step, to explain the gap between the raw tables and reported revenue.
    """
    shop = Shop.of(spark, data)
    return cleaning_losses(shop.raw(ORDERS), shop.raw(ORDER_ITEMS), shop.period)


def net_sales_lines(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return the ledger's net sales lines, on which all marketing metrics are based.

    One row per distinct priced line of an order that was neither canceled nor returned.
    """
    lines = Shop.of(spark, data).lines(net=True)
    return lines.withColumn("line_amount", F.col("line_amount").cast("double")).drop(
        "is_net"
    )


def monthly_revenue_reconciliation(spark: SparkSession, data: ShopData) -> DataFrame:
    """Reconcile gross and net revenue by month, to explain where finance and marketing figures differ.

    One row per month with sales. Gross revenue counts every order; ``excluded_revenue`` is the part that
    was canceled or returned, and net revenue is the rest.
    """
    return reconcile_months(Shop.of(spark, data).orders(net=False))


def reconcile_months(orders: DataFrame) -> DataFrame:
    """Split each month's gross revenue into net revenue and canceled or returned revenue."""
    is_net = F.col("is_net")
    return orders.groupBy("month").agg(
        total("amount").cast("double").alias("gross_revenue"),
        total("amount", is_net).cast("double").alias("net_revenue"),
        total("amount", ~is_net).cast("double").alias("excluded_revenue"),
        F.count("*").alias("gross_orders"),
        F.count_if(is_net).alias("net_orders"),
        rounded_ratio(F.sum("amount"), F.sum("lines")).alias("mean_line_amount"),
    )


def growth_decomposition(spark: SparkSession, data: ShopData) -> DataFrame:
    """Decompose monthly net revenue into active customers x orders per customer x average order value.

    One row per month with sales, to show whether a change came from reach, frequency or basket size.
    Evaluating the result fails if the product of a month's three factors does not match its revenue.
    """
    factors = _compute_monthly_totals(Shop.of(spark, data)).select(
        "month",
        "customers",
        "orders",
        ratio("orders", "customers").alias("orders_per_customer"),
        ratio("net_revenue", "orders").alias("aov"),
        *cast_to_doubles("net_revenue"),
    )
    error = F.abs(
        F.col("customers") * F.col("orders_per_customer") * F.col("aov")
        - F.col("net_revenue")
    )
    within_tolerance = error <= IDENTITY_TOLERANCE * F.abs("net_revenue")
    return with_row_assertion(
        factors, within_tolerance, "the growth factors do not multiply to net revenue"
    )


def growth_driver_contribution(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute each factor's contribution to growth from the first to the last month and flag the main driver.

    One row per factor of :func:`growth_decomposition`, plus one for net revenue. The factors are
    multiplicative, so their logarithms are additive: a contribution is the factor's log growth divided by
    that of revenue. Ties for the main driver go to the factor listed first.
    """
    totals = F.struct("customers", "orders", "net_revenue", F.lit(1).alias("one"))
    endpoints = _compute_monthly_totals(Shop.of(spark, data)).agg(
        F.min_by(totals, "month").alias("first"),
        F.max_by(totals, "month").alias("last"),
    )
    first, last = F.col("first"), F.col("last")
    factor_ratios = {
        "customers": ("customers", "one"),
        "orders_per_customer": ("orders", "customers"),
        "aov": ("net_revenue", "orders"),
        "net_revenue": ("net_revenue", "one"),
    }
    rows = [
        {
            "place": index,
            "factor": factor,
            "first_value": ratio(first[numerator], first[denominator]),
            "last_value": ratio(last[numerator], last[denominator]),
            "growth": F.when(
                first[denominator] != 0,
                comparable_ratio(
                    last[numerator] * first[denominator],
                    last[denominator] * first[numerator],
                ),
            ),
        }
        for index, (factor, (numerator, denominator)) in enumerate(
            factor_ratios.items()
        )
    ]
    is_revenue = F.col("factor") == "net_revenue"
    factor_growth = F.when(~is_revenue, F.col("growth"))
    factors = endpoints.filter(first.isNotNull()).select(explode_rows(*rows))
    return factors.select(
        "factor",
        "first_value",
        "last_value",
        (F.col("growth") - 1).alias("change"),
        ratio(F.ln("growth"), report_total(F.when(is_revenue, F.ln("growth")))).alias(
            "contribution"
        ),
        (factor_growth.isNotNull() & is_first(factor_growth.desc(), "place")).alias(
            "is_driver"
        ),
    )


def order_amount_bands(
    spark: SparkSession, data: ShopData, bands: Bins = ORDER_VALUE_BANDS
) -> DataFrame:
    """Count net orders with a positive total by order value band.

    One row per band, including empty ones, for setting thresholds such as free shipping. Upper bounds
    are inclusive.
    """
    orders = Shop.of(spark, data).orders(net=True).filter(F.col("amount") > 0)
    band_counts = orders.groupBy(bands.number("amount").alias("band_no")).agg(
        F.count("*").alias("orders")
    )
    labels = dict(enumerate(bands.labels, start=1))
    return fill_grid(band_counts, ["orders"], band_no=labels).select(
        "band_no",
        map_literal_values("band_no", labels).alias("band"),
        "orders",
        rounded_ratio(F.col("orders") * 100, report_total("orders"), 1).alias(
            "percent"
        ),
    )


def _compute_monthly_totals(shop: Shop) -> DataFrame:
    orders = shop.orders(net=True)
    return orders.groupBy("month").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count("*").alias("orders"),
        F.sum("amount").alias("net_revenue"),
    )
