"""First-purchase cohort reports: retention, time to repurchase and cohort quality."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.checks import log_metrics
from tillwise.functions.clock import elapsed_days, month_start, shop_time
from tillwise.functions.columns import is_true, total, map_literal_values
from tillwise.functions.money import cast_to_doubles
from tillwise.functions.ratios import ratio
from tillwise.operators.aggregates import most_frequent
from tillwise.operators.reshape import fill_axis, report_total
from tillwise.period import Period, add_months
from tillwise.plans.timeline import (
    aggregate_customer_months,
    get_first_orders,
    orders_since_first,
)
from tillwise.shop import Shop, ShopData, exclude_guests
from tillwise.sources.schemas import CHANNELS
from tillwise.sources.workspace import materialize

FIRST_MONTH_DAYS = 30
# A relative change in revenue per customer below this fraction is reported as "kept" (unchanged).
QUALITY_TOLERANCE = Decimal("0.1")


def cohort_retention_matrix(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort.

    Returns one row per cohort and month offset from the first purchase. Retention is null for months with
    no purchases; ``observed`` distinguishes these from months after the end of the period.
    """
    shop = Shop.of(spark, data)
    customer_months = aggregate_customer_months(
        exclude_guests(shop.ledger_headers(net=True))
    )
    active_counts = customer_months.groupBy("cohort", "months_since").agg(
        F.count("*").alias("active_customers")
    )
    matrix = fill_axis(
        active_counts,
        ["cohort"],
        "months_since",
        F.lit(list(range(len(shop.period.months)))),
    )
    return with_cohort_size(matrix).select(
        "cohort",
        "months_since",
        "cohort_size",
        (F.add_months("cohort", "months_since") < shop.period.end).alias("observed"),
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"),
    )


def cohort_retention_pivot(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return a retention triangle with one row per cohort and one column per month since first purchase.

    Pivots :func:`cohort_retention_matrix` for use in a heat map.
    """
    shop = Shop.of(spark, data)
    return pivot_cohorts(cohort_retention_matrix(spark, shop), "retention", shop.period)


def pivot_cohorts(matrix: DataFrame, measure: str, period: Period) -> DataFrame:
    """Pivot a cohort-by-month measure into the columns ``month_0``, ``month_1`` and so on."""
    month_cols = [f"month_{offset}" for offset in range(len(period.months))]
    labeled = matrix.withColumn("heading", F.concat(F.lit("month_"), "months_since"))
    return (
        labeled.groupBy("cohort", "cohort_size")
        .pivot("heading", month_cols)
        .agg(F.max(measure))
    )


def with_cohort_size(matrix: DataFrame) -> DataFrame:
    """Add ``cohort_size`` from each cohort's month 0 count, when all of its customers are active."""
    initial_customers = F.when(F.col("months_since") == 0, F.col("active_customers"))
    return matrix.withColumn("cohort_size", report_total(initial_customers, "cohort"))


def second_purchase_conversion(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute the 30-day second purchase conversion rate by first-order attribute.

    Returns one row per ``dimension`` and ``value``. The attributes are the first order's channel, its most
    frequent category by line count, and whether it was discounted. Customers who first ordered in the last
    month are excluded because their 30-day window is incomplete. Their count and the lowest-converting
    channel are logged.
    """
    shop = Shop.of(spark, data)
    order_categories = exclude_guests(shop.order_categories(net=True))
    orders = order_categories.groupBy(
        "order_id", "customer_id", "order_time", "channel"
    ).agg(
        most_frequent("category", "lines").alias("category"),
        F.bool_or("discounted").cast("string").alias("discounted"),
    )
    dimensions = ["channel", "category", "discounted"]
    first_orders = materialize(get_first_orders(orders, *dimensions))
    has_full_window = F.col("order_time") < shop_time(shop.period.last_month)
    converted = is_true(F.col("days_to_second") <= FIRST_MONTH_DAYS)
    eligible = first_orders.filter(has_full_window).withColumn("converted", converted)

    channel_rates = eligible.groupBy("channel").agg(
        F.avg(F.col("converted").cast("int")).alias("rate")
    )
    lowest_rate_row = channel_rates.orderBy("rate", "channel").first()
    log_metrics(
        "second purchase",
        too_recent_customers=first_orders.filter(~has_full_window).count(),
        weakest_channel=lowest_rate_row and lowest_rate_row.channel,
    )
    return (
        eligible.unpivot("converted", dimensions, "dimension", "value")
        .dropna(subset=["value"])
        .groupBy("dimension", "value")
        .agg(
            F.count("*").alias("customers"), F.count_if("converted").alias("converted")
        )
        .withColumn("conversion_rate", ratio("converted", "customers"))
    )


def cohort_quality_comparison(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compare the early (A) and late (B) cohorts over each customer's first 30 days.

    A first ordered in the period's first two months and B in the two months before the last. Full-period
    metrics are included to show their bias toward A, which has a longer observation window.
    """
    shop = Shop.of(spark, data)
    period = shop.period
    cohort_by_month = {
        period.months_before_end(3): "B",
        period.months_before_end(2): "B",
    }
    cohort_by_month |= {period.start: "A", add_months(period.start, 1): "A"}
    orders = orders_since_first(shop.customer_orders(net=True), "channel", "amount")
    cohort_orders = orders.withColumn(
        "cohort", map_literal_values(month_start("anchor_time"), cohort_by_month)
    )

    in_window = F.col("days_since") <= FIRST_MONTH_DAYS
    filters = {"30d": in_window, "all": F.lit(True)}
    filters |= {
        channel: in_window & (F.col("channel") == channel) for channel in CHANNELS
    }
    measures = {
        f"orders_{name}": F.count_if(condition) for name, condition in filters.items()
    }
    measures |= {
        f"revenue_{name}": total("amount", condition)
        for name, condition in filters.items()
    }
    totals = (
        cohort_orders.dropna(subset=["cohort"])
        .groupBy("cohort", "customer_id")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .groupBy("cohort")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("orders_30d") > 1).alias("repurchasers"),
            *[F.sum(name).alias(name) for name in measures],
        )
    )
    return totals.select(
        "cohort",
        "customers",
        *cast_to_doubles("revenue_30d"),
        ratio("revenue_30d", "customers").alias("per_customer_30d"),
        ratio("repurchasers", "customers").alias("repurchase_rate"),
        ratio("revenue_30d", "orders_30d").alias("aov"),
        *[
            ratio(f"revenue_{channel}", f"orders_{channel}").alias(f"aov_{channel}")
            for channel in CHANNELS
        ],
        *cast_to_doubles("revenue_all"),
        ratio("revenue_all", "customers").alias("per_customer_all"),
        _quality_verdict().alias("verdict"),
    )


def repurchase_survival_curve(spark: SparkSession, data: ShopData) -> DataFrame:
    """Estimate the share of customers without a second order, by elapsed days and acquisition channel.

    Uses the Kaplan-Meier estimator on order headers. Customers who have not ordered again are
    right-censored at the end of the period rather than counted as churned.
    """
    shop = Shop.of(spark, data)
    first_orders = get_first_orders(exclude_guests(shop.headers(net=True)), "channel")
    days = F.coalesce(
        "days_to_second", elapsed_days("order_time", shop_time(shop.period.end))
    )
    durations = first_orders.groupBy(
        F.col("channel").alias("first_channel"), days.alias("days")
    ).agg(
        F.count("days_to_second").alias("repurchased"),
        F.count_if(F.isnull("days_to_second")).alias("censored"),
    )
    channel_window = Window.partitionBy("first_channel")
    at_risk = F.sum(F.col("repurchased") + F.col("censored")).over(
        channel_window.orderBy(F.desc("days"))
    )
    risk_table = durations.select(
        "first_channel", "days", at_risk.alias("at_risk"), "repurchased", "censored"
    )
    survival_rate = F.product(1 - ratio("repurchased", "at_risk")).over(
        channel_window.orderBy("days")
    )
    return risk_table.withColumn("still_waiting", survival_rate)


def _quality_verdict() -> Column:
    """Classify B's revenue per customer relative to A's, cross-multiplying for an exact tolerance check."""

    def get_cohort_total(cohort: str, measure: str) -> Column:
        return report_total(F.when(F.col("cohort") == cohort, F.col(measure)))

    scaled_a = get_cohort_total("A", "revenue_30d") * get_cohort_total("B", "customers")
    scaled_b = get_cohort_total("B", "revenue_30d") * get_cohort_total("A", "customers")
    relative_change = ratio(scaled_b - scaled_a, scaled_a)
    return (
        F.when(F.abs(scaled_b - scaled_a) < F.abs(scaled_a) * QUALITY_TOLERANCE, "kept")
        .when(relative_change > 0, "improved")
        .when(relative_change < 0, "worsened")
    )
