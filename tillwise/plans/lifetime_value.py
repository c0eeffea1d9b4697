"""Customer lifetime value (LTV): realised value per customer and the break-even acquisition cost."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.checks import log_metrics
from tillwise.functions.clock import month_label, shop_time
from tillwise.functions.columns import total
from tillwise.functions.ratios import ratio
from tillwise.operators.percentiles import percentile
from tillwise.operators.ranking import rank_measures, with_position
from tillwise.operators.reshape import explode_rows, fill_grid
from tillwise.period import Period
from tillwise.plans.cohorts import pivot_cohorts, with_cohort_size
from tillwise.plans.timeline import aggregate_customer_months, orders_since_first
from tillwise.shop import Shop, ShopData

PAYBACK_DAYS = 90


def customer_ltv_ranking(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return each buyer's realised revenue and margin, ranked by revenue with the top decile flagged.

    One row per customer with net orders, registered or not, for identifying key accounts.
    Lines missing from the product master have no cost and add no margin; their count is logged.
    """
    buyers = Shop.of(spark, data).buyers(with_margin=True)
    ranked = with_position(
        buyers.select(
            "customer_id", "frequency", "monetary", "margin", "uncosted_lines"
        ),
        [F.desc("monetary"), "customer_id"],
    )
    log_metrics(
        "lifetime value",
        lines_without_cost=ranked.agg(total("uncosted_lines")).first()[0],
    )
    return ranked.select(
        "customer_id",
        F.col("frequency").alias("orders"),
        F.col("monetary").cast("double").alias("revenue_ltv"),
        F.col("margin").cast("double").alias("margin_ltv"),
        "position",
        (F.col("position") * 10 <= F.col("population")).alias("top_tenth"),
    )


def ltv_distribution(spark: SparkSession, data: ShopData) -> DataFrame:
    """Summarise the distribution of revenue and margin per customer, including the top decile's share.

    One row per measure, with exact percentiles. A mean far above the median is skewed by a few large
    accounts and does not represent the value of a typical new customer.
    """
    measures = ["revenue", "margin"]
    buyers = (
        Shop.of(spark, data)
        .buyers(with_margin=True)
        .withColumnRenamed("monetary", "revenue")
    )
    ranked = rank_measures(buyers, "customer_id", measures)
    in_top_decile = (F.col("population") - F.col("position") + 1) * 10 <= F.col(
        "population"
    )
    summary = ranked.groupBy("measure").agg(
        F.count("*").alias("customers"),
        ratio(F.sum("value"), F.count("*")).alias("mean"),
        percentile("value", 50).cast("double").alias("median"),
        percentile("value", 90).cast("double").alias("p90"),
        percentile("value", 99).cast("double").alias("p99"),
        ratio(total("value", in_top_decile), F.sum("value")).alias("top_tenth_share"),
    )
    filled_summary = fill_grid(summary, ["customers"], measure=measures)
    return filled_summary.withColumn("mean_median_gap", ratio("mean", "median") - 1)


def approx_ltv_percentiles(
    spark: SparkSession,
    data: ShopData,
    percents: Sequence[int] = (50, 80, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of revenue per customer, by cohort and for ``all``, without a sort.

    One row per first-purchase month and percentile. Use it when :func:`ltv_distribution` is too expensive.
    The relative rank error within a cohort is at most ``1 / accuracy``.
    """
    buyers = Shop.of(spark, data).buyers()
    members = buyers.withColumn(
        "cohort", F.explode(F.array(month_label("first_time"), F.lit("all")))
    )
    fractions = [percent / 100 for percent in percents]
    cohorts = members.groupBy("cohort").agg(
        F.count("*").alias("size"),
        F.percentile_approx(
            F.col("monetary").cast("double"), fractions, accuracy
        ).alias("estimates"),
    )
    rows = [
        {
            "percentile": percent,
            "customers": F.col("size"),
            "estimate": F.col("estimates")[index],
        }
        for index, percent in enumerate(percents)
    ]
    return cohorts.select("cohort", explode_rows(*rows))


def cohort_ltv_curve(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute monthly and cumulative revenue and margin per customer for each first-purchase cohort.

    One row per cohort and month with sales. Sums are divided by the full cohort size, so the
    cumulative margin shows when the customer acquisition cost is paid back.
    """
    orders = Shop.of(spark, data).customer_orders(net=True, with_margin=True)
    months = aggregate_customer_months(
        orders, F.sum("amount").alias("revenue"), F.sum("margin").alias("margin")
    )
    measures = ["revenue", "margin"]
    cohort_months = months.groupBy("cohort", "months_since").agg(
        F.count("*").alias("active_customers"),
        *[F.sum(name).alias(name) for name in measures],
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("months_since")
    return with_cohort_size(cohort_months).select(
        "cohort",
        "months_since",
        "cohort_size",
        *[
            ratio(name, "cohort_size").alias(f"{name}_per_customer")
            for name in measures
        ],
        *[
            ratio(F.sum(name).over(cumulative_window), "cohort_size").alias(
                f"cumulative_{name}"
            )
            for name in measures
        ],
    )


def cohort_margin_pivot(spark: SparkSession, data: ShopData) -> DataFrame:
    """Pivot cumulative margin per customer to one row per cohort and one column per month since acquisition.

    Reshapes :func:`cohort_ltv_curve` so that cohorts can be compared at the same age.
    """
    shop = Shop.of(spark, data)
    return pivot_cohorts(
        cohort_ltv_curve(spark, shop), "cumulative_margin", shop.period
    )


def acquisition_cost_ceiling(
    spark: SparkSession, data: ShopData, days: int = PAYBACK_DAYS
) -> DataFrame:
    """Compute the break-even acquisition cost: the mean margin over a customer's first ``days`` days.

    Right-censored customers, acquired too late for a full window, are counted but excluded from the mean.
    """
    shop = Shop.of(spark, data)
    orders = orders_since_first(
        shop.customer_orders(net=True, with_margin=True), "margin"
    )
    customers = orders.groupBy(
        "customer_id", is_fully_observed(shop.period, days).alias("eligible")
    ).agg(total("margin", F.col("days_since") <= days).alias("margin"))
    is_eligible = F.col("eligible")
    return customers.agg(
        F.count("*").alias("customers"),
        F.count_if(is_eligible).alias("eligible_customers"),
        F.count_if(~is_eligible).alias("censored_customers"),
        ratio(total("margin", is_eligible), F.count_if(is_eligible)).alias(
            f"mean_margin_{days}d"
        ),
    )


def is_fully_observed(period: Period, days: int) -> Column:
    """Return whether days 0 to ``days`` after ``anchor_time`` all fall within the period."""
    return F.col("anchor_time") <= shop_time(period.last_day - timedelta(days=days))
