"""Reconciliation of metrics that multiple reports compute independently."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import total
from tillwise.operators.reshape import explode_rows
from tillwise.operators.stacking import union_tagged
from tillwise.plans import channels, demand, discounts, quality, revenue
from tillwise.shop import Report, Shop, ShopData
from tillwise.sources.schemas import ORDER_ITEMS, ORDERS

RELATIVE_TOLERANCE = 1e-9


def report_consistency_checks(spark: SparkSession, data: ShopData) -> DataFrame:
    """Check that net revenue, net order and duplicate row totals match across reports.

    Returns one row per metric and report. Run this after changing a cleaning rule or a source: a mismatch
    identifies the report that has drifted from the others.
    """
    shop = Shop.of(spark, data).cleaned_once()
    return compare_reports(lambda report: report(spark, shop))


def compare_reports(get_result: Callable[[Report], DataFrame]) -> DataFrame:
    """Compare each report's metrics with the median across reports.

    ``get_result`` supplies the output of a given report. Returns one row per metric and report.
    """
    is_actual = F.col("scenario") == "actual"
    is_duplicate_sale = (F.col("rule") == "repeated_row") & F.col("source").isin(
        ORDERS.name, ORDER_ITEMS.name
    )
    all_channels = F.col("store") + F.col("web") + F.col("app") + F.col("other")
    metrics_by_report = {
        revenue.monthly_revenue_reconciliation: {
            "net_revenue": total(F.col("gross_revenue") - F.col("excluded_revenue")),
            "net_orders": total("net_orders"),
        },
        revenue.growth_decomposition: {
            "net_revenue": total(F.col("orders") * F.col("aov")),
            "net_orders": total("orders"),
        },
        demand.weekly_revenue_trend: {"net_revenue": total("net_revenue")},
        demand.hourly_demand_profile: {"net_orders": total("orders")},
        channels.month_channel_pivot: {"net_revenue": total(all_channels)},
        discounts.discount_erosion_scenarios: {
            "net_revenue": total("revenue", is_actual)
        },
        revenue.ledger_loss_report: {
            "repeated_rows": total("rows_lost", F.col("step").endswith("_repeats"))
        },
        quality.source_quality_checks: {
            "repeated_rows": total("violations", is_duplicate_sale)
        },
    }
    metric_dfs = {
        report.__name__: get_result(report).select(
            explode_rows(
                *[
                    {"figure": name, "value": value.cast("double")}
                    for name, value in metrics.items()
                ]
            )
        )
        for report, metrics in metrics_by_report.items()
    }
    median = F.median("value").over(Window.partitionBy("figure"))
    is_consistent = F.abs(F.col("value") - median) <= RELATIVE_TOLERANCE * F.abs(median)
    return union_tagged(metric_dfs, "report").select(
        "figure", "report", "value", is_consistent.alias("agrees")
    )
