"""The recurring monthly marketing report."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.checks import check
from tillwise.functions.clock import month_label, month_start
from tillwise.functions.columns import total
from tillwise.functions.money import cast_to_doubles
from tillwise.functions.ratios import ratio
from tillwise.operators.reshape import fill_grid
from tillwise.period import Period, parse_month
from tillwise.plans.funnel import reached_stage
from tillwise.plans.timeline import aggregate_customer_months
from tillwise.shop import Shop, ShopData
from tillwise.sources import files
from tillwise.sources.schemas import CHANNELS
from tillwise.sources.tables import write_csv
from tillwise.sources.workspace import materialize, new_scratch_path

RATE_COLUMNS = ("new_customer_share", "m1_retention", "funnel_rate")


def monthly_marketing_report(
    spark: SparkSession,
    data: ShopData,
    month: str | None = None,
    save: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Run :func:`monthly_marketing_metrics` and save one CSV file per month.

    Returns one row per month, or only the row for ``month`` (``yyyy-MM``). Saving validates the metrics
    first, then publishes each month's file atomically, leaving other months untouched.
    """
    report = monthly_marketing_metrics(spark, data, month)
    if save:
        report = materialize(report)
        _validate_metrics(report.collect())
        _save(report, out_dir or new_scratch_path(spark, "monthly-reports"))
    return report


def monthly_marketing_metrics(
    spark: SparkSession, data: ShopData, month: str | None = None
) -> DataFrame:
    """Compute monthly net revenue, average order value per channel, new-customer share, retention and funnel rate.

    ``month`` (``yyyy-MM``) selects one month of the period; its row is the same as in a full run.
    """
    shop = Shop.of(spark, data)
    period = Period.of_month(parse_month(month)) if month else shop.period
    if period.start not in shop.period.months:
        raise ValueError(f"{month} lies outside the reporting period")
    return _compute_sales_metrics(shop, period).join(
        _compute_funnel_rates(shop, period), "month", "left"
    )


def _compute_sales_metrics(shop: Shop, period: Period) -> DataFrame:
    """Compute monthly sales metrics. Cohorts depend on all earlier months of the shop's period, but no later ones."""
    period_to_date = Period(shop.period.start, period.end)
    channel_totals: dict[str, Column] = {}
    for channel in CHANNELS:
        channel_totals[f"{channel}_revenue"] = total(
            "amount", F.col("channel") == channel
        )
        channel_totals[f"{channel}_orders"] = F.count_if(F.col("channel") == channel)
    customer_months = aggregate_customer_months(
        replace(shop, period=period_to_date).orders(net=True),
        F.sum("amount").alias("revenue"),
        *[measure.alias(name) for name, measure in channel_totals.items()],
    )
    is_new = F.col("months_since") == 0
    aovs = {
        f"aov_{name}": ratio(F.sum(f"{name}_revenue"), F.sum(f"{name}_orders"))
        for name in CHANNELS
    }
    monthly_sales = customer_months.groupBy("month").agg(
        F.sum("revenue").alias("net_revenue"),
        *[aov.alias(name) for name, aov in aovs.items()],
        ratio(total("revenue", is_new), F.sum("revenue")).alias("new_customer_share"),
        F.count_if(is_new).alias("joined"),
        F.count_if(F.col("months_since") == 1).alias("retained"),
    )
    retention = ratio("retained", F.lag("joined").over(Window.orderBy("month")))
    metrics = fill_grid(
        monthly_sales,
        ["net_revenue", "joined", "retained"],
        month=period_to_date.months,
    ).select(
        "month",
        *cast_to_doubles("net_revenue"),
        *aovs,
        "new_customer_share",
        retention.alias("m1_retention"),
    )
    return metrics.filter(F.col("month") >= period.start)


def _compute_funnel_rates(shop: Shop, period: Period) -> DataFrame:
    stages = ("view", "purchase")
    events = shop.events(period.start, period.end).filter(
        F.col("event_type").isin(*stages)
    )
    sessions = events.groupBy(
        month_start("event_time").alias("month"), "session_id"
    ).agg(*[reached_stage(stage).alias(stage) for stage in stages])
    purchases = F.nullif(F.count_if("purchase"), F.lit(0))
    return sessions.groupBy("month").agg(
        ratio(purchases, F.count_if("view")).alias("funnel_rate")
    )


def _validate_metrics(rows: Sequence[Row]) -> None:
    for row in rows:
        check(
            row.net_revenue >= 0,
            f"net revenue of {row.month:%Y-%m} is negative: {row.net_revenue}",
        )
        for name in RATE_COLUMNS:
            check(
                row[name] is None or 0 <= row[name] <= 1,
                f"{name} of {row.month:%Y-%m} is {row[name]}",
            )


def _save(report: DataFrame, out_dir: str) -> None:
    spark = report.sparkSession
    staging_dir = files.create_temp_dir(spark, out_dir, "_drafts") + "/csv"
    output = report.select(
        "month", "net_revenue", *RATE_COLUMNS, month_label("month").alias("label")
    )
    write_csv(output.repartition("label"), staging_dir, partition_by=("label",))
    for staged_file in files.find(spark, staging_dir, "label=*/part-*.csv"):
        label = staged_file.split("/")[-2].removeprefix("label=")
        files.publish(spark, staged_file, f"{out_dir}/monthly_report_{label}.csv")
