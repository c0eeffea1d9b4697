"""Churn reports: inactivity thresholds and customer risk scores."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.checks import log_metrics
from tillwise.functions.clock import elapsed_days, shop_time
from tillwise.functions.columns import is_true, total
from tillwise.functions.money import cast_to_doubles
from tillwise.functions.ratios import ratio
from tillwise.operators.percentiles import build_histogram, percentile
from tillwise.operators.ranking import with_position
from tillwise.operators.reshape import explode_rows, fill_grid
from tillwise.plans.timeline import order_days
from tillwise.shop import Shop, ShopData, exclude_guests
from tillwise.sources.workspace import materialize

FIXED_THRESHOLD_DAYS = (60, 90, 120)
TOO_RECENT_DAYS = 30
RECENCY_CUTOFF_DAYS = 45
HIGH_RISK_SCORE = 4
RISK_POINT_COLUMNS = ("recency_points", "frequency_points", "visit_points")


def churn_threshold_sensitivity(
    spark: SparkSession,
    data: ShopData,
    thresholds: Sequence[int] = FIXED_THRESHOLD_DAYS,
) -> DataFrame:
    """Compute the churn rate at several inactivity thresholds, in days.

    Returns one row per threshold. Retail has no explicit churn event, so this shows how sensitive the rate
    is to the threshold. The 75th and 90th percentiles of the gaps between orders are added to ``thresholds``.
    Single-order customers contribute no gap but can still churn; their count is logged.
    """
    shop = Shop.of(spark, data)
    recency = elapsed_days("last_time", shop_time(shop.period.end))
    inactivity = materialize(
        _count_inactivity_periods(
            exclude_guests(shop.ledger_headers(net=True)), recency
        )
    )
    log_metrics(
        "churn",
        single_order_customers=inactivity.agg(total("single_order_customers")).first()[
            0
        ],
    )
    p75, p90 = (
        None if gap is None else math.floor(gap)
        for gap in _compute_gap_percentiles(inactivity, 75, 90)
    )
    rows = [
        {
            "threshold_days": days,
            "is_p75": days == p75,
            "is_p90": days == p90,
            "customers": total("customers"),
            "churned": total("customers", F.col("days") > days),
        }
        for days in sorted({*thresholds, p75, p90} - {None})
    ]
    return inactivity.select(explode_rows(*rows)).withColumn(
        "churn_rate", ratio("churned", "customers")
    )


def repurchase_gap_profile(spark: SparkSession, data: ShopData) -> DataFrame:
    """Summarize the distributions of gaps between orders and of recency, using only order headers.

    Returns two rows, ``gap_days`` and ``recency_days``, with exact quartiles. The gaps are the baseline for
    assessing a customer's current inactivity. Gaps are whole 24-hour periods; recency is in calendar days,
    so an order on the period's last day has a recency of 1.
    """
    measures = {"gaps": "gap_days", "customers": "recency_days"}
    counts = _count_header_inactivity_periods(Shop.of(spark, data)).withColumnsRenamed(
        measures
    )
    histogram = build_histogram(
        counts.unpivot("days", list(measures.values()), "measure", "count"),
        "days",
        "count",
        ["measure"],
    )
    weight = F.col("observations").cast("decimal(20,0)")
    days = F.col("days")
    n = F.sum(weight)
    sum_of_days = F.sum(weight * days)
    sum_of_squares = F.sum(weight * days * days)
    percents = {"p25": 25, "median": 50, "p75": 75, "p90": 90}
    profile = histogram.groupBy("measure").agg(
        F.sum("observations").alias("observations"),
        ratio(sum_of_days, n).alias("mean"),
        F.sqrt(
            ratio(n * sum_of_squares - sum_of_days * sum_of_days, n * (n - 1))
        ).alias("stddev"),
        F.min(days).alias("minimum"),
        *[
            percentile(days, percent).cast("double").alias(name)
            for name, percent in percents.items()
        ],
        F.max(days).alias("maximum"),
    )
    return fill_grid(profile, ["observations"], measure=measures.values())


def churn_warning_lines(spark: SparkSession, data: ShopData) -> DataFrame:
    """Derive warning and churn thresholds from the gaps between orders, and count the customers past each.

    Returns one row showing when to send a reminder and when to treat a customer as churned. The warning
    threshold is the 75th percentile rounded to the nearest 10 days; the churn threshold is the 90th.
    Customers who ordered in the last 30 days are censored because their outcome is not yet known.
    """
    inactivity = materialize(_count_header_inactivity_periods(Shop.of(spark, data)))
    p75, p90 = _compute_gap_percentiles(inactivity, 75, 90)
    warning_days = F.lit(None if p75 is None else int(round(p75, -1))).cast("int")
    churn_days = F.lit(p90).cast("double")

    def count_inactive_customers(threshold: Column) -> Column:
        return F.when(
            threshold.isNotNull(), total("customers", F.col("days") > threshold)
        )

    return inactivity.agg(
        warning_days.alias("warning_days"),
        churn_days.alias("churn_days"),
        total("customers").alias("customers"),
        total("single_order_customers").alias("single_order_customers"),
        count_inactive_customers(warning_days).alias("past_warning"),
        count_inactive_customers(churn_days).alias("past_churn"),
        total("customers", F.col("days") <= TOO_RECENT_DAYS).alias(
            "censored_customers"
        ),
    )


def churn_risk_scorecard(
    spark: SparkSession, data: ShopData, recency_cutoff: int = RECENCY_CUTOFF_DAYS
) -> DataFrame:
    """Score each buyer's churn risk from 0 to 6, flagging high-value, high-risk customers as priority.

    Returns one row per customer with net orders, for targeting retention campaigns. The score drops by up
    to two points each for recency, frequency and a site visit since the start of the period's last month.
    High value means spend at or above the median.
    """
    scorecard = Shop.of(spark, data).shared(_build_scorecard, recency_cutoff)
    return scorecard.withColumn("spend", F.col("spend").cast("double")).drop(
        *RISK_POINT_COLUMNS
    )


def churn_priority_list(
    spark: SparkSession, data: ShopData, recency_cutoff: int = RECENCY_CUTOFF_DAYS
) -> DataFrame:
    """Rank high-value, high-risk customers by spend, with a breakdown of each risk score.

    Returns one row per priority customer in :func:`churn_risk_scorecard`. An order within ``recency_cutoff``
    days earns one point, or two if it is within half the cutoff. Ties are broken by customer id.
    """
    priority_customers = materialize(
        Shop.of(spark, data).shared(_build_scorecard, recency_cutoff).filter("priority")
    )
    return with_position(priority_customers, [F.desc("spend"), "customer_id"]).select(
        "position",
        "customer_id",
        "recency",
        "frequency",
        *cast_to_doubles("spend"),
        *RISK_POINT_COLUMNS,
        "risk_score",
    )


def churn_priority_loss(
    spark: SparkSession, data: ShopData, recency_cutoff: int = RECENCY_CUTOFF_DAYS
) -> DataFrame:
    """Aggregate customers and spend by risk and value segment, with the annual revenue at risk.

    Returns four rows, based on :func:`churn_risk_scorecard`. ``annual_loss`` is the annualized spend of
    high-value, high-risk customers, an upper bound on the value of retaining them.
    """
    shop = Shop.of(spark, data)
    scorecard = shop.shared(_build_scorecard, recency_cutoff)
    totals = scorecard.groupBy("high_risk", "high_value").agg(
        F.count("*").alias("customers"), F.sum("spend").alias("spend")
    )
    segments = fill_grid(
        totals,
        ["customers", "spend"],
        high_risk=[False, True],
        high_value=[False, True],
    )
    annual_spend = F.col("spend").cast("double") * (12 / len(shop.period.months))
    return segments.select(
        "high_risk",
        "high_value",
        "customers",
        *cast_to_doubles("spend"),
        F.when(F.col("high_risk") & F.col("high_value"), annual_spend).alias(
            "annual_loss"
        ),
    )


def _build_scorecard(shop: Shop, recency_cutoff: int) -> DataFrame:
    buyers = materialize(
        shop.buyers().select(
            "customer_id", "recency", "frequency", F.col("monetary").alias("spend")
        )
    )
    frequencies = build_histogram(buyers, "frequency", F.lit(1))
    freq_p33, freq_p66 = frequencies.agg(
        percentile("frequency", 33), percentile("frequency", 66)
    ).first()
    ranked_by_spend = with_position(
        buyers.select("spend", "customer_id"), ["spend", "customer_id"]
    )
    median_spend = ranked_by_spend.agg(percentile("spend", 50)).first()[0]

    recent_events = shop.events(start=shop.period.last_month)
    visitors = (
        recent_events.select("customer_id")
        .distinct()
        .withColumn("visited", F.lit(True))
    )
    customers = buyers.join(visitors, "customer_id", "left").withColumn(
        "visited", is_true("visited")
    )
    recency = F.col("recency")
    frequency = F.col("frequency")
    visited = F.col("visited")
    scoring_conditions = [
        (recency <= recency_cutoff, recency <= recency_cutoff / 2),
        (frequency >= freq_p33, frequency >= freq_p66),
        (visited, visited),
    ]
    points = [
        first.cast("int") + second.cast("int") for first, second in scoring_conditions
    ]
    risk_score = 6 - sum(points)
    high_risk = risk_score >= HIGH_RISK_SCORE
    high_value = F.col("spend") >= median_spend
    return customers.withColumns(
        {
            "risk_score": risk_score,
            "high_risk": high_risk,
            "high_value": high_value,
            "priority": high_risk & high_value,
            **dict(zip(RISK_POINT_COLUMNS, points)),
        }
    )


def _count_header_inactivity_periods(shop: Shop) -> DataFrame:
    """Apply :func:`_count_inactivity_periods` to net order headers, with recency in calendar days."""
    recency = F.datediff(F.lit(shop.period.end), "order_date")
    return _count_inactivity_periods(exclude_guests(shop.headers(net=True)), recency)


def _count_inactivity_periods(orders: DataFrame, recency: Column) -> DataFrame:
    """Count ``gaps`` between orders and currently inactive ``customers`` by duration in ``days``.

    ``recency`` gives the days since the latest order, evaluated on each customer's last ``order_days`` row.
    """
    is_last = F.isnull("next_time")
    interday_row = {
        "days": F.when(is_last, recency).otherwise(
            elapsed_days("last_time", "next_time")
        ),
        "gaps": (~is_last).cast("long"),
        "silent": is_last,
        "single": is_last & F.col("is_first_day") & (F.col("orders") == 1),
    }
    same_day_row = {
        "days": 0,
        "gaps": F.col("orders") - 1,
        "silent": False,
        "single": False,
    }
    inactivity_periods = order_days(orders).select(
        explode_rows(interday_row, same_day_row)
    )
    return inactivity_periods.groupBy("days").agg(
        F.sum("gaps").alias("gaps"),
        F.count_if("silent").alias("customers"),
        F.count_if("single").alias("single_order_customers"),
    )


def _compute_gap_percentiles(
    inactivity: DataFrame, *percents: int
) -> Sequence[Decimal | None]:
    histogram = build_histogram(inactivity, "days", "gaps")
    return histogram.agg(*[percentile("days", percent) for percent in percents]).first()
