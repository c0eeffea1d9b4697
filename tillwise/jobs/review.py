"""Resumable period review that runs the standard reports by topic against one shared ledger."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.checks import LOG, check
from tillwise.jobs.ledger_build import StoredLedger
from tillwise.jobs.monthly_report import monthly_marketing_metrics
from tillwise.jobs.side_figures import review_side_figures, side_figures
from tillwise.operators.reshape import explode_rows, build_grid
from tillwise.plans import (
    channels,
    churn,
    co_purchase,
    cohorts,
    composition,
    consistency,
    demand,
    demographics,
    discounts,
    engagement,
    experiences,
    forecasts,
    funnel,
    lifetime_value,
    products,
    quality,
    revenue,
    segments,
    tracking,
)
from tillwise.shop import LedgerShop, Report, Shop, ShopData
from tillwise.sources.stored import StoredTable
from tillwise.sources.workspace import materialize, new_scratch_path

MAX_CONCURRENT_REPORTS = 6
REPORTS_BY_TOPIC: dict[str, tuple[Report, ...]] = {
    "data_quality": (
        revenue.ledger_loss_report,
        quality.source_quality_checks,
        quality.customer_join_audit,
        quality.customer_master_coverage,
        review_side_figures,
    ),
    "revenue": (
        revenue.monthly_revenue_reconciliation,
        revenue.growth_decomposition,
        revenue.growth_driver_contribution,
        revenue.order_amount_bands,
    ),
    "segments": (
        segments.rfm_segments,
        segments.rfm_segment_summary,
        segments.membership_tier_plans,
    ),
    "cohorts": (
        cohorts.cohort_retention_matrix,
        cohorts.second_purchase_conversion,
        cohorts.cohort_quality_comparison,
    ),
    "funnel": (
        funnel.session_funnel,
        funnel.weekday_hour_conversion,
        tracking.log_order_monthly_reconciliation,
        tracking.log_order_customer_day_match,
    ),
    "products": (
        products.category_portfolio_matrix,
        co_purchase.category_pair_lift,
        co_purchase.product_bundle_candidates,
        products.price_anomaly_diagnosis,
        products.price_anomaly_margin_impact,
    ),
    "discounts": (
        discounts.discount_band_profit,
        discounts.discount_dependent_products,
        discounts.discount_erosion_scenarios,
    ),
    "lifetime_value": (
        lifetime_value.customer_ltv_ranking,
        lifetime_value.ltv_distribution,
        lifetime_value.cohort_ltv_curve,
        lifetime_value.acquisition_cost_ceiling,
    ),
    "churn": (
        churn.churn_threshold_sensitivity,
        churn.repurchase_gap_profile,
        churn.churn_warning_lines,
        churn.churn_risk_scorecard,
        churn.churn_priority_loss,
    ),
    "demand": (
        demand.weekly_revenue_trend,
        demand.hourly_demand_profile,
        demand.channel_peak_hours,
        forecasts.revenue_forecast_backtest,
    ),
    "comparisons": (
        composition.channel_age_strata,
        composition.channel_adjusted_aov,
        experiences.return_experience_effect,
        experiences.discount_first_purchase_effect,
    ),
    "channels": (
        channels.channel_summary_report,
        channels.channel_status_rates,
        channels.channel_status_revenue,
        channels.first_channel_repeat_rate,
        channels.month_channel_pivot,
        channels.category_channel_pivot,
    ),
    "demographics": (
        demographics.age_gender_mix,
        demographics.category_age_mix,
        demographics.gender_channel_totals,
    ),
    "marketing": (
        engagement.daily_active_customers,
        engagement.product_interest_ranking,
        monthly_marketing_metrics,
    ),
}


def half_year_review_run(
    spark: SparkSession,
    data: ShopData,
    out_dir: str | None = None,
    topics: str | Iterable[str] = tuple(REPORTS_BY_TOPIC),
) -> DataFrame:
    """Save every report for the given topics under ``out_dir``, and list them with their row counts.

    Sales are cleaned once, into a ledger shared by all reports. Each directory holds one review. A rerun
    skips completed reports and computes only the missing ones, so topics can also be run individually.
    """
    topics = [topics] if isinstance(topics, str) else topics
    return Review(
        Shop.of(spark, data), out_dir or new_scratch_path(spark, "review")
    ).run(*topics)


@dataclass(frozen=True, eq=False, kw_only=True)
class _CachingShop(LedgerShop):
    """A shop that materializes each shared table once, even when reports request it concurrently."""

    made: dict[Hashable, DataFrame] = field(default_factory=dict)
    locks: dict[Hashable, Lock] = field(default_factory=dict)

    def shared(self, compute: Callable[..., DataFrame], *args: Hashable) -> DataFrame:
        key = (compute, self.period, *args)
        with self.locks.setdefault(key, Lock()):
            if key not in self.made:
                self.made[key] = materialize(compute(self, *args))
        return self.made[key]


class Review:
    """A review stored in one directory: the shared ledger and a ``reports/<topic>/<report>`` table per report."""

    def __init__(self, shop: Shop, out_dir: str) -> None:
        self.shop = shop
        self.out_dir = out_dir
        self.ledger = StoredLedger(shop.spark, out_dir)

    def table(self, report: Report) -> StoredTable:
        """Return the output table for a report."""
        topic = next(
            topic for topic, reports in REPORTS_BY_TOPIC.items() if report in reports
        )
        return StoredTable(
            self.shop.spark, f"{self.out_dir}/reports/{topic}/{report.__name__}"
        )

    def run(self, *topics: str) -> DataFrame:
        """Run the missing reports for the given topics concurrently, since each ends in small Spark stages."""
        if not topics or not set(topics) <= set(REPORTS_BY_TOPIC):
            raise ValueError(f"choose topics from {', '.join(REPORTS_BY_TOPIC)}")
        spark = self.shop.spark
        shop = self._shop_with_ledger
        with ThreadPoolExecutor(MAX_CONCURRENT_REPORTS) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(self._save), shop, topic, report
                )
                for topic in dict.fromkeys(topics)
                for report in REPORTS_BY_TOPIC[topic]
            ]
        summaries = [future.result() for future in futures]
        if set(topics) == set(REPORTS_BY_TOPIC):
            self._check_consistency()
        return build_grid(spark).select(explode_rows(*summaries))

    def _check_consistency(self) -> None:
        """Fail if the saved reports disagree, which happens when the raw tables change between runs."""
        comparisons = consistency.compare_reports(
            lambda report: self.table(report).read()
        )
        mismatch = comparisons.filter(~F.col("agrees")).first()
        check(mismatch is None, f"the review's reports disagree: {mismatch}")

    @cached_property
    def _shop_with_ledger(self) -> Shop:
        """The shop backed by this review's ledger and order totals, which are built on first access."""
        self.ledger.build_once(self.shop)
        shop = self.ledger.serve(self.shop)
        table = StoredTable(shop.spark, f"{self.out_dir}/order_totals")
        totals = table.read_or_write(lambda: shop.orders(net=False, with_margin=True))
        return _CachingShop(**(vars(shop) | {"totals": totals}))

    def _result(self, shop: Shop, report: Report) -> DataFrame:
        """Compute a report without saving it. Cleaning loss metrics are reused from the ledger build."""
        if report is revenue.ledger_loss_report:
            return self.ledger.losses.read()
        return (
            side_figures(shop)
            if report is review_side_figures
            else report(shop.spark, shop)
        )

    def _save(self, shop: Shop, topic: str, report: Report) -> dict[str, object]:
        table = self.table(report)
        saved = table.read_or_write(lambda: self._result(shop, report))
        LOG.info("review: %s is complete", table.path)
        return {
            "topic": topic,
            "report": report.__name__,
            "row_count": F.lit(saved.count()).cast("long"),
        }
