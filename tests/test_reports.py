"""Test report results, options and logged metrics on datasets small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.shops import make_line_item
from tillwise.plans import (
    churn,
    cohorts,
    composition,
    demand,
    discounts,
    engagement,
    experiences,
    forecasts,
    funnel,
    lifetime_value,
    quality,
    revenue,
)


def test_excludes_only_exact_canceled_or_returned_statuses(spark, shop):
    for status, price in {"canceled": 1, "returned": 2, "Canceled": 4, None: 3}.items():
        shop.order(
            None,
            "2024-06-30 23:59:59",
            make_line_item(price),
            make_line_item(None),
            status=status,
        )
    shop.order(7, "2024-07-01 00:00:00", make_line_item(100))
    monthly_revenue = revenue.monthly_revenue_reconciliation(spark, shop.write())
    assert_same_rows(monthly_revenue, [(date(2024, 6, 1), 10.0, 7.0, 3.0, 4, 2, 2.0)])


def test_order_amount_on_boundary_falls_in_lower_band(spark, shop):
    shop.order(7, "2024-01-01 10:00:00", *[make_line_item(0.1, quantity=5000)] * 100)
    shop.order(7, "2024-01-01 10:00:00", make_line_item(50_000.01))
    shop.order(7, "2024-01-01 10:00:00", make_line_item(quantity=0))
    bands = revenue.order_amount_bands(spark, shop.write()).select(
        "band_no", "orders", "percent"
    )
    assert_same_rows(bands, [(1, 1, 50.0), (2, 1, 50.0), (3, 0, 0.0), (4, 0, 0.0)])


def test_growth_driver_tie_flags_first_factor(spark, shop):
    shop.order(1, "2024-01-01 10:00:00", make_line_item(0.7))
    for customer in (1, 2, 3):
        shop.order(customer, "2024-03-01 10:00:00", make_line_item(2.1))
    factors = revenue.growth_driver_contribution(spark, shop.write())
    expected = [
        ("customers", 2.0, 0.5, True),
        ("orders_per_customer", 0.0, 0.0, False),
        ("aov", 2.0, 0.5, False),
        ("net_revenue", 8.0, 1.0, False),
    ]
    assert_same_rows(factors.drop("first_value", "last_value"), expected)


def test_second_purchase_conversion_window_ends_just_before_31_days(
    spark, shop, logged_figures
):
    for customer, channel, reorder_ts in [
        (1, "web", "2024-02-01 09:59:59"),
        (2, "app", "2024-02-01 10:00:00"),
    ]:
        shop.order(customer, "2024-01-01 10:00:00", make_line_item(), channel=channel)
        shop.order(customer, reorder_ts, make_line_item())
    shop.order(3, "2024-06-01 00:00:00", make_line_item())
    expected = [
        ("channel", "web", 1, 1, 1.0),
        ("channel", "app", 1, 0, 0.0),
        ("discounted", "false", 2, 1, 0.5),
    ]
    assert_same_rows(cohorts.second_purchase_conversion(spark, shop.write()), expected)
    assert logged_figures() == [{"too_recent_customers": 1, "weakest_channel": "app"}]


@pytest.mark.parametrize(
    ("late_spend", "verdict"), [(90, "worsened"), (90.01, "kept"), (110, "improved")]
)
def test_cohort_verdict_changes_at_ten_percent_threshold(
    spark, shop, late_spend, verdict
):
    shop.order(1, "2024-02-29 23:59:59", make_line_item(100))
    shop.order(2, "2024-04-01 00:00:00", make_line_item(late_spend))
    comparison = cohorts.cohort_quality_comparison(spark, shop.write())
    assert_same_rows(comparison.select("verdict"), [(verdict,)] * 2)


def test_churn_warning_threshold_rounds_half_to_even(spark, shop, logged_figures):
    shop.order(1, "2024-05-01 10:00:00", make_line_item())
    shop.order(1, "2024-05-26 10:00:00", make_line_item())
    shop.order(2, "2024-06-06 23:00:00", make_line_item())
    assert_same_rows(
        churn.churn_warning_lines(spark, shop.write()), [(20, 25.0, 2, 1, 2, 1, 1)]
    )
    rates = churn.churn_threshold_sensitivity(spark, shop.folder, thresholds=[23])
    assert_same_rows(
        rates, [(23, False, False, 2, 2, 1.0), (25, True, True, 2, 1, 0.5)]
    )
    assert logged_figures() == [{"single_order_customers": 1}]


def test_funnel_breaks_timestamp_ties_by_log_id(spark, shop):
    for session, event_types in enumerate(
        [("view", "cart", "purchase"), ("cart", "view", "purchase")]
    ):
        for event_type in event_types:
            shop.event(None, "2024-01-31 23:59:59", event_type, session=session)
    monthly_funnel = funnel.ordered_session_funnel(spark, shop.write())
    assert_same_rows(monthly_funnel, [(date(2024, 1, 1), 2, 2, 1, 1, 0.0)])


def test_interest_weights_recency_factor_and_top_n_are_configurable(spark, shop):
    shop.event(7, "2023-06-15 10:00:00", "search", product=1)
    shop.event(7, "2024-05-15 10:00:00", "search", product=1)
    shop.event(7, "2024-05-15 10:00:00", "purchase", product=2)
    weights = {"search": 0.1}
    ranking = engagement.product_interest_ranking(
        spark, shop.write(), weights, recent_factor=2, top=1
    )
    assert ranking.collect() == [(1, 1, 0.3, None, None, None)]


def test_discount_dependence_min_units_is_configurable(spark, shop):
    shop.order(
        7,
        "2024-01-01 10:00:00",
        make_line_item(quantity=4, discount=0.25),
        make_line_item(),
    )
    assert discounts.discount_dependent_products(spark, shop.write()).isEmpty()
    dependent_products = discounts.discount_dependent_products(
        spark, shop.folder, min_units=5
    )
    assert_same_rows(dependent_products, [(1, None, None, 5, 4, 1, 0.8, 0.2, False)])


def test_seed_affects_only_control_group(spark, sample_dir):
    def get_repurchaser_counts(seed: int) -> dict[str, int]:
        groups = experiences.return_experience_effect(spark, sample_dir, seed).filter(
            "stratum = 0"
        )
        return dict(groups.select("study_group", "repurchasers").collect())

    first = get_repurchaser_counts(1)
    second = get_repurchaser_counts(2)
    assert (
        first["returned"] == second["returned"]
        and first["control"] != second["control"]
    )


def test_age_mix_adjustment_can_reverse_channel_aov_ranking(spark, shop):
    young = shop.customer(born="2000-01-01")
    old = shop.customer(born="1960-01-01")
    orders = (
        [(young, "app", 20)] * 3
        + [(old, "app", 110), (young, "web", 10)]
        + [(old, "web", 100)] * 3
    )
    for customer, channel, price in orders:
        shop.order(
            customer, "2024-01-01 10:00:00", make_line_item(price), channel=channel
        )
    comparison = composition.channel_adjusted_aov(spark, shop.write())
    assert_same_rows(
        comparison,
        [("app", 4, 42.5, 2.0, 0, 87.5, True), ("web", 4, 77.5, 2.0, 0, 77.5, True)],
    )


def test_weeks_without_sales_count_as_zero(spark, shop):
    shop.order(7, "2024-01-07 23:59:59", make_line_item(400))
    shop.order(7, "2024-01-29 00:00:00", make_line_item(800))
    weeks = (
        demand.weekly_revenue_trend(spark, shop.write())
        .orderBy("week_end")
        .drop("week_end")
        .collect()
    )
    assert weeks == [
        (400, None, 1),
        (0, None, 1),
        (0, None, 1),
        (0, 100, 1),
        (800, 200, 1),
    ]


def test_forecast_is_exact_for_linear_trend_with_weekly_seasonality(spark, shop):
    def compute_revenue(day_offset: int) -> float:
        return 1000.0 + 5 * day_offset + (300 if day_offset % 7 == 5 else 0)

    shop.product()
    start = datetime(2024, 1, 1)
    for day_offset in range(182):
        shop.order(
            7,
            str(start + timedelta(day_offset)),
            make_line_item(compute_revenue(day_offset)),
        )
    expected = [
        ("tools", date(2024, 7, day), compute_revenue(181 + day), 5.0)
        for day in range(1, 32)
    ]
    assert_same_rows(forecasts.category_revenue_forecast(spark, shop.write()), expected)


def test_backtest_selects_growth_method_for_constant_growth_rate(spark, shop):
    for month in (3, 4, 5, 6):
        shop.order(7, f"2024-0{month}-01 10:00:00", make_line_item(2**month))
    best_method = (
        forecasts.revenue_forecast_backtest(spark, shop.write())
        .filter("chosen")
        .first()
    )
    assert best_method[:5] == ("growth", 128, 64, 64, 0)


def test_missing_costs_and_master_data_gaps_are_logged(spark, shop, logged_figures):
    product_id = shop.product(cost=600)
    buyer, _ = shop.customer(), shop.customer()
    shop.order(
        buyer,
        "2024-01-01 10:00:00",
        make_line_item(1000, product_id),
        make_line_item(50, product=99),
    )
    shop.order(77, "2024-01-01 10:00:00", make_line_item(50, product=99))
    ranking = lifetime_value.customer_ltv_ranking(spark, shop.write())
    assert_same_rows(
        ranking, [(buyer, 1, 1050.0, 400.0, 1, False), (77, 1, 50.0, 0.0, 2, False)]
    )
    quality.customer_master_coverage(spark, shop.folder)
    coverage = {"buyers": 2, "registered": 2, "buyer_only": 1, "master_only": 1}
    assert logged_figures() == [{"lines_without_cost": 2}, coverage]
