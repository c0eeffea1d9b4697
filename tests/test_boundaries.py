"""Boundary and tie-breaking tests for report rules, with expected values computed by hand, independently of SQL."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.shops import make_line_item
from tillwise.jobs.identities import web_log_identity_stitching
from tillwise.jobs.membership import membership_tier_history
from tillwise.jobs.side_figures import review_side_figures
from tillwise.plans import (
    churn,
    cohorts,
    consistency,
    demand,
    discounts,
    experiences,
    forecasts,
    funnel,
    lifetime_value,
    products,
    tracking,
)
from tillwise.sources.stored import StoredTable

JANUARY = "2024-01-10 12:00:00"


def after(days: float, seconds: int = 0, start: str = JANUARY) -> str:
    return str(datetime.fromisoformat(start) + timedelta(days=days, seconds=seconds))


def test_tied_categories_share_rank_and_tercile_boundary_gets_lower_grade(spark, shop):
    for category, price, cost in [
        ("a", 100, 10),
        ("b", 200, 100),
        ("c", 200, 100),
        ("d", 400, 360),
    ]:
        shop.order(1, JANUARY, make_line_item(price, shop.product(category, cost=cost)))
    shop.order(
        1,
        JANUARY,
        make_line_item(product=3),
        make_line_item(product=3),
        make_line_item(product=4),
        status="returned",
    )
    shop.order(1, JANUARY, make_line_item(product=4), status="returned")
    shop.order(1, JANUARY, make_line_item(product=3), status="canceled")
    expected = [
        ("a", 100.0, 90.0, 0.9, 0.0, 2.95, "expand", "reduce", True),
        ("b", 200.0, 100.0, 0.5, 0.0, 2.8, "keep", "reduce", True),
        ("c", 200.0, 100.0, 0.5, 1 / 2, 2.35, "reduce", "reduce", False),
        ("d", 400.0, 40.0, 0.1, 2 / 3, 1.9, "reduce", "expand", True),
    ]
    assert_same_rows(products.category_portfolio_matrix(spark, shop.write()), expected)


@pytest.fixture
def at_risk_dir(shop) -> str:
    """Write a dataset with order frequencies 1, 1, 1, 2, 2, 3, 3 (percentile cutoffs 1 and 2) and median spend 600."""
    buyers = [
        (22, 1, 100),
        (23, 1, 600),
        (45, 1, 600),
        (46, 2, 400),
        (46, 2, 250),
        (22, 3, 10),
        (46, 3, 300),
    ]
    for customer_id, (recency_days, order_count, price) in enumerate(buyers, start=1):
        for _ in range(order_count):
            shop.order(
                customer_id,
                after(-recency_days - 1, 1, "2024-07-01"),
                make_line_item(price),
            )
    shop.event(7, "2024-06-01 00:00:00")
    shop.event(4, "2024-05-31 23:59:59")
    return shop.write()


def test_churn_risk_score_changes_exactly_at_thresholds(spark, at_risk_dir):
    expected = [
        (1, 22, 1, 100.0, False, 3, False, False, False),
        (2, 23, 1, 600.0, False, 4, True, True, True),
        (3, 45, 1, 600.0, False, 4, True, True, True),
        (4, 46, 2, 800.0, False, 4, True, True, True),
        (5, 46, 2, 500.0, False, 4, True, False, False),
        (6, 22, 3, 30.0, False, 2, False, False, False),
        (7, 46, 3, 900.0, True, 2, False, True, False),
    ]
    assert_same_rows(churn.churn_risk_scorecard(spark, at_risk_dir), expected)
    low_risk = [(False, False, 2, 130.0, None), (False, True, 1, 900.0, None)]
    high_risk = [(True, False, 1, 500.0, None), (True, True, 3, 2000.0, 4000.0)]
    assert_same_rows(
        churn.churn_priority_loss(spark, at_risk_dir), low_risk + high_risk
    )


def test_priority_list_sorts_by_spend_then_id_and_respects_recency_cutoff(
    spark, at_risk_dir
):
    expected = [
        (1, 4, 46, 2, 800.0, 0, 2, 0, 4),
        (2, 2, 23, 1, 600.0, 1, 1, 0, 4),
        (3, 3, 45, 1, 600.0, 1, 1, 0, 4),
    ]
    assert_same_rows(churn.churn_priority_list(spark, at_risk_dir), expected)
    lenient_df = churn.churn_priority_list(spark, at_risk_dir, recency_cutoff=46)
    assert_same_rows(lenient_df, [(1, 3, 45, 1, 600.0, 1, 1, 0, 4)])


def test_tier_history_tracks_changes_and_rerun_overwrites_only_target_month(
    spark, shop, tmp_path
):
    first_id = shop.customer()
    second_id = shop.customer()
    shop.order(first_id, "2024-04-30 23:59:59", make_line_item(300_000))
    shop.order(second_id, "2024-05-01 00:00:00", make_line_item(1))
    shop.order(second_id, "2024-06-01 00:00:00", make_line_item(300_000))
    history_df = membership_tier_history(spark, shop.write(), out_dir=str(tmp_path))
    month_number_df = history_df.withColumn("month", F.month("month"))
    tier_changes_df = month_number_df.filter(
        "tier != 'silver' OR previous_tier != 'silver'"
    )
    expected = [
        ("percentile", 5, first_id, 300_000.0, "vip", "silver"),
        ("percentile", 6, first_id, 300_000.0, "silver", "vip"),
        ("percentile", 6, second_id, 300_001.0, "vip", "silver"),
        ("fixed", 6, second_id, 300_001.0, "gold", "silver"),
    ]
    assert_same_rows(tier_changes_df, expected)
    assert (history_df.count(), history_df.filter("previous_tier IS NULL").count()) == (
        10,
        4,
    )

    table = StoredTable(spark, str(tmp_path / "member_tiers"))
    partitions_before = table.version().parts
    assert (
        membership_tier_history(spark, shop.folder, "2024-05", str(tmp_path)).count()
        == 4
    )
    changed_months = [
        month
        for month, paths in table.version().parts.items()
        if paths != partitions_before[month]
    ]
    assert changed_months == ["2024-05-01"]
    assert_same_rows(table.read(), history_df)


def test_discount_bands_include_upper_bound_and_tie_flags_lower_band(spark, shop):
    shop.product(cost=720)
    sales = [(1000, 0), (1000, 0.1), (1125, 0.2), (2000, 0.21), (1, 1.01), (1, -0.01)]
    shop.order(
        1,
        JANUARY,
        *[make_line_item(price, discount=discount) for price, discount in sales],
    )
    shop.order(1, JANUARY, make_line_item(100, product=9, quantity=3))
    expected = [
        ("none", 4, 1300.0, 280.0, 550.0, 280 / 1300, False),
        ("low", 1, 900.0, 180.0, 900.0, 0.2, True),
        ("mid", 1, 900.0, 180.0, 900.0, 0.2, False),
        ("high", 1, 1580.0, 860.0, 1580.0, 860 / 1580, False),
    ]
    assert_same_rows(discounts.discount_band_profit(spark, shop.write()), expected)


def test_erosion_scenarios_scale_only_discounted_lines(spark, shop):
    shop.product(cost=600)
    shop.order(
        1, JANUARY, make_line_item(1000), make_line_item(1000, quantity=3, discount=0.2)
    )
    shop.order(1, JANUARY, make_line_item(100, product=9, discount=0.5))
    scenarios = {
        "actual": (3450, 1000),
        "no_discount": (4100, 1600),
        "keep_100": (3450, 1000),
    }
    scenarios |= {"keep_80": (2960, 880), "keep_50": (2225, 700)}
    expected = [
        (name, *map(float, totals), 650.0, 0.5) for name, totals in scenarios.items()
    ]
    assert_same_rows(
        discounts.discount_erosion_scenarios(spark, shop.write()), expected
    )


def test_first_discount_repurchase_window_includes_day_1_and_excludes_day_91(
    spark, shop
):
    shop.order(1, JANUARY, make_line_item(quantity=2), make_line_item(discount=0.3))
    shop.order(1, after(91, -1), make_line_item(discount=0.1))
    shop.order(1, after(120), make_line_item())
    shop.order(2, JANUARY, make_line_item(discount=0.1))
    shop.order(2, after(1, -1), make_line_item())
    shop.order(2, after(91), make_line_item())
    shop.order(
        3,
        JANUARY,
        make_line_item(quantity=0),
        make_line_item(quantity=0, discount=0.21),
        status="canceled",
    )
    shop.order(3, after(1), make_line_item())
    shop.order(4, "2024-03-31 23:59:59", make_line_item())
    shop.order(5, "2024-04-01 00:00:00", make_line_item())
    expected = [
        ("none", 1, 0, 0.0, None),
        ("low", 2, 1, 0.5, 0.5),
        ("high", 1, 1, 1.0, 0.0),
    ]
    assert_same_rows(
        experiences.discount_first_purchase_effect(spark, shop.write()), expected
    )


def test_acquisition_cost_ceiling_excludes_day_91_and_partially_observed_customers(
    spark, shop
):
    shop.product(cost=600)
    for timestamp, price in [(JANUARY, 1000), (after(91, -1), 800), (after(91), 9000)]:
        shop.order(1, timestamp, make_line_item(price))
    shop.order(2, "2024-04-01 00:00:00", make_line_item(700))
    shop.order(3, "2024-04-01 00:00:01", make_line_item(9000))
    assert_same_rows(
        lifetime_value.acquisition_cost_ceiling(spark, shop.write()), [(3, 2, 1, 350.0)]
    )


def test_price_anomalies_rank_by_cost_then_id_and_median_equal_to_cost_is_not_a_loss(
    spark, shop
):
    for price, cost in [
        (" 8,200원", 150),
        (None, 150.01),
        ("1e3", 9),
        ("-0", 9),
        ("-5", 10),
        *[("?", 1)] * 7,
    ]:
        shop.product(price=price, cost=cost)
    for product_id in (1, 2):
        line_items = [
            make_line_item(100, product_id, quantity=9),
            make_line_item(200, product_id, discount=0.5),
        ]
        shop.order(1, JANUARY, *line_items, status="canceled")
    diagnosis_df = products.price_anomaly_diagnosis(spark, shop.write()).drop(
        "product_name", "category", "cost"
    )
    expected = [
        (1, 8200.0, "normal", 150.0, False, None),
        (2, None, "missing", 150.0, True, 1),
        (3, None, "format", None, False, 3),
        (4, 0.0, "zero", None, False, 4),
        (5, -5.0, "negative", None, False, 2),
        *[
            (product_id, None, "format", None, False, product_id - 1)
            for product_id in range(6, 12)
        ],
        (12, None, "format", None, False, None),
    ]
    assert_same_rows(diagnosis_df, expected)


def test_conversion_rate_requires_30_sessions_and_breaks_ties_by_earliest_hour(
    spark, shop
):
    start_times = (
        ["2024-01-01 09:59:59"] * 30
        + ["2024-01-07 11:00:00"] * 29
        + ["2024-01-01 11:00:00"]
    )
    for session_id, start in enumerate(start_times):
        shop.event(None, start, session=session_id)
        if session_id in (0, 30, 31):
            shop.event(7, after(0, 7200, start), "purchase", session=session_id)
    conversion_df = funnel.weekday_hour_conversion(spark, shop.write())
    expected = [
        (0, 9, 30, 1 / 30, 30, 1 / 30, True, False),
        (0, 11, 1, None, 30, 2 / 30, False, True),
        (6, 11, 29, None, 30, 2 / 30, False, True),
    ]
    assert_same_rows(conversion_df.filter("sessions > 0"), expected)


def test_censored_customer_leaves_risk_set_after_last_observed_day(spark, shop):
    for customer_id, days in [(1, 0.5), (2, 10), (3, 20)]:
        shop.order(customer_id, JANUARY)
        shop.order(customer_id, after(days), channel="app")
    shop.order(4, "2024-06-20 00:00:01")
    expected = [
        ("web", 0, 4, 1, 0, 0.75),
        ("web", 10, 3, 1, 1, 0.5),
        ("web", 20, 1, 1, 0, 0.0),
    ]
    assert_same_rows(cohorts.repurchase_survival_curve(spark, shop.write()), expected)


def test_purchase_logged_after_month_end_matches_neither_order_day_nor_month(
    spark, shop
):
    for customer_id, timestamp in [
        (1, JANUARY),
        (1, JANUARY),
        (1, "2024-01-31 23:59:59"),
        (None, JANUARY),
    ]:
        shop.order(customer_id, timestamp, make_line_item())
        shop.event(customer_id, after(0, 1, timestamp), "purchase")
    shop.order(2, JANUARY, make_line_item(), channel="app")
    shop.order(2, JANUARY, make_line_item(None))
    shop.event(None, JANUARY)
    assert_same_rows(
        tracking.log_order_customer_day_match(spark, shop.write()), [(1, 1, 1, 0.5, 2)]
    )
    expected = [
        ("2024-01", 4, 1, 2, 2, 1, 1),
        ("2024-02", 0, 0, 0, 1, 1, 1),
        ("total", 4, 1, 2, 3, 1, 2),
    ]
    assert_same_rows(
        tracking.log_order_monthly_reconciliation(spark, shop.folder), expected
    )


def test_side_figures_are_saved_and_weakest_channel_ties_break_by_name(
    spark, shop, tmp_path
):
    for _ in range(3):
        shop.customer()
    for customer_id, channel, repurchase_days in [
        (2, "web", 31),
        (3, "store", None),
        (4, "app", 30.9),
    ]:
        shop.order(
            customer_id,
            JANUARY,
            make_line_item(product=shop.product()),
            channel=channel,
        )
        shop.order(
            customer_id, repurchase_days and after(repurchase_days), make_line_item()
        )
    shop.order(5, "2024-06-01 00:00:00", make_line_item(), channel="Web")
    shop.order(None, JANUARY, make_line_item(product=9), make_line_item(product=9))
    expected = [(4, 3, 2, 1, 2, 1, "store", 0.0, 2)]
    assert_same_rows(review_side_figures(spark, shop.write(), str(tmp_path)), expected)
    assert_same_rows(
        StoredTable(spark, str(tmp_path / "side_figures")).read(), expected
    )


@pytest.mark.parametrize("large", [False, True])
def test_anonymous_events_are_attributed_to_next_customer_with_fallback_to_previous(
    spark, request, shop, logged_figures, large
):
    if large:
        request.getfixturevalue("as_if_large")
    for customer_id in [*[None] * 20, 7, *[None] * 20, 8, *[None] * 20]:
        shop.event(customer_id, JANUARY)
    shop.event(None, after(-1))
    shop.event(None, JANUARY, session=2)
    stitched_rows = (
        web_log_identity_stitching(spark, shop.write()).orderBy("log_id").collect()
    )
    attributions = (
        [(7, "next")] * 20
        + [(7, "own")]
        + [(8, "next")] * 20
        + [(8, "own")]
        + [(8, "previous")] * 20
    )
    assert [row[-2:] for row in stitched_rows] == [
        *attributions,
        (7, "next"),
        (None, "anonymous"),
    ]
    assert logged_figures() == [
        {"events": 64, "anonymous_before": 62 / 64, "anonymous_after": 1 / 64}
    ]


def test_training_window_and_target_month_are_configurable(spark, shop):
    for day in range(61):
        shop.order(
            1, after(day, start="2024-05-01"), make_line_item(100 if day < 31 else 200)
        )
    forecast_df = forecasts.weekday_forecast_windows(
        spark, shop.write(), window_months=[1, 2]
    )
    # Mondays and Tuesdays average 150, Wednesdays to Fridays 1300 / 9, and weekend days 1400 / 9.
    two_month_window_forecast = 10 * 150 + 13 * 1300 / 9 + 8 * 1400 / 9
    expected = [
        (1, 30, 6200.0, 3000.0, 6000.0, 0.5),
        (2, 61, two_month_window_forecast, 3000.0, 6000.0, 0.5),
    ]
    assert_same_rows(forecast_df, expected)
    june_df = forecasts.weekday_forecast_windows(
        spark, shop.folder, 3, target_month="2024-06"
    )
    assert_same_rows(june_df, [(3, 31, 3000.0, None, 3100.0, None)])


def test_growth_forecast_skips_zero_to_zero_but_not_zero_to_nonzero(spark, shop):
    for month, price in {3: 0, 4: 100, 5: 0, 6: 0}.items():
        shop.order(1, f"{date(2024, month, 5)} 10:00:00", make_line_item(price))
    growth_df = forecasts.revenue_forecast_backtest(spark, shop.write()).filter(
        "method = 'growth'"
    )
    assert_same_rows(growth_df.select("forecast", "backtest"), [(0.0, None)])


def test_consistency_check_flags_only_mismatched_report(spark, shop):
    shop.order(1, JANUARY, make_line_item(1000))
    data_dir = shop.write()

    def run_report(report):
        df = report(spark, data_dir)
        inject_mismatch = report is demand.weekly_revenue_trend
        return (
            df.withColumn("net_revenue", F.col("net_revenue") + 0.01)
            if inject_mismatch
            else df
        )

    mismatched_df = consistency.compare_reports(run_report).filter(~F.col("agrees"))
    assert_same_rows(
        mismatched_df, [("net_revenue", "weekly_revenue_trend", 1000.01, False)]
    )
