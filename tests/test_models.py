"""Test that models outperform their baselines on holdout data and are free of data leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, select
from tests.shops import make_line_item
from tillwise import Period, Shop
from tillwise.jobs.ledger_build import revenue_ledger_build
from tillwise.models.churn import (
    churn_outlook,
    churn_prediction,
    churn_prediction_quality,
)
from tillwise.models.early_value import (
    early_ltv_prediction,
    early_ltv_prediction_quality,
    new_customer_ltv_forecast,
)
from tillwise.models.propensity import (
    discount_propensity_balance,
    discount_propensity_effect,
)
from tillwise.models.recommendations import (
    next_product_offers,
    product_recommendation_quality,
    product_recommendations,
)
from tillwise.sources.schemas import ORDERS, WEB_LOGS


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    differences = np.subtract.outer(
        scores[is_positive].to_numpy(), scores[~is_positive].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def to_pandas_by_customer(df) -> pd.DataFrame:
    return df.toPandas().set_index("customer_id").sort_index()


def build_shop_snapshot(spark, folder: str, month: int) -> Shop:
    """Return a Shop as of the start of the given month, holding out the remaining data for backtesting."""
    return Shop(spark, folder, period=Period(date(2024, 1, 1), date(2024, month, 1)))


def test_churn_prediction_outperforms_baselines(spark, sample_dir, logged_figures):
    customers = to_pandas_by_customer(churn_prediction(spark, sample_dir))
    test = customers[customers.is_test]
    base_rate = customers[~customers.is_test].churned.mean()
    metrics = {
        "test_customers": len(test),
        "auc": compute_roc_auc(test.churn_probability, test.churned),
        "recency_auc": compute_roc_auc(test.recency, test.churned),
        "squared_error": ((test.churned - test.churn_probability) ** 2).mean(),
        "flat_rate_squared_error": ((test.churned - base_rate) ** 2).mean(),
    }
    assert logged_figures() == [pytest.approx(metrics)]
    assert churn_prediction_quality(
        spark, sample_dir
    ).first().asDict() == pytest.approx(metrics)
    assert metrics["auc"] > metrics["recency_auc"]
    assert metrics["squared_error"] < metrics["flat_rate_squared_error"]


def test_churn_prediction_does_not_leak_test_labels_or_future_visits(
    spark, awkward_dir
):
    shop = Shop(spark, awkward_dir)
    scored = churn_prediction(spark, shop)
    expected = select(
        awkward_dir,
        """SELECT customer_id,
            floor(epoch(TIMESTAMP '2024-05-01' - max(order_time) FILTER (month < '2024-05-01')) / 86400)::INT,
            max(month) < '2024-05-01', customer_id % 5 = 0
        FROM customer_headers GROUP BY customer_id HAVING min(month) < '2024-05-01'""",
    )
    assert_same_rows(scored.drop("churn_probability"), expected)
    filtered_tables = {
        ORDERS.name: shop.raw(ORDERS).where(
            "customer_id % 5 != 0 OR order_datetime < '2024-05'"
        ),
        WEB_LOGS.name: shop.raw(WEB_LOGS).where("event_time < '2024-05-01'"),
    }
    rescored = to_pandas_by_customer(
        churn_prediction(spark, Shop(spark, tables=filtered_tables))
    )
    assert np.allclose(
        rescored.churn_probability, to_pandas_by_customer(scored).churn_probability
    )


def test_churn_prediction_handles_single_class_training_data(spark, shop):
    shop.order(1, "2024-01-01 00:00:00")
    assert_same_rows(
        churn_prediction(spark, shop.write()), [(1, 121, True, False, 1.0)]
    )


def test_churn_outlook_outperforms_recency_over_next_two_months(spark, sample_dir):
    outlook = to_pandas_by_customer(
        churn_outlook(spark, build_shop_snapshot(spark, sample_dir, month=5))
    )
    labels = select(
        sample_dir,
        """SELECT customer_id, max(month) < '2024-05-01' FROM customer_headers
        GROUP BY customer_id HAVING bool_or(month(month) IN (3, 4)) ORDER BY customer_id""",
    )
    churned = pd.Series(dict(labels))
    assert list(outlook.index) == list(churned.index)
    assert compute_roc_auc(outlook.churn_probability, churned) > compute_roc_auc(
        outlook.recency, churned
    )


def test_early_ltv_prediction_outperforms_baseline(spark, sample_dir, logged_figures):
    customers = to_pandas_by_customer(early_ltv_prediction(spark, sample_dir))
    future_margin = customers.margin_90d - customers.margin_30d
    model_mae = (
        (customers.margin_90d - customers.predicted_margin_90d)[customers.is_test]
        .abs()
        .mean()
    )
    baseline_mae = (
        (future_margin[customers.is_test] - future_margin[~customers.is_test].mean())
        .abs()
        .mean()
    )
    expected_metrics = pytest.approx([customers.is_test.sum(), model_mae, baseline_mae])
    assert list(logged_figures()[0].values()) == expected_metrics
    assert (
        list(early_ltv_prediction_quality(spark, sample_dir).first())
        == expected_metrics
    )
    assert model_mae < 0.8 * baseline_mae


def test_early_ltv_prediction_ignores_future_orders_of_test_customers(
    spark, awkward_dir
):
    scored = early_ltv_prediction(spark, awkward_dir)
    expected = select(
        awkward_dir,
        """SELECT customer_id, sum(margin) FILTER (days_since <= 30)::DOUBLE,
            sum(margin) FILTER (days_since <= 90)::DOUBLE, customer_id % 5 = 0
        FROM customer_orders WHERE first_time <= '2024-04-01' GROUP BY customer_id""",
    )
    assert_same_rows(scored.drop("predicted_margin_90d"), expected)
    holdout = select(
        awkward_dir,
        "SELECT order_id FROM customer_orders WHERE customer_id % 5 = 0 AND days_since > 30",
    )
    orders = (
        Shop(spark, awkward_dir)
        .raw(ORDERS)
        .where(~F.col("order_id").isin([row[0] for row in holdout]))
    )
    rescored = to_pandas_by_customer(
        early_ltv_prediction(spark, Shop(spark, awkward_dir, {ORDERS.name: orders}))
    )
    assert holdout and np.allclose(
        rescored.predicted_margin_90d,
        to_pandas_by_customer(scored).predicted_margin_90d,
    )


def test_new_customer_ltv_forecast_outperforms_mean_margin_baseline(spark, sample_dir):
    forecast = to_pandas_by_customer(
        new_customer_ltv_forecast(
            spark, build_shop_snapshot(spark, sample_dir, month=5)
        )
    )
    margins = select(
        sample_dir,
        """SELECT customer_id, min(first_time) <= '2024-01-31', sum(margin) FILTER (days_since <= 30)::DOUBLE,
            sum(margin) FILTER (days_since <= 90)::DOUBLE
        FROM customer_orders WHERE first_time <= '2024-03-31' GROUP BY customer_id ORDER BY customer_id""",
    )
    actual = pd.DataFrame(
        margins, columns=["id", "mature", "early", "final"]
    ).set_index("id")
    mature = actual[actual.mature]
    new = actual[~actual.mature]
    assert list(forecast.index) == list(new.index) and np.allclose(
        forecast.margin_30d, new.early
    )
    baseline = new.early + (mature.final - mature.early).mean()
    assert (forecast.predicted_margin_90d - new.final).abs().mean() < (
        baseline - new.final
    ).abs().mean()


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_propensity_weights_balance_all_covariates(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    first_orders = select(
        data_dir,
        """SELECT customer_id, discounted, EXISTS (
                FROM ledger_orders later WHERE later.customer_id = o.customer_id
                    AND floor(epoch(later.order_time - o.order_time) / 86400) BETWEEN 1 AND 90
            ), channel, month, (SELECT least(count(*), 3) FROM ledger WHERE ledger.order_id = o.order_id)
        FROM ledger_orders o WHERE customer_id IS NOT NULL AND month < '2024-04-01'
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_time, order_id) = 1""",
    )
    weighted = discount_propensity_effect(spark, data_dir)
    assert_same_rows(
        weighted.drop("propensity", "weight"), [row[:3] for row in first_orders]
    )
    covariates = pd.DataFrame(
        [row[3:] for row in first_orders], index=[row[0] for row in first_orders]
    )
    customers = to_pandas_by_customer(weighted).join(covariates)
    assignment_probability = customers.propensity.where(
        customers.discounted, 1 - customers.propensity
    )
    assert customers.propensity.between(0, 1, inclusive="neither").all()
    assert np.allclose(customers.weight, 1 / assignment_probability)
    assert (customers.groupby(list(covariates)).propensity.nunique() == 1).all()
    if dataset == "sample_dir":
        for covariate in covariates:
            shares = pd.crosstab(
                customers[covariate],
                customers.discounted,
                customers.weight,
                aggfunc="sum",
            )
            assert np.allclose(*(shares / shares.sum()).to_numpy().T, atol=0.005)


def test_propensity_weighting_removes_channel_confounding(spark, shop):
    first_orders = [("app", 0.1)] * 3 + [("app", 0), ("web", 0.1)] + [("web", 0)] * 3
    for customer, (channel, discount) in enumerate(first_orders):
        shop.order(
            customer,
            "2024-01-01 10:00:00",
            make_line_item(discount=discount),
            channel=channel,
        )
        if channel == "app":
            shop.order(customer, "2024-01-09 10:00:00", make_line_item())
    balance = discount_propensity_balance(spark, shop.write())
    outcome = balance.where("trait = 'repurchased' AND value = 'true'")
    assert outcome.first()[2:] == pytest.approx((0.75, 0.25, 0.5, 0.5), abs=0.001)


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_offers_are_new_personalized_and_near_baseline_hit_rate(
    spark, request, logged_figures, dataset
):
    data_dir = request.getfixturevalue(dataset)
    history = defaultdict(set)
    holdout = defaultdict(set)
    offers = defaultdict(list)
    query = "SELECT customer_id, product_id, month(month) FROM net_lines WHERE customer_id IS NOT NULL"
    for customer, product, month in select(data_dir, query):
        (holdout if month == 6 else history)[customer].add(product)
    buyer_counts = Counter(product for owned in history.values() for product in owned)
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [p for p in popular if p not in owned][:10]
        for customer, owned in history.items()
    }

    for row in sorted(product_recommendations(spark, data_dir).collect()):
        offers[row.customer_id].append(row.product_id)
        assert row.position == len(offers[row.customer_id])
        assert (
            row.product_id in buyer_counts
            and row.product_id not in history[row.customer_id]
        )
    assert all(
        len(set(offers[customer])) == len(baseline[customer]) for customer in history
    )

    returning = history.keys() & holdout.keys()
    hit_rates = [
        np.mean([bool(holdout[c] & set(recs[c])) for c in returning])
        for recs in (offers, baseline)
    ]
    assert list(logged_figures()[0].values()) == pytest.approx(
        [len(returning), *hit_rates]
    )
    if dataset == "sample_dir":
        assert hit_rates[0] >= 0.9 * hit_rates[1]
        assert (
            np.mean(
                [
                    set(offers[customer]) != set(baseline[customer])
                    for customer in history
                ]
            )
            >= 0.5
        )


def test_offers_are_limited_to_candidates_and_ignore_holdout_month(
    spark, shop, logged_figures
):
    shop.order(
        1, "2024-01-01 10:00:00", make_line_item(product=1), make_line_item(product=2)
    )
    shop.order(2, "2024-01-01 10:00:00", make_line_item(product=1))
    for customer in (1, 2, 3):
        shop.order(
            customer,
            "2024-06-01 00:00:00",
            make_line_item(product=2),
            make_line_item(product=3),
        )
    assert_same_rows(product_recommendations(spark, shop.write()), [(2, 1, 2)])
    assert logged_figures() == [
        {"returning_customers": 2, "hit_rate": 0.5, "baseline_hit_rate": 0.5}
    ]
    assert_same_rows(
        product_recommendation_quality(spark, shop.folder), [(2, 0.5, 0.5)]
    )


def test_next_offers_match_backtest_with_same_training_period(spark, awkward_dir):
    offers = next_product_offers(
        spark, build_shop_snapshot(spark, awkward_dir, month=6), offers=3
    )
    assert_same_rows(
        offers, product_recommendations(spark, awkward_dir).where("position <= 3")
    )


def test_co_purchased_product_ranks_above_bestseller(spark, shop):
    bestsellers = [[product] for product in range(10, 20)] * 8
    for customer, products in enumerate([[2], [4]] + [[2, 3]] * 6 + bestsellers):
        shop.order(
            customer,
            "2024-06-30 10:00:00",
            *[make_line_item(product=product) for product in products]
        )
    offers = next_product_offers(spark, shop.write(), offers=1)
    assert_same_rows(offers.where("customer_id < 2"), [(0, 1, 3), (1, 1, 10)])


@pytest.fixture(scope="module")
def after_a_ledger_build(spark, awkward_dir) -> None:
    """Run a ledger build, whose observed loss metrics leave the SparkSession non-serializable."""
    revenue_ledger_build(spark, awkward_dir)


@pytest.mark.usefixtures("after_a_ledger_build")
def test_churn_prediction_runs_after_ledger_build(spark, awkward_dir):
    training = to_pandas_by_customer(
        churn_prediction(spark, awkward_dir).where("NOT is_test")
    )
    assert training.churn_probability.nunique() > 1
    assert training.churn_probability.mean() == pytest.approx(
        training.churned.mean(), abs=1e-3
    )


@pytest.mark.usefixtures("after_a_ledger_build")
def test_churn_prediction_quality_runs_after_ledger_build(spark, sample_dir):
    metrics = churn_prediction_quality(spark, sample_dir).first()
    assert metrics.auc > 0.5 and metrics.squared_error < metrics.flat_rate_squared_error


@pytest.mark.usefixtures("after_a_ledger_build")
def test_churn_outlook_runs_after_ledger_build(spark, awkward_dir):
    probabilities = to_pandas_by_customer(
        churn_outlook(spark, awkward_dir)
    ).churn_probability
    assert (
        probabilities.nunique() > 1
        and probabilities.between(0, 1, inclusive="neither").all()
    )
