"""Churn prediction: identify customers who will not order for two months."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.checks import log_metrics
from tillwise.functions.clock import elapsed_days, shop_time
from tillwise.models.holdout import area_under_roc, feature_vector, is_held_out
from tillwise.period import add_months
from tillwise.shop import Shop, ShopData, exclude_guests
from tillwise.sources.workspace import materialize

OUTCOME_MONTHS = 2
RECENT_DAYS = 30
REGULARIZATION = 0.01
ORDER_FEATURES = ("recency", "tenure", "orders", "recent_orders")
SITE_FEATURES = ("days_unseen", "active_days", "recent_active_days", "cart_days")


def churn_prediction(spark: SparkSession, data: ShopData) -> DataFrame:
    """Predict each customer's probability of not ordering in the period's last two months from earlier data.

    Returns one row per customer with an earlier order, including the actual outcome. The model is a logistic
    regression on order and site activity features. Held-out customers are scored but excluded from training;
    test metrics are logged with their baselines.
    """
    scored = _score_customers(Shop.of(spark, data))
    log_metrics("churn prediction", **_compute_test_metrics(scored).first().asDict())
    return scored


def churn_prediction_quality(spark: SparkSession, data: ShopData) -> DataFrame:
    """Evaluate the model on held-out customers: ROC AUC against recency, squared error against a constant rate.

    Returns one row, showing whether the model outperforms ranking customers by their last order.
    """
    return _compute_test_metrics(_score_customers(Shop.of(spark, data)))


def churn_outlook(spark: SparkSession, data: ShopData) -> DataFrame:
    """Predict each recent customer's probability of not ordering in the two months after the period.

    Intended for targeting retention campaigns. The :func:`churn_prediction` model is trained on all customers
    and applied to a feature window of the same length, shifted forward two months. Customers with no order in
    that window have already churned and are excluded.
    """
    shop = Shop.of(spark, data)
    latest_features = _build_features_and_labels(
        shop, add_months(shop.period.start, OUTCOME_MONTHS), shop.period.end
    )
    scored = _with_churn_probability(
        latest_features, training=_build_labelled_dataset(shop)
    )
    return scored.select("customer_id", "recency", "churn_probability")


def _score_customers(shop: Shop) -> DataFrame:
    customers = _build_labelled_dataset(shop).withColumn("is_test", is_held_out())
    scored = _with_churn_probability(
        customers, training=customers.filter(~F.col("is_test"))
    )
    return scored.select(
        "customer_id", "recency", "churned", "is_test", "churn_probability"
    )


def _with_churn_probability(customers: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``churn_probability``, falling back to a constant unless ``training`` contains both classes."""
    log_features = [F.log1p(name) for name in ORDER_FEATURES + SITE_FEATURES]
    features = feature_vector(*log_features)
    examples = training.select(
        features.alias("features"), F.col("churned").cast("double").alias("label")
    )
    churn_rate = examples.agg(F.avg("label")).first()[0]
    if churn_rate in (None, 0, 1):
        return customers.withColumn(
            "churn_probability", F.lit(0.5 if churn_rate is None else churn_rate)
        )
    model = LogisticRegression(regParam=REGULARIZATION).fit(examples)
    # Avoid model.transform: it would send the training summary, and with it the SparkSession, to the tasks.
    # The session is not serialisable once it has run an Observation, which happens when building a ledger.
    log_odds = sum(
        feature * weight
        for feature, weight in zip(log_features, model.coefficients.toArray().tolist())
    )
    return customers.withColumn(
        "churn_probability", 1 / (1 + F.exp(-(log_odds + model.intercept)))
    )


def _build_labelled_dataset(shop: Shop) -> DataFrame:
    return materialize(
        _build_features_and_labels(
            shop, shop.period.start, shop.period.months_before_end(OUTCOME_MONTHS)
        )
    )


def _build_features_and_labels(shop: Shop, start: date, cutoff: date) -> DataFrame:
    """Build features and a post-cutoff churn label per customer with a net order from ``start`` up to ``cutoff``."""
    orders = exclude_guests(shop.headers(net=True)).filter(F.col("month") >= start)
    events = exclude_guests(shop.events(start))
    site_defaults = dict.fromkeys(SITE_FEATURES, 0) | {
        "days_unseen": (cutoff - start).days
    }
    features = _build_order_features(orders, cutoff).join(
        _build_site_features(events, cutoff), "customer_id", "left"
    )
    return features.fillna(site_defaults)


def _build_order_features(orders: DataFrame, cutoff: date) -> DataFrame:
    is_before_cutoff = F.col("order_time") < shop_time(cutoff)
    days_ago = F.when(is_before_cutoff, elapsed_days("order_time", shop_time(cutoff)))
    order_features = orders.groupBy("customer_id").agg(
        F.min(days_ago).alias("recency"),
        F.max(days_ago).alias("tenure"),
        F.count(days_ago).alias("orders"),
        F.count_if(days_ago < RECENT_DAYS).alias("recent_orders"),
        F.every(is_before_cutoff).alias("churned"),
    )
    return order_features.filter(F.col("orders") > 0)


def _build_site_features(events: DataFrame, cutoff: date) -> DataFrame:
    """Build site activity features. They count days, not events, so redelivered events have no effect."""
    prior_events = events.filter(F.col("event_time") < shop_time(cutoff))
    active_days = prior_events.groupBy(
        "customer_id", F.datediff(F.lit(cutoff), "event_date").alias("days_ago")
    ).agg(F.bool_or(F.col("event_type") == "cart").alias("carted"))
    return active_days.groupBy("customer_id").agg(
        F.min("days_ago").alias("days_unseen"),
        F.count("*").alias("active_days"),
        F.count_if(F.col("days_ago") <= RECENT_DAYS).alias("recent_active_days"),
        F.count_if("carted").alias("cart_days"),
    )


def _compute_test_metrics(scored: DataFrame) -> DataFrame:
    """Return one row of test metrics. The AUC values are null unless the test set contains both classes."""
    is_test = F.col("is_test")
    label = F.col("churned").cast("double")
    churn_rates = scored.agg(
        F.avg(F.when(~is_test, label)), F.avg(F.when(is_test, label))
    )
    training_rate, test_rate = churn_rates.first()
    test_set = scored.filter(is_test)
    auc_metrics = {
        name: (
            None
            if test_rate in (None, 0, 1)
            else area_under_roc(test_set, score_col, "churned")
        )
        for name, score_col in {
            "auc": "churn_probability",
            "recency_auc": "recency",
        }.items()
    }
    return test_set.agg(
        F.count("*").alias("test_customers"),
        *[F.lit(auc).cast("double").alias(name) for name, auc in auc_metrics.items()],
        F.avg((label - F.col("churn_probability")) ** 2).alias("squared_error"),
        F.avg((label - training_rate) ** 2).alias("flat_rate_squared_error"),
    )
