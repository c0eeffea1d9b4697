"""Predict a customer's 90-day margin from their first 30 days, to set acquisition cost limits sooner."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.checks import log_metrics
from tillwise.functions.columns import total
from tillwise.models.holdout import feature_vector, is_held_out
from tillwise.plans.lifetime_value import PAYBACK_DAYS, is_fully_observed
from tillwise.plans.timeline import orders_since_first
from tillwise.shop import Shop, ShopData
from tillwise.sources.workspace import materialize

FEATURE_WINDOW_DAYS = 30
# With epsilon just above its minimum of 1, Huber loss approximates absolute error, so the fit follows the
# typical customer instead of the few outlier accounts that generate most of the margin.
HUBER_EPSILON = 1.05
FEATURES = ("margin_30d", "repeat_margin", "repeat_orders", "late_orders")


def early_ltv_prediction(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return the actual and predicted 90-day margin of every customer observed for at least 90 days.

    A robust regression predicts the incremental margin from days 31 to 90. Held-out customers are scored but
    excluded from training; the test error is logged with its baseline.
    """
    scored = _score_customers(Shop.of(spark, data))
    log_metrics(
        "early lifetime value", **_compute_test_metrics(scored).first().asDict()
    )
    return scored


def early_ltv_prediction_quality(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compare the model's mean absolute error on held-out customers with a baseline.

    The baseline adds the mean incremental margin to the 30-day margin. Returns one row, showing how reliable
    an acquisition cost limit set after 30 days is.
    """
    return _compute_test_metrics(_score_customers(Shop.of(spark, data)))


def new_customer_ltv_forecast(spark: SparkSession, data: ShopData) -> DataFrame:
    """Forecast the 90-day margin of each customer observed for at least 30 but fewer than 90 days.

    Use it to evaluate a recent campaign two months before actuals are available. The
    :func:`early_ltv_prediction` model is trained on all customers observed for the full 90 days. It predicts
    the typical outcome, so summing over many customers underestimates the total.
    """
    customers = materialize(_build_early_features(Shop.of(spark, data)))
    predictions = _with_prediction(
        customers.filter(~F.col("mature")), training=customers.filter("mature")
    )
    return predictions.select("customer_id", "margin_30d", "predicted_margin_90d")


def _score_customers(shop: Shop) -> DataFrame:
    customers = materialize(_build_early_features(shop).filter("mature")).withColumn(
        "is_test", is_held_out()
    )
    predictions = _with_prediction(
        customers, training=customers.filter(~F.col("is_test"))
    )
    return predictions.select(
        "customer_id", "margin_30d", "margin_90d", "is_test", "predicted_margin_90d"
    )


def _with_prediction(customers: DataFrame, training: DataFrame) -> DataFrame:
    features = feature_vector(*FEATURES)
    incremental_margin = F.col("margin_90d") - F.col("margin_30d")
    # The optimizer starts from an error scale of 1, so scale the label by the geometric mean of its magnitude.
    label_scale = (
        training.filter(incremental_margin != 0)
        .agg(F.exp(F.avg(F.ln(F.abs(incremental_margin)))))
        .first()[0]
    )
    if not label_scale:
        return customers.withColumn("predicted_margin_90d", F.col("margin_30d"))
    examples = training.select(
        features.alias("features"), (incremental_margin / label_scale).alias("label")
    )
    model = LinearRegression(loss="huber", epsilon=HUBER_EPSILON).fit(examples)
    scored = model.transform(customers.withColumn("features", features))
    return scored.withColumn(
        "predicted_margin_90d", F.col("margin_30d") + F.col("prediction") * label_scale
    )


def _build_early_features(shop: Shop) -> DataFrame:
    """Build features for customers observed for 30 days. ``margin_90d`` is complete only if ``mature`` is true."""
    orders = orders_since_first(
        shop.customer_orders(net=True, with_margin=True), "margin"
    )
    day = F.col("days_since")
    is_repeat = day.between(1, FEATURE_WINDOW_DAYS)
    eligible_orders = orders.filter(is_fully_observed(shop.period, FEATURE_WINDOW_DAYS))
    return eligible_orders.groupBy(
        "customer_id", is_fully_observed(shop.period, PAYBACK_DAYS).alias("mature")
    ).agg(
        total("margin", day <= FEATURE_WINDOW_DAYS).cast("double").alias("margin_30d"),
        total("margin", day <= PAYBACK_DAYS).cast("double").alias("margin_90d"),
        total("margin", is_repeat).cast("double").alias("repeat_margin"),
        F.count_if(is_repeat).alias("repeat_orders"),
        F.count_if(day.between(FEATURE_WINDOW_DAYS // 2, FEATURE_WINDOW_DAYS)).alias(
            "late_orders"
        ),
    )


def _compute_test_metrics(scored: DataFrame) -> DataFrame:
    incremental_margin = F.col("margin_90d") - F.col("margin_30d")
    mean_incremental_margin = (
        scored.filter(~F.col("is_test")).agg(F.avg(incremental_margin)).first()[0]
    )
    return scored.filter("is_test").agg(
        F.count("*").alias("test_customers"),
        F.avg(F.abs(F.col("margin_90d") - F.col("predicted_margin_90d"))).alias(
            "absolute_error"
        ),
        F.avg(F.abs(incremental_margin - mean_incremental_margin)).alias(
            "baseline_absolute_error"
        ),
    )
