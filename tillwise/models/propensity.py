"""Compare customers acquired with and without a discount using inverse propensity weighting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.checks import log_metrics
from tillwise.functions.columns import total
from tillwise.functions.ratios import ratio
from tillwise.operators.balancing import fit_balancing_propensity
from tillwise.operators.reshape import report_total
from tillwise.plans.experiences import (
    DISCOUNT_FOLLOW_UP_DAYS,
    get_observed_new_customer_orders,
    repurchased_within,
)
from tillwise.shop import Shop, ShopData
from tillwise.sources.workspace import materialize

COVARIATES = ("channel", "month", "size")
ORDER_SIZE_CAP = 3


def discount_propensity_effect(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return each new customer's propensity for a discounted first order and inverse propensity weight.

    The propensity is fitted on that order's channel, month and size (1, 2 or 3+ lines). Logs both groups'
    repurchase rates and the covariate balance, before and after weighting.
    """
    customers = _compute_propensity_weights(Shop.of(spark, data))
    for row in _compute_covariate_balance(customers).toLocalIterator():
        log_metrics("discount propensity", **row.asDict())
    return customers.select(
        "customer_id", "discounted", "repurchased", "propensity", "weight"
    )


def discount_propensity_balance(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return each covariate level's share of the discounted and full-price groups, before and after weighting.

    Rows whose ``trait`` is ``repurchased`` hold the outcome: the unweighted and weighted repurchase rates.
    """
    return _compute_covariate_balance(_compute_propensity_weights(Shop.of(spark, data)))


def _compute_propensity_weights(shop: Shop) -> DataFrame:
    orders = get_observed_new_customer_orders(
        shop, "channel", "month", "lines", "discounted"
    )
    first_order_cols = [
        F.col("first_channel").alias("channel"),
        F.col("first_month").alias("month"),
        F.least("first_lines", F.lit(ORDER_SIZE_CAP)).alias("size"),
        F.col("first_discounted").alias("discounted"),
    ]
    repurchased = repurchased_within(DISCOUNT_FOLLOW_UP_DAYS).alias("repurchased")
    customers = materialize(
        orders.groupBy("customer_id", *first_order_cols).agg(repurchased)
    )
    discounted = F.col("discounted")
    propensity = F.col("propensity")
    cells = customers.groupBy(*COVARIATES).agg(
        F.count_if(discounted).alias("treated"),
        F.count_if(~discounted).alias("untreated"),
    )
    cell_propensities = fit_balancing_propensity(
        cells, ["month", "size"], "channel", "treated", "untreated"
    )
    scored = customers.join(materialize(cell_propensities), list(COVARIATES))
    return scored.withColumn(
        "weight", 1 / F.when(discounted, propensity).otherwise(1 - propensity)
    )


def _compute_covariate_balance(customers: DataFrame) -> DataFrame:
    string_cols = [
        F.col(name).cast("string").alias(name) for name in (*COVARIATES, "repurchased")
    ]
    unpivoted = customers.unpivot(
        ["discounted", "weight"], string_cols, "trait", "value"
    )
    agg_exprs: dict[str, Column] = {}
    for prefix, weight in {"": F.lit(1), "weighted_": F.col("weight")}.items():
        agg_exprs[f"{prefix}discounted_share"] = total(weight, F.col("discounted"))
        agg_exprs[f"{prefix}full_price_share"] = total(weight, ~F.col("discounted"))
    level_totals = unpivoted.groupBy("trait", "value").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    shares = [
        ratio(name, report_total(name, "trait")).alias(name) for name in agg_exprs
    ]
    return level_totals.select("trait", "value", *shares)
