"""Site engagement reports: daily active customers and product interest scores."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import total
from tillwise.functions.money import cast_to_doubles
from tillwise.functions.ratios import ratio
from tillwise.ledger import sum_line_amounts
from tillwise.operators.joins import skew_join
from tillwise.operators.ranking import rank_measures, get_top_rows
from tillwise.shop import Shop, ShopData, exclude_guests

# Interest score weight per event type, and the multiplier for recent events.
EVENT_WEIGHTS = {"view": 1, "cart": 3, "purchase": 5}
RECENT_FACTOR = 1.5


@dataclass(frozen=True)
class InterestScore:
    """Weighted event count per product, with a boost for calendar month ``recent_month`` (1-12)."""

    recent_month: int
    weights: Mapping[str, float] = field(default_factory=EVENT_WEIGHTS.copy)
    recent_factor: float = RECENT_FACTOR

    def aggregate(self) -> Column:
        """Build the aggregate score expression. Events are counted before weighting to keep it exact."""
        is_recent = F.month("event_time") == self.recent_month
        boost = Decimal(str(self.recent_factor)) - 1
        score = F.lit(0)
        for event_type, weight in self.weights.items():
            matches_type = F.col("event_type") == event_type
            score += (
                F.count_if(matches_type) + F.count_if(matches_type & is_recent) * boost
            ) * Decimal(str(weight))
        return score

    def by_product(self, events: DataFrame) -> DataFrame:
        product_events = events.filter(F.col("product_id").isNotNull())
        return product_events.groupBy("product_id").agg(self.aggregate().alias("score"))


def daily_active_customers(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute the exact distinct count of identified customers on the site per day.

    Returns one row per day with an identified visitor, across the full event log. Anonymous events cannot
    be attributed to a customer and are excluded.
    """
    events = exclude_guests(Shop.of(spark, data).events())
    return events.groupBy("event_date").agg(
        F.count_distinct("customer_id").alias("active_customers")
    )


def product_interest_ranking(
    spark: SparkSession,
    data: ShopData,
    weights: Mapping[str, float] = EVENT_WEIGHTS,
    recent_factor: float = RECENT_FACTOR,
    top: int = 20,
) -> DataFrame:
    """Return the ``top`` products by weighted view, cart and purchase counts, to choose what to feature.

    ``weights`` maps event types to weights, which are multiplied by ``recent_factor`` for events in the
    period's last calendar month. All log rows count, including anonymous and duplicate events.
    """
    shop = Shop.of(spark, data)
    scores = InterestScore(
        shop.period.last_month.month, weights, recent_factor
    ).by_product(shop.events())
    top_products = get_top_rows(scores, [F.desc("score"), "product_id"], top)
    return top_products.join(shop.products(), "product_id", "left").select(
        "position",
        "product_id",
        *cast_to_doubles("score"),
        "product_name",
        "category",
        "price",
    )


def product_interest_vs_revenue(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compare each product's share of site interest with its share of web revenue.

    Returns one row per product with site events or web sales, ranked on both measures; ties get the average
    rank. A low ``revenue_per_interest`` indicates a product with high interest but low sales.
    """
    shop = Shop.of(spark, data)
    scores = InterestScore(shop.period.last_month.month).by_product(shop.events())
    web_lines = shop.lines(net=True).filter(F.col("channel") == "web")
    revenue = web_lines.groupBy("product_id").agg(sum_line_amounts().alias("revenue"))
    products = (
        scores.withColumnRenamed("score", "interest")
        .join(revenue, "product_id", "full")
        .fillna(0)
    )

    measures = ["interest", "revenue"]
    ranked = rank_measures(products, "product_id", measures)
    totals = dict(ranked.groupBy("measure").agg(total("value")).collect())
    pivoted = (
        _with_average_rank(ranked).groupBy("product_id").pivot("measure", measures)
    )
    shares = {
        name: ratio(f"{name}_value", F.lit(totals.get(name))) for name in measures
    }
    return pivoted.agg(
        F.max("value").alias("value"), F.max("rank").alias("rank")
    ).select(
        "product_id",
        F.col("interest_value").cast("double").alias("score"),
        F.col("revenue_value").cast("double").alias("net_revenue"),
        shares["interest"].alias("interest_share"),
        shares["revenue"].alias("revenue_share"),
        ratio(shares["revenue"], shares["interest"]).alias("revenue_per_interest"),
        "interest_rank",
        "revenue_rank",
    )


def _with_average_rank(ranked: DataFrame) -> DataFrame:
    """Add a descending ``rank``, averaged over ties. Many products can tie at zero, skewing the join."""
    join_keys = ["value", "measure"]
    average_rank = F.max("population") + 1 - (F.min("position") + F.max("position")) / 2
    return skew_join(
        ranked, ranked.groupBy(join_keys).agg(average_rank.alias("rank")), join_keys
    )
