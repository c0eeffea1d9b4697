"""Recommend products that each customer has not bought yet, based on co-purchases.

A product's score estimates its probability of being in the customer's next order: its overall popularity
plus its mean boost (association rule confidence minus base rate) over the customer's purchased products.

Purchases are deduplicated by customer and product before any per-customer step, so the catalogue size
bounds each group, however many orders a customer has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.checks import log_metrics
from tillwise.functions.columns import is_true
from tillwise.functions.ratios import ratio
from tillwise.operators.baskets import Baskets
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import with_position
from tillwise.operators.reshape import explode_rows
from tillwise.operators.skew import repartition_for_explode
from tillwise.shop import Shop, ShopData, exclude_guests
from tillwise.sources.workspace import materialize

OFFERS_PER_CUSTOMER = 10
MIN_SHARED_ORDERS = 3
MIN_CONFIDENCE_PERCENT = 3
# Pseudo-count added to each product's order count to down-weight chance co-occurrences of rare products.
SMOOTHING_ORDERS = 20

# Boosts are decimals so that their sums, and therefore the ranking, do not depend on partitioning.
_BOOST_TYPE = "decimal(8,7)"
_CANDIDATE_TYPE = f"struct<rank: bigint, boost: {_BOOST_TYPE}, owned: boolean>"


def product_recommendations(
    spark: SparkSession, data: ShopData, offers: int = OFFERS_PER_CUSTOMER
) -> DataFrame:
    """Return the top ``offers`` new products per customer, trained on orders before the period's last month.

    One row per customer and ``position``, 1 being the best. The last month is held out, and the hit rate on
    its purchases is logged alongside that of a popularity baseline.
    """
    shop = Shop.of(spark, data)
    recommender = Recommender(shop, shop.period.last_month, offers)
    log_metrics("product recommendations", **recommender.hit_rates().first().asDict())
    return recommender.offered


def product_recommendation_quality(
    spark: SparkSession, data: ShopData, offers: int = OFFERS_PER_CUSTOMER
) -> DataFrame:
    """Return the hit rates of the recommender and a popularity baseline among returning customers.

    The single row shows whether personalised recommendations outperform a bestseller list.
    """
    shop = Shop.of(spark, data)
    return Recommender(shop, shop.period.last_month, offers).hit_rates()


def next_product_offers(
    spark: SparkSession, data: ShopData, offers: int = OFFERS_PER_CUSTOMER
) -> DataFrame:
    """Return the top ``offers`` new products per customer, trained on the whole period.

    One row per customer and ``position``. Use this list for live offers: unlike :func:`product_recommendations`
    it has no holdout, so it never recommends a product the customer bought in the last month.
    """
    shop = Shop.of(spark, data)
    return Recommender(shop, shop.period.end, offers).offered


class Recommender:
    """Recommender trained on the months before ``cutoff`` and evaluated on the rest; ``offered`` holds its output."""

    def __init__(
        self, shop: Shop, cutoff: date, offers: int = OFFERS_PER_CUSTOMER
    ) -> None:
        orders = materialize(exclude_guests(shop.baskets()))
        is_training = F.col("month") < cutoff
        grouped_purchases = orders.withColumn("product_id", F.explode("items")).groupBy(
            "customer_id", "product_id"
        )
        self._offers = offers
        self._purchases = materialize(
            grouped_purchases.agg(
                F.bool_or(is_training).alias("owned"),
                F.bool_or(~is_training).alias("held_out"),
            )
        )
        training_baskets = Baskets(orders.filter(is_training), "order_id")
        self._popularity = materialize(self._rank_by_buyers(training_baskets.count))
        self.offered = materialize(
            self._best(self._candidates(self._partners(training_baskets)))
        )

    def hit_rates(self) -> DataFrame:
        """Return the share of returning customers who bought from the model and baseline lists in the holdout."""
        running_owned_count = F.count_if("owned").over(
            Window.partitionBy("customer_id").orderBy("rank")
        )
        purchases = (
            lookup_join(self._purchases, self._popularity, "product_id")
            .join(self.offered, ["customer_id", "product_id"], "left")
            .withColumn(
                "baseline_position",
                F.when(~F.col("owned"), F.col("rank") - running_owned_count),
            )
        )
        position_cols = {
            "hit_rate": "position",
            "baseline_hit_rate": "baseline_position",
        }
        customers = purchases.groupBy("customer_id").agg(
            (F.bool_or("owned") & F.bool_or("held_out")).alias("returned"),
            *[
                is_true(F.min(position) <= self._offers).alias(name)
                for name, position in position_cols.items()
            ],
        )
        rates = [F.avg(F.col(name).cast("int")).alias(name) for name in position_cols]
        return customers.filter("returned").agg(
            F.count("*").alias("returning_customers"), *rates
        )

    def _rank_by_buyers(self, order_count: int) -> DataFrame:
        """Return each product's 1-based popularity ``rank`` and its ``share``: buyers divided by ``order_count``."""
        buyer_counts = (
            self._purchases.filter("owned")
            .groupBy("product_id")
            .agg(F.count("*").alias("buyers"))
        )
        return with_position(buyer_counts, [F.desc("buyers"), "product_id"]).select(
            "product_id",
            F.col("position").alias("rank"),
            ratio("buyers", F.lit(order_count)).alias("share"),
        )

    def _partners(self, baskets: Baskets) -> DataFrame:
        """Return each product's ``partners``: products co-purchased above their base rate, with that ``boost``.

        A product has at most (100 * mean size of its orders / ``MIN_CONFIDENCE_PERCENT``) partners.
        """
        rule_directions = [
            {
                "anchor": F.col(f"item_{antecedent}"),
                "product_id": F.col(f"item_{consequent}"),
                "confidence": ratio(
                    "baskets", F.col(f"baskets_{antecedent}") + SMOOTHING_ORDERS
                ),
                "usual": ratio(f"baskets_{consequent}", F.lit(baskets.count)),
            }
            for antecedent, consequent in ("ab", "ba")
        ]
        boost = (F.col("confidence") - F.col("usual")).cast(_BOOST_TYPE)
        pairs = baskets.confident_pairs(
            MIN_SHARED_ORDERS, MIN_CONFIDENCE_PERCENT, SMOOTHING_ORDERS
        )
        rules = pairs.select(explode_rows(*rule_directions))
        strong_rules = rules.filter(
            (F.col("confidence") >= MIN_CONFIDENCE_PERCENT / 100) & (boost > 0)
        )
        by_anchor = strong_rules.join(self._popularity, "product_id").groupBy(
            F.col("anchor").alias("product_id")
        )
        return materialize(
            by_anchor.agg(
                F.collect_list(_build_candidate(F.col("rank"), boost)).alias("partners")
            )
        )

    def _candidates(self, partners: DataFrame) -> DataFrame:
        """Generate each customer's unpurchased candidate products with their ``rank`` and mean ``boost``.

        Candidates are the partners of purchased products plus the most popular products down to ``last_rank``,
        which leaves enough unpurchased ones to fill the list. Any other product has no boost and is less popular.
        Only the purchases are shuffled; candidates are exploded and aggregated within each partition.
        """
        customer_window = Window.partitionBy("customer_id")
        purchases = repartition_for_explode(
            self._purchases.filter("owned"), "customer_id"
        )
        ranked_purchases = lookup_join(
            purchases, self._popularity, "product_id"
        ).select(
            "customer_id",
            "product_id",
            "rank",
            F.row_number().over(customer_window.orderBy("rank")).alias("place"),
            F.count("*").over(customer_window).alias("owns"),
        )
        # Emit the bestsellers on a customer's first row, plus one more rank per purchase to offset its exclusion.
        bestsellers = F.array(
            *[_build_candidate(rank) for rank in range(1, self._offers + 1)]
        )
        candidates = F.concat(
            F.when(F.col("place") == 1, bestsellers).otherwise(F.array()),
            F.array(
                _build_candidate(F.col("rank"), owned=True),
                _build_candidate(F.col("place") + self._offers),
            ),
            F.coalesce("partners", F.array()),
        )
        totals = (
            lookup_join(ranked_purchases, partners, "product_id")
            .select("customer_id", "owns", F.inline(candidates))
            .groupBy("customer_id", "owns", "rank")
            .agg(F.sum("boost").alias("boost"), F.bool_or("owned").alias("owned"))
        )
        return totals.filter(~F.col("owned")).withColumns(
            {"boost": ratio("boost", "owns"), "last_rank": F.col("owns") + self._offers}
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        """Return each customer's top candidates, pruning scores below the share at ``last_rank`` before sorting."""
        min_scores = self._popularity.select("rank", "share").toDF("last_rank", "floor")
        score = F.col("share") + F.col("boost")
        scored = lookup_join(
            lookup_join(candidates, self._popularity, "rank", how="inner"),
            min_scores,
            "last_rank",
        )
        position = F.row_number().over(
            Window.partitionBy("customer_id").orderBy(score.desc(), "rank")
        )
        eligible = scored.filter(~is_true(score < F.col("floor")))
        ranked = eligible.select(
            "customer_id", position.alias("position"), "product_id"
        )
        return ranked.filter(F.col("position") <= self._offers)


def _build_candidate(
    rank: Column | int, boost: Column | int = 0, owned: bool = False
) -> Column:
    return F.struct(F.lit(rank), F.lit(boost), F.lit(owned)).cast(_CANDIDATE_TYPE)
