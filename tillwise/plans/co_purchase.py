"""Market basket analysis. Every order is counted, and a product counts once per order at any quantity."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.ratios import comparable_ratio, ratio
from tillwise.operators.baskets import Baskets
from tillwise.operators.components import connected_components
from tillwise.operators.ranking import get_top_rows
from tillwise.operators.reshape import explode_rows
from tillwise.shop import Shop, ShopData
from tillwise.sources.workspace import materialize


def category_pair_lift(spark: SparkSession, data: ShopData, top: int = 10) -> DataFrame:
    """Return the ``top`` category pairs by lift: observed over expected co-occurrence in net orders.

    Raw counts mostly reflect category size, whereas a ``lift`` above 1 indicates cross-selling.
    ``support`` is the pair's share of all net orders.
    """
    baskets = _build_net_baskets(Shop.of(spark, data), "category")
    total_orders = F.lit(baskets.count).cast("decimal(18,0)")
    marginal_product = F.col("baskets_a").cast("decimal(18,0)") * F.col("baskets_b")
    pairs = baskets.frequent_pairs(min_baskets=1).select(
        F.col("item_a").alias("category_a"),
        F.col("item_b").alias("category_b"),
        F.col("baskets").alias("pair_orders"),
        ratio("baskets", total_orders).alias("support"),
        ratio(marginal_product, total_orders).alias("expected_orders"),
        comparable_ratio(total_orders * F.col("baskets"), marginal_product).alias(
            "lift"
        ),
    )
    return get_top_rows(pairs, [F.desc("lift"), "category_a", "category_b"], top)


def product_bundle_candidates(
    spark: SparkSession, data: ShopData, top: int = 3
) -> DataFrame:
    """Return the ``top`` product pairs by shared net orders, with product names, as bundle candidates.

    Counts are exact. Ties are broken by ascending product id. Products not in the catalog have a null name.
    """
    shop = Shop.of(spark, data)
    columns = ["position", "product_a", "product_b", "pair_orders"]
    bundles = _build_net_baskets(shop).top_pairs(top).toDF(*columns)
    for side in ("a", "b"):
        names = (
            shop.products()
            .select("product_id", "product_name")
            .toDF(f"product_{side}", f"name_{side}")
        )
        bundles = bundles.join(names, f"product_{side}", "left")
    return bundles.select(*columns, "name_a", "name_b")


def approx_frequent_product_pairs(
    spark: SparkSession, data: ShopData, min_support: float = 0.002
) -> DataFrame:
    """Return the product pairs that appear in at least ``min_support`` of the net orders.

    A pair is counted only if both products meet the minimum support individually. The number of candidate
    pairs does not grow with the data, so exact counts are affordable and the estimates have no error.
    """
    baskets = _build_net_baskets(Shop.of(spark, data))
    pairs = baskets.frequent_pairs(_min_support_count(min_support, baskets))
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("baskets").alias("estimated_orders"),
        F.lit(baskets.count).cast("long").alias("total_orders"),
    )


def frequent_product_bundles(
    spark: SparkSession, data: ShopData, min_support: float = 0.001, min_orders: int = 5
) -> DataFrame:
    """Return frequent itemsets of any size that meet both ``min_support`` and ``min_orders`` in net orders.

    ``lift`` is the itemset's support divided by its expected support if its products sold independently.
    """
    baskets = _build_net_baskets(Shop.of(spark, data))
    itemsets = baskets.frequent_sets(
        max(min_orders, _min_support_count(min_support, baskets))
    )
    total_orders = F.lit(baskets.count)
    item_support = baskets.items.select(
        "item", ratio("baskets", total_orders).alias("share")
    )
    with_expected_support = (
        itemsets.withColumn("item", F.explode("members"))
        .join(item_support, "item")
        .groupBy("members", "baskets")
        .agg(F.product("share").alias("by_chance"))
    )
    return with_expected_support.select(
        F.array_join(F.col("members").cast("array<string>"), ",").alias("bundle"),
        F.size("members").alias("size"),
        F.col("baskets").alias("orders"),
        ratio("baskets", total_orders).alias("support"),
        ratio(ratio("baskets", total_orders), "by_chance").alias("lift"),
    )


def product_affinity_groups(
    spark: SparkSession, data: ShopData, min_orders: int = 3, min_percent: int = 4
) -> DataFrame:
    """Group products into connected components of the co-purchase graph, for bundles and shelf placement.

    Two products share an edge if at least ``min_orders`` net orders contain both and their Jaccard
    similarity is at least ``min_percent`` percent. Each group is identified by its smallest product id.
    """
    baskets = _build_net_baskets(Shop.of(spark, data))
    pairs = baskets.frequent_pairs(min_orders, min_percent)
    union_count = F.col("baskets_a") + F.col("baskets_b") - F.col("baskets")
    a, b = F.col("item_a"), F.col("item_b")
    edges = materialize(
        pairs.filter(F.col("baskets") * 100 >= union_count * min_percent).select(
            explode_rows({"node": a, "neighbour": b}, {"node": b, "neighbour": a})
        )
    )
    nodes = edges.groupBy("node").count().join(connected_components(edges), "node")
    products = baskets.items.join(
        nodes.withColumnRenamed("node", "item"), "item", "left"
    )
    return products.select(
        F.col("item").alias("product_id"),
        F.coalesce("count", F.lit(0)).alias("links"),
        F.coalesce("component", "item").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def _build_net_baskets(shop: Shop, item_col: str = "product_id") -> Baskets:
    return Baskets(materialize(shop.baskets(item_col)), "order_id")


def _min_support_count(support: float, baskets: Baskets) -> int:
    """Return the minimum order count for ``support``, parsed as an exact decimal to avoid float error."""
    return math.ceil(Fraction(str(support)) * baskets.count)
