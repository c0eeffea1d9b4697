"""Exact support counts for frequent item pairs, without enumerating every pair in a large basket.

A basket of n items contains n(n-1)/2 pairs, so one bulk order could dominate the total cost. Pairs are
therefore enumerated only in small baskets, which is linear in the input. Large baskets still count in full:

* A pair found in small baskets is looked up in the large ones if they could bring it up to its threshold.
* Any other pair can only qualify if each of its items has enough support in large baskets alone. Only
  these *bulk* pairs are enumerated within large baskets, in tiles distributed across the cluster.

Each item has a minimum support (``need``), and a pair's threshold is the greater or lesser of its items' values.
Results are rows of ``item_a < item_b`` with their support count in ``baskets``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import semi_join, lookup_join
from tillwise.operators.skew import repartition_for_explode

TILE_ITEMS = 128
PAIR_COLUMNS = ["item_a", "item_b"]

# Combines two items' minimum supports into the pair's threshold: F.greatest or F.least.
PairThreshold = Callable[[Column, Column], Column]


def is_bulk() -> Column:
    """Check whether an item meets its minimum support in large baskets alone. Every bulk pair has such an item."""
    return F.col("in_large") >= F.col("need")


def count_small_basket_pairs(small_baskets: DataFrame, items: DataFrame) -> DataFrame:
    """Count pairs of the given items in baskets stored as short, sorted ``items`` arrays."""
    exploded = small_baskets.select(
        "items", F.posexplode("items").alias("place", "item")
    )
    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    pairs = semi_join(exploded, items, "item").select(
        F.col("item").alias("item_a"), F.explode(later_items).alias("item")
    )
    return _count_baskets_per_pair(
        semi_join(pairs, items, "item").withColumnRenamed("item", "item_b")
    )


def count_large_basket_pairs(
    small_counts: DataFrame,
    basket_items: DataFrame,
    items: DataFrame,
    pair_threshold: PairThreshold,
) -> DataFrame:
    """Count large-basket support for the non-bulk pairs in ``small_counts`` that could reach their threshold.

    ``basket_items`` has one row per large ``basket`` and ``item``. ``items`` gives each item's minimum support
    (``need``) and large-basket support (``in_large``). Each pair is probed from the item in fewer large baskets.
    """
    item_stats = items.filter(F.col("in_large") > 0).select(
        "item", F.struct("in_large", "item", "need")
    )
    candidates = small_counts
    for side in ("a", "b"):
        candidates = candidates.join(
            item_stats.toDF(f"item_{side}", side), f"item_{side}"
        )
    less_frequent = F.least("a", "b")
    more_frequent = F.greatest("a", "b")
    support_shortfall = (
        pair_threshold(F.col("a.need"), F.col("b.need")) - less_frequent["in_large"]
    )
    probes = candidates.filter(support_shortfall.between(1, F.col("baskets"))).select(
        *PAIR_COLUMNS,
        less_frequent["item"].alias("item"),
        more_frequent["item"].alias("partner"),
    )
    partners = basket_items.withColumnRenamed("item", "partner")
    return _count_baskets_per_pair(
        probes.join(basket_items, "item").join(
            partners, ["basket", "partner"], "left_semi"
        )
    )


def tiled_pairs(
    basket_items: DataFrame, items: DataFrame, pair_threshold: PairThreshold
) -> DataFrame:
    """Count large-basket support for the bulk pairs among ``items``.

    Each basket's items are sorted by minimum support and split into chunks. A tile pairs the bulk items of
    one chunk with the items of the same or a later chunk.
    """
    item_index = (
        F.row_number().over(Window.partitionBy("basket").orderBy("need", "item")) - 1
    )
    chunked_items = lookup_join(basket_items, items, "item", "inner").withColumn(
        "run", F.floor(item_index / TILE_ITEMS)
    )
    item_struct = F.struct("need", "item", "in_large")
    chunks = chunked_items.groupBy("basket", "run").agg(
        F.collect_list(F.when(is_bulk(), item_struct)).alias("firsts"),
        F.collect_list(item_struct).alias("seconds"),
    )
    left_chunks = chunks.filter(F.size("firsts") > 0).drop("seconds")
    right_chunks = chunks.drop("firsts").withColumnRenamed("run", "later_run")
    tiles = left_chunks.join(right_chunks, "basket").filter(
        F.col("run") <= F.col("later_run")
    )
    pairs = (
        repartition_for_explode(tiles, "basket", "run", "later_run")
        .withColumn("a", F.explode("firsts"))
        .withColumn("b", F.explode("seconds"))
        .filter(F.col("a") < F.col("b"))
        .filter(
            F.least("a.in_large", "b.in_large")
            >= pair_threshold(F.col("a.need"), F.col("b.need"))
        )
    )
    return _count_baskets_per_pair(
        pairs.select(F.least("a.item", "b.item"), F.greatest("a.item", "b.item")).toDF(
            *PAIR_COLUMNS
        )
    )


def _count_baskets_per_pair(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(PAIR_COLUMNS).agg(F.count("*").alias("baskets"))
