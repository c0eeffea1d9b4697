"""Market basket analysis: frequent items, pairs and larger itemsets, all with exact counts.

Baskets are materialized once as item arrays. Every later count is a scan of that table that shuffles
only partial aggregates, never the baskets themselves.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import semi_join, lookup_join
from tillwise.operators.pairs import (
    PAIR_COLUMNS,
    PairThreshold,
    is_bulk,
    count_small_basket_pairs,
    count_large_basket_pairs,
    tiled_pairs,
)
from tillwise.operators.ranking import get_top_rows
from tillwise.operators.skew import KeySplit
from tillwise.operators.stacking import union_tables
from tillwise.sources.workspace import materialize

SMALL_BASKET = 32
# Number of bestsellers whose pair counts give a lower bound on the support of the overall top pairs.
PILOT_ITEMS = 100


def build_baskets(lines: KeySplit, item_col: str, *passthrough_cols: str) -> KeySplit:
    """Aggregate lines keyed by basket into sorted arrays of distinct, non-null ``items``.

    A hot-key basket is never collected into one array: it keeps one row per item, flagged ``scattered``.
    ``passthrough_cols`` must be constant within a basket.
    """
    basket_cols = [*lines.keys, *passthrough_cols]

    def build_regular_baskets(df: DataFrame) -> DataFrame:
        items = F.sort_array(F.collect_set(item_col))
        return df.groupBy(basket_cols).agg(
            items.alias("items"), F.lit(False).alias("scattered")
        )

    def build_hot_baskets(df: DataFrame) -> DataFrame:
        items = F.slice(F.array(item_col), 1, F.col(item_col).isNotNull().cast("int"))
        basket_items = df.select(*basket_cols, item_col).distinct()
        return basket_items.select(
            *basket_cols, items.alias("items"), F.lit(True).alias("scattered")
        )

    return lines.transform(build_regular_baskets, build_hot_baskets)


class Baskets:
    """Support counts over the output of :func:`build_baskets`. Materialize it first, as it is read several times."""

    def __init__(self, df: DataFrame, basket_col: str) -> None:
        is_large = F.col("scattered") | (F.size("items") > SMALL_BASKET)
        self._rows = df.select(
            F.col(basket_col).alias("basket"), "items", is_large.alias("large")
        )
        self._small = self._rows.filter(~F.col("large") & (F.size("items") > 1))

    @cached_property
    def count(self) -> int:
        """The number of baskets, including empty ones."""
        num_small = F.count_if(~F.col("large"))
        num_large = F.count_distinct(F.when(F.col("large"), F.col("basket")))
        return self._rows.agg(num_small + num_large).first()[0]

    @cached_property
    def items(self) -> DataFrame:
        """Each ``item`` with its support count overall (``baskets``) and in large baskets (``in_large``)."""
        basket_items = self._rows.select(F.explode("items").alias("item"), "large")
        return materialize(
            basket_items.groupBy("item").agg(
                F.count("*").alias("baskets"), F.count_if("large").alias("in_large")
            )
        )

    def frequent_pairs(self, min_baskets: int, min_percent: int = 0) -> DataFrame:
        """Return pairs with at least ``min_baskets`` support and ``min_percent`` confidence in both directions.

        Rows hold ``item_a < item_b``, the pair's support ``baskets``, and the items' ``baskets_a`` and ``baskets_b``.
        A pair is never more frequent than its items, so infrequent items are pruned before counting.
        """
        return self._pairs(
            min_baskets, F.col("baskets") * min_percent / 100, F.greatest
        )

    def confident_pairs(
        self, min_baskets: int, min_percent: int, pseudo_count: int = 0
    ) -> DataFrame:
        """Like :meth:`frequent_pairs`, but ``min_percent`` confidence in either direction is enough.

        Use for rules that may hold in one direction only. ``pseudo_count`` is added to each item's basket count.
        """
        return self._pairs(
            min_baskets, (F.col("baskets") + pseudo_count) * min_percent / 100, F.least
        )

    def top_pairs(self, n: int) -> DataFrame:
        """Return the ``n`` most frequent pairs with their ``position``, breaking ties by ascending item.

        A pilot count over the bestsellers gives a support threshold that ``n`` pairs are known to reach, so
        pairs below it can be pruned.
        """
        bestsellers = self.items.orderBy(F.desc("baskets"), "item").limit(PILOT_ITEMS)
        pilot_pairs = (
            count_small_basket_pairs(self._small, bestsellers)
            .orderBy(F.desc("baskets"))
            .limit(n)
        )
        num_pilot_pairs, min_support = pilot_pairs.agg(
            F.count("*"), F.min("baskets")
        ).first()
        if num_pilot_pairs == n and min_support > 1:
            pairs = self.frequent_pairs(min_support).select(*PAIR_COLUMNS, "baskets")
        else:
            candidates = union_tables([self.frequent_pairs(2), self._smallest_pairs(n)])
            pairs = candidates.groupBy(PAIR_COLUMNS).agg(
                F.max("baskets").alias("baskets")
            )
        return get_top_rows(pairs, [F.desc("baskets"), *PAIR_COLUMNS], n)

    def frequent_sets(self, min_baskets: int) -> DataFrame:
        """Return itemsets of two or more items with at least ``min_baskets`` support, as sorted ``members``.

        Itemsets grow level by level. Each row of ``projected`` is a basket containing a frequent ``prefix``;
        ``rest`` holds its later items that are each frequent together with that prefix.
        """
        pairs = self.frequent_pairs(min_baskets)
        levels = [
            materialize(
                pairs.select(F.array(*PAIR_COLUMNS).alias("members"), "baskets")
            )
        ]
        projected = self._holders(levels[0].select(F.explode("members").alias("item")))
        # Apriori property: an itemset of size n can be frequent only if all n subsets of size n - 1 are.
        while levels[-1].count() >= len(levels) + 2:
            projected = materialize(
                _prune_infrequent_items(_extend_prefixes(projected), levels[-1])
            )
            counts = (
                _extend_prefixes(_extend_prefixes(projected))
                .groupBy("prefix")
                .count()
                .toDF("members", "baskets")
            )
            levels.append(materialize(counts.filter(F.col("baskets") >= min_baskets)))
        return union_tables(levels)

    @cached_property
    def _large_holdings(self) -> DataFrame:
        return materialize(
            self._rows.filter("large").select(
                "basket", F.explode("items").alias("item")
            )
        )

    def _pairs(
        self, min_baskets: int, item_threshold: Column, pair_threshold: PairThreshold
    ) -> DataFrame:
        min_support = F.greatest(F.lit(min_baskets), F.ceil(item_threshold))
        items = self.items.filter(F.col("baskets") >= min_baskets).withColumn(
            "need", min_support
        )
        pairs = self._pair_counts(items, pair_threshold)
        for side in ("a", "b"):
            item_stats = items.select(
                *[
                    F.col(name).alias(f"{name}_{side}")
                    for name in ("item", "baskets", "need")
                ]
            )
            pairs = pairs.join(item_stats, f"item_{side}")
        frequent = pairs.filter(
            F.col("baskets") >= pair_threshold(F.col("need_a"), F.col("need_b"))
        )
        return frequent.select(*PAIR_COLUMNS, "baskets", "baskets_a", "baskets_b")

    def _pair_counts(
        self, items: DataFrame, pair_threshold: PairThreshold
    ) -> DataFrame:
        """Count baskets per pair. Counts are exact for every pair that reaches its support threshold."""
        small_counts = count_small_basket_pairs(self._small, items)
        large_support = F.col("in_large")
        min_support = F.col("need")
        bulk_threshold = F.when(is_bulk(), min_support)
        has_large_baskets, min_bulk_threshold = items.agg(
            F.bool_or(large_support > 0), F.min(bulk_threshold)
        ).first()
        if not has_large_baskets:
            return small_counts
        small_counts = materialize(small_counts)
        parts = [
            small_counts,
            count_large_basket_pairs(
                small_counts, self._large_holdings, items, pair_threshold
            ),
        ]
        if min_bulk_threshold is not None:
            candidate_items = items.filter(
                large_support >= pair_threshold(min_support, F.lit(min_bulk_threshold))
            )
            parts.append(
                tiled_pairs(self._large_holdings, candidate_items, pair_threshold)
            )
        return (
            union_tables(parts)
            .groupBy(PAIR_COLUMNS)
            .agg(F.sum("baskets").alias("baskets"))
        )

    def _smallest_pairs(self, n: int) -> DataFrame:
        """Count pairs among each basket's first ``n + 1`` items, which include the ``n`` pairs that sort first."""
        basket_items = self._rows.select(
            "basket", F.explode(F.slice("items", 1, n + 1)).alias("item")
        )
        row_number = F.row_number().over(Window.partitionBy("basket").orderBy("item"))
        leading_items = basket_items.withColumn("place", row_number).filter(
            F.col("place") <= n + 1
        )
        truncated_baskets = leading_items.groupBy("basket").agg(
            F.sort_array(F.collect_list("item")).alias("items")
        )
        return count_small_basket_pairs(truncated_baskets, self.items)

    def _holders(self, paired_items: DataFrame) -> DataFrame:
        """Return the baskets that could contain a frequent 3-itemset, each with an empty ``prefix``.

        For large baskets, only ``paired_items`` are collected. These are frequent, so there are at most
        (total basket-item rows / minimum support) of them, regardless of basket size.
        """
        large_baskets = semi_join(self._large_holdings, paired_items, "item").groupBy(
            "basket"
        )
        baskets = union_tables(
            [
                self._small,
                large_baskets.agg(F.sort_array(F.collect_list("item")).alias("items")),
            ]
        )
        return baskets.filter(F.size("items") > 2).select(
            F.slice("items", 1, 0).alias("prefix"), F.col("items").alias("rest")
        )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Explode ``rest``, appending each item to ``prefix`` and keeping only the later items in ``rest``."""
    return projected.select("*", F.posexplode("rest").alias("place", "item")).select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
    )


def _prune_infrequent_items(
    projected: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Filter ``rest`` to items that extend ``prefix`` to a frequent itemset; drop rows left with fewer than two."""
    members = F.col("members")
    extensions = frequent_itemsets.groupBy(
        F.slice(members, 1, F.size(members) - 1).alias("prefix")
    ).agg(F.collect_list(F.element_at(members, -1)).alias("endings"))
    can_extend = F.size("rest") > 1
    matched = lookup_join(
        projected.filter(can_extend), extensions, "prefix", how="inner"
    )
    pruned = matched.withColumn(
        "rest", F.sort_array(F.array_intersect("endings", "rest"))
    )
    return pruned.filter(can_extend).drop("endings")
