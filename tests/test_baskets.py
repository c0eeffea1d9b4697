"""Test frequent itemset mining and connected components against brute-force references."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillwise.operators.baskets import Baskets, build_baskets
from tillwise.operators.components import connected_components
from tillwise.operators.skew import split_hot_keys
from tillwise.sources.workspace import materialize


def build_packed_baskets(line_items_df):
    return materialize(
        build_baskets(
            split_hot_keys(line_items_df.toDF("basket", "item"), "basket"), "item"
        ).rows()
    )


def create_baskets(spark, transactions: list[set[int]]) -> Baskets:
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in items or [None]
    ]
    return Baskets(
        build_packed_baskets(
            spark.createDataFrame(rows + rows[::3], "basket long, item long")
        ),
        "basket",
    )


def count_itemsets(transactions: list[set[int]], size: int) -> Counter:
    return Counter(
        itemset
        for items in transactions
        for itemset in combinations(sorted(items), size)
    )


@pytest.fixture
def mixed_sizes(monkeypatch) -> list[set[int]]:
    """Return baskets above and below the size threshold, with the large ones spanning several tiles."""
    monkeypatch.setattr("tillwise.operators.baskets.SMALL_BASKET", 5)
    monkeypatch.setattr("tillwise.operators.pairs.TILE_ITEMS", 4)
    rng = random.Random(3)
    weights = [1 / (item + 1) for item in range(40)]
    small_baskets = [
        set(rng.choices(range(40), weights, k=rng.randrange(7))) for _ in range(300)
    ]
    return small_baskets + [set(rng.sample(range(45), 14)) | {50, 51} for _ in range(9)]


@pytest.mark.parametrize(
    ("min_baskets", "min_percent"), [(1, 0), (3, 0), (3, 10), (12, 0)]
)
def test_frequent_pairs_count_large_baskets_in_full(
    spark, mixed_sizes, min_baskets, min_percent
):
    item_counts = count_itemsets(mixed_sizes, 1)
    expected = [
        (a, b, count, item_counts[a,], item_counts[b,])
        for (a, b), count in count_itemsets(mixed_sizes, 2).items()
        if count
        >= max(
            min_baskets,
            math.ceil(max(item_counts[a,], item_counts[b,]) * min_percent / 100),
        )
    ]
    baskets = create_baskets(spark, mixed_sizes)
    assert baskets.count == len(mixed_sizes)
    assert_same_rows(baskets.frequent_pairs(min_baskets, min_percent), expected)


@pytest.mark.parametrize(("min_baskets", "min_percent"), [(2, 15), (3, 30)])
def test_confident_pairs_require_min_confidence_in_only_one_direction(
    spark, mixed_sizes, min_baskets, min_percent
):
    item_counts = count_itemsets(mixed_sizes, 1)
    expected = [
        (a, b, count, item_counts[a,], item_counts[b,])
        for (a, b), count in count_itemsets(mixed_sizes, 2).items()
        if count >= min_baskets
        and 100 * count >= (min(item_counts[a,], item_counts[b,]) + 5) * min_percent
    ]
    assert_same_rows(
        create_baskets(spark, mixed_sizes).confident_pairs(min_baskets, min_percent, 5),
        expected,
    )


def test_large_baskets_are_not_expanded_for_items_that_mostly_sell_alone(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "tillwise.operators.baskets.tiled_pairs",
        lambda *_: pytest.fail("pairs were listed"),
    )
    large_df = spark.range(20 * 200).select(
        -1 - F.col("id") % 20, F.floor(F.col("id") / 20)
    )
    single_item_df = spark.range(200 * 200).select("id", F.col("id") % 200)
    two_item_df = spark.range(3 * 2).select(
        -100 - F.col("id") % 3, F.floor(F.col("id") / 3)
    )
    baskets = Baskets(
        build_packed_baskets(large_df.union(single_item_df).union(two_item_df)),
        "basket",
    )
    assert_same_rows(
        baskets.confident_pairs(min_baskets=3, min_percent=10), [(0, 1, 23, 223, 223)]
    )


def test_finds_frequent_itemsets_of_every_size(spark, mixed_sizes):
    transactions = mixed_sizes + [{1, 7, 20, 21, 33}] * 6
    counts = sum(
        (count_itemsets(transactions, size) for size in range(2, 8)), Counter()
    )
    expected = [
        (list(itemset), count) for itemset, count in counts.items() if count >= 6
    ]
    assert max(len(itemset) for itemset, _ in expected) == 5
    assert_same_rows(create_baskets(spark, transactions).frequent_sets(6), expected)


@pytest.mark.parametrize("pilot_items", [2, 6])
def test_top_pairs_are_not_limited_to_most_frequent_items(
    spark, mixed_sizes, monkeypatch, pilot_items
):
    monkeypatch.setattr("tillwise.operators.baskets.PILOT_ITEMS", pilot_items)
    transactions = mixed_sizes + [{50, 51}] * 14
    top_pairs = sorted(
        count_itemsets(transactions, 2).items(), key=lambda entry: (-entry[1], entry[0])
    )[:8]
    expected = [
        (rank, *pair, count) for rank, (pair, count) in enumerate(top_pairs, start=1)
    ]
    assert ((50, 51), 23) in top_pairs and (50,) not in dict(
        count_itemsets(transactions, 1).most_common(pilot_items)
    )
    assert_same_rows(create_baskets(spark, transactions).top_pairs(8), expected)


def test_top_pairs_fall_back_to_pairs_seen_once(spark):
    baskets = create_baskets(spark, [{8, 9}, {8, 9}, {1, 30}, {2, 3, 4, 5, 6}, {7}])
    assert_same_rows(baskets.top_pairs(3), [(1, 8, 9, 2), (2, 1, 30, 1), (3, 2, 3, 1)])


def test_oversized_basket_is_not_collected_into_array_or_expanded_into_pairs(spark):
    oversized_df = spark.range(100_000).select(F.lit(-1).alias("basket"), "id")
    single_item_df = spark.range(100_000).select(F.col("id").alias("basket"), "id")
    two_item_df = spark.createDataFrame(
        [(-2, 70), (-2, 99_999)], "basket long, id long"
    )
    packed_df = build_packed_baskets(
        oversized_df.union(single_item_df).union(two_item_df)
    )
    assert packed_df.agg(F.max(F.size("items"))).first()[0] == 2
    baskets = Baskets(packed_df, "basket")
    assert baskets.count == 100_002
    assert_same_rows(
        baskets.top_pairs(3), [(1, 70, 99_999, 2), (2, 0, 1, 1), (3, 0, 2, 1)]
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(10, 309)]
    edges += [(1000, leaf) for leaf in range(400, 450)] + [(2, 1)]
    edges_df = spark.createDataFrame(
        edges + [(b, a) for a, b in edges], "node long, neighbour long"
    )
    components = [range(10, 310), [*range(400, 450), 1000], [1, 2]]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_same_rows(connected_components(edges_df), expected)
