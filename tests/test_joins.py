"""Test that skew-aware joins match plain joins and distribute hot keys across partitions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan
from tillwise.operators import joins, sizes, skew
from tillwise.sources.workspace import materialize


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("large", [False, True])
def test_lookup_join_matches_plain_join_to_deduplicated_table(
    spark, request, how, large
):
    if large:
        request.getfixturevalue("as_if_large")
    keys = [1] * 30 + [9] * 30 + [None] * 30 + [2, 3, 3, 8]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key int")
    lookup_rows = [(1, "a"), (1, "a"), (3, "c"), (4, "d"), (None, "n")]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, name string")
    assert_same_rows(
        joins.lookup_join(df, lookup_df, "key", how),
        df.join(lookup_df.distinct(), "key", how),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("kind", "hot", "rare"),
    [
        ("array<bigint>", [1, 2**40], []),
        ("string", "가", ""),
        ("decimal(38,4)", Decimal(0), Decimal("0.5")),
    ],
)
def test_supports_non_integer_hot_keys(spark, kind, hot, rare):
    df = spark.createDataFrame([(hot,)] * 30 + [(rare,)], f"key {kind}")
    lookup_df = spark.createDataFrame(
        [(hot, "a"), (rare, "b")], f"key {kind}, name string"
    )
    assert skew.find_hot_keys(df, "key") == [hot]
    assert_same_rows(
        joins.lookup_join(df, lookup_df, "key"), [(hot, "a")] * 30 + [(rare, "b")]
    )


@pytest.fixture
def a_third_on_one_key(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50_000)
    return spark.range(900_000, numPartitions=12).withColumn("key", key)


def test_find_hot_keys_returns_only_skewed_key(a_third_on_one_key):
    assert skew.find_hot_keys(a_third_on_one_key, "key") == [-1]


def test_skew_join_distributes_hot_key_across_partitions(a_third_on_one_key):
    counts_df = a_third_on_one_key.groupBy("key").agg(F.count("*").alias("size"))
    joined_df = joins.skew_join(a_third_on_one_key, counts_df, ["key"])
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("size") == 300_000)
    )
    hot_row_counts = [row[1] for row in partition_counts_df.collect()]
    assert sum(hot_row_counts) == 300_000
    assert max(hot_row_counts) <= 300_000 / 12


def test_split_transform_handles_regular_hot_and_null_keys(a_third_on_one_key):
    df = a_third_on_one_key.withColumn("key", F.nullif("key", F.lit(7)))

    def count_distinct_digits(input_df):
        return input_df.groupBy("key").agg(
            F.count_distinct(F.col("id") % 10).alias("digits")
        )

    split = skew.split_hot_keys(df, "key")
    assert {row.key for row in split.hot.select("key").distinct().collect()} == {
        -1,
        None,
    }
    assert_same_rows(
        split.transform(count_distinct_digits).rows(), count_distinct_digits(df)
    )


def test_lookup_table_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 10_000)
    df = spark.createDataFrame([(1,), (2,)], "key int")
    small_df, large_df = (
        spark.createDataFrame([(1, "x" * size)], "key int, note string")
        for size in (10, 20_000)
    )
    assert "Broadcast" in get_physical_plan(joins.lookup_join(df, small_df, "key"))
    assert "Broadcast" not in get_physical_plan(joins.lookup_join(df, large_df, "key"))


def test_size_estimation_and_skew_detection_handle_highly_compressed_data(spark):
    duplicates_df = materialize(
        spark.range(1_200_000).select(
            F.lit(7).alias("key"), F.lit("x" * 100).alias("note")
        )
    )
    assert sizes.estimate_max_rows(duplicates_df) == 1_200_000
    assert skew.find_hot_keys(duplicates_df, "key") == [7]
    assert sizes.fits_broadcast(
        duplicates_df.drop("note")
    ) and not sizes.fits_broadcast(duplicates_df)
    assert not sizes.fits_broadcast(
        duplicates_df.select(F.explode(F.array_repeat("key", 4)))
    )
