"""Test ranking, percentile and running maximum operators against in-memory reference results."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillwise.operators.percentiles import (
    build_histogram,
    percentile,
    percentile_per_group,
)
from tillwise.operators.ranking import average_rank, get_top_rows, with_position
from tillwise.operators.running import distinct_with_running_max

PERCENTS = [0, 20, 33, 50, 90, 99, 100]


@pytest.fixture(autouse=True)
def many_blocks(spark):
    """Disable AQE partition coalescing so that small test inputs still span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_positions_are_consecutive_per_group_with_ties_and_nulls(spark):
    rng = random.Random(0)
    values = [rng.choice([None, 0, 0, 0, 1, rng.randrange(99)]) for _ in range(500)]
    rows = [(rng.choice("aaab"), value, key) for key, value in enumerate(values)]
    expected = []
    for group in "ab":
        group_rows = [row for row in rows if row[0] == group]
        group_rows.sort(key=lambda row: (row[1] is None, -(row[1] or 0), row[2]))
        expected += [
            (*row, position, len(group_rows))
            for position, row in enumerate(group_rows, start=1)
        ]
    df = spark.createDataFrame(rows, "kind string, value int, key int")
    assert_same_rows(
        with_position(df, [F.desc("value"), "key"], within=["kind"]), expected
    )


@pytest.mark.parametrize("size", [1, 2, 5, 11, 400])
def test_percentiles_interpolate_linearly(spark, size):
    rng = random.Random(size)
    values = [rng.choice([7, 7, rng.randrange(-50, 500)]) for _ in range(size)]
    df = spark.createDataFrame(list(enumerate(values)), "key int, value int")
    for ranked_df in (
        with_position(df, ["value", "key"]),
        build_histogram(df, "value", F.lit(1)),
    ):
        actual = ranked_df.agg(
            *[percentile("value", percent).cast("double") for percent in PERCENTS]
        ).first()
        assert list(actual) == pytest.approx(np.percentile(values, PERCENTS))


@pytest.mark.parametrize("percent", [0, 50, 90, 100])
def test_percentile_per_group_interpolates_within_and_across_buckets(spark, percent):
    rng = random.Random(percent)
    groups = [[7], [-1, 0], [3, 3, 3, 2**40]]
    for spread in (50, 200_000, 10**9):
        groups += [
            [rng.randrange(-spread, spread) for _ in range(size)]
            for size in (2, 11, 300)
        ]
    rows = [(group, value) for group, values in enumerate(groups) for value in values]
    actual = percentile_per_group(
        spark.createDataFrame(rows, "key int, value long"), "key", "value", percent
    )
    expected = [
        (group, float(np.percentile(values, percent)))
        for group, values in enumerate(groups)
    ]
    assert_same_rows(actual.select("key", F.col("percentile").cast("double")), expected)


def test_ties_share_average_rank_but_not_top_position(spark):
    df = spark.createDataFrame(
        [("a", 5), ("b", 9), ("c", 9), ("d", 1)], "key string, value int"
    )
    ranks = df.select("key", average_rank(F.desc("value")))
    assert_same_rows(ranks, [("b", 1.5), ("c", 1.5), ("a", 3.0), ("d", 4.0)])
    assert_same_rows(get_top_rows(df, [F.desc("value"), "key"], 1), [(1, "b", 9)])


def test_running_max_propagates_across_partitions(spark):
    rng = random.Random(0)
    keys = [*range(-100, 100), *range(2**60, 2**60 + 100)]
    values = [index + rng.choice([0, -30, 60]) for index in range(len(keys))]
    df = spark.createDataFrame(list(zip(keys, values)) * 2, "key long, value int")
    actual = distinct_with_running_max(df, "value", order_by="key", name="peak")
    assert_same_rows(actual, zip(keys, values, itertools.accumulate(values, max)))
