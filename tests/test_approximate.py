"""Test that sketch-based estimates stay within their stated error bounds."""

import itertools
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, select
from tillwise.jobs.activity_sketches import (
    approx_active_customers,
    build_daily_sketches,
    rolling_active_customers,
)
from tillwise.plans.lifetime_value import approx_ltv_percentiles
from tillwise.plans.quality import web_log_column_profile


@pytest.fixture(params=["large sample", "awkward"])
def folder(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def get_quantile_bounds(
    sorted_values: list[float], quantile: float, slack: float
) -> tuple[float, float]:
    """Return the lower and upper bounds for a quantile, allowing a relative rank error of ``slack``."""
    size = len(sorted_values)
    low_rank = math.floor((quantile - slack) * size)
    high_rank = math.ceil((quantile + slack) * size) + 1
    return sorted_values[max(low_rank, 1) - 1], sorted_values[min(high_rank, size) - 1]


def test_rolling_active_customers_match_exact_counts_within_tolerance(spark, folder):
    exact = select(
        folder,
        """WITH days AS (
            SELECT event_time::DATE AS day, customer_id, count(*) AS n
            FROM web_logs WHERE customer_id IS NOT NULL GROUP BY ALL
        )
        SELECT last_day, sum(n) FILTER (day = last_day), count(*) FILTER (day = last_day),
            count(DISTINCT customer_id) FILTER (day > last_day - 7), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT day AS last_day FROM days) JOIN days ON day BETWEEN last_day - 29 AND last_day
        GROUP BY last_day""",
    )
    estimated = approx_active_customers(spark, folder).collect()
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_incremental_run_rebuilds_sketches_only_from_since_date(spark, shop, tmp_path):
    for customer_id in (1, 2):
        shop.event(customer_id, "2024-03-01 23:59:59")
        shop.event(customer_id + 10, "2024-03-02 00:00:00")
        daily_df = approx_active_customers(
            spark, shop.write(), str(tmp_path), since="2024-03-02"
        )
    assert_same_rows(
        daily_df, [(date(2024, 3, 1), 1, 1, 1, 1), (date(2024, 3, 2), 2, 2, 3, 3)]
    )


def test_high_cardinality_sketch_stays_small_and_ignores_duplicates(spark):
    events_df = (
        spark.range(300_000)
        .toDF("customer_id")
        .withColumn("event_date", F.lit(date(2024, 1, 1)))
    )
    base_df = build_daily_sketches(events_df)
    dup_df = build_daily_sketches(events_df.union(events_df).repartition(5))
    assert len(base_df.first().sketch) < 140_000
    estimate = rolling_active_customers(base_df).first().active_7d
    assert (
        estimate
        == rolling_active_customers(dup_df).first().active_7d
        == pytest.approx(300_000, rel=0.03)
    )


def test_ltv_percentiles_are_within_rank_error_bounds(spark, folder):
    cohort_sql = "SELECT unnest([strftime(cohort, '%Y-%m'), 'all']) AS label, monetary::DOUBLE AS x FROM buyers"
    cohorts = dict(
        select(
            folder,
            f"SELECT label, list(x ORDER BY x) FROM ({cohort_sql}) GROUP BY label",
        )
    )
    rows = approx_ltv_percentiles(spark, folder).collect()
    assert {row[:2] for row in rows} == set(
        itertools.product(cohorts, (50, 80, 90, 95, 99))
    )
    for row in rows:
        low, high = get_quantile_bounds(
            cohorts[row.cohort], row.percentile / 100, slack=0.002
        )
        assert low <= row.estimate <= high and row.customers == len(cohorts[row.cohort])


def test_web_log_profile_identifies_narrowest_types_and_dictionary_encoding_candidates(
    spark, shop
):
    for i in range(200):
        shop.event(
            None if i < 30 else 2**31,
            "2024-01-01 00:00:00",
            product=-128,
            session=i * 1000,
        )
    profile = {
        row.column_name: row[1:]
        for row in web_log_column_profile(spark, shop.write()).collect()
    }
    assert profile == {
        "log_id": (0, pytest.approx(200, rel=0.15), "smallint", False),
        "customer_id": (30, 1, "bigint", True),
        "event_time": (0, 1, "timestamp_ntz", True),
        "event_type": (0, 1, "string", True),
        "product_id": (0, 1, "tinyint", True),
        "session_id": (0, pytest.approx(200, rel=0.15), "int", False),
    }
