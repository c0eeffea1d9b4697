"""Tests that task count, not task size, scales with rows, regardless of shuffle partitions, with unchanged results."""

import math
from collections.abc import Callable, Iterator
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan
from tests.shops import make_line_item
from tests.test_plans import count_shuffles
from tillwise import Shop
from tillwise.catalog import discover_reports
from tillwise.jobs.closing import restate_months
from tillwise.ledger import to_ledger_schema
from tillwise.operators import joins, skew
from tillwise.sources.schemas import ORDER_ITEMS, ORDERS
from tillwise.sources.workspace import materialize

ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def most_tasks(spark) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the maximum task count of any stage the test has run."""
    job_group = uuid4().hex
    tracker = spark.sparkContext.statusTracker()

    def get_max_task_count() -> int:
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        return max(stage.numTasks for stage in stages if stage)

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_task_count
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def get_max_partition_size(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("count", [1_000, 4_000])
def test_join_partition_size_stays_bounded_as_input_grows(spark, as_if_large, count):
    df = spark.range(count).withColumnRenamed("id", "key")
    joined = joins.lookup_join(
        df, df.union(df).withColumn("twice", F.col("key") * 2), "key"
    )
    assert_same_rows(joined, [(key, key * 2) for key in range(count)])
    assert (
        get_max_partition_size(joined.filter(F.isnotnull("twice")))
        < 1.5 * ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    ("view", "tables"), [("lines", 2), ("orders", 2), ("order_categories", 3)]
)
def test_higher_task_count_adds_no_shuffles(spark, awkward_dir, view, tables):
    assert (
        count_shuffles(
            get_physical_plan(getattr(Shop(spark, awkward_dir), view)(net=True))
        )
        == tables
    )


def test_review_counts_duplicate_log_rows_with_enough_tasks(spark, shop, most_tasks):
    for session_id in range(30 * ROWS_PER_TASK):
        shop.event(7, "2024-06-01 00:00:00", "view", session=session_id)
    discover_reports()["half_year_review_run"](
        spark, shop.write(), topics="data_quality"
    )
    assert most_tasks() >= 30


def test_materialized_ledger_aggregates_by_order_and_category_in_small_partitions(
    spark, awkward_dir
):
    shop = Shop(spark, awkward_dir)
    category_totals = shop.cleaned_once().order_categories(net=False)
    assert_same_rows(
        category_totals,
        shop.order_categories(net=False).select(category_totals.columns),
    )
    assert get_max_partition_size(category_totals) < ROWS_PER_TASK


def test_task_count_matches_estimated_log_size(spark, shop, as_if_large, most_tasks):
    for session_id in range(30 * ROWS_PER_TASK):
        shop.event(7, "2024-06-01 00:00:00", "view", session=session_id)
    discover_reports()["source_quality_checks"](spark, shop.write()).collect()
    assert 30 <= most_tasks() < 60


@pytest.mark.parametrize("count", [1_000, 2_000])
def test_restated_month_is_written_in_small_partitions(spark, shop, count):
    for customer_id in range(count):
        shop.order(customer_id, "2024-01-01 10:00:00", make_line_item())
    sales = Shop(spark, shop.write())
    ledger = materialize(to_ledger_schema(sales.lines(net=False)).coalesce(1))
    orders = sales.raw(ORDERS).orderBy("order_id").limit(1)
    items = sales.raw(ORDER_ITEMS).orderBy(F.desc("order_item_id")).limit(1)
    lines, _ = restate_months(sales, ledger, orders, items)
    assert_same_rows(lines, ledger)
    assert get_max_partition_size(lines) < 1.5 * ROWS_PER_TASK
