"""Test physical plans for shuffles, pruning and pushdown, which results on small data cannot verify."""

import re

import pytest

from tests.compare import get_physical_plan
from tillwise import Shop
from tillwise.jobs.monthly_report import monthly_marketing_metrics
from tillwise.ledger import build_ledger_with_loss_metrics
from tillwise.plans import churn, engagement, revenue
from tillwise.sources.schemas import ORDER_ITEMS, ORDERS, WEB_LOGS


@pytest.fixture
def without_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.usefixtures("without_automatic_broadcast")
@pytest.mark.parametrize(
    ("view", "tables"),
    [("lines", 2), ("orders", 2), ("ledger_headers", 2), ("order_categories", 3)],
)
def test_cleaning_and_joining_shuffles_each_table_once(spark, sample_dir, view, tables):
    assert (
        count_shuffles(
            get_physical_plan(getattr(Shop(spark, sample_dir), view)(net=True))
        )
        == tables
    )


@pytest.mark.usefixtures("without_automatic_broadcast")
def test_baskets_and_loss_report_shuffle_each_table_once(spark, sample_dir):
    assert count_shuffles(get_physical_plan(Shop(spark, sample_dir).baskets())) == 2
    shuffles_before_agg = (
        count_shuffles(get_physical_plan(revenue.ledger_loss_report(spark, sample_dir)))
        - 1
    )
    assert shuffles_before_agg == 2


@pytest.mark.usefixtures("without_automatic_broadcast")
def test_ledger_with_loss_metrics_shuffles_each_table_once(spark, sample_dir):
    shop = Shop(spark, sample_dir)
    lines, _ = build_ledger_with_loss_metrics(
        shop.raw(ORDERS), shop.raw(ORDER_ITEMS), shop.period
    )
    assert count_shuffles(get_physical_plan(lines)) == 2


def test_monthly_metrics_prune_web_log_date_partitions(spark, shop, tmp_path):
    events = {
        "05-31 23:59:59": "view",
        "06-01 00:00:00": "view",
        "06-30 23:59:59": "purchase",
    }
    for event_time, event_type in events.items():
        shop.event(7, f"2024-{event_time}", event_type, session=int(event_time[:2]))
    Shop(spark, shop.write()).events().write.parquet(
        str(tmp_path / "logs"), partitionBy="event_date"
    )
    partitioned_shop = Shop(spark, str(shop.folder), {WEB_LOGS.name: tmp_path / "logs"})
    june_metrics = monthly_marketing_metrics(spark, partitioned_shop, "2024-06")
    assert re.search(
        r"PartitionFilters: .*>= 2024-06-01.*< 2024-07-01",
        get_physical_plan(june_metrics),
    )
    assert june_metrics.first().funnel_rate == 1


def test_period_status_and_price_filters_are_pushed_down(spark, sample_dir):
    filters = " ".join(
        re.findall(
            r"PushedFilters: .*",
            get_physical_plan(Shop(spark, sample_dir).lines(net=True)),
        )
    )
    for predicate in (
        "LessThan(order_datetime,2024-07-01)",
        "In(status",
        "IsNotNull(unit_price)",
    ):
        assert predicate in filters


def test_web_log_scan_prunes_columns_and_pushes_down_time_filter(spark, sample_dir):
    pruned_schema = "ReadSchema: struct<customer_id:bigint,event_time:timestamp_ntz>"
    assert pruned_schema in get_physical_plan(
        engagement.daily_active_customers(spark, sample_dir)
    )
    scorecard_plan = get_physical_plan(churn.churn_risk_scorecard(spark, sample_dir))
    assert (
        pruned_schema in scorecard_plan
        and "GreaterThanOrEqual(event_time,2024-06-01" in scorecard_plan
    )
