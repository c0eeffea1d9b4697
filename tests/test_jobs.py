"""Test persisted job outputs, including idempotent reruns and recovery from interruptions."""

import csv
import re
from contextlib import nullcontext
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_definition, assert_same_rows, get_physical_plan
from tests.shops import make_line_item
from tillwise import Period, Shop
from tillwise.checks import CheckFailed
from tillwise.definitions import load_sql_definitions
from tillwise.jobs import closing, loaders, review, upserts
from tillwise.jobs.ledger_build import StoredLedger, build_ledger, revenue_ledger_build
from tillwise.jobs.monthly_report import monthly_marketing_report
from tillwise.jobs.profiles import customer_profile_mart
from tillwise.plans.co_purchase import category_pair_lift
from tillwise.plans.cohorts import cohort_retention_matrix
from tillwise.plans.demand import weekly_revenue_trend
from tillwise.plans.lifetime_value import cohort_ltv_curve
from tillwise.sources.schemas import (
    CUSTOMERS,
    EXPORT_LINES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from tillwise.sources.stored import StoredTable


def get_modification_times(folder: Path, pattern: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.glob(pattern)}


def test_ledger_build_is_idempotent_after_interruption(
    spark, awkward_dir, tmp_path, stop_before_writing
):
    input_paths = [
        f"{awkward_dir}/{source.name}.parquet" for source in (ORDERS, ORDER_ITEMS)
    ]
    stop_before_writing("ledger")
    with pytest.raises(InterruptedError):
        build_ledger(spark, *input_paths, str(tmp_path))
    for _ in range(2):
        ledger = build_ledger(spark, *input_paths, str(tmp_path))
    assert_same_rows(ledger.lines.read(), Shop(spark, awkward_dir).lines(net=False))
    assert_same_rows(ledger.net_lines(), Shop(spark, awkward_dir).lines(net=True))
    assert_matches_definition(ledger.losses.read(), "ledger_loss_report", awkward_dir)


@pytest.mark.parametrize("dataset", ["awkward_dir", "empty_dir"])
def test_ledger_missing_loss_report_is_rebuilt_with_hot_key_handling(
    spark, request, tmp_path, stop_before_writing, as_if_large, dataset
):
    ledger = StoredLedger(spark, str(tmp_path))
    shop = Shop(spark, request.getfixturevalue(dataset))
    stop_before_writing("cleaning_losses")
    with pytest.raises(InterruptedError):
        ledger.build_once(shop)
    ledger.build_once(shop)
    assert_same_rows(ledger.lines.read(), shop.lines(net=False))
    assert_matches_definition(ledger.losses.read(), "ledger_loss_report", shop.data_dir)


def test_stored_ledger_supports_subperiod_without_raw_sales(
    spark, awkward_dir, tmp_path
):
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.build(Shop(spark, awkward_dir))
    subperiod = Period(date(2024, 3, 1), date(2024, 6, 1))
    raw_shop = Shop(spark, awkward_dir, period=subperiod)
    ledger_shop = ledger.serve(
        Shop(
            spark, tables={PRODUCTS.name: raw_shop.location(PRODUCTS)}, period=subperiod
        )
    )
    for report in (cohort_ltv_curve, cohort_retention_matrix, category_pair_lift):
        assert_same_rows(report(spark, ledger_shop), report(spark, raw_shop))
    assert re.search(
        r"PartitionFilters: .*>= 2024-03-01",
        get_physical_plan(ledger_shop.lines(net=True)),
    )


def test_ledger_rejects_months_outside_built_period(spark, empty_dir, tmp_path):
    ledger = StoredLedger(spark, str(tmp_path))
    half_year_shop = Shop(spark, empty_dir)
    with pytest.raises(CheckFailed, match="no complete ledger"):
        ledger.serve(half_year_shop)
    ledger.build(half_year_shop)
    out_of_range_shop = Shop(
        spark, empty_dir, period=Period(date(2024, 6, 1), date(2024, 9, 1))
    )
    for method in (ledger.serve, ledger.build, ledger.build_once):
        with pytest.raises(
            CheckFailed, match="holds 2024-01 to 2024-06, not 2024-06 to 2024-08"
        ):
            method(out_of_range_shop)


def test_revenue_close_accounts_for_every_input_line(spark, shop, tmp_path):
    shop.deliver(
        ORDERS,
        "1,7,2024-01-05 10:00:00,web,pending",
        "1,7,2024-01-05 10:00:00,web,returned",
        "2,",
    )
    shop.deliver(ORDER_ITEMS, "1,1,1,2,500,0.1", "2,1,1,1,,0")
    for _ in range(2):
        closing.csv_revenue_close(spark, shop.write(), str(tmp_path))

    def read_table(name):
        return StoredTable(spark, str(tmp_path / name)).read()

    assert_same_rows(
        read_table("reconciliation"), [(date(2024, 1, 1), 900.0, 0.0, 900.0, 0)]
    )
    assert_same_rows(
        read_table("quarantine/orders").select("file_name", "line_no"),
        [("orders_0.csv", 4)],
    )
    expected_losses = [("orders", "rejected", 3, 1), ("orders", "superseded", 2, 1)]
    assert_same_rows(
        read_table("intake_losses").filter("rows_lost > 0"), expected_losses
    )
    assert_same_rows(
        read_table("cleaning_losses").filter("rows_lost > 0"),
        [(6, "null_unit_price", 2, 1)],
    )


def test_restated_ledger_matches_full_rebuild_after_interruption(
    spark, shop, tmp_path, stop_before_writing
):
    shop.order(
        7,
        "2024-01-05 10:00:00",
        make_line_item(100),
        make_line_item(200),
        make_line_item(400),
    )
    shop.order(7, "not dated yet", make_line_item(800))
    shop.order(7, "2024-01-06 10:00:00", make_line_item(1600))
    shop.item(4, make_line_item(3200))
    order_records = [
        "2,7,2024-02-01 00:00:00,web,",
        "3,7,2025-01-01 00:00:00,web,",
        "4,,2024-03-01 00:00:00,app,",
    ]
    shop.deliver(ORDERS, *order_records)
    shop.deliver(ORDER_ITEMS, "2,2,1,1,200,0", "3,1,1,1,,0", "9,1,1,1,6400,0")
    stop_before_writing("ledger", skip=1)
    with pytest.raises(InterruptedError):
        closing.revenue_restatement(spark, shop.write(), str(tmp_path))
    for _ in range(2):
        restatement_df = closing.revenue_restatement(spark, shop.folder, str(tmp_path))

    ledger_df = StoredLedger(spark, str(tmp_path)).lines.read()
    expected = [(1, 1, 1), (9, 1, 1), (2, 2, 2), (4, 2, 2), (6, 4, 3)]
    assert_same_rows(
        ledger_df.select("order_item_id", "order_id", F.month("month")), expected
    )
    assert_matches_definition(restatement_df, "revenue_restatement", shop.folder)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_restatement_applies_batches_in_any_order_and_after_interruption(
    spark, shop, tmp_path, stop_before_writing, order
):
    shop.order(7, "2024-01-05 10:00:00", make_line_item(100))
    shop.order(7, "2024-02-05 10:00:00", make_line_item(5))
    shop.deliver(ORDER_ITEMS, "8,1,1,1,20,0", "9,1,1,1,999,0")
    shop.deliver(ORDER_ITEMS, "9,1,1,1,3,0")
    lines_df = Shop(spark, shop.write()).raw(EXPORT_LINES)
    batches = [lines_df.filter("line_id <= 3"), lines_df.filter("line_id > 3")]
    first_shop, second_shop = (
        Shop(spark, str(shop.folder), {EXPORT_LINES.name: batches[n]}) for n in order
    )
    stop_before_writing("ledger", skip=1 if order[0] else 9)
    with pytest.raises(InterruptedError) if order[0] else nullcontext():
        closing.revenue_restatement(spark, first_shop, str(tmp_path))
    restatement_df = closing.revenue_restatement(spark, second_shop, str(tmp_path))
    assert_same_rows(
        restatement_df,
        [(date(2024, 1, 1), 100.0, 123.0, 1, 1), (date(2024, 2, 1), 5.0, 5.0, 1, 1)],
    )
    assert len(list(tmp_path.glob("ledger/*/month=2024-02-01"))) == 1


def test_restatement_starts_from_latest_build_and_retains_earlier_batches(
    spark, shop, tmp_path
):
    def run_restatement() -> tuple:
        return closing.revenue_restatement(spark, shop.write(), str(tmp_path)).first()[
            1:3
        ]

    for price in (100, 900):
        shop.order(7, "2024-01-05 10:00:00", make_line_item(price))
        revenue_ledger_build(spark, shop.write(), str(tmp_path))
    assert run_restatement() == (1000, 1000)
    shop.deliver(ORDER_ITEMS, "8,1,1,1,20,0")
    assert run_restatement() == (1000, 1020)
    ledger_shop = StoredLedger(spark, str(tmp_path)).serve(Shop(spark))
    assert weekly_revenue_trend(spark, ledger_shop).first().net_revenue == 1020
    shop.rows[EXPORT_LINES].clear()
    revenue_ledger_build(spark, shop.write(), str(tmp_path))
    assert run_restatement() == (1000, 1020)


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (closing.csv_revenue_close, "net_revenue"),
        (closing.revenue_restatement, "revenue_after"),
    ],
)
def test_ingested_amounts_are_exact_regardless_of_input_precision(
    spark, shop, tmp_path, job, column
):
    expected_amounts = {
        "1,100000,0.125": 87_500,
        "3,0.001,0.3333": 0.0020001,
        "1,8801234567890123,0": 8_801_234_567_890_123,
        "2,1000,0.30000000000000004": 1400,
        f"1,3.{'0' * 50},0.{'3' * 50}": 2,
    }
    shop.deliver(
        ORDERS, *[f"{month},7,2024-0{month}-05 10:00:00,web," for month in range(1, 7)]
    )
    records = [*expected_amounts, f"1,1{'0' * 400},0"]
    shop.deliver(
        ORDER_ITEMS,
        *[
            f"{month},{month},1,{fields}"
            for month, fields in enumerate(records, start=1)
        ],
    )
    monthly_rows = job(spark, shop.write(), str(tmp_path)).orderBy("month").collect()
    assert [row[column] for row in monthly_rows] == list(expected_amounts.values())
    rejected_df = StoredTable(spark, str(tmp_path / "quarantine/order_items")).read()
    assert_same_rows(
        rejected_df.select("line_no", "fault"), [(7, "amount out of range")]
    )
    january_shop = Shop(spark, period=Period.of_month(date(2024, 1, 1)))
    with pytest.raises(Exception, match="over two decimal places"):
        weekly_revenue_trend(
            spark, StoredLedger(spark, str(tmp_path)).serve(january_shop)
        ).collect()


def test_single_order_upsert_rewrites_one_key_range_partition(
    spark, shop, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillwise.sources.keyed.ROWS_PER_RANGE", 10)
    for _ in range(49):
        shop.order(7, "2024-01-05 10:00:00")
    shop.deliver(ORDERS, "25,7,2024-01-05 10:00:00,web,returned")
    merged_df = upserts.order_export_upsert(spark, shop.write(), str(tmp_path))
    assert_matches_definition(merged_df, "order_export_upsert", shop.folder)
    written_partitions = sorted(
        path.name[-1] for path in tmp_path.glob("shop_orders/*/key_range=*")
    )
    assert written_partitions == ["0", "1", "2", "2", "3", "4"]


@pytest.mark.parametrize(
    "job", [upserts.order_export_upsert, upserts.product_export_upsert]
)
def test_upsert_is_idempotent_and_independent_of_batch_order(
    spark, awkward_dir, tmp_path, job
):
    lines_df = Shop(spark, awkward_dir).raw(EXPORT_LINES)
    for batch_id in (1, 0, 2, 0):
        shop = Shop(
            spark,
            awkward_dir,
            {EXPORT_LINES.name: lines_df.filter(F.col("line_id") % 3 == batch_id)},
        )
        merged_df = job(spark, shop, str(tmp_path))
    assert_matches_definition(merged_df, job.__name__, awkward_dir)


def test_interrupted_upsert_recovers_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, stop_before_writing
):
    stop_before_writing(ORDERS.name, skip=1)
    with pytest.raises(InterruptedError):
        upserts.order_export_upsert(spark, awkward_dir, str(tmp_path))
    merged_df = upserts.order_export_upsert(spark, awkward_dir, str(tmp_path))
    assert_matches_definition(merged_df, "order_export_upsert", awkward_dir)


def test_loaded_rejected_and_header_counts_sum_to_input_count(
    spark, awkward_dir, tmp_path
):
    loaded_df = loaders.web_log_csv_load(spark, awkward_dir, str(tmp_path))
    rejected_df = StoredTable(spark, str(tmp_path / "quarantine/web_logs")).read()
    feed_df = Shop(spark, awkward_dir).raw(EXPORT_LINES).filter("feed = 'web_logs'")
    assert loaded_df.count() and rejected_df.count()
    assert_same_rows(
        StoredTable(spark, str(tmp_path / "web_logs")).read().select(loaded_df.columns),
        loaded_df,
    )
    assert (
        loaded_df.count() + rejected_df.count() + feed_df.filter("line_no = 1").count()
        == feed_df.count()
    )


def test_common_columns_are_intersection_of_customer_file_headers(spark, shop):
    shop.deliver(CUSTOMERS, "1,F,가", header="customer_id,gender,city")
    shop.deliver(CUSTOMERS, "나,아무개,2", header="city,name,customer_id")
    common_df = loaders.customer_export_common_columns(spark, shop.write())
    assert common_df.columns == ["line_id", "file_name", "customer_id", "city"]
    assert_same_rows(common_df.select("customer_id", "city"), [(1, "가"), (2, "나")])


def test_rerun_overwrites_customer_profiles(spark, shop, awkward_dir, tmp_path):
    customer_profile_mart(spark, awkward_dir, str(tmp_path))
    shop.customer()
    customer_profile_mart(spark, shop.write(), str(tmp_path))
    assert StoredTable(spark, str(tmp_path / "customer_profiles")).read().count() == 1


def test_monthly_report_rerun_rewrites_only_target_file_with_identical_bytes(
    spark, awkward_dir, tmp_path
):
    report_df = monthly_marketing_report(spark, awkward_dir, out_dir=str(tmp_path))
    march_path = tmp_path / "monthly_report_2024-03.csv"
    content = march_path.read_bytes()
    mtimes_before = get_modification_times(tmp_path, "*.csv")
    assert len(mtimes_before) == 6 and content.startswith(b"\xef\xbb\xbf")
    header, values = csv.reader(content.decode("utf-8-sig").splitlines())
    assert header == [
        "month",
        "net_revenue",
        "new_customer_share",
        "m1_retention",
        "funnel_rate",
    ]
    march_df = report_df.filter(F.month("month") == 3)
    assert_same_rows(
        march_df.select(header),
        [(date.fromisoformat(values[0]), *map(float, values[1:]))],
    )

    assert_same_rows(
        monthly_marketing_report(spark, awkward_dir, "2024-03", out_dir=str(tmp_path)),
        march_df,
    )
    mtimes_after = get_modification_times(tmp_path, "*.csv")
    assert [
        path for path in mtimes_after if mtimes_after[path] != mtimes_before[path]
    ] == [march_path]
    assert march_path.read_bytes() == content


@pytest.mark.parametrize("fault", ["net revenue", "funnel_rate"])
def test_monthly_report_fails_on_invalid_metrics_before_writing(
    spark, shop, tmp_path, fault
):
    shop.order(
        7,
        "2024-06-05 10:00:00",
        make_line_item(-100 if fault == "net revenue" else 100),
    )
    for session_id, event_type in enumerate(["view", "purchase", "purchase"]):
        shop.event(7, "2024-06-05 10:00:00", event_type, session=session_id)
    with pytest.raises(CheckFailed, match=fault):
        monthly_marketing_report(spark, shop.write(), out_dir=str(tmp_path))
    assert (
        monthly_marketing_report(
            spark, shop.folder, save=False, out_dir=str(tmp_path)
        ).count()
        == 6
    )
    assert not list(tmp_path.iterdir())


def test_monthly_report_rejects_month_outside_period(spark, empty_dir):
    with pytest.raises(ValueError, match="outside"):
        monthly_marketing_report(spark, empty_dir, "2024-07")


def test_resumed_review_builds_only_missing_reports(
    spark, awkward_dir, tmp_path, stop_before_writing
):
    assert (
        review.half_year_review_run(
            spark, awkward_dir, str(tmp_path), "segments"
        ).count()
        == 3
    )
    stop_before_writing("ltv_distribution")
    with pytest.raises(InterruptedError):
        review.half_year_review_run(spark, awkward_dir, str(tmp_path))
    mtimes_before = get_modification_times(tmp_path, "**/_SUCCESS")
    summary_df = review.half_year_review_run(spark, awkward_dir, str(tmp_path))
    mtimes_after = get_modification_times(tmp_path, "**/_SUCCESS")
    assert [
        path.parts[-3]
        for path in mtimes_after
        if mtimes_after[path] != mtimes_before.get(path)
    ] == ["ltv_distribution"]

    reports = [
        report
        for topic_reports in review.REPORTS_BY_TOPIC.values()
        for report in topic_reports
    ]
    assert summary_df.filter("row_count > 0").count() == len(reports)
    saved_review = review.Review(Shop(spark, awkward_dir), str(tmp_path))
    definitions = load_sql_definitions()
    for report in reports:
        if report.__name__ in definitions:
            assert_matches_definition(
                saved_review.table(report).read(), report.__name__, awkward_dir
            )

    weekly_table = saved_review.table(weekly_revenue_trend)
    weekly_table.write(
        weekly_table.read().withColumn("net_revenue", F.col("net_revenue") + 1)
    )
    with pytest.raises(CheckFailed, match="disagree.*weekly_revenue_trend"):
        review.half_year_review_run(spark, awkward_dir, str(tmp_path))
