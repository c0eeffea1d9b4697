"""Tests for streaming jobs with late data, duplicates across batches, failures and restarts."""

import os
import random
import time
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_definition, assert_same_rows, select
from tests.shops import ShopBuilder, make_line_item, write_rows
from tillwise import Shop
from tillwise.checks import CheckFailed
from tillwise.sources import files
from tillwise.sources.schemas import ORDER_ITEMS, ORDERS, WEB_LOGS, Source
from tillwise.streaming import engagement, landing, reminders, sales, visits
from tillwise.streaming.backfill import backfill, follow
from tillwise.streaming.job import StreamJob, read_stream


def deliver(job: StreamJob, rows_by_source: dict[Source, list[tuple]]) -> None:
    """Write a new file to each source's input directory and process all available data."""
    input_dirs = {
        source: Path(job.out_dir, "arrivals", source.name) for source in job.sources
    }
    for source, input_dir in input_dirs.items():
        write_rows(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            source,
            rows_by_source.get(source, []),
        )
    job.catch_up(
        *[
            read_stream(job.shop.spark, str(input_dir), source)
            for source, input_dir in input_dirs.items()
        ]
    )


def deliver_events(job: StreamJob, shop: ShopBuilder, *events: tuple) -> None:
    for event in events:
        shop.event(*event)
    deliver(job, {WEB_LOGS: shop.rows[WEB_LOGS][-len(events) :]})


def test_interrupted_backfill_resumes_without_double_counting(
    spark, awkward_dir, tmp_path, stop_before_writing
):
    stop_before_writing("scores", skip=1)
    with pytest.raises(StreamingQueryException):
        engagement.stream_interest_scores(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        scores = engagement.stream_interest_scores(spark, awkward_dir, str(tmp_path))
    assert_matches_definition(scores, "stream_interest_scores", awkward_dir)


def test_multi_file_table_is_streamed_without_copying(spark, awkward_dir, tmp_path):
    logs_dir = str(tmp_path / "logs")
    out_dir = tmp_path / "out"
    Shop(spark, awkward_dir).raw(WEB_LOGS).repartition(6).write.parquet(logs_dir)
    result = landing.stream_log_landing(
        spark, Shop(spark, tables={WEB_LOGS.name: logs_dir}), str(out_dir)
    )
    assert_matches_definition(result, "stream_log_landing", awkward_dir)
    assert {path.name for path in out_dir.iterdir()} == {
        "checkpoint",
        "events",
        "inputs",
    }
    assert not list(out_dir.glob("inputs/**/*.parquet"))
    assert len(list(out_dir.glob("events/*/_SUCCESS"))) == 3
    assert list(out_dir.glob("events/**/event_date=2024-03-10"))


def test_backfill_and_follow_process_new_files_exactly_once(spark, shop, tmp_path):
    logs_dir = tmp_path / "logs"
    job = engagement.InterestScores(
        Shop(spark, tables={WEB_LOGS.name: str(logs_dir)}), str(tmp_path / "out")
    )

    def add_file() -> None:
        log_id = shop.event(7, "2024-03-01 10:00:00")
        write_rows(logs_dir / f"{log_id}.parquet", WEB_LOGS, shop.rows[WEB_LOGS][-1:])

    for expected_views in (1, 2):
        add_file()
        assert backfill(job).first().views == expected_views
    add_file()
    query = follow(job, "1 second")
    query.processAllAvailable()
    query.stop()
    assert job.result().first().views == 3


def test_backfill_replays_out_of_order_files_and_accepts_new_ones(
    spark, shop, tmp_path
):
    for hour in (12, 9, 13, 11, 8):
        shop.event(7, f"2024-03-01 {hour:02}:00:00")
    events = shop.rows[WEB_LOGS]
    logs_dir = tmp_path / "logs"
    job = landing.LateLogAudit(
        Shop(spark, tables={WEB_LOGS.name: logs_dir}), str(tmp_path / "out")
    )
    write_rows(logs_dir / "a.parquet", WEB_LOGS, events[1:3])
    write_rows(logs_dir / "b.parquet", WEB_LOGS, events[:1])
    assert_same_rows(backfill(job, batches=2), [(date(2024, 3, 1), 2, 1, 0, 3 * 3600)])
    write_rows(logs_dir / "c.parquet", WEB_LOGS, events[2:])
    assert_same_rows(backfill(job, batches=1), [(date(2024, 3, 1), 2, 3, 0, 5 * 3600)])


@pytest.mark.parametrize("as_frame", [False, True])
def test_rerun_rejects_single_file_or_dataframe_with_appended_rows(
    spark, shop, tmp_path, as_frame
):
    def append_and_run():
        shop.event(7, "2024-03-01 10:00:00")
        logs = Shop(spark, shop.write()).raw(WEB_LOGS)
        data = Shop(spark, tables={WEB_LOGS.name: logs}) if as_frame else shop.folder
        return landing.stream_log_landing(spark, data, str(tmp_path), batches=1)

    assert append_and_run().first().events == 1
    with pytest.raises(CheckFailed, match="changed after"):
        append_and_run()


def test_backfill_adds_batches_when_max_batch_size_is_exceeded(
    spark, shop, tmp_path, monkeypatch
):
    for _ in range(10):
        shop.event(7, "2024-03-01 10:00:00")
    file_size = Path(shop.write(), "web_logs.parquet").stat().st_size
    monkeypatch.setattr("tillwise.streaming.backfill.MAX_BATCH_BYTES", file_size / 2)
    job = landing.LogLanding(Shop(spark, str(shop.folder)), str(tmp_path))
    assert backfill(job, batches=1).first().events == 10
    assert job.events.stored.version().number == 1


def test_batch_listings_and_reads_stay_bounded_as_history_grows(
    spark, shop, tmp_path, monkeypatch, folders_read
):
    monkeypatch.setattr("tillwise.sources.stored.FOLDERS_PER_MERGE", 2)
    original_find = files.find
    listed_entries = []
    io_stats = []
    monkeypatch.setattr(
        files,
        "find",
        lambda *args: listed_entries.extend(found := original_find(*args)) or found,
    )
    job = visits.VisitFunnel(Shop(spark), str(tmp_path))
    days = ["01-10", "02-10", *[f"03-1{day}" for day in range(8)], "01-10"]
    for batch_id, day in enumerate(days):
        shop.event(7, f"2024-{day} 10:{batch_id:02}:00")
        job.store(
            job.prepare(
                spark.createDataFrame(shop.rows[WEB_LOGS][-1:], WEB_LOGS.schema)
            ),
            batch_id,
        )
        io_stats.append(
            (
                len(listed_entries),
                [folder.rpartition("=")[2] for folder in folders_read],
            )
        )
        listed_entries.clear()
        folders_read.clear()
    assert (
        max(num_entries for num_entries, _ in io_stats) <= 4
        and max(len(months) for _, months in io_stats) <= 3
    )
    assert io_stats[-1] == (2, ["2024-01-01"])
    assert sorted(row.events for row in job.result().collect()) == [1] * 9 + [2]


def test_line_item_batch_prunes_order_header_partitions(
    spark, shop, tmp_path, monkeypatch, folders_read
):
    monkeypatch.setattr("tillwise.sources.keyed.ROWS_PER_RANGE", 10)
    for _ in range(50):
        shop.order(7, "2024-03-04 10:00:00")
    shop.item(25, make_line_item(100))
    assert (
        sales.stream_four_week_revenue(spark, shop.write(), str(tmp_path))
        .first()
        .net_revenue
        == 100
    )
    assert len(list(tmp_path.glob("order_days/*/key_range=*"))) == 6
    assert [
        folder.rpartition("/")[2] for folder in folders_read if "key_range" in folder
    ] == ["key_range=2"]


def test_early_line_item_is_counted_when_its_order_header_arrives(
    spark, shop, tmp_path
):
    def ingest_and_get_revenue(
        source: Source, file_stem: str, row: tuple
    ) -> set[float]:
        write_rows(
            shop.folder / f"{source.name}.parquet/{file_stem}.parquet", source, [row]
        )
        windows = sales.stream_four_week_revenue(spark, shop.folder, str(tmp_path))
        return {window.net_revenue for window in windows.collect()}

    header = (2, 7, "2024-03-04 10:00:00", "web", None)
    early_line = (1, 2, *make_line_item(100))
    write_rows(shop.folder / "shop_orders.parquet/a.parquet", ORDERS, [])
    assert ingest_and_get_revenue(ORDER_ITEMS, "a", early_line) == set()
    assert ingest_and_get_revenue(ORDERS, "b", header) == {100}
    assert ingest_and_get_revenue(ORDER_ITEMS, "b", early_line) == {100}
    with pytest.raises(CheckFailed, match="b.parquet changed after"):
        ingest_and_get_revenue(ORDERS, "b", (*header[:4], "returned"))


def test_file_with_old_mtime_is_ingested_from_partitioned_table(spark, shop, tmp_path):
    logs_dir = tmp_path / "logs"
    partitioned_shop = Shop(spark, tables={WEB_LOGS.name: logs_dir})
    for server, days_ago in enumerate([0, 0, 400]):
        shop.event(7, "2024-03-01 10:00:00")
        path = logs_dir / f"server={server}" / "events.parquet"
        mtime = time.time() - days_ago * 86_400
        write_rows(path, WEB_LOGS, shop.rows[WEB_LOGS][-1:])
        os.utime(path, (mtime, mtime))
        result = landing.stream_log_landing(
            spark, partitioned_shop, str(tmp_path / "out")
        )
    assert_same_rows(result, [(date(2024, 3, 1), 3, 0, 1, 3)])
    assert partitioned_shop.raw(WEB_LOGS).columns == WEB_LOGS.columns


def test_job_backfilled_from_copy_cannot_resume_from_original_files(
    spark, shop, tmp_path
):
    shop.event(7, "2024-03-01 10:00:00")
    single_file_shop = Shop(spark, shop.write())
    out_dir = str(tmp_path / "out")
    backfill(engagement.InterestScores(single_file_shop, out_dir), batches=1)
    with pytest.raises(CheckFailed, match="only folders"):
        follow(engagement.InterestScores(single_file_shop, out_dir), "1 second")
    write_rows(
        tmp_path / "web_logs.parquet" / "0.parquet", WEB_LOGS, shop.rows[WEB_LOGS]
    )
    with pytest.raises(CheckFailed, match="count twice"):
        backfill(engagement.InterestScores(Shop(spark, str(tmp_path)), out_dir))


def test_late_event_merges_two_visits(spark, shop, tmp_path):
    job = visits.VisitFunnel(Shop(spark), str(tmp_path))
    deliver_events(
        job, shop, (7, "2024-01-31 23:30:00"), (7, "2024-02-01 00:30:00", "purchase")
    )
    assert job.result().count() == 2
    deliver_events(job, shop, (7, "2024-02-01 00:00:00", "cart"))
    merged = (
        7,
        datetime(2024, 1, 31, 23, 30),
        datetime(2024, 2, 1, 0, 30),
        3,
        True,
        True,
        True,
        False,
    )
    assert_same_rows(job.result(), [merged])


def test_late_event_merges_into_multi_day_visit(spark, shop, tmp_path):
    job = visits.VisitFunnel(Shop(spark), str(tmp_path))
    start = datetime(2024, 1, 30)
    deliver_events(
        job,
        shop,
        *[(7, str(start + step * timedelta(minutes=30))) for step in range(4 * 48 + 1)],
    )
    deliver_events(job, shop, (7, "2024-02-01 12:01:00", "cart"))
    assert_same_rows(
        job.result(), [(7, start, datetime(2024, 2, 3), 194, True, True, False, False)]
    )


def test_reminder_is_due_after_one_day_and_retracted_by_late_purchase(
    spark, shop, tmp_path
):
    job = reminders.CartReminders(Shop(spark), str(tmp_path))
    deliver_events(
        job, shop, (7, "2024-03-01 10:00:00", "cart"), (None, "2024-03-02 10:00:00")
    )
    assert job.result().isEmpty()
    deliver_events(job, shop, (None, "2024-05-01 00:00:00"))
    assert job.result().count() == 1
    deliver_events(job, shop, (7, "2024-03-02 10:00:00", "purchase"))
    assert job.result().isEmpty()
    assert_same_rows(job.notices.read().select("log_id", "change"), [(1, 1), (1, -1)])


def test_only_events_over_one_hour_late_are_quarantined(spark, shop, tmp_path):
    job = landing.LateLogAudit(Shop(spark), str(tmp_path))
    deliver_events(job, shop, (7, "2024-03-01 10:00:00"))
    deliver_events(
        job, shop, (7, "2024-03-01 09:00:00"), (7, "2024-03-01 08:59:59", "purchase")
    )
    assert_same_rows(job.late_events.read().select("log_id", "lag"), [(3, 3601)])
    assert_same_rows(job.result(), [(date(2024, 3, 1), 2, 1, 1, 3601)])


def test_finalized_day_includes_late_events_only_within_grace_period(
    spark, shop, tmp_path
):
    job = engagement.FinalizedActiveCustomers(Shop(spark), str(tmp_path), grace_days=1)
    deliver_events(job, shop, (1, "2024-03-01 23:59:59"), (1, "2024-03-02 12:00:00"))
    deliver_events(job, shop, (1, "2024-03-01 08:00:00"), (2, "2024-03-01 00:00:00"))
    assert job.result().isEmpty()
    deliver_events(job, shop, (1, "2024-03-03 00:00:00"))
    deliver_events(job, shop, (3, "2024-03-01 12:00:00"))
    assert_same_rows(job.result(), [(date(2024, 3, 1), 2)])
    assert_same_rows(
        job.dropped_events.read().select("log_id", "customer_id"), [(6, 3)]
    )


@pytest.mark.parametrize("batches", [1, 3])
def test_finalized_days_and_dropped_events_are_independent_of_batching(
    spark, shop, logged_figures, batches
):
    for customer_id, day in [
        (1, 1),
        (None, 2),
        (2, 1),
        (None, 3),
        (3, 1),
        (4, 2),
        (1, 4),
        (5, 2),
    ]:
        shop.event(customer_id, f"2024-03-0{day} 12:00:00")
    shop.rows[WEB_LOGS] *= 2
    finalized = engagement.stream_settled_active_customers(
        spark, shop.write(), batches=batches, grace_days=1
    )
    assert_same_rows(finalized, [(date(2024, 3, 1), 2), (date(2024, 3, 2), 1)])
    assert logged_figures() == [{"dropped_events": 2}]


def test_counts_out_of_order_ids_and_skips_duplicates(spark, shop, tmp_path):
    for event_time in ("08:00:00", "09:30:00", "10:00:00", "10:00:00"):
        shop.event(7, f"2024-03-01 {event_time}")
    job = landing.LateLogAudit(Shop(spark), str(tmp_path))
    deliver(job, {WEB_LOGS: shop.rows[WEB_LOGS][2:]})
    deliver(job, {WEB_LOGS: shop.rows[WEB_LOGS][:3]})
    assert_same_rows(job.result(), [(date(2024, 3, 1), 3, 1, 0, 7200)])


def test_finalized_days_match_batch_query_when_no_event_exceeds_grace_period(
    spark, sample_dir
):
    expected = select(
        sample_dir,
        """SELECT event_time::DATE AS day, count(DISTINCT customer_id) FROM web_logs
        WHERE day < (SELECT max(event_time)::DATE - 30 FROM web_logs) GROUP BY day""",
    )
    assert_same_rows(
        engagement.stream_settled_active_customers(spark, sample_dir, grace_days=30),
        expected,
    )
