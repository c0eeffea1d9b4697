"""Test CSV and feed ingestion, versioned tables and checkpoint storage. Malformed lines are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.shops import format_csv_line
from tillwise import Shop
from tillwise.sources import workspace
from tillwise.sources.deliveries import (
    read_export_lines,
    read_feed,
    read_feed_by_header,
)
from tillwise.sources.schemas import (
    CUSTOMERS,
    EXPORT_LINES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    WEB_LOGS,
)
from tillwise.sources.stored import StoredTable
from tillwise.sources.tables import write_csv


def load_raw_export_lines(spark, shop):
    return Shop(spark, shop.write()).raw(EXPORT_LINES)


@pytest.mark.parametrize(
    "source", [ORDER_ITEMS, WEB_LOGS, PRODUCTS], ids=lambda source: source.name
)
def test_csv_round_trip_preserves_rows(spark, data_root, tmp_path, source):
    original = Shop(spark, str(data_root / "sf0.001")).raw(source)
    write_csv(original, str(tmp_path / f"{source.feed}.csv"))
    assert all(
        part.read_bytes().startswith(b"\xef\xbb\xbf")
        for part in tmp_path.glob("*/part-*")
    )
    assert_same_rows(Shop(spark, str(tmp_path)).raw(source), original)


def test_malformed_csv_record_raises(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        ",".join(ORDERS.columns) + "\n1,7.0,,web,\n#2,7,,web,\n"
    )
    with pytest.raises(Exception, match="malformed order_id"):
        Shop(spark, str(tmp_path)).raw(ORDERS).collect()


def test_csv_with_reordered_columns_raises(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        "customer_id,order_id,order_datetime,channel,status\n7,1,,web,\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        Shop(spark, tables={ORDERS.name: tmp_path / "orders.csv"}).raw(ORDERS).collect()


def test_rejected_lines_include_rejection_reason(spark, shop):
    expected_errors = {
        "": "wrong field count",
        "," * 30_000: "wrong field count",
        "1,2,3,4,5,0,extra": "wrong field count",
        ",2,3,4,5,0": "missing order_item_id",
        "1,2,3,2147483648,5,0": "malformed quantity",
        "1,2,3,4,NaN,0": "malformed unit_price",
        "1,2,3,4,5,": "missing discount",
        ",".join(ORDER_ITEMS.columns): "malformed order_item_id",
    }
    shop.deliver(ORDER_ITEMS, *expected_errors, '"1",2.0,3,4,"",0')
    delivery = read_feed(load_raw_export_lines(spark, shop), ORDER_ITEMS)
    assert_same_rows(
        delivery.rejected().select("line_text", "fault"), expected_errors.items()
    )
    assert_same_rows(delivery.latest(), [(1, 2, 3, 4, None, 0.0)])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(*[st.text('",\\ #a가😀\t', max_size=6)] * 3), min_size=40))
def test_quoted_fields_round_trip(spark, texts):
    records = [
        (key, *fields, 1.5)
        for key, fields in enumerate([*texts, ('", ' * 20_000, "", "")])
    ]
    lines = [
        (key, "products", "p.csv", key + 2, format_csv_line(record))
        for key, record in enumerate(records)
    ]
    delivery = read_feed(spark.createDataFrame(lines, EXPORT_LINES.schema), PRODUCTS)
    expected = [
        [None if value == "" else value for value in record] for record in records
    ]
    assert_same_rows(delivery.latest(), expected)


def test_feed_uses_first_header_and_rejects_headerless_files(spark):
    lines = [
        (1, "customers", "a.csv", 1, "city,customer_id"),
        (2, "customers", "a.csv", 1, "customer_id,city"),
        (3, "customers", "a.csv", 2, "7,8"),
        (4, "customers", "b.csv", 2, "7,8"),
    ]
    delivery = read_feed_by_header(
        spark.createDataFrame(lines, EXPORT_LINES.schema), CUSTOMERS
    )
    accepted = delivery.accepted().select("line_id", "customer_id", "city", "name")
    assert_same_rows(accepted, [(3, 8, "7", None)])
    assert_same_rows(delivery.rejected().select("line_id", "fault"), [(4, "no header")])


def test_quarantine_appends_rejected_lines_idempotently(spark, shop, tmp_path):
    shop.deliver(ORDERS, "first fault")
    shop.deliver(ORDERS, "second fault")
    lines = load_raw_export_lines(spark, shop)
    for batch in (lines.filter("line_id <= 2"), lines.filter("line_id > 2"), lines):
        quarantined = read_feed(batch, ORDERS).quarantine(str(tmp_path))
    assert_same_rows(
        quarantined.select("line_no", "line_text"),
        [(2, "first fault"), (2, "second fault")],
    )


def test_staging_preserves_line_numbers_across_input_splits(spark, tmp_path):
    files = {
        "a.csv": [f"a{number}" for number in range(500)],
        "b.csv": ["header", "", "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        staged = (
            read_export_lines(spark, {"orders": str(tmp_path)})
            .orderBy("line_id")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    assert [
        (Path(row.file_name).name, row.line_no, row.line_text) for row in staged
    ] == expected


def test_versioned_table_reads_only_committed_versions(
    spark, tmp_path, stop_before_writing
):
    table = StoredTable(spark, str(tmp_path / "numbers"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(2))
    table.write(table.read().union(spark.range(5, 6)))
    stop_before_writing("numbers")
    with pytest.raises(InterruptedError):
        table.write(spark.range(100))
    with pytest.raises(Exception, match="half way"):
        table.write(
            spark.range(9).filter(F.assert_true(F.col("id") < 4, "half way").isNull())
        )
    assert_same_rows(table.read(), [(0,), (1,), (5,)])
    assert_same_rows(table.read(before=1), [(0,), (1,)])


def test_explicit_version_is_written_at_most_once(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.write(spark.range(1), version=7)
    assert_same_rows(table.write(spark.range(3), version=7), [(0,)])
    assert_same_rows(table.append(spark.range(3), version=7), [(0,)])
    assert table.read().count() == 1


def test_partitions_are_overwritten_cleared_and_compacted_independently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillwise.sources.stored.FOLDERS_PER_MERGE", 2)
    table = StoredTable(spark, str(tmp_path), split_by="part")

    def make_range_df(*bounds: int):
        return spark.range(*bounds, numPartitions=1).withColumn("part", F.col("id") % 3)

    table.write(make_range_df(6), stage="first")
    table.write(make_range_df(10, 11), parts=[1, 2])
    for row_id in (30, 33, 36):
        table.append(make_range_df(row_id, row_id + 1))
    assert_same_rows(table.read(), [(0, 0), (3, 0), (10, 1), (30, 0), (33, 0), (36, 0)])
    assert_same_rows(table.read(before=1, parts=[2, 9]), [(2, 2), (5, 2)])
    assert list(table.version().parts["0"].values()) == [
        4
    ] and table.version().notes == {"stage": "first"}


def test_materialize_writes_to_checkpoint_dir(spark):
    df = workspace.materialize(spark.range(3))
    assert all(
        workspace.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert workspace.get_checkpoint_dir(stub_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
