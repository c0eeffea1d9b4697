"""Load delivered CSV files as is, and compare them with the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.checks import check
from tillwise.operators.stacking import count_occurrences
from tillwise.shop import Shop, ShopData
from tillwise.sources.deliveries import (
    parse_file_layouts,
    read_feed,
    read_feed_by_header,
    get_record_lines,
)
from tillwise.sources.schemas import CUSTOMERS, EXPORT_LINES, ORDERS, WEB_LOGS
from tillwise.sources.stored import StoredTable
from tillwise.sources.workspace import new_scratch_path


def web_log_csv_load(
    spark: SparkSession, data: ShopData, out_dir: str | None = None
) -> DataFrame:
    """Load delivered web log files into a typed table, keeping duplicates and quarantining malformed lines.

    Returns one row per accepted line, with its source file. The quarantine records each rejected line's
    location, raw text and rejection reason, so that the sender can correct it.
    """
    out_dir = out_dir or new_scratch_path(spark, "web-logs")
    table = StoredTable(spark, f"{out_dir}/{WEB_LOGS.name}", split_by="faults")

    def write_feed(lines: DataFrame) -> DataFrame:
        """Write the feed once, committing only the partition of valid lines to the table."""
        return table.write(
            lines.withColumn("faults", F.isnotnull("fault").cast("int")), parts=[0]
        )

    delivery = read_feed(Shop.of(spark, data).raw(EXPORT_LINES), WEB_LOGS, write_feed)
    delivery.quarantine(out_dir)
    return delivery.accepted()


def customer_export_union(spark: SparkSession, data: ShopData) -> DataFrame:
    """Union customer files whose columns differ in number and order, keeping each row's source file and line.

    Missing columns are filled with null. Fails if the union drops or duplicates records.
    """
    export_lines = Shop.of(spark, data).raw(EXPORT_LINES)
    delivery = read_feed_by_header(export_lines, CUSTOMERS)
    customers = delivery.accepted()
    expected = (
        get_record_lines(export_lines, CUSTOMERS).count() - delivery.rejected().count()
    )
    actual = customers.count()
    check(
        actual == expected,
        f"the customer files hold {expected} sound records, but {actual} were stacked",
    )
    return customers


def customer_export_common_columns(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return :func:`customer_export_union` restricted to the columns present in every file.

    Use this when null must mean an empty field, never a column missing from a file.
    """
    shop = Shop.of(spark, data)
    layouts = parse_file_layouts(shop.raw(EXPORT_LINES), CUSTOMERS)
    missing_counts = layouts.agg(
        *[F.count_if(F.isnull(name)).alias(name) for name in CUSTOMERS.columns]
    ).first()
    return customer_export_union(spark, shop).drop(
        *[name for name in CUSTOMERS.columns if missing_counts[name]]
    )


def order_delivery_overlap(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count order rows per channel: total, distinct, only in the table, only in the export, and in both.

    CSV cannot distinguish empty strings from null, so empty strings in stored rows are compared as null.
    """
    shop = Shop.of(spark, data)
    empty_as_null = {
        name: F.nullif(F.col(name), F.lit("")) for name in ("order_datetime", "status")
    }
    occurrences = count_occurrences(
        stored=shop.raw(ORDERS).withColumns(empty_as_null),
        delivered=read_feed(shop.raw(EXPORT_LINES), ORDERS)
        .accepted()
        .select(ORDERS.columns),
    )
    stored_count = F.col("stored")
    delivered_count = F.col("delivered")
    return occurrences.groupBy("channel").agg(
        F.sum(stored_count + delivered_count).alias("stacked_rows"),
        F.count("*").alias("distinct_rows"),
        F.count_if(delivered_count == 0).alias("table_only"),
        F.count_if(stored_count == 0).alias("export_only"),
        F.count_if((stored_count > 0) & (delivered_count > 0)).alias("in_both"),
    )
