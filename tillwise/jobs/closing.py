"""Revenue close from delivered files, and restatement for late-arriving records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import total
from tillwise.jobs.ledger_build import StoredLedger
from tillwise.ledger import to_ledger_schema
from tillwise.operators.joins import semi_join, anti_join
from tillwise.operators.reshape import explode_rows
from tillwise.operators.skew import split_hot_keys
from tillwise.operators.stacking import union_tables, union_tagged
from tillwise.plans.revenue import reconcile_months
from tillwise.shop import Shop, ShopData
from tillwise.sources.deliveries import ParsedFeed, read_feed, read_order_lines
from tillwise.sources.schemas import EXPORT_LINES, ORDER_ITEMS, ORDERS
from tillwise.sources.stored import StoredTable
from tillwise.sources.workspace import materialize, new_scratch_path


def csv_revenue_close(
    spark: SparkSession, data: ShopData, out_dir: str | None = None
) -> DataFrame:
    """Build and write the ledger and its monthly reconciliation from delivered order and order line files.

    Returns one row per month with sales, for closing the books when the files are the only source. Malformed
    lines are quarantined, and records are deduplicated to their latest version. Amounts are computed at the
    full precision of the source values. Counts of rows dropped during ingestion and cleaning are written
    alongside the ledger.
    """
    shop = Shop.of(spark, data)
    out_dir = out_dir or new_scratch_path(spark, "close")
    deliveries = _get_sales_deliveries(shop, out_dir)
    losses = union_tagged(
        {
            delivery.source.feed: _count_ingestion_losses(delivery)
            for delivery in deliveries
        },
        "feed",
    )
    StoredTable(spark, f"{out_dir}/intake_losses").write(losses)

    orders, items = (delivery.latest() for delivery in deliveries)
    ledger = StoredLedger(spark, out_dir).build(shop.with_sales(orders, items))
    order_totals = ledger.groupBy("order_id", "month", "is_net").agg(
        F.count("*").alias("lines"), F.sum("line_amount").alias("amount")
    )
    reconciliation = reconcile_months(order_totals).drop(
        "gross_orders", "mean_line_amount"
    )
    return StoredTable(spark, f"{out_dir}/reconciliation").write(reconciliation)


def revenue_restatement(
    spark: SparkSession, data: ShopData, out_dir: str | None = None
) -> DataFrame:
    """Apply late-arriving orders, lines and corrections to a stored ledger and report the net revenue impact.

    Returns one row per month, with net revenue and orders before and after restatement. The baseline is the
    last full build from the raw tables. Delivered records accumulate under ``out_dir``, so applying deliveries
    is idempotent and order-independent, even across a rebuild. Only affected month partitions are rewritten.
    """
    shop = Shop.of(spark, data)
    out_dir = out_dir or new_scratch_path(spark, "restatement")
    ledger = StoredLedger(spark, out_dir)
    ledger.build_once(shop)
    metadata = ledger.lines.version().notes

    corrected, pending, applied = [], [], {}
    for delivery in _get_sales_deliveries(shop, out_dir):
        source = delivery.source
        latest_records, applied[source.feed] = _ingest_delivery(delivery, out_dir)
        corrected.append(
            union_tables(
                [
                    anti_join(shop.raw(source), latest_records, source.key),
                    latest_records,
                ]
            )
        )
        pending.append(
            latest_records.filter(
                F.col("delivery") > metadata["applied"].get(source.feed, -1)
            )
        )
    lines, months = restate_months(
        shop.with_sales(*corrected), ledger.lines.read(), *pending
    )
    ledger.lines.write(lines, parts=months, applied=applied)

    versions = {"before": metadata["built"], "after": ledger.lines.version().number}
    totals = union_tagged(
        {state: ledger.net_totals(version) for state, version in versions.items()},
        "state",
    )
    filters = {state: F.col("state") == state for state in versions}
    return totals.groupBy("month").agg(
        *[
            total("revenue", condition).cast("double").alias(f"revenue_{state}")
            for state, condition in filters.items()
        ],
        *[
            total("orders", condition).alias(f"orders_{state}")
            for state, condition in filters.items()
        ],
    )


def restate_months(
    shop: Shop, ledger: DataFrame, orders: DataFrame, items: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Return the restated ledger lines for the affected months, and the list of those months.

    The result matches a full rebuild. The shop's raw tables must already include the changed ``orders`` and
    ``items``. Only affected lines are cleaned again. They are read from the raw tables, since a corrected
    order header can restore lines that the ledger had excluded.
    """
    affected_items = materialize(
        union_tables([semi_join(shop.raw(ORDER_ITEMS), orders, "order_id"), items])
    )
    headers = semi_join(shop.raw(ORDERS), affected_items, "order_id")
    cleaned = materialize(
        to_ledger_schema(shop.with_sales(headers, affected_items).lines(net=False))
    )
    stale_lines = [
        semi_join(ledger, orders, "order_id"),
        semi_join(ledger, items, "order_item_id"),
    ]
    months = [
        row.month
        for row in union_tables([cleaned, *stale_lines])
        .select("month")
        .distinct()
        .collect()
    ]
    # Each ledger write task sorts its lines by month, and a single scan task can hold millions of lines.
    existing_lines = split_hot_keys(
        ledger.filter(F.col("month").isin(months)), "order_id"
    )
    unchanged_order_lines = existing_lines.join_distinct(
        orders.select("order_id"), "left_anti"
    )
    return (
        cleaned.unionByName(anti_join(unchanged_order_lines, items, "order_item_id")),
        months,
    )


def _get_sales_deliveries(shop: Shop, out_dir: str) -> list[ParsedFeed]:
    deliveries = [
        read_feed(shop.raw(EXPORT_LINES), ORDERS),
        read_order_lines(shop.raw(EXPORT_LINES)),
    ]
    for delivery in deliveries:
        delivery.quarantine(out_dir)
    return deliveries


def _ingest_delivery(delivery: ParsedFeed, out_dir: str) -> tuple[DataFrame, int]:
    """Append previously unseen records to the feed's history table.

    Returns the latest version of every record ingested so far, and this delivery's number. The ``delivery``
    column holds the number of the delivery in which that version first appeared.
    """
    table = StoredTable(
        delivery.lines.sparkSession, f"{out_dir}/delivered/{delivery.source.feed}"
    )
    delivery_number = table.version().number + 1
    records = delivery.accepted().drop("file_name")
    new_records = (
        records.subtract(table.read().drop("delivery")) if delivery_number else records
    )
    table.append(new_records.withColumn("delivery", F.lit(delivery_number)))
    latest = F.max(F.struct(*records.columns, "delivery")).alias("last")
    return (
        materialize(
            table.read().groupBy(delivery.source.key).agg(latest).select("last.*")
        ),
        delivery_number,
    )


def _count_ingestion_losses(delivery: ParsedFeed) -> DataFrame:
    accepted_id = F.when(F.isnull("fault"), F.col(delivery.source.key))
    accepted_count = F.count(accepted_id)
    distinct_count = F.count_distinct(accepted_id)
    return delivery.lines.select(
        explode_rows(
            {
                "step": "rejected",
                "rows_before": F.count("*"),
                "rows_lost": F.count("fault"),
            },
            {
                "step": "superseded",
                "rows_before": accepted_count,
                "rows_lost": accepted_count - distinct_count,
            },
        )
    )
