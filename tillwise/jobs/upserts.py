"""Upsert deliveries into stored tables.

Each stored row keeps its source ``line_id``, and the highest one takes precedence, so merges are idempotent
and independent of file order. Only the key ranges affected by a delivery are read and rewritten.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.joins import semi_join, anti_join
from tillwise.shop import Shop, ShopData, clean_products
from tillwise.sources.deliveries import read_feed
from tillwise.sources.keyed import RangePartitionedTable
from tillwise.sources.schemas import EXPORT_LINES, ORDERS, PRODUCTS, Source
from tillwise.sources.workspace import new_scratch_path


def order_export_upsert(
    spark: SparkSession, data: ShopData, out_dir: str | None = None
) -> DataFrame:
    """Upsert delivered order files into the stored order table, initialized from the deduplicated orders.

    Returns one row per order. The latest delivered version replaces the whole row, and malformed lines are
    quarantined. ``change`` marks each order as inserted, updated or unchanged relative to the initial load.
    """
    merged = _upsert(
        Shop.of(spark, data),
        ORDERS,
        _with_change_type,
        out_dir or new_scratch_path(spark, "orders"),
    )
    return merged.select(*ORDERS.columns, "change")


def product_export_upsert(
    spark: SparkSession, data: ShopData, out_dir: str | None = None
) -> DataFrame:
    """Upsert delivered product files into a stored product master with trimmed categories and numeric prices.

    Returns one row per product; ``source`` indicates whether it comes from the master or a delivery. The
    latest delivered version replaces the whole row, and malformed lines are quarantined.
    """
    merged = _upsert(
        Shop.of(spark, data),
        PRODUCTS,
        _to_product_master,
        out_dir or new_scratch_path(spark, "products"),
    )
    return merged.select(
        "product_id", "product_name", "category", "list_price", "cost", "source"
    )


def init_merge_target(raw: DataFrame, source: Source) -> DataFrame:
    """Deduplicate a raw table by key and add the tracking columns required by :func:`merge_records`."""
    null_struct = F.when(F.lit(False), F.struct(*source.columns))
    deduplicated = raw.dropDuplicates([source.key])
    return deduplicated.withColumns(
        {"line_id": F.lit(None).cast("long"), "original": null_struct}
    )


def merge_records(target: DataFrame, updates: DataFrame, source: Source) -> DataFrame:
    """Upsert ``updates`` into ``target``, keeping the whole row with the highest ``line_id`` for each key.

    A row from the initial load is preserved in ``original`` when it is first replaced.
    """
    versions = semi_join(target, updates, source.key).unionByName(
        updates, allowMissingColumns=True
    )
    original = F.when(F.isnull("line_id"), F.struct(*source.columns)).otherwise(
        F.col("original")
    )
    merged = (
        versions.groupBy(source.key)
        .agg(
            F.max(F.struct("line_id", *source.columns)).alias("winner"),
            F.max(original).alias("original"),
        )
        .select("winner.*", "original")
    )
    return merged.unionByName(
        anti_join(target, updates, source.key).select(merged.columns)
    )


def _upsert(
    shop: Shop,
    source: Source,
    transform: Callable[[DataFrame], DataFrame],
    out_dir: str,
) -> DataFrame:
    table = RangePartitionedTable(shop.spark, f"{out_dir}/{source.name}", source.key)
    if not table.stored.exists():
        table.create(
            transform(init_merge_target(shop.raw(source), source)),
            sized_like=shop.raw(source),
        )
    delivery = read_feed(shop.raw(EXPORT_LINES), source)
    delivery.quarantine(out_dir)
    updates = delivery.accepted()
    table.update(
        updates, lambda target: transform(merge_records(target, updates, source))
    )
    return table.read()


def _with_change_type(orders: DataFrame) -> DataFrame:
    def normalize_row(prefix: str) -> Column:
        """Return the row's values as strings, treating null as empty since CSV cannot distinguish them."""
        values = [F.col(prefix + name).cast("string") for name in ORDERS.columns]
        return F.array(*[F.coalesce(value, F.lit("")) for value in values])

    change_type = (
        F.when(F.isnull("line_id"), "unchanged")
        .when(F.isnull("original"), "inserted")
        .when(normalize_row("") != normalize_row("original."), "updated")
        .otherwise("unchanged")
    )
    return orders.withColumn("change", change_type)


def _to_product_master(products: DataFrame) -> DataFrame:
    source = F.when(F.isnull("line_id"), "master").otherwise("export")
    return clean_products(products).withColumn("source", source)
