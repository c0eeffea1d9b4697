"""Data quality: checks on the raw tables and audits of the join from sales to the customer master."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillwise.checks import with_row_assertion, log_metrics
from tillwise.functions.columns import total
from tillwise.functions.text import parse_date, trim_whitespace
from tillwise.ledger import profile_raw_orders
from tillwise.operators.joins import lookup_join
from tillwise.operators.reshape import explode_rows
from tillwise.operators.skew import split_hot_keys
from tillwise.operators.stacking import count_occurrences, union_tables
from tillwise.shop import Shop, ShopData, exclude_guests
from tillwise.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    WEB_LOGS,
    Source,
)
from tillwise.sources.workspace import materialize

INTEGER_BITS = {"int": 32, "smallint": 16, "tinyint": 8}
APPROX_DISTINCT_RSD = 0.05
DICTIONARY_CARDINALITY_RATIO = 0.1


def source_quality_checks(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count duplicates, invalid dates, missing values and orphaned foreign keys in all five raw tables.

    One row per table and rule. Run it before the reports: a spike in any count indicates a broken feed.
    ``repeated_row`` checks all rows of a table; every other rule checks its deduplicated rows.
    """
    shop = Shop.of(spark, data)
    row_rules = [
        (WEB_LOGS, "anonymous", F.isnull("customer_id")),
        (CUSTOMERS, "bad_birth_date", parse_date("birth_date").isNull()),
        (PRODUCTS, "padded_category", trim_whitespace("category") != F.col("category")),
    ]
    return union_tables(
        [
            _check_sales_rules(shop),
            *[_check_row_rules(shop, *rule) for rule in row_rules],
        ]
    )


def web_log_column_profile(spark: SparkSession, data: ShopData) -> DataFrame:
    """Profile each log column's null count, approximate cardinality and narrowest safe type in one scan.

    Use it to choose how to store or extract the log. ``suits_dictionary`` flags low-cardinality columns
    where dictionary encoding saves space.
    """
    rows = []
    for field in WEB_LOGS.schema:
        distinct_count = F.approx_count_distinct(field.name, APPROX_DISTINCT_RSD)
        narrowest_type = F.lit(field.dataType.simpleString())
        if isinstance(field.dataType, LongType):
            for type_name, bits in INTEGER_BITS.items():
                in_range = (F.min(field.name) >= -(2 ** (bits - 1))) & (
                    F.max(field.name) < 2 ** (bits - 1)
                )
                narrowest_type = F.when(in_range, type_name).otherwise(narrowest_type)
        rows.append(
            {
                "column_name": field.name,
                "null_rows": F.count("*") - F.count(field.name),
                "distinct_values": distinct_count,
                "narrowest_type": narrowest_type,
                "suits_dictionary": distinct_count
                < F.count(field.name) * DICTIONARY_CARDINALITY_RATIO,
            }
        )
    return Shop.of(spark, data).raw(WEB_LOGS).select(explode_rows(*rows))


def customer_master_coverage(spark: SparkSession, data: ShopData) -> DataFrame:
    """Find buyers missing from the customer master and registered customers with no net orders.

    One row per unmatched customer. The first group is missing from every report by age, gender or segment;
    the second is the audience for a first-purchase offer. The buyer and registered customer counts and the
    sizes of both set differences are logged.
    """
    shop = Shop.of(spark, data)
    buyers = exclude_guests(shop.ledger_headers(net=True))
    master = shop.raw(CUSTOMERS)
    id_counts = materialize(
        count_occurrences(
            buyer=buyers.select("customer_id"), master=master.select("customer_id")
        )
    )
    is_buyer = F.col("buyer") > 0
    is_registered = F.col("master") > 0
    metrics = id_counts.agg(
        F.count_if(is_buyer).alias("buyers"),
        F.count_if(is_registered).alias("registered"),
        F.count_if(~is_registered).alias("buyer_only"),
        F.count_if(~is_buyer).alias("master_only"),
    )
    log_metrics("customer master coverage", **metrics.first().asDict())
    side = F.when(is_buyer, "buyer_only").otherwise("master_only")
    return id_counts.filter(is_buyer != is_registered).select(
        "customer_id", side.alias("side")
    )


def customer_join_audit(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count the order lines that a join to the raw or deduplicated customer master would drop or duplicate.

    Row counts are derived from per-customer counts, so the fan-out join itself never runs. Evaluating the
    result fails if the deduplicated master still causes fan-out.
    """
    shop = Shop.of(spark, data)
    masters = {"raw": shop.raw(CUSTOMERS), "deduplicated": shop.customers()}
    key_counts = count_occurrences(
        **{name: master.select("customer_id") for name, master in masters.items()}
    )
    orders = shop.shared(_build_order_audit)
    line_counts = (
        orders.dropna(subset=["header_rows"])
        .groupBy("customer_id")
        .agg(F.sum("lines").alias("lines"))
    )
    rows = [
        {
            "master": name,
            "master_rows": total(name),
            "surplus_rows": total(name) - F.count(name),
            "lines": total("lines"),
            "inner_rows": total(F.col("lines") * F.col(name)),
            "unmatched_lines": total("lines", F.isnull(name)),
        }
        for name in masters
    ]
    left_rows = F.col("inner_rows") + F.col("unmatched_lines")
    audit = (
        line_counts.join(key_counts, "customer_id", "full")
        .select(explode_rows(*rows))
        .withColumns({"left_rows": left_rows, "added_rows": left_rows - F.col("lines")})
    )
    preserves_row_count = (F.col("master") == "raw") | (F.col("added_rows") == 0)
    return with_row_assertion(
        audit,
        preserves_row_count,
        "the deduplicated customer master still multiplies rows",
    )


def _build_order_audit(shop: Shop) -> DataFrame:
    """Profile each raw order, counting its lines with no match in the product master as ``unlisted``."""
    product_lookup = shop.raw(PRODUCTS).select(
        "product_id", F.lit(True).alias("listed")
    )
    items = lookup_join(shop.raw(ORDER_ITEMS), product_lookup, "product_id")
    return profile_raw_orders(
        shop.raw(ORDERS), items, shop.period, unlisted=F.isnull("listed")
    )


def _check_sales_rules(shop: Shop) -> DataFrame:
    """Count rule violations in order headers and lines. Counts are aggregated by order, then by customer."""
    buyers = (
        shop.shared(_build_order_audit)
        .groupBy("customer_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (
                    "header_rows",
                    "line_rows",
                    "lines",
                    "unpriced",
                    "unlisted",
                )
            ],
            F.count("header_rows").alias("orders"),
            F.count_if("undated").alias("undated"),
            F.count_if(F.isnull("lines")).alias("lineless"),
            total("lines", F.isnull("header_rows")).alias("headless"),
        )
    )
    registered = shop.customers().select("customer_id", F.lit(True).alias("registered"))
    is_unknown = F.col("customer_id").isNotNull() & F.isnull("registered")
    order_count = total("orders")
    line_count = total("lines")
    findings = explode_rows(
        _build_finding(
            ORDERS,
            "repeated_row",
            total("header_rows"),
            total("header_rows") - order_count,
        ),
        _build_finding(ORDERS, "bad_datetime", order_count, total("undated")),
        _build_finding(ORDERS, "no_lines", order_count, total("lineless")),
        _build_finding(
            ORDERS, "unknown_customer", order_count, total("orders", is_unknown)
        ),
        _build_finding(
            ORDER_ITEMS,
            "repeated_row",
            total("line_rows"),
            total("line_rows") - line_count,
        ),
        _build_finding(ORDER_ITEMS, "null_unit_price", line_count, total("unpriced")),
        _build_finding(ORDER_ITEMS, "unknown_order", line_count, total("headless")),
        _build_finding(ORDER_ITEMS, "unknown_product", line_count, total("unlisted")),
    )
    return buyers.join(registered, "customer_id", "left").select(findings)


def _check_row_rules(
    shop: Shop, source: Source, rule: str, is_violation: Column
) -> DataFrame:
    """Count a table's duplicate rows and its violations of one row-level rule."""
    key_split = split_hot_keys(
        shop.raw(source).select(source.key, is_violation.alias("broken")), source.key
    )
    measures = F.count("*").alias("copies"), F.bool_or("broken").alias("broken")
    key_stats = key_split.transform(
        lambda df: df.groupBy(source.key).agg(*measures)
    ).rows()
    findings = explode_rows(
        _build_finding(
            source, "repeated_row", total("copies"), total("copies") - F.count("*")
        ),
        _build_finding(source, rule, F.count("*"), F.count_if("broken")),
    )
    return key_stats.select(findings)


def _build_finding(
    source: Source, rule: str, rows_checked: Column, violations: Column
) -> dict[str, object]:
    return {
        "source": source.name,
        "rule": rule,
        "rows_checked": rows_checked,
        "violations": violations,
    }
