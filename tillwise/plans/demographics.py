"""Customer age and gender distributions, with sales breakdowns by category and channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.checks import with_row_assertion
from tillwise.functions.columns import total
from tillwise.functions.demographics import AGE_GROUPS, GENDERS
from tillwise.functions.money import cast_to_doubles
from tillwise.functions.ratios import ratio, rounded_ratio
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import with_position
from tillwise.operators.reshape import (
    ensure_row,
    fill_axis,
    fill_combinations,
    fill_grid,
    report_total,
)
from tillwise.shop import Shop, ShopData
from tillwise.sources.workspace import materialize

SHARE_TOLERANCE = 1e-9


def age_gender_mix(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count registered customers by age group and gender, with shares along both dimensions.

    Returns one row per age group and gender. ``share_of_gender`` is the age distribution within a gender;
    ``share_of_age_group`` is the gender distribution within an age group. Evaluating the result fails if
    the unrounded shares do not sum to 1 along either dimension.
    """
    customers = _with_age_group(Shop.of(spark, data))
    counts = customers.groupBy("age_group").agg(
        *[F.count_if(F.col("gender") == gender).alias(gender) for gender in GENDERS],
        F.count("*").alias("age_group_customers"),
    )
    cells = fill_grid(counts, counts.columns[1:], age_group=AGE_GROUPS.labels).unpivot(
        ["age_group", "age_group_customers"], list(GENDERS), "gender", "customers"
    )
    for dimension in ("gender", "age_group"):
        cells = _with_validated_share(cells, dimension)
    return cells.select(
        "age_group",
        "gender",
        "customers",
        "share_of_gender",
        "share_of_age_group",
        "age_group_customers",
    )


def customer_age_listing(spark: SparkSession, data: ShopData) -> DataFrame:
    """Rank all registered customers by age group ascending, then age descending.

    ``position`` is a consecutive 1-based row number for pagination or mailing batches. Customers without an
    age group sort last, and ties go to the lower customer ID.
    """
    customers = _with_age_group(Shop.of(spark, data)).select(
        "customer_id", "age", "age_group", "gender"
    )
    sort_keys = [
        AGE_GROUPS.number("age").asc_nulls_last(),
        F.desc_nulls_last("age"),
        "customer_id",
    ]
    return with_position(customers, sort_keys).select("position", *customers.columns)


def customer_sales_lines(spark: SparkSession, data: ShopData) -> DataFrame:
    """Enrich every ledger line with product category and customer demographics for ad hoc analysis.

    Lines for guests, unregistered customers and unknown products are kept with null attributes.
    """
    shop = Shop.of(spark, data)
    demographic_cols = ["gender", "age", "age_group", "city"]
    lines = shop.with_product(shop.lines(net=False), "category").select(
        "order_item_id",
        "customer_id",
        "month",
        "channel",
        "is_net",
        "category",
        *cast_to_doubles("line_amount"),
    )
    customers = _with_age_group(shop).select("customer_id", *demographic_cols)
    return lookup_join(materialize(lines), customers, "customer_id").select(
        *lines.columns, *demographic_cols
    )


def category_age_mix(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute each age group's share of order lines per category, across all order statuses.

    Returns one row per category and age group, for ad targeting. Each line counts once regardless of
    quantity. Lines from customers with an unknown age are excluded.
    """
    shop = Shop.of(spark, data)
    lines = shop.with_product(shop.lines(net=False), "category").dropna(
        subset=["category"]
    )
    purchases = lines.groupBy("customer_id", "category").count()
    counts = (
        purchases.join(
            _with_age_group(shop).dropna(subset=["age_group"]), "customer_id"
        )
        .groupBy("category", "age_group")
        .agg(F.sum("count").alias("lines"))
    )
    cells = fill_axis(
        counts, ["category"], "age_group", F.lit(AGE_GROUPS.labels)
    ).fillna(0, ["lines"])
    return cells.withColumn(
        "share", rounded_ratio("lines", report_total("lines", "category"), 3)
    )


def gender_channel_totals(spark: SparkSession, data: ShopData) -> DataFrame:
    """Aggregate gross revenue by gender and channel, with subtotals for each and a grand total.

    Subtotal rows use ``total`` as the gender or channel; ``all_channels`` distinguishes a subtotal from a
    channel with that name. Sales to customers of unknown gender are excluded from all totals.
    """
    shop = Shop.of(spark, data)
    orders = shop.orders(net=False)
    spend = orders.groupBy("customer_id", "channel").agg(
        F.sum("amount").alias("revenue")
    )
    cells = (
        spend.join(shop.customers().dropna(subset=["gender"]), "customer_id")
        .groupBy("gender", "channel")
        .agg(F.sum("revenue").alias("revenue"))
    )
    totals = (
        fill_combinations(cells, ["channel"], "gender")
        .cube("gender", "channel")
        .agg(
            (F.grouping("channel") == 1).alias("all_channels"),
            total("revenue").cast("double").alias("revenue"),
        )
        .fillna("total", ["gender", "channel"])
    )
    return ensure_row(
        totals, ["revenue"], gender="total", channel="total", all_channels=True
    )


def _with_age_group(shop: Shop) -> DataFrame:
    return shop.customers().withColumn("age_group", AGE_GROUPS.label("age"))


def _with_validated_share(cells: DataFrame, dimension: str) -> DataFrame:
    with_totals = cells.withColumn("base", report_total("customers", dimension))
    with_share_sum = with_totals.withColumn(
        "all_shares", report_total(ratio("customers", "base"), dimension)
    )
    sums_to_one = F.abs(F.col("all_shares") - 1) < SHARE_TOLERANCE
    validated = with_row_assertion(
        with_share_sum,
        sums_to_one,
        f"the shares within each {dimension} do not add up to 1",
    )
    return validated.withColumn(
        f"share_of_{dimension}", rounded_ratio("customers", "base", 3)
    )
