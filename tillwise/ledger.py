"""Cleaning rules that transform raw order headers and lines into the sales ledger.

A header is kept if it has a valid timestamp within the period, and a line if it has a price and a kept
header. Duplicates count once. A sale is *net* unless its order is canceled or returned.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillwise.functions.clock import month_start
from tillwise.functions.columns import is_true, total
from tillwise.functions.money import (
    HIGH_PRECISION_MONEY_TYPE,
    amount,
    to_hundredths,
    sum_scaled_amounts,
    scaled_unit_price,
)
from tillwise.functions.ratios import ratio
from tillwise.functions.text import parse_timestamp
from tillwise.operators.skew import split_hot_keys
from tillwise.period import Period
from tillwise.sources.schemas import REVERSED_STATUSES

HEADER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_time",
    "month",
    "channel",
    "status",
    "is_net",
]
LEDGER_TYPES = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "customer_id": "bigint",
    "order_time": "timestamp_ntz",
    "month": "date",
    "channel": "string",
    "status": "string",
    "product_id": "bigint",
    "quantity": "int",
    "unit_price": "double",
    "discount": "double",
    "line_amount": HIGH_PRECISION_MONEY_TYPE,
    "is_net": "boolean",
}
LEDGER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LEDGER_TYPES.items()
)
LOSS_SCHEMA = "step_no int, step string, rows_before bigint, rows_lost bigint"


def has_net_status() -> Column:
    """Return whether an order counts as a net sale. A null status counts as net."""
    return F.col("status").isNull() | ~F.col("status").isin(*REVERSED_STATUSES)


def has_price() -> Column:
    """Return whether a line has a unit price. Unpriced lines are excluded from the ledger."""
    return F.col("unit_price").isNotNull()


def sum_line_amounts() -> Column:
    """Aggregate the total ``line_amount`` without computing that column for each line."""
    return sum_scaled_amounts("quantity", scaled_unit_price("unit_price", "discount"))


def sum_line_margins() -> Column:
    """Aggregate the total margin (amount minus cost). Lines with a null ``cost`` contribute nothing."""
    return sum_scaled_amounts(
        "quantity",
        scaled_unit_price("unit_price", "discount") - scaled_unit_price("cost"),
    )


def filter_headers_by_period(raw_orders: DataFrame, period: Period) -> DataFrame:
    """Return the headers with a valid timestamp within the period, without deduplicating them."""
    return (
        raw_orders.filter(_is_within_period(period))
        .withColumns(_derive_header_columns())
        .select(HEADER_COLUMNS)
    )


def net_sale_date(period: Period) -> Column:
    """Return the date of a raw header if it is a net sale within the period, otherwise null."""
    return F.when(
        _is_within_period(period) & has_net_status(),
        F.to_date(parse_timestamp("order_datetime")),
    )


def priced_lines(raw_items: DataFrame) -> DataFrame:
    """Return the deduplicated lines that have a price, with their exact ``line_amount``."""
    # order_item_id determines order_id, but including both lets this step reuse a partitioning by order_id.
    deduplicated = raw_items.filter(has_price()).dropDuplicates(
        ["order_id", "order_item_id"]
    )
    return _with_line_amount(deduplicated)


def order_totals(lines: DataFrame, *split_by: str) -> DataFrame:
    """Aggregate lines by order and any additional ``split_by`` columns."""
    return lines.groupBy("order_id", *split_by).agg(*_order_measures(lines))


def aggregate_ledger_orders(ledger: DataFrame, *split_by: str) -> DataFrame:
    """Compute :func:`order_totals` from a built ledger, whose lines already include the header columns."""
    return order_totals(ledger, *HEADER_COLUMNS[1:], *split_by)


def profile_raw_orders(
    raw_orders: DataFrame, raw_items: DataFrame, period: Period, **line_checks: Column
) -> DataFrame:
    """Profile every order id found in either raw table, shuffling each table once.

    Headers provide ``header_rows``, ``customer_id`` and the ``undated`` and ``kept`` flags. Lines provide
    ``line_rows``, distinct ``lines``, and how many of those are ``unpriced`` or flagged by each condition
    in ``line_checks``.
    """
    flagged_headers = raw_orders.select(
        "order_id",
        "customer_id",
        parse_timestamp("order_datetime").isNull().alias("undated"),
        is_true(_is_within_period(period)).alias("kept"),
    )
    checks = {"unpriced": ~has_price(), **line_checks}

    def count_lines(items: DataFrame) -> DataFrame:
        line_counts = items.groupBy("order_id", "order_item_id", *checks).count()
        return line_counts.groupBy("order_id").agg(
            F.sum("count").alias("line_rows"),
            F.count("*").alias("lines"),
            *[F.count_if(check).alias(check) for check in checks],
        )

    lines = split_hot_keys(raw_items.withColumns(checks), "order_id").transform(
        count_lines
    )
    headers = _deduplicate_with_count(
        lines.align(flagged_headers), ["order_id"], "header_rows"
    )
    return headers.join(lines.rows(), "order_id", "full")


def cleaning_losses(
    raw_orders: DataFrame, raw_items: DataFrame, period: Period
) -> DataFrame:
    """Return the input and dropped row counts for each cleaning step.

    ``outside_period`` is measured over all distinct orders, so it includes those dropped by ``bad_datetime``.
    """
    return profile_raw_orders(raw_orders, raw_items, period).select(
        F.inline(_loss_counts())
    )


def build_ledger_with_loss_metrics(
    raw_orders: DataFrame, raw_items: DataFrame, period: Period
) -> tuple[DataFrame, Observation]:
    """Return the ledger and an observation that reports :func:`cleaning_losses` as ``steps`` after the write.

    Both share one shuffle of each raw table: rows are flagged instead of dropped, counted in the write
    tasks, and only then filtered. Each write task is counted once, even if it is retried.
    """
    flags = {
        "undated": parse_timestamp("order_datetime").isNull(),
        "kept": is_true(_is_within_period(period)),
    }
    flagged_headers = raw_orders.withColumns(
        {**_derive_header_columns(), **flags}
    ).select(*HEADER_COLUMNS, *flags)
    lines = split_hot_keys(raw_items, "order_id").transform(
        lambda items: _deduplicate_with_count(
            items, ["order_id", "order_item_id"], "line_rows"
        )
    )
    headers = _deduplicate_with_count(
        lines.align(flagged_headers), ["order_id"], "header_rows"
    )
    # Count each header on its first line. A hot-key header matches no regular line and counts as its own row.
    is_subsequent_line = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("order_item_id")) > 1
    )
    joined = lines.transform(
        lambda df: df.withColumn("is_later", is_subsequent_line).join(
            headers, "order_id", "full"
        ),
        lambda df: df.withColumn("is_later", F.lit(True)).join(
            F.broadcast(headers.filter(lines.is_hot)), "order_id", "left"
        ),
    )
    metric_columns = {
        "header_rows": F.when(~is_true("is_later"), F.col("header_rows")),
        "undated": ~is_true("is_later") & F.col("undated"),
        "lines": F.isnotnull("line_rows").cast("int"),
        "unpriced": (F.isnotnull("line_rows") & ~has_price()).cast("int"),
    }
    loss_metrics = Observation()
    observed = (
        joined.rows()
        .withColumns(metric_columns)
        .observe(loss_metrics, _loss_counts().alias("steps"))
    )
    return (
        to_ledger_schema(
            _with_line_amount(observed.filter(F.col("kept") & has_price()))
        ),
        loss_metrics,
    )


def to_ledger_schema(lines: DataFrame) -> DataFrame:
    """Select and cast columns to match the stored ledger schema."""
    return lines.select(
        *[F.col(name).cast(data_type) for name, data_type in LEDGER_TYPES.items()]
    )


def _derive_header_columns() -> dict[str, Column]:
    order_time = F.col("order_datetime").try_cast("timestamp_ntz")
    return {
        "order_time": order_time,
        "month": month_start(order_time),
        "is_net": has_net_status(),
    }


def _with_line_amount(lines: DataFrame) -> DataFrame:
    """Add ``line_amount``, preserving any non-null values already supplied in the input."""
    line_amount = amount("quantity", "unit_price", "discount")
    if "line_amount" in lines.columns:
        line_amount = F.coalesce(
            "line_amount", line_amount.cast(HIGH_PRECISION_MONEY_TYPE)
        )
    return lines.withColumn("line_amount", line_amount)


def _deduplicate_with_count(
    df: DataFrame, keys: list[str], count_column: str
) -> DataFrame:
    first_values = [
        F.first(name).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(keys).agg(F.count("*").alias(count_column), *first_values)


def _loss_counts() -> Column:
    """Aggregate the count columns of :func:`profile_raw_orders` into one entry per cleaning step."""
    is_kept = is_true("kept")
    order_count = F.count("header_rows")
    steps = {
        "order_repeats": (total("header_rows"), total("header_rows") - order_count),
        "item_repeats": (total("line_rows"), total("line_rows") - total("lines")),
        "bad_datetime": (order_count, F.count_if("undated")),
        "outside_period": (
            order_count,
            order_count - F.count(F.when(is_kept, F.col("header_rows"))),
        ),
        "no_kept_order": (total("lines"), total("lines", ~is_kept)),
        "null_unit_price": (total("lines", is_kept), total("unpriced", is_kept)),
    }
    entries = [
        F.struct(F.lit(step_no), F.lit(step), *counts).cast(f"struct<{LOSS_SCHEMA}>")
        for step_no, (step, counts) in enumerate(steps.items(), start=1)
    ]
    return F.array(*entries)


def _order_measures(lines: DataFrame) -> list[Column]:
    """Build the per-order aggregate expressions, including ``margin`` if the lines have a ``cost`` column.

    ``discount_percent`` is weighted by quantity, or a simple average if the total quantity is not positive.
    """
    discount_percent = to_hundredths("discount")
    total_quantity = F.sum("quantity")
    weighted_percent = ratio(
        F.sum(discount_percent * F.col("quantity")), total_quantity
    )
    measures = [
        F.count("*").alias("lines"),
        sum_line_amounts().alias("amount"),
        F.bool_or(F.col("discount") > 0).alias("discounted"),
        F.when(total_quantity > 0, weighted_percent)
        .otherwise(F.avg(discount_percent))
        .alias("discount_percent"),
    ]
    if "cost" in lines.columns:
        measures += [
            sum_line_margins().alias("margin"),
            F.count_if(F.isnull("cost")).alias("uncosted_lines"),
        ]
    return measures


def _is_within_period(period: Period) -> Column:
    """Check the period on the raw string to allow predicate pushdown. Valid timestamps sort lexically."""
    raw_timestamp = F.col("order_datetime")
    return (
        (raw_timestamp >= period.start.isoformat())
        & (raw_timestamp < period.end.isoformat())
        & parse_timestamp(raw_timestamp).isNotNull()
    )
