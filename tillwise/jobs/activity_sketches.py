"""Rolling active customer counts, estimated from stored daily sketches instead of the web log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.shop import Shop, ShopData, exclude_guests
from tillwise.sources.stored import StoredTable
from tillwise.sources.workspace import new_scratch_path

WINDOW_DAYS = (1, 7, 30)
# A sketch keeps the 2^14 smallest customer hashes: 128 KB at most, with a standard error of 0.8%.
# Unlike HyperLogLog, its estimate does not depend on the order or partitioning of the rows.
SKETCH_BITS = 14


def approx_active_customers(
    spark: SparkSession,
    data: ShopData,
    out_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Write daily customer sketches and use them to estimate 1-, 7- and 30-day active customers.

    Returns one row per day with an identified visitor. Exact rolling counts would read each day's log thirty
    times. With ``since`` (``yyyy-MM-dd``), the run is incremental: earlier sketches are reused and the log is
    read only from that date. For a daily run, pass the earliest date that may have late-arriving events.
    """
    table = StoredTable(
        spark,
        f"{out_dir or new_scratch_path(spark, 'activity')}/daily_customer_sketches",
    )
    shop = Shop.of(spark, data)
    if since and table.exists():
        start_date = date.fromisoformat(since)
        existing_sketches = table.read().filter(F.col("event_date") < start_date)
        sketches = existing_sketches.unionByName(
            build_daily_sketches(shop.events(start=start_date))
        )
    else:
        sketches = build_daily_sketches(shop.events())
    return rolling_active_customers(table.write(sketches))


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Aggregate non-guest events by day into an ``events`` count and a theta ``sketch`` of customer IDs."""
    events_by_date = exclude_guests(events).groupBy("event_date")
    return events_by_date.agg(
        F.count("*").alias("events"),
        F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )


def rolling_active_customers(
    sketches: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct customers over each trailing window, for every day that has a sketch."""
    day_offset = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )
    unions = {
        days: F.theta_union_agg(F.when(day_offset < days, F.col("sketch")), SKETCH_BITS)
        for days in window_days
    }
    estimates = exploded.groupBy(
        F.date_add("event_date", day_offset).alias("event_date")
    ).agg(
        F.sum(F.when(day_offset == 0, F.col("events"))).alias("events"),
        *[
            F.theta_sketch_estimate(union).alias(f"active_{days}d")
            for days, union in unions.items()
        ],
    )
    return estimates.dropna(subset=["events"])
