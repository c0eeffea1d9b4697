"""Monthly tier assignment for the membership programme."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.bands import Bins, BinEdge
from tillwise.operators.percentiles import compute_percentile_edges
from tillwise.operators.ranking import with_position
from tillwise.operators.reshape import explode_rows
from tillwise.period import Period, add_months, parse_month
from tillwise.plans.segments import REWARD_RATES, TIER_AMOUNTS, TIER_PERCENTILES
from tillwise.shop import Shop, ShopData
from tillwise.sources.stored import StoredTable
from tillwise.sources.workspace import materialize, new_scratch_path


def membership_tier_history(
    spark: SparkSession,
    data: ShopData,
    month: str | None = None,
    out_dir: str | None = None,
    percentiles: Sequence[int] = TIER_PERCENTILES,
    amounts: Sequence[BinEdge] = TIER_AMOUNTS,
) -> DataFrame:
    """Write each member's month-end tier and previous tier under the percentile and fixed plans.

    Returns one row per plan, month and registered customer with a purchase to date. Tiers use cumulative net
    spend from the start of the period, so later orders never change a month. ``month`` (``yyyy-MM``) computes
    and overwrites only that partition. Under the percentile plan, members can be demoted if others outspend them.
    """
    shop = Shop.of(spark, data)
    months = [parse_month(month)] if month else shop.period.months
    if months[0] not in shop.period.months:
        raise ValueError(f"{month} lies outside the reporting period")
    comparison_months = [add_months(months[0], -1), *months]
    spend_cols = {month: f"spend_{month:%Y_%m}" for month in comparison_months}

    period_to_date = Period(shop.period.start, add_months(months[-1], 1))
    orders = replace(shop, period=period_to_date).customer_orders(net=True)
    cumulative_spend = orders.groupBy("customer_id").agg(
        *[
            F.sum(F.when(F.col("month") <= cutoff, F.col("amount"))).alias(name)
            for cutoff, name in spend_cols.items()
        ]
    )
    members = materialize(
        cumulative_spend.join(shop.customers(), "customer_id", "left_semi")
    )
    unpivoted = members.unpivot(
        "customer_id", list(spend_cols.values()), "measure", "value"
    ).dropna()
    edges = compute_percentile_edges(
        with_position(unpivoted, ["value", "customer_id"], ["measure"]), percentiles
    )

    def assign_tier(plan: str, spend_col: str) -> Column:
        upper_edges = edges.get(spend_col, []) if plan == "percentile" else amounts
        return Bins(dict(zip(REWARD_RATES, [*upper_edges, None]))).label(spend_col)

    tier_rows = [
        {
            "plan": plan,
            "month": month,
            "customer_id": F.col("customer_id"),
            "spend": F.col(spend_cols[month]).cast("double"),
            "tier": assign_tier(plan, spend_cols[month]),
            "previous_tier": assign_tier(plan, spend_cols[previous_month]),
        }
        for plan in ("percentile", "fixed")
        for previous_month, month in zip(comparison_months, months)
    ]
    history = members.select(explode_rows(*tier_rows)).dropna(subset=["spend"])
    out_dir = out_dir or new_scratch_path(spark, "membership")
    table = StoredTable(spark, f"{out_dir}/member_tiers", split_by="month")
    return table.write(history, parts=months)
