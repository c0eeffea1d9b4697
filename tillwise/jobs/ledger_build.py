"""Build and store the sales ledger so that reports can read it instead of the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.checks import check, with_row_assertion
from tillwise.functions.money import HIGH_PRECISION_MONEY_TYPE, fits_two_decimals
from tillwise.ledger import LEDGER_SCHEMA, LOSS_SCHEMA, build_ledger_with_loss_metrics
from tillwise.operators.reshape import explode_rows, build_grid
from tillwise.period import FIRST_HALF_2024, Period
from tillwise.shop import LedgerShop, Shop, ShopData
from tillwise.sources.schemas import ORDER_ITEMS, ORDERS
from tillwise.sources.stored import StoredTable
from tillwise.sources.workspace import new_scratch_path

_TOTALS_SCHEMA = f"month date, revenue {HIGH_PRECISION_MONEY_TYPE}, orders bigint"


def revenue_ledger_build(
    spark: SparkSession, data: ShopData, out_dir: str | None = None
) -> DataFrame:
    """Build and write the cleaned sales ledger, and return the stored lines.

    Returns one row per distinct priced line whose order has a valid date in the period, regardless of status.
    Cleaning is the most expensive part of most reports, so build the ledger once and share it through
    :meth:`StoredLedger.serve`. Counts of rows dropped at each cleaning step are written alongside it.
    """
    shop = Shop.of(spark, data)
    out_dir = out_dir or new_scratch_path(spark, "ledger")
    ledger = build_ledger(
        spark, shop.location(ORDERS), shop.location(ORDER_ITEMS), out_dir, shop.period
    )
    return ledger.lines.read().withColumn(
        "line_amount", F.col("line_amount").cast("double")
    )


def build_ledger(
    spark: SparkSession,
    orders: str | DataFrame,
    items: str | DataFrame,
    out_dir: str,
    period: Period = FIRST_HALF_2024,
) -> "StoredLedger":
    """Build a cleaned ledger under ``out_dir`` from order headers and lines, given as paths or DataFrames."""
    ledger = StoredLedger(spark, out_dir)
    ledger.build(
        Shop(
            spark, tables={ORDERS.name: orders, ORDER_ITEMS.name: items}, period=period
        )
    )
    return ledger


class StoredLedger:
    """The stored ledger for one period, partitioned by month, with its cleaning loss metrics.

    The metadata of each ``lines`` version records the version of the last full build (``built``), whether
    that build used text input (``from_text``), and which deliveries have been ``applied`` since.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.lines = StoredTable(
            spark, f"{out_dir}/ledger", LEDGER_SCHEMA, split_by="month"
        )
        self.losses = StoredTable(spark, f"{out_dir}/cleaning_losses", LOSS_SCHEMA)
        self._period = StoredTable(spark, f"{out_dir}/ledger_period")
        self._totals = StoredTable(spark, f"{out_dir}/net_totals", _TOTALS_SCHEMA)

    def period(self) -> Period | None:
        """Return the period that the ledger covers, or None before its first build."""
        bounds = self._period.version().notes.get("period")
        return bounds and Period(*map(date.fromisoformat, bounds))

    def build(self, shop: Shop) -> DataFrame:
        """Overwrite the ledger and its loss metrics in a single pass over the raw tables."""
        self._keep_for(shop)
        version = self.lines.version().number + 1
        items = shop.raw(ORDER_ITEMS)
        lines, losses = build_ledger_with_loss_metrics(
            shop.raw(ORDERS), items, shop.period
        )
        saved_lines = self.lines.write(
            lines, built=version, applied={}, from_text="line_amount" in items.columns
        )
        steps = build_grid(shop.spark).select(
            explode_rows(*[step.asDict() for step in losses.get["steps"]])
        )
        self.losses.write(steps.to(StructType.fromDDL(LOSS_SCHEMA)), version)
        return saved_lines

    def build_once(self, shop: Shop) -> None:
        """Build the ledger unless an earlier run wrote both the ledger and its loss metrics."""
        if self.lines.version().notes.get("built") == self.losses.version().number:
            self._keep_for(shop)
        else:
            self.build(shop)

    def net_totals(self, version: int) -> DataFrame:
        """Return net ``revenue`` and ``orders`` per month for the given ledger version.

        Totals are stored and updated incrementally: only months changed since the last totals are aggregated.
        """
        base_version = self._totals.version(before=version + 1).number
        old_parts, new_parts = (
            self.lines.version(before=v + 1).parts for v in (base_version, version)
        )
        changed_months = [
            month
            for month in {*old_parts, *new_parts}
            if old_parts.get(month) != new_parts.get(month)
        ]
        lines = self.lines.read(before=version + 1, parts=changed_months).filter(
            "is_net"
        )
        recomputed = lines.groupBy("month").agg(
            F.sum("line_amount").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
        unchanged = self._totals.read(before=version + 1).filter(
            ~F.col("month").cast("string").isin(changed_months)
        )
        return self._totals.write(unchanged.unionByName(recomputed), version)

    def net_lines(self) -> DataFrame:
        """Return the stored lines, excluding canceled and returned orders."""
        return self.lines.read().filter("is_net")

    def serve(self, shop: Shop) -> LedgerShop:
        """Return a shop that reads its sales from this ledger, which must cover the shop's period.

        Reports use two decimal places, and fail on a delivered line with more instead of rounding it.
        """
        check(self.lines.exists(), f"{self.lines.path} holds no complete ledger")
        period = self.period()
        check(
            period.covers(shop.period),
            f"{self.lines.path} holds {period}, not {shop.period}",
        )
        lines = self.lines.read()
        metadata = self.lines.version().notes
        if metadata["from_text"] or metadata["applied"]:
            fits_scale = fits_two_decimals("unit_price") & fits_two_decimals("discount")
            lines = with_row_assertion(
                lines,
                fits_scale,
                f"{self.lines.path} has a line with over two decimal places",
            )
        return shop.with_ledger(lines)

    def _keep_for(self, shop: Shop) -> None:
        """Record the shop's period, or fail if the directory already holds a different period."""
        period = self.period()
        check(
            period in (None, shop.period),
            f"{self.lines.path} holds {period}, not {shop.period}",
        )
        if period is None:
            self._period.note(
                period=[shop.period.start.isoformat(), shop.period.end.isoformat()]
            )
