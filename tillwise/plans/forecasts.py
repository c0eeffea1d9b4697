"""Revenue forecasts for the month after the reporting period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.clock import elapsed_months, month_start
from tillwise.functions.columns import is_true, total
from tillwise.functions.ratios import comparable_ratio, ratio
from tillwise.ledger import sum_line_amounts
from tillwise.operators.reshape import fill_axis, fill_grid, report_total
from tillwise.operators.stacking import union_tagged
from tillwise.period import add_months, parse_month
from tillwise.shop import Shop, ShopData
from tillwise.sources.workspace import materialize

GROWTH_MONTHS = 3
RANGE_MARGIN = 0.1
# Backtest errors within this tolerance differ only by floating-point noise and are treated as a tie.
ERROR_TOLERANCE = 1e-12


def revenue_forecast_backtest(spark: SparkSession, data: ShopData) -> DataFrame:
    """Forecast next month's net revenue with two baseline methods, backtested on the period's last month.

    Returns one row per method. ``growth`` extrapolates the mean monthly growth of the last three months.
    ``weekday`` predicts each day from its weekday's mean revenue. The method with the lower backtest error
    is chosen (``weekday`` on a tie), and the range spans both forecasts with a 10% margin on each side.
    """
    shop = Shop.of(spark, data)
    next_month = shop.period.end
    holdout_month = shop.period.last_month
    history = _daily_revenue(shop)
    targets = history.withColumn(
        "target", F.explode(F.lit([next_month, holdout_month]))
    )
    training_df = targets.filter(F.col("day") < F.col("target"))
    methods = {
        "growth": _forecast_from_growth(training_df),
        "weekday": _forecast_from_weekday_means(training_df),
    }
    estimates = (
        union_tagged(methods, "method")
        .withColumn(
            "use",
            F.when(F.col("target") == next_month, "forecast").otherwise("backtest"),
        )
        .groupBy("method")
        .pivot("use", ["forecast", "backtest"])
        .agg(F.max("estimate"))
    )
    backtested = _with_backtest_error(
        fill_grid(estimates, [], method=methods), history, holdout_month
    )

    def get_method_value(method: str, col_name: str) -> Column:
        return report_total(F.when(F.col("method") == method, F.col(col_name)))

    error_diff = get_method_value("weekday", "backtest_error") - get_method_value(
        "growth", "backtest_error"
    )
    forecasts = [get_method_value(method, "forecast") for method in methods]
    has_both_forecasts = forecasts[0].isNotNull() & forecasts[1].isNotNull()
    return backtested.withColumns(
        {
            "chosen": (F.col("method") == "growth")
            == is_true(error_diff > ERROR_TOLERANCE),
            "range_low": F.when(
                has_both_forecasts, F.least(*forecasts) * (1 - RANGE_MARGIN)
            ),
            "range_high": F.when(
                has_both_forecasts, F.greatest(*forecasts) * (1 + RANGE_MARGIN)
            ),
        }
    )


def weekday_forecast_windows(
    spark: SparkSession,
    data: ShopData,
    window_months: int | Sequence[int] | None = None,
    target_month: str | None = None,
) -> DataFrame:
    """Forecast and backtest monthly net revenue from weekday means over multiple training windows.

    Returns one row per window. Each covers the ``window_months`` calendar months immediately before the
    target; the default is every length from one month to the full period. Short windows track trends, while
    long windows reduce noise. ``target_month`` (``yyyy-MM``) defaults to the month after the period. The
    backtest predicts the month before the target, whose revenue is ``actual_june``. The prediction is null
    if any weekday is missing from the window.
    """
    shop = Shop.of(spark, data)
    windows = [window_months] if isinstance(window_months, int) else window_months
    windows = sorted(set(windows or range(1, len(shop.period.months) + 1)))
    target = parse_month(target_month) if target_month else shop.period.end
    holdout_month = add_months(target, -1)
    history = _daily_revenue(shop)

    targets = history.withColumn("target", F.explode(F.lit([target, holdout_month])))
    days = targets.withColumn("window_months", F.explode(F.lit(windows)))
    training_df = days.filter(
        elapsed_months("day", "target").between(1, F.col("window_months"))
    )
    is_forecast = F.col("target") == target
    estimates = (
        _forecast_from_weekday_means(training_df, "window_months")
        .groupBy("window_months")
        .agg(
            total("days", is_forecast).cast("int").alias("training_days"),
            F.max(F.when(is_forecast, F.col("estimate"))).alias("forecast"),
            F.max(F.when(~is_forecast, F.col("estimate"))).alias("backtest"),
        )
    )
    return _with_backtest_error(
        fill_grid(estimates, ["training_days"], window_months=windows),
        history,
        holdout_month,
    )


def category_revenue_forecast(spark: SparkSession, data: ShopData) -> DataFrame:
    """Forecast next month's daily revenue per category from a linear trend and day-of-week seasonality.

    Returns one row per category and day, for inventory planning. The least-squares fit has a closed form:
    the slope pools the within-weekday covariances, and each weekday's line passes through its own means.
    """
    shop = Shop.of(spark, data)
    period = shop.period
    lines = shop.with_product(shop.lines(net=True), "category").dropna(
        subset=["category"]
    )
    daily = lines.groupBy("category", _order_day()).agg(
        sum_line_amounts().cast("double").alias("revenue")
    )
    calendar = F.sequence(F.lit(period.start), F.lit(period.last_day))
    series = fill_axis(daily, ["category"], "day", calendar).fillna(0, ["revenue"])

    day_index = F.datediff("day", F.lit(period.start))
    weekday_stats = series.groupBy("category", F.weekday("day").alias("weekday")).agg(
        F.avg("revenue").alias("mean_revenue"),
        F.avg(day_index).alias("mean_day_no"),
        F.regr_sxy("revenue", day_index).alias("covariation"),
        F.regr_sxx("revenue", day_index).alias("variation"),
    )
    trend = ratio(
        report_total("covariation", "category"), report_total("variation", "category")
    )
    forecast_days = weekday_stats.withColumn("daily_trend", trend).withColumn(
        "day", F.explode(_days_on_weekday(F.lit(period.end)))
    )
    forecast = F.col("mean_revenue") + F.col("daily_trend") * (
        day_index - F.col("mean_day_no")
    )
    return forecast_days.select(
        "category",
        F.col("day").alias("forecast_date"),
        forecast.alias("forecast"),
        "daily_trend",
    )


def _daily_revenue(shop: Shop) -> DataFrame:
    """Return net ``revenue`` per ``day`` from the first sale to the last, zero-filling missing days."""
    daily = (
        shop.orders(net=True)
        .groupBy(_order_day())
        .agg(F.sum("amount").alias("revenue"))
    )
    return materialize(
        fill_axis(daily, [], "day", F.sequence(F.min("day"), F.max("day"))).fillna(0)
    )


def _with_backtest_error(
    estimates: DataFrame, history: DataFrame, holdout_month: date
) -> DataFrame:
    actual = F.lit(
        history.agg(
            total("revenue", month_start("day") == holdout_month).cast("double")
        ).first()[0]
    )
    error = ratio(F.abs(F.col("backtest") - actual), actual)
    return estimates.withColumns({"actual_june": actual, "backtest_error": error})


def _forecast_from_growth(training_df: DataFrame) -> DataFrame:
    """Forecast each target as the latest month's revenue times the mean recent growth factor.

    A change from 0 to 0 is excluded from the mean. Any other change from 0 makes the estimate null.
    """
    month = month_start("day").alias("month")
    monthly = training_df.groupBy("target", month).agg(
        F.sum("revenue").alias("revenue")
    )
    recency_window = Window.partitionBy("target").orderBy(F.desc("month"))
    with_previous = monthly.withColumns(
        {
            "age": F.row_number().over(recency_window),
            "previous": F.lead("revenue").over(recency_window),
        }
    )
    recent = with_previous.filter(
        (F.col("age") < GROWTH_MONTHS) & F.col("previous").isNotNull()
    )
    estimate = F.max_by("revenue", "month").cast("double") * F.avg(
        comparable_ratio("revenue", "previous")
    )
    is_defined = F.every((F.col("previous") != 0) | (F.col("revenue") == 0))
    return recent.groupBy("target").agg(F.when(is_defined, estimate).alias("estimate"))


def _forecast_from_weekday_means(training_df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum weekday means over each target month's days. The estimate is null if any weekday is missing."""
    means = training_df.groupBy(
        "target", *group_cols, F.weekday("day").alias("weekday")
    ).agg(
        F.count("*").alias("days"), ratio(F.sum("revenue"), F.count("*")).alias("mean")
    )
    estimate = F.sum(F.col("mean") * F.size(_days_on_weekday(F.col("target"))))
    return means.groupBy("target", *group_cols).agg(
        F.sum("days").alias("days"),
        F.when(F.count("*") == 7, estimate).alias("estimate"),
    )


def _days_on_weekday(month: Column) -> Column:
    """Return the dates in ``month`` that fall on the row's ``weekday``."""
    return F.filter(
        F.sequence(month, F.last_day(month)),
        lambda day: F.weekday(day) == F.col("weekday"),
    )


def _order_day() -> Column:
    return F.col("order_time").cast("date").alias("day")
