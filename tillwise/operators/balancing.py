"""Weights that balance a contingency table on several covariates at once.

Spark aggregates the rows to one count per covariate combination (a *cell*), and each pass scans the cells once.
A weight is a product of one factor per covariate level. One high-cardinality covariate may have any number of
levels: given the other factors, each level's factor is computed from that level's few cells. Only the factors
of the low-cardinality covariates therefore need to be carried between passes.
"""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import total
from tillwise.functions.ratios import ratio
from tillwise.sources.workspace import materialize

MAX_BALANCING_PASSES = 25
# Balancing has converged once no level's weighted totals differ by more than this fraction of all rows.
BALANCE_TOLERANCE = 1e-4

_STEPS_PER_PASS = 20
# Added to the treated and untreated counts of every cell to keep the odds finite when either is zero.
_PSEUDO_COUNT = 1e-3
_MIN_PROPENSITY = 1e-9

_Number = TypeVar("_Number", float, Column)


class _StratifiedCells:
    """Materialized cells with ``stratum`` and ``siblings`` columns.

    A stratum is a combination of ``low_card_cols`` levels. ``siblings`` holds the counts of all cells with
    the same ``high_card_col`` level.
    """

    def __init__(
        self,
        cells: DataFrame,
        low_card_cols: Sequence[str],
        high_card_col: str,
        counts: Sequence[str],
    ) -> None:
        self._columns = cells.columns
        stratified = cells.withColumn("stratum", F.to_json(F.struct(*low_card_cols)))
        siblings = F.collect_list(F.struct("stratum", *counts)).over(
            Window.partitionBy(high_card_col)
        )
        self._rows = materialize(
            stratified.withColumn("siblings", F.sort_array(siblings))
        )
        strata = self._rows.select("stratum", *low_card_cols).distinct().collect()
        self.strata = {row[0]: row[1:] for row in sorted(strata)}

    def sums(self, **exprs: Column) -> dict[str, dict[str, float]]:
        """Sum each expression by stratum and return ``{name: {stratum: sum}}``."""
        agg_exprs = [total(expr).alias(name) for name, expr in exprs.items()]
        stratum_totals = self._rows.groupBy("stratum").agg(*agg_exprs)
        rows = sorted(stratum_totals.collect())
        return {name: {row.stratum: row[name] for row in rows} for name in exprs}

    def with_column(self, name: str, expr: Column) -> DataFrame:
        return self._rows.select(*self._columns, expr.alias(name))


def rake(
    cells: DataFrame,
    low_card_col: str,
    high_card_col: str,
    sample: str,
    target: str,
    passes: int,
) -> DataFrame:
    """Add a ``weight`` that matches the ``sample`` counts to the ``target`` marginal distributions of two covariates.

    Uses iterative proportional fitting: each pass rescales the levels of ``low_card_col`` and then those of
    ``high_card_col``. A level that cannot be matched gets weight 0.
    """
    table = _StratifiedCells(cells, [low_card_col], high_card_col, [sample, target])
    factors, weight = dict.fromkeys(table.strata, 1.0), F.lit(1.0)
    for _ in range(passes):
        target_sums, current_sums = table.sums(
            wanted=F.col(target), current=weight * F.col(sample)
        ).values()
        target_total = sum(target_sums.values())
        current_total = sum(current_sums.values())
        scale = _safe_divide(current_total, target_total)
        adjustments = {
            level: _safe_divide(target_sums[level] * scale, current_sums[level])
            for level in factors
        }
        factors = {level: factors[level] * adjustments[level] for level in factors}
        adjusted_total = sum(
            current_sums[level] * adjustments[level] for level in factors
        )
        current_marginal = _sum_over_siblings(
            lambda cell: cell[sample] * _lookup_factor(factors, cell["stratum"])
        )
        target_marginal = _sum_over_siblings(lambda cell: cell[target]) * _safe_divide(
            adjusted_total, target_total
        )
        weight = _lookup_factor(factors, F.col("stratum")) * F.zeroifnull(
            ratio(target_marginal, current_marginal)
        )
    return table.with_column("weight", weight)


def fit_balancing_propensity(
    cells: DataFrame,
    low_card_cols: Sequence[str],
    high_card_col: str,
    treated_col: str,
    untreated_col: str,
) -> DataFrame:
    """Add each cell's treatment ``propensity``, strictly between 0 and 1.

    The odds are a product of one factor per covariate level, as in logistic regression, but the factors are
    fitted so that inverse propensity weights give both groups the same total at every level (Imai and
    Ratkovic, "Covariate balancing propensity score", 2014). For a single level this is a quadratic equation.
    """
    smoothed = {
        "yes": F.col(treated_col) + _PSEUDO_COUNT,
        "no": F.col(untreated_col) + _PSEUDO_COUNT,
    }
    table = _StratifiedCells(
        cells.withColumns(smoothed), low_card_cols, high_card_col, list(smoothed)
    )
    factors, treated, untreated = (
        dict.fromkeys(table.strata, 1.0),
        F.col("yes"),
        F.col("no"),
    )
    for _ in range(MAX_BALANCING_PASSES):
        odds = _lookup_factor(factors, F.col("stratum")) * _solve_odds_factor(
            _sum_over_siblings(lambda cell: cell["yes"] - cell["no"]),
            _sum_over_siblings(
                lambda cell: cell["yes"] / _lookup_factor(factors, cell["stratum"])
            ),
            _sum_over_siblings(
                lambda cell: cell["no"] * _lookup_factor(factors, cell["stratum"])
            ),
        )
        sums = table.sums(
            rows=treated + untreated,
            surplus=treated - untreated,
            added_to_yes=treated / odds,
            added_to_no=untreated * odds,
        )
        tolerance = BALANCE_TOLERANCE * sum(sums.pop("rows").values())
        adjustments, imbalance = _balance_levels(table.strata, **sums)
        if imbalance <= tolerance:
            break
        factors = {
            stratum: factors[stratum] * adjustments[stratum] for stratum in factors
        }
    propensity = F.greatest(
        F.least(odds / (1 + odds), F.lit(1 - _MIN_PROPENSITY)), F.lit(_MIN_PROPENSITY)
    )
    return table.with_column("propensity", propensity).drop(*smoothed)


def _balance_levels(
    strata: dict[str, tuple],
    surplus: dict[str, float],
    added_to_yes: dict[str, float],
    added_to_no: dict[str, float],
) -> tuple[dict[str, float], float]:
    """Return the per-stratum odds multipliers that balance all levels, and the largest imbalance before adjustment."""
    strata_by_level: dict[tuple, list[str]] = {}
    for stratum, values in strata.items():
        for level in enumerate(values):
            strata_by_level.setdefault(level, []).append(stratum)
    adjustments = dict.fromkeys(strata, 1.0)
    for members in [*strata_by_level.values()] * _STEPS_PER_PASS:
        factor = _solve_odds_factor(
            sum(surplus[stratum] for stratum in members),
            sum(added_to_yes[stratum] / adjustments[stratum] for stratum in members),
            sum(added_to_no[stratum] * adjustments[stratum] for stratum in members),
        )
        adjustments |= {stratum: adjustments[stratum] * factor for stratum in members}
    residuals = {
        stratum: surplus[stratum] + added_to_yes[stratum] - added_to_no[stratum]
        for stratum in strata
    }
    return adjustments, max(
        (abs(sum(map(residuals.get, members))) for members in strata_by_level.values()),
        default=0.0,
    )


def _solve_odds_factor(
    surplus: _Number, added_to_yes: _Number, added_to_no: _Number
) -> _Number:
    """Solve ``surplus + added_to_yes / x = added_to_no * x`` for a level's odds multiplier x."""
    return (surplus + (surplus**2 + 4 * added_to_yes * added_to_no) ** 0.5) / (
        2 * added_to_no
    )


def _lookup_factor(factors: dict[str, float], stratum: Column) -> Column:
    factor_map = F.create_map(
        *[F.lit(part) for entry in factors.items() for part in entry]
    )
    return F.try_element_at(factor_map.cast("map<string, double>"), stratum)


def _sum_over_siblings(value_fn: Callable[[Column], Column]) -> Column:
    """Sum ``value_fn`` over the cells that share the row's level of the high-cardinality covariate."""
    return F.aggregate("siblings", F.lit(0.0), lambda acc, cell: acc + value_fn(cell))


def _safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0
