"""Numeric binning by fixed edges, computed edges or rank."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, column
from tillwise.functions.ratios import integer_divide

BinEdge = int | float | Decimal


@dataclass(frozen=True)
class Bins:
    """Labeled bins in ascending order, each with an inclusive upper edge.

    An upper edge of None makes the last bin unbounded. Values below ``lowest`` or above the last edge
    map to null.
    """

    upper_edges: Mapping[str, BinEdge | None]
    lowest: BinEdge | None = None

    @property
    def labels(self) -> list[str]:
        return list(self.upper_edges)

    def label(self, value: ColumnOrName) -> Column:
        return self._choose(column(value), self.labels)

    def number(self, value: ColumnOrName) -> Column:
        """Return the 1-based bin index, for use as a sort key."""
        return self._choose(column(value), range(1, len(self.upper_edges) + 1))

    def _choose(self, value: Column, results: Iterable[object]) -> Column:
        is_null_or_below_min = (
            value.isNull()
            if self.lowest is None
            else value.isNull() | (value < self.lowest)
        )
        case_expr = F.when(is_null_or_below_min, None)
        for result, edge in zip(results, self.upper_edges.values()):
            case_expr = (
                case_expr.otherwise(result)
                if edge is None
                else case_expr.when(value <= edge, result)
            )
        return case_expr


def count_edges_below(value: ColumnOrName, edges: Iterable[BinEdge]) -> Column:
    """Count the edges that are strictly less than the value."""
    return sum(((column(value) > F.lit(edge)).cast("int") for edge in edges), F.lit(0))


def quantile_bin(rank: ColumnOrName, row_count: ColumnOrName, num_bins: int) -> Column:
    """Return the 1-based bin of a rank, splitting ranks 1 to ``row_count`` at their interpolated quantiles.

    A rank on an edge falls in the lower bin. This differs from ``ntile``, which assigns remainder rows to
    the first bins.
    """
    rank_range = column(row_count) - 1
    bin_index = integer_divide(
        (column(rank) - 1).cast("long") * num_bins + rank_range - 1, rank_range
    )
    return F.greatest(F.lit(1), bin_index).cast("int")
