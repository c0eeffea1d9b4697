"""Estimate table sizes to choose a join strategy. The estimates never affect query results.

On-disk size is not used because highly repetitive data compresses to almost nothing.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillwise.functions.columns import total
from tillwise.sources import files

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_FIELD = 16
# Above this many files, a Spark job is faster than reading the footers sequentially.
_MAX_FOOTERS = 16
_NON_EXPANDING_PLAN_NODES = ("Project", "Filter", "Deduplicate")


def estimate_max_rows(rows: DataFrame) -> float:
    """Return an upper bound on the row count from Parquet footers, without running a Spark job.

    The bound is infinite unless the plan only scans, projects, filters or deduplicates a few Parquet files.
    """
    node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in _NON_EXPANDING_PLAN_NODES:
        node = node.child()
    if node.nodeName() != "LogicalRelation" or node.relation().toString() != "parquet":
        return math.inf
    paths = node.relation().inputFiles()
    if len(paths) > _MAX_FOOTERS:
        return math.inf
    return sum(files.read_parquet_row_count(rows.sparkSession, path) for path in paths)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated uncompressed size is at most ``MAX_BROADCAST_BYTES``.

    Scans the table unless its columns are fixed-width and the row count bound already shows that it fits.
    """
    row_bytes = _BYTES_PER_FIELD * len(table.columns)
    size_aggs = [
        total(size)
        for field in table.schema
        if (size := _variable_length_bytes(field)) is not None
    ]
    if not size_aggs and estimate_max_rows(table) * row_bytes <= MAX_BROADCAST_BYTES:
        return True
    return (
        sum(table.agg(F.count("*") * row_bytes, *size_aggs).first())
        <= MAX_BROADCAST_BYTES
    )


def _variable_length_bytes(field: StructField) -> Column | None:
    """Estimate the bytes a value uses beyond its fixed-width slot, or return None for fixed-width types."""
    match field.dataType:
        case StringType() | BinaryType():
            return F.octet_length(field.name)
        case ArrayType() | MapType():
            return F.size(field.name) * _BYTES_PER_FIELD + F.octet_length(
                F.to_json(field.name)
            )
        case StructType():
            return F.octet_length(F.to_json(field.name))
        case _:
            return None
