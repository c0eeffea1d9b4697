"""Helpers for order-insensitive result comparison and for running SQL definitions in DuckDB."""

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillwise.definitions import load_sql_definitions, with_cleaned_sources
from tillwise.sources.schemas import SOURCES

Rows = DataFrame | Iterable[Sequence]

_DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(folder: Path | str, sql: str) -> duckdb.DuckDBPyRelation:
    conn = duckdb.connect()
    for source in SOURCES:
        path = Path(folder) / f"{source.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {source.name} AS SELECT * FROM '{files}'")
    return conn.sql(sql)


def select(folder: Path | str, query: str) -> list[tuple]:
    """Run a query against the raw tables and their cleaned views, and return its rows."""
    return run_sql(folder, with_cleaned_sources(query)).fetchall()


def assert_matches_definition(
    actual_df: DataFrame, name: str, folder: Path | str
) -> None:
    """Assert that the DataFrame has the same schema and rows as the named SQL definition."""
    expected = run_sql(folder, load_sql_definitions()[name])
    types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(
        zip(expected.columns, types)
    ), f"{actual_df.dtypes} differ from {types}"
    assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(actual_rows: Rows, expected_rows: Rows) -> None:
    """Assert that the rows are equal, ignoring order. Floats are compared to nine significant digits."""
    actual = _sort_rows(actual_rows)
    expected = _sort_rows(expected_rows)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}, {expected[:5]}"
    for row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"


def _sort_rows(rows: Rows) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]

    def sort_key(row: tuple) -> tuple[str, list[float]]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
