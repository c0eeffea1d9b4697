"""Check that the documented report list stays in sync with the code."""

import re
from pathlib import Path

import pytest

from tests.compare import run_sql
from tillwise.definitions import load_sql_definitions


@pytest.fixture(scope="module")
def documented_columns() -> dict[str, list[str]]:
    text = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    entries = re.findall(r"^\| `(\w+)` \|.*\| (.*) \|$", text, re.MULTILINE)
    return {name: columns.split(", ") for name, columns in entries}


def test_documented_columns_match_sql_definitions(documented_columns, empty_dir):
    for name, sql in load_sql_definitions().items():
        assert documented_columns[name] == run_sql(empty_dir, sql).columns
