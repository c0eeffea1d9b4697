"""Reference SQL definitions of the reports, in DuckDB's dialect.

Each report that can be expressed in SQL has a ``sql/<report>.sql`` file next to its code. The queries favor
clarity over scalability, and the tests validate the Spark jobs against them.
They build on the views in ``cleaned_sources.sql`` and cover the default period.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definitions() -> dict[str, str]:
    """Load each report's definition as a self-contained query over the raw tables."""
    paths = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {
        path.stem: with_cleaned_sources(path.read_text(encoding="utf-8"))
        for path in paths
    }


def with_cleaned_sources(query: str) -> str:
    """Prepend the shared view definitions in ``cleaned_sources.sql`` to the query."""
    views = (_PACKAGE_DIR / "cleaned_sources.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{query})"
