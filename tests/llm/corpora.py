"""Helpers for building small test corpora. All words, pages and obfuscations are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in on st é ß".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    " two\twords\n",
    "no break here\x1c\x85 at all",
    "ÉTÉ été İstanbul ǅ",
    "😀 é 漢字かな \x00 nul",
    "a a a a",
    "x y z\nx y z\r\nx y z\n \n \nx y z",
    "#*$%&|<> <s> </s> ▁under▁score",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row row_key rows copies size kept score count hash chunk recipe places fingerprint
    component weight target rank stratum words n_words toxic quality held_out ids payload segment""".split()


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3, 3, 4])))


def generate_text(rng: random.Random, n_words: int) -> str:
    return "".join(
        word(rng) + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a multi-partition DataFrame, adding any missing ``CONFLICTING_COLUMN_NAMES`` as string columns."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(3)
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in schema.names
        }
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return table(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id long, text string, source string",
    )


def run_sql(folder: Path | str, table_name: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against one Parquet table in ``folder`` and return its rows."""
    conn = duckdb.connect()
    conn.execute(
        f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
    )
    return conn.sql(sql).fetchall()
