"""Shared column expressions and helpers for filtering and sampling documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName
from tillwise.operators.joins import semi_join, lookup_join
from tillwise.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def row_key(*extra_columns: ColumnOrName) -> Column:
    """Build a join key from ``doc_id`` and a hash of the text and ``extra_columns``.

    The key is never null, and it distinguishes rows even when ids are missing or duplicated.
    """
    return F.concat_ws(
        ":",
        F.col("doc_id").cast("string"),
        F.hex(F.xxhash64(text_or_empty(), *extra_columns)),
    )


def hash_sample(
    df: DataFrame, sample_size: int, *hash_columns: ColumnOrName
) -> DataFrame:
    """Return a deterministic pseudorandom sample of at most ``sample_size`` rows for model fitting.

    Selects the rows with the lowest hashes of ``hash_columns``. Rows far above the expected cutoff are
    filtered out map-side, so the final task does not receive ``sample_size`` rows from every partition.
    """
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    row_hash = F.xxhash64(*hash_columns)
    return (
        df.filter(row_hash / float(2**64) + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(sample_size)
    )


def filter_by_row_keys(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`row_key` is in the ``row_key`` column of ``selected_keys``."""
    return semi_join(_pack_with_key(docs, row_key()), selected_keys, "row_key").select(
        "row.*"
    )


def resample_rows(docs: DataFrame, key: Column, target_counts: DataFrame) -> DataFrame:
    """Drop or replicate rows of ``docs`` to match the target count for each key.

    ``target_counts`` has one row per ``row_key`` (the value of ``key``), with the number of input ``rows``
    that have that key and the number of ``copies`` to return. Rows that share a key are treated as
    interchangeable.
    """
    target_counts = materialize(
        target_counts.filter(F.col("copies") > 0).select("row_key", "rows", "copies")
    )
    keyed_docs = _pack_with_key(docs, key)
    if not target_counts.filter(F.col("rows") > 1).isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(["row_key"])
    selected_docs = lookup_join(
        keyed_docs, target_counts.drop("rows"), "row_key", "inner"
    )
    return selected_docs.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def _pack_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a struct alongside its key to avoid name collisions with intermediate columns."""
    return docs.select(key.alias("row_key"), F.struct("*").alias("row"))
