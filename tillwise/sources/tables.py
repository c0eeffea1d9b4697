"""Read raw Parquet or CSV tables with their declared schemas, and write reports to CSV."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources import files
from tillwise.sources.records import with_declared_types
from tillwise.sources.schemas import Source

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# A field with commas or quotes is double-quoted, and its inner quotes are doubled.
CSV_DIALECT = {"quote": '"', "escape": '"'}


def resolve_source_path(spark: SparkSession, data_dir: str, source: Source) -> str:
    """Return the table's path in ``data_dir``: ``<name>.parquet``, falling back to ``<feed>.csv``."""
    parquet_path = f"{data_dir}/{source.name}.parquet"
    csv_path = f"{data_dir}/{source.feed}.csv"
    return (
        csv_path
        if not files.exists(spark, parquet_path) and files.exists(spark, csv_path)
        else parquet_path
    )


def is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def read_source(
    spark: SparkSession,
    path: str,
    source: Source,
    only_files: Sequence[str] = (),
    folders: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read a raw table from a file or directory, as CSV if the path ends in ``.csv`` and as Parquet otherwise.

    ``folders`` maps possible partition columns to pruning predicates, each applied only if its column exists.
    """
    paths = list(only_files) or [path]
    reader = spark.read.schema(source.schema)
    rows = _read_csv(spark, paths, source) if is_csv(path) else reader.parquet(*paths)
    for name, partition_filter in (folders or {}).items():
        rows = rows.filter(partition_filter) if name in rows.columns else rows
    return rows.select(source.columns)


def write_csv(rows: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write UTF-8 CSV files to a new directory, each with a header and a byte order mark (BOM).

    Spreadsheets need the BOM to display Korean text. Spark has no option to write one, so it is prepended
    to the first column name.
    """
    # Casting to string gives the timestamp format that readers expect and preserves any fractional seconds.
    timestamp_columns = {
        name: F.col(name).cast("string")
        for name, dtype in rows.dtypes
        if dtype == "timestamp_ntz"
    }
    first_column = next(name for name in rows.columns if name not in partition_by)
    rows_with_bom = rows.withColumns(timestamp_columns).withColumnRenamed(
        first_column, BYTE_ORDER_MARK + first_column
    )
    rows_with_bom.write.partitionBy(*partition_by).csv(
        folder,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_DIALECT,
    )


def _read_csv(spark: SparkSession, paths: list[str], source: Source) -> DataFrame:
    """Read a CSV table whose header lists the declared columns in order.

    A header mismatch or invalid record fails the job; the delivery loaders quarantine invalid records instead.
    """
    reader = spark.read.schema(", ".join(f"{name} string" for name in source.columns))
    records = reader.csv(
        paths, header=True, enforceSchema=False, mode="FAILFAST", **CSV_DIALECT
    )
    validity_check = F.assert_true(
        F.isnull("fault"), F.concat(F.lit(f"{source.feed}.csv: "), "fault")
    ).isNull()
    return with_declared_types(records, source).filter(validity_check)
