"""Parse CSV deliveries line by line so invalid lines can be quarantined with their location and raw text."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import line_amount_from_strings
from tillwise.functions.text import parse_integer
from tillwise.operators.aggregates import get_latest_versions
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import with_position
from tillwise.operators.stacking import union_tables
from tillwise.sources.records import with_declared_types
from tillwise.sources.schemas import ORDER_ITEMS, Source
from tillwise.sources.stored import StoredTable
from tillwise.sources.tables import BYTE_ORDER_MARK
from tillwise.sources.workspace import materialize

# Matches one field and its trailing comma, either quoted (inner quotes doubled) or unquoted. Spark's from_csv
# is unsuitable here: it cannot count fields when the layout varies, and a line with too many commas fails the job.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


@dataclass(frozen=True)
class ParsedFeed:
    """A feed's data lines, parsed once into typed values or a rejection reason in ``fault``."""

    source: Source
    lines: DataFrame
    derived: tuple[str, ...] = ()

    def accepted(self) -> DataFrame:
        """Return all valid records, including duplicates, with their ``line_id`` and ``file_name``."""
        return self.lines.filter(F.isnull("fault")).select(
            "line_id", "file_name", *self._values
        )

    def latest(self) -> DataFrame:
        """Return the latest delivered version of each record, with the target table's columns."""
        return get_latest_versions(self.accepted(), self.source.key, "line_id").select(
            self._values
        )

    def rejected(self) -> DataFrame:
        """Return the invalid lines with their location, raw text and ``fault``."""
        invalid_lines = self.lines.dropna(subset=["fault"])
        return invalid_lines.select(
            "line_id", "file_name", "line_no", "line_text", "fault"
        )

    def quarantine(self, out_dir: str) -> DataFrame:
        """Add the rejected lines to the feed's quarantine table. Reruns do not create duplicates."""
        table = StoredTable(
            self.lines.sparkSession, f"{out_dir}/quarantine/{self.source.feed}"
        )
        rejected = self.rejected()
        return table.write(
            rejected.unionByName(table.read()).distinct()
            if table.exists()
            else rejected
        )

    @property
    def _values(self) -> list[str]:
        return [*self.source.columns, *self.derived]


def read_feed(
    export_lines: DataFrame,
    source: Source,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> ParsedFeed:
    """Parse a feed whose records have exactly the table's columns, in order, and ``persist`` the result."""
    validated = _validate_records(
        _parse_fields_by_position(export_lines, source), source
    )
    return ParsedFeed(source, persist(_clear_valid_line_text(validated)))


def read_order_lines(export_lines: DataFrame) -> ParsedFeed:
    """Parse the order items feed, computing ``line_amount`` from the raw numeric strings."""
    amount = line_amount_from_strings(
        parse_integer("quantity", "int"), F.col("unit_price"), F.col("discount")
    )
    fields = _parse_fields_by_position(export_lines, ORDER_ITEMS).withColumn(
        "line_amount", amount
    )
    overflow_error = F.when(
        F.isnotnull("unit_price") & F.isnull("line_amount"), "amount out of range"
    )
    validated = _validate_records(fields, ORDER_ITEMS).withColumn(
        "fault", F.coalesce("fault", overflow_error)
    )
    return ParsedFeed(
        ORDER_ITEMS, materialize(_clear_valid_line_text(validated)), ("line_amount",)
    )


def read_feed_by_header(export_lines: DataFrame, source: Source) -> ParsedFeed:
    """Parse a feed, using each file's header to determine its columns and their order."""
    layouts = materialize(parse_file_layouts(export_lines, source))
    lines = lookup_join(get_record_lines(export_lines, source), layouts, "file_name")
    fields = _fields(
        lines, F.col("width"), {name: F.col(name) for name in source.columns}
    )
    return ParsedFeed(
        source, materialize(_clear_valid_line_text(_validate_records(fields, source)))
    )


def parse_file_layouts(export_lines: DataFrame, source: Source) -> DataFrame:
    """Return each file's header field count (``width``) and each known column's 1-based position, null if absent."""
    first_lines = export_lines.filter(
        (F.col("feed") == source.feed) & (F.col("line_no") == 1)
    )
    text = F.regexp_replace(F.min_by("line_text", "line_id"), f"^{BYTE_ORDER_MARK}", "")
    headers = first_lines.groupBy("file_name").agg(
        F.transform(_split(text), _unquote_field).alias("names")
    )
    positions = {
        name: F.nullifzero(F.array_position("names", name)).cast("int")
        for name in source.columns
    }
    return headers.withColumns({"width": F.size("names"), **positions}).drop("names")


def read_export_lines(
    spark: SparkSession, paths: Mapping[str, str], last_line_id: int = 0
) -> DataFrame:
    """Read delivered CSV files into an ``export_lines`` table, given a file, directory or glob per feed.

    File names determine delivery order, so later files must sort after earlier ones.
    Numbering continues after ``last_line_id``, the maximum ``line_id`` of the previous delivery, if any.
    """
    feed_lines = [
        spark.read.text(path).select(
            F.lit(feed).alias("feed"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place_in_block"),
            F.col("value").alias("line_text"),
        )
        for feed, path in paths.items()
    ]
    lines = with_position(
        materialize(union_tables(feed_lines)),
        ["feed", "file_name", "block", "place_in_block"],
    )
    file_offsets = lines.groupBy("file_name").agg(F.min("position").alias("start"))
    return lookup_join(lines, file_offsets, "file_name").select(
        (F.col("position") + last_line_id).alias("line_id"),
        "feed",
        "file_name",
        (F.col("position") - F.col("start") + 1).cast("int").alias("line_no"),
        "line_text",
    )


def get_record_lines(export_lines: DataFrame, source: Source) -> DataFrame:
    """Return the feed's lines, excluding each file's header."""
    return export_lines.filter((F.col("feed") == source.feed) & (F.col("line_no") > 1))


def _parse_fields_by_position(export_lines: DataFrame, source: Source) -> DataFrame:
    positions = {
        name: F.lit(position) for position, name in enumerate(source.columns, start=1)
    }
    return _fields(
        get_record_lines(export_lines, source), F.lit(len(positions)), positions
    )


def _fields(
    lines: DataFrame, field_count: Column, positions: Mapping[str, Column]
) -> DataFrame:
    """Split lines into string columns, setting ``shape_fault`` for a missing header or wrong field count."""
    layout_error = F.when(field_count.isNull(), "no header").when(
        F.size("fields") != field_count, "wrong field count"
    )
    return lines.withColumn("fields", _split(F.col("line_text"))).select(
        "line_id",
        "file_name",
        "line_no",
        "line_text",
        layout_error.alias("shape_fault"),
        *[
            _unquote_field(F.get("fields", position - 1)).alias(name)
            for name, position in positions.items()
        ],
    )


def _validate_records(fields: DataFrame, source: Source) -> DataFrame:
    typed = with_declared_types(fields, source)
    return typed.withColumn("fault", F.coalesce("shape_fault", "fault")).drop(
        "shape_fault"
    )


def _clear_valid_line_text(validated: DataFrame) -> DataFrame:
    return validated.withColumn(
        "line_text", F.when(F.isnotnull("fault"), F.col("line_text"))
    )


def _split(line: Column) -> Column:
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
