"""File-level change detection for incremental reads of raw tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.checks import check
from tillwise.shop import Shop
from tillwise.sources.schemas import Source
from tillwise.sources.stored import StoredTable
from tillwise.sources.tables import read_source

_BYTES_PER_ROW = 32

# Maps each file path of a table to its size and modification time.
FileListing = dict[str, list]


@dataclass(frozen=True)
class InputFiles:
    """A snapshot of a source table's file listing. A DataFrame source is treated as a single file."""

    shop: Shop
    source: Source
    listing: FileListing

    @classmethod
    def of(cls, shop: Shop, source: Source) -> "InputFiles":
        location = shop.location(source)
        if isinstance(location, DataFrame):
            checksum = F.sum(F.xxhash64(*source.columns).cast("decimal(38,0)")).cast(
                "string"
            )
            file_stats = location.agg(
                F.lit(source.name), F.count("*") * _BYTES_PER_ROW, checksum
            )
        else:
            files = shop.spark.read.load(
                location, "binaryFile", recursiveFileLookup=True
            )
            file_stats = files.select(
                "path", "length", F.unix_millis("modificationTime")
            )
        return cls(shop, source, {path: stats for path, *stats in file_stats.collect()})

    def new_since(self, target: StoredTable) -> list[str]:
        """Return the paths not yet recorded in the target table's ``files`` metadata.

        Raises if a previously ingested file was modified or deleted.
        """
        ingested = target.version().notes.get("files", {})
        modified = next(
            (
                path
                for path, stats in ingested.items()
                if self.listing.get(path) != stats
            ),
            None,
        )
        check(
            not modified,
            f"{modified} changed after {target.path} took it; rows would be lost or count twice",
        )
        return sorted(self.listing.keys() - ingested.keys())

    def bytes_in(self, paths: list[str]) -> int:
        return sum(self.listing[path][0] for path in paths)

    def read(self, paths: list[str]) -> DataFrame:
        """Read one or more of the listed files."""
        if len(paths) == len(self.listing):
            return self.shop.raw(self.source)
        return read_source(
            self.shop.spark,
            self.shop.location(self.source),
            self.source,
            only_files=paths,
        )
