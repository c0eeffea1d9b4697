"""Versioned Parquet tables with atomic commits, safe reruns and partition-level updates."""

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.sources import files

FOLDERS_PER_MERGE = 8

# Maps each partition to its directories, oldest first, and each directory to the number of writes it contains.
TableParts = dict[str, dict[str, int]]
LayoutTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its partitions (``parts``), last ``written`` directory and job metadata (``notes``)."""

    number: int = -1
    schema: dict | None = None
    parts: TableParts = field(default_factory=dict)
    written: str | None = None
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with a small manifest per numbered version that lists its data directories.

    Each write goes to a new directory and becomes visible once its manifest is committed. Interrupted writes
    are never read, readers of the previous version are unaffected, and a table can be overwritten from its own
    data. Nothing is deleted. ``split_by`` names a non-null date or numeric partition column; without it, the
    table has a single partition. With a ``schema`` (as DDL), a table that was never written reads as empty.

    Writes with an explicit ``version`` are idempotent: an existing version is left unchanged. ``notes`` are
    metadata committed with a write and carried forward to later versions.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    split_by: str | None = None

    def version(self, before: int | None = None) -> TableVersion:
        """Return the latest version, or the latest below ``before``. The latter avoids a directory listing."""
        if before is None:
            manifests = reversed(files.find(self.spark, self.path, "_versions/*.json"))
        else:
            candidates = map(self._record, reversed(range(before)))
            manifests = (
                manifest
                for manifest in candidates
                if files.exists(self.spark, manifest)
            )
        latest = next(manifests, None)
        return (
            TableVersion(**json.loads(files.read_text(self.spark, latest)))
            if latest
            else TableVersion()
        )

    def exists(self) -> bool:
        return self.version().number >= 0

    def read(
        self, before: int | None = None, parts: Collection[object] | None = None
    ) -> DataFrame:
        """Read the latest version, or the latest below ``before``, pruning to ``parts`` before listing files."""
        version = self.version(before)
        if version.schema is None and self.schema is None:
            raise FileNotFoundError(f"{self.path} holds no complete version")
        partition_names = (
            version.parts if parts is None else sorted({str(part) for part in parts})
        )
        folders = [
            folder for name in partition_names for folder in version.parts.get(name, ())
        ]
        return self._scan(folders, version.schema)

    def read_or_write(self, build_rows: Callable[[], DataFrame]) -> DataFrame:
        """Read the latest version, initializing the table from ``build_rows`` if it does not exist."""
        return self.read() if self.exists() else self.write(build_rows())

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        parts: Collection[object] | None = None,
        **notes,
    ) -> DataFrame:
        """Overwrite the table, or only the partitions in ``parts``, and return all written rows."""

        def overwrite_partitions(existing: TableParts, added: TableParts) -> TableParts:
            if parts is None:
                return added
            partition_names = {str(part) for part in parts}
            unchanged = {
                name: folders
                for name, folders in existing.items()
                if name not in partition_names
            }
            return unchanged | {
                name: folders
                for name, folders in added.items()
                if name in partition_names
            }

        return self._store(rows, version, overwrite_partitions, notes)

    def append(
        self,
        rows: DataFrame,
        version: int | None = None,
        arrange: LayoutTransform = lambda rows: rows,
        **notes,
    ) -> DataFrame:
        """Append the rows, using ``arrange`` to control the file layout, and return the written rows.

        A partition's directories are compacted whenever ``FOLDERS_PER_MERGE`` of them have the same write count.
        The number of directories to read and the write amplification grow only logarithmically with the writes.
        """

        def append_and_compact(existing: TableParts, added: TableParts) -> TableParts:
            parts = existing | {
                name: existing.get(name, {}) | folders
                for name, folders in added.items()
            }
            while to_compact := {
                name: folders
                for name in added
                if (folders := _select_dirs_to_compact(parts[name]))
            }:
                old_folders = [
                    folder for folders in to_compact.values() for folder in folders
                ]
                compacted_folder = self._write_folder(
                    arrange(self._scan(old_folders, rows.schema.jsonValue()))
                )
                for name, folder in self._parts_in(compacted_folder).items():
                    parts[name][folder] = sum(
                        parts[name].pop(old_folder) for old_folder in to_compact[name]
                    )
            return parts

        return self._store(arrange(rows), version, append_and_compact, notes)

    def note(self, **notes) -> None:
        """Commit a metadata-only version with the given ``notes``."""
        current = self.version()
        self._commit(
            replace(current, number=current.number + 1, notes=current.notes | notes)
        )

    def _store(
        self,
        rows: DataFrame,
        number: int | None,
        combine: Callable[[TableParts, TableParts], TableParts],
        notes: dict,
    ) -> DataFrame:
        version = self.version(None if number is None else number + 1)
        if version.number != number:
            folder = self._write_folder(rows)
            parts = combine(
                version.parts,
                {name: {path: 1} for name, path in self._parts_in(folder).items()},
            )
            number = version.number + 1 if number is None else number
            version = TableVersion(
                number, rows.schema.jsonValue(), parts, folder, version.notes | notes
            )
            self._commit(version)
        return self._scan([version.written], version.schema)

    def _write_folder(self, rows: DataFrame) -> str:
        folder = f"write=w{uuid4().hex[:16]}"
        rows.write.parquet(f"{self.path}/{folder}", partitionBy=self.split_by)
        return folder

    def _parts_in(self, folder: str) -> dict[str, str]:
        if self.split_by is None:
            return {"": folder}
        paths = files.find(self.spark, f"{self.path}/{folder}", f"{self.split_by}=*")
        partition_names = [path.rpartition("=")[2] for path in paths]
        return {name: f"{folder}/{self.split_by}={name}" for name in partition_names}

    def _commit(self, version: TableVersion) -> None:
        files.write_text(
            self.spark, self._record(version.number), json.dumps(asdict(version))
        )

    def _record(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _scan(self, folders: list[str], written_schema: dict | None) -> DataFrame:
        schema = (
            StructType.fromDDL(self.schema)
            if self.schema
            else StructType.fromJson(written_schema)
        )
        if not folders:
            return (
                self.spark.range(1)
                .select(
                    *[
                        F.lit(None).cast(column.dataType).alias(column.name)
                        for column in schema
                    ]
                )
                .limit(0)
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).select(
            schema.fieldNames()
        )


def _select_dirs_to_compact(write_counts: dict[str, int]) -> list[str]:
    latest = list(write_counts)[-FOLDERS_PER_MERGE:]
    should_compact = (
        len(latest) == FOLDERS_PER_MERGE
        and len({write_counts[folder] for folder in latest}) == 1
    )
    return latest if should_compact else []
