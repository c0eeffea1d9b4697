"""Read and write indexed web archives.

The writer produces WARC files and a Parquet index with the file, offset, length, URL and digest of every
record. The reader takes any subset of index rows, sorts them by file and offset, and coalesces nearby records
into a single range read, so no archive is ever scanned.

The index is the source of truth for an archive's contents. A file is renamed to its content-addressed name
only once it is complete, so a retried task either rewrites the same file or leaves an unindexed orphan file.
"""

import hashlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.batches import SLICE_BYTES, slice_batch
from tillwise.llm.documents import text_or_empty
from tillwise.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    Record,
    build_http_header,
    format_sha1_digest,
    pack_record,
    encode_target_uri,
    unpack_record,
)
from tillwise.operators.joins import semi_join, lookup_join
from tillwise.sources import files
from tillwise.sources.workspace import materialize

MIN_REVISIT_BYTES = 1000
MAX_FILE_BYTES = 256 * 1024 * 1024
MAX_RECORDS_PER_FILE = 100_000
# Reading through a gap of this size is cheaper than issuing another request.
MAX_GAP_BYTES = 64 * 1024

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "response_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)

# WARC extension field, ignored by other readers.
_PAGE_ID_HEADER = "Page-ID"
_PAYLOAD_BYTES_PER_FETCH = 16 * 1024 * 1024


class RecordSpan(NamedTuple):
    """The file and byte range of a record."""

    file: str
    offset: int
    length: int


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    file_bytes: int = MAX_FILE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder; return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    stored as a response and the rest as revisits of it. All executors must be able to access the folder
    through PyArrow.

    Null HTML becomes an empty payload, and pages are never truncated. A null URL is written to the record as
    ``about:blank``. Null ids sort first. Duplicate rows each get a record, with the same type and record id.
    Empty input produces an empty index and no WARC files.
    """
    spark = pages.sparkSession
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _WarcWriter(
        files.qualify_path(spark, folder), warc_date, file_bytes, compression_level
    )
    entries = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        writer.write, from_arrow_schema(INDEX_SCHEMA)
    )
    entries.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, with one ``INDEX_SCHEMA`` row per record. ``response_id`` is set only for revisits."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_records(
    index_rows: DataFrame, folder: str, max_gap_bytes: int = MAX_GAP_BYTES
) -> DataFrame:
    """Fetch the records for the given rows of the folder's index, returning ``PAGE_SCHEMA`` rows.

    A revisit resolves to its response's payload, even if that response is not in ``index_rows``, and has the
    response's page id in ``refers_to``. A payload digest mismatch fails the job.
    """
    spark = index_rows.sparkSession
    span = F.struct(*RecordSpan._fields)
    locations = read_index(spark, folder).select(
        F.col("record_id").alias("response_id"), span.alias("response")
    )
    revisits = index_rows.where(F.isnotnull("response_id"))
    resolved = lookup_join(
        revisits,
        materialize(semi_join(locations, revisits, "response_id")),
        "response_id",
    )
    to_fetch = (
        index_rows.where(F.isnull("response_id"))
        .withColumn("response", span)
        .unionByName(resolved)
    )

    # Index rows are much smaller than their records, so Spark must not coalesce the partitions by size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = to_fetch.repartitionByRange(
        num_partitions, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    read_partition = partial(
        _read_batches,
        folder=files.qualify_path(spark, folder),
        max_gap_bytes=max_gap_bytes,
    )
    requests = sorted_rows.select(
        "url", "payload_bytes", span.alias("record"), "response"
    )
    return requests.mapInArrow(read_partition, from_arrow_schema(PAGE_SCHEMA))


def coalesce_spans(
    spans: Iterable[RecordSpan], max_gap_bytes: int
) -> Iterator[list[RecordSpan]]:
    """Group one file's sorted spans into runs with at most ``max_gap_bytes`` between consecutive spans."""
    run = []
    for span in spans:
        if run and span.offset - run[-1].offset - run[-1].length > max_gap_bytes:
            yield run
            run = []
        run.append(span)
    if run:
        yield run


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the records to write. Revisits reference the stored copy by ``response_id`` and ``response_url``."""
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    # SHA-1 is the conventional WARC digest but is vulnerable to collision attacks, so deduplicate on SHA-256.
    hashed = payloads.withColumn("content", F.sha2("payload", 256))
    records = hashed.withColumn(
        "record_id", _record_id(F.to_json(F.struct("page_id", "url", "content")))
    )
    candidates = records.where(F.length("payload") >= min_revisit_bytes)
    payload_groups = candidates.groupBy("content").agg(
        F.count("*").alias("copies"),
        F.max(F.struct("page_id", "record_id", "url")).alias("last"),
    )
    responses = payload_groups.where(F.col("copies") > 1).select(
        "content",
        F.col("last.record_id").alias("response_id"),
        F.col("last.url").alias("response_url"),
    )
    return lookup_join(records, materialize(responses), "content").select(
        "page_id",
        "url",
        "payload",
        "record_id",
        F.nullif("response_id", "record_id").alias("response_id"),
        "response_url",
    )


def _record_id(name: Column) -> Column:
    """Build a deterministic, name-based UUID that is stable when the record is recomputed."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


class _WarcWriter(NamedTuple):
    """Writes a task's records to WARC files of bounded size."""

    folder: str
    date: str
    file_bytes: int
    compression_level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write the rows, yielding each file's index entries once that file is complete."""
        chunks = (
            slice_batch(batch, pc.binary_length(batch["payload"]), SLICE_BYTES)
            for batch in batches
        )
        rows = (
            row for chunk in chain.from_iterable(chunks) for row in chunk.to_pylist()
        )
        while first_row := next(rows, None):
            yield pa.RecordBatch.from_pylist(
                self._write_file(first_row, rows), INDEX_SCHEMA
            )

    def _write_file(
        self, first_row: dict, remaining_rows: Iterator[dict]
    ) -> list[dict]:
        file_system, folder = FileSystem.from_uri(self.folder)
        file_system.create_dir(folder)
        temp_path = f"{folder}/{uuid4().hex}.open"
        content_hash = hashlib.sha1()
        entries = []
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as file:
            offset = file.write(self._file_info(first_row["record_id"]))
            for row in chain([first_row], remaining_rows):
                entry = self._describe(row)
                gzip_member = self._pack(entry, row)
                entries.append({**entry, "offset": offset, "length": len(gzip_member)})
                content_hash.update(gzip_member)
                offset += file.write(gzip_member)
                if offset >= self.file_bytes or len(entries) == MAX_RECORDS_PER_FILE:
                    break
        file_name = f"{content_hash.hexdigest()}.warc.gz"
        file_system.move(temp_path, f"{folder}/{file_name}")
        return [{**entry, "file": file_name} for entry in entries]

    def _file_info(self, first_record_id: str) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, first_record_id).urn}>",
            "WARC-Date": self.date,
            "Content-Type": "application/warc-fields",
        }
        block = b"software: tillwise\r\nformat: WARC File Format 1.1\r\n"
        return pack_record(fields, block, self.compression_level)

    @staticmethod
    def _describe(row: dict) -> dict:
        return {
            **{
                name: row[name]
                for name in ("page_id", "url", "record_id", "response_id")
            },
            "record_type": "revisit" if row["response_id"] else "response",
            "payload_bytes": len(row["payload"]),
            "payload_digest": hashlib.sha1(row["payload"]).hexdigest(),
        }

    def _pack(self, entry: dict, row: dict) -> bytes:
        fields = {
            "WARC-Type": entry["record_type"],
            "WARC-Record-ID": entry["record_id"],
            "WARC-Date": self.date,
            "WARC-Target-URI": encode_target_uri(entry["url"]),
            "WARC-Payload-Digest": format_sha1_digest(entry["payload_digest"]),
            _PAGE_ID_HEADER: entry["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        block = build_http_header(entry["payload_bytes"])
        if entry["response_id"]:
            fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
            fields["WARC-Refers-To"] = entry["response_id"]
            fields["WARC-Refers-To-Target-URI"] = encode_target_uri(row["response_url"])
            fields["WARC-Refers-To-Date"] = self.date
        else:
            block += row["payload"]
        return pack_record(fields, block, self.compression_level)


def _read_batches(
    batches: Iterator[pa.RecordBatch], folder: str, max_gap_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_batch(
            batch, batch["payload_bytes"], _PAYLOAD_BYTES_PER_FETCH
        ):
            spans = [RecordSpan(**span) for span in chunk["record"].to_pylist()]
            response_spans = [
                RecordSpan(**span) for span in chunk["response"].to_pylist()
            ]
            records = dict(
                _fetch_records({*spans, *response_spans}, folder, max_gap_bytes)
            )
            pages = map(
                _build_page_row,
                chunk["url"].to_pylist(),
                map(records.get, spans),
                map(records.get, response_spans),
            )
            yield pa.RecordBatch.from_pylist(list(pages), PAGE_SCHEMA)


def _fetch_records(
    spans: set[RecordSpan], folder: str, max_gap_bytes: int
) -> Iterator[tuple[RecordSpan, Record]]:
    file_system, path = FileSystem.from_uri(folder)
    for file_name, file_spans in groupby(sorted(spans), attrgetter("file")):
        with file_system.open_input_file(f"{path}/{file_name}") as file:
            for run in coalesce_spans(file_spans, max_gap_bytes):
                start = run[0].offset
                buffer = file.read_at(run[-1].offset + run[-1].length - start, start)
                for span in run:
                    buffer_offset = span.offset - start
                    yield span, unpack_record(
                        buffer[buffer_offset : buffer_offset + span.length]
                    )


def _build_page_row(url: str | None, record: Record, response: Record) -> dict:
    if record.fields["WARC-Payload-Digest"] != format_sha1_digest(
        hashlib.sha1(response.payload).hexdigest()
    ):
        raise ValueError(
            f"the payload of {record.fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": _parse_page_id(record),
        "url": url,
        "record_type": record.fields["WARC-Type"],
        "refers_to": (
            _parse_page_id(response) if "WARC-Refers-To" in record.fields else None
        ),
        "payload": response.payload,
    }


def _parse_page_id(record: Record) -> int | None:
    return (
        int(record.fields[_PAGE_ID_HEADER])
        if _PAGE_ID_HEADER in record.fields
        else None
    )
