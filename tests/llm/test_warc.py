"""Test the WARC file format, the record index, and lossless round trips through range reads."""

import gzip
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text, run_sql, table
from tillwise.llm.definitions import WARC_ROUND_TRIP_SQL
from tillwise.llm.queries import warc_round_trip
from tillwise.llm.warc import RecordSpan, coalesce_spans, read_records, write_archive

MAX_SIZE_PAYLOAD = "é" * 500
# Synthetic payload that mimics the boundary between two WARC records.
RECORD_INJECTION_PAYLOAD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\x00"
)
# Each case is (page id, URL, HTML, expected record type, expected referenced page id).
CASES = [
    (1, "https://example.invalid/a", MAX_SIZE_PAYLOAD, "revisit", 7),
    (7, "https://example.invalid/ü b", MAX_SIZE_PAYLOAD, "response", None),
    (7, "https://example.invalid/ü b", MAX_SIZE_PAYLOAD, "response", None),
    (None, None, MAX_SIZE_PAYLOAD, "revisit", 7),
    (2, "https://example.invalid/\r\nWARC-Type: revisit", "x" * 999, "response", None),
    (3, "", "x" * 999, "response", None),
    (4, "https://example.invalid/a", None, "response", None),
    (5, "https://example.invalid/a", "", "response", None),
    (0, "https://example.invalid/c", RECORD_INJECTION_PAYLOAD, "response", None),
    (
        -6,
        "https://example.invalid/d",
        generate_text(random.Random(0), 400_000),
        "response",
        None,
    ),
    *[
        (page_id, "https://example.invalid/e", "hot " * 300, "revisit", 60)
        for page_id in range(20, 60)
    ],
    (60, "https://example.invalid/e", "hot " * 300, "response", None),
]


def pages(spark, cases):
    return table(
        spark, [case[:3] for case in cases], "page_id long, url string, html string"
    )


def build_expected_records(cases):
    return [
        (page_id, url, kind, refers_to, (html or "").encode())
        for page_id, url, html, kind, refers_to in cases
    ]


def test_warc_round_trip_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        warc_round_trip(spark, sample_dir),
        run_sql(sample_dir, "pages", WARC_ROUND_TRIP_SQL),
    )


@pytest.mark.parametrize("large", [False, True])
def test_edge_case_pages_round_trip_exactly(spark, request, tmp_path, large):
    if large:
        request.getfixturevalue("as_if_large")
    archive_dir = str(tmp_path / "an archive")
    index_df = write_archive(pages(spark, CASES), archive_dir, file_bytes=3000)
    assert index_df.select("file").distinct().count() > 3
    assert_same_rows(read_records(index_df, archive_dir), build_expected_records(CASES))


def test_files_are_standard_warc_and_index_offsets_match_records(spark, tmp_path):
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    index_df = write_archive(
        pages(spark, CASES[:2]).coalesce(1), str(tmp_path), captured_at=captured_at
    )
    (path,) = tmp_path.glob("*.warc.gz")
    remaining = gzip.decompress(path.read_bytes())
    records = []
    while remaining:
        header = remaining[: remaining.index(b"\r\n\r\n") + 4]
        end = (
            len(header)
            + int(re.search(rb"\r\nContent-Length: (\d+)\r\n", header)[1])
            + 4
        )
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-06T07:08:09Z\r\n" in header
        )
        records.append(remaining[:end])
        remaining = remaining[end:]
    entries = index_df.orderBy("offset").collect()
    gzip_members = [
        path.read_bytes()[entry.offset : entry.offset + entry.length]
        for entry in entries
    ]
    assert list(map(gzip.decompress, gzip_members)) == records[1:]
    warcinfo, revisit, response = records
    assert b"WARC-Type: warcinfo" in warcinfo and response.endswith(
        MAX_SIZE_PAYLOAD.encode() + b"\r\n\r\n"
    )
    assert (
        f"WARC-Refers-To: {entries[1].record_id}".encode() in revisit
        and "é".encode() not in revisit
    )


def test_reads_only_selected_records_and_referenced_responses(spark, tmp_path):
    index_df = write_archive(pages(spark, CASES[:9]).coalesce(1), str(tmp_path))
    corrupted_entry = index_df.filter("page_id = 2").first()
    with open(tmp_path / corrupted_entry.file, "r+b") as file:
        file.seek(corrupted_entry.offset + 20)
        file.write(bytes(corrupted_entry.length - 20))
    selected_df = read_records(
        index_df.filter(F.col("page_id").isin(0, 1)), str(tmp_path)
    )
    assert_same_rows(selected_df, build_expected_records([CASES[0], CASES[8]]))
    with pytest.raises(Exception, match="gzip|zlib|EOF"):
        read_records(index_df, str(tmp_path)).collect()


def test_write_archive_is_deterministic_across_reruns(spark, tmp_path):
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    pages_df = pages(spark, CASES[:9])
    first_df, second_df = (
        write_archive(pages_df, str(tmp_path / run), captured_at=captured_at)
        for run in "ab"
    )
    assert_same_rows(first_df, second_df)


def test_spans_are_coalesced_up_to_max_gap():
    spans = [
        RecordSpan("f", 0, 10),
        RecordSpan("f", 10, 5),
        RecordSpan("f", 20, 5),
        RecordSpan("f", 31, 1),
    ]
    assert list(coalesce_spans(spans, 5)) == [spans[:3], spans[3:]]
    assert list(coalesce_spans(spans, 0)) == [spans[:2], spans[2:3], spans[3:]]
    assert list(coalesce_spans([], 5)) == []


def test_empty_input_produces_empty_archive(spark, tmp_path):
    index_df = write_archive(pages(spark, []), str(tmp_path))
    assert read_records(index_df, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.warc.gz")
    )
