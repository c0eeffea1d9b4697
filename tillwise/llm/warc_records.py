"""Serialization of WARC 1.1 records (ISO 28500). Each record is compressed separately to allow random access."""

import base64
import gzip
import string
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

WARC_VERSION = "WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    fields: dict[str, str]
    payload: bytes


def pack_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a single gzip member, omitting fields whose value is ``None``."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [
        WARC_VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return gzip.compress(record, compression_level, mtime=0)


def unpack_record(gzip_member: bytes) -> Record:
    """Parse a gzipped record containing an HTTP response into its WARC header fields and the response body."""
    header, _, remainder = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    content_length = int(fields["Content-Length"])
    if version != WARC_VERSION or remainder[content_length:] != _BLANK_LINE:
        raise ValueError("the bytes are not one whole WARC record")
    return Record(fields, remainder[:content_length].partition(_BLANK_LINE)[2])


def build_http_header(payload_bytes: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response for an HTML page."""
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {payload_bytes}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def encode_target_uri(url: str | None) -> str:
    """Format a URL as a header value, percent-encoding line breaks and other characters invalid in a URI."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def format_sha1_digest(sha1_hex: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()
