"""Read web archives (WARC, ISO 28500) into a DataFrame with one row per record."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtally.functions.times import from_iso_text
from railtally.llm.text import BATCH_BYTES

HEADERS_SCHEMA = "array<struct<name string, value string>>"

_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEAD_RE = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\n]*(.*?)(?:\n\r?\n|\Z)", re.DOTALL)
_FOLDED_LINE_RE = re.compile(r"\r?\n[ \t]+")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC records under `path`. Each file is loaded whole by one task and must be under 2 GB."""
    return parse_archives(spark.read.format("binaryFile").load(path))


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse WARC records from the binary `content` column, which may be gzip-compressed.

    Each record has `record_id`, `record_type`, `target_uri`, `warc_date`, `profile` and
    `is_truncated`. If its block is an HTTP response, it also has `status` and `headers`, and
    `payload` is the response body; otherwise `payload` is the whole block. Missing fields are null.
    Bytes between records and records without a valid Content-Length are skipped. A corrupt archive
    yields the records that precede the corruption.
    """
    schema = StructType.fromDDL(
        f"fields {HEADERS_SCHEMA}, is_cut boolean, status int, headers {HEADERS_SCHEMA}, payload binary"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for fields, block, is_truncated in _records(content.as_py() or b""):
                rows.append((fields, is_truncated, *_parse_http_response(block)))
                buffered_bytes += len(block) + sum(
                    len(name) + len(value) for name, value in fields
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    fields = F.col("fields")
    return (
        archives.select("content")
        .mapInArrow(parse_batches, schema)
        .select(
            header(fields, "warc-record-id").alias("record_id"),
            F.lower(header(fields, "warc-type")).alias("record_type"),
            F.btrim(header(fields, "warc-target-uri"), F.lit("<>")).alias("target_uri"),
            from_iso_text(header(fields, "warc-date")).alias("warc_date"),
            header(fields, "warc-profile").alias("profile"),
            (F.col("is_cut") | header(fields, "warc-truncated").isNotNull()).alias(
                "is_truncated"
            ),
            "status",
            "headers",
            "payload",
        )
    )


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching `name` case-insensitively. `name` must be lowercase."""
    return F.get(F.filter(headers, lambda entry: F.lower(entry["name"]) == name), 0)[
        "value"
    ]


def _records(content: bytes) -> Iterator[tuple[list[tuple[str, str]], bytes, bool]]:
    """Yield each record's header fields, its block, and whether the block is shorter than its Content-Length."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                fields = _parse_headers(
                    b"\n".join(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
                )
                content_length = next(
                    (
                        value
                        for name, value in fields
                        if name.lower() == "content-length"
                    ),
                    "",
                )
                if content_length.isdecimal() and len(content_length) <= 10:
                    block = stream.read(int(content_length))
                    yield fields, block, len(block) < int(content_length)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return


def _parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    unfolded = _FOLDED_LINE_RE.sub(" ", raw_headers.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return [(name.strip(), value.strip()) for name, colon, value in parts if colon]


def _parse_http_response(
    block: bytes,
) -> tuple[int | None, list[tuple[str, str]], bytes]:
    match = _HTTP_HEAD_RE.match(block)
    return (
        (int(match[1]), _parse_headers(match[2]), block[match.end() :])
        if match
        else (None, [], block)
    )
