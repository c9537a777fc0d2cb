"""Column expressions for the WARC 1.1 record format (ISO 28500), and I/O for standard WARC files.

A record consists of a head, a payload and a blank line. The head is the WARC header, followed by the
HTTP header if the record contains an HTTP message.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    expr,
    least,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)

from pledgecast.llm.batches import SLICE_BYTES, Batches, map_batches

LINE_END = "\r\n"
BLANK_LINE = 2 * LINE_END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets of Spark's `conv` and RFC 4648, respectively.
_RADIX_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\nContent-Length:[ \t]*([0-9]+)", re.IGNORECASE
)


def sha1_to_base32(sha1_hex: Column) -> Column:
    """Convert a hexadecimal SHA-1 to the upper-case Base32 encoding used in WARC digests."""
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(concat(*groups), _RADIX_32, _BASE_32)


def make_record_id(*key_columns: Column | str) -> Column:
    """Build a name-based UUID URN, so that record ids are deterministic across runs."""
    digest = sha2(to_json(struct(*key_columns)), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC or HTTP header, omitting null fields and percent-encoding line breaks in values."""

    def format_field(name: str, value: Column | str) -> Column:
        escaped = replace(
            replace(lit(value).cast("string"), lit("\r"), lit("%0D")),
            lit("\n"),
            lit("%0A"),
        )
        return concat(lit(f"{name}: "), escaped)

    return concat_ws(
        LINE_END,
        lit(first_line),
        *(format_field(*field) for field in fields.items()),
        lit(LINE_END),
    )


def extract_warc_header(record: Column) -> Column:
    """Return the WARC header of a binary record as a string."""
    return substring_index(record.cast("string"), BLANK_LINE, 1)


def extract_header_field(header_text: Column, name: str) -> Column:
    """Return the value of a header field, or null if it is missing or empty."""
    return nullif(
        regexp_extract(header_text, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def split_records(records: DataFrame) -> DataFrame:
    """Split each non-null binary `record` into `head, payload`. The inverse of `assemble_record`."""
    record = col("record")
    has_terminator = substring(record, -len(BLANK_LINE), len(BLANK_LINE)) == lit(
        BLANK_LINE.encode()
    )
    size = when(has_terminator, length(record) - len(BLANK_LINE)).otherwise(
        raise_error("a WARC record is cut off")
    )
    is_http = lower(
        extract_header_field(extract_warc_header(record), "Content-Type")
    ).startswith("application/http")
    headers = when(
        is_http, substring_index(record.cast("string"), BLANK_LINE, 2)
    ).otherwise(extract_warc_header(record))
    with_offsets = records.filter(record.isNotNull()).select(
        record,
        size.alias("size"),
        least(octet_length(headers) + len(BLANK_LINE), size).alias("cut"),
    )
    return with_offsets.selectExpr(
        "substring(record, 1, cut) AS head",
        "substring(record, cut + 1, size - cut) AS payload",
    )


def assemble_record(head: Column, payload: Column) -> Column:
    """Concatenate the head, payload and terminator into a binary record."""
    return concat(head, payload, lit(BLANK_LINE.encode()))


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the `record` column to a new directory as standard WARC files, one per partition."""
    without_terminator = expr(
        f"string(substring(record, 1, length(record) - {len(BLANK_LINE)}))"
    )
    records.filter("record IS NOT NULL").select(without_terminator).write.text(
        str(path), compression, lineSep=BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed or gzipped WARC files into a binary `record` column.

    Each task holds one file in memory at a time, as stored. A truncated or non-WARC file fails the read.
    """

    def parse(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            stream = io.BytesIO(content)
            for record in _iter_records(
                gzip.GzipFile(fileobj=stream)
                if content.startswith(_GZIP_MAGIC)
                else stream
            ):
                buffer.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.record_batch({"record": pa.array(buffer, pa.binary())})
                    buffer, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    return map_batches(
        spark.read.format("binaryFile").load(str(path)).select("content"),
        parse,
        "record binary",
    )


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    while line := stream.readline():
        lines = [line]
        while lines[-1] not in (b"", LINE_END.encode()):
            lines.append(stream.readline())
        head = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(head)
        if not head.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC record: {head[:60]!r}")
        body = stream.read(int(length_match[1]) + len(BLANK_LINE))
        if body[int(length_match[1]) :] != BLANK_LINE.encode():
            raise ValueError(f"a WARC record is cut off: {head[:200]!r}")
        yield head + body
