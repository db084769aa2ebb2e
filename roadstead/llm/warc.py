"""Store pages as WARC 1.1 records in a content-addressed archive, and read and write WARC files.

A record consists of a `header` and a `payload`. The header is every byte before the payload: the
WARC fields and, if the record contains an HTTP message, the HTTP header.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstead.llm import archive
from roadstead.llm.workers import (
    TEXT_SLICE_BYTES,
    Batches,
    map_batches,
    make_scalar_udf,
)
from roadstead.operators.shaping import repeat_rows_with_index, salted_join
from roadstead.scratch import checkpoint_to_parquet

_CRLF = "\r\n"
_BLANK_LINE = _CRLF * 2

# The standard WARC profile for revisit records with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, the format used by WARC tools."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = [
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in (1, 11, 21, 31)
        ]
        return F.concat(*[F.lpad(chunk, 8, "0") for chunk in chunks])

    base32_digest = F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]
    return F.translate(
        base32_digest,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def header_field(name: str) -> Column:
    """Extract a WARC field from the `header` column, or null if the field is missing."""
    fields = F.substring_index(F.col("header").cast("string"), _BLANK_LINE, 1)
    return F.nullif(
        F.regexp_extract(fields, rf"\r\n(?i:\Q{name}\E):[ \t]*([^\r]*)", 1), F.lit("")
    )


def _record_id(*key_cols: str) -> Column:
    """Build a deterministic version 8 UUID from `key_cols`."""
    hex_digest = F.sha2(F.to_json(F.struct(*key_cols)), 256)
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _escape_target_uri(url: Column) -> Column:
    """Percent-encode whitespace in the URL to prevent header injection."""
    for char in "\r\n\t ":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header as the start line, the non-null fields and a terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    ]
    return F.concat(F.concat_ws(_CRLF, F.lit(start_line), *lines), F.lit(_BLANK_LINE))


def _page_header(is_revisit: Column, warc_date: str) -> Column:
    payload_size = F.col("payload_bytes")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_size},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_target_uri(F.col("url")),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("response_id")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(payload_size),
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header).cast("binary")


def _build_record_metadata(pages: DataFrame, payload: Column) -> DataFrame:
    """Build header metadata per row, with a `record_id` that is unique even for duplicate rows."""
    page_counts = checkpoint_to_parquet(
        pages.groupBy(
            "page_id",
            "url",
            archive.content_address(payload).alias("address"),
            F.length(payload).cast("bigint").alias("payload_bytes"),
            payload_digest(payload).alias("payload_digest"),
        ).agg(F.count("*").alias("copy"))
    )
    metadata = page_counts.filter("copy = 1").union(
        repeat_rows_with_index(page_counts.filter("copy > 1"), "copy")
    )
    return metadata.withColumn(
        "record_id", _record_id("page_id", "url", "address", "copy")
    )


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a new archive with a record for each row of `pages` (`page_id`, `url`, `html`).

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes the response record and the rest become revisit records. Null ids sort lowest, and
    ties go to the largest record id. Duplicate rows each get their own record. A null html becomes
    an empty payload, and a null url becomes `about:blank`. Records are timestamped with
    `captured_at`, which defaults to the current time.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    metadata = _build_record_metadata(pages, payload).withColumn(
        "content", F.struct("address")
    )
    responses = metadata.groupBy("content").agg(
        F.max(F.struct("page_id", "record_id"))["record_id"].alias("response_id"),
        F.count("*").alias("copies"),
    )
    duplicate_payloads = checkpoint_to_parquet(responses.filter("copies > 1"))
    records = salted_join(
        metadata, duplicate_payloads, ["content"], "left", size="copies"
    )
    is_revisit = F.expr("nvl(response_id != record_id, false)")
    is_revisit &= F.col("payload_bytes") >= min_revisit_bytes
    warc_date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    headers = records.select(
        _page_header(is_revisit, warc_date).alias("header"),
        F.when(~is_revisit, F.col("address")).alias("address"),
    )
    archive.store(headers, pages.select(payload.alias("payload")), output_dir)


def index_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` per response or revisit.

    Size and digest are computed from the payload. A revisit inherits them from the response it
    `refers_to`, or gets nulls if that response is not in `records`.
    """
    record_type = header_field("WARC-Type")
    metadata = checkpoint_to_parquet(
        records.select(
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("response_id"),
            header_field("WARC-Page-ID").try_cast("bigint").alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            payload_digest(F.col("payload")).alias("payload_digest"),
            record_type.alias("record_type"),
        )
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    responses = metadata.filter("record_type = 'response'")
    revisits = metadata.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    targets = responses.selectExpr(
        "record_id AS response_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    resolved = salted_join(revisits, targets.distinct(), ["response_id"], "left")
    return responses.select(*columns).unionByName(
        resolved.select(*columns, "refers_to"), allowMissingColumns=True
    )


def _to_gzip_member(record: bytes) -> bytes:
    """Compress a record as a gzip member, omitting the trailing zero byte.

    The writer restores that byte as the line separator. A member ends with its uncompressed size,
    whose last byte is zero below 16 MiB. Larger records are followed by an empty member so that
    the output still ends in zero.
    """
    member = gzip.compress(record + _BLANK_LINE.encode(), compresslevel=6, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_warc_files(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write `records` to a new directory, one WARC file per partition, with Spark's file names.

    With `gzip`, each record is compressed separately, as the standard recommends, so that a reader
    can start at any record. With `none`, the files are uncompressed. Rows with a null header are
    skipped.
    """
    record_bytes = F.concat("header", F.coalesce("payload", F.lit(b"")))
    if compression == "gzip":
        line = make_scalar_udf(records.sparkSession, _to_gzip_member, "BINARY")(
            record_bytes
        )
        line_sep = "\0"
    elif compression == "none":
        line, line_sep = record_bytes, _BLANK_LINE
    else:
        raise ValueError(f"compression is 'gzip' or 'none', not {compression!r}")
    valid_records = records.filter("header IS NOT NULL")
    valid_records.select(line.cast("string")).write.text(
        output_dir, compression="none", lineSep=line_sep
    )


def _split_records(path: str, content: bytes) -> Iterator[tuple[bytes, bytes]]:
    blank_line = _BLANK_LINE.encode()
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while fields := stream.readline():
        while not fields.endswith(blank_line) and (line := stream.readline()):
            fields += line
        length = (
            _CONTENT_LENGTH_PATTERN.search(fields)
            if fields.startswith(b"WARC/")
            else None
        )
        block = stream.read(int(length[1])) if length else b""
        if not length or stream.read(len(blank_line)) != blank_line:
            raise ValueError(
                f"{path} has a broken WARC record before byte {stream.tell()}"
            )
        http_end = (
            block.find(blank_line) if _HTTP_CONTENT_TYPE_PATTERN.search(fields) else -1
        )
        payload_start = http_end + len(blank_line) if http_end >= 0 else 0
        yield fields + block[:payload_start], block[payload_start:]


def _parse_file_batches(batches: Batches) -> Batches:
    struct_type = pa.struct({"header": pa.binary(), "payload": pa.binary()})
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for record in _split_records(path.as_py(), content.as_py()):
                records.append(record)
                buffered_bytes += sum(map(len, record))
                if buffered_bytes >= TEXT_SLICE_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(records, struct_type)
                    )
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(records, struct_type))


def read_warc_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read records from uncompressed or gzipped WARC files. Truncated files raise an error.

    Each task holds one raw file (at most 2 GB) in memory and decompresses it one record at a time.
    """
    files_df = spark.read.format("binaryFile").load(pattern).select("path", "content")
    return map_batches(files_df, _parse_file_batches, "header BINARY, payload BINARY")
