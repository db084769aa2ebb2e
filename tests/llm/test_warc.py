"""Round-trip tests for the archive and WARC files. All pages are synthetic."""

import base64
import hashlib
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from roadstead.llm import archive, queries, warc
from roadstead.sources.tables import literal_table
from tests.comparison import assert_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
RECORDS_SCHEMA = "header BINARY, payload BINARY"

EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>same 🚢</p>"),
    (9, "http://b.example/\r\nWARC-Type: forged", "<p>same 🚢</p>"),
    (None, "http://c.example/", "<p>same 🚢</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://d.example/é", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (5, "http://e.example/", "long " * 600_000),
]


def expected_index(pages, min_revisit_bytes=0):
    response_texts = set()
    for page_id, _, html in pages:
        text = html or ""
        payload = text.encode()
        response_id = max(
            n
            for n, _, other_html in pages
            if n is not None and (other_html or "") == text
        )
        is_revisit = (page_id != response_id or text in response_texts) and len(
            payload
        ) >= min_revisit_bytes
        if not is_revisit:
            response_texts.add(text)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", response_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_reference


def make_resource_record(payload: bytes) -> tuple[bytes, bytes]:
    header = (
        b"WARC/1.0\r\nwarc-type:resource \xff\r\ncontent-length:  %d\r\n\r\n"
        % len(payload)
    )
    return header, payload


def test_duplicate_rows_get_unique_record_ids(spark, tmp_path, small_hot_keys):
    pages = [(7, "http://a.example/", "again")] * 30 + [
        (7, "http://b.example/", "again")
    ]
    warc.archive_pages(literal_table(spark, pages, PAGES_SCHEMA), f"{tmp_path}/archive")
    records_df = archive.read_archive(spark, f"{tmp_path}/archive")
    assert records_df.select(
        warc.header_field("WARC-Record-ID")
    ).distinct().count() == len(pages)
    assert_rows(warc.index_pages(records_df), expected_index(pages))


def test_writes_one_gzip_member_per_record_at_any_size(spark, tmp_path):
    rows = [
        make_resource_record(b""),
        make_resource_record(b"\0" * 2**24),
        make_resource_record(b"last\0"),
    ]
    records_df = literal_table(spark, [*rows, (None, b"no header")], RECORDS_SCHEMA)
    warc.write_warc_files(records_df.coalesce(1), f"{tmp_path}/files")
    (file,) = (tmp_path / "files").glob("part-*")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == [
        b"".join([*row, b"\r\n\r\n"]) for row in rows
    ]
    assert warc.read_warc_files(spark, str(file)).collect() == rows


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        b"".join(make_resource_record(b"cut off here"))[:-3]
    )
    with pytest.raises(PySparkException, match="broken WARC record"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_skewed_payloads_round_trip_with_salting(spark, tmp_path, small_hot_keys):
    rows = [
        (b"header %d" % n, b"\xff\x00 shared" if n % 3 else b"own %d" % n)
        for n in range(60)
    ]
    rows += [rows[0], (None, b""), (b"no payload", b"")]
    archive.write_archive(
        literal_table(spark, rows, RECORDS_SCHEMA), f"{tmp_path}/archive"
    )
    assert_rows(archive.read_archive(spark, f"{tmp_path}/archive"), rows)


def test_corrupt_payload_raises(spark, tmp_path):
    records_df = literal_table(spark, [make_resource_record(b"sound")], RECORDS_SCHEMA)
    archive.write_archive(records_df, f"{tmp_path}/archive")
    (file,) = (tmp_path / "archive" / "payloads").glob("*.parquet")
    corrupt_table = pq.read_table(file).set_column(
        1, "payload", pa.array([b"damaged on purpose"])
    )
    pq.write_table(corrupt_table, file.with_name(file.name.replace("part-", "copy-")))
    with pytest.raises(PySparkException, match="damaged payload"):
        archive.read_archive(spark, f"{tmp_path}/archive").collect()


def test_payloads_below_min_size_do_not_become_revisits(spark, tmp_path):
    warc.archive_pages(
        literal_table(spark, EDGE_CASE_PAGES[:5], PAGES_SCHEMA),
        f"{tmp_path}/archive",
        17,
    )
    actual_df = warc.index_pages(archive.read_archive(spark, f"{tmp_path}/archive"))
    assert_rows(actual_df, expected_index(EDGE_CASE_PAGES[:5], 17))


def test_empty_input_writes_empty_archive_and_missing_archive_raises(spark, tmp_path):
    warc.archive_pages(literal_table(spark, [], PAGES_SCHEMA), f"{tmp_path}/archive")
    assert (
        warc.index_pages(archive.read_archive(spark, f"{tmp_path}/archive")).collect()
        == []
    )
    with pytest.raises(FileNotFoundError):
        archive.read_archive(spark, str(tmp_path))
