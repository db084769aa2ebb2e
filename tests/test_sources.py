"""Test file readers and writers. All edge-case strings are synthetic."""

import math
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from roadstead import schemas, scratch
from roadstead.plans.publishing import scan_report
from roadstead.sources import files
from roadstead.sources.csv_files import restore_files, scan_ais_csv, scan_by_header
from roadstead.sources.tables import (
    literal_table,
    scan_result_csv,
    sink_csv,
    sink_parquet,
)
from tests.comparison import assert_rows


@pytest.mark.parametrize("lines", ["one line", "two\nlines"])
def test_csv_round_trip_is_lossless(spark, tmp_path, lines):
    texts = [None, "", " padded ", 'a "quoted", text', "back\\slash", lines]
    texts += ["#", "Ø", "null"]
    rows = [
        (text, 0.1 + 0.2, datetime(2024, 3, 10, 2, 30, 0, 123456), True)
        for text in texts
    ]
    rows += [(None, None, None, None), ("x", 5e-324, datetime(1, 1, 1), False)]
    df = literal_table(
        spark, rows, "text STRING, x DOUBLE, time TIMESTAMP_NTZ, flag BOOLEAN"
    )
    assert_rows(sink_csv(df, str(tmp_path / "result")), rows, tolerance=0)


def test_result_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "scores.csv").write_text("final_risk,port_id\n0.5,PORT_A\n")
    with pytest.raises(Exception, match="header"):
        scan_result_csv(spark, str(tmp_path), schemas.RISK_SCORES).collect()


def test_empty_dataframe_overwrites_unless_skip_empty_is_set(spark, tmp_path):
    path = str(tmp_path / "table")
    sink_parquet(spark.range(3), path)
    assert sink_parquet(spark.range(0), path, skip_empty=True).count() == 3
    assert sink_parquet(spark.range(0), path).count() == 0


def test_ais_csv_columns_are_mapped_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "sog,x\r\n007 ,t,1,2,3,extra\r\n\r\n8,,east,NaN\r\nsog,x\r\n"
    )
    (tmp_path / "ignored.txt").write_text("h\n1,2,3,4,5\n")
    expected = [("007 ", "t", 1.0, 2.0, 3.0), ("8", None, None, math.nan, None)]
    assert_rows(
        scan_ais_csv(spark, f"{tmp_path}/*.csv"), [*expected, ("sog", "x", *[None] * 3)]
    )


def test_ais_csv_keeps_malformed_and_oversized_lines(spark, tmp_path):
    quoted_line = '"2,' + '""' * 10**5 + '",t,"4"' + ",x" * 10**6
    lines = ["", "1,t,1,2,3" + "," * 10**6, "\t", "\x1a", "  ", quoted_line]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    expected = [("1", "t", 1.0, 2.0, 3.0), ("2," + '"' * 10**5, "t", 4.0, None, None)]
    expected += [(line, None, None, None, None) for line in "\t\x1a"]
    assert_rows(scan_ais_csv(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("repeated_headers", [True, False])
def test_only_first_line_is_skipped_when_header_looks_like_data(
    spark, tmp_path, small_splits, repeated_headers
):
    (tmp_path / "a.csv").write_text("1,t,1,2,3\n" * 3000)
    pings = scan_ais_csv(spark, str(tmp_path), repeated_headers)
    assert_rows(pings, [("1", "t", 1.0, 2.0, 3.0)] * 2999)


def test_wide_row_is_mapped_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\n1,2" + "," * 10**6)
    assert_rows(scan_by_header(spark, str(tmp_path), {"a": None}), [("a.csv", "2")])


def test_large_file_is_split_across_partitions(spark, tmp_path, small_splits):
    path = tmp_path / "scores.csv"
    path.write_text(
        "port_id,final_risk\n" + "".join(f"P{n},0.5\n" for n in range(3000))
    )
    scores = scan_result_csv(spark, str(path), schemas.RISK_SCORES)
    for df in (scores, scan_ais_csv(spark, str(path))):
        partition_sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert len(partition_sizes) > 4
        assert sum(partition_sizes) == 3000
    report = scan_report(spark, str(path), "csv").select("feed_id", "port_id")
    assert_rows(report, [(n + 1, f"P{n}") for n in range(3000)])


def test_multiline_csv_format_preserves_newlines_in_external_reports(spark, tmp_path):
    (tmp_path / "report.csv").write_text('port_id,time\n"two\nlines",2024-01-01\n')
    report = scan_report(spark, str(tmp_path), "multiline-csv")
    assert_rows(
        report.select("port_id", "time"), [("two\nlines", datetime(2024, 1, 1))]
    )


def test_file_not_found_error_names_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="position report files"):
        scan_ais_csv(spark, f"{tmp_path}/*.csv")


def test_each_restored_part_file_starts_with_header(spark, tmp_path):
    lines = [("big.csv", 9, "id")] + [
        ("big.csv", line_no, str(line_no)) for line_no in range(10, 45)
    ]
    df = literal_table(spark, lines[::-1], schemas.FILE_LINES)
    restored_dir = restore_files(df, str(tmp_path / "restored"), lines_per_part=10)
    parts = [path.read_text().split() for path in tmp_path.rglob("part-*")]
    assert [part[0] for part in parts] == ["id"] * 5
    expected = [("big.csv", str(line_no)) for line_no in range(10, 45)]
    assert_rows(scan_by_header(spark, restored_dir, {"id": None}), expected)
    assert scan_ais_csv(spark, restored_dir).count() == 35


def test_columns_are_mapped_by_per_file_header_across_splits(spark, tmp_path):
    long_csv = "\N{BYTE ORDER MARK}b,a\n" + "".join(f"{n},x\n" for n in range(3000))
    (tmp_path / "long one+.csv").write_text(long_csv)
    (tmp_path / "short.csv").write_text('"no, te",a\n"1,2",\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        actual = scan_by_header(
            spark, str(tmp_path), {"a": "none", "b": "none"}
        ).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [("long one+.csv", "x", str(n)) for n in range(3000)]
    assert_rows(actual, [*expected, ("short.csv", None, "none")])


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.publish_text(spark, f"{tmp_path}/note", "først")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{tmp_path}/note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "først"


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "value", ["repeat('x', 1000)", "array_repeat(struct(space(100)), 10)"]
)
def test_lookup_table_is_broadcast_only_below_size_limit(spark, capsys, value):
    lookup_df = spark.range(100).selectExpr("id", f"{value} AS name")
    for limit, expect_broadcast in ((200_000, True), (50_000, False)):
        spark.range(10).join(
            scratch.prepare_lookup_table(lookup_df, limit), "id"
        ).explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_broadcast


def make_stub_session(master, configured_dir=None, current_dir=None):
    """Return a stub session for `get_scratch_dir` and a list of checkpoint dirs set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: current_dir,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(
            conf={"spark.checkpoint.dir": configured_dir}, sparkContext=context
        ),
        checkpoint_dirs,
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session, _ = make_stub_session(master)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(session)


@pytest.mark.parametrize(
    ("in_use", "is_changed"),
    [(None, True), ("file:/tmp/1", True), ("hdfs://a/shared/1", False)],
)
def test_checkpoint_dir_follows_config(in_use, is_changed):
    session, checkpoint_dirs = make_stub_session("yarn", "hdfs:///shared/", in_use)
    assert scratch.get_scratch_dir(session) == "hdfs:///shared"
    assert checkpoint_dirs == ["hdfs:///shared"] * is_changed


def test_local_mode_sets_default_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session("local[2]")
    assert [scratch.get_scratch_dir(session)] == checkpoint_dirs
