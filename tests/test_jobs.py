"""Test batch job outputs, reruns and handling of invalid input."""

import csv
from datetime import UTC, datetime, timedelta

import pytest

from roadstead import RiskModel
from roadstead.cli import COMMANDS, main
from roadstead.operators.alerts import build_alerts
from roadstead.operators.feed import report_rows
from roadstead.plans import publishing, stages
from roadstead.plans.audit import TableLocation, audit_tables
from roadstead.plans.end_to_end import run_all
from roadstead.queries import ingestion
from roadstead.queries.risk import END_TO_END_RISK_JOB_SQL
from roadstead.sources.dataset import read_table, table_path
from roadstead.sources.tables import literal_table
from roadstead.streaming import replaced_report
from tests import made_up
from tests.comparison import assert_matches_sql, assert_rows

STAGES = [
    "ingest_pings",
    "ingest_weather",
    "fuse_features",
    "score_network",
    "publish_report",
]


def read_csv_rows(directory):
    """Read the rows of all CSV files in `directory`, in filename order."""
    part_files = sorted(directory.glob("*.csv"))
    assert len(part_files) > 1
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


@pytest.mark.parametrize("dataset", ["small_dataset", "awkward_dataset"])
def test_ingestion_keeps_valid_rows_with_single_ingestion_time(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    clean_df = ingestion.ais_ingest_job(spark, dataset_dir)
    pings_df = clean_df.drop("source", "ingestion_time")
    assert_matches_sql(pings_df, dataset_dir, ingestion.VALID_CSV_PINGS_SQL)
    ((source, ingestion_time),) = (
        clean_df.select("source", "ingestion_time").distinct().collect()
    )
    assert source == "AIS"
    assert abs(ingestion_time.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=10
    )


def test_ingestion_rerun_adds_no_rows(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("h\n1,2024-01-01,1,2,3\n1,2024-01-01,1,2,3\n")
    for _ in range(2):
        assert (
            stages.ingest_pings(spark, f"{tmp_path}/*.csv", f"{tmp_path}/clean").count()
            == 2
        )


def test_weather_outage_preserves_existing_table(spark, tmp_path, caplog):
    noon = datetime(2024, 1, 1, 12)
    for batch_name, payload in {
        "fine": '{"wind":{"speed":5}}',
        "outage": '{"message":"quota"}',
    }.items():
        made_up.land_file(
            tmp_path / batch_name, "weather_payloads", [("PORT_A", noon, payload)]
        )
        paths = (f"{tmp_path}/{name}" for name in (batch_name, "weather", "rejects"))
        stored_df = stages.ingest_weather(spark, *paths)
        assert_rows(stored_df, [("PORT_A", 51.5085, -0.1257, noon, 0.25)])
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects")
    assert_rows(
        rejects_df, [("PORT_A", noon, "no_wind", "quota", '{"message":"quota"}')]
    )
    assert "Rejected 1 weather responses" in caplog.text


def test_interrupted_run_resumes_at_first_incomplete_stage(
    spark, tmp_path, awkward_dataset, monkeypatch, unmerged_partitions
):
    started_stages = []
    interrupt_after = ["fuse_features"]

    def make_stage_spy(name, stage):
        def run_stage(*args):
            started_stages.append(name)
            stage(*args)
            if name in interrupt_after:
                raise KeyboardInterrupt

        return run_stage

    for name in STAGES:
        monkeypatch.setattr(stages, name, make_stage_spy(name, getattr(stages, name)))

    def run_pipeline(**options):
        started_stages.clear()
        table_names = ("ais_pings", "weather_payloads", "ports", "routes")
        pings, payloads, ports, routes = (
            table_path(awkward_dataset, name) for name in table_names
        )
        options = {"routes": routes, "source_format": "parquet"} | options
        return run_all(spark, pings, payloads, f"{tmp_path}/run", ports, **options)

    with pytest.raises(KeyboardInterrupt):
        run_pipeline()
    interrupt_after.clear()
    assert_matches_sql(run_pipeline(), awkward_dataset, END_TO_END_RISK_JOB_SQL)
    assert started_stages == STAGES[2:]
    keys = [
        (row["port_id"], row["time"])
        for row in read_csv_rows(tmp_path / "run" / "report")
    ]
    assert keys == sorted(keys)

    run_pipeline()
    assert started_stages == []
    run_pipeline(model=RiskModel(decay=0.5))
    assert started_stages == STAGES[4:]
    made_up.land_file(tmp_path / "routes", "routes", [("PORT_A", "PORT_B")])
    run_pipeline(model=RiskModel(decay=0.5), routes=f"{tmp_path}/routes")
    assert started_stages == STAGES[3:]


@pytest.mark.parametrize("most_files", [3, 8])
def test_export_is_sorted_by_time_across_part_files(
    spark, tmp_path, awkward_dataset, unmerged_partitions, monkeypatch, most_files
):
    monkeypatch.setattr("roadstead.operators.ordering._MOST_RANGES", most_files)
    feed_path = table_path(awkward_dataset, "report_feed")
    publishing.export_in_time_order(spark, feed_path, f"{tmp_path}/export")
    assert [int(row["row_no"]) for row in read_csv_rows(tmp_path / "export")] == list(
        range(1, 401)
    )
    assert len(list(tmp_path.glob("export/*.csv"))) == most_files


def test_dashboard_handles_incomplete_empty_and_missing_reports(
    spark, tmp_path, caplog
):
    def build_dashboard(name):
        report_path = f"{tmp_path}/{name}"
        output_path = f"{tmp_path}/views"
        return publishing.build_dashboard(
            spark, report_path, output_path, source_format="csv"
        )

    header = "port_id,time,total_system_risk,risk_delta\n"
    (tmp_path / "old.csv").write_text(header + "PORT_A,broken,0.9,0.3\n")
    (tmp_path / "empty.csv").write_text(header)
    empty_dashboard_rows = [("count", None, None, 0.0, None, None)]

    status, views_df = build_dashboard("old.csv")
    assert status == "ok"
    assert {row.view_name for row in views_df.collect()} == {
        "count",
        "top",
        "hidden",
        "node",
    }
    assert "no temporal_risk" in caplog.text

    status, views_df = build_dashboard("absent.csv")
    assert status == "missing"
    assert_rows(views_df, empty_dashboard_rows)
    assert spark.read.parquet(f"{tmp_path}/views/top").count() == 1

    (tmp_path / "no_files").mkdir()
    for name in ("empty.csv", "no_files"):
        status, views_df = build_dashboard(name)
        assert status == "empty"
        assert_rows(views_df, empty_dashboard_rows)


def test_dashboard_refreshes_when_report_is_overwritten(spark, tmp_path, monkeypatch):
    report_path = tmp_path / "report.csv"
    output_path = f"{tmp_path}/views"
    follower = replaced_report.ReportFollower(spark, str(report_path), output_path)

    def read_views():
        views_df = replaced_report.read_followed_views(spark, output_path)
        return views_df.filter("view_name != 'node'").select(
            "view_name", "port_id", "value"
        )

    assert follower.refresh() == "missing"
    report_path.write_text(
        "port_id,total_system_risk,temporal_risk\nA,0.9,0.5\nB,0.1,0.5\n"
    )
    assert [follower.refresh(), follower.refresh()] == ["ok", "unchanged"]
    initial_rows = [
        ("count", None, 2.0),
        ("top", "A", 0.9),
        ("trend", "A", 0.5),
        ("trend", "B", 0.5),
    ]
    assert_rows(read_views(), initial_rows)

    def snapshot_then_overwrite(*args):
        snapshot = publishing.report_snapshot(*args)
        report_path.write_text("total_system_risk,port_id\n0.2,B\n")
        return snapshot

    report_path.write_text("port_id\nhalf written")
    with monkeypatch.context() as patch:
        patch.setattr(replaced_report, "report_snapshot", snapshot_then_overwrite)
        assert follower.refresh() == "changing"
    assert_rows(read_views(), initial_rows)
    assert (
        main(["follow-report", str(report_path), output_path, "--looks", "1"], spark)
        == 0
    )
    assert_rows(read_views(), [("count", None, 1.0), ("top", "B", 0.2)])


def test_alerts_use_defaults_for_missing_columns_but_not_nulls(spark):
    report_df = literal_table(
        spark, [("2024-01-01", None)], "time_text STRING, final_status STRING"
    )
    (alert,) = build_alerts(report_rows(report_df), clock="09:00:00").collect()
    assert (
        alert.alert_line
        == "09:00:00   | UNKNOWN    | 0.0000     | nan          | NORMAL"
    )


def test_audit_reports_bad_tables_and_continues(spark, tmp_path):
    spark.range(7).write.parquet(f"{tmp_path}/good")
    (tmp_path / "header").write_text("port_id,final_risk\n")
    # Simulate a corrupt Parquet file.
    (tmp_path / "damaged").write_text("plain text, not Parquet")
    formats = {
        "damaged": "parquet",
        "absent": "parquet",
        "header": "csv",
        "good": "parquet",
    }
    audit_df = audit_tables(
        spark, [TableLocation(n, f"{tmp_path}/{n}", formats[n]) for n in formats]
    )
    expected = [
        ("damaged", "unreadable", None, None, None, True),
        ("absent", "missing", None, None, None, True),
        ("header", "empty", 0, 0, 0, False),
        ("good", "ok", 7, 5, 5, False),
    ]
    findings_df = audit_df.selectExpr(
        *audit_df.columns[:4], "size(preview)", "error IS NOT NULL"
    )
    assert_rows(findings_df, expected)


def test_audit_detects_corrupt_parquet_pages_with_valid_footer(spark, tmp_path):
    df = spark.range(200_000, numPartitions=2).selectExpr("md5(string(id)) AS text")
    df.write.parquet(f"{tmp_path}/t")
    valid_bytes = max(tmp_path.glob("t/*.parquet")).read_bytes()
    # Simulate corrupt data pages, leaving the footer intact.
    (tmp_path / "t" / "z.parquet").write_bytes(
        valid_bytes[:4] + b"\xff" * 50_000 + valid_bytes[50_004:]
    )
    assert spark.read.parquet(f"{tmp_path}/t").count() == 300_000
    assert (
        audit_tables(spark, [TableLocation("t", f"{tmp_path}/t")]).first().status
        == "unreadable"
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"roadstead {command}" in capsys.readouterr().out


def test_command_options_are_passed_to_model(spark, tmp_path, awkward_dataset):
    features, routes = (
        table_path(awkward_dataset, name) for name in ("port_hours", "routes")
    )
    score_args = [
        "score-network",
        features,
        f"{tmp_path}/scores",
        "--routes",
        routes,
        "--steps",
        "0",
    ]
    assert main(score_args, spark) == 0
    query_args = [
        "query",
        "risk_vertices",
        awkward_dataset,
        "--output",
        f"{tmp_path}/seeds",
    ]
    assert main(query_args, spark) == 0
    scores_df = spark.read.csv(f"{tmp_path}/scores", header=True).selectExpr(
        "double(final_risk)"
    )
    assert_rows(scores_df, spark.read.parquet(f"{tmp_path}/seeds").select("risk"))


def test_streaming_command_respects_files_per_batch(spark, tmp_path, small_dataset):
    read_table(spark, small_dataset, "report_feed").repartition(3).write.parquet(
        f"{tmp_path}/in"
    )
    command = [
        "stream-alerts",
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        "--files-per-batch",
        "1",
    ]
    assert main(command, spark) == 0
    assert len(list(tmp_path.glob("out/alerts/batch=*"))) == 3


def test_command_reports_missing_input_path(spark, tmp_path, capsys):
    assert main(["stream-alerts", f"{tmp_path}/absent", f"{tmp_path}/out"], spark) == 1
    assert f"No report found at {tmp_path}/absent" in capsys.readouterr().err
