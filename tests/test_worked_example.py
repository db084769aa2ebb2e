"""End-to-end pipeline tests on a dataset small enough to verify by hand."""

from datetime import datetime

import pytest

from roadstead import schemas
from roadstead.plans.audit import audit_stages
from roadstead.plans.end_to_end import run_all
from roadstead.plans.publishing import build_dashboard
from roadstead.sources.tables import scan_result_csv
from roadstead.streaming import dashboard, reports
from tests import made_up
from tests.comparison import assert_rows

# Synthetic data covering all latitude band boundaries, a voyage, an ignored longitude
# and five invalid rows.
PINGS_CSV = """mmsi,base_date_time,longitude,latitude,sog
1,2024-01-01 00:00:00,-118.2,34.0,0.0
1,2024-01-01 00:30:00,-118.2,34.0,0.5
1,2024-01-01 01:30:00,-118.2,34.0,0.0
1,2024-01-01 02:00:00,-118.2,35.0,1.0
2,2024-01-01 00:15:00,-118.2,33.0,5.0
2,2024-01-01 01:00:00,-118.2,36.0,12.0
2,2024-01-01 02:15:00,-118.2,33.5,0.2
3,2024-01-01T00:00:00,-74.0,39.0,3.0
3,2024-01-01T01:00:00,-74.0,42.0,0.0
3,2024-01-01T02:30:00,140.0,40.5,0.0
4,2024-01-01 00:45:00,-0.1,50.0,0.0
4,2024-01-01 01:00:00,-0.1,53.0,0.0
4,2024-01-01 02:00:00,-0.1,51.5,2.0
5,not-a-time,-74.0,40.0,0.0
,2024-01-01 00:00:00,-74.0,40.0,0.0
5,2024-01-01 00:10:00,-74.0,north,0.0
5,2024-01-01 00:20:00,-74.0,40.0,NaN
5,2024-01-01 00:30:00,-74.0,40.0,-0.1
"""

WEATHER_RESPONSES = [
    ("PORT_C", datetime(2024, 1, 1, 0, 10), '{"wind":{"speed":4},"rain":{"1h":1}}'),
    ("PORT_B", datetime(2024, 1, 1, 1, 20), '{"wind":{"speed":30}}'),
    ("PORT_A", datetime(2024, 1, 1, 2, 5), '{"wind":{},"rain":{"1h":2.5}}'),
    ("PORT_A", datetime(2024, 1, 1, 1, 5), '{"message":"unavailable"}'),
]

H0, H1, H2 = (datetime(2024, 1, 1, hour) for hour in range(3))
TOLERANCE = 1e-6


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    (base_dir / "pings.csv").write_text(PINGS_CSV)
    made_up.land_file(base_dir / "responses", "weather_payloads", WEATHER_RESPONSES)
    run_all(spark, f"{base_dir}/*.csv", f"{base_dir}/responses", f"{base_dir}/run")
    return f"{base_dir}/run"


@pytest.fixture(scope="module")
def report(spark, run):
    return scan_result_csv(spark, f"{run}/report", schemas.REPORT)


def test_every_stage_writes_output(spark, run):
    counts = {
        "clean_ais": 13,
        "weather": 3,
        "features": 9,
        "risk_scores": 3,
        "report": 9,
    }
    audit_df = audit_stages(spark, run).select("name", "status", "row_count")
    assert_rows(audit_df, [(name, "ok", count) for name, count in counts.items()])


def test_features(report):
    expected = [
        ("PORT_A", H0, None, 1, 0.0, None),
        ("PORT_A", H1, 0.25, 1, 0.0, -0.661438),
        ("PORT_A", H2, 0.0, 1, 0.25, -1.102396),
        ("PORT_B", H0, 0.0, 1, 0.0, -1.102396),
        ("PORT_B", H1, 1.0, 1, 1.0, 0.661438),
        ("PORT_B", H2, 1.5, 1, 0.0, 1.543355),
        ("PORT_C", H0, 0.25, 3, 0.3, -0.661438),
        ("PORT_C", H1, 1.0, 1, 0.0, 0.661438),
        ("PORT_C", H2, 1.0, 2, 0.0, 0.661438),
    ]
    assert_rows(report.select(*schemas.names(schemas.FEATURES)), expected, TOLERANCE)


def test_network_risk(report):
    expected = [
        ("PORT_A", 2.680201, 0.851744),
        ("PORT_B", 3.03159, 1.0),
        ("PORT_C", 0.661438, 0.0),
    ]
    assert_rows(
        report.select("port_id", "graph_risk", "g_norm").distinct(), expected, TOLERANCE
    )


def test_scores_and_labels(report):
    expected = [
        ("PORT_A", H0, None, None, None, False, "STABLE", None),
        ("PORT_A", H1, 0.083333, 0.338856, 0.255523, False, "CRITICAL", 0.338856),
        ("PORT_A", H2, 0.05, 0.305523, 0.255523, False, "STABLE", 0.319249),
        ("PORT_B", H0, 0.0, 0.3, 0.3, False, "STABLE", 0.3),
        ("PORT_B", H1, 0.533333, 0.833333, 0.3, True, "CRITICAL", 0.613725),
        ("PORT_B", H2, 0.5, 0.8, 0.3, False, "CRITICAL", 0.698782),
        ("PORT_C", H0, 0.143333, 0.143333, 0.0, False, "STABLE", 0.143333),
        ("PORT_C", H1, 0.333333, 0.333333, 0.0, False, "ELEVATED", 0.255098),
        ("PORT_C", H2, 0.333333, 0.333333, 0.0, False, "ELEVATED", 0.290822),
    ]
    assert_rows(
        report.select("port_id", "time", *report.columns[-6:]), expected, TOLERANCE
    )


def test_detection_times_and_summary_are_published(spark, run):
    schema = "port_id STRING, first_seen TIMESTAMP_NTZ, first_detection TIMESTAMP_NTZ, hours DOUBLE"
    assert_rows(
        scan_result_csv(spark, f"{run}/detection_times", schema),
        [("PORT_B", H0, H1, 1.0)],
    )
    schema = "port_id STRING, baseline_risk DOUBLE, total_system_risk DOUBLE, risk_delta DOUBLE"
    expected = [
        ("PORT_A", 0.066667, 0.32219, 0.255523),
        ("PORT_B", 0.344444, 0.644444, 0.3),
        ("PORT_C", 0.27, 0.27, 0.0),
    ]
    assert_rows(
        scan_result_csv(spark, f"{run}/risk_summary", schema), expected, TOLERANCE
    )


def test_dashboard_from_published_report(spark, run, tmp_path):
    output = f"{tmp_path}/views"
    status, views_df = build_dashboard(
        spark, f"{run}/report", output, source_format="csv"
    )
    assert status == "ok"
    expected = [
        ("count", None, None, 9.0, None, None),
        ("top", "PORT_B", H1, 0.833333, None, None),
        ("node", "PORT_A", None, 0.338856, None, "orange"),
        ("node", "PORT_B", None, 0.833333, None, "red"),
        ("node", "PORT_C", None, 0.333333, None, "orange"),
    ]
    assert_rows(
        views_df.filter("view_name IN ('count', 'top', 'node')"), expected, TOLERANCE
    )
    assert views_df.filter("view_name = 'hidden'").count() == 5
    trend_rows = (
        views_df.filter("view_name = 'trend'").orderBy("time", "port_id").collect()
    )
    smoothed = [
        None,
        0.3,
        0.221667,
        0.26073,
        0.348979,
        0.330203,
        0.334052,
        0.445142,
        0.435535,
    ]
    assert [row.extra for row in trend_rows] == pytest.approx(smoothed, abs=TOLERANCE)

    live_output = f"{tmp_path}/live"
    dashboard.start_dashboard(
        spark, f"{run}/report", live_output, source_format="csv"
    ).awaitTermination()
    assert_rows(dashboard.read_dashboard(spark, live_output), views_df)


def test_alerts_from_published_report(spark, run, tmp_path):
    output = str(tmp_path)
    reports.start_alerts(
        spark, f"{run}/report", output, "csv", clock="08:15:00"
    ).awaitTermination()
    lines = [row.alert_line for row in reports.read_alerts(spark, output).collect()]
    assert len(lines) == 9
    assert lines[:3] == [
        "08:15:00   | PORT_A     | nan        | STABLE       | NORMAL",
        "08:15:00   | PORT_B     | 0.3000     | STABLE       | CASCADING RISK",
        "08:15:00   | PORT_C     | 0.1433     | STABLE       | NORMAL",
    ]
