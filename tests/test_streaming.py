"""Test streaming jobs with out-of-order data, empty files, restarts and replayed batches."""

import os
import re
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadstead.queries import inputs, live
from roadstead.queries.risk import END_TO_END_RISK_JOB_SQL
from roadstead.sources.catalog import DEFAULT_ROUTES
from roadstead.sources.dataset import table_path
from roadstead.sources.store import VersionedStore
from roadstead.streaming import dashboard, features, pings, provisional, reports
from roadstead.streaming.runtime import TriggerConfig
from tests import made_up
from tests.comparison import assert_matches_sql, assert_rows

FEED = ["report_feed"]
PINGS = ["ais_pings"]
HOURS = ["port_hours"]
PING_AND_WEATHER_TABLES = ["ais_pings", "weather_payloads"]


class JobSpec(NamedTuple):
    streams: list[str]
    start: Callable
    static: list[str]
    read: Callable
    sql: str


def _read_distinct_pings(spark, output):
    return pings.read_clean_pings(spark, output).drop("ingestion_time")


def _reader_with_hour_start(reader):
    return lambda spark, output: inputs.rename_time_to_hour_start(reader(spark, output))


JOBS = {
    "alerts": JobSpec(
        FEED,
        partial(reports.start_alerts, clock=live.ALERT_CLOCK),
        [],
        reports.read_alerts,
        live.ALERT_STREAM_JOB_SQL,
    ),
    "dashboard": JobSpec(
        FEED,
        dashboard.start_dashboard,
        ["routes"],
        dashboard.read_dashboard,
        live.LIVE_DASHBOARD_JOB_SQL,
    ),
    "notices": JobSpec(
        FEED,
        reports.start_status_notices,
        [],
        reports.read_status_notices,
        live.STREAM_STATUS_CHANGES_SQL,
    ),
    "ingest": JobSpec(
        PINGS,
        pings.start_ping_ingest,
        [],
        _read_distinct_pings,
        live.STREAM_PING_INGEST_SQL,
    ),
    "port_hours": JobSpec(
        PINGS,
        pings.start_port_hours,
        ["ports"],
        pings.read_port_hours,
        live.STREAM_PORT_HOUR_FEATURES_SQL,
    ),
    "weather": JobSpec(
        PING_AND_WEATHER_TABLES,
        partial(pings.start_ping_weather, partition_hours=60),
        ["ports"],
        pings.read_ping_weather,
        live.STREAM_PING_WEATHER_SQL,
    ),
    "load": JobSpec(
        PINGS,
        pings.start_port_load,
        ["ports"],
        pings.read_port_load,
        live.STREAM_SLIDING_PORT_LOAD_SQL,
    ),
    "sessions": JobSpec(
        PINGS,
        pings.start_sessions,
        ["ports"],
        pings.read_sessions,
        live.STREAM_VESSEL_SESSIONS_SQL,
    ),
    "port_state": JobSpec(
        HOURS,
        features.start_port_state,
        [],
        _reader_with_hour_start(features.read_port_state),
        live.STREAM_PORT_STATE_SQL,
    ),
    "frozen": JobSpec(
        HOURS,
        features.start_frozen_scores,
        [],
        _reader_with_hour_start(features.read_frozen_scores),
        live.STREAM_FROZEN_RISK_SQL,
    ),
    "provisional": JobSpec(
        PING_AND_WEATHER_TABLES,
        provisional.start_provisional_risk,
        ["ports", "routes"],
        provisional.read_provisional_report,
        END_TO_END_RISK_JOB_SQL,
    ),
}


def delete_checkpoint_commit(output: Path, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (output / "_checkpoint" / "commits" / name).unlink()


@pytest.fixture(scope="module")
def rough_runs(spark, tmp_path_factory, awkward_dataset):
    """Run each job on out-of-order batches, including one replayed and one empty batch.

    Return a mapping from job name to a future that resolves to the job's output path.
    """
    tables = made_up.generate_edge_case_tables()

    def run_job(job: JobSpec, job_dir: Path) -> str:
        options = {name: table_path(awkward_dataset, name) for name in job.static}
        if job.start is features.start_frozen_scores:
            options["calibration"] = f"{job_dir}/calibration"
            history, routes = (
                table_path(awkward_dataset, n) for n in ("port_hours", "routes")
            )
            features.calibrate(
                spark, history, options["calibration"], inputs.TRAINING_CUTOFF, routes
            )
        sources = [f"{job_dir}/{name}" for name in job.streams]
        for batch_id, row_slice in enumerate(
            [slice(40), slice(60, None), slice(0), slice(40, 60)]
        ):
            for name in job.streams:
                made_up.land_file(job_dir / name, name, tables[name][row_slice])
            job.start(
                spark, *sources, output=f"{job_dir}/output", **options
            ).awaitTermination()
            assert not job.read(spark, f"{job_dir}/output").isEmpty()
            if batch_id == 1:
                delete_checkpoint_commit(job_dir / "output", batch_id)
        return f"{job_dir}/output"

    with ThreadPoolExecutor(max_workers=7) as pool:
        return {
            n: pool.submit(run_job, JOBS[n], tmp_path_factory.mktemp(n))
            for n in reversed(JOBS)
        }


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_arrival_order_and_replay(
    spark, rough_runs, awkward_dataset, name
):
    job = JOBS[name]
    assert_matches_sql(
        job.read(spark, rough_runs[name].result()), awkward_dataset, job.sql
    )


def test_alerts_are_in_time_order_within_each_batch(rough_runs):
    batch_dirs = list(Path(rough_runs["alerts"].result()).glob("alerts/batch=*"))
    assert len(batch_dirs) == 4
    for batch_dir in batch_dirs:
        part_files = sorted(batch_dir.glob("*.parquet"))
        timestamps = [
            ts for path in part_files for ts in pq.read_table(path)["time"].to_pylist()
        ]
        assert timestamps == sorted(timestamps)


def test_replaying_alert_log_matches_latest_report_flags(spark, rough_runs):
    output = rough_runs["provisional"].result()
    alert_log = provisional.read_alert_log(spark, output).orderBy("batch").collect()
    active_alerts = {}
    for alert in alert_log:
        key = alert.port_id, alert.time
        assert (active_alerts.pop(key, None) is None) == (alert.action == "raised")
        if alert.action != "withdrawn":
            active_alerts[key] = alert.threat == "CASCADING RISK"
    flagged = (
        provisional.read_provisional_report(spark, output)
        .filter("high_risk_flag")
        .collect()
    )
    assert active_alerts == {
        (row.port_id, row.time): row.risk_delta > 0.2 for row in flagged
    }
    assert "withdrawn" in {alert.action for alert in alert_log}


def test_existing_calibration_is_reused(spark, rough_runs, empty_dataset):
    calibration_dir = Path(rough_runs["frozen"].result()).with_name("calibration")
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in calibration_dir.rglob("*")
    }
    empty_history = table_path(empty_dataset, "port_hours")
    features.calibrate(spark, empty_history, str(calibration_dir), datetime(2030, 1, 1))
    assert {
        path: path.stat().st_mtime_ns for path in calibration_dir.rglob("*")
    } == mtimes_before


def _make_feed_row(feed_id, event_time, status):
    return feed_id, datetime(2024, 6, 1), "PORT_A", event_time, 0.5, 0.0, status, 0.5


def test_revision_retracts_notice_in_later_week(spark, tmp_path):
    source = f"{tmp_path}/feed"
    output = f"{tmp_path}/out"

    def process_batch(*rows):
        made_up.land_file(tmp_path / "feed", "report_feed", rows)
        reports.start_status_notices(spark, source, output).awaitTermination()
        return reports.read_status_notices(spark, output).select(
            "to_status", "escalated"
        )

    process_batch(_make_feed_row(1, "2024-01-01", "STABLE"))
    assert_rows(
        process_batch(_make_feed_row(2, "2024-02-01", "CRITICAL")), [("CRITICAL", True)]
    )
    assert_rows(
        process_batch(_make_feed_row(3, "2024-01-01T00:00:00Z", "CRITICAL")), []
    )


def test_live_dashboard_skips_unchanged_weeks_and_lowers_revised_peak(spark, tmp_path):
    mondays = [str(datetime(2024, 1, 1) + timedelta(weeks=week)) for week in range(8)]
    scores = [
        *zip(mondays, [0.1, 0.2, 0.1, 0.4, 0.3, 0.2, 0.9, 0.1]),
        (mondays[6], 0.2),
    ]
    feed_rows = [
        (feed_id, datetime(2024, 6, 1), "PORT_A", monday, score, 0.25, "STABLE", score)
        for feed_id, (monday, score) in enumerate(scores)
    ]
    dataset = made_up.write_dataset(
        tmp_path, {"report_feed": feed_rows, "routes": DEFAULT_ROUTES}
    )
    output, trend_files = f"{tmp_path}/out", []
    for batch in (feed_rows[:7], feed_rows[7:]):
        made_up.land_file(tmp_path / "feed", "report_feed", batch)
        dashboard.start_dashboard(spark, f"{tmp_path}/feed", output).awaitTermination()
        trend_files.append(
            set(
                VersionedStore(spark, output)
                .read(dashboard.VIEWS["trend"])
                .inputFiles()
            )
        )
    assert_matches_sql(
        dashboard.read_dashboard(spark, output), dataset, live.LIVE_DASHBOARD_JOB_SQL
    )
    assert len(trend_files[0] & trend_files[1]) == 6


def test_late_ping_merges_sessions_across_week_boundary(spark, tmp_path):
    sunday = datetime(2024, 1, 7, 20)

    def process_pings(*hour_offsets):
        rows = [
            ("1", str(sunday + timedelta(hours=h)), 0.0, 51.0, 0.0, sunday)
            for h in hour_offsets
        ]
        made_up.land_file(tmp_path / "pings", "ais_pings", rows)
        pings.start_sessions(
            spark, f"{tmp_path}/pings", f"{tmp_path}/out"
        ).awaitTermination()
        return pings.read_sessions(spark, f"{tmp_path}/out")

    assert process_pings(0, 12).count() == 2
    assert_rows(
        process_pings(6), [("1", "PORT_A", sunday, sunday + timedelta(hours=12), 3, 3)]
    )


def test_pings_stream_from_csv_files(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    lines = ["header", "1,2024-01-01,1,2,3,x", "1,2024-01-01T00:00Z,1,2,3", "x"]
    (tmp_path / "raw" / "a.csv").write_text("\n".join(lines))
    pings.start_ping_ingest(
        spark, f"{tmp_path}/raw", f"{tmp_path}/out", "csv"
    ).awaitTermination()
    assert pings.read_clean_pings(spark, f"{tmp_path}/out").count() == 1


def test_ping_stream_tolerates_malformed_lines_without_data_loss(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    lines = ["", "1,2024-01-01,1,2,3", "\t", "\x1a", "2,2024-01-01,1,2,3" + "," * 10**6]
    (tmp_path / "raw" / "a.csv").write_text("\n".join(lines))
    pings.start_ping_ingest(
        spark, f"{tmp_path}/raw", f"{tmp_path}/out", "csv"
    ).awaitTermination()
    assert_rows(
        pings.read_clean_pings(spark, f"{tmp_path}/out").select("vessel_id"), "12"
    )


def test_report_stream_tolerates_extra_fields_but_fails_on_header_mismatch(
    spark, tmp_path
):
    (tmp_path / "reports").mkdir()
    source = f"{tmp_path}/reports"
    output = f"{tmp_path}/out"
    (tmp_path / "reports" / "a.csv").write_text(
        "time,port_id\n2024-01-01,A" + "," * 10**6
    )
    reports.start_alerts(spark, source, output, "csv").awaitTermination()
    assert_rows(reports.read_alerts(spark, output).select("port_id"), "A")
    (tmp_path / "reports" / "b.csv").write_text("time,final_status\n2024-01-01,STABLE")
    with pytest.raises(StreamingQueryException, match="unexpected header"):
        reports.start_alerts(spark, source, output, "csv").awaitTermination()


def test_ingests_new_file_with_old_modification_time(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for vessel_id, age_in_days in enumerate((0, 400)):
        csv_path = tmp_path / "raw" / f"{vessel_id}.csv"
        csv_path.write_text(f"header\n{vessel_id},2024-01-01,1,2,3\n")
        os.utime(csv_path, (0, time.time() - age_in_days * 86400))
        pings.start_ping_ingest(
            spark, f"{tmp_path}/raw", f"{tmp_path}/o", "csv"
        ).awaitTermination()
    assert pings.read_clean_pings(spark, f"{tmp_path}/o").count() == 2


def test_csv_report_stream_maps_by_header_and_defaults_missing_columns(spark, tmp_path):
    (tmp_path / "reports").mkdir()
    source = f"{tmp_path}/reports"
    output = f"{tmp_path}/out"
    reports.start_alerts(spark, source, output, "csv").awaitTermination()
    (tmp_path / "reports" / "old.csv").write_text(
        "risk_delta,time\n0.3,2024-01-01\n0.1,soon\n"
    )
    reports.start_alerts(
        spark, source, output, "csv", clock="09:00:00"
    ).awaitTermination()
    (alert,) = reports.read_alerts(spark, output).collect()
    assert alert.alert_line.endswith(
        "| UNKNOWN    | 0.0000     | N/A          | CASCADING RISK"
    )


def test_running_query_reads_new_files_and_adds_processing_time(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    output = f"{tmp_path}/out"
    query = reports.start_alerts(
        spark, f"{tmp_path}/feed", output, pace=TriggerConfig("1 second")
    )
    try:
        assert reports.read_alerts(spark, output).isEmpty()
        made_up.land_file(
            tmp_path / "feed",
            "report_feed",
            [_make_feed_row(1, "2024-01-01", "STABLE")],
        )
        deadline = time.monotonic() + 120
        while (
            reports.read_alerts(spark, output).isEmpty() and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    (alert,) = reports.read_alerts(spark, output).collect()
    assert re.match(r"\d\d:\d\d:\d\d   \| PORT_A", alert.alert_line)


def test_stream_fails_when_store_belongs_to_another_run(spark, tmp_path):
    source = f"{tmp_path}/feed"
    output = f"{tmp_path}/out"
    store = VersionedStore(spark, output)
    for _ in range(2):
        with store.next_version():
            pass
    made_up.land_file(
        tmp_path / "feed", "report_feed", [_make_feed_row(1, "2024-01-01", "STABLE")]
    )
    with pytest.raises(StreamingQueryException, match="different runs"):
        reports.start_status_notices(spark, source, output).awaitTermination()
