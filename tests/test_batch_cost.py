"""Test that adding one row to ten weeks of synthetic history reprocesses only the affected data."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from roadstead import schemas
from roadstead.plans import incremental
from roadstead.sources.catalog import DEFAULT_PORTS, DEFAULT_ROUTES, load_ports
from roadstead.sources.store import VersionedStore
from roadstead.sources.tables import literal_table
from roadstead.streaming import dashboard, features, pings, reports
from tests import made_up
from tests.comparison import assert_matches_sql, assert_rows
from tests.test_streaming import JOBS

SENT_AT = datetime(2024, 6, 1)


def timestamp_at(week, hour):
    return datetime(2024, 1, 1) + timedelta(weeks=week, hours=hour)


def make_feed_row(port, week, hour, status="STABLE"):
    score = (week + hour) / 50
    return (
        100 * week + hour,
        SENT_AT,
        port,
        str(timestamp_at(week, hour)),
        score,
        0.25,
        status,
        score,
    )


def make_ping(vessel, week, hour):
    return vessel, str(timestamp_at(week, hour)), 0.0, 51.0, 0.0, SENT_AT


FEED = [
    *(
        make_feed_row("PORT_A", week, hour, status)
        for week in range(10)
        for hour, status in enumerate(["STABLE", "CRITICAL", "STABLE"])
    ),
    make_feed_row("PORT_B", 6, 9),
    make_feed_row("PORT_B", 8, 9),
]
PINGS = [make_ping("1", week, 0) for week in range(10)]
PORT_HOURS = [
    (f"P{port}", timestamp_at(week, 0), 1.0 * week, 1, 0.0)
    for port in range(5)
    for week in range(10)
]
LATE_ROW = {"report_feed": [make_feed_row("PORT_B", 0, 9, "ELEVATED")]}

# Per job: initial load, late-arriving load, table to check, and rows the late load should write to it.
CASES = {
    "dashboard": ({"report_feed": FEED}, LATE_ROW, dashboard.VIEWS["trend"], 4 + 3 + 3),
    "notices": ({"report_feed": FEED}, LATE_ROW, reports.NOTICES, 2 + 3),
    "sessions": (
        {"ais_pings": PINGS},
        {"ais_pings": [make_ping("1", 0, 5)]},
        pings.SESSIONS,
        1,
    ),
    "load": (
        {"ais_pings": PINGS},
        {"ais_pings": [make_ping("2", 0, 30)]},
        pings.PORT_LOAD,
        6 + 6,
    ),
    "weather": (
        {"ais_pings": PINGS},
        {"weather_payloads": [("PORT_A", timestamp_at(0, 0), '{"wind":{"speed":5}}')]},
        pings.IN_PORT_PINGS,
        0,
    ),
    "port_state": (
        {"port_hours": PORT_HOURS},
        {"port_hours": [("P1", timestamp_at(0, 1), 7.0, 1, 0.0)]},
        features.PORT_STATE,
        1,
    ),
}


@pytest.fixture(scope="module")
def rows_written(spark, tmp_path_factory):
    def run_case(name, directory):
        job, (initial_load, late_load, table, _) = JOBS[name], CASES[name]
        sources = [f"{directory}/{n}" for n in job.streams]
        output = f"{directory}/out"
        file_snapshots = []
        for load in (initial_load, late_load):
            for stream in job.streams:
                made_up.land_file(directory / stream, stream, load.get(stream, []))
            job.start(spark, *sources, output=output).awaitTermination()
            file_snapshots.append(
                set(VersionedStore(spark, output).read(table).inputFiles())
            )
        tables = {
            stream: initial_load.get(stream, []) + late_load.get(stream, [])
            for stream in job.streams
        }
        made_up.write_dataset(
            directory, tables | {"ports": DEFAULT_PORTS, "routes": DEFAULT_ROUTES}
        )
        assert_matches_sql(job.read(spark, output), str(directory), job.sql)
        return sum(
            spark.read.parquet(file).count()
            for file in file_snapshots[1] - file_snapshots[0]
        )

    with ThreadPoolExecutor(max_workers=len(CASES)) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_unaffected_partitions_are_not_rewritten(rows_written, name):
    assert rows_written[name].result() == CASES[name][-1]


def test_in_order_pings_do_not_read_historical_tracks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roadstead.sources.store._FOLDERS_PER_PERIOD", 2)
    store = VersionedStore(spark, str(tmp_path))

    def merge(load_id, rows):
        raw_df = literal_table(spark, rows, schemas.AIS_LANDED)
        return incremental.merge_ping_load(store, load_id, raw_df, load_ports(spark))

    def read_spy(table, periods=None):
        df = VersionedStore.read(store, table, periods)
        assert not (table.name.startswith("track_") and df.inputFiles())
        return df

    merge("history", PINGS)
    monkeypatch.setattr(store, "read", read_spy)
    merge("next", [make_ping("1", 10, 0)])
    changed_df = merge("last", [make_ping("1", 11, 2)]).filter(
        "merge_action != 'unchanged'"
    )
    assert_rows(changed_df.select("time", "avg_dwell"), [(timestamp_at(11, 2), 170.0)])
    assert store.read(incremental.NEWEST_POINTS).count() == 1


def test_late_ping_finds_previous_ping_without_reading_earlier_partitions(
    spark, tmp_path, monkeypatch
):
    store = VersionedStore(spark, str(tmp_path))
    periods_read = set()

    def merge(load_id, rows):
        raw_df = literal_table(spark, rows, schemas.AIS_LANDED)
        merged_df = incremental.merge_ping_load(
            store, load_id, raw_df, load_ports(spark)
        )
        return merged_df.filter("merge_action != 'unchanged'").select(
            "time", "avg_dwell"
        )

    def read_spy(table, periods=None):
        if table.name.startswith("track_"):
            requested_periods = store.periods(table) if periods is None else periods
            periods_read.update(
                incremental.TRACK_ENDS.periods_holding(table, requested_periods)
            )
        return VersionedStore.read(store, table, periods)

    merge("history", [*PINGS, make_ping("2", 0, 7), make_ping("2", 1, 7)])
    merge("in order", [make_ping("2", 9, 7)])
    weeks = sorted(store.periods(incremental.TRACK_ENDS))
    monkeypatch.setattr(store, "read", read_spy)
    for prev_week, late_week, next_week in [(1, 8, 9), (1, 4, 8), (4, 6, 8)]:
        periods_read.clear()
        expected = [
            (timestamp_at(late_week, 7), 168.0 * (late_week - prev_week)),
            (timestamp_at(next_week, 7), 168.0 * (next_week - late_week)),
        ]
        assert_rows(
            merge(f"week {late_week}", [make_ping("2", late_week, 7)]), expected
        )
        assert min(periods_read) == weeks[late_week]


def test_out_of_order_loads_of_sparse_tracks_match_single_load(spark, tmp_path):
    rng = random.Random(1)
    events = [
        (str(rng.randrange(60)), rng.randrange(20), rng.randrange(4))
        for _ in range(400)
    ]
    events.sort(key=lambda event: event[1] + rng.choice([0, 0, 2, 5, 9]))
    rows = [make_ping(*event) for event in events]

    def merge_in_batches(batch_size):
        store = VersionedStore(spark, f"{tmp_path}/{batch_size}")
        for offset in range(0, len(rows), batch_size):
            raw_df = literal_table(
                spark, rows[offset : offset + batch_size], schemas.AIS_LANDED
            )
            incremental.merge_ping_load(
                store, f"from {offset}", raw_df, load_ports(spark)
            )
        return incremental.read_stored_port_hours(store).drop("merge_action")

    assert_rows(merge_in_batches(80), merge_in_batches(len(rows)))


def test_streamed_report_without_temporal_risk_produces_four_views(
    spark, tmp_path, caplog
):
    (tmp_path / "in").mkdir()
    report = "port_id,time,total_system_risk,risk_delta\nPORT_A,2024-01-01,0.9,0.3\n"
    (tmp_path / "in" / "old.csv").write_text(report)
    source = f"{tmp_path}/in"
    output = f"{tmp_path}/out"
    dashboard.start_dashboard(
        spark, source, output, source_format="csv"
    ).awaitTermination()
    views = {row.view_name for row in dashboard.read_dashboard(spark, output).collect()}
    assert views == {"count", "top", "hidden", "node"}
    assert "no temporal_risk" in caplog.text
