"""Test the versioned store under upserts, failures and replayed loads."""

import random
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadstead import schemas
from roadstead.functions.times import DAY
from roadstead.plans import incremental
from roadstead.plans.audit import list_expired
from roadstead.queries.dwell import HOURLY_DWELL_SQL
from roadstead.queries.ingestion import WEATHER_HISTORY_UPSERT_SQL
from roadstead.sources import files
from roadstead.sources import store as store_module
from roadstead.sources.catalog import load_ports
from roadstead.sources.dataset import table_path
from roadstead.sources.store import VersionedStore, Table
from roadstead.sources.tables import literal_table
from tests import made_up
from tests.comparison import assert_matches_sql, assert_rows

COUNTS = Table("counts", "time TIMESTAMP_NTZ, n BIGINT", "time", DAY)
MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)


def add(store, *rows):
    def sum_by_time(counts):
        return counts.groupBy("time").agg(F.sum("n").alias("n"))

    store.upsert(COUNTS, literal_table(store.spark, rows, COUNTS.schema), sum_by_time)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with store.next_version():
        add(store, (MONDAY, 1), (TUESDAY, 1))
    original_files = set(store.read(COUNTS).inputFiles())
    with store.next_version():
        add(store, (TUESDAY, 5))
    reopened = VersionedStore(spark, str(tmp_path)).read(COUNTS)
    assert_rows(reopened, [(MONDAY, 1), (TUESDAY, 6)])
    assert len(original_files & set(reopened.inputFiles())) == 1


def test_failed_version_is_not_visible_to_readers(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with store.next_version():
        add(store, (MONDAY, 1))
    with pytest.raises(KeyboardInterrupt), store.next_version("stopped"):
        add(store, (MONDAY, 100))
        raise KeyboardInterrupt
    for reader in (store, VersionedStore(spark, str(tmp_path))):
        assert (reader.version, reader.loads) == (1, [])
        assert_rows(reader.read(COUNTS), [(MONDAY, 1)])


def test_conflicting_commit_is_rejected(spark, tmp_path):
    writer_a = VersionedStore(spark, str(tmp_path))
    writer_b = VersionedStore(spark, str(tmp_path))
    with writer_a.next_version():
        add(writer_a, (MONDAY, 1))
    with pytest.raises(FileExistsError), writer_b.next_version():
        add(writer_b, (MONDAY, 2))
    assert_rows(VersionedStore(spark, str(tmp_path)).read(COUNTS), [(MONDAY, 1)])


def test_changing_partition_granularity_is_rejected(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with store.next_version():
        add(store, (MONDAY, 1))
    with pytest.raises(ValueError, match="already stored"):
        VersionedStore(spark, str(tmp_path)).append(
            replace(COUNTS, seconds=60), store.read(COUNTS)
        )


def test_partitions_of_different_granularity_are_matched_by_overlap():
    weekly_table = replace(COUNTS, seconds=7 * DAY)
    five_day_table = replace(COUNTS, seconds=5 * DAY)
    assert weekly_table.periods_holding(COUNTS, {6, 14}) == {0, 2}
    assert weekly_table.periods_holding(five_day_table, {1}) == {0, 1}


def test_appends_are_compacted_and_cleanup_skips_earlier_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "_FOLDERS_PER_PERIOD", 2)
    monkeypatch.setattr(store_module, "_VERSIONS_KEPT", 1)
    earlier_run = VersionedStore(spark, str(tmp_path))
    with earlier_run.next_version():
        add(earlier_run, (MONDAY, 0))
    (earlier_run_dir,) = tmp_path.glob("counts-*")
    store = VersionedStore(spark, str(tmp_path))
    for n in range(1, 5):
        with store.next_version():
            store.append(COUNTS, literal_table(spark, [(MONDAY, n)], COUNTS.schema))
    assert_rows(store.read(COUNTS), [(MONDAY, n) for n in range(5)])
    assert earlier_run_dir.exists()
    (tmp_path / "not-of-the-store").mkdir()
    assert_rows(
        list_expired(spark, str(tmp_path), f"{tmp_path}/list"),
        [(str(earlier_run_dir),)],
    )
    assert len(list(tmp_path.glob("counts-*"))) == 2


def _make_stationary_pings(spark, *observations):
    rows = [("1", time, 0.0, latitude, 0.0) for time, latitude in observations]
    return literal_table(spark, rows, schemas.AIS_RAW)


def test_late_ping_updates_later_gap_idempotently_after_failed_commit(
    spark, tmp_path, monkeypatch
):
    def merge_load(load_id, pings):
        store = VersionedStore(spark, str(tmp_path))
        merged = incremental.merge_ping_load(store, load_id, pings, load_ports(spark))
        return merged.select("port_id", "vessel_count", "avg_dwell", "merge_action")

    def simulate_crash(*_):
        raise OSError("the machine went down")

    merge_load(
        "first",
        _make_stationary_pings(spark, ("2024-01-01", 34.0), ("2024-02-01", 51.0)),
    )
    late_pings = _make_stationary_pings(spark, ("2024-01-22", 40.0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish_text", simulate_crash)
        merge_load("late", late_pings)
    expected = [
        ("PORT_C", 1, None, "unchanged"),
        ("PORT_B", 1, 21 * 24.0, "inserted"),
        ("PORT_A", 1, 10 * 24.0, "updated"),
    ]
    assert_rows(merge_load("late", late_pings), expected)
    assert_rows(merge_load("late", late_pings), expected)


def test_out_of_order_ping_loads_match_full_rebuild(spark, tmp_path, awkward_dataset):
    pings = made_up.generate_edge_case_tables()["ais_pings"]
    ports_path = table_path(awkward_dataset, "ports")
    for load_id, rows in {
        "few": pings[:15],
        "most": pings[30:],
        "rest": pings[15:30],
    }.items():
        made_up.land_file(tmp_path / load_id, "ais_pings", rows)
        source_path = f"{tmp_path}/{load_id}"
        output_path = f"{tmp_path}/store"
        merged = incremental.merge_pings(
            spark, source_path, output_path, load_id, ports_path, "parquet"
        )
    assert_matches_sql(merged.drop("merge_action"), awkward_dataset, HOURLY_DWELL_SQL)


def test_out_of_order_weather_loads_match_full_rebuild(
    spark, tmp_path, awkward_dataset
):
    responses = made_up.generate_edge_case_tables()["weather_payloads"]
    outage = [("PORT_A", datetime(2024, 3, 6), '{"message":"unavailable"}')]
    loads = [
        responses[::2],
        responses[1::2],
        random.Random(1).sample(responses, 50),
        outage,
    ]
    stored_files = []
    for i, rows in enumerate(loads):
        made_up.land_file(tmp_path / str(i), "weather_payloads", rows)
        history = incremental.merge_weather(
            spark,
            f"{tmp_path}/{i}",
            f"{tmp_path}/store",
            table_path(awkward_dataset, "ports"),
        )
        stored_files.append(set(history.inputFiles()))
    assert_matches_sql(history, awkward_dataset, WEATHER_HISTORY_UPSERT_SQL)
    assert stored_files[-1] == stored_files[-2]
