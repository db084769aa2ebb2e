"""Test that route correlation joins the correct lagged hours and limits shuffled data."""

import random
import statistics
from datetime import datetime, timedelta

import pytest

from roadstead import schemas
from roadstead.operators.history import route_dwell_correlation
from roadstead.queries import history
from roadstead.sources.tables import literal_table
from tests.comparison import assert_rows

PORT_HOURS_SCHEMA = "port_id STRING, time TIMESTAMP_NTZ, avg_dwell DOUBLE"


def timestamp_at(hour):
    return datetime(2024, 1, 1) + timedelta(hours=hour)


def make_edge_case_hours():
    """Generate rows with gaps, duplicate hours, a disjoint time range and nulls in every column."""
    rng = random.Random(1)
    rows = [
        (port, timestamp_at(start_hour + rng.randrange(150)), rng.random())
        for port, start_hour, size in [
            ("A", 0, 120),
            ("B", 40, 60),
            ("C", 0, 9),
            ("LATER", 9000, 30),
        ]
        for _ in range(size)
    ]
    constant_rows = [("CONSTANT", timestamp_at(hour), 2.0) for hour in range(70)]
    null_rows = [
        ("A", None, 1.0),
        ("A", timestamp_at(30), None),
        ("NO_DWELL", timestamp_at(5), None),
        (None, timestamp_at(5), 1.0),
    ]
    return [*rows, *rows[::7], *constant_rows, *null_rows, ("NO_TIME", None, 1.0)]


def expected_correlation(rows, src, dst, lag):
    complete_rows = [row for row in rows if None not in row]
    pairs = [
        (src_dwell, dst_dwell)
        for src_port, src_time, src_dwell in complete_rows
        if src_port == src
        for dst_port, dst_time, dst_dwell in complete_rows
        if dst_port == dst and dst_time - src_time == timedelta(hours=lag)
    ]
    has_variance = pairs and all(len(set(values)) > 1 for values in zip(*pairs))
    return (
        src,
        dst,
        len(pairs),
        statistics.correlation(*zip(*pairs)) if has_variance else None,
    )


@pytest.mark.parametrize("lag", [24, 0, 31, -5])
def test_route_correlation_includes_all_lagged_pairs(spark, lag):
    rows = make_edge_case_hours()
    ports = {port for port, _, _ in rows} - {None}
    endpoints = [*ports, "UNSEEN", None]
    routes = literal_table(
        spark, [(a, b) for a in endpoints for b in endpoints] * 2, schemas.ROUTES
    )
    actual = route_dwell_correlation(
        literal_table(spark, rows, PORT_HOURS_SCHEMA), routes, lag
    )
    assert_rows(
        actual,
        [expected_correlation(rows, src, dst, lag) for src in ports for dst in ports],
    )


def test_route_correlation_reuses_shuffle_and_filters_with_semi_join(
    spark, small_dataset, capsys
):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = history.route_dwell_correlation(no_broadcast_session, small_dataset)
    result.collect()
    result.explain("formatted")
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert executed_plan.count("Scan parquet") == 1
    assert "LeftSemi" in executed_plan
