"""Test the pipeline on a month of pings against independently calculated reference values."""

from datetime import datetime

import pytest

from roadstead.operators.dashboard import cascading_risks
from roadstead.operators.detection import detection_times
from roadstead.operators.features import build_features_from_pings
from roadstead.operators.graph import graph_risk
from roadstead.operators.pings import clean_ais
from roadstead.operators.scoring import build_risk_report
from roadstead.operators.weather import (
    split_weather_payloads,
    build_weather_observations,
)
from roadstead.scratch import checkpoint
from roadstead.sources.catalog import load_ports, load_routes
from tests.comparison import assert_rows

PORTS = ["PORT_A", "PORT_B", "PORT_C"]


@pytest.fixture(scope="module")
def events(spark, medium_dataset):
    """Load the click events used to generate synthetic pings and weather payloads."""
    events_df = spark.read.parquet(f"{medium_dataset}/events.parquet")
    return events_df.selectExpr("*", "int(get_json_object(props, '$.k')) AS k")


@pytest.fixture(scope="module")
def clean(events):
    raw_df = events.selectExpr(
        "string(200000000 + user_id) AS mmsi",
        "if(event_id % 97 = 0, 'not-a-time', string(ts)) AS base_date_time",
        "-120 + event_id % 480 / 4 AS lat",
        "30 + k / 4 AS lon",
        "if(event_id % 101 = 0, NULL, (value - 2) / 32) AS sog",
    )
    return clean_ais(raw_df, datetime(2024, 2, 1))


@pytest.fixture(scope="module")
def weather(spark, events):
    rain_expr = "if(k % 4 = 0, named_struct('1h', k / 20), NULL)"
    payload_expr = f"to_json(struct(struct(floor(value / 8) AS speed) AS wind, {rain_expr} AS rain))"
    payloads_df = events.filter("event_type = 'view'").selectExpr(
        "'PORT_' || chr(65 + user_id % 3) AS port_id",
        "ts AS fetched_at",
        f"if(event_id % 23 = 0, to_json(map('message', 'unavailable')), {payload_expr}) AS payload",
    )
    valid_df, _ = split_weather_payloads(payloads_df)
    return build_weather_observations(valid_df, load_ports(spark))


@pytest.fixture(scope="module")
def report(spark, clean, weather):
    features_df = build_features_from_pings(clean, weather, load_ports(spark))
    return checkpoint(
        build_risk_report(
            features_df, checkpoint(graph_risk(features_df, load_routes(spark)))
        )
    )


def test_counts_match_reference(clean, weather, report):
    assert (clean.count(), weather.count(), report.count()) == (9417, 1234, 1672)
    assert_rows(
        report.selectExpr("sum(vessel_count)", "count_if(avg_dwell IS NULL)"),
        [(3312, 18)],
    )


def test_graph_risk_matches_reference(report):
    expected = zip(PORTS, [-1.469222, -1.089013, -0.673726])
    assert_rows(
        report.select("port_id", "graph_risk").distinct(), expected, tolerance=1e-6
    )


def test_labels_and_detection_times_match_reference(report):
    status_counts = [("STABLE", 586), ("ELEVATED", 606), ("CRITICAL", 480)]
    assert_rows(report.groupBy("final_status").count(), status_counts)
    assert report.filter("high_risk_flag").count() == 166
    assert (
        report.filter("risk_delta > 0.2").count(),
        cascading_risks(report).count(),
    ) == (484, 326)
    assert_rows(
        detection_times(report).select("port_id", "hours"),
        zip(PORTS, [219.0, 234.0, 8.0]),
    )
