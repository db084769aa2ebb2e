"""Test queries on small synthetic datasets against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from roadstead.queries.runner import discover_queries
from roadstead.sources.catalog import DEFAULT_PORTS
from tests import made_up
from tests.comparison import assert_rows

A, B = "PORT_A", "PORT_B"
LATITUDES = {A: 51.0, B: 40.0, "SEA": 0.0}


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after the start of Monday, 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(hours=hours)


def make_track(vessel, *pings):
    return [
        (vessel, str(timestamp_at(h)), 0.0, LATITUDES[port], speed, timestamp_at(h))
        for h, port, speed in pings
    ]


def make_wind_payload(hour, speed):
    return A, timestamp_at(hour), f'{{"wind":{{"speed":{speed}}}}}'


def make_port_hours(port, *rows):
    return [
        (port, timestamp_at(hour), dwell, 1, weather) for hour, dwell, weather in rows
    ]


def make_stationary_pings(latitude, longitude, ping_count):
    return [
        ("1", str(timestamp_at(0)), longitude, latitude, 0.0, timestamp_at(0))
    ] * ping_count


# Vessel 1 is stationary in A, moves at sea, then is stationary in B. Vessel 2 enters A, stops, and
# next reports from B. Mean dwell is 0, 1 and 1 for hours 0 to 2 in A, and 3.5 and 2 for hours
# 5 and 7 in B. These values have a mean of 1.5 and a sample variance of 1.75.
HARBOUR_DATASET = {
    "ports": DEFAULT_PORTS,
    "ais_pings": [
        *make_track(
            "1",
            (0, A, 0.0),
            (1.5, A, 0.0),
            (3, "SEA", 9.0),
            (5.5, B, 0.0),
            (7.5, B, 0.0),
        ),
        *make_track("2", (0.5, A, 5.0), (1, A, 0.0), (2, A, 0.0), (5, B, 0.0)),
    ],
}
SEED_RISK = 0.5 / sqrt(1.75)

# Dwell ranges from 0 to 10 and weather from 0 to 1. B has the higher latest dwell, so with no routes
# it gets all of the network risk. Total risk is 0.7 and 0.4 in A's first two hours, 0.5, 0.6 and
# 0.35 in B, and 0 elsewhere. The top three of the 22 rows exceed the 0.9 quantile.
HIGH_RISK_DATASET = {
    "port_hours": [
        *make_port_hours(
            A,
            (0, 10.0, 1.0),
            (1, 8.0, 0.0),
            *[(hour, 0.0, 0.0) for hour in range(2, 19)],
        ),
        *make_port_hours(B, (4, 4.0, 0.0), (5, 6.0, 0.0), (6, 1.0, 0.0)),
    ],
    "incidents": [
        (1, B, timestamp_at(3.5), None, "Storm"),
        (2, A, timestamp_at(1), timestamp_at(3), " storm"),
        (3, "NOWHERE", timestamp_at(0), None, None),
        (4, B, timestamp_at(3.5), None, "storm"),
    ],
}

# Dwell has a mean of 1 and a standard deviation of 1, so the seed risk is 1 for A and 0 for B.
PORT_PAIR_DATASET = {
    "port_hours": make_port_hours(A, (0, 2.0, 0.0))
    + make_port_hours(B, (0, 0.0, 0.0), (168, 1.0, 0.0)),
    "routes": [(A, B), (A, B)],
}

DAILY_DATASET = {
    "port_hours": [
        *make_port_hours(A, (0, 1.0, 0.0), (24, 2.0, 0.5), (48, 3.0, 0.25)),
        *make_port_hours(B, (24, 6.0, 0.0), (48, 4.0, 0.0), (50, None, 0.0)),
    ],
    "routes": [(A, B), (B, A), (A, "NOWHERE")],
}

# Query name -> (input tables, columns to compare, expected rows).
CASES = {
    "port_calls": (
        HARBOUR_DATASET,
        "vessel_id call_no port_id arrived_at departed_at pings stationary_seconds",
        [
            ("1", 1, A, timestamp_at(0), timestamp_at(1.5), 2, 5400),
            ("1", 2, B, timestamp_at(5.5), timestamp_at(7.5), 2, 7200),
            ("2", 1, A, timestamp_at(0.5), timestamp_at(2), 3, 5400),
            ("2", 2, B, timestamp_at(5), timestamp_at(5), 1, 0),
        ],
    ),
    "stationary_spells": (
        HARBOUR_DATASET,
        "vessel_id port_id started_at ended_at pings waiting_ahead",
        [
            ("1", A, timestamp_at(0), timestamp_at(1.5), 2, 0),
            ("2", A, timestamp_at(1), timestamp_at(2), 2, 1),
            ("1", B, timestamp_at(5.5), timestamp_at(7.5), 2, 0),
        ],
    ),
    "observed_routes": (
        HARBOUR_DATASET,
        "src dst voyages vessels median_hours",
        [(A, B, 2, 2, 3.5)],
    ),
    "hourly_port_occupancy": (
        HARBOUR_DATASET,
        "port_id time waiting_seconds waiting_vessels",
        [
            (A, timestamp_at(0), 5400, 2),
            (A, timestamp_at(1), 5400, 2),
            (B, timestamp_at(5), 1800, 1),
            (B, timestamp_at(6), 3600, 1),
            (B, timestamp_at(7), 1800, 1),
        ],
    ),
    "port_traffic_rollup": (
        HARBOUR_DATASET,
        "level port_id period_start pings vessels stationary_vessels",
        [
            ("hour", A, timestamp_at(0), 2, 2, 1),
            ("hour", A, timestamp_at(1), 2, 2, 2),
            ("hour", A, timestamp_at(2), 1, 1, 1),
            ("hour", B, timestamp_at(5), 2, 2, 2),
            ("hour", B, timestamp_at(7), 1, 1, 1),
            ("day", A, timestamp_at(0), 5, 2, 2),
            ("day", B, timestamp_at(0), 3, 2, 2),
            ("port", A, None, 5, 2, 2),
            ("port", B, None, 3, 2, 2),
            ("all", None, None, 8, 2, 2),
        ],
    ),
    # Total risk is 1/7 for hours 1 and 2 in A, and 0.8 and 2/7 + 0.3 in B.
    "vessel_risk_exposure": (
        HARBOUR_DATASET,
        "vessel_id pings ports_visited dwell_hours risk_hours peak_risk",
        [
            ("1", 4, 2, 7.5, 1.5 / 7 + 4 * 0.8 + 2 * (2 / 7 + 0.3), 0.8),
            ("2", 4, 2, 4.5, 1.5 / 7 + 3 * 0.8, 0.8),
        ],
    ),
    "observed_route_risk": (
        HARBOUR_DATASET,
        "port_id seed incoming_routes final_risk",
        [
            (A, -SEED_RISK, 0, -SEED_RISK),
            (B, SEED_RISK, 1, SEED_RISK - 3 * 0.75 * SEED_RISK),
        ],
    ),
    "vessel_position_jumps": (
        HARBOUR_DATASET,
        "vessel_id legs jumps",
        [("1", 4, 2), ("2", 3, 1)],
    ),
    "ping_weather_as_of": (
        HARBOUR_DATASET
        | {
            "weather_payloads": [
                make_wind_payload(0.5, 2),
                make_wind_payload(0.5, 4),
                make_wind_payload(1.75, 10),
                make_wind_payload(3, 20),
            ]
        },
        "port_id timestamp fetched_at weather_score",
        [
            (A, timestamp_at(0), None, 0.0),
            *[
                (A, timestamp_at(hour), timestamp_at(0.5), 0.2)
                for hour in (0.5, 1, 1.5)
            ],
            (A, timestamp_at(2), timestamp_at(1.75), 0.5),
            *[(B, timestamp_at(hour), None, 0.0) for hour in (5, 5.5, 7.5)],
        ],
    ),
    "ping_landing_delays": (
        {
            "ais_pings": [
                ("1", str(timestamp_at(hour)), 0.0, 0.0, 0.0, timestamp_at(30))
                for hour in (0, 28, 29)
            ]
        },
        "day pings over_an_hour over_a_day longest_hours",
        [(date(2024, 1, 2), 3, 2, 1, 30.0)],
    ),
    "anchorage_zones": (
        {
            "ais_pings": make_stationary_pings(0.005, -0.005, 5)
            + make_stationary_pings(0.015, 0.005, 6)
            + make_stationary_pings(0.025, 0.005, 4)
            + make_stationary_pings(0.035, 0.005, 5)
        },
        "cell_y cell_x pings zone_y zone_x zone_pings",
        [(0, -1, 5, 0, -1, 11), (1, 0, 6, 0, -1, 11), (3, 0, 5, 3, 0, 5)],
    ),
    "trailing_dwell_anomaly": (
        {
            "port_hours": make_port_hours(
                A, (0, 1.0, 0.0), (1, 3.0, 0.0), (168, 3.0, 0.0), (169, 9.0, 0.0)
            )
        },
        "hour_start history_rows history_mean anomaly_score",
        [
            (timestamp_at(0), 0, None, None),
            (timestamp_at(1), 1, 1.0, None),
            (timestamp_at(168), 2, 2.0, 1 / sqrt(2)),
            (timestamp_at(169), 2, 3.0, None),
        ],
    ),
    "port_coverage_gaps": (
        DAILY_DATASET,
        "port_id gap_start gap_end absent_hours is_open",
        [
            (A, timestamp_at(1), timestamp_at(23), 23, False),
            (A, timestamp_at(25), timestamp_at(47), 23, False),
            (A, timestamp_at(49), timestamp_at(50), 2, True),
            (B, timestamp_at(25), timestamp_at(47), 23, False),
            (B, timestamp_at(49), timestamp_at(49), 1, False),
        ],
    ),
    "weather_dwell_correlation": (
        DAILY_DATASET,
        "port_id lag_hours pairs correlation",
        [
            (A, 0, 3, 0.5),
            (A, 24, 2, 1.0),
            (B, 0, 2, None),
            (B, 24, 1, None),
            *[(port, lag, 0, None) for port in (A, B) for lag in (3, 6, 12)],
        ],
    ),
    "route_dwell_correlation": (
        DAILY_DATASET,
        "src dst pairs correlation",
        [(A, B, 2, -1.0), (B, A, 1, None)],
    ),
    "high_risk_episodes": (
        HIGH_RISK_DATASET,
        "port_id first_hour last_hour hours peak_risk peak_hour",
        [
            (A, timestamp_at(0), timestamp_at(0), 1, 0.7, timestamp_at(0)),
            (B, timestamp_at(4), timestamp_at(5), 2, 0.6, timestamp_at(5)),
        ],
    ),
    # Without network risk, the top three scores are A's first two hours and B's second hour.
    "baseline_vs_network_detection": (
        HIGH_RISK_DATASET,
        "port_id both_hours network_only_hours baseline_only_hours first_network lead_hours",
        [(A, 1, 0, 1, timestamp_at(0), 0), (B, 1, 1, 0, timestamp_at(4), 1)],
    ),
    "incident_detection_delay": (
        HIGH_RISK_DATASET,
        "incident_id covered_hours flagged_hours detected_at delay_hours",
        [
            (1, 3, 2, timestamp_at(4), 0.5),
            (2, 2, 0, None, None),
            (3, 0, 0, None, None),
            (4, 3, 2, timestamp_at(4), 0.5),
        ],
    ),
    "incident_detection_by_cause": (
        HIGH_RISK_DATASET,
        "cause incidents observed detected mean_delay_hours",
        [("storm", 2, 2, 1, 0.5), ("unknown", 1, 0, 0, None)],
    ),
    # Each threshold is interpolated 90% of the way from the fourth-highest score to the third-highest.
    "risk_weight_sensitivity": (
        HIGH_RISK_DATASET,
        "scenario threshold flagged_hours flagged_ports gained lost",
        [
            ("default", 0.1 * 0.4 + 0.9 * 0.5, 3, 2, 0, 0),
            ("dwell", 0.1 * 0.43 + 0.9 * 0.56, 3, 2, 1, 1),
            ("network", 0.1 * 0.5 + 0.9 * 0.53, 3, 1, 1, 1),
            ("weather", 0.1 * 0.24 + 0.9 * 0.32, 3, 2, 0, 0),
        ],
    ),
    "risk_propagation_trace": (
        PORT_PAIR_DATASET,
        "port_id gamma_percent step influence risk",
        [
            row
            for percent in (25, 50, 75)
            for step in range(1, 7)
            for row in (
                (A, percent, step, 0.0, 1.0),
                (B, percent, step, 1.0, step * percent / 100),
            )
        ],
    ),
    # The first week contains only dwell values 2 and 0, whose standard deviation is sqrt(2).
    "graph_risk_backtest": (
        PORT_PAIR_DATASET,
        "as_of port_id latest_hour final_risk",
        [
            (timestamp_at(168), A, timestamp_at(0), 1 / sqrt(2)),
            (timestamp_at(168), B, timestamp_at(0), 1.25 / sqrt(2)),
            (timestamp_at(336), A, timestamp_at(0), 1.0),
            (timestamp_at(336), B, timestamp_at(168), 2.25),
        ],
    ),
    "unscored_port_hours": (
        DAILY_DATASET | {"routes": [(B, A)]},
        "port_id time reason source_port hops",
        [
            *[(A, timestamp_at(hour), "no_graph_risk", B, 1) for hour in (0, 24, 48)],
            *[(B, timestamp_at(hour), "no_graph_risk", B, 0) for hour in (24, 48)],
            (B, timestamp_at(50), "no_dwell", B, 0),
        ],
    ),
    "report_revision_history": (
        {
            "report_feed": [
                (
                    index,
                    timestamp_at(index),
                    A,
                    "2024-01-01",
                    risk,
                    None,
                    "STABLE",
                    float(index),
                )
                for index, risk in enumerate([0.5, 0.5, None, float("nan"), 0.5])
            ]
        },
        "version total_system_risk valid_from valid_to is_current",
        [
            (1, 0.5, timestamp_at(0), timestamp_at(2), False),
            (2, None, timestamp_at(2), timestamp_at(4), False),
            (3, 0.5, timestamp_at(4), None, True),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name, dataset_dir):
        tables, columns, _ = CASES[name]
        result_df = discover_queries()[name](
            spark, made_up.write_dataset(dataset_dir, tables)
        )
        return result_df.select(*columns.split()).collect()

    with ThreadPoolExecutor(max_workers=7) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_rows(results, name):
    # The expected values omit the 1e-6 epsilon that scaling adds to each range.
    assert_rows(results[name].result(), CASES[name][-1], tolerance=1e-5)
