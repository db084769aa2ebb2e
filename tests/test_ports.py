"""Test port lookups against a brute-force search."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadstead import schemas
from roadstead.operators.ports import MAX_BROADCAST_PORTS, assign_port, add_nearest_port
from roadstead.sources.tables import literal_table
from tests.comparison import assert_rows

BOUNDARY_LATITUDES = [
    -math.inf,
    -95.0,
    -90.0,
    -0.0,
    0.05,
    0.1,
    0.3,
    33.0,
    90.0,
    91.0,
    math.inf,
]
BAND_BOUNDS = st.sampled_from([*BOUNDARY_LATITUDES, None, math.nan])


@pytest.mark.parametrize("broadcast_ports", [MAX_BROADCAST_PORTS, 0])
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    bands=st.lists(
        st.tuples(BAND_BOUNDS, BAND_BOUNDS, st.integers(1, 3)), min_size=6, max_size=20
    )
)
def test_assign_port_resolves_overlapping_bands_by_priority(
    spark, broadcast_ports, bands
):
    ports = [(f"P{i}", 0.0, 0.0, *band) for i, band in enumerate(bands)]
    latitudes = [
        math.nextafter(bound, toward)
        for bound in BOUNDARY_LATITUDES
        for toward in (-math.inf, bound, math.inf)
    ]

    def get_expected_port(latitude):
        candidates = [
            (priority, port)
            for port, _, _, low, high, priority in ports
            if None not in (low, high) and low <= latitude <= high
        ]
        return min(candidates, default=(0, "SEA"))[1]

    pings = literal_table(
        spark, [(latitude,) for latitude in latitudes], "latitude DOUBLE"
    )
    actual = assign_port(
        pings, literal_table(spark, ports, schemas.PORTS), broadcast_ports
    )
    assert_rows(
        actual,
        [(latitude, get_expected_port(latitude)) for latitude in latitudes],
        tolerance=0,
    )


def _haversine_km(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def test_nearest_port_handles_poles_and_antimeridian(spark):
    rng = random.Random(2)

    def sample_near(latitude, longitude):
        lon_spread = 180 if abs(latitude) > 80 else 0.9
        wrapped_lon = (
            longitude + rng.uniform(-lon_spread, lon_spread) + 180
        ) % 360 - 180
        return latitude + rng.uniform(-0.9, 0.9), wrapped_lon

    areas = [(89.1, 0), (-89.1, 0), (0, 180), (51, 0)]
    port_coords = {f"P{i}": sample_near(*rng.choice(areas)) for i in range(16)}
    port_coords |= {"TIE_A": (0.0, 20.25), "TIE_B": (0.0, 19.75)}
    positions = [sample_near(*rng.choice(areas)) for _ in range(2000)] + [(0.0, 20.0)]

    def get_expected_port(position):
        km, port = min(
            (_haversine_km(position, coords), port)
            for port, coords in port_coords.items()
        )
        return port if km <= 50 else "SEA"

    ports = [(port, *coords, None, None, 1) for port, coords in port_coords.items()]
    pings = literal_table(spark, positions, "latitude DOUBLE, longitude DOUBLE")
    actual = add_nearest_port(pings, literal_table(spark, ports, schemas.PORTS))
    assert_rows(
        actual, [(*position, get_expected_port(position)) for position in positions]
    )
