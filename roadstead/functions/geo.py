"""Geospatial functions using a spherical Earth model. Angles are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_NAUTICAL_MILE = 1.852


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    """Check that coordinates are in range, which excludes the "not available" codes 91 and 181."""
    return F.expr(f"{latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180")


def to_cartesian(latitude: str, longitude: str) -> Column:
    """Convert a position to a struct of Earth-centered `x`, `y` and `z` coordinates in km.

    Euclidean distances between these points have the same ordering as great-circle distances, and
    a grid over them has no discontinuity at the antimeridian or the poles.
    """
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    return F.expr(
        f"""named_struct('x', {EARTH_RADIUS_KM}D * cos({lat_rad}) * cos({lon_rad}),
                         'y', {EARTH_RADIUS_KM}D * cos({lat_rad}) * sin({lon_rad}),
                         'z', {EARTH_RADIUS_KM}D * sin({lat_rad}))"""
    )


def great_circle_distance_km(point_a: str, point_b: str) -> Column:
    """Return the great-circle distance between two columns produced by `to_cartesian`."""
    chord_squared = " + ".join(
        f"pow({point_a}.{axis} - {point_b}.{axis}, 2)" for axis in "xyz"
    )
    diameter = f"{2 * EARTH_RADIUS_KM}D"
    return F.expr(f"{diameter} * asin(least(sqrt({chord_squared}) / {diameter}, 1))")


def chord_length_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(great_circle_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
