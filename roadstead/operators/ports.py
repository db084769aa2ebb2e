"""Assign pings to ports.

Both lookups preprocess the port catalog so that each ping matches at most one row in an equi-join.
The join therefore never duplicates pings, and needs no shuffle for a catalog of typical size.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise, product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roadstead.config import SEA
from roadstead.functions.geo import chord_length_km, is_valid_coordinate, to_cartesian
from roadstead.functions.numbers import sql_double
from roadstead.operators.pings import swap_coordinates
from roadstead.operators.shaping import (
    has_at_most_rows,
    build_hot_key_predicate,
    join_in_lanes,
)
from roadstead.scratch import checkpoint
from roadstead.sources.tables import literal_table

# Catalogs up to this size are broadcast. Larger ones are checkpointed and use a shuffle join.
MAX_BROADCAST_PORTS = 20_000

_CELLS_PER_DEGREE = 10

# Maximum latitude ranges pushed down to a scan. Extra bands are merged across the narrowest gaps.
_MAX_PREFILTER_RANGES = 8


def _latitude_to_cell(latitude: float) -> int:
    return math.floor(max(min(latitude, 90), -90) * _CELLS_PER_DEGREE)


def _cell_sql(latitude_col: str) -> str:
    return f"floor(greatest(least({latitude_col}, 90), -90) * {_CELLS_PER_DEGREE})"


def _build_disjoint_segments(
    bands: Sequence[Row],
) -> list[tuple[int, float, float, str]]:
    """Resolve overlapping bands into disjoint (cell, min latitude, max latitude, port id) segments.

    There are at most two segments per band, plus one per cell.
    """
    exclusive_ends = {
        math.nextafter(b.lat_max, math.inf) for b in bands if b.lat_max < math.inf
    }
    starts = sorted({band.lat_min for band in bands} | exclusive_ends)
    ends = [math.nextafter(start, -math.inf) for start in starts[1:]] + [math.inf]
    port_ids = [SEA] * len(starts)
    for band in sorted(
        bands, key=lambda band: (band.priority, band.port_id), reverse=True
    ):
        first = bisect_left(starts, band.lat_min)
        stop = bisect_right(starts, band.lat_max)
        port_ids[first:stop] = [band.port_id] * (stop - first)
    return [
        (cell, start, end, port_id)
        for start, end, port_id in zip(starts, ends, port_ids)
        if port_id != SEA
        for cell in range(_latitude_to_cell(start), _latitude_to_cell(end) + 1)
    ]


def _join_segments(pings: DataFrame, bands: Sequence[Row]) -> DataFrame:
    schema = "_cell BIGINT, _from DOUBLE, _to DOUBLE, _port STRING"
    segments = literal_table(
        pings.sparkSession, _build_disjoint_segments(bands), schema
    )
    join_condition = F.expr(
        f"_cell = {_cell_sql('latitude')} AND latitude >= _from AND latitude <= _to"
    )
    return pings.join(F.broadcast(segments), join_condition, "left").drop(
        "_cell", "_from", "_to"
    )


def _join_cells(pings: DataFrame, bands: DataFrame) -> DataFrame:
    cells_sql = (
        f"explode(sequence({_cell_sql('lat_min')}, {_cell_sql('lat_max')})) AS _cell"
    )
    sorted_bands = F.expr(
        "sort_array(collect_list(struct(priority, port_id, lat_min, lat_max)))"
    )
    bands_by_cell = checkpoint(
        bands.selectExpr("*", cells_sql)
        .groupBy("_cell")
        .agg(sorted_bands.alias("_bands"))
    )
    port_sql = "get(filter(_bands, b -> b.lat_min <= latitude AND latitude <= b.lat_max), 0).port_id"
    pings_with_cell = pings.withColumn("_cell", F.expr(_cell_sql("latitude")))
    is_hot_key = (
        None
        if pings.isStreaming
        else build_hot_key_predicate(pings_with_cell, ["_cell"])
    )
    return (
        join_in_lanes(pings_with_cell, bands_by_cell, ["_cell"], is_hot_key, "left")
        .withColumn("_port", F.expr(port_sql))
        .drop("_cell", "_bands")
    )


def _band_prefilter_sql(bands: Sequence[Row]) -> str:
    """Build a SQL predicate of a few simple `latitude` ranges that cover all bands."""
    intervals = sorted(
        {(start, end) for _, start, end, _ in _build_disjoint_segments(bands)}
    )
    if not intervals:
        return "false"
    gaps = [(end, start) for (_, end), (start, _) in pairwise(intervals)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        : _MAX_PREFILTER_RANGES - 1
    ]
    bounds = sorted(
        [
            intervals[0][0],
            *(bound for gap in widest_gaps for bound in gap),
            intervals[-1][1],
        ]
    )
    ranges = zip(map(sql_double, bounds[::2]), map(sql_double, bounds[1::2]))
    return " OR ".join(
        f"(latitude >= {low} AND latitude <= {high})" for low, high in ranges
    )


def assign_port(
    pings: DataFrame,
    ports: DataFrame,
    max_broadcast_ports: int = MAX_BROADCAST_PORTS,
    at_sea: bool = True,
) -> DataFrame:
    """Add the `port_id` whose latitude band contains the ping, or `SEA`. Longitude is ignored.

    Overlapping bands are resolved by lowest priority value, then lowest port id. If `at_sea` is
    false, pings at sea are dropped, most of them by a filter pushed down to the scan.
    """
    bands = ports.filter("lat_min <= lat_max AND NOT isnan(lat_max)")
    band_rows = bands.take(max_broadcast_ports + 1)
    if len(band_rows) > max_broadcast_ports:
        joined_df = _join_cells(pings, bands)
    else:
        joined_df = _join_segments(
            pings if at_sea else pings.filter(_band_prefilter_sql(band_rows)), band_rows
        )
    located_df = joined_df.withColumn(
        "port_id", F.expr(f"coalesce(_port, '{SEA}')")
    ).drop("_port")
    return located_df if at_sea else filter_in_port(located_df)


def filter_in_port(pings: DataFrame) -> DataFrame:
    """Drop the pings at sea."""
    return pings.filter(F.col("port_id") != SEA)


def locate_pings(
    clean_df: DataFrame, ports: DataFrame, coords_swapped: bool = True
) -> DataFrame:
    """Assign ports to cleaned pings, first correcting their coordinates if `coords_swapped`."""
    return assign_port(
        swap_coordinates(clean_df) if coords_swapped else clean_df, ports
    )


def locate_in_port_pings(
    clean_df: DataFrame, ports: DataFrame, coords_swapped: bool = True
) -> DataFrame:
    """Assign ports as in `locate_pings`, excluding the pings at sea."""
    return assign_port(
        swap_coordinates(clean_df) if coords_swapped else clean_df, ports, at_sea=False
    )


def add_nearest_port(
    pings: DataFrame, ports: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Add `nearest_port`: the closest port within `radius_km`, or `SEA`. Ties go to the lowest id.

    Uses a 3D grid index with cells as wide as the search radius. Each port is indexed in its own
    cell and the 26 adjacent ones, so a ping is only compared with the few ports in its cell.
    """
    radius_sql = sql_double(chord_length_km(radius_km))

    def grid_key_sql(offsets: tuple[int, ...]) -> str:
        indexes = [
            f"floor(_at.{axis} / {radius_sql}) + {offset}"
            for axis, offset in zip("xyz", offsets)
        ]
        return f"xxhash64({', '.join(indexes)})"

    position = to_cartesian("latitude", "longitude")
    neighbor_keys_sql = ", ".join(map(grid_key_sql, product((-1, 0, 1), repeat=3)))
    port_index = (
        ports.withColumn("_at", position)
        .selectExpr(
            f"explode(array({neighbor_keys_sql})) AS _cube",
            "struct(_at.*, port_id) AS port",
        )
        .groupBy("_cube")
        .agg(F.collect_list("port").alias("_ports"))
    )
    port_index = (
        F.broadcast(port_index)
        if has_at_most_rows(ports, MAX_BROADCAST_PORTS)
        else checkpoint(port_index)
    )
    # Round distances to the micrometre so that floating-point error cannot break a tie.
    distance_sql = (
        "rint(hypot(hypot(p.x - _at.x, p.y - _at.y), p.z - _at.z) * 1e9) / 1e9"
    )
    nearest_sql = f"array_min(transform(_ports, p -> struct({distance_sql} AS km, p.port_id AS port_id)))"
    return (
        pings.withColumn("_at", position)
        .withColumn("_cube", F.expr(grid_key_sql((0, 0, 0))))
        .join(port_index, "_cube", "left")
        .withColumn("_best", F.expr(nearest_sql))
        .withColumn(
            "nearest_port",
            F.expr(f"if(_best.km <= {radius_sql}, _best.port_id, '{SEA}')"),
        )
        .drop("_at", "_cube", "_ports", "_best")
    )


def compute_band_accuracy(
    located_df: DataFrame, ports: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Count pings and distinct vessels for each pair of latitude-band port and nearest port."""
    return (
        add_nearest_port(
            located_df.filter(is_valid_coordinate("latitude", "longitude")),
            ports,
            radius_km,
        )
        .groupBy(F.col("port_id").alias("band_port"), "nearest_port")
        .agg(
            F.count("*").alias("pings"), F.count_distinct("vessel_id").alias("vessels")
        )
    )
