"""Vessel traffic, track and risk exposure queries."""

from pyspark.sql import DataFrame, SparkSession

from roadstead.operators import exposure, tracks, traffic
from roadstead.operators.pings import swap_coordinates
from roadstead.operators.ports import compute_band_accuracy
from roadstead.queries import inputs
from roadstead.queries.dwell import (
    FEATURE_FUSION_JOB_SQL,
    HOURLY_DWELL_SQL,
    PING_DWELL_SQL,
)
from roadstead.queries.network import final_risk_sql
from roadstead.queries.risk import labelled_sql
from roadstead.scratch import new_scratch_path
from roadstead.sources.dataset import read_table
from roadstead.sources.tables import sink_parquet

_TRACKS_SQL = f"""
SELECT *, row_number() OVER track AS place, floor(epoch(timestamp))::BIGINT AS second,
       lag(floor(epoch(timestamp))::BIGINT) OVER track AS previous_second,
       lag(port_id) OVER track AS previous_port, lag(speed) OVER track AS previous_speed
FROM ({inputs.LOCATED_PINGS_SQL})
WINDOW track AS (PARTITION BY vessel_id ORDER BY timestamp, port_id, speed)
"""

_ON_EARTH_SQL = f"""
FROM ({inputs.LOCATED_PINGS_SQL}) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
"""


def port_traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count pings and distinct vessels per port-hour, port-day, port and overall."""
    return traffic.compute_traffic_rollup(inputs.load_in_port_pings(spark, folder))


PORT_TRAFFIC_ROLLUP_SQL = f"""
SELECT ['hour', 'day', 'port', 'all'][1 + bit_count(grouping(port_id, day, time))] AS level,
       port_id, coalesce(time, day) AS period_start, count(*) AS pings,
       count(DISTINCT vessel_id) AS vessels,
       count(DISTINCT vessel_id) FILTER (speed < 1) AS stationary_vessels
FROM (SELECT *, time::DATE::TIMESTAMP AS day FROM ({inputs.IN_PORT_PINGS_SQL}))
GROUP BY ROLLUP (port_id, day, time) HAVING pings > 0
"""


def port_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vessel's port calls, with arrival, departure and time spent stationary."""
    return tracks.port_calls(inputs.load_located_pings(spark, folder))


PORT_CALLS_SQL = f"""
SELECT vessel_id, call_no, port_id, min(timestamp) AS arrived_at, max(timestamp) AS departed_at,
       count(*) AS pings,
       sum(if(speed < 1 AND previous_port = port_id, second - previous_second, 0))::BIGINT
           AS stationary_seconds
FROM (SELECT *, count(*) FILTER (previous_port IS DISTINCT FROM port_id)
                    OVER (PARTITION BY vessel_id ORDER BY place) AS call_no
      FROM ({_TRACKS_SQL}) WHERE port_id <> 'SEA')
GROUP BY vessel_id, call_no, port_id
"""


def stationary_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each in-port stationary period and how many were already in progress at that port."""
    return tracks.stationary_spells(inputs.load_located_pings(spark, folder))


STATIONARY_SPELLS_SQL = f"""
WITH spell AS MATERIALIZED (
    SELECT vessel_id, port_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
           count(*) AS pings
    FROM (SELECT *, count(*) FILTER (previous_port <> port_id OR previous_speed >= 1)
                        OVER (PARTITION BY vessel_id ORDER BY place) AS run
          FROM ({_TRACKS_SQL}) WHERE port_id <> 'SEA' AND speed < 1)
    GROUP BY vessel_id, port_id, run HAVING ended_at > started_at)
SELECT *, (SELECT count(*) FROM spell other
           WHERE other.port_id = spell.port_id AND other.started_at < spell.started_at
             AND other.ended_at > spell.started_at) AS waiting_ahead
FROM spell
"""


def observed_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the route network, with traffic and transit times, from observed vessel stops."""
    return tracks.observed_routes(inputs.load_located_pings(spark, folder))


OBSERVED_ROUTES_SQL = f"""
SELECT src, dst, count(*) AS voyages, count(DISTINCT vessel_id) AS vessels,
       median(seconds) / 3600 AS median_hours
FROM (SELECT vessel_id, lag(port_id) OVER stops AS src, port_id AS dst,
             floor(epoch(timestamp)) - lag(floor(epoch(timestamp))) OVER stops AS seconds
      FROM ({inputs.IN_PORT_PINGS_SQL}) WHERE speed < 1
      WINDOW stops AS (PARTITION BY vessel_id ORDER BY timestamp, port_id))
WHERE src <> dst GROUP BY src, dst
"""


def hourly_port_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute waiting time per port-hour, splitting waits at hour boundaries."""
    return tracks.compute_hourly_occupancy(inputs.load_located_pings(spark, folder))


HOURLY_PORT_OCCUPANCY_SQL = f"""
SELECT port_id, make_timestamp(start * 1000000) AS time, sum(seconds)::BIGINT AS waiting_seconds,
       count(DISTINCT vessel_id) AS waiting_vessels
FROM (SELECT *, least(second, start + 3600) - greatest(previous_second, start) AS seconds
      FROM (SELECT *, floor(previous_second / 3600)::BIGINT * 3600 AS first_start,
                   unnest(range(first_start, second, 3600)) AS start
            FROM ({_TRACKS_SQL}) WHERE port_id = previous_port AND port_id <> 'SEA' AND speed < 1))
WHERE seconds > 0 GROUP BY port_id, start
"""


def port_band_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the port assigned by latitude band with the nearest port within 50 km."""
    return compute_band_accuracy(
        inputs.load_located_pings(spark, folder), read_table(spark, folder, "ports")
    )


PORT_BAND_ACCURACY_SQL = f"""
SELECT band_port, nearest_port, count(*) AS pings, count(DISTINCT vessel_id) AS vessels
FROM (SELECT vessel_id, ping.port_id AS band_port, coalesce((
          SELECT min((km, port_id))[2]
          FROM (SELECT port_id, 2 * 6371 * asin(least(1, sqrt(
                    sin(radians(ports.latitude - ping.latitude) / 2) ** 2
                    + cos(radians(ports.latitude)) * cos(radians(ping.latitude))
                    * sin(radians(ports.longitude - ping.longitude) / 2) ** 2))) AS km FROM ports)
          WHERE km <= 50), 'SEA') AS nearest_port
      FROM ({_ON_EARTH_SQL}) ping)
GROUP BY ALL
"""


def vessel_risk_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vessel's dwell time weighted by port-hour risk."""
    return exposure.vessel_risk_exposure(
        inputs.load_in_port_pings(spark, folder),
        inputs.load_hourly_weather(spark, folder),
        read_table(spark, folder, "routes"),
    )


VESSEL_RISK_EXPOSURE_SQL = f"""
SELECT vessel_id, count(*) AS pings, count(DISTINCT ping.port_id) AS ports_visited,
       coalesce(sum(dwell_time), 0) AS dwell_hours,
       coalesce(sum(dwell_time * total_system_risk), 0) AS risk_hours,
       max(total_system_risk) AS peak_risk
FROM ({PING_DWELL_SQL}) ping JOIN ({labelled_sql(FEATURE_FUSION_JOB_SQL)}) report
  ON report.port_id = ping.port_id AND time = date_trunc('hour', timestamp)
GROUP BY vessel_id
"""


def observed_route_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate dwell anomalies along observed vessel routes."""
    return exposure.observed_route_risk(inputs.load_in_port_pings(spark, folder))


OBSERVED_ROUTE_RISK_SQL = f"""
WITH port AS MATERIALIZED ({inputs.vertices_sql(inputs.with_anomaly_sql(HOURLY_DWELL_SQL))}),
     sailed AS MATERIALIZED (FROM ({OBSERVED_ROUTES_SQL}) WHERE vessels >= 2)
SELECT port_id, risk AS seed,
       (SELECT count(*) FROM sailed WHERE dst = port_id) AS incoming_routes, final_risk
FROM port JOIN ({final_risk_sql("FROM port", "FROM sailed")}) USING (port_id)
"""


def anchorage_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Find berthing and anchorage zones by clustering stationary pings."""
    return tracks.anchorage_zones(
        swap_coordinates(inputs.load_clean_pings(spark, folder))
    )


ANCHORAGE_ZONES_SQL = f"""
WITH RECURSIVE cell AS MATERIALIZED (
    SELECT floor(100 * latitude)::INT AS cell_y, floor(100 * longitude)::INT AS cell_x,
           count(*) AS pings
    FROM ({_ON_EARTH_SQL}) WHERE speed < 1 GROUP BY ALL HAVING pings >= 5),
linked AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] AS other FROM cell
    UNION
    SELECT cell.cell_y, cell.cell_x, other FROM linked JOIN cell
      ON abs(cell.cell_y - linked.cell_y) <= 1 AND abs(cell.cell_x - linked.cell_x) <= 1)
SELECT cell_y, cell_x, pings, zone[1] AS zone_y, zone[2] AS zone_x,
       (sum(pings) OVER (PARTITION BY zone))::BIGINT AS zone_pings
FROM cell JOIN (SELECT cell_y, cell_x, min(other) AS zone FROM linked GROUP BY ALL)
  USING (cell_y, cell_x)
"""


def approx_distinct_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing-week distinct vessels per port from persisted daily sketches."""
    sketches = traffic.build_daily_vessel_sketches(
        inputs.load_in_port_pings(spark, folder)
    )
    return traffic.estimate_distinct_vessels(
        sink_parquet(sketches, new_scratch_path(spark, "vessel_sketches"))
    )


def approx_heavy_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Find vessel IDs that account for at least 1% of all pings, such as shared placeholders."""
    return traffic.find_heavy_hitter_vessels(read_table(spark, folder, "ais_pings"))
