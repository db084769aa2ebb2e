"""Queries for per-ping dwell time and the hourly features derived from it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstead.functions.times import timestamp_literal
from roadstead.operators import dwell
from roadstead.operators.features import get_top_anomalies
from roadstead.operators.ports import locate_in_port_pings
from roadstead.operators.traffic import estimate_dwell_percentiles
from roadstead.operators.weather import join_weather_as_of
from roadstead.plans import stages
from roadstead.plans.incremental import merge_ping_load
from roadstead.queries import inputs
from roadstead.scratch import new_scratch_path
from roadstead.session import run_concurrently
from roadstead.sources.catalog import load_ports
from roadstead.sources.dataset import read_table, table_path
from roadstead.sources.store import VersionedStore

# Pings that landed before this cutoff form the first load of the incremental merge.
SECOND_LOAD_FROM = datetime(2024, 3, 9)


def _dwell_sql(in_port_sql: str) -> str:
    return f"""
    SELECT vessel_id, timestamp, port_id, speed,
           (floor(epoch(timestamp)) - lag(floor(epoch(timestamp))) OVER track)::BIGINT AS time_diff,
           (speed < 1)::INT AS is_stationary, if(speed < 1, time_diff / 3600, 0) AS dwell_time
    FROM ({in_port_sql}) WINDOW track AS (PARTITION BY vessel_id ORDER BY timestamp, port_id, speed)
    """


def _hourly_sql(in_port_sql: str) -> str:
    return f"""
    SELECT port_id, date_trunc('hour', timestamp) AS time, count(*) AS vessel_count,
           sum(is_stationary)::BIGINT AS stationary_pings,
           coalesce(sum(time_diff * is_stationary), 0)::BIGINT AS dwell_seconds,
           count(dwell_time) AS dwell_pings,
           dwell_seconds / nullif(3600 * dwell_pings, 0) AS avg_dwell
    FROM ({_dwell_sql(in_port_sql)}) GROUP BY 1, 2
    """


HOURLY_DWELL_SQL = _hourly_sql(inputs.IN_PORT_PINGS_SQL)

HOURLY_FEATURES_SQL = f"""
SELECT port_id, time, avg_dwell, vessel_count, coalesce(weather_score, 0) AS weather_score
FROM ({HOURLY_DWELL_SQL}) LEFT JOIN ({inputs.HOURLY_WEATHER_SQL}) USING (port_id, time)
"""


def ping_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Return in-port pings with their dwell time and the time since the vessel's previous one."""
    return dwell.compute_ping_dwell(inputs.load_in_port_pings(spark, folder))


PING_DWELL_SQL = _dwell_sql(inputs.IN_PORT_PINGS_SQL)


def feature_fusion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest pings and weather, then build the features table from the stored results."""
    run_dir = new_scratch_path(spark, "fusion")
    ports_path = table_path(folder, "ports")
    pings_path = table_path(folder, "ais_pings")
    payloads_path = table_path(folder, "weather_payloads")
    clean_path = f"{run_dir}/clean_ais"
    weather_path = f"{run_dir}/weather"
    run_concurrently(
        spark,
        [
            lambda: stages.ingest_pings(spark, pings_path, clean_path, "parquet"),
            lambda: stages.ingest_weather(
                spark, payloads_path, weather_path, f"{run_dir}/rejects", ports_path
            ),
        ],
    )
    return stages.fuse_features(
        spark, clean_path, weather_path, f"{run_dir}/features", ports_path
    )


FEATURE_FUSION_JOB_SQL = inputs.with_anomaly_sql(HOURLY_FEATURES_SQL)


def top_dwell_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 port-hours by dwell anomaly score across the three default ports."""
    return get_top_anomalies(
        locate_in_port_pings(inputs.load_clean_pings(spark, folder), load_ports(spark))
    )


_DEFAULT_PORT_PINGS_SQL = f"""
SELECT *, CASE WHEN longitude BETWEEN 50 AND 53 THEN 'PORT_A'
               WHEN longitude BETWEEN 39 AND 42 THEN 'PORT_B'
               WHEN longitude BETWEEN 33 AND 35 THEN 'PORT_C' END AS port_id
FROM ({inputs.CLEAN_PINGS_SQL}) WHERE port_id IS NOT NULL
"""

TOP_DWELL_ANOMALIES_SQL = f"""
SELECT port_id, time, avg_dwell, vessel_count, anomaly_score
FROM ({inputs.with_anomaly_sql(_hourly_sql(_DEFAULT_PORT_PINGS_SQL))})
WHERE anomaly_score IS NOT NULL ORDER BY anomaly_score DESC, port_id, time LIMIT 100
"""


def features_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge two incremental loads, including late pings, and return the stored port-hours."""
    raw_df = read_table(spark, folder, "ais_pings")
    ports_df = read_table(spark, folder, "ports")
    store = VersionedStore(spark, new_scratch_path(spark, "port_hours"))
    is_first_load = F.col("landed_at") < timestamp_literal(SECOND_LOAD_FROM)
    merge_ping_load(store, "first", raw_df.filter(is_first_load), ports_df)
    return merge_ping_load(
        store, "second", raw_df.filter(~is_first_load), ports_df
    ).drop("stationary_pings")


FEATURES_INCREMENTAL_MERGE_SQL = f"""
WITH first_load AS (FROM ais_pings WHERE landed_at < '{SECOND_LOAD_FROM}'),
     before AS (WITH ais_pings AS (FROM first_load) {HOURLY_DWELL_SQL})
SELECT after.* EXCLUDE (stationary_pings),
       CASE WHEN before.vessel_count IS NULL THEN 'inserted'
            WHEN before.vessel_count = after.vessel_count AND before.dwell_pings = after.dwell_pings
             AND before.dwell_seconds = after.dwell_seconds THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM ({HOURLY_DWELL_SQL}) after LEFT JOIN before USING (port_id, time)
"""


def ping_weather_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each in-port ping to its port's latest weather as of the ping timestamp."""
    pings_df = inputs.load_in_port_pings(spark, folder)
    return join_weather_as_of(pings_df, inputs.load_scored_responses(spark, folder))


PING_WEATHER_AS_OF_SQL = f"""
SELECT vessel_id, timestamp, ping.port_id, fetched_at, coalesce(score, 0) AS weather_score
FROM ({inputs.IN_PORT_PINGS_SQL}) ping
ASOF LEFT JOIN (SELECT port_id, fetched_at, max(weather_score) AS score
                FROM ({inputs.SCORED_RESPONSES_SQL}) GROUP BY ALL) response
  ON ping.port_id = response.port_id AND ping.timestamp >= response.fetched_at
"""


def approx_dwell_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate dwell time percentiles over each port's stationary pings."""
    return estimate_dwell_percentiles(ping_dwell(spark, folder))
