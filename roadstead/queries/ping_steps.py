"""Queries exposing each intermediate step from raw pings to hourly features, for debugging."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstead.functions import times
from roadstead.operators import dwell, features, ordering, pings, ports, weather
from roadstead.queries import inputs
from roadstead.queries.dwell import (
    FEATURE_FUSION_JOB_SQL,
    HOURLY_FEATURES_SQL,
    PING_DWELL_SQL,
)
from roadstead.scratch import prepare_lookup_table, new_scratch_path
from roadstead.sources import catalog, tables
from roadstead.sources.dataset import read_table, table_path

# Use a fixed ingestion time so results are reproducible across runs.
INGESTED_AT = datetime(2024, 4, 1)

_LINEAGE_SQL = f"'AIS' AS source, TIMESTAMP '{INGESTED_AT}' AS ingestion_time"
_TRACK = "vessel_id", "timestamp", "port_id", "speed"


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw pings with their declared schema."""
    return read_table(spark, folder, "ais_pings")


SCAN_PARQUET_SQL = "FROM ais_pings"


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the raw ping columns to their standard names."""
    return pings.rename_columns(scan_parquet(spark, folder))


RENAME_COLUMNS_SQL = """
SELECT mmsi AS vessel_id, base_date_time AS timestamp, lat AS latitude, lon AS longitude,
       sog AS speed, landed_at
FROM ais_pings
"""


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw ping timestamps, setting malformed values to null."""
    return pings.parse_ping_time(rename_columns(spark, folder))


PARSE_TIMESTAMP_SQL = f"""
SELECT * REPLACE ({inputs.parsed_time_sql("timestamp")} AS timestamp) FROM ({RENAME_COLUMNS_SQL})
"""


def hour_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each raw ping to an hourly bucket."""
    hour = times.hour_bucket("timestamp").alias("time")
    return parse_timestamp(spark, folder).select("vessel_id", "timestamp", hour)


HOUR_BUCKET_SQL = f"""
SELECT vessel_id, timestamp, date_trunc('hour', timestamp) AS time FROM ({PARSE_TIMESTAMP_SQL})
"""


def elapsed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each raw ping's ingestion delay in hours."""
    delay = times.elapsed_hours("timestamp", "landed_at").alias("hours_late")
    return parse_timestamp(spark, folder).select(
        "vessel_id", "timestamp", "landed_at", delay
    )


ELAPSED_HOURS_SQL = f"""
SELECT vessel_id, timestamp, landed_at,
       (floor(epoch(landed_at)) - floor(epoch(timestamp))) / 3600 AS hours_late
FROM ({PARSE_TIMESTAMP_SQL})
"""


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Drop pings missing any of the five required fields."""
    return pings.drop_incomplete(parse_timestamp(spark, folder))


DROP_INCOMPLETE_SQL = f"""
FROM ({PARSE_TIMESTAMP_SQL})
WHERE vessel_id IS NOT NULL AND timestamp IS NOT NULL
  AND NOT (isnan(latitude) OR isnan(longitude) OR isnan(speed))
"""


def filter_valid_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Return complete pings with a non-negative speed."""
    return pings.filter_valid_speed(drop_incomplete(spark, folder))


FILTER_VALID_SPEED_SQL = f"FROM ({DROP_INCOMPLETE_SQL}) WHERE speed >= 0"


def add_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Add source and ingestion time columns to the valid pings."""
    return pings.add_lineage(filter_valid_speed(spark, folder), now=INGESTED_AT)


ADD_LINEAGE_SQL = f"SELECT *, {_LINEAGE_SQL} FROM ({FILTER_VALID_SPEED_SQL})"


def clean_ais(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cleaned AIS ping table."""
    return pings.clean_ais(scan_parquet(spark, folder), now=INGESTED_AT)


CLEAN_AIS_SQL = (
    f"SELECT * EXCLUDE (time), {_LINEAGE_SQL}, time FROM ({inputs.CLEAN_PINGS_SQL})"
)


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned pings to Parquet and read them back."""
    return tables.sink_parquet(
        clean_ais(spark, folder), new_scratch_path(spark, "clean_ais")
    )


SINK_PARQUET_SQL = CLEAN_AIS_SQL


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five cleaned pings, ordered by vessel and time."""
    return ordering.preview(clean_ais(spark, folder), order=pings.PING_COLUMNS)


PREVIEW_SQL = f"FROM ({CLEAN_AIS_SQL}) ORDER BY ALL LIMIT 5"


def swap_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the swapped latitude and longitude of the valid pings."""
    return pings.swap_coordinates(inputs.load_clean_pings(spark, folder))


SWAP_COORDINATES_SQL = f"""
SELECT * REPLACE (longitude AS latitude, latitude AS longitude) FROM ({inputs.CLEAN_PINGS_SQL})
"""


def assign_port(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each valid ping to one of the three default ports, or to `SEA` if none matches."""
    return ports.assign_port(swap_coordinates(spark, folder), catalog.load_ports(spark))


ASSIGN_PORT_SQL = f"""
SELECT *, CASE WHEN latitude BETWEEN 50 AND 53 THEN 'PORT_A'
               WHEN latitude BETWEEN 39 AND 42 THEN 'PORT_B'
               WHEN latitude BETWEEN 33 AND 35 THEN 'PORT_C' ELSE 'SEA' END AS port_id
FROM ({SWAP_COORDINATES_SQL})
"""


def filter_in_port(spark: SparkSession, folder: str) -> DataFrame:
    """Return pings located in a catalog port."""
    return inputs.load_in_port_pings(spark, folder).select(*_TRACK, "time")


FILTER_IN_PORT_SQL = (
    f"SELECT {', '.join(_TRACK)}, time FROM ({inputs.IN_PORT_PINGS_SQL})"
)


def port_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the port catalog with ping counts, to reveal shadowed or null latitude bands."""
    ping_counts = (
        filter_in_port(spark, folder)
        .groupBy("port_id")
        .agg(F.count("*").alias("pings"))
    )
    catalog_ports = catalog.load_ports(spark, table_path(folder, "ports"))
    return catalog_ports.join(ping_counts, "port_id", "left").fillna(0, ["pings"])


PORT_CATALOG_SQL = f"""
SELECT ports.*, count(vessel_id) AS pings
FROM ports LEFT JOIN ({FILTER_IN_PORT_SQL}) USING (port_id) GROUP BY ALL
"""


def flag_stationary(spark: SparkSession, folder: str) -> DataFrame:
    """Flag in-port pings with 1 where the vessel is stationary."""
    return dwell.flag_stationary(filter_in_port(spark, folder))


FLAG_STATIONARY_SQL = (
    f"SELECT *, (speed < 1)::INT AS is_stationary FROM ({FILTER_IN_PORT_SQL})"
)


def ping_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gap in seconds between each vessel's consecutive in-port pings."""
    return dwell.add_ping_gap(filter_in_port(spark, folder).select(*_TRACK))


PING_GAP_SQL = f"SELECT {', '.join(_TRACK)}, time_diff FROM ({PING_DWELL_SQL})"


def parse_weather_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse wind speed and rainfall from each weather response, with nulls for invalid payloads."""
    return inputs.load_parsed_responses(spark, folder).drop("payload")


PARSE_WEATHER_JSON_SQL = f"""
SELECT port_id, fetched_at, wind_speed, rain_1h FROM ({inputs.PARSED_RESPONSES_SQL})
"""


def split_weather_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each weather response with its score if accepted, or its rejection reason."""
    payloads = read_table(spark, folder, "weather_payloads")
    accepted, rejected = weather.split_weather_payloads(payloads)
    responses = accepted.unionByName(rejected, allowMissingColumns=True)
    return responses.select("port_id", "fetched_at", "weather_score", "reason")


SPLIT_WEATHER_PAYLOADS_SQL = f"""
SELECT port_id, fetched_at, weather_score FROM ({inputs.SCORED_RESPONSES_SQL})
UNION ALL BY NAME
SELECT port_id, fetched_at, reason FROM ({inputs.PARSED_RESPONSES_SQL}) WHERE reason IS NOT NULL
"""


def weather_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather score for each accepted response."""
    return inputs.load_scored_responses(spark, folder)


WEATHER_SCORE_SQL = inputs.SCORED_RESPONSES_SQL


def weather_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective weather score for each known port and hour."""
    return inputs.load_hourly_weather(spark, folder)


WEATHER_OBSERVATIONS_SQL = inputs.HOURLY_WEATHER_SQL


def join_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Left join in-port pings to hourly weather, leaving the score null where unmatched."""
    hourly_weather = prepare_lookup_table(weather_observations(spark, folder))
    return weather.join_weather(filter_in_port(spark, folder), hourly_weather)


JOIN_WEATHER_SQL = f"""
SELECT ping.*, weather_score
FROM ({FILTER_IN_PORT_SQL}) ping LEFT JOIN ({WEATHER_OBSERVATIONS_SQL}) USING (port_id, time)
"""


def fill_missing_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return in-port pings with hourly weather, filling missing scores with 0 (calm)."""
    return weather.fill_missing_weather(join_weather(spark, folder))


FILL_MISSING_WEATHER_SQL = f"""
SELECT * REPLACE (coalesce(weather_score, 0) AS weather_score) FROM ({JOIN_WEATHER_SQL})
"""


def port_hour_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate dwell, traffic and weather features by port and hour."""
    hourly_weather = weather_observations(spark, folder)
    return features.build_port_hour_features(
        filter_in_port(spark, folder), hourly_weather
    )


PORT_HOUR_FEATURES_SQL = HOURLY_FEATURES_SQL


def fused_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the features table with anomaly scores, without writing intermediate stages."""
    return features.build_features_from_pings(
        inputs.load_clean_pings(spark, folder),
        weather_observations(spark, folder),
        read_table(spark, folder, "ports"),
    )


FUSED_FEATURES_SQL = FEATURE_FUSION_JOB_SQL
