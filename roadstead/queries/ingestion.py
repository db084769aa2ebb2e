"""Ingestion queries for raw pings and weather responses."""

from pyspark.sql import DataFrame, SparkSession

from roadstead.operators import quality
from roadstead.operators.pings import swap_coordinates
from roadstead.operators.weather import get_rejected_responses
from roadstead.plans import stages
from roadstead.plans.incremental import merge_weather_load
from roadstead.queries import inputs
from roadstead.scratch import new_scratch_path
from roadstead.sources.csv_files import restore_files, scan_ais_csv
from roadstead.sources.dataset import read_table, table_path
from roadstead.sources.store import VersionedStore
from roadstead.sources.tables import sink_parquet
from roadstead.streaming.backfill import split_by_arrival


def _restore_raw_files(spark: SparkSession, folder: str) -> str:
    return restore_files(
        read_table(spark, folder, "ais_lines"), new_scratch_path(spark, "raw")
    )


def ais_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived CSV files into typed rows, with malformed fields set to null."""
    return scan_ais_csv(spark, _restore_raw_files(spark, folder))


AIS_CSV_SCAN_SQL = f"""
SELECT field[1] AS mmsi, field[2] AS base_date_time, {inputs.number_sql("field[3]")} AS lat,
       {inputs.number_sql("field[4]")} AS lon, {inputs.number_sql("field[5]")} AS sog
FROM (SELECT line_text, {inputs.csv_fields_sql("line_text")} AS field FROM ais_lines
      QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name))
WHERE trim(line_text) <> ''
"""


def ais_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean ping table from the archived CSV files, adding an ingestion timestamp."""
    return stages.ingest_pings(
        spark, _restore_raw_files(spark, folder), new_scratch_path(spark, "clean_ais")
    )


VALID_CSV_PINGS_SQL = inputs.valid_pings_sql(f"({AIS_CSV_SCAN_SQL})")


def ping_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine pings that fail validation and return them with their rejection reasons."""
    source_path = table_path(folder, "ais_pings")
    output_path = new_scratch_path(spark, "ping_rejects")
    return stages.quarantine_pings(spark, source_path, output_path, "parquet")


PING_REJECTS_SQL = f"""
SELECT *, CASE WHEN mmsi IS NULL THEN 'no_vessel'
               WHEN {inputs.parsed_time_sql("base_date_time")} IS NULL THEN 'bad_time'
               WHEN coalesce(isnan(lat) OR isnan(lon), true) THEN 'no_position'
               WHEN coalesce(isnan(sog), true) THEN 'no_speed'
               WHEN sog < 0 THEN 'negative_speed' END AS reason
FROM ais_pings WHERE reason IS NOT NULL
"""


def ping_landing_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the delay between ping event time and landing time per day."""
    return quality.compute_landing_delays(read_table(spark, folder, "ais_pings"))


PING_LANDING_DELAYS_SQL = f"""
SELECT landed_at::DATE AS day, count(*) AS pings, count(*) FILTER (hours > 1) AS over_an_hour,
       count(*) FILTER (hours > 24) AS over_a_day, max(hours) AS longest_hours
FROM (SELECT landed_at, {inputs.parsed_time_sql("base_date_time")} AS sent_at,
             (floor(epoch(landed_at)) - floor(epoch(sent_at))) / 3600 AS hours FROM ais_pings)
WHERE hours IS NOT NULL GROUP BY day
"""


def vessel_position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find vessels with impossible position jumps, caused by bad position fixes or a shared ID."""
    return quality.detect_position_jumps(
        swap_coordinates(inputs.load_clean_pings(spark, folder))
    )


VESSEL_POSITION_JUMPS_SQL = f"""
SELECT vessel_id, count(*) AS legs, count(*) FILTER (jumped) AS jumps,
       max(km) FILTER (jumped) AS longest_jump_km
FROM (SELECT vessel_id, epoch(timestamp - lag(timestamp) OVER track) / 3600 AS hours,
             2 * 6371 * asin(least(1, sqrt(
                 sin((north - lag(north) OVER track) / 2) ** 2
                 + cos(north) * cos(lag(north) OVER track)
                 * sin((east - lag(east) OVER track) / 2) ** 2))) AS km,
             km > hours * 60 * 1.852e0 + 1 AS jumped
      FROM (SELECT DISTINCT vessel_id, timestamp, radians(longitude) AS north,
                   radians(latitude) AS east
            FROM ({inputs.CLEAN_PINGS_SQL}) WHERE abs(longitude) <= 90 AND abs(latitude) <= 180)
      WINDOW track AS (PARTITION BY vessel_id ORDER BY timestamp, north, east))
WHERE hours IS NOT NULL GROUP BY vessel_id HAVING jumps > 0
"""


def ping_port_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid pings with corrected coordinates and their assigned port, or `SEA` if none."""
    return inputs.load_located_pings(spark, folder).select(
        "vessel_id", "timestamp", "time", "latitude", "longitude", "speed", "port_id"
    )


PING_PORT_ASSIGNMENT_SQL = inputs.LOCATED_PINGS_SQL


def weather_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the weather table, with one score per known port and hour."""
    output_dir = new_scratch_path(spark, "weather")
    return stages.ingest_weather(
        spark,
        table_path(folder, "weather_payloads"),
        f"{output_dir}/weather",
        f"{output_dir}/rejects",
        table_path(folder, "ports"),
    )


WEATHER_INGEST_JOB_SQL = inputs.HOURLY_WEATHER_SQL


def weather_payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid weather responses with their rejection reason and API message."""
    rejected_df = get_rejected_responses(inputs.load_parsed_responses(spark, folder))
    return sink_parquet(rejected_df, new_scratch_path(spark, "weather_rejects")).drop(
        "payload"
    )


WEATHER_PAYLOAD_REJECTS_SQL = f"""
SELECT port_id, fetched_at, reason, message
FROM ({inputs.PARSED_RESPONSES_SQL}) WHERE reason IS NOT NULL
"""


def weather_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the weather responses in three batches and return the resulting history."""
    store = VersionedStore(spark, new_scratch_path(spark, "weather"))
    ports_df = read_table(spark, folder, "ports")
    for batch_df in split_by_arrival(
        read_table(spark, folder, "weather_payloads"), "fetched_at"
    ):
        history_df = merge_weather_load(store, batch_df, ports_df)
    return history_df


WEATHER_HISTORY_UPSERT_SQL = inputs.LATEST_RESPONSES_SQL
