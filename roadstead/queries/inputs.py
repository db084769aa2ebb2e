"""Input loaders and reference SQL shared across queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadstead.operators import feed, scoring, weather
from roadstead.operators.features import anomaly_score, normalize_archive
from roadstead.operators.graph import risk_vertices
from roadstead.operators.pings import parse_valid_pings
from roadstead.operators.ports import locate_pings, locate_in_port_pings
from roadstead.sources.dataset import read_table

# Models and calibrations are fit on archive rows before this cutoff and applied to the rest.
TRAINING_CUTOFF = datetime(2023, 11, 1)


def parsed_time_sql(column: str) -> str:
    """Build SQL that parses `column` as a UTC timestamp, or null if invalid."""
    local_pattern = r"\d{4}(?:-\d\d(?:-\d\d(?:[ T](?:[01]\d|2[0-3])(?::\d\d(?::\d\d(?:\.\d+)?)?)?)?)?)?"
    pattern = rf"'^ *({local_pattern})(?:Z|([+-])(\d\d):?(\d\d)?)? *$'"
    local_time, sign, hours, minutes = (
        f"regexp_extract({column}, {pattern}, {n})" for n in (1, 2, 3, 4)
    )
    offset = f"('0' || {hours})::INT * 60 + ('0' || {minutes})::INT"
    return f"""CASE WHEN {local_time} >= '0001' THEN
        try_cast({local_time} || substr('0000-01-01 00:00:00', length({local_time}) + 1) AS TIMESTAMP)
        - to_minutes(if({sign} = '-', -1, 1) * ({offset}))
    END"""


def csv_fields_sql(line: str) -> str:
    """Build SQL that splits the CSV `line` into a list of fields, with empty fields as null."""
    return f"""[
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ]"""


def number_sql(expr: str) -> str:
    """Build SQL that parses `expr` as a decimal number or NaN, or null if invalid."""
    pattern = r"' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_cast({expr} AS DOUBLE) END"


def _nan_to_null_sql(*columns: str) -> str:
    return ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns)


def valid_pings_sql(raw_table: str) -> str:
    """Build SQL that selects valid pings from `raw_table`, with coordinates still swapped."""
    return f"""
    SELECT mmsi AS vessel_id, timestamp, lat AS latitude, lon AS longitude, sog AS speed,
           date_trunc('hour', timestamp) AS time
    FROM (SELECT *, {parsed_time_sql("base_date_time")} AS timestamp FROM {raw_table})
    WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL AND sog >= 0
      AND NOT (isnan(lat) OR isnan(lon) OR isnan(sog))
    """


def load_clean_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid pings, with latitude and longitude still swapped."""
    return parse_valid_pings(read_table(spark, folder, "ais_pings"))


CLEAN_PINGS_SQL = valid_pings_sql("ais_pings")


def load_located_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid pings with corrected coordinates and their assigned port, or `SEA` if none."""
    return locate_pings(
        load_clean_pings(spark, folder), read_table(spark, folder, "ports")
    )


LOCATED_PINGS_SQL = f"""
SELECT vessel_id, timestamp, time, ping.longitude AS latitude, ping.latitude AS longitude, speed,
       coalesce((SELECT port_id FROM ports WHERE ping.longitude BETWEEN lat_min AND lat_max
                   AND NOT isnan(lat_max)
                 ORDER BY priority, port_id LIMIT 1), 'SEA') AS port_id
FROM ({CLEAN_PINGS_SQL}) ping
"""


def load_in_port_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Load pings assigned to a port, excluding those at sea."""
    return locate_in_port_pings(
        load_clean_pings(spark, folder), read_table(spark, folder, "ports")
    )


IN_PORT_PINGS_SQL = f"SELECT * FROM ({LOCATED_PINGS_SQL}) WHERE port_id <> 'SEA'"


def load_parsed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Load and parse all weather responses. Invalid responses have null measurements."""
    return weather.parse_responses(read_table(spark, folder, "weather_payloads"))


PARSED_RESPONSES_SQL = """
SELECT port_id, fetched_at, payload,
       CASE WHEN body IS NULL THEN 'not_object'
            WHEN coalesce(json_type(body, '$.wind'), 'NULL') = 'NULL' THEN 'no_wind'
            WHEN json_type(body, '$.wind') <> 'OBJECT'
              OR json_type(body, '$.rain') NOT IN ('OBJECT', 'NULL')
              OR json_type(body, '$.wind.speed') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
              OR json_type(body, '$.rain.1h') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
            THEN 'bad_value' END AS reason,
       if(json_type(body, '$.message') = 'VARCHAR', body ->> '$.message', 'No wind data')
           AS message,
       if(reason IS NULL, coalesce((body ->> '$.wind.speed')::DOUBLE, 0), NULL) AS wind_speed,
       if(reason IS NULL, coalesce((body ->> '$.rain.1h')::DOUBLE, 0), NULL) AS rain_1h
FROM (SELECT *, CASE WHEN json_valid(payload)
                     THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
      FROM weather_payloads)
"""


def load_scored_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Load accepted weather responses with their hour and weather score."""
    return weather.get_accepted_responses(load_parsed_responses(spark, folder))


SCORED_RESPONSES_SQL = f"""
SELECT port_id, date_trunc('hour', fetched_at) AS time, fetched_at,
       least(wind_speed / 20 + rain_1h / 10, 1) AS weather_score
FROM ({PARSED_RESPONSES_SQL}) WHERE reason IS NULL
"""

LATEST_RESPONSES_SQL = f"""
SELECT * FROM ({SCORED_RESPONSES_SQL}) WHERE port_id IN (SELECT port_id FROM ports)
QUALIFY row_number() OVER (PARTITION BY port_id, time
                           ORDER BY fetched_at DESC, weather_score DESC) = 1
"""


def load_hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Load one weather score per known port and hour."""
    ports_df = read_table(spark, folder, "ports")
    return weather.build_weather_observations(
        load_scored_responses(spark, folder), ports_df
    )


HOURLY_WEATHER_SQL = f"""
SELECT port_id, latitude, longitude, time, weather_score
FROM ({LATEST_RESPONSES_SQL}) JOIN ports USING (port_id)
"""


def load_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Load the port-hour archive, with `hour_start` renamed to `time`."""
    return normalize_archive(read_table(spark, folder, "port_hours"))


ARCHIVE_SQL = f"""
SELECT port_id, hour_start AS time, vessel_count, {_nan_to_null_sql("avg_dwell", "weather_score")}
FROM port_hours
"""


def rename_time_to_hour_start(df: DataFrame) -> DataFrame:
    """Rename `time` to `hour_start` to match the archive schema."""
    return df.withColumnRenamed("time", "hour_start")


def with_anomaly_sql(hourly_sql: str, window_spec: str = "") -> str:
    """Build SQL that adds a dwell z-score over `window_spec` to each row of `hourly_sql`."""
    return f"""
    SELECT *, CASE WHEN min(avg_dwell) OVER scope < max(avg_dwell) OVER scope
                   THEN (avg_dwell - avg(avg_dwell) OVER scope) / stddev_samp(avg_dwell) OVER scope
              END AS anomaly_score
    FROM ({hourly_sql}) WINDOW scope AS ({window_spec})
    """


def load_archive_features(spark: SparkSession, folder: str) -> DataFrame:
    """Load the port-hour archive with anomaly scores."""
    return anomaly_score(load_archive(spark, folder)).drop("mean_dwell", "std_dwell")


ARCHIVE_FEATURES_SQL = with_anomaly_sql(ARCHIVE_SQL)


def vertices_sql(features_sql: str) -> str:
    """Build SQL for the latest row per port in `features_sql`, with normalized load and risk."""
    return f"""
    SELECT * EXCLUDE (anomaly_score), vessel_count / max(vessel_count) OVER () AS normalized_load,
           anomaly_score AS risk
    FROM (FROM ({features_sql}) QUALIFY row_number() OVER (PARTITION BY port_id ORDER BY time DESC) = 1)
    """


def load_archive_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Load each archived port's latest features, normalized load and initial risk."""
    return risk_vertices(load_archive_features(spark, folder))


ARCHIVE_VERTICES_SQL = vertices_sql(ARCHIVE_FEATURES_SQL)


def load_scored_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Load the port-hour archive with network risk, scaled signals and risk scores."""
    routes_df = read_table(spark, folder, "routes")
    return scoring.score_with_propagation(load_archive(spark, folder), routes_df)


def load_labelled_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Load the scored archive with risk flags and status labels."""
    return scoring.label_with_exact_thresholds(load_scored_archive(spark, folder))


def load_feed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Load all published report rows, dropping the time column to avoid reading and parsing it."""
    return feed.report_rows(read_table(spark, folder, "report_feed").drop("time_text"))


def load_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load all published report rows, parsing timestamps and replacing NaN with null."""
    return feed.report_rows(read_table(spark, folder, "report_feed"))


FEED_ROWS_SQL = f"""
SELECT feed_id, published_at, port_id, {parsed_time_sql("time_text")} AS time, final_status,
       {_nan_to_null_sql("total_system_risk", "risk_delta", "temporal_risk")}
FROM report_feed
"""
