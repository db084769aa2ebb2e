"""DDL schemas of the input and stage tables. All timestamps are timezone-naive UTC."""

from functools import cache

from pyspark.sql.types import StructType

# Raw position reports have swapped coordinates: `lat` holds the longitude and `lon` the latitude.
AIS_RAW = "mmsi STRING, base_date_time STRING, lat DOUBLE, lon DOUBLE, sog DOUBLE"
AIS_LANDED = f"{AIS_RAW}, landed_at TIMESTAMP_NTZ"
FILE_LINES = "file_name STRING, line_no BIGINT, line_text STRING"
WEATHER_PAYLOADS = "port_id STRING, fetched_at TIMESTAMP_NTZ, payload STRING"
PORTS = (
    "port_id STRING, latitude DOUBLE, longitude DOUBLE, lat_min DOUBLE, lat_max DOUBLE, "
    "priority INT"
)
ROUTES = "src STRING, dst STRING"
PORT_HOURS = (
    "port_id STRING, hour_start TIMESTAMP_NTZ, avg_dwell DOUBLE, vessel_count BIGINT, "
    "weather_score DOUBLE"
)
INCIDENTS = (
    "incident_id BIGINT, port_id STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, "
    "cause STRING"
)
REPORT_FEED = (
    "feed_id BIGINT, published_at TIMESTAMP_NTZ, port_id STRING, time_text STRING, "
    "total_system_risk DOUBLE, risk_delta DOUBLE, final_status STRING, temporal_risk DOUBLE"
)

CLEAN_AIS = (
    "vessel_id STRING, timestamp TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE, speed DOUBLE, "
    "source STRING, ingestion_time TIMESTAMP_NTZ, time TIMESTAMP_NTZ"
)
WEATHER = "port_id STRING, latitude DOUBLE, longitude DOUBLE, time TIMESTAMP_NTZ, weather_score DOUBLE"
FEATURES = (
    "port_id STRING, time TIMESTAMP_NTZ, avg_dwell DOUBLE, vessel_count BIGINT, "
    "weather_score DOUBLE, anomaly_score DOUBLE"
)
RISK_SCORES = "port_id STRING, final_risk DOUBLE"
REPORT = (
    f"{FEATURES}, graph_risk DOUBLE, a_norm DOUBLE, g_norm DOUBLE, e_norm DOUBLE, "
    "baseline_risk DOUBLE, total_system_risk DOUBLE, risk_delta DOUBLE, high_risk_flag BOOLEAN, "
    "final_status STRING, temporal_risk DOUBLE"
)


@cache
def struct(schema: str) -> StructType:
    """Parse a DDL schema string into a StructType."""
    return StructType.fromDDL(schema)


def names(schema: str) -> list[str]:
    """Return the column names of a DDL schema, in order."""
    return struct(schema).fieldNames()
