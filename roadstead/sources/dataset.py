"""Read input tables from a dataset folder, where each is stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from roadstead import schemas
from roadstead.sources.tables import scan_parquet

TABLES = {
    "ais_pings": schemas.AIS_LANDED,
    "ais_lines": schemas.FILE_LINES,
    "weather_payloads": schemas.WEATHER_PAYLOADS,
    "ports": schemas.PORTS,
    "routes": schemas.ROUTES,
    "port_hours": schemas.PORT_HOURS,
    "incidents": schemas.INCIDENTS,
    "report_feed": schemas.REPORT_FEED,
    "report_lines": schemas.FILE_LINES,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return scan_parquet(spark, table_path(folder, name), TABLES[name])
