"""Reference data for the monitored ports and the routes between them."""

from pyspark.sql import DataFrame, SparkSession

from roadstead import schemas
from roadstead.sources.tables import literal_table, scan_parquet

# London, New York and Los Angeles: id, latitude, longitude, latitude band and priority.
DEFAULT_PORTS = (
    ("PORT_A", 51.5085, -0.1257, 50.0, 53.0, 1),
    ("PORT_B", 40.7128, -74.0060, 39.0, 42.0, 2),
    ("PORT_C", 34.0522, -118.2437, 33.0, 35.0, 3),
)

# Directed routes between the default ports.
DEFAULT_ROUTES = (("PORT_C", "PORT_B"), ("PORT_B", "PORT_A"), ("PORT_C", "PORT_A"))


def load_ports(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load ports from `path`, or the three default ports if no path is given."""
    if path is None:
        return literal_table(spark, DEFAULT_PORTS, schemas.PORTS)
    return scan_parquet(spark, path, schemas.PORTS)


def load_routes(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load routes from `path`, or the default routes if no path is given."""
    if path is None:
        return literal_table(spark, DEFAULT_ROUTES, schemas.ROUTES)
    return scan_parquet(spark, path, schemas.ROUTES)
