"""Clean vessel position reports (pings). Every step supports batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead import schemas
from roadstead.functions.numbers import is_missing
from roadstead.functions.times import (
    hour_bucket,
    parse_timestamp,
    timestamp_literal,
    utc_now,
)
from roadstead.operators.shaping import with_column_once

# Maps raw field names to the standard column names used after ingestion.
PING_COLUMN_MAPPING = {
    "mmsi": "vessel_id",
    "base_date_time": "timestamp",
    "lat": "latitude",
    "lon": "longitude",
    "sog": "speed",
}
PING_COLUMNS = tuple(PING_COLUMN_MAPPING.values())


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] = PING_COLUMN_MAPPING
) -> DataFrame:
    """Rename raw fields to their standard column names."""
    return df.withColumnsRenamed(dict(mapping))


def parse_ping_time(pings: DataFrame) -> DataFrame:
    """Parse the `timestamp` string column. Unparseable values become null."""
    return with_column_once(pings, "timestamp", parse_timestamp("timestamp"))


def drop_incomplete(df: DataFrame, columns: Sequence[str] = PING_COLUMNS) -> DataFrame:
    """Drop rows with null or NaN in any of `columns`."""
    return df.dropna(subset=list(columns))


def filter_valid_speed(pings: DataFrame, min_speed: float = 0.0) -> DataFrame:
    """Drop pings whose speed is missing or below `min_speed`. There is no upper limit."""
    return pings.filter((F.col("speed") >= min_speed) & ~F.isnan("speed"))


def add_lineage(
    pings: DataFrame, source: str = "AIS", now: datetime | None = None
) -> DataFrame:
    """Add the `source` and `ingestion_time` lineage columns."""
    ingestion_time = timestamp_literal(now) if now else utc_now()
    return pings.withColumns(
        {"source": F.lit(source), "ingestion_time": ingestion_time}
    )


def parse_valid_pings(raw: DataFrame) -> DataFrame:
    """Return complete pings with a valid timestamp and non-negative speed.

    Adds the hour bucket as `time`. Does not deduplicate rows or swap the raw coordinates.
    """
    parsed = parse_ping_time(rename_columns(raw).select(*PING_COLUMNS))
    return filter_valid_speed(drop_incomplete(parsed)).withColumn(
        "time", hour_bucket("timestamp")
    )


def clean_ais(raw: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build the clean ping table: valid pings with lineage columns."""
    return add_lineage(parse_valid_pings(raw), now=now).select(
        *schemas.names(schemas.CLEAN_AIS)
    )


def get_rejected_pings(raw: DataFrame) -> DataFrame:
    """Return the raw rows `parse_valid_pings` drops, unchanged, with the first matching `reason`."""
    reason = (
        F.when(F.isnull("mmsi"), "no_vessel")
        .when(parse_timestamp("base_date_time").isNull(), "bad_time")
        .when(is_missing("lat") | is_missing("lon"), "no_position")
        .when(is_missing("sog"), "no_speed")
        .when(F.col("sog") < 0, "negative_speed")
    )
    return with_column_once(raw, "reason", reason).filter("reason IS NOT NULL")


def swap_coordinates(pings: DataFrame) -> DataFrame:
    """Swap `latitude` and `longitude`, because raw files list the longitude first."""
    return pings.withColumns(
        {"latitude": F.col("longitude"), "longitude": F.col("latitude")}
    )
