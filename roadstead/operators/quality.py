"""Data quality checks for ping issues that survive cleaning but distort dwell times and routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.functions.geo import (
    KM_PER_NAUTICAL_MILE,
    is_valid_coordinate,
    to_cartesian,
    great_circle_distance_km,
)
from roadstead.functions.times import DAY, HOUR, exact_elapsed_hours, second_index
from roadstead.operators.pings import parse_ping_time, rename_columns
from roadstead.operators.sequences import event_block_expr, add_lookback_columns


def detect_position_jumps(
    pings: DataFrame, max_knots: float = 60.0, tolerance_km: float = 1.0
) -> DataFrame:
    """Find vessels whose implied speed between consecutive pings exceeds `max_knots`.

    An outlier position causes a few jumps; an id shared by several transponders jumps on most of
    its `legs`. `pings` must have corrected coordinates. `tolerance_km` allows for position error.
    """
    order_cols = ["timestamp", "latitude", "longitude"]
    positions = (
        pings.filter(is_valid_coordinate("latitude", "longitude"))
        .select("vessel_id", *order_cols)
        .distinct()
    )
    legs = add_lookback_columns(
        positions,
        ["vessel_id"],
        event_block_expr(pings, "vessel_id", "timestamp"),
        order_cols,
        lambda window: {"previous": F.lag(F.struct(*order_cols)).over(window)},
    ).filter("previous IS NOT NULL")
    endpoints = {
        "here": to_cartesian("latitude", "longitude"),
        "there": to_cartesian("previous.latitude", "previous.longitude"),
    }
    max_distance_km = (
        exact_elapsed_hours("previous.timestamp", "timestamp")
        * max_knots
        * KM_PER_NAUTICAL_MILE
    )
    return (
        legs.withColumns(endpoints)
        .withColumn("km", great_circle_distance_km("here", "there"))
        .withColumn("jumped", F.col("km") > max_distance_km + tolerance_km)
        .groupBy("vessel_id")
        .agg(
            F.count("*").alias("legs"),
            F.count_if("jumped").alias("jumps"),
            F.expr("max(km) FILTER (WHERE jumped) AS longest_jump_km"),
        )
        .filter("jumps > 0")
    )


def compute_landing_delays(raw_df: DataFrame) -> DataFrame:
    """Summarize ingestion latency per landing date for pings with a parseable timestamp.

    This shows how long late data keeps changing published hours, and how far back a merge must rewrite.
    """
    return (
        parse_ping_time(rename_columns(raw_df))
        .filter("timestamp IS NOT NULL")
        .withColumn("delay", second_index("landed_at") - second_index("timestamp"))
        .groupBy(F.col("landed_at").cast("date").alias("day"))
        .agg(
            F.expr("count(*) AS pings"),
            F.expr(f"count_if(delay > {HOUR}) AS over_an_hour"),
            F.expr(f"count_if(delay > {DAY}) AS over_a_day"),
            F.expr(f"max(delay) / {HOUR} AS longest_hours"),
        )
    )
