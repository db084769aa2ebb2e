"""Hourly features per port: dwell, traffic, weather and dwell anomaly score."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstead import schemas
from roadstead.functions.numbers import nan_to_null, sample_stddev, sql_double
from roadstead.functions.risk import z_score
from roadstead.operators.dwell import (
    avg_dwell_expr,
    compute_dwell_sums,
    track_block_expr,
    aggregate_track_points,
)
from roadstead.operators.ports import locate_in_port_pings
from roadstead.operators.statistics import attach_global_stats
from roadstead.operators.weather import fill_missing_weather, join_weather
from roadstead.scratch import checkpoint


def normalize_archive(port_hours: DataFrame) -> DataFrame:
    """Map archived port-hours to the feature column names and convert NaN to null."""
    return port_hours.select(
        "port_id",
        F.col("hour_start").alias("time"),
        nan_to_null("avg_dwell").alias("avg_dwell"),
        "vessel_count",
        nan_to_null("weather_score").alias("weather_score"),
    )


def build_features_from_sums(
    dwell_sums: DataFrame, weather: DataFrame | None = None
) -> DataFrame:
    """Build `avg_dwell`, `vessel_count` and, given `weather`, `weather_score` from hourly sums.

    All pings in a port-hour share one weather score, so it is joined after aggregation.
    """
    hourly = dwell_sums.select("port_id", "time", avg_dwell_expr(), "vessel_count")
    return (
        hourly
        if weather is None
        else fill_missing_weather(join_weather(hourly, weather))
    )


def build_port_hour_features(
    in_port_pings: DataFrame, weather: DataFrame | None = None
) -> DataFrame:
    """Aggregate pings to one row per port and hour. `vessel_count` counts pings, not vessels."""
    return build_features_from_sums(
        compute_dwell_sums(
            aggregate_track_points(in_port_pings), track_block_expr(in_port_pings)
        ),
        weather,
    )


def _dwell_stats_aggs() -> list[Column]:
    mean = F.avg("avg_dwell")
    stddev = sample_stddev("avg_dwell")
    return [mean.alias("mean_dwell"), stddev.alias("std_dwell")]


def compute_dwell_stats(features: DataFrame) -> DataFrame:
    """Return one row with the global mean and sample standard deviation of `avg_dwell`."""
    return features.agg(*_dwell_stats_aggs())


def anomaly_score(features: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Add `mean_dwell`, `std_dwell` and the dwell z-score, `anomaly_score`.

    The statistics are computed from `features` unless `stats` is provided.
    """
    with_stats = attach_global_stats(
        features, compute_dwell_stats(features) if stats is None else stats
    )
    return with_stats.withColumn(
        "anomaly_score", z_score("avg_dwell", "mean_dwell", "std_dwell")
    )


class SummarizedFeatures(NamedTuple):
    """A features table and its summary of three rows per port.

    `outline` holds each port's latest row, plus two rows with a null `time` containing its
    per-column minimums and maximums. These are sufficient for risk propagation and scaling.
    """

    features: DataFrame
    outline: DataFrame


def summarize_features(hourly: DataFrame) -> SummarizedFeatures:
    """Summarize port-hours in a single pass, adding `anomaly_score` if the column is missing."""
    value_cols = [name for name in hourly.columns if name not in ("port_id", "time")]
    latest_row = F.struct(
        *[F.max_by(name, "time").alias(name) for name in ("time", *value_cols)]
    )
    null_time = F.lit(None).cast("timestamp_ntz").alias("time")
    min_max_rows = [
        F.struct(null_time, *[agg(c).alias(c) for c in value_cols])
        for agg in (F.min, F.max)
    ]
    summary = checkpoint(
        hourly.rollup("port_id").agg(
            F.grouping_id().alias("level"),
            F.array(latest_row, *min_max_rows).alias("rows"),
            *_dwell_stats_aggs()
        )
    )
    tables = hourly, summary.filter("level = 0").select("port_id", F.inline("rows"))
    if "anomaly_score" in value_cols:
        return SummarizedFeatures(*tables)
    global_stats = (
        summary.filter("level = 1").select("mean_dwell", "std_dwell").collect()
    )
    anomaly_expr = z_score(
        "avg_dwell", *map(sql_double, global_stats[0] if global_stats else (None, None))
    )
    return SummarizedFeatures(
        *[table.withColumn("anomaly_score", anomaly_expr) for table in tables]
    )


def build_features_from_pings(
    cleaned_pings: DataFrame, weather: DataFrame, ports: DataFrame, crossed: bool = True
) -> DataFrame:
    """Build the features table from cleaned pings and weather data, scanning the pings once."""
    hourly = checkpoint(
        build_port_hour_features(
            locate_in_port_pings(cleaned_pings, ports, crossed), weather
        )
    )
    return anomaly_score(hourly).select(*schemas.names(schemas.FEATURES))


def get_top_anomalies(in_port_pings: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` port-hours with the highest dwell anomaly scores."""
    return (
        anomaly_score(checkpoint(build_port_hour_features(in_port_pings)))
        .filter("anomaly_score IS NOT NULL")
        .drop("mean_dwell", "std_dwell")
        .orderBy(F.desc("anomaly_score"), "port_id", "time")
        .limit(k)
    )
