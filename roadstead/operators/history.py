"""Analyze each port's hourly history. Features have at most one row per port and hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstead.functions.numbers import correlation
from roadstead.functions.risk import z_score
from roadstead.functions.times import DAY, HOUR, period_index, period_start
from roadstead.operators.sequences import (
    HOURLY_BLOCK,
    add_lookback_columns,
    split_hourly_with_overlap,
)
from roadstead.scratch import checkpoint

_BLOCK_HOURS = HOURLY_BLOCK // HOUR
_DAY_HOURS = DAY // HOUR


def _window_stats_expr(value: str, frame: str) -> Column:
    over = f"OVER (PARTITION BY port_id, block {frame})"
    return F.expr(
        f"""struct(count({value}) {over} AS n, coalesce(avg({value}) {over}, 0) AS mean,
                   coalesce(var_pop({value}) {over}, 0) AS variance,
                   min({value}) {over} AS low, max({value}) {over} AS high)"""
    )


def trailing_anomaly(features: DataFrame, hours: int = 168) -> DataFrame:
    """Compute the z-score of each row's dwell against the same port's previous `hours`.

    Spark recomputes a sliding window frame for every row. With blocks as long as the frame, a
    row's history is a prefix of its own block plus a suffix of the previous block. Both are
    running aggregates whose cost is independent of the frame length.
    """
    prefix_frame = "ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    suffix_frame = "ORDER BY place DESC RANGE UNBOUNDED PRECEDING"
    mean = "try_divide(recent.n * recent.mean + older.n * older.mean, history_rows)"
    sum_of_squares = (
        "recent.n * recent.variance + older.n * older.variance"
        " + pow(recent.mean - older.mean, 2) * recent.n * older.n / history_rows"
    )
    stddev = (
        "CASE WHEN least(recent.low, older.low) < greatest(recent.high, older.high)"
        f" THEN sqrt(({sum_of_squares}) / (history_rows - 1)) END"
    )
    return (
        split_hourly_with_overlap(features, hours, hours)
        .selectExpr(
            "*",
            f"hour % {hours} AS place",
            "if(is_lead_in, NULL, avg_dwell) AS own",
            "if(is_lead_in, avg_dwell, NULL) AS carried",
        )
        .withColumns(
            {
                "recent": _window_stats_expr("own", prefix_frame),
                "older": _window_stats_expr("carried", suffix_frame),
            }
        )
        .filter("NOT is_lead_in")
        .withColumn("history_rows", F.expr("recent.n + older.n"))
        .select(
            "port_id",
            "time",
            "history_rows",
            F.expr(f"{mean} AS history_mean"),
            z_score("own", mean, stddev).alias("anomaly_score"),
        )
    )


def find_coverage_gaps(features: DataFrame) -> DataFrame:
    """Find ranges of missing hours between each port's first hour and the table's last hour.

    Every port gets a sentinel row one hour after the table's last hour, so the open gap of a
    port that has stopped reporting is detected like any other gap.
    """
    hours = features.select("port_id", period_index("time", HOUR).alias("hour"))
    sentinel_hour = F.lit(hours.agg(F.max("hour") + 1).first()[0]).cast("long")
    sentinels = hours.select("port_id").distinct().withColumn("hour", sentinel_hour)
    with_previous = add_lookback_columns(
        hours.unionByName(sentinels),
        ["port_id"],
        F.floor(F.col("hour") / _BLOCK_HOURS),
        ["hour"],
        lambda window: {"previous": F.lag("hour").over(window)},
    )
    return with_previous.filter("hour > previous + 1").select(
        "port_id",
        period_start("previous + 1", HOUR).alias("gap_start"),
        period_start("hour - 1", HOUR).alias("gap_end"),
        F.expr("hour - previous - 1 AS absent_hours"),
        (F.col("hour") == sentinel_hour).alias("is_open"),
    )


def weather_dwell_correlation(
    features: DataFrame, lags: Sequence[int] = (0, 3, 6, 12, 24)
) -> DataFrame:
    """For each port and lag, correlate the weather score with dwell that many hours later."""
    window = Window.partitionBy("port_id", "block").orderBy("hour")
    lagged = [
        F.struct(
            F.lit(lag).alias("lag_hours"),
            F.max("weather_score")
            .over(window.rangeBetween(-lag, -lag))
            .alias("weather"),
        )
        for lag in lags
    ]
    weather = "nvl2(avg_dwell, weather, NULL)"
    dwell = "nvl2(weather, avg_dwell, NULL)"
    return (
        split_hourly_with_overlap(features, _BLOCK_HOURS, max(lags))
        .withColumn("lagged", F.array(*lagged))
        .filter("NOT is_lead_in")
        .select("port_id", "avg_dwell", F.inline("lagged"))
        .groupBy("port_id", "lag_hours")
        .agg(
            F.expr(f"count({weather}) AS pairs"),
            correlation(weather, dwell).alias("correlation"),
        )
    )


def _day_index_sql(hour: str) -> str:
    """Return a SQL expression that converts an hour index to its day index."""
    return f"floor(({hour}) / {_DAY_HOURS})"


def route_dwell_correlation(
    features: DataFrame, routes: DataFrame, lag: int = 24
) -> DataFrame:
    """For each route, correlate source dwell with destination dwell `lag` hours later.

    Each route is joined first to the endpoint with the shorter history (near), limited to days
    that the other endpoint (far) can match. This avoids join fan-out on hubs with many routes and
    hours, and spreads their work across tasks. Both joins use port and day as keys and match hours
    within the day, so they reuse one shuffle of the features.
    """
    series = features.select(
        "port_id",
        F.col("avg_dwell").alias("dwell"),
        period_index("time", HOUR).alias("hour"),
    )
    day = _day_index_sql("hour")
    port_days = checkpoint(
        series.groupBy("port_id", F.expr(day).alias("day")).agg(
            F.count("dwell").alias("hours")
        )
    )
    hours_per_port = checkpoint(port_days.groupBy("port_id").sum("hours"))
    edges = checkpoint(
        routes.distinct()
        .join(hours_per_port.toDF("src", "src_hours"), "src")
        .join(hours_per_port.toDF("dst", "dst_hours"), "dst")
        .selectExpr("src", "dst", "src_hours <= dst_hours AS forward")
        .withColumn("route", F.monotonically_increasing_id())
    )
    near_port = "if(forward, src, dst)"
    far_port = "if(forward, dst, src)"
    offset = f"if(forward, {lag}, {-lag})"
    # Unless the lag is a whole number of days, one day overlaps two days at the far endpoint.
    first_day, last_day = (
        _day_index_sql(f"day * {_DAY_HOURS} + {n} + {offset}")
        for n in (0, _DAY_HOURS - 1)
    )
    route_days = (
        edges.join(port_days, F.expr(f"port_id = {near_port}"))
        .withColumn("far_day", F.expr(f"explode(sequence({first_day}, {last_day}))"))
        .selectExpr(*edges.columns, "day AS near_day", "far_day")
        .join(port_days, F.expr(f"port_id = {far_port} AND day = far_day"), "left_semi")
    )
    observations = series.filter("hour IS NOT NULL AND dwell IS NOT NULL")
    correlations = (
        route_days.join(
            observations, F.expr(f"port_id = {near_port} AND {day} = near_day")
        )
        .withColumn("far_hour", F.expr(f"hour + {offset}"))
        .filter(f"far_day = {_day_index_sql('far_hour')}")
        .selectExpr("route", f"{far_port} AS far_port", "dwell AS walked", "far_hour")
        .join(
            observations,
            F.expr(f"port_id = far_port AND {day} = {_day_index_sql('far_hour')}"),
        )
        # Using the hour as a join key would require a second shuffle of the features.
        .filter("hour - far_hour = 0")
        .groupBy("route")
        .agg(
            F.count("*").alias("pairs"),
            correlation("walked", "dwell").alias("correlation"),
        )
    )
    return (
        edges.join(correlations, "route", "left")
        .drop("route", "forward")
        .fillna(0, ["pairs"])
    )
