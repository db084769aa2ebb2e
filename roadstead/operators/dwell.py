"""Compute dwell: the time attributed to stationary pings.

A ping's gap is the uncapped time since the same vessel's previous in-port ping, at any port.
A stationary ping's entire gap is attributed to its own port and hour; a moving ping contributes 0.
Timestamp ties are broken by port and speed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstead.config import STATIONARY_SPEED_THRESHOLD
from roadstead.functions.times import HOUR, period_start, second_index
from roadstead.operators.sequences import (
    event_block_expr,
    partition_into_blocks,
    add_lookback_columns,
)
from roadstead.operators.shaping import repeat_rows
from roadstead.scratch import checkpoint

# Integer measures that are additive across vessels, hours and loads.
DWELL_SUM_COLUMNS = ("vessel_count", "stationary_pings", "dwell_seconds", "dwell_pings")


def is_stationary(speed_threshold: float = STATIONARY_SPEED_THRESHOLD) -> Column:
    """Return a predicate that is true when a ping's speed is below `speed_threshold`."""
    return F.col("speed") < speed_threshold


def flag_stationary(
    pings: DataFrame, speed_threshold: float = STATIONARY_SPEED_THRESHOLD
) -> DataFrame:
    """Add `is_stationary` as 1 or 0."""
    return pings.withColumn("is_stationary", is_stationary(speed_threshold).cast("int"))


def track_block_expr(pings: DataFrame) -> Column:
    """Build the time block expression for vessel tracks in `pings` or any table derived from it."""
    return event_block_expr(pings, "vessel_id", "timestamp")


def add_ping_gap(pings: DataFrame) -> DataFrame:
    """Add `time_diff`: whole seconds since the vessel's previous ping, null for its first.

    Pings are deduplicated before sorting. Duplicates always have a gap of 0 and are added back.
    """
    deduplicated = pings.groupBy(*pings.columns).agg(F.count("*").alias("copies"))
    sort_keys = dict.fromkeys(["timestamp", "port_id", "speed", *deduplicated.columns])
    with_gaps = add_lookback_columns(
        deduplicated.withColumn("second", second_index("timestamp")),
        ["vessel_id"],
        track_block_expr(pings),
        list(sort_keys),
        lambda window: {"time_diff": F.col("second") - F.lag("second").over(window)},
    ).drop("second", "copies")
    duplicates = repeat_rows(
        deduplicated.withColumn("copies", F.col("copies") - 1), "copies"
    )
    return with_gaps.unionByName(duplicates.withColumn("time_diff", F.lit(0)))


def add_dwell_time(pings: DataFrame) -> DataFrame:
    """Add `dwell_time` in hours; it is null for a stationary first ping."""
    dwell_hours = F.when(
        F.col("is_stationary") == 1, F.col("time_diff") / HOUR
    ).otherwise(0.0)
    return pings.withColumn("dwell_time", dwell_hours)


def compute_ping_dwell(in_port_pings: DataFrame) -> DataFrame:
    """Compute the gap, stationary flag and dwell time for each in-port ping."""
    pings = in_port_pings.select("vessel_id", "timestamp", "port_id", "speed")
    return add_dwell_time(flag_stationary(add_ping_gap(pings)))


def aggregate_track_points(in_port_pings: DataFrame) -> DataFrame:
    """Count pings per vessel, second, port and `moving` flag.

    Gaps are whole seconds, so this pre-aggregation does not affect dwell sums. It also bounds the
    row count per time block, regardless of how many transponders share a vessel ID.
    """
    moving = (~is_stationary()).alias("moving")
    second = second_index("timestamp").alias("second")
    return in_port_pings.groupBy("vessel_id", second, "port_id", moving).agg(
        F.min("timestamp").alias("timestamp"), F.count("*").alias("pings")
    )


def merge_dwell_sums(
    partial_sums: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Sum the partial `DWELL_SUM_COLUMNS` per port, hour and `by`, and compute any `extra_aggs`."""
    sum_aggs = [F.expr(f"sum({name}) AS {name}") for name in DWELL_SUM_COLUMNS]
    return partial_sums.groupBy(*by, "port_id", "time").agg(*sum_aggs, *extra_aggs)


def _compute_block_sums(
    points: DataFrame, block_expr: Column, by: Sequence[str]
) -> DataFrame:
    """Compute partial dwell sums from the gaps within each time block.

    Each block's boundary points (first and last) remain separate rows, described by `seam`.
    """
    sort_keys = ["timestamp", "port_id", "moving"]
    partitioned, block_window = partition_into_blocks(
        points, [*by, "vessel_id"], block_expr, sort_keys
    )
    window_cols = {
        "gap": F.col("second") - F.lag("second").over(block_window),
        "is_last": F.lead("second").over(block_window).isNull(),
    }
    boundary_struct = "struct(vessel_id, second, moving, gap IS NULL AS is_first)"
    return (
        partitioned.withColumns(window_cols)
        .withColumn(
            "seam", F.expr(f"if(gap IS NULL OR is_last, {boundary_struct}, NULL)")
        )
        .groupBy(*by, "port_id", F.expr(f"second DIV {HOUR} AS time"), "seam")
        .agg(
            F.expr("sum(pings) AS vessel_count"),
            F.expr("sum(if(moving, 0, pings)) AS stationary_pings"),
            F.expr("sum(if(moving, 0, coalesce(gap, 0))) AS dwell_seconds"),
            F.expr("sum(pings) - count_if(NOT moving AND gap IS NULL) AS dwell_pings"),
        )
        .withColumn("time", period_start("time", HOUR))
    )


def compute_dwell_sums(
    points: DataFrame, block_expr: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate track points into `DWELL_SUM_COLUMNS` per port, hour (`time`) and `by`.

    This is the most expensive step in the pipeline, so the points are sorted only once. They are
    aggregated within each time block (see `track_block_expr`), then the gaps between blocks are
    added from the boundary rows.
    """
    block_sums = checkpoint(_compute_block_sums(points, block_expr, by))
    sort_keys = "seam.second", F.desc("seam.is_first")
    vessel_window = Window.partitionBy(*by, "seam.vessel_id").orderBy(*sort_keys)
    boundary_gaps = (
        block_sums.filter("seam IS NOT NULL")
        .withColumn(
            "gap", F.col("seam.second") - F.lag("seam.second").over(vessel_window)
        )
        .filter("seam.is_first AND NOT seam.moving AND gap IS NOT NULL")
        .selectExpr(*by, "port_id", "time", "gap AS dwell_seconds", "1 AS dwell_pings")
    )
    return merge_dwell_sums(
        block_sums.unionByName(boundary_gaps, allowMissingColumns=True), by=by
    )


def avg_dwell_expr() -> Column:
    """Compute `avg_dwell` in hours from integer sums, so the result is independent of row order."""
    return F.expr(f"try_divide(dwell_seconds, dwell_pings * {HOUR}) AS avg_dwell")
