"""Vessel track analytics: port calls, stationary periods, voyages, sessions and anchorages.

A vessel's pings are ordered by time, port and speed. Tracks are partitioned into time blocks and
merged afterwards to avoid skew when many transponders share one vessel id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstead.config import SEA
from roadstead.functions.geo import is_valid_coordinate
from roadstead.functions.times import (
    DAY,
    HOUR,
    period_index,
    period_start,
    second_index,
)
from roadstead.operators.components import connected_components
from roadstead.operators.dwell import is_stationary, track_block_expr
from roadstead.operators.ports import filter_in_port
from roadstead.operators.sequences import (
    event_block_expr,
    partition_into_blocks,
    add_lookback_columns,
    add_running_totals,
    cumulative_frame,
)
from roadstead.scratch import checkpoint
from roadstead.session import get_shuffle_partitions

_TRACK_ORDER = ["timestamp", "port_id", "moving"]
_HOURS_PER_CHUNK = 1000

SESSION_GAP = 6 * HOUR


def _aggregate_by_timestamp(located_pings: DataFrame) -> DataFrame:
    """Collapse duplicate pings into a count per vessel, timestamp, port and motion state."""
    return (
        located_pings.groupBy(
            "vessel_id", "timestamp", "port_id", (~is_stationary()).alias("moving")
        )
        .agg(F.count("*").alias("pings"))
        .withColumn("second", second_index("timestamp"))
    )


def _add_previous_point(located_pings: DataFrame) -> DataFrame:
    """Aggregate pings into track points and add `previous_port` and `previous_second`."""
    return add_lookback_columns(
        _aggregate_by_timestamp(located_pings),
        ["vessel_id"],
        track_block_expr(located_pings),
        _TRACK_ORDER,
        lambda window: {
            "previous_port": F.lag("port_id").over(window),
            "previous_second": F.lag("second").over(window),
        },
    )


def _build_partial_runs(located_pings: DataFrame, condition: Column) -> DataFrame:
    """Return one row per run and time block, with runs numbered within each block.

    Pings that do not satisfy `condition` produce rows with a null `port_id`.
    """
    block = track_block_expr(located_pings)
    points, block_window = partition_into_blocks(
        _aggregate_by_timestamp(located_pings), ["vessel_id"], block, _TRACK_ORDER
    )
    run_port = F.when(condition, F.col("port_id"))
    is_run_start = condition & ~run_port.eqNullSafe(F.lag(run_port).over(block_window))
    return (
        points.withColumns(
            {
                "opens": is_run_start,
                "gap": F.col("second") - F.lag("second").over(block_window),
                "ends_block": F.lead("second").over(block_window).isNull(),
            }
        )
        .withColumn("number", F.count_if("opens").over(cumulative_frame(block_window)))
        .groupBy("_hash", "vessel_id", "_block", "number", run_port.alias("port_id"))
        .agg(
            F.expr("min(timestamp) AS started_at"),
            F.expr("max(timestamp) AS ended_at"),
            F.expr("sum(pings) AS pings"),
            F.expr("sum(if(opens OR moving, 0, gap)) AS stationary_seconds"),
            F.expr("bool_or(gap IS NULL) AS starts_block"),
            F.expr("bool_or(gap IS NULL AND NOT moving) AS starts_block_waiting"),
            F.expr("bool_or(ends_block) AS ends_block"),
        )
        .drop("_hash")
        .withColumnRenamed("_block", "block")
    )


def _compute_block_boundaries(partial_runs: DataFrame) -> DataFrame:
    """Compute each block's run number offset (`runs_before`) and boundary gap (`bridge`).

    The gap is in seconds and is null unless a run continues from the previous block.
    """
    vessel_window = Window.partitionBy("vessel_id").orderBy("block")
    continues_run = F.col("first_port") == F.lag("last_port").over(vessel_window)
    boundary_gap = second_index("started_at") - F.lag(second_index("ended_at")).over(
        vessel_window
    )
    new_runs = F.expr("runs - int(bridge IS NOT NULL)")
    return (
        partial_runs.groupBy("vessel_id", "block")
        .agg(
            F.expr("max(number) AS runs"),
            F.expr("max(port_id) FILTER (WHERE starts_block) AS first_port"),
            F.expr("max(port_id) FILTER (WHERE ends_block) AS last_port"),
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
        )
        .withColumn("bridge", F.when(continues_run, boundary_gap))
        .withColumn(
            "runs_before",
            F.sum(new_runs).over(cumulative_frame(vessel_window)) - F.col("runs"),
        )
        .select("vessel_id", "block", "bridge", "runs_before")
    )


def _find_runs(located_pings: DataFrame, condition: Column) -> DataFrame:
    """Find the maximal runs of consecutive pings in one port that all satisfy `condition`."""
    partial_runs = checkpoint(_build_partial_runs(located_pings, condition))
    stationary_seconds_sql = (
        "stationary_seconds + if(starts_block_waiting, zeroifnull(bridge), 0)"
    )
    return (
        partial_runs.filter("port_id IS NOT NULL")
        .join(_compute_block_boundaries(partial_runs), ["vessel_id", "block"])
        .groupBy("vessel_id", F.expr("runs_before + number AS run_no"), "port_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("pings").alias("pings"),
            F.sum(F.expr(stationary_seconds_sql)).alias("stationary_seconds"),
        )
    )


def port_calls(located_pings: DataFrame) -> DataFrame:
    """Return one row per port call.

    A ping at sea or in another port ends a call; a gap between pings does not.
    """
    renames = {
        "run_no": "call_no",
        "started_at": "arrived_at",
        "ended_at": "departed_at",
    }
    return _find_runs(located_pings, F.col("port_id") != SEA).withColumnsRenamed(
        renames
    )


def stationary_spells(located_pings: DataFrame) -> DataFrame:
    """Return one row per stationary period, with the number already in progress at that port.

    The queue length is a running total of start and end events, which avoids a range self-join.
    """
    stationary_runs = _find_runs(
        located_pings, (F.col("port_id") != SEA) & ~F.col("moving")
    )
    periods = checkpoint(
        stationary_runs.filter("ended_at > started_at").drop(
            "run_no", "stationary_seconds"
        )
    )
    queue_deltas = (
        periods.selectExpr(
            "port_id", "stack(2, started_at, 1, ended_at, -1) AS (instant, change)"
        )
        .groupBy("port_id", "instant")
        .agg(F.sum("change").alias("change"), F.expr("count_if(change > 0) AS starts"))
    )
    queue_lengths = add_running_totals(
        queue_deltas,
        ["port_id"],
        event_block_expr(queue_deltas, "port_id", "instant"),
        ["instant"],
        {"waiting": F.col("change")},
    ).selectExpr(
        "port_id", "instant AS started_at", "waiting - starts AS waiting_ahead"
    )
    return periods.join(queue_lengths, ["port_id", "started_at"]).select(
        *periods.columns, "waiting_ahead"
    )


def find_voyages(located_pings: DataFrame) -> DataFrame:
    """Return one row per voyage between stops in two ports, with its duration in `seconds`."""
    return (
        _add_previous_point(filter_in_port(located_pings).filter(is_stationary()))
        .filter("previous_port != port_id")
        .selectExpr(
            "previous_port AS src",
            "port_id AS dst",
            "vessel_id",
            "second - previous_second AS seconds",
        )
    )


def aggregate_route_traffic(voyages: DataFrame) -> DataFrame:
    """Count the `voyages` and distinct `vessels` on each route."""
    return voyages.groupBy("src", "dst").agg(
        F.count("*").alias("voyages"), F.count_distinct("vessel_id").alias("vessels")
    )


def observed_routes(located_pings: DataFrame) -> DataFrame:
    """Return the observed routes with their traffic counts and exact median transit time."""
    route_keys = ["src", "dst"]
    voyages = checkpoint(find_voyages(located_pings))
    cumulative_counts = add_running_totals(
        voyages.groupBy(*route_keys, "seconds").agg(F.count("*").alias("equal")),
        route_keys,
        F.floor(F.col("seconds") / DAY),
        ["seconds"],
        {"at_most": F.col("equal")},
    )
    return (
        cumulative_counts.join(checkpoint(aggregate_route_traffic(voyages)), route_keys)
        .filter("2 * at_most >= voyages AND 2 * (at_most - equal) <= voyages")
        .groupBy(*route_keys, "voyages", "vessels")
        .agg((F.avg("seconds") / HOUR).alias("median_hours"))
    )


def compute_hourly_occupancy(located_pings: DataFrame) -> DataFrame:
    """Compute waiting seconds and vessels per port-hour, splitting waits over the hours they span.

    A vessel that waits for a full hour has no other interval in that hour. These rows drop the
    vessel id and are pre-aggregated before the shuffle, which keeps long waits cheap. Chunks of
    very long waits are first repartitioned across all tasks to avoid skew.
    """
    waits = _add_previous_point(located_pings).filter(
        "port_id = previous_port AND NOT moving AND second > previous_second"
    )
    first_hour = f"previous_second DIV {HOUR}"
    last_hour = f"(second - 1) DIV {HOUR}"
    chunk_end = f"least(piece + {_HOURS_PER_CHUNK - 1}, {last_hour})"
    overlap = (
        f"least(second, (hour + 1) * {HOUR}) - greatest(previous_second, hour * {HOUR})"
    )
    chunks = filter_in_port(waits).withColumn(
        "piece",
        F.expr(f"explode(sequence({first_hour}, {last_hour}, {_HOURS_PER_CHUNK}))"),
    )
    is_long = F.expr(f"{last_hour} - {first_hour} >= {_HOURS_PER_CHUNK}")
    num_partitions = get_shuffle_partitions(located_pings.sparkSession)
    return (
        chunks.filter(~is_long)
        .union(chunks.filter(is_long).repartition(num_partitions, "port_id", "piece"))
        .withColumn("hour", F.expr(f"explode(sequence(piece, {chunk_end}))"))
        .withColumn("seconds", F.expr(overlap))
        .groupBy(
            "port_id",
            "hour",
            F.expr(f"if(seconds < {HOUR}, vessel_id, NULL) AS vessel"),
        )
        .agg(F.sum("seconds").alias("seconds"), F.count("*").alias("intervals"))
        .groupBy("port_id", period_start("hour", HOUR).alias("time"))
        .agg(
            F.sum("seconds").alias("waiting_seconds"),
            F.expr("sum(if(vessel IS NULL, intervals, 1)) AS waiting_vessels"),
        )
    )


def _session_aggs() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("pings").alias("pings"),
        F.sum("stationary_pings").alias("stationary_pings"),
    ]


def build_partial_sessions(
    in_port_pings: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate pings per vessel, port and time bucket of `gap_seconds`.

    A bucket is no longer than the session gap, so all of its pings belong to the same session.
    """
    return (
        in_port_pings.withColumns(
            {
                "first_seen": F.col("timestamp"),
                "last_seen": F.col("timestamp"),
                "pings": F.lit(1),
                "stationary_pings": is_stationary().cast("int"),
            }
        )
        .groupBy(
            "vessel_id",
            "port_id",
            period_index("timestamp", gap_seconds).alias("period"),
        )
        .agg(*_session_aggs())
        .drop("period")
    )


def merge_sessions(sessions: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Merge partial or full sessions per vessel and port that are at most `gap_seconds` apart.

    Each window partition holds a few pre-aggregated rows per day rather than individual pings.
    """
    window = Window.partitionBy("vessel_id", "port_id").orderBy(
        "first_seen", "last_seen"
    )
    previous_end = F.max("last_seen").over(cumulative_frame(window, -1))
    is_new_session = F.col("first_seen") > previous_end + F.expr(
        f"INTERVAL {gap_seconds} SECONDS"
    )
    return (
        sessions.withColumn("opens", is_new_session)
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy("vessel_id", "port_id", "session")
        .agg(*_session_aggs())
        .drop("session")
    )


def anchorage_zones(
    pings: DataFrame, cells_per_degree: int = 100, min_pings: int = 5
) -> DataFrame:
    """Cluster adjacent grid cells with at least `min_pings` stationary pings each into zones.

    `pings` must have true coordinates. Each zone is identified by its lowest-numbered cell.
    """
    # The row width exceeds 360 degrees, so the end of one row is never adjacent to the next row.
    row_width = 4 * 180 * cells_per_degree
    cells = checkpoint(
        pings.filter(is_stationary() & is_valid_coordinate("latitude", "longitude"))
        .groupBy(
            F.floor(F.col("latitude") * cells_per_degree).alias("cell_y"),
            F.floor(F.col("longitude") * cells_per_degree).alias("cell_x"),
        )
        .agg(F.count("*").alias("pings"))
        .filter(F.col("pings") >= min_pings)
        .withColumn("cell", F.col("cell_y") * row_width + F.col("cell_x"))
    )
    forward_neighbours = [
        F.col("cell") + offset
        for offset in (1, row_width - 1, row_width, row_width + 1)
    ]
    candidate_edges = cells.select(
        F.col("cell").alias("src"), F.explode(F.array(*forward_neighbours)).alias("dst")
    )
    edges = candidate_edges.join(cells.selectExpr("cell AS dst"), "dst", "left_semi")
    zone_y = F.floor(F.col("component") / row_width + 0.5)
    return connected_components(cells, edges, "cell", "pings").select(
        F.col("cell_y").cast("int"),
        F.col("cell_x").cast("int"),
        "pings",
        zone_y.cast("int").alias("zone_y"),
        (F.col("component") - zone_y * row_width).cast("int").alias("zone_x"),
        F.col("component_size").alias("zone_pings"),
    )
