"""Point-in-time backtest of network risk as of the end of each past week.

All weeks run as scenarios in a single propagation, so the features are scanned twice and the
routes are joined once per step, regardless of the number of weeks.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstead.config import DEFAULT_MODEL, RiskModel
from roadstead.functions.risk import z_score
from roadstead.functions.times import WEEK, period_index, period_start
from roadstead.operators.graph import get_latest_port_state, propagate_risk
from roadstead.operators.links import Links
from roadstead.scratch import checkpoint
from roadstead.sources.tables import literal_table


def _stats_by_week(
    weekly: DataFrame,
) -> list[tuple[int, int, float | None, float | None]]:
    """Return each non-empty week, its position, and the cumulative dwell mean and sample stddev."""
    dwell_aggs = [f("avg_dwell") for f in (F.count, F.avg, F.var_pop, F.min, F.max)]
    count = 0
    mean = 0.0
    sum_sq_dev = 0.0
    min_dwell = math.inf
    max_dwell = -math.inf
    stats = []
    for position, row in enumerate(
        sorted(weekly.groupBy("week").agg(*dwell_aggs).collect())
    ):
        week, week_count, week_mean, week_variance, week_min, week_max = row
        if week_count:
            delta = week_mean - mean
            weight = week_count / (count + week_count)
            sum_sq_dev += week_variance * week_count + delta * delta * count * weight
            count = count + week_count
            mean = mean + delta * weight
            min_dwell = min(min_dwell, week_min)
            max_dwell = max(max_dwell, week_max)
        stddev = math.sqrt(sum_sq_dev / (count - 1)) if min_dwell < max_dwell else None
        stats.append((week, position, mean if count else None, stddev))
    return stats


def _weekly_links(snapshots: DataFrame, routes: DataFrame, num_weeks: int) -> Links:
    """Build weekly links, with each route active from the week both its ports have been seen."""
    ports = checkpoint(
        snapshots.groupBy("port_id").agg(F.min("position").alias("since"))
    )
    edges = checkpoint(
        routes.distinct()
        .join(ports.toDF("src", "src_since"), "src")
        .join(ports.toDF("dst", "dst_since"), "dst")
        .selectExpr("src", "dst", "greatest(src_since, dst_since) AS since")
    )
    return Links(ports, edges).only_in(
        "position", F.expr(f"sequence(since, {num_weeks - 1})")
    )


def weekly_graph_risk(
    features: DataFrame, routes: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute `final_risk` per port as of each Monday (`as_of`), using only earlier rows."""
    weekly = features.select(
        "port_id",
        "time",
        "avg_dwell",
        "vessel_count",
        period_index("time", WEEK).alias("week"),
    )
    stats = _stats_by_week(weekly)
    # This table and the peak loads have one row per calendar week, so both are safe to broadcast.
    weeks = literal_table(
        features.sparkSession,
        stats,
        "week BIGINT, position INT, mean DOUBLE, deviation DOUBLE",
    )
    replaced_at = F.lead("position", 1, len(stats)).over(
        Window.partitionBy("port_id").orderBy("position")
    )
    snapshots = checkpoint(
        get_latest_port_state(weekly, by=["week"])
        .join(F.broadcast(weeks.select("week", "position")), "week")
        .withColumn("replaced_at", replaced_at)
        .drop("week")
    )
    forward_filled = snapshots.withColumn(
        "position", F.expr("explode(sequence(position, replaced_at - 1))")
    )
    peak_loads = forward_filled.groupBy("position").agg(
        F.max("vessel_count").alias("peak")
    )
    state = forward_filled.join(
        F.broadcast(weeks.join(peak_loads, "position")), "position"
    ).select(
        "position",
        "week",
        "port_id",
        F.col("time").alias("latest_hour"),
        F.expr("vessel_count / peak AS normalized_load"),
        z_score("avg_dwell", "mean", "deviation").alias("risk"),
    )
    links = _weekly_links(snapshots, routes, len(stats))
    propagated = propagate_risk(state, links, model, by=["position", "week"])
    as_of = period_start("week + 1", WEEK).alias("as_of")
    return propagated.select(as_of, "port_id", "latest_hour", "final_risk")
