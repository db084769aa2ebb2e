"""Exact ping and vessel counts, and approximate aggregates using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.operators.dwell import is_stationary

# 2 ** 14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14

# Enough counters to keep a heavy hitter's count error below 1/15 of the share threshold.
_COUNTERS_PER_CANDIDATE = 50
_SKETCH_MERGE_GROUPS = 1000

# Approximate dwell percentiles have a relative rank error of at most 1 / _DWELL_ACCURACY.
_DWELL_ACCURACY = 2_000


def compute_traffic_rollup(in_port_pings: DataFrame) -> DataFrame:
    """Count pings and distinct vessels per port-hour, port-day, port and overall.

    Pings are pre-aggregated per vessel and port-hour before the grouping sets expand the rows.
    """
    aggs = F.sum("pings").alias("pings"), F.bool_or("waited").alias("waited")
    level = F.expr(
        "CASE WHEN time IS NOT NULL THEN 'hour' WHEN day IS NOT NULL THEN 'day' "
        "WHEN port_id IS NOT NULL THEN 'port' ELSE 'all' END AS level"
    )
    group_keys = ["vessel_id", "port_id", "day", "time"]
    return (
        in_port_pings.withColumns({"pings": F.lit(1), "waited": is_stationary()})
        .groupBy("vessel_id", "port_id", "time")
        .agg(*aggs)
        .withColumn("day", F.col("time").cast("date").cast("timestamp_ntz"))
        .groupingSets([group_keys[:depth] for depth in (1, 2, 3, 4)], *group_keys)
        .agg(*aggs)
        .groupBy(level, "port_id", F.coalesce("time", "day").alias("period_start"))
        .agg(
            F.sum("pings").alias("pings"),
            F.count("*").alias("vessels"),
            F.count_if("waited").alias("stationary_vessels"),
        )
    )


def build_daily_vessel_sketches(in_port_pings: DataFrame) -> DataFrame:
    """Return the ping count and a HyperLogLog `sketch` of vessel ids per port and day."""
    # Hash the ids because the sketch ignores empty strings, which are valid ids.
    return in_port_pings.groupBy(
        "port_id", F.col("timestamp").cast("date").alias("day")
    ).agg(
        F.count("*").alias("pings"),
        F.hll_sketch_agg(F.xxhash64("vessel_id"), _SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_vessels(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct vessels per port from sketches, daily and over a trailing window."""
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("port_id", F.date_add("day", "age").alias("day"))
        .agg(
            F.expr("max(pings) FILTER (WHERE age = 0) AS pings"),
            F.expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS day_vessels"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_vessels"),
        )
        .filter("pings IS NOT NULL")
    )


def find_heavy_hitter_vessels(
    raw_pings: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find vessel ids with at least `min_share` of all raw pings, using a one-pass top-k sketch.

    The threshold is lowered to 90% of `min_share` so that sketch error causes no false negatives.
    Sketches are merged in two levels because a large scan produces too many for one task.
    """
    threshold = 0.9 * min_share
    num_candidates = int(1 / threshold) + 1
    num_counters = _COUNTERS_PER_CANDIDATE * num_candidates
    sketch = F.expr(f"approx_top_k_accumulate(mmsi, {num_counters}) AS sketch")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch")
    return (
        raw_pings.filter("mmsi IS NOT NULL")
        .groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(sketch, F.count("*").alias("pings"))
        # Spark cannot merge zero sketches. Group by a constant so empty input yields no groups.
        .groupBy(F.lit("all"))
        .agg(merged_sketch, F.sum("pings").alias("total_pings"))
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_candidates}))", "total_pings"
        )
        .toDF("vessel_id", "estimated_pings", "total_pings")
        .filter(F.col("estimated_pings") >= threshold * F.col("total_pings"))
    )


def estimate_dwell_percentiles(dwell: DataFrame) -> DataFrame:
    """Estimate each port's median, 90th and 99th percentile of dwell time per stationary ping."""
    percentiles = F.percentile_approx("dwell_time", [0.5, 0.9, 0.99], _DWELL_ACCURACY)
    return (
        dwell.filter("is_stationary = 1 AND dwell_time IS NOT NULL")
        .groupBy("port_id")
        .agg(
            F.count("*").alias("n"),
            percentiles.alias("p"),
            F.max("dwell_time").alias("max_dwell"),
        )
        .selectExpr(
            "port_id", "n", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99", "max_dwell"
        )
    )
