"""Per-port detection metrics and model sensitivity analysis for labelled reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstead.config import DEFAULT_MODEL, Weights
from roadstead.functions.risk import exceeds_threshold, total_system_risk
from roadstead.functions.times import HOUR, elapsed_hours, period_index
from roadstead.operators.quantiles import compute_exact_quantiles
from roadstead.operators.scoring import SIGNAL_COLUMNS
from roadstead.operators.sequences import hourly_block_expr, add_running_totals
from roadstead.scratch import checkpoint
from roadstead.sources.tables import literal_table

# The first scenario is the reference; each of the others emphasizes a different signal.
WEIGHT_SCENARIOS = {
    "default": Weights(),
    "dwell": Weights(0.7, 0.15, 0.15),
    "network": Weights(0.3, 0.5, 0.2),
    "weather": Weights(0.3, 0.2, 0.5),
}


def _detection_time_aggs() -> list[Column]:
    return [
        F.min("time").alias("first_seen"),
        F.expr("min(time) FILTER (WHERE high_risk_flag) AS first_detection"),
    ]


def detection_times(report: DataFrame) -> DataFrame:
    """Return each flagged port's first hour, first high-risk hour and the `hours` between them."""
    return (
        report.groupBy("port_id")
        .agg(*_detection_time_aggs())
        .filter("first_detection IS NOT NULL")
        .withColumn("hours", elapsed_hours("first_seen", "first_detection"))
    )


def risk_summary(scored: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each port's mean risk with and without network effects, and the mean difference.

    Any `extra_aggs` are computed in the same aggregation.
    """
    risk_cols = "baseline_risk", "total_system_risk", "risk_delta"
    return scored.groupBy("port_id").agg(
        *[F.avg(name).alias(name) for name in risk_cols], *extra_aggs
    )


def compute_detection_and_summary(report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `detection_times` and `risk_summary` results in one scan of `report`.

    Detection times depend only on each port's first observed hour and first flagged hour.
    """
    per_port = checkpoint(risk_summary(report, *_detection_time_aggs()))
    first_hours = per_port.selectExpr(
        "port_id",
        "stack(2, first_seen, false, first_detection, true) AS (time, high_risk_flag)",
    )
    return detection_times(first_hours), per_port.drop("first_seen", "first_detection")


def high_risk_episodes(report: DataFrame) -> DataFrame:
    """Find each port's runs of consecutive flagged hours, with their duration and peak risk.

    Uses the gaps-and-islands pattern: the hour index minus the running count of flagged hours is
    constant within a run, so it serves as the grouping key.
    """
    flagged = report.filter("high_risk_flag").select(
        "port_id", "time", "total_system_risk"
    )
    numbered = add_running_totals(
        flagged, ["port_id"], hourly_block_expr(), ["time"], {"seen": F.lit(1)}
    )
    return (
        numbered.groupBy(
            "port_id", (period_index("time", HOUR) - F.col("seen")).alias("episode")
        )
        .agg(
            F.min("time").alias("first_hour"),
            F.max("time").alias("last_hour"),
            F.count("*").alias("hours"),
            F.max("total_system_risk").alias("peak_risk"),
            F.expr("min_by(time, struct(-total_system_risk, time)) AS peak_hour"),
        )
        .drop("episode")
    )


def compare_baseline_to_network(
    scored: DataFrame, quantile: float = DEFAULT_MODEL.high_risk_quantile
) -> DataFrame:
    """Compare the baseline and network models' flagged hours and first detections per port."""
    risk_cols = {"network": "total_system_risk", "baseline": "baseline_risk"}
    thresholds = compute_exact_quantiles(scored, list(risk_cols.values()), [quantile])
    flags = {
        model: exceeds_threshold(risk, *thresholds[risk].values)
        for model, risk in risk_cols.items()
    }
    return (
        scored.withColumns(flags)
        .groupBy("port_id")
        .agg(
            F.expr("count_if(network AND baseline) AS both_hours"),
            F.expr("count_if(network AND NOT baseline) AS network_only_hours"),
            F.expr("count_if(baseline AND NOT network) AS baseline_only_hours"),
            F.expr("min(time) FILTER (WHERE network) AS first_network"),
            F.expr("min(time) FILTER (WHERE baseline) AS first_baseline"),
        )
        .withColumn(
            "lead_hours", elapsed_hours("first_network", "first_baseline").cast("long")
        )
    )


def compute_weight_sensitivity(
    scored: DataFrame,
    scenarios: Mapping[str, Weights] = WEIGHT_SCENARIOS,
    quantile: float = DEFAULT_MODEL.high_risk_quantile,
) -> DataFrame:
    """Compare the port-hours flagged in each weight scenario against the first scenario.

    Scenarios are evaluated together, so they share the same few scans.
    """
    score_cols = {name: f"score_{index}" for index, name in enumerate(scenarios)}
    scores = scored.select(
        "port_id",
        *[
            total_system_risk(*SIGNAL_COLUMNS, scenarios[name]).alias(score_cols[name])
            for name in scenarios
        ],
    )
    quantiles = compute_exact_quantiles(scores, list(score_cols.values()), [quantile])
    thresholds = {name: quantiles[score_cols[name]].values[0] for name in scenarios}
    flags = {
        name: exceeds_threshold(score_cols[name], thresholds[name])
        for name in scenarios
    }
    flag_structs = [
        F.struct(F.lit(name).alias("scenario"), flag.alias("flagged"))
        for name, flag in flags.items()
    ]
    counts = (
        scores.withColumn("yardstick", next(iter(flags.values())))
        .select("port_id", "yardstick", F.inline(F.array(*flag_structs)))
        .filter("flagged OR yardstick")
        .groupBy("scenario")
        .agg(
            F.expr("count_if(flagged) AS flagged_hours"),
            F.expr("count(DISTINCT if(flagged, port_id, NULL)) AS flagged_ports"),
            F.expr("count_if(NOT yardstick) AS gained"),
            F.expr("count_if(NOT flagged) AS lost"),
        )
    )
    threshold_table = literal_table(
        scored.sparkSession,
        list(thresholds.items()),
        "scenario STRING, threshold DOUBLE",
    )
    return threshold_table.join(counts, "scenario", "left").fillna(0, counts.columns)
