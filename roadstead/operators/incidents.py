"""Evaluate port-hours against the log of actual disruptions.

An incident covers its port's hours from `started_at` (inclusive) to `ended_at` (exclusive); a
null end means it is still open. To avoid a range join, incidents and hours are unioned into one
timeline per port. Incident metrics come from the running totals at each incident's start and end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.functions.times import exact_elapsed_hours, ceil_to_hour
from roadstead.operators.sequences import hourly_block_expr, add_running_totals
from roadstead.scratch import checkpoint

_MAX_TIMESTAMP_SQL = "TIMESTAMP_NTZ '+10000-01-01 00:00:00'"


def _add_hour_bounds(incidents: DataFrame) -> DataFrame:
    """Add `opens` (inclusive) and `closes` (exclusive), both rounded up to the hour."""
    start_hour = ceil_to_hour("started_at")
    end_hour = F.coalesce(ceil_to_hour("ended_at"), F.expr(_MAX_TIMESTAMP_SQL))
    return incidents.withColumns(
        {"opens": start_hour, "closes": F.greatest(start_hour, end_hour)}
    )


def label_disruptions(hourly: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add `disrupted`: whether any incident covers the row's port and hour."""
    changes = (
        _add_hour_bounds(incidents)
        .selectExpr("port_id", "stack(2, opens, 1, closes, -1) AS (time, change)")
        .groupBy("port_id", "time")
        .agg(F.sum("change").alias("change"))
    )
    timeline = add_running_totals(
        hourly.unionByName(changes, allowMissingColumns=True),
        ["port_id"],
        hourly_block_expr(),
        ["time", F.asc_nulls_last("change")],
        {"open_incidents": F.zeroifnull("change")},
    )
    disrupted = (F.col("open_incidents") > 0).alias("disrupted")
    return timeline.filter("change IS NULL").select(*hourly.columns, disrupted)


def compute_detection_delay(incidents: DataFrame, report: DataFrame) -> DataFrame:
    """Compute each incident's covered hours, flagged hours and delay until the first flag."""
    intervals = _add_hour_bounds(incidents)
    boundaries = intervals.selectExpr(
        "port_id", "explode(array(opens, closes)) AS time"
    ).distinct()
    hourly_flags = report.selectExpr("port_id", "time", "high_risk_flag AS flag")
    timeline = checkpoint(
        add_running_totals(
            hourly_flags.unionByName(boundaries, allowMissingColumns=True),
            ["port_id"],
            hourly_block_expr(),
            ["time", F.asc_nulls_first("flag")],
            {
                "hours": F.expr("int(flag IS NOT NULL)"),
                "flags": F.expr("int(flag IS TRUE)"),
            },
        ).filter("flag IS NOT FALSE")
    )
    boundary_totals = timeline.filter("flag IS NULL").select(
        "port_id", "time", "hours", "flags"
    )
    next_flag = timeline.filter("flag").selectExpr(
        "port_id", "flags - 1 AS flags_at_start", "time"
    )
    return (
        intervals.join(
            boundary_totals.toDF(
                "port_id", "opens", "hours_at_start", "flags_at_start"
            ),
            ["port_id", "opens"],
        )
        .join(
            boundary_totals.toDF("port_id", "closes", "hours_at_end", "flags_at_end"),
            ["port_id", "closes"],
        )
        .join(next_flag, ["port_id", "flags_at_start"], "left")
        .withColumn("detected_at", F.expr("if(time < closes, time, NULL)"))
        .select(
            "incident_id",
            "port_id",
            F.expr("hours_at_end - hours_at_start AS covered_hours"),
            F.expr("flags_at_end - flags_at_start AS flagged_hours"),
            "detected_at",
            exact_elapsed_hours("started_at", "detected_at").alias("delay_hours"),
        )
    )


def summarize_detection_by_cause(incidents: DataFrame, report: DataFrame) -> DataFrame:
    """Return total, observed and detected incident counts and mean detection delay per cause.

    Causes are trimmed and lowercased, and incidents are deduplicated on port, start, end and cause.
    """
    cause = F.expr("coalesce(nullif(lower(trim(cause)), ''), 'unknown') AS cause")
    deduplicated = checkpoint(
        incidents.groupBy("port_id", "started_at", "ended_at", cause).agg(
            F.min("incident_id").alias("incident_id")
        )
    )
    return (
        compute_detection_delay(deduplicated, report)
        .join(deduplicated.select("incident_id", "cause"), "incident_id")
        .groupBy("cause")
        .agg(
            F.expr("count(*) AS incidents"),
            F.expr("count_if(covered_hours > 0) AS observed"),
            F.expr("count(detected_at) AS detected"),
            F.expr("avg(delay_hours) AS mean_delay_hours"),
        )
    )
