"""Queries for the five risk dashboard views."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead import schemas
from roadstead.config import CASCADE_DELTA_THRESHOLD, SEVERITY_THRESHOLDS
from roadstead.functions.risk import severity_band
from roadstead.operators.ordering import asc_nulls_last_keys
from roadstead.operators.smoothing import smoothed_trend
from roadstead.sources.tables import literal_table

VIEW_SCHEMAS = {
    "count": "report_rows BIGINT",
    "top": "port_id STRING, time TIMESTAMP_NTZ, total_system_risk DOUBLE",
    "hidden": "port_id STRING, total_system_risk DOUBLE, risk_delta DOUBLE",
    "node": "port_id STRING, peak_risk DOUBLE, severity STRING",
    "trend": "port_id STRING, time TIMESTAMP_NTZ, temporal_risk DOUBLE, smoothed_signal DOUBLE",
}

_STACKED_COLUMN_NAMES = {
    "report_rows": "value",
    "total_system_risk": "value",
    "peak_risk": "value",
    "temporal_risk": "value",
    "risk_delta": "extra",
    "smoothed_signal": "extra",
    "severity": "label",
}


def top_risk(report: DataFrame, k: int = 1) -> DataFrame:
    """Rank the `k` highest-risk rows across all history. Each task emits only its local top `k`."""
    sort_keys = [
        F.desc_nulls_last("total_system_risk"),
        *asc_nulls_last_keys("port_id", "time", "feed_id"),
    ]
    top_rows = (
        report.select("feed_id", "port_id", "time", "total_system_risk")
        .orderBy(*sort_keys)
        .limit(k)
    )
    # limit() produces a single partition, so the generated IDs are consecutive from 0.
    sorted_rows = top_rows.sortWithinPartitions(*sort_keys)
    return sorted_rows.selectExpr(
        "int(monotonically_increasing_id() + 1) AS row_no", "*"
    )


def cascading_risks(
    report: DataFrame,
    threshold: float = CASCADE_DELTA_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return distinct port risks per `by` group whose network contribution exceeds `threshold`."""
    cascading = report.filter(F.col("risk_delta") > threshold)
    return cascading.select(
        *by, "port_id", "total_system_risk", "risk_delta"
    ).distinct()


def node_peak_risk(routes: DataFrame, report: DataFrame) -> DataFrame:
    """Return the peak risk per port in `routes`: 0 if unreported, null if all scores are null."""
    nodes = routes.select(F.explode(F.array("src", "dst")).alias("port_id")).distinct()
    peaks = report.groupBy("port_id").agg(
        F.max("total_system_risk").alias("peak"), F.lit(True).alias("reported")
    )
    joined = nodes.join(peaks, "port_id", "left")
    return joined.selectExpr("port_id", "if(reported, peak, 0) AS peak_risk")


def compute_node_severity(
    routes: DataFrame,
    report: DataFrame,
    thresholds: tuple[float, float] = SEVERITY_THRESHOLDS,
) -> DataFrame:
    """Assign each port in `routes` a severity band based on its peak risk."""
    return node_peak_risk(routes, report).withColumn(
        "severity", severity_band("peak_risk", thresholds)
    )


def build_dashboard_view(name: str, report: DataFrame, routes: DataFrame) -> DataFrame:
    """Build the named view of `report`, with the columns defined in `VIEW_SCHEMAS`.

    If `report` is empty, every view except "count" is empty. The "trend" view is also empty if
    the `temporal_risk` column is missing.
    """
    if name == "count":
        view = report.agg(F.count("*").alias("report_rows"))
    elif name == "top":
        view = top_risk(report)
    elif name == "hidden":
        view = cascading_risks(report)
    elif name == "node" and not report.isEmpty():
        view = compute_node_severity(routes, report)
    elif name == "trend" and "temporal_risk" in report.columns:
        view = smoothed_trend(
            report.select("feed_id", "port_id", "time", "temporal_risk")
        )
    else:
        view = literal_table(report.sparkSession, [], VIEW_SCHEMAS[name])
    return view.select(*schemas.names(VIEW_SCHEMAS[name]))


def union_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Union the views into one long-format table so a front end can fetch them all at once."""
    tagged_views = [
        view.withColumnsRenamed(_STACKED_COLUMN_NAMES).withColumn(
            "view_name", F.lit(name)
        )
        for name, view in views.items()
    ]
    unioned = reduce(
        lambda acc, view: acc.unionByName(view, allowMissingColumns=True), tagged_views
    )
    return unioned.select("view_name", "port_id", "time", "value", "extra", "label")
