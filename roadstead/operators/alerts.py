"""Build alerts from report rows. All transformations support batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.config import CASCADE_DELTA_THRESHOLD
from roadstead.functions.alerts import format_alert, threat_label

# Default values for columns missing from the report schema.
ALERT_DEFAULTS = {
    "port_id": "UNKNOWN",
    "total_system_risk": 0.0,
    "final_status": "N/A",
    "risk_delta": 0.0,
}


def add_missing_alert_columns(report: DataFrame) -> DataFrame:
    """Add missing alert columns with default values. Nulls in existing columns are preserved."""
    missing_cols = [name for name in ALERT_DEFAULTS if name not in report.columns]
    return report.withColumns(
        {name: F.lit(ALERT_DEFAULTS[name]) for name in missing_cols}
    )


def label_threats(
    report: DataFrame, threshold: float = CASCADE_DELTA_THRESHOLD
) -> DataFrame:
    """Return report rows with `risk`, `status` and `threat`, dropping those with a null `time`."""
    return (
        add_missing_alert_columns(report)
        .filter("time IS NOT NULL")
        .withColumnsRenamed({"total_system_risk": "risk", "final_status": "status"})
        .withColumn("threat", threat_label("risk_delta", threshold))
    )


def build_alerts(
    report: DataFrame,
    threshold: float = CASCADE_DELTA_THRESHOLD,
    clock: str | None = None,
) -> DataFrame:
    """Format one alert per report row with a non-null `time`, regardless of its threat label."""
    alert_cols = "port_id", "risk", "status", "threat"
    alert_line = format_alert(*alert_cols, clock=clock).alias("alert_line")
    return label_threats(report, threshold).select(
        "feed_id", "time", *alert_cols, alert_line
    )
