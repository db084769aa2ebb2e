"""Jobs downstream of a published report: dashboard views, exports, revisions and past alerts."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadstead import schemas
from roadstead.operators.alerts import ALERT_DEFAULTS, label_threats
from roadstead.operators.dashboard import (
    VIEW_SCHEMAS,
    build_dashboard_view,
    union_views,
)
from roadstead.operators.feed import (
    SCORES,
    parse_report_text,
    report_rows,
    build_revision_history,
)
from roadstead.operators.ordering import (
    asc_nulls_last_keys,
    range_partition,
    add_row_numbers,
)
from roadstead.operators.shaping import add_missing_columns
from roadstead.scratch import checkpoint
from roadstead.session import run_concurrently
from roadstead.sources import files
from roadstead.sources.catalog import load_routes
from roadstead.sources.csv_files import scan_by_header, snapshot_by_header
from roadstead.sources.tables import (
    has_line_breaks,
    literal_table,
    result_csv_reader,
    sink_csv,
    sink_parquet,
)

_log = logging.getLogger(__name__)

_BASE_REPORT_SCHEMA = (
    "port_id STRING, time TIMESTAMP_NTZ, total_system_risk DOUBLE, risk_delta DOUBLE, "
    "final_status STRING"
)


class Dashboard(NamedTuple):
    """The report status (`ok`, `empty` or `missing`) and the union of its dashboard views."""

    status: str
    views: DataFrame


def scan_report(
    spark: SparkSession, path: str, source_format: str = "parquet"
) -> DataFrame:
    """Read report rows from a stored feed, or from a CSV report whose columns may vary.

    Missing columns are added as nulls, except for `temporal_risk`. If `feed_id` is missing, a
    CSV row's position in the input files is used instead. Only `multiline-csv` allows line breaks
    in values, which limits parallelism to one task per file.
    """
    files.require_input_exists(spark, path, "report")
    if source_format not in ("csv", "multiline-csv"):
        report_df = report_rows(spark.read.format(source_format).load(path))
    elif source_format == "multiline-csv" or has_line_breaks(spark, path):
        report_df = parse_report_text(
            result_csv_reader(spark, path, multi_line=True).csv(path)
        )
    else:
        columns = ["feed_id", "temporal_risk", *schemas.names(_BASE_REPORT_SCHEMA)]
        raw_df = snapshot_by_header(spark, path, columns)
        if "feed_id" not in raw_df.columns:
            raw_df = raw_df.withColumnRenamed("place", "feed_id")
        report_df = parse_report_text(raw_df.drop("place"))
    return add_missing_columns(report_df, _BASE_REPORT_SCHEMA)


def _create_empty_report(spark: SparkSession) -> DataFrame:
    return report_rows(literal_table(spark, [], schemas.REPORT_FEED))


def report_snapshot(
    spark: SparkSession, report: str, source_format: str
) -> tuple[str, DataFrame]:
    """Return the report status and the dashboard's input rows, logging warnings for missing data.

    The rows are checkpointed, so views stay consistent if the report is republished mid-build.
    """
    if not files.exists(spark, report):
        _log.warning("No report found at %s; the stored views were left alone", report)
        return "missing", _create_empty_report(spark)
    has_files = files.has_data(spark, report)
    report_df = (
        scan_report(spark, report, source_format)
        if has_files
        else _create_empty_report(spark)
    )
    columns = [
        name
        for name in ("feed_id", "port_id", "time", *SCORES)
        if name in report_df.columns
    ]
    snapshot = checkpoint(report_df.select(*columns))
    if "temporal_risk" not in columns:
        _log.warning(
            "The report at %s has no temporal_risk; skipping the trend", report
        )
    if snapshot.isEmpty():
        _log.warning("The report at %s has no rows", report)
        return "empty", snapshot
    return "ok", snapshot


def build_dashboard(
    spark: SparkSession,
    report: str,
    output: str,
    routes: str | None = None,
    source_format: str = "parquet",
) -> Dashboard:
    """Overwrite the five dashboard views, each as a Parquet table under `output`.

    A missing report is not an error and leaves the stored views unchanged.
    """
    routes_df = load_routes(spark, routes)
    status, snapshot = report_snapshot(spark, report, source_format)

    def write_view(name: str) -> DataFrame:
        view = build_dashboard_view(name, snapshot, routes_df)
        return view if status == "missing" else sink_parquet(view, f"{output}/{name}")

    views = run_concurrently(
        spark, [partial(write_view, name) for name in VIEW_SCHEMAS]
    )
    return Dashboard(status, union_views(dict(zip(VIEW_SCHEMAS, views))))


def export_in_time_order(
    spark: SparkSession, report: str, output: str, source_format: str = "parquet"
) -> DataFrame:
    """Overwrite `output` with the report as CSV, sorted by time across files in filename order."""
    report_df = scan_report(spark, report, source_format).select(
        "feed_id", "time", "port_id", "total_system_risk", "final_status"
    )
    sort_keys = asc_nulls_last_keys("time", "port_id", "feed_id")
    return sink_csv(
        add_row_numbers(
            range_partition(report_df, *sort_keys).sortWithinPartitions(*sort_keys)
        ),
        output,
    )


def record_revisions(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Overwrite `output` with the feed's full revision history."""
    return sink_parquet(build_revision_history(scan_report(spark, feed)), output)


def build_alerts_from_exports(spark: SparkSession, exports: str) -> DataFrame:
    """Label threats in CSV report exports whose schemas vary between files."""
    defaults = {"time": None} | {
        name: str(value) for name, value in ALERT_DEFAULTS.items()
    }
    threats = label_threats(parse_report_text(scan_by_header(spark, exports, defaults)))
    return threats.select(
        "file_name", "time", "port_id", "risk", "status", "risk_delta", "threat"
    )
