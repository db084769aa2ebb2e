"""Streaming job that incrementally updates the dashboard from report rows and their revisions.

A revision can lower a peak or shift the trend, so running aggregates are not enough. Instead,
the weeks affected by a batch are recomputed from the current report. Large views are partitioned
by week, and small views are derived from one summary row per port and week.
"""

import logging
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstead.config import TREND_ROWS
from roadstead.functions.times import period_start
from roadstead.operators.dashboard import (
    VIEW_SCHEMAS,
    cascading_risks,
    compute_node_severity,
    union_views,
    top_risk,
)
from roadstead.operators.smoothing import smoothed_trend
from roadstead.session import run_concurrently
from roadstead.sources.catalog import load_routes
from roadstead.sources.store import VersionedStore, Table
from roadstead.streaming.reports import CURRENT_REPORT, upsert_current_report
from roadstead.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_store_sink,
    read_report_stream,
)

_log = logging.getLogger(__name__)

_LEAD_ROWS = TREND_ROWS - 1

WEEKLY_PEAKS = Table(
    "weekly_peaks",
    "port_id STRING, time TIMESTAMP_NTZ, feed_id BIGINT, total_system_risk DOUBLE, hours BIGINT",
    "time",
)
VIEWS = {
    "count": Table("view_count", VIEW_SCHEMAS["count"]),
    "top": Table("view_top", VIEW_SCHEMAS["top"]),
    "hidden": Table(
        "view_hidden", f"{VIEW_SCHEMAS['hidden']}, week TIMESTAMP_NTZ", "week"
    ),
    "node": Table("view_node", VIEW_SCHEMAS["node"]),
    "trend": Table("view_trend", VIEW_SCHEMAS["trend"], "time"),
}


def _read_report_weeks(store: VersionedStore, weeks: set[int]) -> DataFrame:
    report_df = store.read(CURRENT_REPORT, weeks).withColumn(
        "week", CURRENT_REPORT.period()
    )
    return report_df.withColumn("week", period_start("week", CURRENT_REPORT.seconds))


def _refresh_short_views(
    store: VersionedStore, touched: set[int], routes: DataFrame
) -> None:
    sort_key = "struct(total_system_risk IS NULL, -total_system_risk, time)"
    report_df = _read_report_weeks(store, touched)
    peaks = report_df.groupBy("port_id", "week").agg(
        F.expr(f"min_by(struct(time, feed_id, total_system_risk), {sort_key}) AS peak"),
        F.expr("count(*) AS hours"),
    )
    store.write(
        WEEKLY_PEAKS, peaks.select("port_id", "peak.*", "hours"), replacing=touched
    )
    summary = store.read(WEEKLY_PEAKS)
    views = {"count": summary.selectExpr("zeroifnull(sum(hours)) AS report_rows")}
    if touched:
        views |= {
            "top": top_risk(summary),
            "node": compute_node_severity(routes, summary),
        }
    run_concurrently(
        store.spark, [partial(store.overwrite, VIEWS[n], views[n]) for n in views]
    )


def _refresh_hidden_risks(store: VersionedStore, touched: set[int]) -> None:
    hidden_risks = cascading_risks(_read_report_weeks(store, touched), by=["week"])
    store.write(VIEWS["hidden"], hidden_risks, replacing=touched)


def _get_stale_trend_weeks(store: VersionedStore, touched: set[int]) -> set[int]:
    """Return the `touched` weeks and any later weeks whose moving averages depend on them."""
    later_weeks = store.periods(CURRENT_REPORT, since=min(touched)) - touched
    if not later_weeks:
        return touched
    peaks = store.read(WEEKLY_PEAKS, later_weeks)
    row_counts = dict(peaks.groupBy(WEEKLY_PEAKS.period()).sum("hours").collect())
    stale_weeks, remaining_rows = set(), 0
    for week in sorted(touched | later_weeks):
        if week in touched or remaining_rows > 0:
            stale_weeks.add(week)
            remaining_rows = (
                _LEAD_ROWS if week in touched else remaining_rows - row_counts[week]
            )
    return stale_weeks


def _refresh_trend(store: VersionedStore, unsettled: set[int]) -> None:
    """Recompute the trend for `unsettled` weeks, with lookback rows for each contiguous range."""
    rows = store.read(CURRENT_REPORT, unsettled)
    earlier_weeks = sorted(
        week for week in store.periods(CURRENT_REPORT) if week < max(unsettled)
    )
    for is_stale, weeks in groupby(earlier_weeks, unsettled.__contains__):
        if not is_stale:
            # Every stored week has at least one row, so _LEAD_ROWS weeks cover the lookback.
            lookback = store.read(CURRENT_REPORT, list(weeks)[-_LEAD_ROWS:])
            rows = rows.union(
                lookback.orderBy(F.desc("time"), F.desc("port_id")).limit(_LEAD_ROWS)
            )
    trend = smoothed_trend(rows.select("port_id", "time", "temporal_risk"))
    trend_updates = trend.filter(CURRENT_REPORT.period().isin(unsettled))
    store.write(VIEWS["trend"], trend_updates, replacing=unsettled)


def start_dashboard(
    spark: SparkSession,
    source: str,
    output: str,
    routes: str | None = None,
    source_format: str = "parquet",
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that updates the current report and its five dashboard views atomically.

    If the report has no `temporal_risk` column, log a warning and skip the trend view.
    """
    stream = read_report_stream(spark, source, source_format, pace)
    has_trend = "temporal_risk" in stream.columns
    if not has_trend:
        _log.warning(
            "The report at %s has no temporal_risk; skipping the trend", source
        )

    def process_batch(store: VersionedStore, batch_df: DataFrame) -> None:
        touched = upsert_current_report(store, batch_df)
        tasks = [
            partial(_refresh_short_views, store, touched, load_routes(spark, routes))
        ]
        if touched:
            tasks.append(partial(_refresh_hidden_risks, store, touched))
        if touched and has_trend:
            tasks.append(
                partial(_refresh_trend, store, _get_stale_trend_weeks(store, touched))
            )
        run_concurrently(spark, tasks)

    return start_store_sink(stream, output, process_batch, pace)


def read_dashboard(spark: SparkSession, output: str) -> DataFrame:
    """Return the union of the five dashboard views, all as of the same batch."""
    store = VersionedStore(spark, output)
    views = {name: store.read(table) for name, table in VIEWS.items()}
    return union_views(views | {"hidden": views["hidden"].drop("week").distinct()})
