"""Streaming jobs over published report rows: alerts and status change notices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstead import schemas
from roadstead.config import CASCADE_DELTA_THRESHOLD
from roadstead.operators.alerts import build_alerts
from roadstead.operators.feed import (
    filter_valid_keys,
    current_report,
    select_valid_statuses,
    detect_status_changes,
)
from roadstead.operators.graph import get_latest_port_state
from roadstead.operators.ordering import order_by_time
from roadstead.operators.shaping import add_missing_columns
from roadstead.session import run_concurrently
from roadstead.sources import files
from roadstead.sources.store import VersionedStore, Table
from roadstead.sources.tables import literal_table, scan_parquet
from roadstead.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_store_sink,
    read_report_stream,
    create_stream_writer,
)

ALERTS_SCHEMA = (
    "feed_id BIGINT, time TIMESTAMP_NTZ, port_id STRING, risk DOUBLE, status STRING, "
    "threat STRING, alert_line STRING"
)
CURRENT_REPORT = Table(
    "current_report",
    "port_id STRING, time TIMESTAMP_NTZ, feed_id BIGINT, total_system_risk DOUBLE, "
    "risk_delta DOUBLE, final_status STRING, temporal_risk DOUBLE",
    "time",
)
LAST_STATUSES = Table(
    "last_statuses", "port_id STRING, time TIMESTAMP_NTZ, final_status STRING", "time"
)
NOTICES = Table(
    "notices",
    "port_id STRING, time TIMESTAMP_NTZ, previous_time TIMESTAMP_NTZ, from_status STRING, "
    "to_status STRING, escalated BOOLEAN",
    "time",
)


def start_alert_sink(
    stream: DataFrame, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Write each batch of alerts, sorted by time, to its own directory under `output`.

    Writes are idempotent: a replayed batch overwrites its directory, so no alert is duplicated.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        order_by_time(batch).write.mode("overwrite").parquet(
            f"{output}/alerts/batch={batch_id}"
        )

    return create_stream_writer(stream, output, pace).foreachBatch(write_batch).start()


def start_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = "parquet",
    cut: float = CASCADE_DELTA_THRESHOLD,
    clock: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write a formatted alert for every report row streamed from `source`."""
    report_stream = read_report_stream(spark, source, source_format, pace)
    return start_alert_sink(build_alerts(report_stream, cut, clock), output, pace)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the alerts published so far."""
    if not files.exists(spark, f"{output}/alerts"):
        return literal_table(spark, [], ALERTS_SCHEMA)
    return scan_parquet(spark, f"{output}/alerts", ALERTS_SCHEMA).select(
        *schemas.names(ALERTS_SCHEMA)
    )


def upsert_current_report(store: VersionedStore, updates: DataFrame) -> set[int]:
    """Upsert `updates` into the report, adding any missing columns; return the affected weeks."""
    conformed_df = add_missing_columns(updates, CURRENT_REPORT.schema)
    return store.upsert(CURRENT_REPORT, conformed_df, current_report)


def _get_next_status_weeks(
    store: VersionedStore, updates: DataFrame, affected_weeks: set[int]
) -> set[int]:
    """Return weeks outside `affected_weeks` that contain a port's next status after an update."""
    later_weeks = (
        store.periods(LAST_STATUSES, since=min(affected_weeks)) - affected_weeks
    )
    if not later_weeks:
        return set()
    week = LAST_STATUSES.period().alias("week")
    changed = (
        filter_valid_keys(updates)
        .select("port_id", week, F.lit(True).alias("changed"))
        .distinct()
    )
    port_weeks = changed.union(
        store.read(LAST_STATUSES, later_weeks).select("port_id", week, F.lit(False))
    )
    follows_change = F.lag("changed").over(
        Window.partitionBy("port_id").orderBy("week")
    )
    next_weeks = (
        port_weeks.withColumn("follows", follows_change)
        .filter("follows")
        .select("week")
        .distinct()
    )
    return {row.week for row in next_weeks.collect()}


def _update_notices(store: VersionedStore, batch: DataFrame) -> None:
    """Recompute notices for stale weeks, reading only each port's last status from other weeks."""
    updates = add_missing_columns(batch, CURRENT_REPORT.schema)
    if not (affected_weeks := upsert_current_report(store, updates)):
        return
    stale_weeks = affected_weeks | _get_next_status_weeks(
        store, updates, affected_weeks
    )
    unchanged_weeks = {
        week for week in store.periods(LAST_STATUSES) if week < max(stale_weeks)
    } - stale_weeks
    statuses = select_valid_statuses(store.read(CURRENT_REPORT, stale_weeks))
    changes = detect_status_changes(
        store.read(LAST_STATUSES, unchanged_weeks).unionByName(statuses)
    )
    notices = changes.filter(NOTICES.period().isin(stale_weeks))
    last_statuses = get_latest_port_state(
        statuses.withColumn("week", LAST_STATUSES.period()), by=["week"]
    )
    run_concurrently(
        store.spark,
        [
            lambda: store.write(NOTICES, notices, stale_weeks),
            lambda: store.write(LAST_STATUSES, last_statuses, stale_weeks),
        ],
    )


def start_status_notices(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = "parquet",
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a notice for each port status change, retracting those invalidated by revisions."""
    report_stream = read_report_stream(spark, source, source_format, pace)
    return start_store_sink(report_stream, output, _update_notices, pace)


def read_status_notices(spark: SparkSession, output: str) -> DataFrame:
    """Return the currently valid status change notices."""
    return VersionedStore(spark, output).read(NOTICES)
