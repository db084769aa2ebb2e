"""Queries that backfill the streaming jobs from the dataset.

Each table is replayed in three batches in arrival order. Between batches, the job is stopped and
resumed from its checkpoint. Each query returns the job's final stored output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadstead.operators.alerts import build_alerts
from roadstead.queries import inputs
from roadstead.queries.dwell import HOURLY_DWELL_SQL
from roadstead.queries.reports import CURRENT_REPORT_SQL, stacked_views_sql
from roadstead.queries.risk import labelled_sql
from roadstead.scratch import new_scratch_path
from roadstead.sources.dataset import read_table, table_path
from roadstead.sources.tables import scan_parquet
from roadstead.streaming import (
    dashboard,
    features,
    pings,
    provisional,
    reports,
    runtime,
)
from roadstead.streaming.backfill import backfill, split_by_arrival

# Use a fixed clock time for alerts so that backfills are reproducible.
ALERT_CLOCK = "12:00:00"

_ARRIVAL = {
    "ais_pings": "landed_at",
    "weather_payloads": "fetched_at",
    "port_hours": "hour_start",
    "report_feed": "published_at",
}


def _run_backfill(
    spark: SparkSession,
    folder: str,
    tables: list[str],
    start: Callable[..., StreamingQuery],
    **options: str,
) -> str:
    """Replay `tables` through the job launched by `start` and return its output folder."""
    run_dir = new_scratch_path(spark, "stream")
    batches_by_path = {
        f"{run_dir}/{name}": split_by_arrival(
            read_table(spark, folder, name), _ARRIVAL[name]
        )
        for name in tables
    }
    backfill(
        batches_by_path,
        lambda: start(spark, *batches_by_path, output=f"{run_dir}/output", **options),
    )
    return f"{run_dir}/output"


def alert_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return one formatted alert per published report row, flagging cascading risk."""
    output = _run_backfill(
        spark, folder, ["report_feed"], reports.start_alerts, clock=ALERT_CLOCK
    )
    return reports.read_alerts(spark, output)


def _right_pad_sql(text: str, width: int) -> str:
    return f"coalesce({text}, 'nan') || repeat(' ', {width} - length(coalesce({text}, 'nan')))"


ALERT_STREAM_JOB_SQL = f"""
SELECT feed_id, time, port_id, total_system_risk AS risk, final_status AS status,
       if(risk_delta > 0.2e0, 'CASCADING RISK', 'NORMAL') AS threat,
       concat_ws(' | ', '{ALERT_CLOCK}  ', {_right_pad_sql("port_id", 10)},
                 {_right_pad_sql("printf('%.4f', risk)", 10)}, {_right_pad_sql("status", 12)},
                 threat) AS alert_line
FROM ({inputs.FEED_ROWS_SQL}) WHERE time IS NOT NULL
"""


def _collect_stream_output(
    spark: SparkSession, folder: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a stateless `transform` to the report stream and return all output rows."""

    def start_query(spark: SparkSession, source: str, output: str) -> StreamingQuery:
        stream_df = transform(runtime.read_report_stream(spark, source))
        return (
            runtime.create_stream_writer(stream_df, output)
            .format("parquet")
            .start(f"{output}/rows")
        )

    output = _run_backfill(spark, folder, ["report_feed"], start_query)
    return scan_parquet(
        spark, f"{output}/rows", transform(inputs.load_feed_rows(spark, folder)).schema
    )


def report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report rows that streaming jobs consume: typed, with non-null timestamps."""
    return _collect_stream_output(spark, folder, lambda df: df)


REPORT_STREAM_SQL = f"FROM ({inputs.FEED_ROWS_SQL}) WHERE time IS NOT NULL"


def alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts emitted by the stream, before the sink sorts them."""
    return _collect_stream_output(
        spark, folder, lambda df: build_alerts(df, clock=ALERT_CLOCK)
    )


ALERT_STREAM_SQL = ALERT_STREAM_JOB_SQL


def live_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five dashboard views of the current report, updated as revisions arrive."""
    routes_path = table_path(folder, "routes")
    output = _run_backfill(
        spark, folder, ["report_feed"], dashboard.start_dashboard, routes=routes_path
    )
    return dashboard.read_dashboard(spark, output)


LIVE_DASHBOARD_JOB_SQL = stacked_views_sql(CURRENT_REPORT_SQL)


def stream_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active notices of port status changes between consecutive reported hours."""
    output = _run_backfill(spark, folder, ["report_feed"], reports.start_status_notices)
    return reports.read_status_notices(spark, output)


STREAM_STATUS_CHANGES_SQL = f"""
SELECT port_id, time, lag(time) OVER history AS previous_time,
       lag(final_status) OVER history AS from_status, final_status AS to_status,
       grade > lag(grade) OVER history AS escalated
FROM (SELECT *, list_position(['STABLE', 'ELEVATED', 'CRITICAL'], final_status) AS grade
      FROM ({CURRENT_REPORT_SQL}))
WHERE grade IS NOT NULL
WINDOW history AS (PARTITION BY port_id ORDER BY time) QUALIFY from_status <> to_status
"""


def stream_ping_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the ping stream and return the clean, deduplicated pings."""
    output = _run_backfill(spark, folder, ["ais_pings"], pings.start_ping_ingest)
    return pings.read_clean_pings(spark, output).drop("ingestion_time")


STREAM_PING_INGEST_SQL = (
    f"SELECT DISTINCT *, 'AIS' AS source FROM ({inputs.CLEAN_PINGS_SQL})"
)


def stream_port_hour_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly dwell time and traffic per port, correcting for out-of-order pings."""
    ports_path = table_path(folder, "ports")
    output = _run_backfill(
        spark, folder, ["ais_pings"], pings.start_port_hours, ports=ports_path
    )
    return pings.read_port_hours(spark, output)


STREAM_PORT_HOUR_FEATURES_SQL = f"""
SELECT port_id, time, vessel_count, stationary_pings, avg_dwell FROM ({HOURLY_DWELL_SQL})
"""


def stream_ping_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join the ping stream to the weather stream on port and hour."""
    tables = ["ais_pings", "weather_payloads"]
    ports_path = table_path(folder, "ports")
    output = _run_backfill(
        spark, folder, tables, pings.start_ping_weather, ports=ports_path
    )
    return pings.read_ping_weather(spark, output)


STREAM_PING_WEATHER_SQL = f"""
SELECT port_id, vessel_id, timestamp, time, speed, coalesce(weather_score, 0) AS weather_score
FROM ({inputs.IN_PORT_PINGS_SQL}) LEFT JOIN ({inputs.HOURLY_WEATHER_SQL}) USING (port_id, time)
"""


def stream_sliding_port_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute traffic and stationary ping ratio per port over six-hour windows sliding hourly."""
    ports_path = table_path(folder, "ports")
    output = _run_backfill(
        spark, folder, ["ais_pings"], pings.start_port_load, ports=ports_path
    )
    return pings.read_port_load(spark, output)


STREAM_SLIDING_PORT_LOAD_SQL = f"""
SELECT port_id, window_start, window_start + INTERVAL 6 HOURS AS window_end, count(*) AS pings,
       count(*) FILTER (speed < 1) AS stationary_pings, stationary_pings / pings AS stationary_share
FROM (SELECT *, time - to_hours(unnest(range(6))) AS window_start FROM ({inputs.IN_PORT_PINGS_SQL}))
GROUP BY port_id, window_start
"""


def stream_vessel_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize pings by vessel and port with a six-hour inactivity gap."""
    ports_path = table_path(folder, "ports")
    output = _run_backfill(
        spark, folder, ["ais_pings"], pings.start_sessions, ports=ports_path
    )
    return pings.read_sessions(spark, output)


STREAM_VESSEL_SESSIONS_SQL = f"""
SELECT vessel_id, port_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(*) AS pings, count(*) FILTER (speed < 1) AS stationary_pings
FROM (SELECT *, count(*) FILTER (timestamp > previous + INTERVAL 6 HOURS)
                    OVER (PARTITION BY vessel_id, port_id ORDER BY timestamp) AS session
      FROM (SELECT *, lag(timestamp) OVER (PARTITION BY vessel_id, port_id ORDER BY timestamp)
                          AS previous
            FROM ({inputs.IN_PORT_PINGS_SQL})))
GROUP BY vessel_id, port_id, session
"""


def stream_port_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port's latest features and exponentially smoothed dwell time."""
    output = _run_backfill(spark, folder, ["port_hours"], features.start_port_state)
    return inputs.rename_time_to_hour_start(features.read_port_state(spark, output))


STREAM_PORT_STATE_SQL = f"""
SELECT port_id, max(time) AS hour_start, last(avg_dwell ORDER BY time) AS avg_dwell,
       last(vessel_count ORDER BY time) AS vessel_count, count(*) AS hours_seen,
       sum(avg_dwell * weight) / sum(weight) AS smoothed_dwell
FROM (SELECT *, CASE WHEN avg_dwell IS NOT NULL THEN pow(0.7e0,
                    max(place) FILTER (avg_dwell IS NOT NULL) OVER (PARTITION BY port_id) - place)
                END AS weight
      FROM (SELECT *, row_number() OVER (PARTITION BY port_id ORDER BY time) AS place
            FROM ({inputs.ARCHIVE_SQL})))
GROUP BY port_id
"""


def stream_frozen_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming port-hours using a fixed calibration fit on historical data."""
    calibration_path = new_scratch_path(spark, "calibration")
    history_path = table_path(folder, "port_hours")
    routes_path = table_path(folder, "routes")
    features.calibrate(
        spark, history_path, calibration_path, inputs.TRAINING_CUTOFF, routes_path
    )
    start_query = features.start_frozen_scores
    output = _run_backfill(
        spark, folder, ["port_hours"], start_query, calibration=calibration_path
    )
    return inputs.rename_time_to_hour_start(features.read_frozen_scores(spark, output))


def _frozen_scale_sql(expr: str, signal: str) -> str:
    range_sql = f"SELECT max({signal}) - min({signal}) + 1e-6 FROM past"
    return f"(({expr}) - (SELECT min({signal}) FROM past)) / ({range_sql})"


def _exceeds_frozen_threshold_sql(quantile: float) -> str:
    return f"total > (SELECT quantile_cont(total_system_risk, {quantile}) FROM past)"


_PAST_SQL = f"FROM ({inputs.ARCHIVE_SQL}) WHERE time < '{inputs.TRAINING_CUTOFF}'"

STREAM_FROZEN_RISK_SQL = f"""
WITH past AS MATERIALIZED ({labelled_sql(inputs.with_anomaly_sql(_PAST_SQL))}),
fresh AS (
    SELECT port_id, time, graph_risk AS network, weather_score AS weather,
           (avg_dwell - (SELECT avg(avg_dwell) FROM past))
           / (SELECT stddev_samp(avg_dwell) FROM past) AS anomaly
    FROM ({inputs.ARCHIVE_SQL})
    LEFT JOIN (SELECT DISTINCT port_id, graph_risk FROM past) USING (port_id)
    WHERE time >= '{inputs.TRAINING_CUTOFF}')
SELECT port_id, time AS hour_start, total AS total_system_risk,
       coalesce({_exceeds_frozen_threshold_sql(0.9)}, false) AS high_risk_flag,
       CASE WHEN {_exceeds_frozen_threshold_sql(0.66)} THEN 'CRITICAL'
            WHEN {_exceeds_frozen_threshold_sql(0.33)} THEN 'ELEVATED' ELSE 'STABLE' END AS final_status
FROM (SELECT *, 0.5e0 * ({_frozen_scale_sql("anomaly", "anomaly_score")})
              + 0.3e0 * ({_frozen_scale_sql("network", "graph_risk")})
              + 0.2e0 * ({_frozen_scale_sql("weather", "weather_score")}) AS total FROM fresh)
"""


def stream_provisional_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log of alerts raised, updated and retracted as pings and weather streamed in."""
    output = _run_backfill(
        spark,
        folder,
        ["ais_pings", "weather_payloads"],
        provisional.start_provisional_risk,
        ports=table_path(folder, "ports"),
        routes=table_path(folder, "routes"),
    )
    return provisional.read_alert_log(spark, output)
