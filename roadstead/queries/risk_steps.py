"""Queries exposing each intermediate step from hourly features to alerts, for debugging."""

from pyspark.sql import DataFrame, SparkSession

from roadstead import schemas
from roadstead.operators import (
    alerts,
    dashboard,
    features,
    graph,
    ordering,
    scoring,
    smoothing,
    statistics,
)
from roadstead.queries import inputs, live, network, reports, risk
from roadstead.scratch import checkpoint, prepare_lookup_table, new_scratch_path
from roadstead.sources import catalog, tables
from roadstead.sources.dataset import table_path

_MEASURES = "avg_dwell", "vessel_count", "weather_score"


def _from_report_sql(columns: str) -> str:
    return f"SELECT port_id, time, {columns} FROM ({risk.LABELLED_ARCHIVE_SQL})"


def dwell_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and sample standard deviation of dwell time over the whole archive."""
    return features.compute_dwell_stats(inputs.load_archive(spark, folder))


DWELL_STATS_SQL = f"""
SELECT avg(avg_dwell) AS mean_dwell, stddev_samp(avg_dwell) AS std_dwell FROM ({inputs.ARCHIVE_SQL})
"""


def column_extrema(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the min and max of the archive's dwell, traffic and weather columns."""
    return statistics.compute_column_extrema(
        inputs.load_archive(spark, folder), _MEASURES
    )


def _extrema_sql(window: str) -> str:
    aggregations = [(agg, column) for column in _MEASURES for agg in ("min", "max")]
    return ", ".join(
        f"{agg}({column}) {window} AS {agg}_{column}" for agg, column in aggregations
    )


COLUMN_EXTREMA_SQL = f"SELECT {_extrema_sql('')} FROM ({inputs.ARCHIVE_SQL})"


def attach_global_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Add the global min and max of each measure to every archived port-hour."""
    archive = inputs.load_archive(spark, folder)
    return statistics.attach_global_stats(archive, column_extrema(spark, folder))


ATTACH_GLOBAL_STATS_SQL = (
    f"SELECT *, {_extrema_sql('OVER ()')} FROM ({inputs.ARCHIVE_SQL})"
)


def anomaly_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive as a features table with dwell z-scores."""
    return inputs.load_archive_features(spark, folder)


ANOMALY_SCORE_SQL = inputs.ARCHIVE_FEATURES_SQL


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the published rows to CSV and read them back, preserving whitespace and nulls."""
    return tables.sink_csv(
        inputs.load_feed_rows(spark, folder), new_scratch_path(spark, "feed")
    )


SINK_CSV_SQL = inputs.FEED_ROWS_SQL


def scan_result_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the features table to CSV and read it back with its declared schema."""
    export_path = new_scratch_path(spark, "features")
    tables.sink_csv(anomaly_score(spark, folder), export_path)
    return tables.scan_result_csv(spark, export_path, schemas.FEATURES)


SCAN_RESULT_CSV_SQL = ANOMALY_SCORE_SQL


def normalized_load(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each port's latest vessel count by that of the busiest port."""
    traffic = inputs.load_archive(spark, folder).select(
        "port_id", "time", "vessel_count"
    )
    return graph.add_normalized_load(graph.get_latest_port_state(traffic))


NORMALIZED_LOAD_SQL = f"""
SELECT port_id, time, vessel_count, normalized_load FROM ({inputs.ARCHIVE_VERTICES_SQL})
"""


def risk_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port's normalized load and initial risk before propagation."""
    return inputs.load_archive_vertices(spark, folder).select(
        "port_id", "normalized_load", "risk"
    )


RISK_VERTICES_SQL = (
    f"SELECT port_id, normalized_load, risk FROM ({inputs.ARCHIVE_VERTICES_SQL})"
)


def route_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the routes table as stored."""
    return catalog.load_routes(spark, table_path(folder, "routes"))


ROUTE_TABLE_SQL = "FROM routes"


def active_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct routes whose source and destination both have features."""
    observed_ports = checkpoint(
        inputs.load_archive(spark, folder).select("port_id").distinct()
    )
    return graph.filter_active_routes(route_table(spark, folder), observed_ports)


ACTIVE_ROUTES_SQL = f"SELECT src, dst FROM ({network.WEIGHTED_ROUTES_SQL})"


def upstream_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each port's incoming risk in the first propagation step."""
    vertices = risk_vertices(spark, folder)
    links = graph.build_route_links(vertices, route_table(spark, folder))
    return graph.add_upstream_influence(vertices, links).select("port_id", "influence")


UPSTREAM_INFLUENCE_SQL = f"""
SELECT port_id, influence
FROM ({network.RISK_PROPAGATION_TRACE_SQL}) WHERE step = 1 AND gamma_percent = 75
"""


def propagate_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port's normalized load and final risk after all propagation steps."""
    vertices = risk_vertices(spark, folder)
    links = graph.build_route_links(vertices, route_table(spark, folder))
    return graph.propagate_risk(vertices, links)


PROPAGATE_RISK_SQL = f"""
SELECT port_id, normalized_load, final_risk
FROM ({RISK_VERTICES_SQL}) JOIN ({network.GRAPH_RISK_JOB_SQL}) USING (port_id)
"""


def graph_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the risk scores table without writing it."""
    return graph.graph_risk(anomaly_score(spark, folder), route_table(spark, folder))


GRAPH_RISK_SQL = network.GRAPH_RISK_JOB_SQL


def join_graph_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Join each archived port-hour to its port's network risk."""
    return scoring.join_graph_risk(
        inputs.load_archive(spark, folder),
        prepare_lookup_table(graph_risk(spark, folder)),
    )


JOIN_GRAPH_RISK_SQL = _from_report_sql(
    "avg_dwell, vessel_count, weather_score, graph_risk"
)


def minmax_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port-hour's three signals, min-max scaled to [0, 1]."""
    return inputs.load_scored_archive(spark, folder).select(
        "port_id", "time", *scoring.SIGNAL_COLUMNS
    )


MINMAX_NORMALIZE_SQL = _from_report_sql("a_norm, g_norm, e_norm")


def baseline_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port-hour's risk excluding the network effect."""
    return inputs.load_scored_archive(spark, folder).select(
        "port_id", "time", "baseline_risk"
    )


BASELINE_RISK_SQL = _from_report_sql("baseline_risk")


def total_system_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port-hour's risk including the network effect."""
    return inputs.load_scored_archive(spark, folder).select(
        "port_id", "time", "total_system_risk"
    )


TOTAL_SYSTEM_RISK_SQL = _from_report_sql("total_system_risk")


def risk_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's contribution to each port-hour's risk."""
    return inputs.load_scored_archive(spark, folder).select(
        "port_id", "time", "risk_delta"
    )


RISK_DELTA_SQL = _from_report_sql("risk_delta")


def flag_high_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Flag port-hours whose risk exceeds the 90th percentile."""
    return inputs.load_labelled_archive(spark, folder).select(
        "port_id", "time", "high_risk_flag"
    )


FLAG_HIGH_RISK_SQL = _from_report_sql("high_risk_flag")


def risk_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the risk class of each port-hour."""
    return inputs.load_labelled_archive(spark, folder).select(
        "port_id", "time", "final_status"
    )


RISK_STATUS_SQL = _from_report_sql("final_status")


def temporal_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port's hourly total risk and its exponentially weighted moving average."""
    return smoothing.temporal_risk(total_system_risk(spark, folder))


TEMPORAL_RISK_SQL = f"""
SELECT port_id, time, total_system_risk, temporal_risk FROM ({risk.RISK_REPORT_JOB_SQL})
"""


def risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full risk report without publishing it."""
    return scoring.build_risk_report(
        inputs.load_archive(spark, folder), graph_risk(spark, folder)
    )


RISK_REPORT_SQL = risk.RISK_REPORT_JOB_SQL


def first_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first high-risk hour for each flagged port."""
    return risk.detection_times(spark, folder).select("port_id", "first_detection")


FIRST_DETECTION_SQL = (
    f"SELECT port_id, first_detection FROM ({risk.DETECTION_TIMES_SQL})"
)


def hours_to_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours from first observation to first detection for each flagged port."""
    return risk.detection_times(spark, folder).select("port_id", "hours")


HOURS_TO_DETECTION_SQL = f"SELECT port_id, hours FROM ({risk.DETECTION_TIMES_SQL})"


def order_by_port_time(spark: SparkSession, folder: str) -> DataFrame:
    """Number the archive rows by port and time, matching the published report's sort order."""
    return ordering.add_row_numbers(
        ordering.order_by_port_time(inputs.load_archive(spark, folder))
    )


ORDER_BY_PORT_TIME_SQL = f"""
SELECT row_number() OVER (ORDER BY port_id, time) AS row_no, * FROM ({inputs.ARCHIVE_SQL})
"""


def order_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Number the published rows in chronological order."""
    return ordering.add_row_numbers(
        ordering.order_by_time(inputs.load_feed_rows(spark, folder))
    )


ORDER_BY_TIME_SQL = f"""
SELECT row_number() OVER (ORDER BY time, port_id, feed_id) AS row_no, *
FROM ({inputs.FEED_ROWS_SQL})
"""


def top_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-risk published row, used as the dashboard's headline metric."""
    return dashboard.top_risk(inputs.load_feed_rows(spark, folder))


TOP_RISK_SQL = f"FROM ({reports.TOP_RISK_ROWS_SQL}) WHERE row_no = 1"


def node_peak_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak reported risk for each port on a route."""
    return dashboard.node_peak_risk(
        route_table(spark, folder), inputs.load_feed_scores(spark, folder)
    )


NODE_PEAK_RISK_SQL = (
    f"SELECT port_id, peak_risk FROM ({reports.ROUTE_NODE_SEVERITY_SQL})"
)


def threat_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label each published row with a non-null time as cascading risk or normal."""
    return alerts.label_threats(inputs.load_feed_rows(spark, folder)).select(
        "feed_id", "threat"
    )


THREAT_LABEL_SQL = f"SELECT feed_id, threat FROM ({live.ALERT_STREAM_JOB_SQL})"


def format_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Format a console alert for each published row with a non-null time."""
    formatted = alerts.build_alerts(
        inputs.load_feed_rows(spark, folder), clock=live.ALERT_CLOCK
    )
    return formatted.select("feed_id", "alert_line")


FORMAT_ALERT_SQL = f"SELECT feed_id, alert_line FROM ({live.ALERT_STREAM_JOB_SQL})"
