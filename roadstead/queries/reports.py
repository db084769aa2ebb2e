"""Queries for the published report's dashboard views, thresholds, exports and revision history."""

from pyspark.sql import DataFrame, SparkSession

from roadstead.operators import dashboard, feed, smoothing
from roadstead.plans import publishing
from roadstead.queries import inputs
from roadstead.scratch import new_scratch_path
from roadstead.sources.csv_files import restore_files
from roadstead.sources.dataset import read_table, table_path

_ADDRESSABLE_SQL = (
    f"FROM ({inputs.FEED_ROWS_SQL}) WHERE port_id IS NOT NULL AND time IS NOT NULL"
)

CURRENT_REPORT_SQL = f"""
{_ADDRESSABLE_SQL} QUALIFY feed_id = max(feed_id) OVER (PARTITION BY port_id, time)
"""

_RANKING_SQL = """
SELECT (row_number() OVER (ORDER BY total_system_risk DESC, port_id, time, feed_id))::INT AS row_no,
       feed_id, port_id, time, total_system_risk
FROM report
"""

_HIDDEN_SQL = """
SELECT DISTINCT port_id, total_system_risk, risk_delta FROM report WHERE risk_delta > 0.2e0
"""

_NODES_SQL = """
SELECT port_id, if(count(feed_id) = 0, 0, max(total_system_risk)) AS peak_risk,
       CASE WHEN peak_risk > 0.5e0 THEN 'red' WHEN peak_risk > 0.3e0 THEN 'orange'
            ELSE 'green' END AS severity
FROM (SELECT src AS port_id FROM routes UNION SELECT dst FROM routes)
LEFT JOIN report USING (port_id) GROUP BY port_id
"""

_TREND_SQL = """
SELECT feed_id, port_id, time, temporal_risk,
       avg(temporal_risk) OVER (ORDER BY time, port_id, feed_id ROWS 4 PRECEDING) AS smoothed_signal
FROM report
"""


def _with_report_cte(query: str, report: str = inputs.FEED_ROWS_SQL) -> str:
    return f"WITH report AS MATERIALIZED ({report}) {query}"


def stacked_views_sql(report: str) -> str:
    """Build SQL for the union of the five dashboard views over the `report` query."""
    union_sql = f"""
    SELECT 'count' AS view_name, NULL::VARCHAR AS port_id, NULL::TIMESTAMP AS time,
           count(*)::DOUBLE AS value, NULL::DOUBLE AS extra, NULL::VARCHAR AS label FROM report
    UNION ALL SELECT 'top', port_id, time, total_system_risk, NULL, NULL
              FROM ({_RANKING_SQL}) WHERE row_no = 1
    UNION ALL SELECT 'hidden', port_id, NULL, total_system_risk, risk_delta, NULL
              FROM ({_HIDDEN_SQL})
    UNION ALL SELECT 'node', port_id, NULL, peak_risk, NULL, severity
              FROM ({_NODES_SQL}) WHERE EXISTS (FROM report)
    UNION ALL SELECT 'trend', port_id, time, temporal_risk, smoothed_signal, NULL
              FROM ({_TREND_SQL})
    """
    return _with_report_cte(union_sql, report)


def top_risk_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 highest-risk rows across the full report history."""
    return dashboard.top_risk(inputs.load_feed_rows(spark, folder), k=100)


TOP_RISK_ROWS_SQL = _with_report_cte(f"{_RANKING_SQL} QUALIFY row_no <= 100")


def hidden_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct cascading risks, which are detected only by network propagation."""
    return dashboard.cascading_risks(inputs.load_feed_scores(spark, folder))


HIDDEN_RISKS_SQL = _with_report_cte(_HIDDEN_SQL)


def route_node_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each port on a route as red, orange or green by its peak reported risk."""
    routes = read_table(spark, folder, "routes")
    return dashboard.compute_node_severity(
        routes, inputs.load_feed_scores(spark, folder)
    )


ROUTE_NODE_SEVERITY_SQL = _with_report_cte(_NODES_SQL)


def smoothed_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a five-row moving average of risk over the whole report, ordered by time."""
    feed_rows = inputs.load_feed_rows(spark, folder).select(
        "feed_id", "port_id", "time", "temporal_risk"
    )
    return smoothing.smoothed_trend(feed_rows)


SMOOTHED_TREND_SQL = _with_report_cte(_TREND_SQL)


def smoothed_trend_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a five-row moving average of risk per port, using each hour's latest revision."""
    feed_rows = inputs.load_feed_rows(spark, folder).select(
        "feed_id", "port_id", "time", "temporal_risk"
    )
    return smoothing.smooth_trend_by_port(
        feed.current_report(feed_rows).drop("feed_id")
    )


SMOOTHED_TREND_BY_PORT_SQL = f"""
SELECT port_id, time, temporal_risk, avg(temporal_risk) OVER recent AS smoothed_signal
FROM ({CURRENT_REPORT_SQL}) WINDOW recent AS (PARTITION BY port_id ORDER BY time ROWS 4 PRECEDING)
"""


def dashboard_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five dashboard views of the full feed and return their union."""
    report_path = table_path(folder, "report_feed")
    routes_path = table_path(folder, "routes")
    return publishing.build_dashboard(
        spark, report_path, new_scratch_path(spark, "dashboard"), routes_path
    ).views


DASHBOARD_VIEWS_JOB_SQL = stacked_views_sql(inputs.FEED_ROWS_SQL)


def risk_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quantile thresholds for the elevated, critical and high-risk classes."""
    return feed.compute_risk_thresholds(inputs.load_feed_scores(spark, folder))


RISK_QUANTILES_SQL = f"""
SELECT unnest([33, 66, 90]) AS pct,
       unnest(quantile_cont(total_system_risk, [0.33, 0.66, 0.9])) AS threshold,
       count(total_system_risk) AS n
FROM ({inputs.FEED_ROWS_SQL})
"""


def approx_risk_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the three risk thresholds per day and overall to monitor drift."""
    return feed.estimate_daily_risk_thresholds(inputs.load_feed_rows(spark, folder))


def report_time_order_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full feed to CSV in chronological order and return the exported rows."""
    output_path = new_scratch_path(spark, "export")
    return publishing.export_in_time_order(
        spark, table_path(folder, "report_feed"), output_path
    )


REPORT_TIME_ORDER_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY time, port_id, feed_id) AS row_no, feed_id, time, port_id,
       total_system_risk, final_status
FROM ({inputs.FEED_ROWS_SQL})
"""


def report_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each port-hour's published scores, with validity intervals."""
    output_path = new_scratch_path(spark, "revisions")
    return publishing.record_revisions(
        spark, table_path(folder, "report_feed"), output_path
    )


REPORT_REVISION_HISTORY_SQL = f"""
SELECT port_id, time, (row_number() OVER versions)::INT AS version, total_system_risk, risk_delta,
       final_status, published_at AS valid_from, lead(published_at) OVER versions AS valid_to,
       valid_to IS NULL AS is_current
FROM (FROM (SELECT *, struct_pack(total_system_risk, risk_delta, final_status) AS scores
            FROM ({_ADDRESSABLE_SQL}))
      WINDOW feed AS (PARTITION BY port_id, time ORDER BY feed_id)
      QUALIFY scores IS DISTINCT FROM lag(scores) OVER feed)
WINDOW versions AS (PARTITION BY port_id, time ORDER BY feed_id)
"""


def report_csv_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Build alerts from legacy CSV exports whose schemas differ between files."""
    exports = restore_files(
        read_table(spark, folder, "report_lines"), new_scratch_path(spark, "exports")
    )
    return publishing.build_alerts_from_exports(spark, exports)


def _named_field_sql(name: str, default: str) -> str:
    return f"if('{name}' IN header, field[list_position(header, '{name}')], {default})"


REPORT_CSV_ALERTS_SQL = f"""
WITH line AS (
    SELECT *, first(field) OVER (PARTITION BY file_name ORDER BY line_no) AS header
    FROM (SELECT *, {inputs.csv_fields_sql("line_text")} AS field FROM report_lines)),
named AS (
    SELECT file_name, {_named_field_sql("time", "NULL")} AS time_text,
           {_named_field_sql("port_id", "'UNKNOWN'")} AS port_id,
           {_named_field_sql("total_system_risk", "'0'")} AS risk_text,
           {_named_field_sql("final_status", "'N/A'")} AS status,
           {_named_field_sql("risk_delta", "'0'")} AS delta_text
    FROM line)
SELECT file_name, {inputs.parsed_time_sql("time_text")} AS time, port_id,
       nullif({inputs.number_sql("risk_text")}, 'NaN') AS risk, status,
       nullif({inputs.number_sql("delta_text")}, 'NaN') AS risk_delta,
       if(risk_delta > 0.2e0, 'CASCADING RISK', 'NORMAL') AS threat
FROM named WHERE time IS NOT NULL
"""
