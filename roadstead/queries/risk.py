"""Queries for the risk report and its downstream analyses."""

from pyspark.sql import DataFrame, SparkSession

from roadstead.operators import detection, network, scoring
from roadstead.operators.incidents import (
    summarize_detection_by_cause,
    compute_detection_delay,
)
from roadstead.plans import stages
from roadstead.plans.end_to_end import run_all
from roadstead.queries import inputs
from roadstead.queries.dwell import FEATURE_FUSION_JOB_SQL
from roadstead.queries.network import final_risk_sql
from roadstead.scratch import new_scratch_path
from roadstead.sources.catalog import DEFAULT_PORTS
from roadstead.sources.dataset import read_table, table_path


def _minmax_scale_sql(column: str) -> str:
    min_expr = f"min({column}) OVER ()"
    max_expr = f"max({column}) OVER ()"
    return f"({column} - {min_expr}) / ({max_expr} - {min_expr} + 1e-6)"


def labelled_sql(features: str) -> str:
    """Build SQL for the labelled report over the `features` query, excluding smoothed risk."""
    return f"""
    WITH feature AS MATERIALIZED ({features}),
    scored AS MATERIALIZED (
        SELECT *, 0.5e0 * a_norm + 0.2e0 * e_norm AS baseline_risk,
               0.5e0 * a_norm + 0.3e0 * g_norm + 0.2e0 * e_norm AS total_system_risk,
               total_system_risk - baseline_risk AS risk_delta
        FROM (SELECT feature.*, final_risk AS graph_risk, {_minmax_scale_sql("anomaly_score")} AS a_norm,
                     {_minmax_scale_sql("final_risk")} AS g_norm, {_minmax_scale_sql("weather_score")} AS e_norm
              FROM feature
              JOIN ({final_risk_sql(inputs.vertices_sql("FROM feature"))}) USING (port_id)))
    SELECT * EXCLUDE (cut), coalesce(total_system_risk > cut[3], false) AS high_risk_flag,
           CASE WHEN total_system_risk > cut[2] THEN 'CRITICAL'
                WHEN total_system_risk > cut[1] THEN 'ELEVATED' ELSE 'STABLE' END AS final_status
    FROM (SELECT *, (SELECT quantile_cont(total_system_risk, [0.33, 0.66, 0.9]) FROM scored) AS cut
          FROM scored)
    """


def _smoothed_sql(labelled_query: str) -> str:
    return f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, max(place) FILTER (total_system_risk IS NOT NULL) OVER history AS last_scored
        FROM (SELECT *, row_number() OVER (PARTITION BY port_id ORDER BY time) AS place
              FROM ({labelled_query}))
        WINDOW history AS (PARTITION BY port_id ORDER BY time))
    SELECT * EXCLUDE (place, last_scored),
           (SELECT weighted_avg(past.total_system_risk, pow(0.7e0, now.last_scored - past.place))
            FROM numbered past
            WHERE past.port_id = now.port_id AND past.place <= now.last_scored) AS temporal_risk
    FROM numbered now
    """


LABELLED_ARCHIVE_SQL = labelled_sql(inputs.ARCHIVE_FEATURES_SQL)


def risk_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the archived port-hours and publish the risk report."""
    run_dir = new_scratch_path(spark, "report")
    features_path = table_path(folder, "port_hours")
    return stages.score_and_publish(
        spark,
        features_path,
        f"{run_dir}/risk_scores",
        run_dir,
        table_path(folder, "routes"),
    )


RISK_REPORT_JOB_SQL = _smoothed_sql(LABELLED_ARCHIVE_SQL)


def end_to_end_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from raw pings and weather responses to the published report."""
    return run_all(
        spark,
        table_path(folder, "ais_pings"),
        table_path(folder, "weather_payloads"),
        new_scratch_path(spark, "run"),
        ports=table_path(folder, "ports"),
        routes=table_path(folder, "routes"),
        source_format="parquet",
    )


END_TO_END_RISK_JOB_SQL = _smoothed_sql(labelled_sql(FEATURE_FUSION_JOB_SQL))


def detection_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port's first high-risk hour and the hours elapsed since its first observation."""
    return detection.detection_times(inputs.load_labelled_archive(spark, folder))


DETECTION_TIMES_SQL = f"""
SELECT port_id, min(time) AS first_seen, min(time) FILTER (high_risk_flag) AS first_detection,
       epoch(first_detection - first_seen) / 3600 AS hours
FROM ({LABELLED_ARCHIVE_SQL}) GROUP BY port_id HAVING bool_or(high_risk_flag)
"""


def port_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each port's mean risk with and without the network effect."""
    return detection.risk_summary(inputs.load_scored_archive(spark, folder))


PORT_RISK_SUMMARY_SQL = f"""
SELECT port_id, avg(COLUMNS(['baseline_risk', 'total_system_risk', 'risk_delta']))
FROM ({LABELLED_ARCHIVE_SQL}) GROUP BY port_id
"""


def high_risk_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each port's episodes of consecutive high-risk hours, with duration and peak risk."""
    return detection.high_risk_episodes(inputs.load_labelled_archive(spark, folder))


HIGH_RISK_EPISODES_SQL = f"""
SELECT port_id, min(time) AS first_hour, max(time) AS last_hour, count(*) AS hours,
       max(total_system_risk) AS peak_risk,
       first(time ORDER BY total_system_risk DESC, time) AS peak_hour
FROM (SELECT *, time - to_hours(row_number() OVER (PARTITION BY port_id ORDER BY time)) AS episode
      FROM ({LABELLED_ARCHIVE_SQL}) WHERE high_risk_flag)
GROUP BY port_id, episode
"""


def baseline_vs_network_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the network model to the baseline on flagged hours and lead time per port."""
    return detection.compare_baseline_to_network(
        inputs.load_scored_archive(spark, folder)
    )


BASELINE_VS_NETWORK_DETECTION_SQL = f"""
SELECT port_id, count(*) FILTER (network AND baseline) AS both_hours,
       count(*) FILTER (network AND NOT baseline) AS network_only_hours,
       count(*) FILTER (baseline AND NOT network) AS baseline_only_hours,
       min(time) FILTER (network) AS first_network, min(time) FILTER (baseline) AS first_baseline,
       date_diff('hour', first_network, first_baseline) AS lead_hours
FROM (SELECT port_id, time, high_risk_flag AS network,
             coalesce(baseline_risk > quantile_cont(baseline_risk, 0.9) OVER (), false) AS baseline
      FROM ({LABELLED_ARCHIVE_SQL}))
GROUP BY port_id
"""


def incident_detection_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delay from each incident's start to the first high-risk hour within it."""
    incidents = read_table(spark, folder, "incidents")
    return compute_detection_delay(
        incidents, inputs.load_labelled_archive(spark, folder)
    )


INCIDENT_DETECTION_DELAY_SQL = f"""
SELECT incident_id, incidents.port_id, count(time) AS covered_hours,
       count(*) FILTER (high_risk_flag) AS flagged_hours,
       min(time) FILTER (high_risk_flag) AS detected_at,
       epoch(detected_at - started_at) / 3600 AS delay_hours
FROM incidents LEFT JOIN ({LABELLED_ARCHIVE_SQL}) report
  ON report.port_id = incidents.port_id
 AND time >= started_at AND time < coalesce(ended_at, 'infinity')
GROUP BY incident_id, incidents.port_id, started_at
"""


def incident_detection_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize detection counts and mean detection delay by incident cause."""
    incidents = read_table(spark, folder, "incidents")
    return summarize_detection_by_cause(
        incidents, inputs.load_labelled_archive(spark, folder)
    )


INCIDENT_DETECTION_BY_CAUSE_SQL = f"""
SELECT kind AS cause, count(*) AS incidents, count(*) FILTER (covered_hours > 0) AS observed,
       count(detected_at) AS detected, avg(delay_hours) AS mean_delay_hours
FROM (SELECT DISTINCT * EXCLUDE (incident_id, cause),
             if(trim(cause) <> '', lower(trim(cause)), 'unknown') AS kind
      FROM incidents JOIN ({INCIDENT_DETECTION_DELAY_SQL}) USING (incident_id, port_id))
GROUP BY kind
"""


def risk_weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the set of high-risk port-hours changes with the three signal weights."""
    return detection.compute_weight_sensitivity(
        inputs.load_scored_archive(spark, folder)
    )


RISK_WEIGHT_SENSITIVITY_SQL = f"""
WITH weights(scenario, a, g, e) AS (
    VALUES ('default', 0.5e0, 0.3e0, 0.2e0), ('dwell', 0.7e0, 0.15e0, 0.15e0),
           ('network', 0.3e0, 0.5e0, 0.2e0), ('weather', 0.3e0, 0.2e0, 0.5e0)),
verdict AS MATERIALIZED (
    SELECT *, quantile_cont(score, 0.9) OVER (PARTITION BY scenario) AS threshold,
           score > threshold AS flagged
    FROM (SELECT scenario, port_id, time, a * a_norm + g * g_norm + e * e_norm AS score
          FROM weights LEFT JOIN ({LABELLED_ARCHIVE_SQL}) ON total_system_risk IS NOT NULL))
SELECT scenario, max(threshold) AS threshold, count(*) FILTER (flagged) AS flagged_hours,
       count(DISTINCT port_id) FILTER (flagged) AS flagged_ports,
       count(*) FILTER (flagged AND NOT usual) AS gained,
       count(*) FILTER (usual AND NOT flagged) AS lost
FROM verdict
LEFT JOIN (SELECT port_id, time, flagged AS usual FROM verdict WHERE scenario = 'default')
  USING (port_id, time)
GROUP BY scenario
"""


def approx_risk_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and label each port-hour using thresholds estimated in a single pass."""
    labelled = scoring.label_with_approx_thresholds(
        inputs.load_scored_archive(spark, folder)
    )
    output_columns = (
        "total_system_risk",
        *scoring.RiskThresholds._fields,
        "high_risk_flag",
        "final_status",
    )
    return inputs.rename_time_to_hour_start(
        labelled.select("port_id", "time", *output_columns)
    )


def unscored_port_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Find port-hours that default to STABLE due to a null score, and the null's source port."""
    routes = read_table(spark, folder, "routes")
    return network.diagnose_unscored_hours(
        inputs.load_scored_archive(spark, folder), routes
    )


UNSCORED_PORT_HOURS_SQL = f"""
WITH RECURSIVE vertex AS MATERIALIZED ({inputs.ARCHIVE_VERTICES_SQL}),
spoiled AS (
    SELECT port_id, port_id AS source_port, 0 AS hops FROM vertex WHERE risk IS NULL
    UNION
    SELECT dst, source_port, hops + 1 FROM spoiled JOIN routes ON src = port_id
    WHERE hops < 3 AND dst IN (SELECT port_id FROM vertex))
SELECT port_id, time, baseline_risk,
       CASE WHEN avg_dwell IS NULL THEN 'no_dwell' WHEN anomaly_score IS NULL THEN 'no_deviation'
            ELSE 'no_graph_risk' END AS reason, source_port, hops
FROM ({LABELLED_ARCHIVE_SQL})
LEFT JOIN (FROM spoiled
           QUALIFY row_number() OVER (PARTITION BY port_id ORDER BY hops, source_port) = 1)
USING (port_id)
WHERE total_system_risk IS NULL
"""


def safest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the lowest-risk path from every port to each of the three default ports."""
    routes = read_table(spark, folder, "routes")
    destination_ports = [port[0] for port in DEFAULT_PORTS]
    return network.find_safest_routes(
        inputs.load_scored_archive(spark, folder), routes, destination_ports
    )
