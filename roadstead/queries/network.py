"""Queries for risk propagation over the route graph."""

from pyspark.sql import DataFrame, SparkSession

from roadstead.operators import graph, network
from roadstead.operators.backtest import weekly_graph_risk
from roadstead.plans import stages
from roadstead.queries import inputs
from roadstead.scratch import new_scratch_path
from roadstead.sources.dataset import read_table, table_path


def _graph_sql(
    vertices: str = inputs.ARCHIVE_VERTICES_SQL, routes: str = "FROM routes"
) -> str:
    return f"""
    WITH RECURSIVE vertex AS MATERIALIZED ({vertices}),
    edge AS MATERIALIZED (
        SELECT DISTINCT src, dst, normalized_load AS weight
        FROM ({routes}) JOIN vertex ON port_id = src WHERE dst IN (SELECT port_id FROM vertex))
    """


def _propagation_steps_sql(seeds: str, gamma: str, steps: int) -> str:
    """Build the recursive CTE `walk`, with every step of each `scenario` in the `seeds` query."""
    return f"""
    walk AS (
        SELECT scenario, port_id, load, 0 AS step, NULL::DOUBLE AS influence, risk FROM ({seeds})
        UNION ALL
        SELECT scenario, port_id, load, step + 1, arriving, risk + arriving * ({gamma})
        FROM (SELECT port.*,
                     CASE WHEN count(source.risk) = count(source.port_id)
                          THEN coalesce(sum(source.load * source.risk), 0) END AS arriving
              FROM walk port
              LEFT JOIN (FROM edge JOIN walk ON port_id = src) source
                ON dst = port.port_id AND source.scenario = port.scenario
              WHERE port.step < {steps} GROUP BY ALL))
    """


def final_risk_sql(vertices: str, routes: str = "FROM routes") -> str:
    """Build SQL for risk after three propagation steps, given the vertex and route queries."""
    seeds = "SELECT 0 AS scenario, port_id, normalized_load AS load, risk FROM vertex"
    return f"""
    {_graph_sql(vertices, routes)}, {_propagation_steps_sql(seeds, "0.75e0", 3)}
    SELECT port_id, risk AS final_risk FROM walk WHERE step = 3
    """


def latest_port_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port's latest features with its normalized load and initial risk."""
    vertices = inputs.rename_time_to_hour_start(
        inputs.load_archive_vertices(spark, folder)
    )
    return vertices.select(*vertices.drop("risk").columns, "risk")


LATEST_PORT_STATE_SQL = (
    f"SELECT * RENAME (time AS hour_start) FROM ({inputs.ARCHIVE_VERTICES_SQL})"
)


def weighted_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return routes between observed ports, weighted by the source port's current load."""
    traffic = inputs.load_archive(spark, folder).select(
        "port_id", "time", "vessel_count"
    )
    return graph.add_route_weights(
        read_table(spark, folder, "routes"), graph.risk_vertices(traffic)
    )


WEIGHTED_ROUTES_SQL = f"{_graph_sql()} FROM edge"


def graph_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and write the network risk score for each port."""
    features_path = table_path(folder, "port_hours")
    routes_path = table_path(folder, "routes")
    return stages.score_network(
        spark, features_path, new_scratch_path(spark, "risk_scores"), routes_path
    )


GRAPH_RISK_JOB_SQL = final_risk_sql(inputs.ARCHIVE_VERTICES_SQL)


def risk_propagation_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace influence and risk over six steps for propagation factors of 25, 50 and 75 percent."""
    vertices = inputs.load_archive_vertices(spark, folder)
    return network.trace_propagation(vertices, read_table(spark, folder, "routes"))


_FACTOR_SEEDS_SQL = """
SELECT unnest([25, 50, 75]) AS scenario, port_id, normalized_load AS load, risk FROM vertex
"""

RISK_PROPAGATION_TRACE_SQL = f"""
{_graph_sql()}, {_propagation_steps_sql(_FACTOR_SEEDS_SQL, "scenario / 100", 6)}
SELECT port_id, scenario AS gamma_percent, step, influence, risk FROM walk WHERE step > 0
"""


def graph_risk_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute point-in-time network risk as of the end of each historical week."""
    return weekly_graph_risk(
        inputs.load_archive(spark, folder), read_table(spark, folder, "routes")
    )


_ROWS_BEFORE_MONDAYS_SQL = f"""
FROM (SELECT DISTINCT date_trunc('week', hour_start) + INTERVAL 7 DAYS AS scenario FROM port_hours)
JOIN ({inputs.ARCHIVE_SQL}) ON time < scenario
"""

_WEEKLY_SEEDS_SQL = f"""
SELECT scenario, port_id, time, anomaly_score AS risk,
       vessel_count / max(vessel_count) OVER (PARTITION BY scenario) AS load
FROM (FROM ({inputs.with_anomaly_sql(_ROWS_BEFORE_MONDAYS_SQL, "PARTITION BY scenario")})
      QUALIFY time = max(time) OVER (PARTITION BY scenario, port_id))
"""

GRAPH_RISK_BACKTEST_SQL = f"""
{_graph_sql()}, seed AS MATERIALIZED ({_WEEKLY_SEEDS_SQL}), {_propagation_steps_sql("FROM seed", "0.75e0", 3)}
SELECT scenario AS as_of, port_id, time AS latest_hour, walk.risk AS final_risk
FROM walk JOIN seed USING (scenario, port_id) WHERE step = 3
"""


def risk_source_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source port's contribution to total network risk."""
    vertices = inputs.load_archive_vertices(spark, folder)
    return network.compute_source_contribution(
        vertices, read_table(spark, folder, "routes")
    )


RISK_SOURCE_CONTRIBUTION_SQL = f"""
{_graph_sql()},
path AS (
    SELECT port_id AS origin, port_id, 0 AS hops, 1e0 AS gain FROM vertex
    UNION ALL
    SELECT origin, dst, hops + 1, gain * 0.75e0 * weight
    FROM path JOIN edge ON src = port_id WHERE hops < 3)
SELECT origin AS port_id, risk AS seed, sum(gain * [1, 3, 3, 1][hops + 1]) AS multiplier,
       risk * multiplier AS contribution
FROM path JOIN vertex ON vertex.port_id = origin GROUP BY origin, risk
"""


def converged_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute steady-state risk by propagating over paths of any length."""
    vertices = inputs.load_archive_vertices(spark, folder)
    return network.compute_steady_state_risk(
        vertices, read_table(spark, folder, "routes")
    )


CONVERGED_RISK_SQL = f"""
{_graph_sql()},
guess AS (
    SELECT port_id, coalesce(risk, 0) AS seed, 0 AS step, 0e0 AS steady_risk FROM vertex
    UNION ALL
    SELECT port.port_id, port.seed, port.step + 1,
           port.seed + 0.75e0 * coalesce(avg(weight * source.steady_risk), 0)
    FROM guess port LEFT JOIN (FROM edge JOIN guess ON port_id = src) source ON dst = port.port_id
    WHERE port.step < 120 GROUP BY port.port_id, port.seed, port.step)
SELECT port_id, steady_risk FROM guess WHERE step = 120
"""


def cascade_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Find all ports reachable from the most congested ones, with their minimum hop count."""
    return network.compute_cascade_reach(
        inputs.load_archive(spark, folder), read_table(spark, folder, "routes")
    )


CASCADE_REACH_SQL = f"""
{_graph_sql()},
reached(port_id, hops, origin) USING KEY (port_id) AS (
    SELECT port_id, 0, port_id FROM vertex
    WHERE avg_dwell > (SELECT quantile_cont(avg_dwell, 0.99) FROM vertex)
    UNION ALL
    SELECT dst, min(hops) + 1, min(origin) FROM reached JOIN edge ON src = port_id
    WHERE dst NOT IN (SELECT port_id FROM recurring.reached) GROUP BY dst)
FROM reached
"""


def route_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the route graph's weakly connected components; risk cannot propagate between them."""
    routes = read_table(spark, folder, "routes")
    return network.find_route_components(inputs.load_archive(spark, folder), routes)


ROUTE_COMPONENTS_SQL = f"""
{_graph_sql()},
linked AS (
    SELECT port_id, port_id AS other FROM vertex
    UNION
    SELECT dst, other FROM linked
    JOIN (SELECT src, dst FROM edge UNION SELECT dst, src FROM edge) ON src = port_id
    WHERE other < dst)
SELECT port_id, min(other) AS component, count(*) OVER (PARTITION BY min(other)) AS component_size
FROM linked GROUP BY port_id
"""
