"""Route network analyses beyond the three-step risk score."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.config import DEFAULT_MODEL, RiskModel
from roadstead.functions.risk import exceeds_threshold
from roadstead.operators.components import connected_components
from roadstead.operators.graph import (
    filter_active_routes,
    get_latest_port_state,
    propagate_risk,
    build_route_links,
    add_upstream_influence,
    add_route_weights,
)
from roadstead.operators.links import STEPS_PER_PLAN, Links
from roadstead.operators.paths import find_shortest_paths
from roadstead.operators.quantiles import compute_exact_quantiles
from roadstead.operators.shaping import salted_join
from roadstead.scratch import checkpoint, prepare_lookup_table


def _count_incoming_routes(edges: DataFrame) -> DataFrame:
    return edges.groupBy("dst").agg(F.count("*").alias("incoming_routes"))


def explain_risk(
    vertices: DataFrame, routes: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Return each port's `final_risk` with its `seed` and number of `incoming_routes`."""
    edges = checkpoint(add_route_weights(routes, vertices))
    state = vertices.selectExpr("port_id", "risk AS seed", "risk")
    in_degrees = _count_incoming_routes(edges).withColumnRenamed("dst", "port_id")
    return (
        propagate_risk(state, Links(vertices, edges), model, weight="weight")
        .join(in_degrees, "port_id", "left")
        .fillna(0, ["incoming_routes"])
        .select("port_id", "seed", "incoming_routes", "final_risk")
    )


def trace_propagation(
    vertices: DataFrame,
    routes: DataFrame,
    percents: Sequence[int] = (25, 50, 75),
    steps: int = 6,
) -> DataFrame:
    """Return every port's `influence` and `risk` after each step, for several gamma values.

    The gamma values are exploded into rows, so they share one join per step.
    """
    links = build_route_links(vertices, routes)
    gamma_percent = F.explode(F.lit(list(percents))).alias("gamma_percent")
    state = vertices.select("port_id", gamma_percent, "normalized_load", "risk")
    snapshots = []
    for step in range(1, steps + 1):
        with_influence = add_upstream_influence(state, links, by=["gamma_percent"])
        state = checkpoint(
            with_influence.withColumn(
                "risk", F.expr("risk + influence * (gamma_percent / 100)")
            )
        )
        snapshots.append(state.withColumn("step", F.lit(step)))
    all_steps = reduce(DataFrame.unionByName, snapshots)
    return all_steps.select("port_id", "gamma_percent", "step", "influence", "risk")


def compute_source_contribution(
    vertices: DataFrame, routes: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute how much of the network's total risk originates at each port.

    `multiplier` is the total risk per unit of the port's seed. Propagation is linear, so all
    multipliers come from one run over the reversed routes with every port initialized to 1.
    """
    reversed_edges = add_route_weights(routes, vertices).selectExpr(
        "dst AS src", "src AS dst", "weight"
    )
    state = vertices.selectExpr("port_id", "risk AS seed", "1D AS risk")
    links = Links(vertices, checkpoint(reversed_edges))
    return propagate_risk(state, links, model, weight="weight").selectExpr(
        "port_id",
        "seed",
        "final_risk AS multiplier",
        "seed * final_risk AS contribution",
    )


def compute_steady_state_risk(
    vertices: DataFrame,
    routes: DataFrame,
    gamma: float = DEFAULT_MODEL.gamma,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Find the fixed point where a port's risk is its seed plus `gamma` times mean incoming risk.

    The seeds propagate as a residual (`wave`) that is scaled by at most `gamma` per step, and each
    port accumulates what it receives. Iteration stops when the bound on the remaining error is
    within `tolerance`. Null seeds are treated as 0.
    """
    if not 0 <= gamma < 1:
        raise ValueError(f"a steady state needs 0 <= gamma < 1, got {gamma}")
    edges = checkpoint(add_route_weights(routes, vertices))
    scaled_edges = edges.join(checkpoint(_count_incoming_routes(edges)), "dst").select(
        "src", "dst", (gamma * F.expr("weight / incoming_routes")).alias("share")
    )
    links = Links(vertices, checkpoint(scaled_edges))
    state = vertices.selectExpr(
        "port_id", "zeroifnull(risk) AS steady_risk", "zeroifnull(risk) AS wave"
    )
    residual = F.expr("sum(if(own, 0, share * wave))")
    total = F.expr("max(steady_risk) FILTER (WHERE own)") + residual
    while True:
        max_residual = state.agg(F.max(F.abs("wave"))).first()[0] or 0.0
        if not math.isfinite(max_residual):
            raise ValueError("a steady state needs finite seeds")
        if max_residual * gamma / (1 - gamma) <= tolerance:
            return state.drop("wave")
        for _ in range(STEPS_PER_PLAN):
            messages_by_port = links.deliver(state).groupBy("port_id")
            state = messages_by_port.agg(
                total.alias("steady_risk"), residual.alias("wave")
            )
        state = checkpoint(state)


def find_reachable_ports(
    origins: DataFrame, routes: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Find ports reachable from `origins` and their minimum `hops`; ties use the lowest `origin`."""
    paths = find_shortest_paths(
        origins, routes.withColumn("cost", F.lit(0)), max_legs=max_hops
    )
    return paths.selectExpr("port_id", "legs AS hops", "origin")


def compute_cascade_reach(
    features: DataFrame, routes: DataFrame, quantile: float = 0.99
) -> DataFrame:
    """Find ports reachable from those whose latest dwell exceeds its `quantile` across ports."""
    latest = checkpoint(
        get_latest_port_state(features.select("port_id", "time", "avg_dwell"))
    )
    (threshold,) = compute_exact_quantiles(latest, ["avg_dwell"], [quantile])[
        "avg_dwell"
    ].values
    return find_reachable_ports(
        latest.filter(exceeds_threshold("avg_dwell", threshold)),
        filter_active_routes(routes, latest),
    )


def diagnose_unscored_hours(
    scored: DataFrame, routes: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Return port-hours with a null total risk, which reports show as stable, and the `reason`.

    A null network risk is traced to the nearest upstream `source_port` whose latest anomaly
    is null; `hops` is the distance from that port.
    """
    latest = checkpoint(
        get_latest_port_state(scored.select("port_id", "time", "anomaly_score"))
    )
    unseeded = latest.filter("anomaly_score IS NULL")
    causes = prepare_lookup_table(
        find_reachable_ports(
            unseeded, filter_active_routes(routes, latest), model.steps
        )
    )
    reason = (
        F.when(F.isnull("avg_dwell"), "no_dwell")
        .when(F.isnull("anomaly_score"), "no_deviation")
        .otherwise("no_graph_risk")
    )
    unscored = scored.filter("total_system_risk IS NULL").join(
        causes, "port_id", "left"
    )
    source = F.col("origin").alias("source_port")
    return unscored.select(
        "port_id", "time", "baseline_risk", reason.alias("reason"), source, "hops"
    )


def find_safest_routes(
    scored: DataFrame, routes: DataFrame, destinations: Sequence[str]
) -> DataFrame:
    """Find the lowest-risk path from each port to each reachable port in `destinations`.

    `path_risk` sums the latest non-null total risk of every port the path enters. Ports without
    one default to 1, so unknown risk is never treated as safe. Following `next_port` reaches the
    destination in `legs` hops. A single search runs from all destinations over the reversed routes.
    """
    scored_time = F.when(F.isnotnull("total_system_risk"), F.col("time"))
    cost = F.coalesce(F.max_by("total_system_risk", scored_time), F.lit(1.0))
    costs = checkpoint(scored.groupBy("port_id").agg(cost.alias("cost")))
    reversed_routes = filter_active_routes(routes, costs).selectExpr(
        "dst AS src", "src AS dst"
    )
    edges = salted_join(
        reversed_routes, costs.withColumnRenamed("port_id", "src"), ["src"]
    )
    destination_ports = costs.filter(F.col("port_id").isin(*destinations))
    paths = find_shortest_paths(
        destination_ports.withColumn("destination", F.col("port_id")),
        edges,
        ["destination"],
    )
    return paths.filter("legs > 0").selectExpr(
        "port_id",
        "destination",
        "double(cost) AS path_risk",
        "via AS next_port",
        "legs",
    )


def find_route_components(features: DataFrame, routes: DataFrame) -> DataFrame:
    """Find the connected components of observed ports. Risk cannot propagate between components."""
    ports = checkpoint(features.select("port_id").distinct())
    vertices = ports.withColumn("ports", F.lit(1))
    components = connected_components(
        vertices, filter_active_routes(routes, ports), "port_id", "ports"
    )
    return components.drop("ports")
