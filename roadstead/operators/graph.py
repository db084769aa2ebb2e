"""Propagate each port's latest dwell anomaly along the shipping routes.

Each step updates all ports synchronously, adding `gamma` times the risk from their incoming
routes. Values are not rescaled, negative risk also propagates, and a null risk propagates one
hop per step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.config import DEFAULT_MODEL, RiskModel
from roadstead.functions.numbers import sql_double
from roadstead.operators.links import STEPS_PER_PLAN, Links
from roadstead.operators.statistics import attach_global_stats
from roadstead.scratch import checkpoint


def get_latest_port_state(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest row for each port, including nulls. The latest hour may vary by port."""
    keys = [*by, "port_id"]
    latest_values = [
        F.max_by(name, "time").alias(name)
        for name in features.columns
        if name not in keys
    ]
    return features.groupBy(*keys).agg(*latest_values)


def add_normalized_load(latest: DataFrame) -> DataFrame:
    """Add `normalized_load`: the port's ping count divided by the maximum in `latest`."""
    with_peak = attach_global_stats(
        latest, latest.agg(F.max("vessel_count").alias("peak"))
    )
    return with_peak.withColumn("normalized_load", F.expr("vessel_count / peak")).drop(
        "peak"
    )


def risk_vertices(features: DataFrame) -> DataFrame:
    """Build one vertex per port with its latest features, load, and anomaly as initial `risk`."""
    latest = checkpoint(get_latest_port_state(features))
    return add_normalized_load(latest).withColumnRenamed("anomaly_score", "risk")


def filter_active_routes(routes: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the distinct routes with both endpoints in `vertices`, including self-loops."""
    active = routes.select("src", "dst").distinct()
    for endpoint in ("dst", "src"):
        active = active.join(
            vertices.select(F.col("port_id").alias(endpoint)), endpoint, "left_semi"
        )
    return active


def add_route_weights(routes: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the active routes with the source port's normalized load as `weight`."""
    distinct_routes = routes.select("src", "dst").distinct()
    with_valid_dst = distinct_routes.join(
        vertices.selectExpr("port_id AS dst"), "dst", "left_semi"
    )
    return with_valid_dst.join(
        vertices.selectExpr("port_id AS src", "normalized_load AS weight"), "src"
    )


def build_route_links(vertices: DataFrame, routes: DataFrame) -> Links:
    """Build the links for `add_upstream_influence` from unfiltered, unweighted routes.

    A route's weight is its source's load, which is already part of the state. Routes from or to
    ports without a state row are dropped in every step.
    """
    return Links(vertices, routes.select("src", "dst").distinct())


def add_upstream_influence(
    state: DataFrame,
    links: Links,
    by: Sequence[str] = (),
    weight: str = "normalized_load",
) -> DataFrame:
    """Add `influence`: the sum of `weight` times the source's `risk` over incoming routes.

    The sum is 0 without incoming routes and null if any term is null. Each `by` group is a
    separate scenario on the same routes; ports absent from a scenario are not added to it.
    """
    keys = [*by, "port_id"]
    passthrough_cols = [
        name for name in state.columns if name not in (*keys, "influence")
    ]
    term = f"if(own, 0, {weight} * risk)"
    return (
        links.deliver(state)
        .groupBy(*keys)
        .agg(
            *[
                F.expr(f"max({name}) FILTER (WHERE own) AS {name}")
                for name in passthrough_cols
            ],
            F.expr(f"if(count({term}) = count(*), sum({term}), NULL) AS influence"),
            F.expr("bool_or(own) AS present"),
        )
        .filter("present")
        .drop("present")
    )


def propagate_risk(
    state: DataFrame,
    links: Links,
    model: RiskModel = DEFAULT_MODEL,
    by: Sequence[str] = (),
    weight: str = "normalized_load",
) -> DataFrame:
    """Propagate `risk` for `model.steps` steps and return the result as `final_risk`."""
    updated_risk = F.expr(f"risk + {sql_double(model.gamma)} * influence")
    for step in range(model.steps):
        if step and step % STEPS_PER_PLAN == 0:
            state = checkpoint(state)
        state = add_upstream_influence(state, links, by, weight).withColumn(
            "risk", updated_risk
        )
    return state.drop("influence").withColumnRenamed("risk", "final_risk")


def graph_risk(
    features: DataFrame, routes: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute the risk scores table: `final_risk` for every port that has features."""
    vertices = risk_vertices(
        features.select("port_id", "time", "vessel_count", "anomaly_score")
    )
    state = vertices.select("port_id", "normalized_load", "risk")
    return propagate_risk(state, build_route_links(vertices, routes), model).drop(
        "normalized_load"
    )
