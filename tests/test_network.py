"""Test graph operators against matrix algebra on graphs with cycles, hubs and long chains."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadstead import RiskModel, schemas
from roadstead.operators import graph, links, network, paths
from roadstead.operators.components import connected_components
from roadstead.sources.catalog import load_routes
from roadstead.sources.tables import literal_table
from tests.comparison import assert_rows

VERTICES_SCHEMA = "port_id STRING, normalized_load DOUBLE, risk DOUBLE"

_rng = random.Random(4)
PORTS = [f"P{i}" for i in range(25)]
LOADS = np.array([1.0] + [_rng.uniform(0.05, 0.5) for _ in PORTS[1:]])
SEED_RISKS = np.array([_rng.gauss(0, 1) for _ in PORTS])
ROUTES = [tuple(_rng.choices(PORTS, k=2)) for _ in range(40)] + [
    ("P0", port) for port in PORTS
]
ADJACENCY_MATRIX = np.array([[(src, dst) in ROUTES for src in PORTS] for dst in PORTS])
INBOUND_WEIGHTS = ADJACENCY_MATRIX * LOADS


@pytest.fixture(params=["plain", "salted"])
def tables(spark, request, monkeypatch):
    """Return vertices and routes. The salted variant lowers the threshold so P0 is a hub."""
    if request.param == "salted":
        monkeypatch.setattr(links, "LARGE_GROUP", 10)
    vertices = literal_table(
        spark, list(zip(PORTS, LOADS, SEED_RISKS)), VERTICES_SCHEMA
    )
    return vertices, literal_table(spark, ROUTES * 2, schemas.ROUTES)


@pytest.mark.parametrize("steps", [0, 3, 6])
def test_risk_propagation_matches_matrix_power(tables, steps):
    vertices, routes = tables
    model = RiskModel(gamma=0.6, steps=steps)
    actual = graph.propagate_risk(
        vertices, graph.build_route_links(vertices, routes), model
    )
    expected = (
        np.linalg.matrix_power(np.eye(len(PORTS)) + 0.6 * INBOUND_WEIGHTS, steps)
        @ SEED_RISKS
    )
    assert_rows(actual.select("port_id", "final_risk"), zip(PORTS, expected))


def test_source_multipliers_match_column_sums(tables):
    multipliers = np.linalg.matrix_power(
        np.eye(len(PORTS)) + 0.75 * INBOUND_WEIGHTS, 3
    ).sum(axis=0)
    expected = zip(PORTS, SEED_RISKS, multipliers, SEED_RISKS * multipliers)
    assert_rows(network.compute_source_contribution(*tables), expected)


def test_steady_state_risk_matches_linear_system_solution(tables):
    mean_weights = INBOUND_WEIGHTS / ADJACENCY_MATRIX.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(np.eye(len(PORTS)) - 0.75 * mean_weights, SEED_RISKS)
    assert_rows(network.compute_steady_state_risk(*tables), zip(PORTS, expected))


def test_steady_state_risk_converges_on_worst_case_self_loop(spark):
    vertices = literal_table(spark, [("A", 1.0, 2.0)], VERTICES_SCHEMA)
    self_loop = literal_table(spark, [("A", "A")], schemas.ROUTES)
    assert_rows(network.compute_steady_state_risk(vertices, self_loop), [("A", 8.0)])


@pytest.mark.parametrize(
    ("unknown", "spoiled"),
    [("PORT_C", {"PORT_A", "PORT_B", "PORT_C"}), ("PORT_A", {"PORT_A"})],
)
def test_null_seed_risk_propagates_downstream_only(spark, unknown, spoiled):
    ports = ["PORT_A", "PORT_B", "PORT_C"]
    seeds = [(port, 1.0, None if port == unknown else 1.0) for port in ports]
    vertices = literal_table(spark, seeds, VERTICES_SCHEMA)
    actual = graph.propagate_risk(
        vertices, graph.build_route_links(vertices, load_routes(spark))
    )
    assert {
        row.port_id for row in actual.filter("final_risk IS NULL").collect()
    } == spoiled


def test_reachability_traverses_long_chain_and_breaks_ties_by_lowest_origin(spark):
    ports = spark.range(27).selectExpr("format_string('P%02d', id) AS port_id")
    chain = [(f"P{n:02}", f"P{n + 1:02}") for n in range(26)]
    routes = literal_table(
        spark, chain + [(dst, src) for src, dst in chain], schemas.ROUTES
    )
    actual = network.find_reachable_ports(
        ports.filter("port_id IN ('P00', 'P26')"), routes
    )
    expected = [
        (f"P{n:02}", min(n, 26 - n), "P00" if n <= 13 else "P26") for n in range(27)
    ]
    assert_rows(actual, expected)


@pytest.mark.parametrize("both_ways", [False, True])
def test_reachability_on_large_cycle_takes_few_iterations(
    spark, monkeypatch, both_ways
):
    frontier_sizes = []
    original_join = paths.join_in_lanes

    def join_spy(links, frontier, *args):
        frontier_sizes.append(frontier.count())
        return original_join(links, frontier, *args)

    monkeypatch.setattr(paths, "join_in_lanes", join_spy)
    cycle = [(f"P{n}", f"P{(n + 1) % 1000}") for n in range(1000)]
    reverse_edges = [route[::-1] for route in cycle if both_ways]
    routes = literal_table(spark, cycle + reverse_edges, schemas.ROUTES)
    actual = network.find_reachable_ports(spark.sql("SELECT 'P0' AS port_id"), routes)
    assert_rows(
        actual,
        [(f"P{n}", min(n, 1000 - n) if both_ways else n, "P0") for n in range(1000)],
    )
    assert len(frontier_sizes) < 25
    assert frontier_sizes[:4] == [1] + [1 + both_ways] * 3


def test_safest_routes_match_floyd_warshall_and_have_valid_next_hops(spark):
    rng = random.Random(5)
    ports = [f"P{n}" for n in range(60)]
    chain = list(zip(ports[24:], ports[25:]))
    routes = [
        *ROUTES,
        *chain,
        *(route[::-1] for route in chain),
        ("P59", "P3"),
        ("P7", "NOWHERE"),
    ]
    risks = {port: rng.choice([None, 0.0, 0.0, 0.1, 0.2, 0.3]) for port in ports}
    port_hours = [
        (port, hour, risk)
        for port, latest in risks.items()
        for hour, risk in enumerate([None if latest is None else 0.9, latest, None])
    ]
    scored = literal_table(
        spark, port_hours, "port_id STRING, time INT, total_system_risk DOUBLE"
    )
    destinations = ["P0", "P24", "NOWHERE"]
    safest_routes = network.find_safest_routes(
        scored, literal_table(spark, routes * 2, schemas.ROUTES), destinations
    )
    actual = {
        (path.port_id, path.destination): path for path in safest_routes.collect()
    }

    costs = {port: 1.0 if risk is None else risk for port, risk in risks.items()}
    min_costs = np.array(
        [[costs[b] if (a, b) in routes else np.inf for b in ports] for a in ports]
    )
    for via in range(len(ports)):
        min_costs = np.minimum(min_costs, min_costs[:, [via]] + min_costs[via])
    expected = [
        (ports[a], ports[b], min_costs[a, b])
        for a, b in np.argwhere(min_costs < np.inf)
        if a != b and ports[b] in destinations
    ]
    assert_rows([path[:3] for path in actual.values()], expected)
    for (port, dst), path in actual.items():
        remaining = (
            (0.0, 0) if path.next_port == dst else actual[path.next_port, dst][2::2]
        )
        assert (port, path.next_port) in routes
        assert (path.path_risk - costs[path.next_port], path.legs - 1) == pytest.approx(
            remaining
        )
    assert max(path.legs for path in actual.values()) > 12


def test_connected_components_on_long_chains(spark):
    nodes = spark.range(3001).withColumn("size", F.lit(1))
    edges = (
        spark.range(2999).filter("id != 999").selectExpr("id + 1 AS src", "id AS dst")
    )
    components = connected_components(nodes, edges, "id", "size")
    summary = components.groupBy("component", "component_size").agg(
        F.min("id"), F.max("id")
    )
    assert_rows(
        summary, [(0, 1000, 0, 999), (1000, 2000, 1000, 2999), (3000, 1, 3000, 3000)]
    )
