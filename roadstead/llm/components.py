"""Connected components of a graph with 64-bit node ids.

The graph is contracted iteratively, using joins to merge each node into a neighbor, until the
remaining edges fit in a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.llm.workers import Batches, map_batches
from roadstead.operators.shaping import salted_join
from roadstead.scratch import checkpoint_to_parquet

EDGES_PER_TASK = 1_000_000


def merge_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union `left[i]` and `right[i]` in place; `roots` maps each index to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _union_find_batches(batches: Batches) -> Batches:
    edge_arrays = [np.stack([batch["src"], batch["dst"]], axis=1) for batch in batches]
    if edge_arrays:
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        roots = np.arange(len(nodes))
        merge_trees(roots, *node_indices.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `root`: the node with the lowest hash among itself and its neighbors."""
    hashes = {
        column: F.xxhash64(column, F.lit(seed)) for column in ("src", "dst", "root")
    }
    min_hash_node = F.when(hashes["src"] < hashes["dst"], F.col("src")).otherwise(
        F.col("dst")
    )
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), min_hash_node.alias("root")
    )
    return candidates.groupBy("node").agg(
        F.min_by("root", hashes["root"]).alias("root")
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = salted_join(
            edges, roots.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("root", endpoint)
    cross_edges = edges.filter("src != dst")
    return cross_edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _find_roots(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Map each `node` in `edges` to a `root` that uniquely identifies its connected component."""
    root_mappings = []
    edges = checkpoint_to_parquet(edges)
    while edges.count() > links_per_task:
        root_mappings.append(
            checkpoint_to_parquet(_min_hash_neighbors(edges, seed=len(root_mappings)))
        )
        edges = checkpoint_to_parquet(_contract_edges(edges, root_mappings[-1]))
    roots = map_batches(
        edges.coalesce(1), _union_find_batches, "node BIGINT, root BIGINT"
    )
    for mapping in reversed(root_mappings):
        joined = salted_join(mapping, roots.toDF("root", "onward"), ["root"], "left")
        roots = joined.select("node", F.coalesce("onward", "root").alias("root"))
    return roots


def with_component_id(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add `component_id`: the minimum `first_id` in each node's connected component.

    `nodes` has one row per `node`. `edges` (`src`, `dst`) are undirected and may contain
    duplicates. The id is null only if every `first_id` in the component is null.
    """
    with_roots = nodes.join(
        _find_roots(edges.select("src", "dst"), links_per_task), "node", "left"
    )
    with_roots = checkpoint_to_parquet(
        with_roots.withColumn("root", F.coalesce("root", "node"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("nodes")
    )
    multi_node = checkpoint_to_parquet(components.filter("nodes > 1"))
    labeled = salted_join(with_roots, multi_node, ["root"], "left", size="nodes").drop(
        "root", "nodes"
    )
    return labeled.withColumn("component_id", F.coalesce("component_id", "first_id"))
