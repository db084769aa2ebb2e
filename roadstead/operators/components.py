"""Connected components by iterative graph contraction.

In each iteration, every node takes the label with the minimum hash within a few hops, and nodes
with the same label are merged. Hashing shrinks a long chain by a constant factor per iteration
regardless of its node IDs, so a chain of length n takes O(log n) iterations, each on fewer edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.operators.links import STEPS_PER_PLAN, Links
from roadstead.scratch import checkpoint, prepare_lookup_table, checkpoint_to_parquet


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    bidirectional_expr = (
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    return edges.filter("src != dst").selectExpr(bidirectional_expr).distinct()


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a nearby root (`leader`) to merge into. `edges` must be symmetric."""
    nodes = edges.selectExpr("src AS node").distinct()
    links = Links(nodes, edges, key="node")
    min_hash_root = F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias(
        "leader"
    )
    roots = nodes.withColumn("leader", F.col("node"))
    for _ in range(STEPS_PER_PLAN):
        roots = links.deliver(roots).groupBy("node").agg(min_hash_root)
    return roots


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    contracted = edges.filter("src < dst")
    for endpoint in ("src", "dst"):
        contracted = contracted.join(
            roots.withColumnRenamed("node", endpoint), endpoint
        )
        contracted = contracted.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _symmetrize_edges(contracted)


def _propagate_roots(roots: DataFrame, next_roots: DataFrame) -> DataFrame:
    """Remap each node's root through `next_roots`, keeping the current root if unmatched."""
    root_mapping = next_roots.selectExpr("node AS leader", "leader AS onward")
    joined = roots.join(root_mapping, "leader", "left")
    return joined.select("node", F.coalesce("onward", "leader").alias("leader"))


def connected_components(
    nodes: DataFrame, edges: DataFrame, key_col: str, size_col: str
) -> DataFrame:
    """Add `component` (the minimum `key_col` in the node's component) and `component_size`.

    `edges` (`src`, `dst`) reference the keys of `nodes` and are treated as undirected.
    `component_size` is the sum of `size_col` over the component.
    """
    root_mappings = []
    remaining_edges = checkpoint_to_parquet(_symmetrize_edges(edges))
    while not remaining_edges.isEmpty():
        root_mappings.append(
            checkpoint_to_parquet(
                _find_local_roots(remaining_edges, seed=len(root_mappings))
            )
        )
        remaining_edges = checkpoint_to_parquet(
            _contract_edges(remaining_edges, root_mappings[-1])
        )
    labelled = nodes.withColumn("leader", F.col(key_col))
    if root_mappings:
        roots = root_mappings.pop()
        while root_mappings:
            roots = _propagate_roots(root_mappings.pop(), roots)
        joined = nodes.join(roots.withColumnRenamed("node", key_col), key_col, "left")
        labelled = checkpoint(
            joined.withColumn("leader", F.coalesce("leader", key_col))
        )
    components = labelled.groupBy("leader").agg(
        F.min(key_col).alias("component"), F.sum(size_col).alias("component_size")
    )
    return labelled.join(prepare_lookup_table(components), "leader").drop("leader")
