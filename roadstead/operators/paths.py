"""Weighted shortest paths through the route network.

Each iteration expands only the frontier: the ports whose path has just improved. Long-running
searches also add shortcut edges along non-branching chains (pointer jumping). Shortcut length
doubles with every iteration, so a chain of length n is traversed in O(log n) iterations.
"""

from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.operators.shaping import (
    build_hot_key_predicate,
    join_in_lanes,
    salted_join,
)
from roadstead.scratch import checkpoint, checkpoint_to_parquet

# Decimal sums are exact, so equal-cost paths tie regardless of summation order.
_COST = "DECIMAL(32, 18)"

_PASSES_WITHOUT_SHORTCUTS = 8


def _iter_shortcut_edges(links: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcuts of 2, 4, 8, ... hops along chains with one non-backtracking next hop."""
    out_neighbors = links.groupBy(F.col("src").alias("dst")).agg(
        F.count("*").alias("exits"),
        F.min("dst").alias("one"),
        F.max("dst").alias("other"),
    )
    next_hop = "CASE src WHEN one THEN other WHEN other THEN one ELSE IF(exits = 1, one, NULL) END"
    segments = salted_join(
        links, out_neighbors.filter("exits <= 2"), ["dst"], "left"
    ).selectExpr(*links.columns, "dst AS first", f"nullif({next_hop}, src) AS next")
    # A segment longer than the total number of links would contain a cycle.
    for _ in range(links.count().bit_length()):
        next_segments = segments.selectExpr(
            "src AS dst", "first AS next", "struct(*) AS ahead"
        )
        segments = checkpoint_to_parquet(
            segments.join(next_segments, ["dst", "next"]).selectExpr(
                "src",
                "ahead.dst",
                f"CAST(link_cost + ahead.link_cost AS {_COST}) AS link_cost",
                "link_legs + ahead.link_legs AS link_legs",
                "ahead.last_stop",
                "first",
                "ahead.next",
            )
        )
        if segments.isEmpty():
            return
        yield segments.select(*links.columns)


def find_shortest_paths(
    origins: DataFrame,
    edges: DataFrame,
    by: Sequence[str] = (),
    max_legs: int | None = None,
) -> DataFrame:
    """Return the best path's `cost`, `legs`, `origin` and `via` per port reachable from `origins`.

    `edges` must be distinct (`src`, `dst`) pairs with a non-negative `cost`. Paths are ranked by
    lowest cost, then fewest hops, then lowest origin; `via` is the port's predecessor on the path.
    Each `by` group is a separate search, and all run in the same iterations. `max_legs` caps path
    length, but paths within that limit may be missed unless all costs are equal.
    """
    keys = [*by, "port_id"]
    links = checkpoint(
        edges.filter("src != dst").selectExpr(
            "src",
            "dst",
            f"CAST(cost AS {_COST}) AS link_cost",
            "1 AS link_legs",
            "src AS last_stop",
        )
    )
    is_hot_key = build_hot_key_predicate(links, ["src"])
    shortcut_iter = _iter_shortcut_edges(links)
    initial_cols = (
        f"CAST(0 AS {_COST}) AS cost",
        "0 AS legs",
        "port_id AS origin",
        "string(NULL) AS via",
    )
    best_paths = checkpoint(
        origins.selectExpr(*keys, *initial_cols, "true AS improved")
    )
    best = F.min(F.struct("cost", "legs", "origin", "improved", "via")).alias("best")
    for iteration in count():
        frontier = best_paths.filter("improved")
        if iteration == max_legs or frontier.isEmpty():
            return best_paths.drop("improved")
        if (
            iteration >= _PASSES_WITHOUT_SHORTCUTS
            and (shortcuts := next(shortcut_iter, None)) is not None
        ):
            links = links.union(shortcuts)
        frontier_edges = join_in_lanes(
            links, frontier.withColumnRenamed("port_id", "src"), ["src"], is_hot_key
        )
        candidates = frontier_edges.selectExpr(
            *by,
            "dst AS port_id",
            f"CAST(cost + link_cost AS {_COST}) AS cost",
            "legs + link_legs AS legs",
            "origin",
            "last_stop AS via",
            "improved",
        )
        if max_legs is not None:
            candidates = candidates.filter(F.col("legs") <= max_legs)
        all_paths = best_paths.withColumn("improved", F.lit(False)).unionByName(
            candidates
        )
        best_paths = checkpoint(
            all_paths.groupBy(*keys).agg(best).select(*keys, "best.*")
        )
