"""Message passing along graph edges, with one join and one aggregation per step."""

import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstead.operators.shaping import HOT_KEYS, LARGE_GROUP
from roadstead.session import get_shuffle_partitions

# Number of steps in one query plan before the state is checkpointed.
STEPS_PER_PLAN = 4


class Links:
    """Graph edges (`src`, `dst` and any other columns) prepared for iterative message passing.

    Every vertex also gets a self-loop, marked `own`, through which it receives its previous
    state. Each step therefore reads the state once, and query plans grow linearly rather than
    exponentially. Self-loops take the vertex's value for columns shared by edges and vertices.

    Edges into a hub are combined map-side by the aggregation that follows `deliver`. Edges out of
    a hub are salted, and the hub's state is replicated for each salt value.

    Both tables are read by every query plan that runs steps; checkpoint them if they are expensive.
    """

    def __init__(
        self, vertices: DataFrame, edges: DataFrame, key: str = "port_id"
    ) -> None:
        shared_cols = [name for name in vertices.columns if name in edges.columns]
        self_loops = vertices.selectExpr(
            f"{key} AS src", f"{key} AS dst", "true AS own", *shared_cols
        )
        graph_edges = edges.selectExpr("*", "false AS own")
        # Spark infers this filter for all but the last step; adding it lets all steps share a scan.
        not_null_filter = "src IS NOT NULL AND dst IS NOT NULL"
        self._links = graph_edges.unionByName(
            self_loops, allowMissingColumns=True
        ).filter(not_null_filter)
        self._key = key
        self._scenario_keys: list[str] = []
        hub_degrees = edges.groupBy("src").count().filter(f"count > {LARGE_GROUP}")
        self._hubs = [
            row.src for row in hub_degrees.orderBy(F.desc("count")).take(HOT_KEYS)
        ]

    def only_in(self, scenario: str, values: Column) -> "Links":
        """Return a copy that limits each link to states whose `scenario` is in its `values` array."""
        restricted = copy.copy(self)
        repartitioned = self._links.repartition(
            get_shuffle_partitions(self._links.sparkSession), "src", "dst"
        )
        # Spark estimates an explode's size from its input and would broadcast the exploded links.
        restricted._links = repartitioned.withColumn(scenario, F.explode(values)).hint(
            "merge"
        )
        restricted._scenario_keys = [*self._scenario_keys, scenario]
        return restricted

    def deliver(self, state: DataFrame) -> DataFrame:
        """Join each link to its source's state and key the result by destination."""
        links = self._links
        sources = state.withColumnRenamed(self._key, "src")
        join_keys = ["src"]
        if self._hubs:
            num_partitions = get_shuffle_partitions(state.sparkSession)
            num_salts = F.when(F.col("src").isin(self._hubs), num_partitions).otherwise(
                1
            )
            links = links.withColumn("lane", F.pmod(F.hash("dst"), num_salts))
            sources = sources.withColumn(
                "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            join_keys = ["src", "lane"]
        messages = links.join(sources, [*join_keys, *self._scenario_keys])
        return messages.drop(*join_keys).withColumnRenamed("dst", self._key)
