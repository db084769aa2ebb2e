"""Discover queries and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadstead.queries import (
    dwell,
    history,
    ingestion,
    learned,
    live,
    network,
    ping_steps,
    reports,
    risk,
    risk_steps,
    vessels,
)
from roadstead.sources.tables import sink_parquet

Query = Callable[[SparkSession, str], DataFrame]

_ANALYSIS_MODULES = (
    ingestion,
    dwell,
    vessels,
    history,
    network,
    risk,
    reports,
    live,
    learned,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions with signature `(spark, folder)`, keyed by name."""
    return {
        name: function
        for module in (*_ANALYSIS_MODULES, ping_steps, risk_steps)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }


def run_query(
    spark: SparkSession, name: str, folder: str, output: str | None = None
) -> DataFrame:
    """Run the named query on a dataset folder, writing the result to Parquet if `output` is given."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"Unknown query {name}; choose from {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, folder)
    return sink_parquet(result, output) if output else result
