"""Compute global statistics and attach them to every row as literals, avoiding a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_global_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the values of the single-row `stats` to `df` as literal columns.

    `stats` is evaluated once, eagerly. Floating-point sums depend on summation order, so
    recomputing a statistic for each action could shift scores across a threshold.
    """
    row = stats.first()
    return df.withColumns(
        {name: F.lit(row[name]).cast(dtype) for name, dtype in stats.dtypes}
    )


def compute_column_extrema(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with `min_<column>` and `max_<column>` for each of `columns`, in one pass."""
    agg_funcs = {"min": F.min, "max": F.max}
    return df.agg(
        *[
            agg_funcs[stat](name).alias(f"{stat}_{name}")
            for name in columns
            for stat in agg_funcs
        ]
    )
