"""Compute exact quantiles of a whole table without a global sort or collecting its values.

Spark's `percentile` merges every distinct value in a single task. Here each pass builds a
histogram with a fixed number of buckets and keeps only those that contain a target rank. A pass
is a scan with a map-side aggregate, and narrows the search by a factor of a few thousand.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.functions.numbers import sql_double

_NUM_BUCKETS = 4096


class Quantiles(NamedTuple):
    """A column's value count and quantiles. The quantiles are None if it has no values."""

    n: int
    values: tuple[float | None, ...]


class _ValueRange(NamedTuple):
    """A range of `size` values in `column` from `low` to `high`, beginning at rank `start`."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    start: int = 0
    size: int | None = None

    def value_at(self, rank: int) -> float | None:
        """Return the value at `rank` if the range bounds determine it, otherwise None."""
        if rank == self.start or self.low == self.high:
            return self.low
        return self.high if rank == self.start + self.size - 1 else None

    def entry(self, num_buckets: int) -> str:
        """Build SQL pairing each in-range value with a bucket that is non-decreasing in the value."""
        value = self.column
        low = sql_double(self.low)
        high = sql_double(self.high)
        if self.size is None:
            # Scores lie between 0 and 1. Other values share two overflow buckets on the first pass.
            finite_bucket_sql = (
                f"floor(greatest(least({value}, 1) * {num_buckets}, -1))"
            )
            bucket_sql = f"if(abs({value}) = {high}, {value}, {finite_bucket_sql})"
        elif self.size <= num_buckets:
            bucket_sql = value
        else:
            bucket_sql = f"floor(({value} - {low}) / ({high} - {low}) * {num_buckets})"
        entry_sql = f"struct(double({bucket_sql}) AS bucket, {value} AS value)"
        return f"if({value} BETWEEN {low} AND {high}, {entry_sql}, NULL)"


def _split_ranges(
    df: DataFrame, ranges: Sequence[_ValueRange], num_buckets: int
) -> list[_ValueRange]:
    """Split all `ranges` into histogram buckets in one scan of `df`."""
    entries_sql = ", ".join(
        f"{index}, {r.entry(num_buckets)}" for index, r in enumerate(ranges)
    )
    histogram = (
        df.selectExpr(f"stack({len(ranges)}, {entries_sql}) AS (span, entry)")
        .filter("entry IS NOT NULL")
        .groupBy("span", "entry.bucket")
        .agg(F.min("entry.value"), F.max("entry.value"), F.count("*"))
    )
    next_rank = [r.start for r in ranges]
    subranges = []
    for index, _, low, high, size in sorted(histogram.collect()):
        subranges.append(
            _ValueRange(ranges[index].column, low, high, next_rank[index], size)
        )
        next_rank[index] += size
    return subranges


def _find_values_at_ranks(
    df: DataFrame,
    ranges: list[_ValueRange],
    ranks: set[tuple[str, int]],
    num_buckets: int,
) -> dict[tuple[str, int], float]:
    """Return the value at each requested (column, rank), narrowing `ranges` until all are resolved."""
    values_by_rank = {}
    while True:
        unresolved_ranges = set()
        for column, rank in ranks - values_by_rank.keys():
            value_range = next(
                r for r in ranges if r.column == column and 0 <= rank - r.start < r.size
            )
            if (value := value_range.value_at(rank)) is None:
                unresolved_ranges.add(value_range)
            else:
                values_by_rank[column, rank] = value
        if not unresolved_ranges:
            return values_by_rank
        ranges = _split_ranges(df, sorted(unresolved_ranges), num_buckets)


def compute_exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float],
    num_buckets: int = _NUM_BUCKETS,
) -> dict[str, Quantiles]:
    """Compute linearly interpolated quantiles of double `columns`, ignoring null and NaN.

    `df` is scanned several times and must be deterministic.
    """
    ranges = _split_ranges(df, [_ValueRange(column) for column in columns], num_buckets)
    counts = {
        column: sum(r.size for r in ranges if r.column == column) for column in columns
    }
    positions = {
        (column, quantile): Fraction(str(quantile)) * (count - 1)
        for column, count in counts.items()
        for quantile in quantiles
        if count
    }
    ranks = {
        (column, rank)
        for (column, _), position in positions.items()
        for rank in (math.floor(position), math.ceil(position))
    }
    values_by_rank = _find_values_at_ranks(df, ranges, ranks, num_buckets)

    def interpolate(column: str, quantile: float) -> float | None:
        position = positions.get((column, quantile))
        if position is None:
            return None
        lower = values_by_rank[column, math.floor(position)]
        upper = values_by_rank[column, math.ceil(position)]
        return (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )

    return {
        column: Quantiles(
            count, tuple(interpolate(column, quantile) for quantile in quantiles)
        )
        for column, count in counts.items()
    }
