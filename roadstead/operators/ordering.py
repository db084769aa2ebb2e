"""Global sorting, row numbering and top-N previews."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstead.config import PREVIEW_ROWS
from roadstead.scratch import checkpoint
from roadstead.session import get_shuffle_partitions
from roadstead.sources.tables import literal_table

# Spark pads part file numbers to five digits; beyond that, file names would not sort in row order.
_MOST_RANGES = 100_000


def asc_nulls_last_keys(*names: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def range_partition(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Range-partition `df` by `keys`, capping the partition count so file names sort in order."""
    if get_shuffle_partitions(df.sparkSession) > _MOST_RANGES:
        return df.repartitionByRange(_MOST_RANGES, *keys)
    return df.repartitionByRange(*keys)


def order_by_port_time(report: DataFrame) -> DataFrame:
    """Sort by port and then time, the order used in the published report."""
    return report.orderBy(*asc_nulls_last_keys("port_id", "time"))


def order_by_time(report: DataFrame) -> DataFrame:
    """Sort by time across ports, breaking ties by `port_id` and then `feed_id`."""
    keys = [name for name in ("time", "port_id", "feed_id") if name in report.columns]
    return report.orderBy(*asc_nulls_last_keys(*keys))


def add_row_numbers(sorted_df: DataFrame) -> DataFrame:
    """Prepend a consecutive, 1-based `row_no` column to a sorted DataFrame.

    Sorting produces balanced partitions regardless of key skew. Rows keep their partition and
    order; only one count per partition is collected. Spark resamples partition boundaries for
    every action, so a checkpoint pins them first.
    """
    position_cols = {
        "slice": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed = checkpoint(sorted_df.withColumns(position_cols))
    partition_stats = sorted(
        indexed.groupBy("slice").agg(F.min("place"), F.count("*")).collect()
    )
    start_rows = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, start_rows)
    ]
    offsets_df = literal_table(
        sorted_df.sparkSession, offsets, "slice INT, shift BIGINT"
    )
    row_no = (F.col("place") + F.col("shift")).alias("row_no")
    return indexed.join(F.broadcast(offsets_df), "slice").select(
        row_no, *sorted_df.columns
    )


def preview(
    df: DataFrame, num_rows: int = PREVIEW_ROWS, order: Sequence[str] = ()
) -> DataFrame:
    """Return up to `num_rows` arbitrary rows, or the first by `order` for a repeatable result."""
    return (df.orderBy(*asc_nulls_last_keys(*order)) if order else df).limit(num_rows)
