"""Backfill an incremental job by replaying archived tables in arrival order."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstead.functions.times import HOUR, period_index, period_start
from roadstead.session import run_concurrently


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split `df` into similarly sized batches at hour boundaries of the non-null `arrival_col`."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    hourly_counts = df.groupBy(period_index(arrival_col, HOUR).alias("hour")).count()
    (split_hours,) = hourly_counts.agg(
        F.percentile("hour", quantiles, F.col("count"))
    ).first()
    cutoffs = [
        period_start(int(hour) + 1, HOUR)
        for hour in split_hours or [0] * len(quantiles)
    ]
    cutoff_filters = [F.col(arrival_col) < cutoff for cutoff in cutoffs]
    filter_pairs = pairwise([F.lit(False), *cutoff_filters, F.lit(True)])
    return [
        df.filter(before_end & ~before_start)
        for before_start, before_end in filter_pairs
    ]


def backfill(
    batches_by_path: Mapping[str, Sequence[DataFrame]],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Append the next batch to each landing folder, run the query to completion, and repeat.

    `start_query` must start a self-terminating query, which resumes from its checkpoint each time.
    """
    for batches in zip(*batches_by_path.values(), strict=True):
        writes = [
            partial(df.write.parquet, path, "append")
            for path, df in zip(batches_by_path, batches)
        ]
        run_concurrently(batches[0].sparkSession, writes)
        start_query().awaitTermination()
