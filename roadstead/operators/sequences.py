"""Skew-resistant window functions for sequences that are too long for one task.

A window partitioned by vessel or port sends all rows of that key to one task, and one shared
transponder id can account for a third of all pings. These operators split each sequence into
blocks, process the blocks in parallel, and then correct for block boundaries using a few rows per
block. The results match those of a plain window.

Throughout, `keys` identify a sequence and must be non-null, `order` sorts it with ties only among
identical rows, and `block_expr` splits it into blocks of consecutive rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadstead.functions.times import HOUR, WEEK, period_index, second_index
from roadstead.operators.shaping import HOT_KEYS, LARGE_GROUP
from roadstead.session import get_shuffle_partitions

# Block length for tables with one row per port and hour: at most 672 rows in a block.
HOURLY_BLOCK = 4 * WEEK

# Target events per block for a hot key at its typical rate. About 1% of them fall on block
# boundaries, and there is headroom for bursts of 1000x that rate.
_EVENTS_PER_BLOCK = 200

_SAMPLED_SHARE = 0.01

# Target rows, including overlap copies, that one task sorts for a window over blocks.
_ROWS_PER_TASK = 500_000


def event_block_expr(events: DataFrame, key: str, time: str) -> Column:
    """Build a block id that splits hot values of `key` by time; other values get a single block.

    Hot keys and their event rates are estimated from a sample. Sampling affects only how the
    work is partitioned, never the results.
    """
    quartiles = F.percentile_approx(second_index(time), [0.25, 0.75], 100)
    sample_by_key = events.sample(_SAMPLED_SHARE, seed=0).groupBy(key)
    key_stats = sample_by_key.agg(
        (F.count("*") / _SAMPLED_SHARE).alias("size"), quartiles
    )
    hot_key_stats = (
        key_stats.filter(F.col("size") > LARGE_GROUP)
        .orderBy(F.desc("size"))
        .take(HOT_KEYS)
    )
    seconds_by_key = {
        key_value: max(1, int((q3 - q1) * _EVENTS_PER_BLOCK / (size / 2)))
        for key_value, size, (q1, q3) in hot_key_stats
    }
    if not seconds_by_key:
        return F.lit(0)
    block_seconds = F.map_from_arrays(
        F.lit(list(seconds_by_key)), F.lit(list(seconds_by_key.values()))
    )[F.col(key)]
    return F.when(
        F.col(key).isin(*seconds_by_key), F.floor(second_index(time) / block_seconds)
    ).otherwise(0)


def hourly_block_expr(time: str = "time") -> Column:
    """Build a time-based block id for a series with one row per hour."""
    return period_index(time, HOURLY_BLOCK)


def partition_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block_expr: Column,
    order: Sequence[Column | str],
) -> tuple[DataFrame, WindowSpec]:
    """Return `df` with `_block` and `_hash` columns, and a window partitioned by keys and block.

    Spark sorts by the first eight bytes of the first key and compares whole rows on ties. Ids
    often share that prefix, so leading with a hash makes the sort cheaper.
    """
    blocked_df = df.withColumn("_block", block_expr).withColumn(
        "_hash", F.xxhash64(*keys, "_block")
    )
    return blocked_df, Window.partitionBy("_hash", *keys, "_block").orderBy(*order)


def add_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    block_expr: Column | None,
    order: Sequence[Column | str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    reach: int = 1,
) -> DataFrame:
    """Add window columns that depend on the current row and at most `reach` preceding rows.

    Only the first `reach` rows of a block depend on data outside it, and only on the last
    `reach` rows of earlier blocks. Just these boundary rows go through a second, per-key window.
    If `block_expr` is None, each sequence is processed as a single window partition.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order)
    if block_expr is None:
        return df.withColumns(build_columns(key_window))
    blocked_df, block_window = partition_into_blocks(df, keys, block_expr, order)
    flagged_df = blocked_df.withColumns(
        {
            "_head": F.row_number().over(block_window) <= reach,
            "_tail": F.lead("_block", reach).over(block_window).isNull(),
        }
    )
    body_df = flagged_df.withColumns(build_columns(block_window)).filter("NOT _head")
    head_df = (
        flagged_df.filter("_head OR _tail")
        .withColumns(build_columns(key_window))
        .filter("_head")
    )
    return body_df.unionByName(head_df).drop("_block", "_hash", "_head", "_tail")


def cumulative_frame(window: WindowSpec, offset: int = 0) -> WindowSpec:
    """Return `window` with a frame from the first row to `offset` rows after the current row."""
    return window.rowsBetween(Window.unboundedPreceding, offset)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block_expr: Column | None,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a running total, including the current row, for each of the non-null `amounts`.

    `df` is read twice, once for the block totals; checkpoint it if it is expensive to compute.
    """
    if block_expr is None:
        running_window = cumulative_frame(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumns(
            {name: F.sum(x).over(running_window) for name, x in amounts.items()}
        )
    blocked_df = df.withColumn("_block", block_expr)
    prior_blocks_window = cumulative_frame(
        Window.partitionBy(*keys).orderBy("_block"), -1
    )
    prior_totals = [
        F.zeroifnull(F.sum(name).over(prior_blocks_window)).alias(name)
        for name in amounts
    ]
    block_offsets = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(*keys, "_block", F.struct(*prior_totals).alias("_before"))
    )
    running_window = cumulative_frame(
        Window.partitionBy(*keys, "_block").orderBy(*order)
    )
    totals = {
        name: F.col("_before")[name] + F.sum(x).over(running_window)
        for name, x in amounts.items()
    }
    return (
        blocked_df.join(block_offsets, [*keys, "_block"])
        .withColumns(totals)
        .drop("_block", "_before")
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], block_expr: Column, order: str, column: str
) -> DataFrame:
    """Replace each null in `column` with the last preceding non-null value, however far back.

    `df` is read twice, once for each block's last value; checkpoint it if it is expensive to compute.
    """
    blocked_df = df.withColumn("_block", block_expr)
    prior_blocks_window = cumulative_frame(
        Window.partitionBy(*keys).orderBy("_block"), -1
    )
    prior_values = (
        blocked_df.groupBy(*keys, "_block")
        .agg(
            F.max_by(column, F.when(F.isnotnull(column), F.col(order))).alias("_before")
        )
        .withColumn(
            "_before", F.last("_before", ignorenulls=True).over(prior_blocks_window)
        )
    )
    running_window = cumulative_frame(
        Window.partitionBy(*keys, "_block").orderBy(order)
    )
    filled_value = F.coalesce(
        F.last(column, ignorenulls=True).over(running_window), "_before"
    )
    joined_df = blocked_df.join(prior_values, [*keys, "_block"])
    return joined_df.withColumn(column, filled_value).drop("_block", "_before")


def split_with_overlap(
    df: DataFrame,
    position_col: str,
    block_length: int,
    overlap: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Split rows into blocks by `position_col`, copying the preceding `overlap` positions into each.

    Adds `block` and `is_lead_in`, which marks the copies. A per-block window can then look back that
    far from any original row; the caller drops the copies afterwards. Positions must be non-negative.

    A window sorts all blocks in a task together, however small they are. Large inputs are
    therefore repartitioned by `keys` and `block`, with a partition count that grows with the input,
    and a window over the same columns needs no further shuffle. `df` is read twice, once to count
    it; checkpoint it if it is expensive to compute.
    """
    first_block = f"{position_col} DIV {block_length}"
    last_block = f"({position_col} + {overlap}) DIV {block_length}"
    exploded_df = df.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )
    num_partitions = math.ceil(
        df.count() * (1 + overlap / block_length) / _ROWS_PER_TASK
    )
    if num_partitions > 1:
        num_partitions = max(num_partitions, get_shuffle_partitions(df.sparkSession))
        exploded_df = exploded_df.repartition(num_partitions, *keys, "block")
    return exploded_df.selectExpr("*", f"block != {first_block} AS is_lead_in")


def split_hourly_with_overlap(
    hourly_df: DataFrame, block_hours: int, overlap_hours: int
) -> DataFrame:
    """Add `hour`, the hour index of `time`, and apply `split_with_overlap` to it per port."""
    indexed_df = hourly_df.withColumn("hour", period_index("time", HOUR))
    return split_with_overlap(
        indexed_df, "hour", block_hours, overlap_hours, ["port_id"]
    )
