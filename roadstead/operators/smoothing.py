"""Exponentially weighted moving averages (EWMA) and simple moving averages.

The EWMA weights the row at lag `i` by `decay ** i` and divides by the sum of the weights. Nulls
count towards the lag but contribute no value or weight. A run of consecutive rows is fully
described by its length, mean and total weight, and these summaries can be merged in order. The
EWMA is therefore computed in blocks of hours, in linear time and without truncating any weights.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadstead.config import DEFAULT_MODEL, TREND_ROWS
from roadstead.functions.numbers import sql_double
from roadstead.functions.times import HOUR, WEEK, period_index
from roadstead.operators.ordering import range_partition, add_row_numbers, order_by_time
from roadstead.operators.sequences import (
    HOURLY_BLOCK,
    add_lookback_columns,
    split_with_overlap,
)
from roadstead.scratch import prepare_lookup_table

# Weights within a block grow to at most e ** 300, well below the maximum double.
_MAX_EXPONENT = 300

_BLOCK_WINDOW_SQL = "PARTITION BY port_id, block ORDER BY time"
_INITIAL_STATE_SQL = "struct(double(NULL) AS mean, 0D AS weight)"

_TREND_BLOCK_ROWS = 4096


def decay_block_seconds(decay: float) -> int:
    """Return a block length, in seconds, for which the weights of hourly rows cannot overflow."""
    return min(HOURLY_BLOCK, HOUR * max(1, int(_MAX_EXPONENT / -math.log(decay))))


def _with_block(hourly_df: DataFrame, decay: float) -> DataFrame:
    return hourly_df.withColumn(
        "block", period_index("time", decay_block_seconds(decay))
    )


def _with_weight(blocked_df: DataFrame, value_col: str, decay: float) -> DataFrame:
    """Add each value's `weight`, relative to the last row before its block."""
    weight_sql = f"pow({sql_double(decay)}, -row_number() OVER ({_BLOCK_WINDOW_SQL}))"
    return blocked_df.withColumn(
        "weight", F.expr(f"if({value_col} IS NULL, NULL, {weight_sql})")
    )


def compute_decay_summaries(
    hourly_df: DataFrame, value_col: str, decay: float, *extra_aggs: Column
) -> DataFrame:
    """Compute an EWMA `summary` of `value_col` per port and `block`, plus any `extra_aggs`."""
    block_decay_sql = f"pow({sql_double(decay)}, count(*))"
    summary = F.expr(
        f"struct(block, {block_decay_sql} AS fading, sum(weight) * {block_decay_sql} AS weight, "
        f"sum(weight * {value_col}) / sum(weight) AS mean) AS summary"
    )
    weighted_df = _with_weight(_with_block(hourly_df, decay), value_col, decay)
    return weighted_df.groupBy("port_id", "block").agg(summary, *extra_aggs)


def _update_mean_sql(
    mean: str, weight: str, added_total: str, added_weight: str
) -> str:
    """Build SQL that updates a weighted `mean` with new values, or keeps it if there are none."""
    updated_mean = f"(coalesce({mean}, 0) * {weight} + {added_total}) / ({weight} + {added_weight})"
    return f"coalesce({updated_mean}, {mean})"


def _merge_summary_sql(state: str) -> str:
    """Build SQL that merges the block summary `part` into the `mean` and `weight` of `state`."""
    decayed_weight = f"{state}.weight * part.fading"
    mean = _update_mean_sql(
        f"{state}.mean", decayed_weight, "part.mean * part.weight", "part.weight"
    )
    return (
        f"struct({mean} AS mean, {decayed_weight} + coalesce(part.weight, 0) AS weight)"
    )


def fold_summaries(summaries: str) -> Column:
    """Reduce a time-ordered array of summaries to the final `mean` and `weight`."""
    return F.expr(
        f"aggregate({summaries}, {_INITIAL_STATE_SQL}, (past, part) -> {_merge_summary_sql('past')})"
    )


def add_ewma(
    hourly_df: DataFrame, value_col: str, output_col: str, decay: float
) -> DataFrame:
    """Add the EWMA of `value_col` as `output_col`. Rows must be unique per port and hour.

    Blocks are range-partitioned, so the result is sorted by port and time at no extra cost.
    """
    step_sql = f"array_append(pasts, {_merge_summary_sql('element_at(pasts, -1)')})"
    states_sql = (
        f"aggregate(parts, array({_INITIAL_STATE_SQL}), (pasts, part) -> {step_sql})"
    )
    prior_states = (
        compute_decay_summaries(hourly_df, value_col, decay)
        .groupBy("port_id")
        .agg(F.expr("sort_array(collect_list(summary)) AS parts"))
        .selectExpr(
            "port_id", f"inline(arrays_zip(parts.block, {states_sql})) AS (block, past)"
        )
        .filter("block IS NOT NULL")
        .selectExpr(
            "port_id", "block", "past.mean AS past_mean", "past.weight AS past_weight"
        )
    )
    joined_df = _with_block(hourly_df, decay).join(
        prepare_lookup_table(prior_states), ["port_id", "block"]
    )
    window_sql = f"OVER ({_BLOCK_WINDOW_SQL} ROWS UNBOUNDED PRECEDING)"
    weighted_sum = f"sum(weight * {value_col}) {window_sql}"
    total_weight = f"sum(weight) {window_sql}"
    ewma_sql = _update_mean_sql("past_mean", "past_weight", weighted_sum, total_weight)
    return (
        _with_weight(range_partition(joined_df, "port_id", "block"), value_col, decay)
        .withColumn(output_col, F.expr(ewma_sql))
        .sortWithinPartitions("port_id", "block", "time")
        .select(*hourly_df.columns, output_col)
    )


def temporal_risk(
    scored_df: DataFrame, decay: float = DEFAULT_MODEL.decay
) -> DataFrame:
    """Add `temporal_risk`: the EWMA of each port's total risk."""
    return add_ewma(scored_df, "total_system_risk", "temporal_risk", decay)


def _moving_mean(rows: int) -> Callable[[WindowSpec], dict[str, Column]]:
    if rows < 1:
        raise ValueError(f"rows must be at least 1, got {rows}")
    mean = F.avg("temporal_risk")
    return lambda window: {
        "smoothed_signal": mean.over(window.rowsBetween(1 - rows, 0))
    }


def smoothed_trend(
    report: DataFrame, rows: int = TREND_ROWS, block_rows: int = _TREND_BLOCK_ROWS
) -> DataFrame:
    """Add `smoothed_signal`: the moving average of `temporal_risk` in time order, across all ports.

    A global window would run in one task, so rows are numbered and smoothed in overlapping blocks.
    """
    smoothed_cols = _moving_mean(rows)(Window.partitionBy("block").orderBy("row_no"))
    blocked_df = split_with_overlap(
        add_row_numbers(order_by_time(report)), "row_no", block_rows, rows - 1
    )
    return (
        blocked_df.withColumns(smoothed_cols)
        .filter("NOT is_lead_in")
        .select(*report.columns, *smoothed_cols)
    )


def smooth_trend_by_port(report: DataFrame, rows: int = TREND_ROWS) -> DataFrame:
    """Add `smoothed_signal` per port. `report` must have one row per port and time."""
    week = period_index("time", WEEK)
    return add_lookback_columns(
        report, ["port_id"], week, ["time"], _moving_mean(rows), reach=rows - 1
    )
