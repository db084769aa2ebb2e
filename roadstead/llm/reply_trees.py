"""Find the best root-to-leaf paths in reply trees.

Ancestors are resolved by pointer doubling with self-joins, so the number of joins is logarithmic
in the maximum thread depth. Rows never store ancestor lists, and message text is not shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstead.operators.ordering import asc_nulls_last_keys, add_row_numbers
from roadstead.operators.shaping import salted_join
from roadstead.scratch import prepare_lookup_table, checkpoint_to_parquet


def _message_key(id_col: str) -> Column:
    """Return the composite key that identifies a message across conversations."""
    return F.struct("conv_id", F.col(id_col).alias("message_id"))


def content_hash() -> Column:
    """Hash a message's role and text to identify its content within a conversation."""
    return F.xxhash64(F.isnull("role"), "role", "text").alias("content")


def reply_links(messages: DataFrame) -> DataFrame:
    """Return `messages` with `role` and `text` replaced by the `content` hash."""
    return messages.select(
        "conv_id", "message_id", "parent_id", "score", content_hash()
    )


def turn_links(turns: DataFrame) -> DataFrame:
    """Convert a turn log (`conv_id`, `turn`, `role`, `text`) to the `reply_links` schema.

    Each row's parent is the previous row, ordered by turn, role and full text. Text is only
    included in the sort where it is needed to break a tie.
    """
    keyed_turns = turns.select(
        F.struct("conv_id", "turn", "role").alias("slot"), "text", content_hash()
    )
    tie_flags = keyed_turns.groupBy("slot").agg(
        (F.min("content") != F.max("content")).alias("tied")
    )
    sort_keys = keyed_turns.join(
        prepare_lookup_table(tie_flags.filter("tied")), "slot", "left"
    ).select(
        "slot.*",
        F.when(F.col("tied"), F.col("text")).alias("text"),
        "content",
        # Duplicate rows are interchangeable, so salt the sort key to spread them across tasks.
        F.spark_partition_id().alias("origin"),
    )
    return add_row_numbers(
        sort_keys.orderBy(*asc_nulls_last_keys(*sort_keys.columns))
    ).selectExpr(
        "conv_id",
        "row_no AS message_id",
        "row_no - 1 AS parent_id",
        "0D AS score",
        "content",
    )


def _build_parent_links(links: DataFrame) -> DataFrame:
    """Deduplicate `links` to one row per `message`, with its parent key in `above`."""
    version = F.struct(
        F.zeroifnull(F.nanvl(F.col("score").cast("double"), F.lit(0.0))).alias("score"),
        F.when(F.col("parent_id").isNotNull(), _message_key("parent_id")).alias(
            "above"
        ),
        "content",
    )
    by_message = links.groupBy(_message_key("message_id").alias("message"))
    return by_message.agg(F.max(version).alias("best")).select("message", "best.*")


def _build_ancestor_levels(parent_links: DataFrame) -> list[DataFrame]:
    """Build jump tables: level k sums `turns` and `score` over 2^k hops for unresolved messages."""
    levels = [parent_links.selectExpr("message", "above", "1L AS turns", "score")]
    targets, previous_count = levels[0], None
    while True:
        unresolved = levels[-1].filter("above IS NOT NULL")
        # If no message reached a root in this iteration, the rest are in or below a cycle.
        if (count := unresolved.count()) in (0, previous_count):
            return levels
        previous_count = count
        next_hops = targets.toDF("above", "next", "more_turns", "more_score")
        joined = checkpoint_to_parquet(
            salted_join(unresolved, next_hops, ["above"], "left")
        )
        next_level = joined.selectExpr(
            "message",
            "next AS above",
            "turns + zeroifnull(more_turns) AS turns",
            "score + zeroifnull(more_score) AS score",
        )
        levels.append(next_level)
        # Prune resolved messages that no jump lands on, since longer jumps cannot reach them.
        targets = next_level.union(
            joined.filter("next IS NULL").select(*next_hops.columns).distinct()
        )


def _completed_paths(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).filter("above IS NULL")


def _expand_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its full path, halving the stride from the longest that fits."""
    leaf_positions = checkpoint_to_parquet(
        leaves.withColumn("position", F.col("turns") - 1)
    )
    paths = leaf_positions.limit(0)
    for level in reversed(range(len(levels) - 1)):
        stride = 2**level
        paths = paths.unionByName(
            leaf_positions.filter(F.col("position").between(stride, 2 * stride - 1))
        )
        jumps = levels[level].filter("above IS NOT NULL").select("message", "above")
        current_expr = "struct(message, position)"
        ancestor_expr = f"struct(above AS message, position - {stride} AS position)"
        expand_expr = f"inline(IF(position >= {stride}, array({current_expr}, {ancestor_expr}), array({current_expr})))"
        paths = paths.join(jumps, "message", "left").selectExpr(
            "branch", "score", "turns", expand_expr
        )
    return paths.unionByName(leaf_positions.filter("position = 0"))


def best_paths(links: DataFrame, branches: int = 1) -> DataFrame:
    """Return one row per message on the top `branches` root-to-leaf paths of each conversation.

    Paths through the `reply_links` are ranked as `branch` 1, 2, ... by highest mean `score`, then
    most `turns`, then lowest leaf id. Each row has its zero-based `position`, its `message` key
    and its `content` hash.

    Null and NaN scores count as 0. A message with a null or missing parent is a root. Messages in
    or below a cycle are excluded. Rows with the same id are deduplicated, keeping the highest
    score. A null `conv_id` or `message_id` is treated as a regular id.
    """
    if branches < 1:
        raise ValueError("branches must be at least 1")
    parent_links = checkpoint_to_parquet(_build_parent_links(links))
    levels = _build_ancestor_levels(parent_links)
    parent_keys = parent_links.selectExpr("above AS message").distinct()
    leaf_keys = parent_links.select("message").join(parent_keys, "message", "left_anti")
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("turns"), "message"
    )
    leaves = (
        _completed_paths(levels)
        .join(leaf_keys, "message")
        .selectExpr("message.conv_id", "message", "turns", "score / turns AS score")
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= branches)
        .drop("conv_id")
    )
    return _expand_paths(leaves, levels).join(
        parent_links.select("message", "content"), "message"
    )
