"""Partition the pairwise comparisons within a group into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ("low_block", "high_block")


def replicate_to_tiles(df: DataFrame, id_col: str, num_blocks: Column) -> DataFrame:
    """Hash rows into `num_blocks` blocks and replicate each row to every tile of its `block`.

    A tile (`low_block`, `high_block`) holds either two blocks or a single block. Every pair of rows
    is co-located in the tile for their blocks, so a task only needs one tile at a time.
    """
    bucketed = df.withColumn(
        "block", F.pmod(F.xxhash64(id_col), num_blocks).cast("int")
    )
    replicated = bucketed.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), (num_blocks - 1).cast("int")))
    )
    tile_coords = (F.least("block", "partner"), F.greatest("block", "partner"))
    return replicated.withColumns(dict(zip(TILE_KEYS, tile_coords))).drop("partner")
