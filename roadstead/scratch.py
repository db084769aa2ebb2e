"""Materialize intermediate results on shared storage so they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

MAX_BROADCAST_BYTES = 64 * 2**20


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder, which lasts
    as long as the program.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="roadstead-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    scratch_dir = scratch_dir.rstrip("/")
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or urlparse(scratch_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/roadstead/{prefix}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint `table` so that all downstream readers see the same rows."""
    get_scratch_dir(table.sparkSession)
    return table.checkpoint()


def _estimate_max_bytes(value: Column, kind: DataType) -> Column:
    """Return an upper bound on the in-row size of a value, in bytes."""
    match kind:
        case StringType() | BinaryType():
            data_bytes = F.octet_length(value)
        case StructType():
            data_bytes = sum(
                _estimate_max_bytes(value[field.name], field.dataType) for field in kind
            )
        case ArrayType():
            zero = F.lit(0).cast("bigint")
            data_bytes = F.aggregate(
                value,
                zero,
                lambda acc, x: acc + _estimate_max_bytes(x, kind.elementType),
            )
        case MapType():
            raise TypeError("The size of a map column cannot be measured")
        case _:
            return F.lit(16)
    return F.zeroifnull(data_bytes) + 16


def prepare_lookup_table(
    table: DataFrame, broadcast_threshold: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint the smaller side of a join and broadcast it if it fits the byte threshold.

    Otherwise the join shuffles two materialized inputs, a plan shape that lets adaptive query
    execution (AQE) split skewed partitions.
    """
    checkpointed_df = checkpoint(table)
    row_bytes = sum(
        _estimate_max_bytes(F.col(field.name), field.dataType) for field in table.schema
    )
    (total_bytes,) = checkpointed_df.select(F.zeroifnull(F.sum(row_bytes))).first()
    return (
        F.broadcast(checkpointed_df)
        if total_bytes <= broadcast_threshold
        else checkpointed_df
    )


def checkpoint_to_parquet(table: DataFrame) -> DataFrame:
    """Materialize `table` as Parquet so that the optimizer uses its actual size.

    A regular checkpoint retains its plan's size estimate. In iterative self-joins that estimate
    is raised to a power on every iteration, until planning takes longer than execution.
    """
    spark = table.sparkSession
    path = new_scratch_path(spark, "table")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
