"""Locate tokenizer files and broadcast them to the executors."""

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from roadstead.scratch import MAX_BROADCAST_BYTES


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    # Without a URI scheme, the path would resolve against the cluster's default file system.
    return (
        f"{directory}/{name}"
        if "://" in directory
        else f"file://{os.path.abspath(directory)}/{name}"
    )


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file from any Spark-readable path and broadcast its bytes."""
    files_df = spark.read.format("binaryFile").load(path)
    rows = (
        files_df.filter(F.col("length") <= MAX_BROADCAST_BYTES)
        .select("content")
        .take(2)
    )
    if len(rows) != 1:
        raise ValueError(
            f"{path} is not one tokenizer file of at most {MAX_BROADCAST_BYTES} bytes"
        )
    return spark.sparkContext.broadcast(bytes(rows[0].content))
