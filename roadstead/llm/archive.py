"""Lossless content-addressed storage for records with a binary `header` and `payload`.

An archive is a directory with two Parquet tables. `payloads` stores deduplicated payloads keyed by
their SHA-256 `address`; `headers` stores each record's header and payload address. Payloads are
bucketed by address, so they are shuffled once on write and never on read.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstead.operators.shaping import build_hot_key_predicate, salted_join
from roadstead.session import get_shuffle_partitions
from roadstead.sources import files

_MANIFEST_FILENAME = "manifest.json"


def content_address(payload: Column) -> Column:
    """Return the SHA-256 address, or null for null and empty payloads, which are not stored."""
    return F.when(F.length(payload) > 0, F.unhex(F.sha2(payload, 256)))


def _payload_or_error(is_valid: Column, error_prefix: str) -> Column:
    """Return the payload if `is_valid`, otherwise raise an error that includes its address."""
    message = F.concat(F.lit(f"{error_prefix} at address "), F.hex("address"))
    return (
        F.when(is_valid, F.col("payload"))
        .otherwise(F.raise_error(message))
        .alias("payload")
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark only supports bucketing for catalog tables."""
    table_name = f"roadstead_payloads_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def store(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write a new archive from `headers` (`header`, `address`) and the `payload`s they reference.

    Payloads are deduplicated map-side before the shuffle, with a second, independent hash to
    detect collisions. The manifest is written last, so an incomplete archive cannot be read.
    """
    spark = headers.sparkSession
    num_buckets = get_shuffle_partitions(headers.sparkSession)
    checksum = F.xxhash64("payload")
    unique_payloads = (
        payloads.filter(F.length("payload") > 0)
        .groupBy(content_address(F.col("payload")).alias("address"))
        .agg(
            F.first("payload").alias("payload"),
            (F.min(checksum) == F.max(checksum)).alias("alike"),
        )
        .select("address", _payload_or_error(F.col("alike"), "Different payloads"))
    )
    headers.select("header", "address").write.parquet(
        f"{folder}/headers", compression="zstd"
    )
    with _temp_table_name(spark) as table_name:
        writer = unique_payloads.write.format("parquet").bucketBy(
            num_buckets, "address"
        )
        path = files.qualify_path(spark, f"{folder}/payloads")
        writer.saveAsTable(table_name, path=path, compression="zstd")
    files.publish_text(
        spark, f"{folder}/{_MANIFEST_FILENAME}", json.dumps({"buckets": num_buckets})
    )


def write_archive(records: DataFrame, folder: str) -> None:
    """Write `records` (`header`, `payload`) to a new archive, preserving duplicate records."""
    store(
        records.select("header", content_address(F.col("payload")).alias("address")),
        records,
        folder,
    )


def _read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    num_buckets = int(
        json.loads(files.read_text(spark, f"{folder}/{_MANIFEST_FILENAME}"))["buckets"]
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} (address BINARY, payload BINARY) USING parquet "
            f"CLUSTERED BY (address) INTO {num_buckets} BUCKETS LOCATION {{path}}",
            path=files.qualify_path(spark, f"{folder}/payloads"),
        )
        return spark.table(table_name)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read archived records (`header`, `payload`) byte for byte; null payloads are read as empty.

    Every payload is verified against its address. A missing or corrupt payload raises an error.
    """
    files.require_input_exists(
        spark, f"{folder}/{_MANIFEST_FILENAME}", "finished archive"
    )
    headers = spark.read.schema("header BINARY, address BINARY").parquet(
        f"{folder}/headers"
    )
    with_address = headers.filter("address IS NOT NULL")
    payloads = _read_payloads(spark, folder)
    is_hot_key = build_hot_key_predicate(with_address, ["address"])
    unskewed = with_address if is_hot_key is None else with_address.filter(~is_hot_key)
    joined = unskewed.join(payloads.hint("merge"), "address", "left")
    if is_hot_key is not None:
        skewed = salted_join(
            with_address.filter(is_hot_key),
            payloads.filter(is_hot_key),
            ["address"],
            "left",
        )
        joined = joined.unionByName(skewed)
    is_valid = content_address(F.col("payload")) == F.col("address")
    header_only = headers.filter("address IS NULL").select(
        "header", F.lit(b"").alias("payload")
    )
    return joined.select(
        "header", _payload_or_error(is_valid, "Missing or damaged payload")
    ).union(header_only)
