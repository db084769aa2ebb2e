"""Audit the tables written by the pipeline stages."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstead.operators.ordering import preview
from roadstead.session import run_concurrently
from roadstead.sources import files
from roadstead.sources.store import VersionedStore
from roadstead.sources.tables import literal_table, result_csv_reader, sink_csv

_log = logging.getLogger(__name__)

_AUDIT_SCHEMA = (
    "name STRING, status STRING, row_count BIGINT, preview_rows INT, preview ARRAY<STRING>, "
    "error STRING"
)


class TableLocation(NamedTuple):
    """A table's expected `path` and format, either `parquet` or `csv` with a header."""

    name: str
    path: str
    format: str = "parquet"


def _make_failure_row(location: TableLocation, status: str, error: str) -> tuple:
    _log.warning("Table %s is %s: %s", location.name, status, error)
    return location.name, status, None, None, None, error


def _audit_table(spark: SparkSession, location: TableLocation) -> tuple:
    try:
        if not files.exists(spark, location.path):
            return _make_failure_row(
                location, "missing", f"{location.path} does not exist"
            )
        reader = (
            result_csv_reader(spark, location.path)
            if location.format == "csv"
            else spark.read
        )
        df = reader.format(location.format).load(location.path)
        # count() relies on Parquet metadata; a noop write forces every value to be decoded.
        df.write.format("noop").mode("overwrite").save()
        row_count = df.count()
        sample = [
            row for (row,) in preview(df).select(F.to_json(F.struct("*"))).collect()
        ]
    except (PySparkException, Py4JJavaError) as error:
        cause = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        return _make_failure_row(location, "unreadable", str(cause).partition("\n")[0])
    return (
        location.name,
        "ok" if row_count else "empty",
        row_count,
        len(sample),
        sample,
        None,
    )


def audit_tables(spark: SparkSession, locations: Sequence[TableLocation]) -> DataFrame:
    """Return each table's status with its row count and sample rows as JSON, or its error.

    The status is `ok`, `empty`, `missing` or `unreadable`. A bad table never stops the audit.
    """
    results = run_concurrently(
        spark, [partial(_audit_table, spark, location) for location in locations]
    )
    return literal_table(spark, results, _AUDIT_SCHEMA)


def audit_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the stage tables that a complete run writes to `folder`."""
    formats = {
        "clean_ais": "parquet",
        "weather": "parquet",
        "features": "parquet",
        "risk_scores": "csv",
        "report": "csv",
    }
    locations = [
        TableLocation(name, f"{folder}/{name}", fmt) for name, fmt in formats.items()
    ]
    return audit_tables(spark, locations)


def list_expired(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write a list of the unreferenced folders in an incremental job's output.

    A job deletes only data written in the same run, so scheduled jobs leave superseded data
    behind. A retention job can use this list to clean it up.
    """
    paths = [(path,) for path in VersionedStore(spark, store).expired_folders()]
    return sink_csv(literal_table(spark, paths, "path STRING"), output)
