"""Read and write intermediate Parquet tables and final CSV outputs."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.types import StructType

from roadstead import schemas
from roadstead.sources import files

_log = logging.getLogger(__name__)

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Marker file indicating that a CSV output folder has values containing line breaks.
_MULTI_LINE_MARKER = "_MULTI_LINE"


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and reads need no Python worker."""
    struct = schemas.struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def scan_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def sink_parquet(table: DataFrame, path: str, skip_empty: bool = False) -> DataFrame:
    """Overwrite a Parquet table and read it back.

    With `skip_empty`, an empty DataFrame leaves an existing table untouched.
    """
    if skip_empty and files.exists(table.sparkSession, path) and table.isEmpty():
        _log.warning("No rows to write; keeping what is stored at %s", path)
    else:
        table.write.mode("overwrite").parquet(path)
    return scan_parquet(table.sparkSession, path, table.schema)


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether `sink_csv` found line breaks in the values it wrote to `path`."""
    return files.exists(spark, f"{path}/{_MULTI_LINE_MARKER}")


def result_csv_options(multi_line: bool) -> dict[str, str | bool]:
    """Return reader options that round-trip `sink_csv` output. Multi-line files can't be split."""
    # With its default null value, the empty string, Spark also reads a quoted "" as null.
    strict_options = {"enforceSchema": False, "nullValue": chr(0xFFFF)}
    return _CSV_DIALECT | strict_options | {"multiLine": multi_line}


def result_csv_reader(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrameReader:
    """Return a CSV reader, in multi-line mode only if requested or the marker file exists."""
    return spark.read.options(
        **result_csv_options(multi_line or has_line_breaks(spark, path))
    )


def scan_result_csv(
    spark: SparkSession, path: str, schema: str | StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV results with a header, failing if the header doesn't match `schema`."""
    return result_csv_reader(spark, path, multi_line).schema(schema).csv(path)


def sink_csv(table: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder of CSV files with headers and read it back.

    If `table` was sorted using `range_partition`, the files preserve its order when read by name.
    """
    # Spark's CSV timestamp format truncates to milliseconds; a string cast keeps full precision.
    timestamp_cols = [name for name, dtype in table.dtypes if dtype == "timestamp_ntz"]
    formatted_df = table.withColumns(
        {name: F.col(name).cast("string") for name in timestamp_cols}
    )
    row_text = F.concat_ws(
        "", *[name for name, dtype in table.dtypes if dtype == "string"]
    )
    observation = Observation()
    multi_line_count = F.count_if(row_text.contains("\n") | row_text.contains("\r"))
    observed_df = formatted_df.observe(
        observation, multi_line_count.alias("line_breaks")
    )
    observed_df.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)
    if observation.get["line_breaks"]:
        files.publish_text(table.sparkSession, f"{path}/{_MULTI_LINE_MARKER}", "")
    return scan_result_csv(table.sparkSession, path, table.schema)
