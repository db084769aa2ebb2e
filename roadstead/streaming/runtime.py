"""Sources, trigger configuration and exactly-once updates shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from roadstead import schemas
from roadstead.operators.feed import parse_report_text, report_rows
from roadstead.operators.pings import parse_valid_pings
from roadstead.operators.ports import locate_in_port_pings
from roadstead.operators.weather import get_accepted_responses, parse_responses
from roadstead.sources import files
from roadstead.sources.csv_files import parse_ais_lines, parse_csv_lines, column_names
from roadstead.sources.store import VersionedStore
from roadstead.sources.tables import has_line_breaks, result_csv_options


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming job.

    Attributes:
        interval: Processing-time trigger interval, such as "3 seconds". If unset, the job
            processes all available files and stops, which suits scheduled runs.
        files_per_batch: Maximum number of files read from each source per batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def _create_stream_reader(
    spark: SparkSession, path: str, input_name: str, pace: TriggerConfig
) -> DataStreamReader:
    files.require_input_exists(spark, path, input_name)
    rate_limit = (
        {"maxFilesPerTrigger": pace.files_per_batch} if pace.files_per_batch else {}
    )
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return spark.readStream.options(maxFileAge="36500d", **rate_limit)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    input_name: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read a Parquet stream from `path`; `input_name` appears in the error if `path` is missing."""
    return (
        _create_stream_reader(spark, path, input_name, pace)
        .schema(schema)
        .parquet(path)
    )


def read_ping_stream(
    spark: SparkSession,
    path: str,
    source_format: str = "parquet",
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read a stream of valid pings from the raw CSV or Parquet files in `path`.

    A text stream cannot identify a file's header line, but headers fail ping validation anyway.
    """
    if source_format == "csv":
        lines = (
            _create_stream_reader(spark, path, "raw pings", pace)
            .text(path)
            .selectExpr("value AS line")
        )
        return parse_valid_pings(parse_ais_lines(lines))
    return parse_valid_pings(
        read_parquet_stream(spark, path, schemas.AIS_RAW, "raw pings", pace)
    )


def read_in_port_stream(
    spark: SparkSession,
    path: str,
    ports: DataFrame,
    source_format: str = "parquet",
    crossed: bool = True,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Return the in-port pings from `read_ping_stream`, each with its matching port."""
    return locate_in_port_pings(
        read_ping_stream(spark, path, source_format, pace), ports, crossed
    )


def read_weather_stream(
    spark: SparkSession, path: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Read a stream of accepted, scored weather responses from `path`."""
    payloads = read_parquet_stream(
        spark, path, schemas.WEATHER_PAYLOADS, "weather responses", pace
    )
    return get_accepted_responses(parse_responses(payloads))


def _read_report_csv_stream(
    spark: SparkSession, path: str, multi_line: bool, pace: TriggerConfig
) -> DataFrame:
    reader = _create_stream_reader(spark, path, "report", pace)
    has_files = files.has_data(spark, path)
    columns = column_names(spark, path) if has_files else schemas.names(schemas.REPORT)
    if multi_line or has_line_breaks(spark, path):
        schema = ", ".join(f"`{name}` STRING" for name in columns)
        raw_df = (
            reader.options(**result_csv_options(multi_line=True))
            .schema(schema)
            .csv(path)
        )
    else:
        raw_df = parse_csv_lines(
            reader.text(path).withColumn("line", F.col("value")), columns, "time"
        )
    if "feed_id" in columns:
        return raw_df
    return raw_df.withColumn(
        "feed_id", F.unix_micros("_metadata.file_modification_time")
    )


def read_report_stream(
    spark: SparkSession,
    path: str,
    source_format: str = "parquet",
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read a stream of report rows with a valid `time` from Parquet feed files or CSV reports.

    All CSV reports must share one schema, taken from the files present at startup or, if there
    are none, from the full report schema. Without a `feed_id` column, rows are versioned by file
    modification time.
    """
    if source_format in ("csv", "multiline-csv"):
        rows = parse_report_text(
            _read_report_csv_stream(spark, path, source_format != "csv", pace)
        )
    else:
        rows = report_rows(
            read_parquet_stream(spark, path, schemas.REPORT_FEED, "report", pace)
        )
    return rows.filter("time IS NOT NULL")


def create_stream_writer(
    stream: DataFrame, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataStreamWriter:
    """Create a stream writer with the given trigger and a checkpoint location under `output`."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream.writeStream.option("checkpointLocation", f"{output}/_checkpoint")
    return writer.trigger(**trigger)


def start_store_sink(
    stream: DataFrame,
    output: str,
    update_fn: Callable[[VersionedStore, DataFrame], object],
    pace: TriggerConfig,
) -> StreamingQuery:
    """Apply `update_fn` to the store at `output` exactly once for every batch of `stream`.

    Batch n is committed as version n + 1. A batch replayed after a crash is skipped if it was
    already committed. Otherwise none of its writes are visible, so it is safely reapplied.
    """
    store = VersionedStore(stream.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == store.version:
            with store.next_version():
                update_fn(store, batch_df)
        elif batch_id != store.version - 1:
            raise RuntimeError(
                f"Batch {batch_id} does not follow version {store.version} of {output}; "
                "the checkpoint and the tables belong to different runs"
            )

    return (
        create_stream_writer(stream, output, pace)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )
