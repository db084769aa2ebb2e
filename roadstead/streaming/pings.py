"""Streaming jobs over vessel pings: cleaning, hourly features, weather, port load and sessions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstead.functions.times import DAY, HOUR, period_index
from roadstead.operators.dwell import is_stationary
from roadstead.operators.pings import PING_COLUMNS, add_lineage
from roadstead.operators.tracks import (
    SESSION_GAP,
    merge_sessions,
    build_partial_sessions,
)
from roadstead.operators.weather import fill_missing_weather, join_weather
from roadstead.plans.incremental import (
    WEATHER_HISTORY,
    read_stored_port_hours,
    update_port_hours,
    upsert_weather,
)
from roadstead.schemas import CLEAN_AIS
from roadstead.scratch import checkpoint, prepare_lookup_table
from roadstead.session import run_concurrently
from roadstead.sources.catalog import load_ports
from roadstead.sources.store import VersionedStore, Table
from roadstead.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_in_port_stream,
    start_store_sink,
    read_ping_stream,
    read_weather_stream,
)

CLEAN_PINGS = Table("clean_ais", CLEAN_AIS, "timestamp", DAY)
IN_PORT_PINGS = Table(
    "ping_weather",
    "port_id STRING, vessel_id STRING, timestamp TIMESTAMP_NTZ, time TIMESTAMP_NTZ, speed DOUBLE",
    "time",
    DAY,
)
PORT_LOAD = Table(
    "port_load",
    "port_id STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, pings BIGINT, "
    "stationary_pings BIGINT",
    "window_start",
)
SESSIONS = Table(
    "sessions",
    "vessel_id STRING, port_id STRING, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, "
    "pings BIGINT, stationary_pings BIGINT",
    "last_seen",
)


def start_ping_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = "parquet",
    partition_hours: int = 24,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Clean, deduplicate and store incoming pings, regardless of how late duplicates arrive.

    Each batch is deduplicated against the stored partitions it affects, so use short partitions
    for high-volume feeds. Streaming state would have to retain a copy of every ping indefinitely.
    """
    table = replace(CLEAN_PINGS, seconds=partition_hours * HOUR)

    def append_new_pings(store: VersionedStore, batch_df: DataFrame) -> None:
        pings = checkpoint(batch_df.distinct())
        if affected_periods := table.periods_in(pings):
            new_pings = pings.join(
                store.read(table, affected_periods), list(PING_COLUMNS), "left_anti"
            )
            store.append(table, add_lineage(new_pings))

    return start_store_sink(
        read_ping_stream(spark, source, source_format, pace),
        output,
        append_new_pings,
        pace,
    )


def read_clean_pings(spark: SparkSession, output: str) -> DataFrame:
    """Return the cleaned, deduplicated pings stored so far."""
    return VersionedStore(spark, output).read(CLEAN_PINGS)


def start_port_hours(
    spark: SparkSession,
    source: str,
    output: str,
    ports: str | None = None,
    source_format: str = "parquet",
    crossed: bool = True,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain hourly dwell and traffic per port; late pings update already published hours."""
    pings = read_in_port_stream(
        spark, source, load_ports(spark, ports), source_format, crossed, pace
    )
    return start_store_sink(pings, output, update_port_hours, pace)


def read_port_hours(spark: SparkSession, output: str) -> DataFrame:
    """Return the current hourly features."""
    port_hours = read_stored_port_hours(VersionedStore(spark, output))
    return port_hours.select(
        "port_id", "time", "vessel_count", "stationary_pings", "avg_dwell"
    )


def union_streams(pings: DataFrame, responses: DataFrame) -> DataFrame:
    """Union the ping and weather streams so that they share a checkpoint and a store version."""
    projected_pings = pings.select("port_id", "vessel_id", "timestamp", "time", "speed")
    return projected_pings.unionByName(responses, allowMissingColumns=True)


def split_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch from `union_streams` into pings and weather responses."""
    rows = checkpoint(batch_df)
    pings = rows.filter("fetched_at IS NULL").drop("fetched_at", "weather_score")
    return pings, rows.filter("fetched_at IS NOT NULL").drop(
        "vessel_id", "timestamp", "speed"
    )


def start_ping_weather(
    spark: SparkSession,
    source: str,
    payloads: str,
    output: str,
    ports: str | None = None,
    source_format: str = "parquet",
    crossed: bool = True,
    partition_hours: int = 24,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Store ping and weather streams for a join on port and hour, regardless of arrival order.

    Pings are append-only and never rewritten by weather updates. Both tables are committed together
    and joined in `read_ping_weather`, so a revised response applies to pings of any age.
    """
    ports_df = load_ports(spark, ports)
    table = replace(IN_PORT_PINGS, seconds=partition_hours * HOUR)

    def process_batch(store: VersionedStore, batch_df: DataFrame) -> None:
        pings, responses = split_batch(batch_df)
        run_concurrently(
            spark,
            [
                lambda: store.append(table, pings),
                lambda: upsert_weather(store, responses, ports_df),
            ],
        )

    combined_stream = union_streams(
        read_in_port_stream(spark, source, ports_df, source_format, crossed, pace),
        read_weather_stream(spark, payloads, pace),
    )
    return start_store_sink(combined_stream, output, process_batch, pace)


def read_ping_weather(spark: SparkSession, output: str) -> DataFrame:
    """Return all stored in-port pings, joined to the latest weather for their port and hour."""
    store = VersionedStore(spark, output)
    weather = prepare_lookup_table(store.read(WEATHER_HISTORY).drop("fetched_at"))
    return fill_missing_weather(join_weather(store.read(IN_PORT_PINGS), weather))


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy("port_id", "window_start", "window_end").agg(
        F.sum("pings").alias("pings"),
        F.sum("stationary_pings").alias("stationary_pings"),
    )


def start_port_load(
    spark: SparkSession,
    source: str,
    output: str,
    ports: str | None = None,
    source_format: str = "parquet",
    crossed: bool = True,
    window_hours: int = 6,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count pings per port in sliding windows with a one-hour slide, and upsert changed windows.

    Each batch adds its counts to the stored windows. Without a watermark to evict it, streaming
    state would have to retain a copy of every window indefinitely.
    """
    window = F.window("time", f"{window_hours * HOUR} seconds", "1 hour")

    def upsert_counts(store: VersionedStore, pings: DataFrame) -> None:
        hourly = pings.groupBy("port_id", "time").agg(
            F.count("*").alias("pings"),
            F.count_if(is_stationary()).alias("stationary_pings"),
        )
        bounds = "window.start AS window_start", "window.end AS window_end"
        store.upsert(
            PORT_LOAD,
            hourly.select("*", window).selectExpr("*", *bounds),
            _aggregate_windows,
        )

    pings = read_in_port_stream(
        spark, source, load_ports(spark, ports), source_format, crossed, pace
    )
    return start_store_sink(pings, output, upsert_counts, pace)


def read_port_load(spark: SparkSession, output: str) -> DataFrame:
    """Return all windows, including incomplete ones, with their share of stationary pings."""
    windows = VersionedStore(spark, output).read(PORT_LOAD)
    return windows.withColumn("stationary_share", F.expr("stationary_pings / pings"))


def _update_sessions(store: VersionedStore, pings: DataFrame) -> None:
    """Merge a batch into the stored sessions by vessel and port, rewriting only changed weeks."""
    partial_sessions = checkpoint(build_partial_sessions(pings))
    lookback_start = f"min(first_seen) - INTERVAL {SESSION_GAP} SECONDS"
    (earliest_week,) = partial_sessions.agg(
        period_index(lookback_start, SESSIONS.seconds)
    ).first()
    if earliest_week is None:
        return
    candidates = store.read(SESSIONS, store.periods(SESSIONS, since=earliest_week))
    existing = candidates.join(partial_sessions, ["vessel_id", "port_id"], "left_semi")
    merged = merge_sessions(existing.unionByName(partial_sessions))
    columns = existing.columns
    signed_rows = merged.select(*columns, F.lit(1).alias("sign")).union(
        existing.select("*", F.lit(-1))
    )
    changes = checkpoint(
        signed_rows.groupBy(*columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    changed_weeks = SESSIONS.periods_in(changes)
    unchanged = store.read(SESSIONS, changed_weeks).join(
        changes.filter("sign < 0"), columns, "left_anti"
    )
    store.write(
        SESSIONS,
        unchanged.union(changes.filter("sign > 0").drop("sign")),
        replacing=changed_weeks,
    )


def start_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    ports: str | None = None,
    source_format: str = "parquet",
    crossed: bool = True,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Sessionize pings by vessel and port; a late ping may merge two existing sessions."""
    pings = read_in_port_stream(
        spark, source, load_ports(spark, ports), source_format, crossed, pace
    )
    return start_store_sink(pings, output, _update_sessions, pace)


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return the current sessions, including open ones."""
    return VersionedStore(spark, output).read(SESSIONS)
