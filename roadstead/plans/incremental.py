"""Incrementally merge new pings and weather into stored tables, matching a full rebuild.

Scheduled loads and streaming micro-batches share the same update logic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstead import schemas
from roadstead.functions.times import DAY
from roadstead.operators.dwell import (
    DWELL_SUM_COLUMNS,
    merge_dwell_sums,
    avg_dwell_expr,
    compute_dwell_sums,
    track_block_expr,
    aggregate_track_points,
)
from roadstead.operators.pings import parse_valid_pings
from roadstead.operators.ports import locate_in_port_pings
from roadstead.operators.weather import (
    get_accepted_responses,
    latest_per_hour,
    parse_responses,
)
from roadstead.plans.stages import scan_raw_pings
from roadstead.scratch import checkpoint, prepare_lookup_table
from roadstead.session import run_concurrently
from roadstead.sources.catalog import load_ports
from roadstead.sources.store import VersionedStore, Table
from roadstead.sources.tables import scan_parquet

_POINT_SCHEMA = (
    "vessel_id STRING, second BIGINT, port_id STRING, moving BOOLEAN, timestamp TIMESTAMP_NTZ, "
    "pings BIGINT"
)
_POINT_SORT_KEY = "struct(timestamp, port_id, moving, second, pings)"

TRACK_POINTS = Table("track_points", _POINT_SCHEMA, "timestamp", DAY)
TRACK_ENDS = Table("track_ends", _POINT_SCHEMA, "timestamp")
LEAD_INS = Table("track_lead_ins", f"{_POINT_SCHEMA}, resumed TIMESTAMP_NTZ", "resumed")
NEWEST_POINTS = Table("newest_points", _POINT_SCHEMA)
PORT_HOURS = Table(
    "port_hours",
    "port_id STRING, time TIMESTAMP_NTZ, vessel_count BIGINT, stationary_pings BIGINT, "
    "dwell_seconds BIGINT, dwell_pings BIGINT, created_in BIGINT, changed_in BIGINT",
    "time",
)
WEATHER_HISTORY = Table(
    "weather",
    "port_id STRING, time TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ, weather_score DOUBLE",
    "time",
)


def _add_day_index(points: DataFrame) -> DataFrame:
    return points.withColumn("day", F.expr(f"second DIV {DAY}"))


def _get_boundary_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first and last point of each group, in track order."""
    endpoints = F.expr(
        f"array_distinct(array(min({_POINT_SORT_KEY}), max({_POINT_SORT_KEY}))) AS ends"
    )
    return points.groupBy(*keys).agg(endpoints).select("vessel_id", F.inline("ends"))


def _get_latest_points(points: DataFrame) -> DataFrame:
    latest = points.groupBy("vessel_id").agg(
        F.expr(f"max({_POINT_SORT_KEY}) AS newest")
    )
    return latest.select("vessel_id", "newest.*")


def _get_daily_track_ends(points: DataFrame) -> DataFrame:
    return _get_boundary_points(_add_day_index(points), ["vessel_id", "day"])


def _get_lead_in_points(points: DataFrame) -> DataFrame:
    """Return each vessel's last point per week, keyed by the time its track `resumed`."""
    weekly_points = points.groupBy("vessel_id", TRACK_ENDS.period().alias("week")).agg(
        F.expr(f"max({_POINT_SORT_KEY}) AS last"), F.min("timestamp").alias("begun")
    )
    resumed_at = F.lead("begun").over(Window.partitionBy("vessel_id").orderBy("week"))
    return weekly_points.select(
        "vessel_id", "last.*", resumed_at.alias("resumed")
    ).dropna(subset="resumed")


def _get_surrounding_points(
    stored_points: DataFrame, points: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the stored points within the time range of each group's new `points`.

    The first and last stored points on each side of that range are also included.
    """
    time_ranges = points.groupBy(*keys).agg(
        F.min("second").alias("low"), F.max("second").alias("high")
    )
    clamped_second = F.expr("greatest(least(second, high + 1), low - 1)")
    return _get_boundary_points(
        stored_points.join(prepare_lookup_table(time_ranges), keys).withColumn(
            "place", clamped_second
        ),
        [*keys, "place"],
    )


def _find_stored_neighbours(
    store: VersionedStore, points: DataFrame, days: set[int]
) -> DataFrame:
    """Return a small set of stored points that includes both neighbours of each of the `points`.

    A neighbour is either on the same vessel and day, or is the vessel's first or last point of
    another day, so only the affected `days` are read in full. Earlier weeks are pruned: a
    neighbour there is stored as the lead-in point of the week in which the track resumes.
    """
    first_week = min(TRACK_ENDS.periods_holding(TRACK_POINTS, days))
    track_ends, lead_ins = (
        store.read(table, store.periods(table, first_week))
        for table in (TRACK_ENDS, LEAD_INS)
    )
    stored_points = _add_day_index(store.read(TRACK_POINTS, days))
    same_day, other_days = run_concurrently(
        store.spark,
        [
            lambda: _get_surrounding_points(
                stored_points, _add_day_index(points), ["vessel_id", "day"]
            ),
            lambda: _get_surrounding_points(
                track_ends.unionByName(lead_ins.drop("resumed")), points, ["vessel_id"]
            ),
        ],
    )
    return same_day.unionByName(other_days)


def _neighbours(store: VersionedStore, points: DataFrame) -> DataFrame:
    """Return a small set of stored points that includes both neighbours of every new point.

    In-order points follow their vessel's latest stored point, so only late-arriving points
    require a history lookup.
    """
    if not store.periods(NEWEST_POINTS):
        return store.read(NEWEST_POINTS)
    stored_points = store.read(NEWEST_POINTS).join(
        points.select("vessel_id").distinct(), "vessel_id"
    )
    latest_points = checkpoint(_get_latest_points(stored_points))
    watermarks = prepare_lookup_table(
        latest_points.selectExpr("vessel_id", "second AS heard_until")
    )
    late_arrivals = checkpoint(
        points.join(watermarks, "vessel_id").filter("second <= heard_until")
    )
    if not (days := TRACK_POINTS.periods_in(late_arrivals)):
        return latest_points
    return checkpoint(
        latest_points.unionByName(_find_stored_neighbours(store, late_arrivals, days))
    )


def _compute_port_hour_deltas(neighbours: DataFrame, points: DataFrame) -> DataFrame:
    """Compute each port-hour's delta: its dwell sums with the new points minus those without.

    `neighbours` is only a subset of each track, but gaps that contain no new point are the
    same in both sums and cancel out.
    """
    signed_points = neighbours.withColumn(
        "sign", F.explode(F.lit([1, -1]))
    ).unionByName(points.withColumn("sign", F.lit(1)))
    sums = compute_dwell_sums(
        signed_points, track_block_expr(signed_points), by=["sign"]
    )
    deltas = merge_dwell_sums(
        sums.withColumns({name: F.expr(f"sign * {name}") for name in DWELL_SUM_COLUMNS})
    )
    return deltas.filter(" OR ".join(f"{name} != 0" for name in DWELL_SUM_COLUMNS))


def _backfill_summaries(store: VersionedStore) -> None:
    """Backfill `NEWEST_POINTS` and `LEAD_INS` in stores that predate those tables."""
    weeks = store.periods(TRACK_ENDS)
    if weeks and not store.periods(NEWEST_POINTS):
        store.append(NEWEST_POINTS, _get_latest_points(store.read(TRACK_ENDS)))
    if len(weeks) > 1 and not store.periods(LEAD_INS):
        store.append(LEAD_INS, _get_lead_in_points(store.read(TRACK_ENDS)))


def update_port_hours(store: VersionedStore, in_port: DataFrame) -> None:
    """Merge pings, however late, into the hourly dwell sums, correcting any gaps they split."""
    points = checkpoint(aggregate_track_points(in_port))
    days = TRACK_POINTS.periods_in(points)
    if not days:
        return
    _backfill_summaries(store)
    version = F.lit(store.version + 1)
    neighbours = _neighbours(store, points)
    deltas = _compute_port_hour_deltas(neighbours, points).withColumns(
        {"created_in": version, "changed_in": version}
    )

    def merge_port_hours(df: DataFrame) -> DataFrame:
        version_aggs = F.min("created_in").alias("created_in"), F.max(
            "changed_in"
        ).alias("changed_in")
        return merge_dwell_sums(df, *version_aggs)

    weeks = TRACK_ENDS.periods_holding(TRACK_POINTS, days)
    run_concurrently(
        store.spark,
        [
            lambda: store.upsert(PORT_HOURS, deltas, merge_port_hours),
            lambda: store.upsert(TRACK_ENDS, points, _get_daily_track_ends, weeks),
            lambda: store.append(TRACK_POINTS, points),
            lambda: store.append(
                LEAD_INS, _get_lead_in_points(neighbours.unionByName(points))
            ),
            lambda: store.append(
                NEWEST_POINTS, _get_latest_points(points), compact=_get_latest_points
            ),
        ],
    )


def read_stored_port_hours(store: VersionedStore) -> DataFrame:
    """Read the hourly sums with `avg_dwell` and each row's `merge_action` in the last merge."""
    merge_action = (
        F.when(F.col("created_in") == store.version, "inserted")
        .when(F.col("changed_in") == store.version, "updated")
        .otherwise("unchanged")
    )
    return store.read(PORT_HOURS).select(
        "port_id",
        "time",
        *DWELL_SUM_COLUMNS,
        avg_dwell_expr(),
        merge_action.alias("merge_action"),
    )


def upsert_weather(
    store: VersionedStore, accepted: DataFrame, ports: DataFrame
) -> None:
    """Upsert accepted responses for known ports, keeping the latest per port and hour."""
    matched_responses = accepted.join(ports, "port_id", "left_semi")
    store.upsert(WEATHER_HISTORY, matched_responses, latest_per_hour)


def merge_ping_load(
    store: VersionedStore,
    load: str,
    raw_pings: DataFrame,
    ports: DataFrame,
    crossed: bool = True,
) -> DataFrame:
    """Merge raw pings into the stored port-hours, unless `load` has already been merged.

    Duplicate pings are valid data, so the load name serves as the idempotency key.
    """
    if load not in store.loads:
        with store.next_version(load):
            update_port_hours(
                store,
                locate_in_port_pings(parse_valid_pings(raw_pings), ports, crossed),
            )
    return read_stored_port_hours(store)


def merge_weather_load(
    store: VersionedStore, payloads: DataFrame, ports: DataFrame
) -> DataFrame:
    """Merge responses into the stored weather history. The merge is idempotent."""
    accepted = get_accepted_responses(parse_responses(payloads))
    if not accepted.isEmpty():
        with store.next_version():
            upsert_weather(store, accepted, ports)
    return store.read(WEATHER_HISTORY)


def merge_pings(
    spark: SparkSession,
    source: str,
    output: str,
    load: str,
    ports: str | None = None,
    source_format: str = "csv",
    crossed: bool = True,
) -> DataFrame:
    """Merge the raw pings at `source`, as the load named `load`, into the store at `output`."""
    raw_pings = scan_raw_pings(spark, source, source_format)
    return merge_ping_load(
        VersionedStore(spark, output),
        load,
        raw_pings,
        load_ports(spark, ports),
        crossed,
    )


def merge_weather(
    spark: SparkSession, source: str, output: str, ports: str | None = None
) -> DataFrame:
    """Merge the weather responses at `source` into the history stored at `output`."""
    payloads = scan_parquet(spark, source, schemas.WEATHER_PAYLOADS)
    return merge_weather_load(
        VersionedStore(spark, output), payloads, load_ports(spark, ports)
    )
