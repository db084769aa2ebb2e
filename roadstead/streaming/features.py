"""Live jobs over hourly features: the state of each port, and scores that never change."""

import json
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstead import schemas
from roadstead.config import DEFAULT_MODEL, RiskModel, Weights
from roadstead.functions.numbers import sql_double
from roadstead.functions.risk import z_score
from roadstead.functions.times import timestamp_literal
from roadstead.operators import scoring
from roadstead.operators.features import compute_dwell_stats, normalize_archive
from roadstead.operators.graph import graph_risk
from roadstead.operators.smoothing import (
    fold_summaries,
    decay_block_seconds,
    compute_decay_summaries,
)
from roadstead.scratch import prepare_lookup_table
from roadstead.sources import files
from roadstead.sources.catalog import load_routes
from roadstead.sources.store import VersionedStore, Table
from roadstead.sources.tables import scan_parquet, sink_parquet
from roadstead.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_store_sink,
    read_parquet_stream,
    create_stream_writer,
)

_DECAY = DEFAULT_MODEL.decay
_LATEST_HOUR_SCHEMA = "time TIMESTAMP_NTZ, avg_dwell DOUBLE, vessel_count BIGINT"

HISTORY = Table(
    "history",
    f"port_id STRING, {_LATEST_HOUR_SCHEMA}",
    "time",
    decay_block_seconds(_DECAY),
)
SUMMARIES = Table(
    "summaries",
    f"port_id STRING, {_LATEST_HOUR_SCHEMA}, hours_seen BIGINT, "
    "summary STRUCT<block: BIGINT, fading: DOUBLE, weight: DOUBLE, mean: DOUBLE>",
    "time",
    HISTORY.seconds,
)
PORT_STATE = Table(
    "port_state",
    f"port_id STRING, {_LATEST_HOUR_SCHEMA}, hours_seen BIGINT, smoothed_dwell DOUBLE",
)
FROZEN_SCORES_SCHEMA = (
    "port_id STRING, time TIMESTAMP_NTZ, total_system_risk DOUBLE, high_risk_flag BOOLEAN, "
    "final_status STRING"
)


def read_feature_stream(
    spark: SparkSession, path: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """The hourly features that land in `path`."""
    return normalize_archive(
        read_parquet_stream(spark, path, schemas.PORT_HOURS, "hourly features", pace)
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    """A port's hours only grow in number, so its state with the most is the newest."""
    values = F.struct(*states.drop("port_id").columns)
    newest = states.groupBy("port_id").agg(
        F.max_by(values, "hours_seen").alias("newest")
    )
    return newest.select("port_id", "newest.*")


def _update_port_state(store: VersionedStore, hours: DataFrame) -> None:
    """Summarize the blocks of history that a batch touches anew, and chain each port's blocks."""
    touched = HISTORY.periods_in(hours)
    if not touched:
        return
    newest = [
        F.max_by(name, "time").alias(name)
        for name in schemas.names(_LATEST_HOUR_SCHEMA)
    ]
    store.append(HISTORY, hours)
    summaries = compute_decay_summaries(
        store.read(HISTORY, touched),
        "avg_dwell",
        _DECAY,
        F.count("*").alias("hours_seen"),
        *newest,
    )
    store.write(SUMMARIES, summaries, replacing=touched)
    changed = hours.select("port_id").distinct()
    smoothed = fold_summaries("sort_array(collect_list(summary))")["mean"]
    fresh = (
        store.read(SUMMARIES)
        .join(changed, "port_id", "left_semi")
        .groupBy("port_id")
        .agg(
            *newest,
            F.sum("hours_seen").alias("hours_seen"),
            smoothed.alias("smoothed_dwell"),
        )
    )
    store.append(PORT_STATE, fresh, compact=_get_latest_states)


def start_port_state(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep each port's newest features and smoothed dwell current; late hours take their place."""
    return start_store_sink(
        read_feature_stream(spark, source, pace), output, _update_port_state, pace
    )


def read_port_state(spark: SparkSession, output: str) -> DataFrame:
    """The current state of every port."""
    return _get_latest_states(VersionedStore(spark, output).read(PORT_STATE))


def _with_anomaly_score(hours: DataFrame, dwell: list[float | None]) -> DataFrame:
    return hours.withColumn(
        "anomaly_score", z_score("avg_dwell", *map(sql_double, dwell))
    )


def calibrate(
    spark: SparkSession,
    history: str,
    output: str,
    until: datetime,
    routes: str | None = None,
    model: RiskModel = DEFAULT_MODEL,
) -> None:
    """Freeze every figure that scoring takes from the port-hours before `until`, in `output`.

    An existing calibration is kept, since replacing it would make new scores incomparable with
    the published ones.
    """
    if files.exists(spark, f"{output}/figures.json"):
        return
    archive = normalize_archive(scan_parquet(spark, history, schemas.PORT_HOURS))
    hours = archive.filter(F.col("time") < timestamp_literal(until))
    dwell = list(compute_dwell_stats(hours).first())
    features = _with_anomaly_score(hours, dwell)
    network = graph_risk(features, load_routes(spark, routes), model)
    stored = sink_parquet(network, f"{output}/graph_risk")
    joined = scoring.join_graph_risk(features, prepare_lookup_table(stored))
    extrema = scoring.compute_signal_extrema(joined)
    scored = scoring.apply_signal_weights(
        scoring.minmax_normalize(joined, extrema), model.weights
    )
    figures = {
        "until": until.isoformat(),
        "dwell": dwell,
        "extrema": extrema,
        "weights": asdict(model.weights),
        "cuts": scoring.compute_exact_thresholds(scored, model)._asdict(),
    }
    files.publish_text(spark, f"{output}/figures.json", json.dumps(figures, indent=2))


def score_frozen(hours: DataFrame, calibration: str) -> DataFrame:
    """Score and label the `hours` after a stored calibration, each on its own."""
    spark = hours.sparkSession
    files.require_input_exists(spark, f"{calibration}/figures.json", "calibration")
    figures = json.loads(files.read_text(spark, f"{calibration}/figures.json"))
    network = scan_parquet(spark, f"{calibration}/graph_risk", schemas.RISK_SCORES)
    until = timestamp_literal(datetime.fromisoformat(figures["until"]))
    features = _with_anomaly_score(
        hours.filter(F.col("time") >= until), figures["dwell"]
    )
    joined = scoring.join_graph_risk(features, network)
    normalized = scoring.minmax_normalize(joined, figures["extrema"])
    scored = scoring.apply_signal_weights(normalized, Weights(**figures["weights"]))
    labelled = scoring.add_risk_labels(
        scored, scoring.RiskThresholds(**figures["cuts"])
    )
    return labelled.select(*schemas.names(FROZEN_SCORES_SCHEMA))


def start_frozen_scores(
    spark: SparkSession,
    source: str,
    calibration: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the score of every new port-hour, using the figures that `calibrate` froze."""
    scores = score_frozen(read_feature_stream(spark, source, pace), calibration)
    return (
        create_stream_writer(scores, output, pace)
        .format("parquet")
        .start(f"{output}/scores")
    )


def read_frozen_scores(spark: SparkSession, output: str) -> DataFrame:
    """The scores published so far."""
    return scan_parquet(spark, f"{output}/scores", FROZEN_SCORES_SCHEMA)
