"""The five pipeline stages from raw inputs to the risk report. Each returns its stored table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadstead import schemas
from roadstead.config import DEFAULT_MODEL, RiskModel
from roadstead.operators.detection import compute_detection_and_summary
from roadstead.operators.features import (
    SummarizedFeatures,
    normalize_archive,
    build_features_from_pings,
    summarize_features,
)
from roadstead.operators.graph import graph_risk
from roadstead.operators.pings import clean_ais, get_rejected_pings
from roadstead.operators.scoring import (
    label_with_exact_thresholds,
    score,
    build_smoothed_report,
)
from roadstead.operators.weather import (
    split_weather_payloads,
    build_weather_observations,
)
from roadstead.session import run_concurrently
from roadstead.sources import files
from roadstead.sources.catalog import load_ports, load_routes
from roadstead.sources.csv_files import scan_ais_csv
from roadstead.sources.tables import (
    scan_parquet,
    scan_result_csv,
    sink_csv,
    sink_parquet,
)

_log = logging.getLogger(__name__)


def scan_raw_pings(
    spark: SparkSession,
    path: str,
    source_format: str = "csv",
    repeated_headers: bool = False,
) -> DataFrame:
    """Read raw pings from CSV files or from a Parquet landing table."""
    if source_format == "csv":
        return scan_ais_csv(spark, path, repeated_headers)
    files.require_input_exists(spark, path, "raw pings")
    return spark.read.format(source_format).schema(schemas.AIS_LANDED).load(path)


def scan_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a features table or a port-hour archive (which has no anomaly scores yet)."""
    files.require_input_exists(spark, path, "features table")
    if "anomaly_score" in spark.read.parquet(path).columns:
        return scan_parquet(spark, path, schemas.FEATURES)
    return normalize_archive(scan_parquet(spark, path, schemas.PORT_HOURS))


def ingest_pings(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = "csv",
    now: datetime | None = None,
) -> DataFrame:
    """Overwrite the clean ping table with the valid pings from `source`."""
    return sink_parquet(
        clean_ais(scan_raw_pings(spark, source, source_format), now), output
    )


def quarantine_pings(
    spark: SparkSession, source: str, output: str, source_format: str = "csv"
) -> DataFrame:
    """Overwrite the quarantine table with rejected pings and their rejection reasons."""
    raw_df = scan_raw_pings(spark, source, source_format, repeated_headers=True)
    return sink_parquet(get_rejected_pings(raw_df), output)


def ingest_weather(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str,
    ports: str | None = None,
) -> DataFrame:
    """Overwrite the weather table from raw responses and write invalid ones to `rejects`.

    If no response is valid (e.g. during an API outage), the weather table is left unchanged.
    """
    files.require_input_exists(spark, source, "weather responses")
    accepted_df, rejected_df = split_weather_payloads(
        scan_parquet(spark, source, schemas.WEATHER_PAYLOADS)
    )
    weather_df = build_weather_observations(accepted_df, load_ports(spark, ports))

    def write_rejects() -> None:
        if rejected_count := sink_parquet(rejected_df, rejects).count():
            _log.warning(
                "Rejected %d weather responses; their messages are in %s",
                rejected_count,
                rejects,
            )

    stored_df, _ = run_concurrently(
        spark,
        [lambda: sink_parquet(weather_df, output, skip_empty=True), write_rejects],
    )
    return stored_df


def fuse_features(
    spark: SparkSession,
    pings: str,
    weather: str,
    output: str,
    ports: str | None = None,
    crossed: bool = True,
) -> DataFrame:
    """Build features from the clean ping and weather tables and overwrite the features table."""
    features_df = build_features_from_pings(
        scan_parquet(spark, pings, schemas.CLEAN_AIS),
        scan_parquet(spark, weather, schemas.WEATHER),
        load_ports(spark, ports),
        crossed,
    )
    return sink_parquet(features_df, output)


def score_network(
    spark: SparkSession,
    features: str | SummarizedFeatures,
    output: str,
    routes: str | None = None,
    model: RiskModel = DEFAULT_MODEL,
) -> DataFrame:
    """Compute network risk per port from the features table and overwrite the CSV output."""
    port_hours = (
        features.outline
        if isinstance(features, SummarizedFeatures)
        else scan_features(spark, features)
    )
    if "anomaly_score" not in port_hours.columns:
        port_hours = summarize_features(port_hours.drop("weather_score")).outline
    return sink_csv(graph_risk(port_hours, load_routes(spark, routes), model), output)


def publish_report(
    spark: SparkSession,
    features: str | SummarizedFeatures,
    scores: str,
    output: str,
    model: RiskModel = DEFAULT_MODEL,
) -> DataFrame:
    """Overwrite the `report`, `detection_times` and `risk_summary` CSV tables under `output`."""
    network_risk_df = scan_result_csv(spark, scores, schemas.RISK_SCORES)
    port_hours = (
        features
        if isinstance(features, SummarizedFeatures)
        else scan_features(spark, features)
    )
    labelled_df = label_with_exact_thresholds(
        score(port_hours, network_risk_df, model), model
    )

    def write_port_summaries() -> None:
        detection_df, summary_df = compute_detection_and_summary(labelled_df)
        sink_csv(detection_df, f"{output}/detection_times")
        sink_csv(summary_df, f"{output}/risk_summary")

    report_df, _ = run_concurrently(
        spark,
        [
            lambda: sink_csv(
                build_smoothed_report(labelled_df, model), f"{output}/report"
            ),
            write_port_summaries,
        ],
    )
    return report_df


def score_and_publish(
    spark: SparkSession,
    features: str,
    scores: str,
    output: str,
    routes: str | None = None,
    model: RiskModel = DEFAULT_MODEL,
) -> DataFrame:
    """Run `score_network` into `scores`, then `publish_report`, reusing one feature summary."""
    summarized_features = summarize_features(scan_features(spark, features))
    score_network(spark, summarized_features, scores, routes, model)
    return publish_report(spark, summarized_features, scores, output, model)
