"""Run all pipeline stages as a single resumable job."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadstead import schemas
from roadstead.config import DEFAULT_MODEL, RiskModel
from roadstead.plans import stages
from roadstead.session import run_concurrently
from roadstead.sources import files
from roadstead.sources.tables import scan_result_csv

_log = logging.getLogger(__name__)


def _build_if_stale(
    spark: SparkSession,
    table_path: str,
    inputs: Sequence[object],
    build: Callable[[], object],
) -> str:
    """Build the table unless a completed build has the same `inputs`, and return the build id.

    The completion marker is written last, inside the table's folder, so a partial write has no
    marker and an overwrite removes the old one. Downstream stages include the build id in their
    inputs, so they rerun whenever this stage is rebuilt.
    """
    marker = f"{table_path}/_FINISHED-{hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]}"
    if files.exists(spark, marker):
        _log.info("Keeping the finished stage %s", table_path)
        return files.read_text(spark, marker)
    build()
    build_id = uuid.uuid4().hex
    files.publish_text(spark, marker, build_id)
    return build_id


def run_all(
    spark: SparkSession,
    pings: str,
    payloads: str,
    output: str,
    ports: str | None = None,
    routes: str | None = None,
    source_format: str = "csv",
    crossed: bool = True,
    model: RiskModel = DEFAULT_MODEL,
) -> DataFrame:
    """Build the report from raw pings and weather responses, writing every stage to `output`.

    A stage is skipped if it already completed with the same input files and settings.
    """
    clean_path, weather_path, rejects_path, features_path, scores_path, report_path = (
        f"{output}/{name}"
        for name in (
            "clean_ais",
            "weather",
            "weather_rejects",
            "features",
            "risk_scores",
            "report",
        )
    )

    def fingerprint_input(path: str | None, description: str) -> str | None:
        if path is None:
            return None
        files.require_input_exists(spark, path, description)
        return files.fingerprint(spark, path)

    def run_ping_stage() -> str:
        return _build_if_stale(
            spark,
            clean_path,
            [fingerprint_input(pings, "raw pings"), source_format],
            lambda: stages.ingest_pings(spark, pings, clean_path, source_format),
        )

    def run_weather_stage() -> str:
        return _build_if_stale(
            spark,
            weather_path,
            [
                fingerprint_input(payloads, "weather responses"),
                fingerprint_input(ports, "port catalog"),
            ],
            lambda: stages.ingest_weather(
                spark, payloads, weather_path, rejects_path, ports
            ),
        )

    *ingest_build_ids, routes_fingerprint = run_concurrently(
        spark,
        [
            run_ping_stage,
            run_weather_stage,
            lambda: fingerprint_input(routes, "route table"),
        ],
    )
    features_build_id = _build_if_stale(
        spark,
        features_path,
        [*ingest_build_ids, crossed],
        lambda: stages.fuse_features(
            spark, clean_path, weather_path, features_path, ports, crossed
        ),
    )
    scores_build_id = _build_if_stale(
        spark,
        scores_path,
        [features_build_id, routes_fingerprint, model.gamma, model.steps],
        lambda: stages.score_network(spark, features_path, scores_path, routes, model),
    )
    _build_if_stale(
        spark,
        report_path,
        [scores_build_id, model],
        lambda: stages.publish_report(spark, features_path, scores_path, output, model),
    )
    return scan_result_csv(spark, report_path, schemas.REPORT)
