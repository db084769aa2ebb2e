"""Command-line interface. Each job is a subcommand with options derived from its signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadstead.config import PREVIEW_ROWS, RiskModel, Weights
from roadstead.plans import audit, end_to_end, incremental, publishing, stages
from roadstead.queries.runner import discover_queries, run_query
from roadstead.session import build_session
from roadstead.streaming import (
    dashboard,
    features,
    pings,
    provisional,
    replaced_report,
    reports,
)
from roadstead.streaming.runtime import TriggerConfig

COMMANDS: dict[str, Callable] = {
    "run": end_to_end.run_all,
    "ingest-pings": stages.ingest_pings,
    "quarantine-pings": stages.quarantine_pings,
    "ingest-weather": stages.ingest_weather,
    "fuse-features": stages.fuse_features,
    "score-network": stages.score_network,
    "publish-report": stages.publish_report,
    "dashboard": publishing.build_dashboard,
    "export": publishing.export_in_time_order,
    "revisions": publishing.record_revisions,
    "audit": audit.audit_stages,
    "list-expired": audit.list_expired,
    "merge-pings": incremental.merge_pings,
    "merge-weather": incremental.merge_weather,
    "calibrate": features.calibrate,
    "stream-alerts": reports.start_alerts,
    "stream-dashboard": dashboard.start_dashboard,
    "follow-report": replaced_report.follow_report,
    "stream-notices": reports.start_status_notices,
    "stream-pings": pings.start_ping_ingest,
    "stream-port-hours": pings.start_port_hours,
    "stream-ping-weather": pings.start_ping_weather,
    "stream-port-load": pings.start_port_load,
    "stream-sessions": pings.start_sessions,
    "stream-port-state": features.start_port_state,
    "stream-frozen-risk": features.start_frozen_scores,
    "stream-provisional-risk": provisional.start_provisional_risk,
    "query": run_query,
}

_OPTION_SPECS = {
    "ports": {"help": "Parquet port catalog; the three default ports if omitted"},
    "routes": {"help": "Parquet route table; the default routes if omitted"},
    "source_format": {
        "choices": ["csv", "multiline-csv", "parquet"],
        "help": "multiline-csv is for reports with line breaks in values; default: %(default)s",
    },
    "crossed": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether raw pings list the longitude before the latitude",
    },
    "now": {"type": datetime.fromisoformat, "help": "ingestion time to record"},
    "until": {
        "type": datetime.fromisoformat,
        "help": "end of the history to calibrate on",
    },
    "clock": {"help": "time to print on alerts instead of the processing time"},
    "cut": {"type": float, "help": "network risk above which an alert is cascading"},
    "pause_seconds": {"type": float, "help": "default: %(default)s"},
    "looks": {"type": int, "help": "stop after this many; else keep running"},
    "window_hours": {"type": int, "help": "default: %(default)s"},
    "partition_hours": {
        "type": int,
        "help": "fixed at the first start; default: %(default)s",
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "%(choices)s",
    },
}

_NUMERIC_MODEL_FIELDS = [
    field for field in fields(RiskModel) if field.name != "weights"
]


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "model":
            for field in _NUMERIC_MODEL_FIELDS:
                flag = f"--{field.name.replace('_', '-')}"
                parser.add_argument(flag, type=field.type, default=field.default)
            signals = tuple(field.name.upper() for field in fields(Weights))
            parser.add_argument(
                "--weights", type=float, nargs=len(signals), metavar=signals
            )
        elif name == "pace":
            parser.add_argument(
                "--interval", help="such as '3 seconds'; else catch up and stop"
            )
            parser.add_argument("--files-per-batch", type=int)
        elif parameter.default is not parameter.empty:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag, default=parameter.default, **_OPTION_SPECS.get(name, {})
            )
        elif name != "spark":
            parser.add_argument(name, **_OPTION_SPECS.get(name, {}))


def _parse_args(argv: Sequence[str] | None) -> tuple[Callable, dict]:
    parser = argparse.ArgumentParser(
        prog="roadstead", description="Port disruption analytics."
    )
    parser.add_argument(
        "--spark-log-level", default="ERROR", help="default: %(default)s"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    options = vars(parser.parse_args(argv))
    if "weights" in options:
        weights = Weights(*(options.pop("weights") or ()))
        model_params = {
            field.name: options.pop(field.name) for field in _NUMERIC_MODEL_FIELDS
        }
        try:
            options["model"] = RiskModel(weights=weights, **model_params)
        except ValueError as exc:
            parser.error(str(exc))
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("interval"), options.pop("files_per_batch")
        )
    return COMMANDS[options.pop("command")], options


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, preview its result and return the exit status."""
    job, options = _parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("roadstead").setLevel(logging.INFO)
    spark = spark or build_session()
    spark.sparkContext.setLogLevel(options.pop("spark_log_level"))
    try:
        result = job(spark, **options)
    except FileNotFoundError as exc:
        print(exc, file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, publishing.Dashboard):
        result.views.show(PREVIEW_ROWS, truncate=60)
    elif isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS, truncate=60)
    return 0
