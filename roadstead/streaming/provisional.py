"""The whole chain live: from ping and weather streams to alerts on provisional scores.

Pings and weather are folded into hourly sums incrementally. Scores cannot be: one new hour moves
the global mean, scales and thresholds, and with them every earlier score. So each batch rescores
the port-hours, which are few next to the pings, and logs only the alerts that changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstead import schemas
from roadstead.config import DEFAULT_MODEL, RiskModel
from roadstead.functions.alerts import threat_label
from roadstead.operators.features import anomaly_score, build_features_from_sums
from roadstead.operators.graph import graph_risk
from roadstead.operators.scoring import build_risk_report
from roadstead.plans.incremental import (
    PORT_HOURS,
    WEATHER_HISTORY,
    update_port_hours,
    upsert_weather,
)
from roadstead.scratch import checkpoint
from roadstead.session import run_concurrently
from roadstead.sources.catalog import load_ports, load_routes
from roadstead.sources.store import VersionedStore, Table
from roadstead.streaming.pings import union_streams, split_batch
from roadstead.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_in_port_stream,
    start_store_sink,
    read_weather_stream,
)

PROVISIONAL_REPORT = Table("report", schemas.REPORT)
ALERT_LOG = Table(
    "alert_log",
    "batch BIGINT, port_id STRING, time TIMESTAMP_NTZ, action STRING, total_system_risk DOUBLE, "
    "final_status STRING, threat STRING",
)


def diff_alerts(previous: DataFrame, report: DataFrame) -> DataFrame:
    """The alerts that differ between two reports on the same, or more, port-hours.

    A flagged port-hour has an alert. The `action` is `raised` when it gains the flag, `revised`
    when its threat label changes, and `withdrawn` when it loses the flag.
    """
    standing = previous.filter("high_risk_flag").select(
        "port_id", "time", threat_label("risk_delta").alias("standing_threat")
    )
    action = F.expr(
        "CASE WHEN standing_threat IS NULL THEN if(high_risk_flag, 'raised', NULL) "
        "WHEN NOT high_risk_flag THEN 'withdrawn' WHEN threat != standing_threat THEN 'revised' END"
    )
    return (
        report.withColumn("threat", threat_label("risk_delta"))
        .join(standing, ["port_id", "time"], "left")
        .withColumn("action", action)
        .filter("action IS NOT NULL")
        .select(
            "port_id", "time", "action", "total_system_risk", "final_status", "threat"
        )
    )


def _rescore(store: VersionedStore, routes: DataFrame, model: RiskModel) -> None:
    hourly = build_features_from_sums(
        store.read(PORT_HOURS), store.read(WEATHER_HISTORY)
    )
    features = anomaly_score(checkpoint(hourly))
    network = graph_risk(features, routes, model)
    previous = store.read(PROVISIONAL_REPORT)
    store.overwrite(PROVISIONAL_REPORT, build_risk_report(features, network, model))
    changes = diff_alerts(previous, store.read(PROVISIONAL_REPORT))
    store.append(ALERT_LOG, changes.withColumn("batch", F.lit(store.version)))


def start_provisional_risk(
    spark: SparkSession,
    source: str,
    payloads: str,
    output: str,
    ports: str | None = None,
    routes: str | None = None,
    source_format: str = "parquet",
    crossed: bool = True,
    model: RiskModel = DEFAULT_MODEL,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep a provisional risk report and a log of its alerts, from live pings and weather.

    After every batch the report equals that of the batch job on the data received so far.
    """
    catalog = load_ports(spark, ports)

    def update(store: VersionedStore, batch: DataFrame) -> None:
        pings, responses = split_batch(batch)
        run_concurrently(
            spark,
            [
                lambda: update_port_hours(store, pings),
                lambda: upsert_weather(store, responses, catalog),
            ],
        )
        _rescore(store, load_routes(spark, routes), model)

    both = union_streams(
        read_in_port_stream(spark, source, catalog, source_format, crossed, pace),
        read_weather_stream(spark, payloads, pace),
    )
    return start_store_sink(both, output, update, pace)


def read_provisional_report(spark: SparkSession, output: str) -> DataFrame:
    """The report as of the last batch."""
    return VersionedStore(spark, output).read(PROVISIONAL_REPORT)


def read_alert_log(spark: SparkSession, output: str) -> DataFrame:
    """Every alert raised, revised or withdrawn so far, with the batch that did it."""
    return VersionedStore(spark, output).read(ALERT_LOG)
