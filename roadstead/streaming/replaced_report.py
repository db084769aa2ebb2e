"""Polling job that refreshes the dashboard for a report that is overwritten on every run.

Spark's file stream source does not detect files overwritten in place or deleted rows. This job
instead polls the sizes and modification times of the report's files, and rebuilds all views
whenever they change.
"""

import logging
import time
from functools import partial
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from roadstead.operators.dashboard import (
    VIEW_SCHEMAS,
    build_dashboard_view,
    union_views,
)
from roadstead.plans.publishing import report_snapshot
from roadstead.session import run_concurrently
from roadstead.sources import files
from roadstead.sources.catalog import load_routes
from roadstead.sources.store import VersionedStore, Table

_log = logging.getLogger(__name__)

_VIEWS = {name: Table(f"view_{name}", schema) for name, schema in VIEW_SCHEMAS.items()}


class ReportFollower:
    """Keeps the views in `output` in sync with the current version of the report at `report`."""

    def __init__(
        self,
        spark: SparkSession,
        report: str,
        output: str,
        routes: str | None = None,
        source_format: str = "csv",
    ) -> None:
        self._spark = spark
        self._report = report
        self._format = source_format
        self._routes = load_routes(spark, routes)
        self._store = VersionedStore(spark, output)
        self._shown: str | None = None

    def _edition(self) -> str:
        if not files.exists(self._spark, self._report):
            return "missing"
        return files.fingerprint(self._spark, self._report)

    def _is_in_flux(self, fingerprint: str | None) -> bool:
        is_being_written = files.exists(self._spark, f"{self._report}/_temporary")
        return is_being_written or fingerprint != self._edition()

    def _publish(self, report_df: DataFrame) -> None:
        def overwrite_view(name: str) -> None:
            self._store.overwrite(
                _VIEWS[name], build_dashboard_view(name, report_df, self._routes)
            )

        with self._store.next_version():
            run_concurrently(
                self._spark, [partial(overwrite_view, name) for name in _VIEWS]
            )

    def refresh(self) -> str:
        """Poll the report once and atomically replace all views if its fingerprint has changed.

        Returns `ok` or `empty` if the views were replaced. Otherwise returns `unchanged`,
        `missing`, or `changing` (the report was being modified during the read).
        """
        fingerprint = None
        try:
            if (fingerprint := self._edition()) == self._shown:
                return "unchanged"
            status, report_df = report_snapshot(self._spark, self._report, self._format)
        except (PySparkException, Py4JJavaError, FileNotFoundError):
            if self._is_in_flux(fingerprint):
                return "changing"
            raise
        if self._is_in_flux(fingerprint):
            return "changing"
        if status != "missing":
            self._publish(report_df)
        self._shown = fingerprint
        return status


def follow_report(
    spark: SparkSession,
    report: str,
    output: str,
    routes: str | None = None,
    source_format: str = "csv",
    pause_seconds: float = 3.0,
    looks: int | None = None,
) -> None:
    """Poll the report `looks` times (indefinitely if None), refreshing the dashboard on changes."""
    follower = ReportFollower(spark, report, output, routes, source_format)
    for poll_index in count() if looks is None else range(looks):
        time.sleep(pause_seconds if poll_index else 0)
        if (status := follower.refresh()) != "unchanged":
            _log.info("The report at %s is %s", report, status)


def read_followed_views(spark: SparkSession, output: str) -> DataFrame:
    """Return the union of the five dashboard views, all from the same report version."""
    store = VersionedStore(spark, output)
    return union_views({name: store.read(table) for name, table in _VIEWS.items()})
