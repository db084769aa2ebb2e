"""Versioned Parquet tables with atomic commits for incremental jobs.

Spark's partition overwrite cannot read the partitions it replaces, and a crash during its commit
loses them. Instead, new data is written to new folders, and a JSON manifest per version lists the
folders of each table. Publishing the manifest commits all of a job's tables atomically; files
orphaned by an interrupted run are never referenced, so they are never read. Each store supports
a single writer, and all of its manifests must be retained.
"""

import copy
import json
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstead import schemas
from roadstead.functions.times import WEEK, period_index
from roadstead.scratch import checkpoint
from roadstead.sources import files
from roadstead.sources.tables import literal_table

# A period with this many folders is compacted on the next append, to limit small files.
_FOLDERS_PER_PERIOD = 32

# Replaced data is retained for this many versions, so that in-flight readers can finish.
_VERSIONS_KEPT = 20


@dataclass(frozen=True)
class Table:
    """A table definition, partitioned into periods of `seconds` by its `time` column, if any."""

    name: str
    schema: str
    time: str | None = None
    seconds: int = WEEK

    def period(self) -> Column:
        """Return the partition expression: each row's period index, or 0 if unpartitioned."""
        return period_index(self.time, self.seconds) if self.time else F.lit(0)

    def periods_in(self, df: DataFrame) -> set[int]:
        """Collect the distinct periods in `df`."""
        return {period for (period,) in df.select(self.period()).distinct().collect()}

    def periods_holding(self, other: "Table", periods: Collection[int]) -> set[int]:
        """Return the periods of this table that overlap the given `periods` of `other`."""
        spans = [
            (period * other.seconds, (period + 1) * other.seconds - 1)
            for period in periods
        ]
        return {
            n
            for start, end in spans
            for n in range(start // self.seconds, end // self.seconds + 1)
        }


def _referenced_folders(tables: dict[str, dict[str, list[str]]]) -> set[str]:
    period_paths = [paths for table in tables.values() for paths in table.values()]
    return {path.split("/")[0] for paths in period_paths for path in paths}


class VersionedStore:
    """Reads and writes the tables under `folder`, starting from the latest version when opened."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.version = self._newest_version()
        self.loads: list[str] = []
        self._tables: dict[str, dict[str, list[str]]] = {}
        self._period_seconds: dict[str, int] = {}
        self._own_folders = files.TempFolderManager(spark, folder)
        self._recently_used: deque[set[str]] = deque(maxlen=_VERSIONS_KEPT)
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._version_file(self.version))
            )
            self.loads = manifest["loads"]
            self._tables = manifest["tables"]
            self._period_seconds = manifest["period_seconds"]

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/_versions/{version:012}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search; versions are contiguous from 1."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    @contextmanager
    def next_version(self, load: str | None = None) -> Iterator[None]:
        """Atomically commit all writes in the block as a new version, recording the `load` ID."""
        previous_tables = copy.deepcopy(self._tables)
        loads = [*self.loads, load] if load else self.loads
        try:
            yield
            manifest = {
                "loads": loads,
                "tables": self._tables,
                "period_seconds": self._period_seconds,
            }
            files.publish_text(
                self.spark, self._version_file(self.version + 1), json.dumps(manifest)
            )
        except BaseException:
            self._tables = previous_tables
            raise
        self.version, self.loads = self.version + 1, loads
        self._remove_replaced_folders()

    def _remove_replaced_folders(self) -> None:
        """Delete folders written by this instance that no recent version references."""
        self._recently_used.append(_referenced_folders(self._tables))
        self._own_folders.remove_except(set().union(*self._recently_used))

    def expired_folders(self) -> list[str]:
        """Return paths left by earlier runs that only expired versions reference."""
        old_refs, recent_refs = set(), set()
        for version in range(1, self.version + 1):
            manifest = json.loads(
                files.read_text(self.spark, self._version_file(version))
            )
            refs = recent_refs if version > self.version - _VERSIONS_KEPT else old_refs
            refs |= _referenced_folders(manifest["tables"])
        existing = set(files.list_names(self.spark, self.folder))
        return [
            f"{self.folder}/{name}"
            for name in sorted(existing & old_refs - recent_refs)
        ]

    def periods(self, table: Table, since: int | None = None) -> set[int]:
        """Return the table's stored periods, optionally only those at or after `since`."""
        stored_periods = map(int, self._tables.get(table.name, {}))
        return {period for period in stored_periods if since is None or period >= since}

    def read(self, table: Table, periods: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for the given `periods`."""
        paths = [
            f"{self.folder}/{path}"
            for period, period_paths in self._tables.get(table.name, {}).items()
            if periods is None or int(period) in periods
            for path in period_paths
        ]
        if not paths:
            return literal_table(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def write(
        self, table: Table, df: DataFrame, replacing: Collection[int] = ()
    ) -> None:
        """Drop the periods in `replacing` and add `df`, which may be derived from them."""
        seconds = self._period_seconds.setdefault(table.name, table.seconds)
        if seconds != table.seconds:
            raise ValueError(
                f"{table.name} is already stored in periods of {seconds} seconds"
            )
        folder_name = self._own_folders.new(table.name)
        output_path = f"{self.folder}/{folder_name}"
        df = df.to(schemas.struct(table.schema))
        if table.time:
            rebalanced_df = df.withColumn("period", table.period()).hint(
                "rebalance", "period"
            )
            rebalanced_df.write.partitionBy("period").parquet(output_path)
            entries = [
                name.partition("=")
                for name in files.list_names(self.spark, output_path)
            ]
            new_paths = {
                n: f"{folder_name}/period={n}"
                for key, _, n in entries
                if key == "period"
            }
        else:
            df.write.parquet(output_path)
            new_paths = {"0": folder_name}
        partitions = self._tables.setdefault(table.name, {})
        for period in replacing:
            partitions.pop(str(period), None)
        for period, path in new_paths.items():
            partitions.setdefault(period, []).append(path)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self.write(table, df, self.periods(table))

    def append(
        self,
        table: Table,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append `df`. When a period is due for compaction, `compact` may drop superseded rows."""
        partitions = self._tables.get(table.name, {})
        periods_to_compact = {
            int(period)
            for period in partitions
            if len(partitions[period]) >= _FOLDERS_PER_PERIOD
        }
        if periods_to_compact:
            df = self.read(table, periods_to_compact).unionByName(
                df.select(*schemas.names(table.schema))
            )
            df = compact(df) if compact else df
        self.write(table, df, periods_to_compact)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        affected_periods: set[int] | None = None,
    ) -> set[int]:
        """Rewrite the periods in `df` by applying `merge_fn` to their existing and new rows.

        Other periods are neither read nor written. Returns the affected periods; callers that
        already know them can pass `affected_periods`.
        """
        df = df.select(*schemas.names(table.schema))
        if not self.periods(table):
            self.write(table, merge_fn(df))
            return self.periods(table)
        if affected_periods is None:
            df = checkpoint(df)
            affected_periods = table.periods_in(df)
        if affected_periods:
            self.write(
                table,
                merge_fn(self.read(table, affected_periods).unionByName(df)),
                affected_periods,
            )
        return affected_periods
