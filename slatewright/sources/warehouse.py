"""Storage for job outputs: partitioned tables, snapshots and progress markers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slatewright.season import ALL_DAYS, Days
from slatewright.session import scratch_path, run_concurrently
from slatewright.sources import folders, formats, schemas
from slatewright.sources.tables import PartitionedTable

# Marks a version as fully written.
PUBLISHED_MARKER = "_PUBLISHED"
# League buckets per date partition in a new table. A prime avoids skew when ids follow a pattern.
BUCKET_SETTING = "spark.slatewright.leagueBuckets"
LEAGUE_BUCKETS = 3
# Days to retain files removed from a table, so that a bad run can be rolled back manually.
RETENTION_DAYS = 7
# Identifies an input file. A rewritten file is treated as a new file.
FILE_FINGERPRINT_SQL = """concat_ws(' ', _metadata.file_path, _metadata.file_size,
                          unix_micros(_metadata.file_modification_time))"""

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VersionedFolder:
    """Numbered version folders that become visible to readers only once fully written.

    Superseded versions are not deleted; retention is left to the storage owner.
    """

    spark: SparkSession
    path: str

    def publish[T](self, write_fn: Callable[[str], T], label: str = "") -> T:
        """Call `write_fn` with a new version folder, and make that version current on success."""
        folder = f"{self.path}/{self._last_number() + 1:08d}{label and '-' + label}"
        result = write_fn(folder)
        folders.touch(self.spark, f"{folder}/{PUBLISHED_MARKER}")
        return result

    def current(self, label: str = "") -> str | None:
        """Return the path of the latest published version, optionally filtered by label."""
        for name in reversed(
            folders.list_subfolders_with_marker(self.spark, self.path, PUBLISHED_MARKER)
        ):
            if not label or name.partition("-")[2] == label:
                return f"{self.path}/{name}"
        return None

    def published(self) -> list[str]:
        names = folders.list_subfolders_with_marker(
            self.spark, self.path, PUBLISHED_MARKER
        )
        return [f"{self.path}/{name}" for name in names]

    def unfinished(self) -> list[str]:
        """List the incomplete versions started after the latest published version."""
        latest = self.current() or ""
        names = folders.list_children(self.spark, self.path)
        return [
            f"{self.path}/{name}" for name in names if f"{self.path}/{name}" > latest
        ]

    def require(self, label: str = "") -> str:
        folder = self.current(label)
        if folder is None:
            raise FileNotFoundError(
                f"Nothing has been published in {self.path} {label}".strip()
            )
        return folder

    def _last_number(self) -> int:
        numbers = (
            name.partition("-")[0]
            for name in folders.list_children(self.spark, self.path)
        )
        return max(map(int, filter(str.isdigit, numbers)), default=0)


@dataclass(frozen=True)
class Snapshot(VersionedFolder):
    """A table fully replaced on each write. A failed write leaves the previous version readable."""

    file_format: str
    schema: StructType

    def read(self, label: str = "") -> DataFrame:
        return self._load(self.require(label))

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        validate_fn: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Publish `df` as a new version, unless `validate_fn` raises on the written data."""

        def write_and_validate(folder: str) -> None:
            formats.writer(df.to(self.schema), self.file_format).save(folder)
            if validate_fn:
                validate_fn(self._load(folder))

        self.publish(write_and_validate, label)

    def _load(self, folder: str) -> DataFrame:
        return formats.build_reader(self.spark, self.file_format, self.schema).load(
            folder
        )


@dataclass(frozen=True)
class ProgressTracker:
    """A durable record of a run's completed steps."""

    spark: SparkSession
    path: str

    def finished(self) -> set[str]:
        return set(folders.list_children(self.spark, self.path))

    def mark(self, step: str) -> None:
        folders.touch(self.spark, f"{self.path}/{step}")

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run a step unless it already completed. An interrupted step reruns from the start."""
        if step in self.finished():
            log.info("Skipping %s, which %s lists as finished", step, self.path)
            return
        log.info("Running %s", step)
        action()
        self.mark(step)


class Warehouse:
    """All job outputs under one root folder, which defaults to a new shared scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or scratch_path(spark, "warehouse"))

    def table(self, name: str) -> PartitionedTable:
        partition_col, schema_ddl = schemas.TABLE_SPECS[name]
        schema = StructType.fromDDL(schema_ddl)
        file_format = schemas.file_format(name)
        table = PartitionedTable(
            self.spark, f"{self.root}/{name}", partition_col, schema, file_format
        )
        if name not in (
            *schemas.LEAGUE_BUCKETED_TABLES,
            *schemas.LIVE_LEAGUE_BUCKETED_TABLES,
        ):
            return table
        default_buckets = (
            LEAGUE_BUCKETS if name in schemas.LEAGUE_BUCKETED_TABLES else 0
        )
        return table.by_league(
            int(self.spark.conf.get(BUCKET_SETTING, str(default_buckets)))
        )

    def expired(self, retention_days: int = RETENTION_DAYS) -> list[str]:
        """List the tables' archived and orphaned staging folders older than `retention_days`.

        They are safe to delete, but the library leaves deletion to the storage owner.
        """

        def list_dir(folder: str) -> list[str]:
            return folders.list_children(self.spark, f"{self.root}/{folder}")

        tables = [
            self.table(name) for name in list_dir("") if name in schemas.TABLE_SPECS
        ]
        tables += map(self.quarantine, list_dir("quarantine"))
        cutoff_date = datetime.now(UTC).date() - timedelta(retention_days)
        paths = [path for table in tables for path in table.leftovers(cutoff_date)]
        for subpath in (
            f"{parent}/{name}"
            for parent in ("streams", "replay")
            for name in list_dir(parent)
        ):
            paths += Warehouse(self.spark, f"{self.root}/{subpath}").expired(
                retention_days
            )
        return paths

    def take_in(
        self, name: str, df: DataFrame, load_fn: Callable[[DataFrame | None], object]
    ) -> None:
        """Incrementally ingest the files added since the last call with this name.

        `load_fn` receives their rows, or None on the initial load. After a failure it receives them
        again. This suits append-only input; `ledger.FileLedger` also tracks modified and deleted
        files.
        """
        versions = self.versions(f"taken_in/{name}")
        tagged_df = df.selectExpr("*", f"{FILE_FINGERPRINT_SQL} AS unit")
        if previous_versions := versions.published():
            ingested_df = self.spark.read.schema(
                tagged_df.select("unit").schema
            ).parquet(*previous_versions)
            tagged_df = tagged_df.join(ingested_df, "unit", "left_anti")
        fingerprints_df = tagged_df.select("unit").distinct()
        new_df = tagged_df.drop("unit") if previous_versions else None
        versions.publish(
            lambda path: run_concurrently(
                self.spark,
                lambda: load_fn(new_df),
                lambda: fingerprints_df.write.parquet(path),
            )
        )

    def quarantine(self, name: str) -> PartitionedTable:
        schema = StructType.fromDDL(schemas.QUARANTINE_SCHEMA)
        return PartitionedTable(
            self.spark, f"{self.root}/quarantine/{name}", "game_date", schema
        )

    def reject(
        self,
        name: str,
        rejected_df: DataFrame,
        days: Days | date = ALL_DAYS,
        strict: bool = False,
        tolerated: Sequence[str] = (),
    ) -> None:
        """Overwrite the given dates of a quarantine table with `rejected_df`.

        If `strict`, raise ValueError when any record's reason is not in `tolerated`.
        """
        table = self.quarantine(name)
        table.replace_days(rejected_df, days)
        is_fatal = ~F.col("reason").isin(*tolerated)
        if strict and (example := table.read(days).filter(is_fatal).first()):
            raise ValueError(
                f"{example.reason} {example.detail}; see {table.path} for all rejects"
            )

    def snapshot(self, name: str) -> Snapshot:
        schema = StructType.fromDDL(schemas.SNAPSHOT_SCHEMAS[name])
        return Snapshot(
            self.spark, f"{self.root}/{name}", schemas.file_format(name), schema
        )

    def versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    def progress(self, run_name: str) -> ProgressTracker:
        return ProgressTracker(self.spark, f"{self.root}/progress/{run_name}")

    def open_attempt(self, run_name: str, last_step: str) -> ProgressTracker:
        """Return the tracker for a repeatable run's interrupted attempt, or else for a new one."""
        attempt = max(map(int, self.progress(run_name).finished()), default=1)
        if last_step in self.progress(f"{run_name}/{attempt}").finished():
            attempt += 1
        return self.progress(f"{run_name}/{attempt}")
