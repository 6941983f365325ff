"""Detect the league-days changed by added, rewritten or deleted input files.

A *ledger* records a row count and checksum per file and league-day. Each run compares the current
file listing with the recorded one, reads only the changed files, and appends the delta.
Unchanged input therefore needs only a listing, and the days affected by a deleted file are still
known. Rows that only move between files net to zero, as do unchanged leagues in a corrected file.
Entries are periodically compacted into a snapshot, so no run has to read the full history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.operators.changes import (
    negate_summaries,
    compute_group_checksums,
    find_nonzero_groups,
)
from slatewright.operators.game_log import LEAGUE_DAY_KEYS
from slatewright.operators.groups import join_lookup, broadcast_if_small
from slatewright.session import checkpoint, materialize_as_parquet, run_concurrently
from slatewright.sources import folders
from slatewright.sources.warehouse import VersionedFolder, Warehouse

# Entries with a `stamp` add or remove a file version. Entries without one summarize its rows.
ENTRY_SCHEMA = """
    file string, stamp string, league_id bigint, game_date date, n_rows bigint,
    checksum decimal(38, 0)"""
LEDGER_KEYS = ("file", "stamp", *LEAGUE_DAY_KEYS)
# Maximum number of paths in a scan's IN filter, which lets Spark skip all other files.
NAMED_FILES = 10_000
# A run that reads at least this many directories compacts their entries into a snapshot, stored
# in this subdirectory of its own version.
CARRY_AFTER, BALANCE = 16, "_carried"


@dataclass(frozen=True)
class SourceFiles:
    """A table's `rows`, tagged with their source `file`, and a `listing` of each file's `stamp`.

    A stamp is a fingerprint of file size and modification time, so it requires no data read.
    A rewrite that preserves both goes undetected until a full rescan with `recount`.
    """

    rows: DataFrame
    listing: DataFrame

    @classmethod
    def of(
        cls, spark: SparkSession, path: str, scan: Callable[[], DataFrame]
    ) -> SourceFiles:
        """Create a source from `path`. `scan` must return a plain scan of all files under it.

        Files are listed before the scan, so one that arrives in between is left for the next run.
        In the reverse order, it would be recorded as processed with no rows.
        """
        file_expr = "_metadata.file_path AS file"
        stamp_expr = "concat_ws(' ', length, unix_micros(modificationTime)) AS stamp"
        listing = (
            spark.read.format("binaryFile").load(path).selectExpr(file_expr, stamp_expr)
        )
        parallelism = spark.sparkContext.defaultParallelism
        return cls(scan().selectExpr("*", file_expr), listing.coalesce(parallelism))

    @classmethod
    def none(cls, template_df: DataFrame) -> SourceFiles:
        empty_df = template_df.limit(0).selectExpr("*", "'' AS file")
        return cls(empty_df, empty_df.selectExpr("file", "'' AS stamp"))

    @classmethod
    def derived(cls, name: str, df: DataFrame, *sources: SourceFiles) -> SourceFiles:
        """Wrap rows computed across files as one virtual file that changes when any source does."""
        stamp_expr = "string(nvl(bit_xor(xxhash64(file, stamp)), 0)) AS stamp"
        listing = _union_all(source.listing for source in sources)
        file_col = F.lit(name).alias("file")
        return cls(
            df.select("*", file_col), listing.select(file_col, F.expr(stamp_expr))
        )

    def narrowed(
        self, label: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> SourceFiles:
        """Apply `filter_fn` to the rows. Changing `label` marks every file as rewritten."""
        stamp_col = F.concat_ws(" ", "stamp", F.lit(label))
        return SourceFiles(
            filter_fn(self.rows), self.listing.withColumn("stamp", stamp_col)
        )

    def rows_in(self, files: DataFrame) -> DataFrame:
        file_paths = [row.file for row in files.limit(NAMED_FILES + 1).collect()]
        if len(file_paths) > NAMED_FILES:
            return self.rows.join(files, "file", "left_semi")
        return self.rows.filter(F.col("file").isin(file_paths))


@dataclass(frozen=True)
class ChangeSet:
    """Changed league-days, their dates, and the ledger entries that map them to files."""

    league_days: DataFrame
    days: list[date]
    booked: DataFrame

    @classmethod
    def of(cls, league_days: DataFrame, ledger_entries: DataFrame) -> ChangeSet:
        league_days = materialize_as_parquet(
            league_days.select(*LEAGUE_DAY_KEYS).distinct()
        )
        date_rows = league_days.select("game_date").distinct().collect()
        return cls(
            league_days, sorted(row.game_date for row in date_rows), ledger_entries
        )

    def widened(self, n_days: int) -> ChangeSet:
        """Expand the change set to include `n_days` before and after each league-day."""
        dates_expr = f"explode(sequence(game_date - {n_days}, game_date + {n_days})) AS game_date"
        return ChangeSet.of(
            self.league_days.selectExpr("league_id", dates_expr), self.booked
        )

    def within(self, df: DataFrame) -> DataFrame:
        date_filtered_df = df.filter(F.col("game_date").isin(self.days))
        return join_lookup(date_filtered_df, self._lookup, LEAGUE_DAY_KEYS, "left_semi")

    def rows_of(self, source: SourceFiles) -> DataFrame:
        """Read all current rows for the changed league-days from only the files containing them."""
        matching_entries = join_lookup(
            self.booked, self._lookup, LEAGUE_DAY_KEYS, "left_semi"
        )
        matching_files = find_nonzero_groups(matching_entries, ["file"]).select("file")
        return self.within(source.rows_in(matching_files)).drop("file")

    @cached_property
    def _lookup(self) -> DataFrame:
        return broadcast_if_small(self.league_days)


class FileLedger:
    """Tracks the input files one consumer has processed. Each run adds a version with its entries."""

    def __init__(self, warehouse: Warehouse, consumer: str):
        self.spark = warehouse.spark
        self.versions: VersionedFolder = warehouse.versions(f"ledgers/{consumer}")

    def follow(
        self,
        sources: Sequence[SourceFiles],
        update_fn: Callable[[ChangeSet | None], object],
        recount: bool = False,
    ) -> bool:
        """Call `update_fn` with any changes since its last success and return whether it ran.

        The first run passes None to request a full load. Entries are written before the update
        and committed only after it succeeds. Days from an interrupted update are retried, even if
        the files have since been reverted. With `recount`, every file is read regardless of stamp.
        """
        current_files = _union_all(source.listing for source in sources).selectExpr(
            "file",
            "stamp",
            "bigint(NULL)",
            "date(NULL)",
            "1L",
            "CAST(0 AS decimal(38, 0))",
        )
        current_files = current_files.toDF(*LEDGER_KEYS, "n_rows", "checksum")
        if not (published_dirs := self.versions.published()):
            write_entries = _union_all(
                [current_files, *(_entries(source.rows) for source in sources)]
            ).write.parquet
            self.versions.publish(
                lambda version_dir: run_concurrently(
                    self.spark,
                    lambda: update_fn(None),
                    lambda: write_entries(version_dir),
                )
            )
            return True

        active_dirs = self._open_books(published_dirs)
        unfinished_dirs = self.versions.unfinished()
        committed_entries = self._read(*active_dirs)
        known_files = committed_entries.filter("stamp IS NOT NULL")
        file_changes = checkpoint(
            find_nonzero_groups(
                current_files.union(negate_summaries(known_files)), LEDGER_KEYS
            )
        )
        if not (recount or unfinished_dirs) and file_changes.isEmpty():
            return False
        files_to_scan = (
            (file_changes.union(current_files) if recount else file_changes)
            .select("file")
            .distinct()
        )
        old_summaries = committed_entries.filter("stamp IS NULL").join(
            files_to_scan, "file", "left_semi"
        )
        new_summaries = [_entries(source.rows_in(files_to_scan)) for source in sources]
        delta_entries = file_changes.union(
            find_nonzero_groups(
                _union_all([*new_summaries, negate_summaries(old_summaries)]),
                LEDGER_KEYS,
            )
        )

        def write_entries_and_update(version_dir: str) -> bool:
            delta_entries.write.parquet(version_dir)
            all_entries = committed_entries.union(self._read(version_dir))
            change_set = ChangeSet.of(
                self._changed_by([*unfinished_dirs, version_dir]), all_entries
            )
            if change_set.days:
                update_fn(change_set)
            if len(active_dirs) >= CARRY_AFTER:
                find_nonzero_groups(all_entries, LEDGER_KEYS).write.parquet(
                    _state_path(version_dir)
                )
            return bool(change_set.days)

        return self.versions.publish(write_entries_and_update)

    def _open_books(self, published_dirs: list[str]) -> list[str]:
        """Return the directories to read: the latest published snapshot and all later versions."""
        snapshot_versions = set(
            folders.list_subfolders_with_marker(self.spark, self.versions.path, BALANCE)
        )
        active_dirs = []
        for version_dir in published_dirs:
            has_snapshot = version_dir.rpartition("/")[2] in snapshot_versions
            active_dirs = (
                [_state_path(version_dir)]
                if has_snapshot
                else [*active_dirs, version_dir]
            )
        return active_dirs

    def _changed_by(self, version_dirs: list[str]) -> DataFrame:
        version_entries = (
            self._read(version_dir).filter("stamp IS NULL")
            for version_dir in version_dirs
        )
        return _union_all(
            find_nonzero_groups(entries, LEAGUE_DAY_KEYS) for entries in version_entries
        )

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(ENTRY_SCHEMA).parquet(*paths)


def _state_path(version_dir: str) -> str:
    """Return a version's snapshot path, which Spark skips when reading the version's own entries."""
    return f"{version_dir}/{BALANCE}/entries"


def _entries(df: DataFrame) -> DataFrame:
    return compute_group_checksums(
        df.selectExpr("*", "string(NULL) AS stamp"), LEDGER_KEYS
    )


def _union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts)
