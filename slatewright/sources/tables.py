"""Partitioned tables with crash-safe updates. Each table assumes a single writer at a time."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slatewright.operators.groups import (
    BROADCAST_ROWS,
    join_lookup,
    repartition_and_deduplicate,
)
from slatewright.season import ALL_DAYS, Days
from slatewright.session import small_splits
from slatewright.sources import folders, formats

# Table subfolders that Spark readers ignore: one for staged partitions, and one for the archived
# files of partitions whose rows were all deleted.
STAGED, SET_ASIDE = "_staged", "_set_aside"
# A staged change is marked READY once fully written, and the marker becomes APPLIED once applied.
READY, APPLIED = "_READY", "_APPLIED"
# The subpartition column under each date, and the prefix of the marker holding the bucket count.
BUCKET, BUCKETS = "league_bucket", "_BUCKETS_"
# Unchanged rows are copied without a shuffle if their files average at least this many rows and
# the changed group keys are few enough to broadcast.
FULL_FILE_ROWS = 8192

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one partition column. Writes rewrite only the affected partitions.

    With `n_buckets`, each partition is split by `league_id` modulo `n_buckets`, so updating some
    leagues leaves other buckets' files untouched. Methods that accept partition values also accept
    these subpartitions (*parts*), as returned by `parts_of`.

    Spark deletes a partition before moving in its replacement, so a change that retains existing
    rows is fully staged first. After a crash, readers use the staged data and the next writer
    finishes applying it.

    Each write deduplicates the rows that match the `once` condition.
    """

    spark: SparkSession
    path: str
    partition: str
    schema: StructType
    file_format: str = "parquet"
    n_buckets: int = 0
    once: str | None = None

    def by_league(self, n_buckets: int) -> PartitionedTable:
        """Return the table with its existing bucket count, or with `n_buckets` if it is new."""
        names = folders.list_children(self.spark, self.path)
        bucket_counts = (
            int(name.removeprefix(BUCKETS))
            for name in names
            if name.startswith(BUCKETS)
        )
        return replace(self, n_buckets=next(bucket_counts, 0 if names else n_buckets))

    def read(self, days: Days | date = ALL_DAYS) -> DataFrame:
        """Read the given dates. Returns an empty DataFrame if the table was never written."""
        staged = self._pending()
        partitions = self._stored() | (staged._stored() if staged else set())
        return self.read_partitions(
            set(filter(_date_partition_filter(days), partitions))
        )

    def read_partitions(self, partitions: Collection) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        partitions = set(map(str, partitions))
        if not (staged := self._pending()):
            full_partitions = self._stored() & partitions
            return self._scan(
                full_partitions | self._parts(partitions - full_partitions)
            )
        staged_parts = staged._parts(partitions)
        return self._scan(self._parts(partitions) - staged_parts).union(
            staged._scan(staged_parts)
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame that Spark can optimize out of joins and unions."""
        return self.spark.createDataFrame([], self.schema).limit(0)

    def is_new(self) -> bool:
        return not self._stored() and not self._pending()

    def partitions_of(self, df: DataFrame) -> set:
        """Collect the distinct partition values in `df`: at most one per date or bucket."""
        return {row[0] for row in df.select(self.partition).distinct().collect()}

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the narrowest partitions or subpartitions guaranteed to cover `df`."""
        if not self.n_buckets or "league_id" not in df.columns:
            return set(map(str, self.partitions_of(df)))
        partition_buckets = (
            df.select(self.partition, self._bucket()).distinct().collect()
        )
        return {f"{value}/{BUCKET}={bucket}" for value, bucket in partition_buckets}

    def within(self, df: DataFrame, parts: Collection[str]) -> DataFrame:
        """Filter `df` to the rows that belong to `parts`."""
        part_col = F.col(self.partition).cast("string")
        if self.n_buckets:
            part_col = F.concat_ws(f"/{BUCKET}=", part_col, self._bucket())
        return df.filter(part_col.isin(list(parts)))

    def leftovers(self, cutoff_date: date) -> list[str]:
        """List archived folders and orphaned staging folders created before `cutoff_date`.

        No reader or writer needs them. A pending staged change is never included.
        """
        pending = self._pending()
        paths = (
            f"{self.path}/{subfolder}/{name}"
            for subfolder in (SET_ASIDE, STAGED)
            for name in folders.list_children(self.spark, f"{self.path}/{subfolder}")
            if name.rpartition("_")[0] < str(cutoff_date)
        )
        return [path for path in paths if not pending or path != pending.path]

    def append(self, df: DataFrame) -> None:
        """Append `df`. The write is not atomic, so readers must tolerate duplicates from retries."""
        self._finish_pending()
        self._writer(self._arranged(df)).save(self.path, mode="append")

    def replace_days(self, df: DataFrame, days: Days | date = ALL_DAYS) -> None:
        """Overwrite the given dates with `df`, clearing any for which it has no rows.

        `df` must not read from those partitions: an interrupted write is recovered by rerunning it.
        """
        self._finish_pending()
        self.overwrite(df, set(filter(_date_partition_filter(days), self._stored())))

    def overwrite(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite the given partitions, with the same semantics as `replace_days`."""
        self._finish_pending()
        self._swap_in(self._arranged(df), set(map(str, partitions)))

    def rewrite(self, df: DataFrame, partitions: Collection) -> None:
        """Like `overwrite`, but `df` may read from the partitions it replaces."""
        self._finish_pending()
        if existing_parts := self._parts(partitions):
            self._stage_and_apply(df, existing_parts)
        elif partitions:
            self.overwrite(df, partitions)

    def rewrite_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`, which may read from this table."""
        self._finish_pending()
        if existing_parts := self._parts(self._stored()):
            self._stage_and_apply(df, existing_parts)
        else:
            self.replace_days(df)

    def replace_groups(self, df: DataFrame, groups_df: DataFrame) -> None:
        """Delete the rows that match `groups_df` on all of its columns, and insert `df`.

        `groups_df` is evaluated several times. If it lacks the partition column, `df` is too, and
        the existing rows are first located by scanning the join keys.
        """
        join_keys = groups_df.columns
        groups_df = groups_df.distinct()
        if self.partition in join_keys:
            affected_parts = self.parts_of(groups_df)
        else:
            stale_df = join_lookup(self.read(), groups_df, join_keys, "left_semi")
            affected_parts = self.parts_of(
                stale_df.unionByName(df.select(*self.schema.names))
            )
        existing_df = self.read_partitions(affected_parts)
        if self._fills_its_files(existing_df) and groups_df.count() <= BROADCAST_ROWS:
            unchanged_df = join_lookup(
                existing_df, F.broadcast(groups_df), join_keys, "left_anti"
            )
            self._finish_pending()
            self._stage_and_apply(df, self._parts(affected_parts), unchanged_df)
        else:
            unchanged_df = join_lookup(existing_df, groups_df, join_keys, "left_anti")
            self.rewrite(
                unchanged_df.unionByName(df.select(*self.schema.names)), affected_parts
            )

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> set[str]:
        """Union `df` with the existing rows in its parts, apply `combine` and write the result.

        Returns the affected parts. `df` is evaluated twice.
        """
        affected_parts = self.parts_of(df)
        existing_df = self.read_partitions(affected_parts)
        self.rewrite(
            combine(existing_df.unionByName(df, allowMissingColumns=True)),
            affected_parts,
        )
        return affected_parts

    def _fills_its_files(self, existing_df: DataFrame) -> bool:
        """Return whether the files are large enough to skip compaction.

        Each change adds files. Once they become too small on average, the next one compacts them.
        """
        n_files = self.n_buckets and len(existing_df.inputFiles())
        return n_files > 0 and existing_df.count() >= n_files * FULL_FILE_ROWS

    def _stage_and_apply(
        self,
        df: DataFrame,
        existing_parts: set[str],
        unchanged_df: DataFrame | None = None,
    ) -> None:
        """Stage a change, then apply it. An empty staged folder marks a partition to clear.

        `unchanged_df` is read directly from the table's files, so it needs no repartitioning.
        """
        df = self._arranged(df)
        if unchanged_df is not None:
            df = df.drop(BUCKET).unionByName(unchanged_df)
        with folders.temporary(self.spark, f"{self.path}/{STAGED}") as staging_path:
            staged = replace(self, path=staging_path)
            with small_splits(self.spark):
                self._writer(df).save(staging_path)
            for value in existing_parts - staged._parts(existing_parts):
                folders.mkdirs(self.spark, staged._folder(value))
            folders.touch(self.spark, f"{staging_path}/{READY}")
            self._apply(staged)

    def _pending(self) -> PartitionedTable | None:
        ready = folders.list_subfolders_with_marker(
            self.spark, f"{self.path}/{STAGED}", READY
        )
        return replace(self, path=f"{self.path}/{STAGED}/{ready[0]}") if ready else None

    def _finish_pending(self) -> None:
        if staged := self._pending():
            log.warning("Finishing the interrupted change in %s", staged.path)
            self._apply(staged)

    def _apply(self, staged: PartitionedTable) -> None:
        partitions = staged._stored()
        with small_splits(self.spark):
            self._swap_in(staged._scan(partitions), staged._parts(partitions))
        folders.move(self.spark, f"{staged.path}/{READY}", f"{staged.path}/{APPLIED}")

    def _swap_in(self, df: DataFrame, partitions: set[str]) -> None:
        """Run a dynamic partition overwrite and archive target partitions that received no rows.

        Spark only replaces partitions that receive rows, so any that still has its old files got
        none. One of them gets an empty file so that plain readers can always infer the schema.
        """
        existing_paths = map(self._folder, self._parts(partitions))
        old_files = {
            folder: folders.find_data_file(self.spark, folder)
            for folder in existing_paths
        }
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.save(self.path, mode="overwrite")
        stale_paths = [
            f for f, old in old_files.items() if old and folders.exists(self.spark, old)
        ]
        for folder in stale_paths:
            folders.move(
                self.spark,
                folder,
                f"{self.path}/{SET_ASIDE}/{folders.generate_dated_name()}",
            )
        if stale_paths:
            formats.writer(self.empty().drop(self.partition), self.file_format).save(
                stale_paths[0]
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the schema and repartition it, deduplicating if `once` is set.

        Rebalancing writes a small partition as one file and spreads a large one over many tasks.
        """
        df = df.selectExpr(*self.schema.names).to(self.schema)
        partition_cols = [self.partition]
        if self.n_buckets:
            df = df.withColumn(BUCKET, self._bucket())
            partition_cols = [*partition_cols, BUCKET]
        return (
            repartition_and_deduplicate(df, partition_cols, self.once)
            if self.once
            else df.hint("rebalance", *partition_cols)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self.n_buckets:
            return formats.writer(df, self.file_format).partitionBy(self.partition)
        folders.touch(self.spark, f"{self.path}/{BUCKETS}{self.n_buckets}")
        writer = formats.writer(df.withColumn(BUCKET, self._bucket()), self.file_format)
        return writer.partitionBy(self.partition, BUCKET)

    def _bucket(self) -> Column:
        return F.expr(f"pmod(nvl(league_id, 0), {self.n_buckets})")

    def _scan(self, partitions: set[str]) -> DataFrame:
        if not partitions:
            return self.empty()
        paths = sorted(map(self._folder, partitions))
        reader = formats.build_reader(self.spark, self.file_format, self.schema)
        return reader.load(paths, basePath=self.path).selectExpr(*self.schema.names)

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self.partition}={value}"

    def _stored(self) -> set[str]:
        pairs = (
            name.partition("=") for name in folders.list_children(self.spark, self.path)
        )
        return {value for column, _, value in pairs if column == self.partition}

    def _parts(self, values: Collection) -> set[str]:
        """Return the existing leaf partitions within the given partitions or subpartitions."""
        values = set(map(str, values))
        partitions = values and self._stored() & {
            value.partition("/")[0] for value in values
        }
        if not self.n_buckets:
            return partitions
        return {
            f"{value}/{name}"
            for value in partitions
            for name in folders.list_children(self.spark, self._folder(value))
            if name.startswith(BUCKET) and values & {value, f"{value}/{name}"}
        }


@dataclass(frozen=True)
class IncrementalAggregate:
    """A running aggregate whose update cost scales with the size of each numbered batch.

    Uses tiered compaction: the digits of the batch count in base `base` determine which partitions
    are active. Each batch writes one previously inactive partition and, when a digit carries,
    compacts the lower tiers into it. As a result, nothing is rewritten in place, replays are
    idempotent, and the partition count grows logarithmically with the number of batches.
    """

    table: PartitionedTable
    combine: Callable[[DataFrame], DataFrame]
    base: int = 8

    def add(self, df: DataFrame, batch_id: int) -> None:
        active_before = self._counting(batch_id)
        active_after = self._counting(batch_id + 1)
        (target,) = active_after - active_before
        if partitions_to_compact := active_before - active_after:
            df = self.combine(self._read(partitions_to_compact).unionByName(df))
        self.table.overwrite(
            df.withColumn(self.table.partition, F.lit(target)), [target]
        )
        folder = f"{self.table.path}/{self.table.partition}={target}"
        folders.touch(self.table.spark, f"{folder}/_BATCHES_{batch_id + 1}")

    def read(self) -> DataFrame:
        markers = folders.list_matching_files(
            self.table.spark, f"{self.table.path}/*/_BATCHES_*"
        )
        n_batches = max((int(name.rpartition("_")[2]) for name in markers), default=0)
        return self.combine(self._read(self._counting(n_batches)))

    def _read(self, partitions: set[str]) -> DataFrame:
        return self.table.read_partitions(partitions).drop(self.table.partition)

    def _counting(self, n_batches: int) -> set[str]:
        tier_sizes = (self.base**power for power in range(n_batches.bit_length()))
        return {
            f"{n + 1}x{size}"
            for size in tier_sizes
            for n in range(n_batches // size % self.base)
        }


def _date_partition_filter(days: Days | date) -> Callable[[str], bool]:
    return lambda value: days == ALL_DAYS or date.fromisoformat(value) in Days.of(days)
