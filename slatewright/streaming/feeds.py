"""File source configuration and the runner for streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slatewright.sources import folders
from slatewright.sources.inputs import Inputs
from slatewright.sources.schemas import INPUT_SCHEMAS
from slatewright.sources.warehouse import Warehouse

# The arrival timestamp column of each table.
ARRIVAL_TIME_COLUMNS = {
    "raw_pages": "fetched_at",
    "box_scores": "loaded_at",
    "team_games": "logged_at",
    "projections": "loaded_at",
}


@dataclass(frozen=True)
class Feed:
    """Source and trigger settings for a stream.

    New Parquet files are read from `landing/<table>`; without `landing`, the input table is
    replayed. The stream stops once caught up, unless `every` sets a trigger interval such as
    "1 minute".
    """

    landing: str | None = None
    files_per_batch: int = 1000
    replay_batches: int = 3
    every: str | None = None


REPLAY_FEED = Feed()


class StreamingJob:
    """A streaming job. Its checkpoint and tables share a folder, as they must stay in sync."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        feed: Feed,
        warehouse: str | None,
    ):
        self.spark, self.feed = spark, feed
        self.inputs = Inputs(spark, data_dir)
        self.store = Warehouse(
            spark, f"{Warehouse(spark, warehouse).root}/streams/{name}"
        )

    def read(self, table: str) -> DataFrame:
        if self.feed.landing:
            folder = f"{self.feed.landing}/{table}"
            files_per_batch = self.feed.files_per_batch
        else:
            folder, files_per_batch = self._replay(table)
        return (
            self.spark.readStream.schema(INPUT_SCHEMAS[table])
            .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
            # By default Spark silently skips a file that is a week older than the newest one.
            .option("maxFileAge", "36500d")
            .parquet(folder)
        )

    def run(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `process_batch` with each micro-batch and its id, resuming from the checkpoint."""
        interval = self.feed.every
        (
            df.writeStream.option("checkpointLocation", f"{self.store.root}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(process_batch)
            .start()
            .awaitTermination()
        )

    def _replay(self, table: str) -> tuple[str, int]:
        """Copy rows from the table's new files to a landing folder, bucketed by arrival time.

        Returns the folder and the number of files per batch. Rows delivered twice, after a failure
        or because their file was rewritten, are counted once.
        """
        source_df = self.inputs.read(table)
        n_batches = self.feed.replay_batches
        landing_path = f"{self.store.root}/replay/{table}"

        def write_to_landing(new_df: DataFrame | None) -> None:
            bucketed_df = _bucket_by_arrival(
                source_df if new_df is None else new_df,
                ARRIVAL_TIME_COLUMNS[table],
                n_batches,
            )
            bucketed_df.write.partitionBy("part").parquet(landing_path, mode="append")

        self.store.take_in(table, source_df, write_to_landing)
        return landing_path, _files_per_batch(
            folders.count(self.spark, f"{landing_path}/*/*.parquet"), n_batches
        )


def _files_per_batch(n_files: int, n_batches: int) -> int:
    """Return the files per batch, rounded up unless that would leave the last batch empty."""
    batch_size = math.ceil(n_files / n_batches)
    return (
        batch_size if batch_size * (n_batches - 1) < n_files else max(batch_size - 1, 1)
    )


def _bucket_by_arrival(df: DataFrame, arrival_col: str, n_buckets: int) -> DataFrame:
    """Assign rows to roughly equal buckets by arrival time, without a shuffle.

    Sub-second jitter lets rows from the same second fall into different buckets.
    """
    jittered_time_expr = f"unix_seconds({arrival_col}) + monotonically_increasing_id() % 64 / 64 AS moment"
    jittered_df = df.selectExpr("*", jittered_time_expr)
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    boundaries = jittered_df.approxQuantile("moment", probabilities, 0.01)
    bucket_expr = (
        " + ".join(f"int(moment > {boundary}D)" for boundary in boundaries) or "0"
    )
    return jittered_df.selectExpr("* EXCEPT (moment)", f"{bucket_expr} AS part")
