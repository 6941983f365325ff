"""Exactly-once aggregation of distinct stat lines across batches and restarts."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.functions.dates import utc_date
from slatewright.operators.stat_lines import with_fp_tenths
from slatewright.session import checkpoint, run_concurrently
from slatewright.sources.tables import PartitionedTable
from slatewright.streaming.feeds import StreamingJob


def for_each_deduplicated_batch(
    job: StreamingJob,
    box_scores: DataFrame,
    callback: Callable[[DataFrame, int], object],
) -> None:
    """Deduplicate stat lines across batches and call `callback` with scored lines and batch ID."""
    seen_table = job.store.table("live_seen_lines")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_lines = checkpoint(_drop_seen_lines(batch, batch_id, seen_table))
        scored = with_fp_tenths(new_lines)
        run_concurrently(
            job.spark,
            lambda: seen_table.append(new_lines),
            lambda: callback(scored, batch_id),
        )

    job.run(box_scores, process_batch)


def update_daily_totals(
    job: StreamingJob,
    box_scores: DataFrame,
    table: PartitionedTable,
    aggregate: Callable[[DataFrame], DataFrame],
    measures: Mapping[str, str],
) -> None:
    """Apply `aggregate` to each batch's new lines and merge into the daily totals in `table`.

    `measures` maps each measure column to the SQL aggregate function that merges it. All other
    columns except `batch_id` form the table's key.
    """
    keys = [name for name in table.schema.names if name not in (*measures, "batch_id")]

    def upsert_totals(lines: DataFrame, batch_id: int) -> None:
        table.merge(
            aggregate(lines),
            lambda df: _merge_idempotently(df, batch_id, keys, measures),
        )

    for_each_deduplicated_batch(job, box_scores, upsert_totals)


def _drop_seen_lines(
    batch: DataFrame, batch_id: int, seen_table: PartitionedTable
) -> DataFrame:
    """Return the distinct stat lines that did not appear in an earlier batch.

    A duplicate has the same `loaded_at` as its original, so only the batch's `loaded_at` range is
    read from `seen_table`, regardless of how old the games are.
    """
    lines = batch.withColumn("load_date", utc_date("loaded_at"))
    load_dates, min_micros, max_micros = lines.selectExpr(
        "collect_set(load_date)",
        "unix_micros(min(loaded_at))",
        "unix_micros(max(loaded_at))",
    ).first()
    bounds = (
        F.timestamp_micros(F.lit(micros).cast("bigint"))
        for micros in (min_micros, max_micros)
    )
    return (
        seen_table.read_partitions(load_dates)
        .filter(F.col("loaded_at").between(*bounds))
        .unionByName(lines.selectExpr("*", f"{batch_id}L AS batch_id"))
        .groupBy(*lines.columns)
        .agg(F.expr("min(batch_id) AS batch_id"))
        .filter(f"batch_id = {batch_id}")
    )


def _merge_idempotently(
    df: DataFrame, batch_id: int, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Merge stored rows and increments, except where a stored row already includes this batch."""
    agg_exprs = (
        f"coalesce({agg_func}({name}) FILTER (WHERE batch_id = {batch_id}), {agg_func}({name})) AS {name}"
        for name, agg_func in measures.items()
    )
    return (
        df.groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("*", f"{batch_id}L AS batch_id")
    )
