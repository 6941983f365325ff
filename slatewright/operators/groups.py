"""Skew-tolerant helpers for partitioning, joining and aggregating groups of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slatewright.session import checkpoint

# Maximum rows of one group that a task may hold in memory: a few hundred MB of narrow rows.
TASK_ROWS = 3_000_000
# Small groups are batched for NumPy in chunks of about this many rows.
CHUNK_ROWS = 50_000
# Target rows per partition when deduplicating wide rows.
PORTION_ROWS = 250_000
# Maximum rows of a narrow table to broadcast: about a hundred MB.
BROADCAST_ROWS = 1_000_000
# Number of hash buckets used to compute an upper bound on group size.
SIZE_BINS = 4096


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A scan with more partitions than cores already has enough parallelism and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with `n_rows` to keep task size bounded."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, n_rows // PORTION_ROWS + 1), *keys)


def repartition_and_deduplicate(
    df: DataFrame, keys: Sequence[str], once: str
) -> DataFrame:
    """Repartition by `keys` and deduplicate rows matching the `once` predicate in a single shuffle.

    Large groups are salted by row hash. Computing group sizes requires an extra scan of the keys.
    """
    size_stats = (
        df.groupBy(*keys).count().selectExpr("nvl(sum(count), 0)", "nvl(max(count), 0)")
    )
    n_rows, max_group_size = size_stats.first()
    n_salts = 2 * max_group_size // PORTION_ROWS + 1
    salted = df.withColumn("slice", F.pmod(F.xxhash64(*df.columns), F.lit(n_salts)))
    return (
        repartition_by_row_count(salted, [*keys, "slice"], n_rows)
        .withColumn("copy", F.expr(f"if({once}, NULL, monotonically_increasing_id())"))
        .distinct()
        .drop("slice", "copy")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the first `count` rows of each group, with their 1-based `rank`.

    Spark also applies the limit before the shuffle, so hot keys are reduced on the map side.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {count}")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join a per-group summary onto `df` in a form that supports AQE skew join handling.

    AQE splits a skewed join, or converts it to a broadcast join based on runtime statistics, only
    if both sides come directly from a shuffle. A summary that was just grouped by `keys` does not.
    Null-safe equality uses derived join keys, which forces that shuffle on the summary.
    """
    lookup_keys = {key: f"lookup_{key}" for key in keys}
    key_conditions = [
        f"{key} <=> {lookup_key}" for key, lookup_key in lookup_keys.items()
    ]
    condition = F.expr(" AND ".join([*key_conditions, f"({where})"]))
    return df.join(lookup.withColumnsRenamed(lookup_keys), condition, how).drop(
        *lookup_keys.values()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if it has at most `BROADCAST_ROWS` rows.

    Spark's threshold considers only the lookup; above it, the other side is shuffled however wide.
    No hint is added if the session disables broadcasts. Counting requires an extra scan of `lookup`.
    """
    broadcast_disabled = lookup.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        lookup
        if broadcast_disabled or lookup.count() > BROADCAST_ROWS
        else F.broadcast(lookup)
    )


def null_safe_join_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    """Return the partition expressions of `join_lookup`: each key coalesced to zero, and a null flag.

    Adding these to a grouping does not change the result, but lets Spark reuse the partitioning.
    """
    zero_literals = {
        "string": "''",
        "date": "DATE '1970-01-01'",
        "bigint": "0L",
        "int": "0",
    }
    dtypes, partition_exprs = dict(df.dtypes), {}
    for key in keys:
        partition_exprs[f"{key}_or_zero"] = F.expr(
            f"coalesce({key}, {zero_literals.get(dtypes[key], 'NULL')})"
        )
        partition_exprs[f"{key}_is_null"] = F.isnull(key)
    return partition_exprs


def distinct_after_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows that `join_lookup` just partitioned by `keys`, without a second shuffle."""
    partition_exprs = null_safe_join_keys(df, keys)
    return df.withColumns(partition_exprs).distinct().drop(*partition_exprs)


def all_groups_fit_task(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every group is guaranteed to fit in one task.

    This requires an extra scan of the keys, which are counted per hash bucket to minimize shuffle.
    """
    bucket_counts = df.groupBy(F.pmod(F.xxhash64(*keys), F.lit(SIZE_BINS))).count()
    return bucket_counts.filter(f"count > {TASK_ROWS}").isEmpty()


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups with at most `limit` rows and larger groups (None if there are none).

    Counting requires an extra scan of `df`, so it should come from a table or a checkpoint.
    """
    hot_keys = df.groupBy(*keys).count().filter(f"count > {limit}").drop("count")
    if hot_keys.isEmpty():
        return df, None
    hot_keys = checkpoint(hot_keys)
    return join_lookup(df, hot_keys, keys, "left_anti"), join_lookup(
        df, hot_keys, keys, "left_semi"
    )


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    limit: int,
    single_task_fn: Callable[[DataFrame], DataFrame],
    distributed_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply the cheaper `single_task_fn` to groups within `limit` and `distributed_fn` to the rest."""
    small_groups, large_groups = split_by_group_size(df, keys, limit)
    result = single_task_fn(small_groups)
    return (
        result
        if large_groups is None
        else result.unionByName(distributed_fn(large_groups))
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], Iterator[pa.Table]],
    schema: StructType,
    order: Sequence[str] = (),
    together: bool = False,
) -> DataFrame:
    """Apply `func` to bounded-size groups like `applyInArrow`, but with many whole groups per call.

    `func` receives the rows, sorted by `keys` and `order`, and each row's 0-based group ID.
    Batching groups avoids thousands of tiny NumPy calls per task. Set `together` to skip the
    shuffle when each group is already co-located in one partition.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, group_ids in _align_batches_to_groups(batches, keys):
            for result in func(table, group_ids):
                yield from result.to_batches()

    df = df if together else df.repartition(*keys)
    return df.sortWithinPartitions(*keys, *order).mapInArrow(process_partition, schema)


def build_output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], extra_ddl: str
) -> StructType:
    """Build a schema from the `passthrough_cols` of `df`, followed by the columns in `extra_ddl`."""
    return StructType(
        [df.schema[name] for name in passthrough_cols]
        + StructType.fromDDL(extra_ddl).fields
    )


def with_cumulative_weight(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add `before`, the summed `weight` of a group's preceding rows, and `total`, the group's sum.

    A window over `keys` would sort each group in one task. Instead, groups are range-partitioned
    and only the per-range totals are combined. `order` must be unique within a group.
    """
    partitioned = df.repartitionByRange(*keys, order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = checkpoint(partitioned)
    group_window = Window.partitionBy(*keys)
    range_totals = partitioned.groupBy(*keys, "range").agg(
        F.sum("weight").alias("weight")
    )
    range_totals = range_totals.select(
        *keys,
        "range",
        (F.sum("weight").over(group_window.orderBy("range")) - F.col("weight")).alias(
            "before"
        ),
        F.sum("weight").over(group_window).alias("total"),
    )
    running_sum = F.sum("weight").over(
        Window.partitionBy(*keys, "range").orderBy(order)
    )
    return (
        join_lookup(partitioned, range_totals, [*keys, "range"])
        .withColumn("before", F.col("before") + running_sum - F.col("weight"))
        .drop("range")
    )


def group_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *extra_aggs: Column,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Compute `n_rows`, any `extra_aggs` and the exact median of the non-null `value` per group.

    Spark's median holds a group's values in one task, so larger groups use distributed ranking.
    """
    aggregates = [*extra_aggs, F.expr("count(*) AS n_rows")]

    def compute_builtin_median(small_groups: DataFrame) -> DataFrame:
        return small_groups.groupBy(*keys).agg(
            *aggregates, F.median(value).alias(value)
        )

    def compute_distributed_median(large_groups: DataFrame) -> DataFrame:
        value_counts = (
            large_groups.dropna(subset=value)
            .groupBy(*keys, value)
            .agg(F.expr("count(*) AS weight"))
        )
        middle_values = with_cumulative_weight(value_counts, keys, value).filter(
            "before <= total div 2 AND before + weight > (total - 1) div 2"
        )
        medians = middle_values.groupBy(*keys).agg(F.avg(value).alias(value))
        return join_lookup(large_groups.groupBy(*keys).agg(*aggregates), medians, keys)

    return dispatch_by_group_size(
        checkpoint(df),
        keys,
        task_rows,
        compute_builtin_median,
        compute_distributed_median,
    )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rechunk sorted batches so that no group spans a batch boundary."""
    buffer = []
    n_buffered = 0
    flush_threshold = CHUNK_ROWS
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= flush_threshold:
            table, group_ids = _concat_with_group_ids(buffer, keys)
            split_index = int(np.searchsorted(group_ids, group_ids[-1]))
            if split_index:
                yield table.slice(0, split_index), group_ids[:split_index]
            buffer = table.slice(split_index).to_batches()
            n_buffered = n_buffered - split_index
            flush_threshold = max(CHUNK_ROWS, 2 * n_buffered)
    if n_buffered:
        yield _concat_with_group_ids(buffer, keys)


def _concat_with_group_ids(
    batches: list[pa.RecordBatch], keys: Sequence[str]
) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    is_boundary = np.zeros(table.num_rows, bool)
    for key in keys:
        codes = (
            table[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        )
        is_boundary[1:] |= codes[1:] != codes[:-1]
    return table, np.cumsum(is_boundary)
