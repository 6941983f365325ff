"""Change detection using a row count and a checksum per group.

Both are sums, so they are order-independent and additive over disjoint sets of rows. Only one
narrow row per group and task is shuffled. The probability of missing a change is one in 2^64.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def digest(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the column values, independent of the order of `columns`."""
    values = [F.col(name) for name in sorted(columns)]
    # xxhash64 skips nulls, so add null flags to detect a value moving to an adjacent null column.
    return F.xxhash64(*values, *(value.isNull() for value in values))


def hash_rows(df: DataFrame, keys: Sequence[str], *passthrough_cols: str) -> DataFrame:
    """Select `keys`, `passthrough_cols` and a `digest` of all non-key columns."""
    return df.select(
        *keys, *passthrough_cols, digest(set(df.columns) - set(keys)).alias("digest")
    )


def compute_group_checksums(
    df: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Compute `n_rows`, a `checksum` of the non-key columns and any `extra_aggs` per group.

    An existing `digest` column from `hash_rows` is reused.
    """
    row_hash = (
        F.col("digest")
        if "digest" in df.columns
        else digest(set(df.columns) - set(keys))
    )
    checksum = F.sum(row_hash.cast("decimal(38, 0)")).alias("checksum")
    return df.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"), checksum, *map(F.expr, extra_aggs)
    )


def negate_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.withColumns(
        {"n_rows": -F.col("n_rows"), "checksum": -F.col("checksum")}
    )


def find_nonzero_groups(
    summaries: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Sum signed summaries (see `negate_summaries`) and return the groups with nonzero totals."""
    aggregates = ("sum(n_rows) AS n_rows", "sum(checksum) AS checksum", *extra_aggs)
    return (
        summaries.groupBy(*keys)
        .agg(*map(F.expr, aggregates))
        .filter("n_rows != 0 OR checksum != 0")
    )


def find_changed_groups(
    new_df: DataFrame, old_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the groups that differ between two tables. `is_gone` flags those missing from `new_df`."""
    summaries = compute_group_checksums(new_df, keys).union(
        negate_summaries(compute_group_checksums(old_df, keys))
    )
    return find_nonzero_groups(summaries, keys, "max(n_rows) < 0 AS is_gone").select(
        *keys, "is_gone"
    )
