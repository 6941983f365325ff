"""Sync stored tables with retroactively corrected input files, and report the differences."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from slatewright.operators import changes
from slatewright.operators.game_log import LEAGUE_DAY_KEYS
from slatewright.plans.mirrors import BOX_SCORES, GAME_LOG, PROJECTIONS, TableSyncSpec
from slatewright.session import materialize_as_parquet, run_concurrently
from slatewright.sources.inputs import Inputs
from slatewright.sources.warehouse import Warehouse

# The column summed as each table's control total, which indicates the size of a correction.
CONTROL_TOTAL_COLUMNS = {BOX_SCORES: "pts", GAME_LOG: "score", PROJECTIONS: "salary"}


def corrected_files_sync(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Sync the stored box scores, game log and projections with their input files.

    Rows removed from the input are deleted, and any log entries they had superseded are restored.
    For each `source`, league and day, returns the stored row count and control total (points,
    score or salary) before and after this run, and whether any column `changed`.
    """
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    old_summary = materialize_as_parquet(_summarize_stored_tables(store))
    sync_all_tables(inputs, store)
    return _compare_summaries(
        old_summary, _summarize_stored_tables(store), "old", "new"
    )


def store_drift(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report league-days whose stored rows differ from a full load of the input, without writing.

    Scans every row instead of relying on the file ledger. Before a sync, this previews its changes.
    After one, it detects input files modified with no change in size or mtime, and lost table files.
    """
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    summaries = (
        _summarize_table(
            spec, spec.fresh_digests(inputs, store, CONTROL_TOTAL_COLUMNS[spec])
        )
        for spec in CONTROL_TOTAL_COLUMNS
    )
    expected = reduce(DataFrame.union, summaries)
    comparison = _compare_summaries(
        _summarize_stored_tables(store), expected, "stored", "input"
    )
    return comparison.filter("changed").drop("changed")


def store_repair(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Repair the league-days `store_drift` would report, and return their old and new summaries.

    Unlike a sync, this scans every row, so it also catches input files modified with no change in
    size or mtime, and lost or duplicated table files. Only the league buckets that differ are
    rewritten. Lost page rows are not in the input, so their pages must be reloaded to recover them.
    """
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    old_summary = materialize_as_parquet(_summarize_stored_tables(store))
    _for_each_table(TableSyncSpec.repair, inputs, store)
    comparison = _compare_summaries(
        old_summary, _summarize_stored_tables(store), "old", "new"
    )
    return comparison.filter("changed").drop("changed")


def sync_all_tables(inputs: Inputs, store: Warehouse) -> None:
    """Sync all tables without building the report, which needs two full scans of each table."""
    _for_each_table(TableSyncSpec.follow_files, inputs, store)


def _for_each_table(
    step: Callable[[TableSyncSpec, Inputs, Warehouse], object],
    inputs: Inputs,
    store: Warehouse,
) -> None:
    """Run `step` on the three tables concurrently.

    A missing input table fails the run before any write, as a wrong path is more likely than the
    loss of all its files.
    """
    for spec in CONTROL_TOTAL_COLUMNS:
        inputs.read(spec.source)
    run_concurrently(
        inputs.spark,
        *(partial(step, spec, inputs, store) for spec in CONTROL_TOTAL_COLUMNS),
    )


def _summarize_stored_tables(store: Warehouse) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            _summarize_table(spec, store.table(spec.table).read())
            for spec in CONTROL_TOTAL_COLUMNS
        ),
    )


def _summarize_table(spec: TableSyncSpec, df: DataFrame) -> DataFrame:
    summary = changes.compute_group_checksums(
        df, LEAGUE_DAY_KEYS, f"sum({CONTROL_TOTAL_COLUMNS[spec]}) AS total"
    )
    metrics_expr = "struct(n_rows, total, checksum) AS figures"
    return summary.selectExpr(
        f"'{spec.source}' AS source", *LEAGUE_DAY_KEYS, metrics_expr
    )


def _compare_summaries(left: DataFrame, right: DataFrame, *prefixes: str) -> DataFrame:
    join_keys = ["source", *LEAGUE_DAY_KEYS]
    left, right = (
        df.withColumnRenamed("figures", prefix)
        for df, prefix in zip((left, right), prefixes)
    )
    return left.join(right, join_keys, "full").selectExpr(
        *join_keys,
        *(f"nvl({prefix}.n_rows, 0) AS {prefix}_rows" for prefix in prefixes),
        *(f"nvl({prefix}.total, 0) AS {prefix}_total" for prefix in prefixes),
        "{} IS DISTINCT FROM {} AS changed".format(*prefixes),
    )
