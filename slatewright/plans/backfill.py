"""Backfill box scores over a long date range in resumable batches."""

from __future__ import annotations

import logging
from datetime import date
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.operators.game_log import LEAGUE_DAY_KEYS
from slatewright.operators.schedule import get_valid_games
from slatewright.operators.stat_lines import with_fp_tenths
from slatewright.plans.ingest import read_validated_schedule, load_box_scores
from slatewright.season import ALL_DAYS, Days
from slatewright.sources.inputs import Inputs
from slatewright.sources.warehouse import Warehouse

# At most this many days need reprocessing after an interruption.
DAYS_PER_STEP = 14

log = logging.getLogger(__name__)


def resumable_box_backfill(
    spark: SparkSession,
    data_dir: str,
    days: Days | date = ALL_DAYS,
    days_per_step: int = DAYS_PER_STEP,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the fetched days not yet marked finished, and report the load status per league-day."""
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    load_unfinished_days(inputs, store, days, days_per_step)
    return _build_report(inputs, store, days)


def load_unfinished_days(
    inputs: Inputs,
    store: Warehouse,
    days: Days | date,
    days_per_step: int = DAYS_PER_STEP,
) -> None:
    """Load the unfinished days in batches.

    A day is marked finished only after its rows are written, so a restart retries the rest. A failed
    batch is bisected to isolate the failing days. All other days are loaded before the error is raised.
    """
    progress = store.progress("box_backfill")
    fetched_days = (
        inputs.read("raw_pages", days).select("game_date").distinct().collect()
    )
    batches = _batch_unfinished_days(
        sorted(row.game_date for row in fetched_days),
        progress.finished(),
        days_per_step,
    )
    failures = {}
    while batches:
        batch = batches.pop(0)
        try:
            load_box_scores(inputs, store, Days(batch[0], batch[-1]))
        except (PySparkException, Py4JJavaError) as exc:
            log.warning("Loading %s to %s failed: %s", batch[0], batch[-1], exc)
            if len(batch) == 1:
                failures[str(batch[0])] = exc
            else:
                batches[:0] = batch[: len(batch) // 2], batch[len(batch) // 2 :]
        else:
            for day in batch:
                progress.mark(str(day))
    if failures:
        cause = next(iter(failures.values()))
        raise RuntimeError(
            f"These days are still unfinished: {', '.join(failures)}"
        ) from cause


def _batch_unfinished_days(
    days: list[date], finished_days: set[str], size: int
) -> list[list[date]]:
    """Split the unfinished days into batches of at most `size` that never span a finished day."""
    runs = [
        list(run)
        for is_finished, run in groupby(days, lambda day: str(day) in finished_days)
        if not is_finished
    ]
    return [
        run[start : start + size] for run in runs for start in range(0, len(run), size)
    ]


def _build_report(inputs: Inputs, store: Warehouse, days: Days | date) -> DataFrame:
    scheduled_counts = (
        get_valid_games(read_validated_schedule(inputs, days))
        .groupBy(*LEAGUE_DAY_KEYS)
        .agg(F.expr("count(DISTINCT home, away) AS n_games"))
    )
    loaded_totals = (
        with_fp_tenths(store.table("page_box_scores").read(days))
        .groupBy(*LEAGUE_DAY_KEYS)
        .agg(
            F.expr("count(DISTINCT home, if(loc = 'Home', opp, team)) AS n_loaded"),
            F.expr("count(*) AS n_rows"),
            F.expr("sum(fp_tenths) / 10 AS total_fp"),
        )
    )
    return (
        inputs.read("raw_pages", days)
        .select(*LEAGUE_DAY_KEYS)
        .distinct()
        .join(scheduled_counts, list(LEAGUE_DAY_KEYS), "left")
        .join(loaded_totals, list(LEAGUE_DAY_KEYS), "left")
        .fillna(0)
        .selectExpr(
            "*",
            """CASE WHEN n_games = 0 THEN 'no_games' WHEN n_loaded = n_games THEN 'complete'
                    ELSE 'incomplete' END AS status""",
        )
    )
