"""Ingest fetched pages and archived files into typed rows.

The `only` parameter restricts a step to the given league-days. None processes all of them.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from slatewright.functions.scoring import fantasy_points
from slatewright.functions.spans import expand_spans
from slatewright.operators import archive, box_pages, pages, projection_pages, schedule
from slatewright.season import (
    ALL_DAYS,
    ARCHIVE_END,
    ARCHIVE_START,
    RATING_LOOKBACK_DAYS,
    RUN_DATE,
    Days,
)
from slatewright.session import checkpoint, run_concurrently
from slatewright.sources.inputs import Inputs
from slatewright.sources.tables import PartitionedTable
from slatewright.sources.warehouse import Warehouse


def html_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every fetched page into ordered tables, rows and cleaned cell text."""
    return pages.extract_table_cells(Inputs(spark, data_dir).read("raw_pages"))


def schedule_extract(
    spark: SparkSession,
    data_dir: str,
    days: Days | date = ALL_DAYS,
    strict: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Extract the games on the latest scoreboards, with team codes and scores.

    Unreadable pages and games with an unknown city are quarantined. With `strict` they also fail
    the job, except for pages with no tables, which are expected on days without games.
    """
    games = checkpoint(read_validated_schedule(Inputs(spark, data_dir), days))
    rejects = schedule.get_rejected_games(games)
    Warehouse(spark, warehouse).reject(
        "games", rejects, days, strict, tolerated=[pages.NO_TABLE]
    )
    return schedule.get_valid_games(games)


def game_count(
    spark: SparkSession, data_dir: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Count the games on each league-day's scoreboards, including days without games."""
    fetches = Inputs(spark, data_dir).read("raw_pages")
    return schedule.count_games(
        pages.parse_latest_pages(fetches, "scoreboard", pages.with_tables, days)
    )


def team_game_history(
    spark: SparkSession,
    data_dir: str,
    day: date = RUN_DATE,
    lookback: int = RATING_LOOKBACK_DAYS,
    warehouse: str | None = None,
) -> DataFrame:
    """Return offense-versus-defense rows from the scoreboards of the `lookback` days ending on `day`."""
    inputs = Inputs(spark, data_dir)
    days = Days(day - timedelta(lookback - 1), day)
    fetches = inputs.read("raw_pages", days)
    scoreboards = pages.parse_latest_pages(
        fetches, "scoreboard", schedule.parse_scoreboards
    )
    games = checkpoint(schedule.read_schedule(scoreboards, inputs.read("teams")))
    Warehouse(spark, warehouse).reject(
        "games", schedule.get_rejected_games(games), days
    )
    return schedule.unpivot_games(schedule.get_valid_games(games))


def box_page_fetch_list(
    spark: SparkSession, data_dir: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Return the scheduled games whose box page still needs to be fetched."""
    inputs = Inputs(spark, data_dir)
    games = schedule.get_valid_games(read_validated_schedule(inputs, days))
    return schedule.find_unfetched_games(games, inputs.read("raw_pages", days))


def box_score_extract(
    spark: SparkSession,
    data_dir: str,
    days: Days | date = ALL_DAYS,
    keep_spans: bool = False,
) -> DataFrame:
    """Extract the player rows of the latest box pages as text, marked played, inactive or rejected.

    `headers` and `cells` hold one string per column, or null if expanding the spans would produce
    millions of values. With `keep_spans` they hold the unexpanded `texts` and `spans` instead,
    which can represent any row.
    """
    fetches = Inputs(spark, data_dir).read("raw_pages")
    latest_pages = pages.parse_latest_pages(
        fetches, "box", box_pages.parse_box_pages, days
    )
    rows = box_pages.read_box_rows(latest_pages).filter("row_idx IS NOT NULL")
    id_columns = ("page_id", "loc", "row_idx", "league_id", "game_date", "player_name")
    cell_exprs = (
        column if keep_spans else f"{expand_spans(column)} AS {column}"
        for column in ("headers", "cells")
    )
    return rows.selectExpr(*id_columns, *cell_exprs, "status")


def projection_extract(
    spark: SparkSession, data_dir: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Extract the player rows of the latest projection pages as text, with any rejection reason."""
    rows = read_validated_projections(Inputs(spark, data_dir), days)
    return rows.filter("row_idx IS NOT NULL").drop("lines")


def box_page_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players whose FP changed between the first and the latest fetch of a box page."""
    return box_pages.corrections(
        pages.filter_successful_fetches(
            Inputs(spark, data_dir).read("raw_pages"), "box"
        )
    )


def ingest_box_scores(
    spark: SparkSession,
    data_dir: str,
    days: Days | date = ALL_DAYS,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the scored player lines of all scheduled games, overwriting the given days.

    Invalid rows, unreadable pages and games without a box page are quarantined.
    """
    store = Warehouse(spark, warehouse)
    load_box_scores(Inputs(spark, data_dir), store, days)
    return store.table("page_box_scores").read(days).drop("home", "other_stats")


def ingest_projections(
    spark: SparkSession,
    data_dir: str,
    days: Days | date = ALL_DAYS,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the typed rows of the latest projection pages, overwriting the given days.

    Incomplete rows and unreadable pages are quarantined.
    """
    store = Warehouse(spark, warehouse)
    load_projections(Inputs(spark, data_dir), store, days)
    return store.table("page_projections").read(days)


def dated_range_scan(
    spark: SparkSession,
    data_dir: str,
    days: Days | date = Days(ARCHIVE_START, ARCHIVE_END),
    warehouse: str | None = None,
) -> DataFrame:
    """Read the lines of the archived daily CSV files in a date range. Corrupt files are quarantined."""
    store = Warehouse(spark, warehouse)
    return _load_archived_lines(Inputs(spark, data_dir), store, Days.of(days))


def box_history_union(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Union the CSV archive and the box scores into one scored table, without deduplicating."""
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    archived_lines = _load_archived_lines(inputs, store, ALL_DAYS).selectExpr(
        "*", "'file' AS origin"
    )
    stored_lines = inputs.read("box_scores").selectExpr("*", "'stored' AS origin")
    history = store.table("box_history")
    history.replace_days(
        archived_lines.unionByName(stored_lines, allowMissingColumns=True).withColumn(
            "fp", fantasy_points()
        )
    )
    return history.read()


def read_validated_schedule(
    inputs: Inputs, days: Days | date, only: DataFrame | None = None
) -> DataFrame:
    """Read all games on the given days' latest scoreboards, flagging invalid ones in `problem`."""
    fetches = inputs.read("raw_pages")
    scoreboards = pages.parse_latest_pages(
        fetches, "scoreboard", schedule.parse_scoreboards, days, only
    )
    return schedule.read_schedule(scoreboards, inputs.read("teams"))


def read_validated_projections(
    inputs: Inputs, days: Days | date, only: DataFrame | None = None
) -> DataFrame:
    """Read all rows on the given days' latest projection pages, flagging invalid ones in `problem`."""
    fetches = inputs.read("raw_pages")
    parse = projection_pages.parse_projection_pages
    latest_pages = pages.parse_latest_pages(fetches, "projections", parse, days, only)
    return projection_pages.read_projection_rows(latest_pages)


def build_box_score_batch(
    inputs: Inputs, days: Days | date, only: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the scored lines and rejected records for the given days' games."""
    games = checkpoint(read_validated_schedule(inputs, days, only))
    return score_games(games, read_latest_box_pages(inputs, days, only))


def read_latest_box_pages(
    inputs: Inputs, days: Days | date, only: DataFrame | None
) -> DataFrame:
    fetches = pages.filter_successful_fetches(inputs.read("raw_pages"), "box")
    return box_pages.latest_per_game(
        pages.parsed(fetches, box_pages.parse_box_pages, days, only)
    )


def score_games(
    games: DataFrame, parsed_pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the scored lines and rejected records for a validated schedule. `games` is read twice."""
    rows = box_pages.read_game_rows(schedule.get_valid_games(games), parsed_pages)
    rows = checkpoint(box_pages.score_rows(rows))
    rejects = box_pages.rejected_lines(rows).union(schedule.get_rejected_games(games))
    return box_pages.played(rows), rejects


def build_projection_batch(
    inputs: Inputs, days: Days | date, only: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the typed projections and rejected records for the given days. Pages are parsed once."""
    rows = checkpoint(read_validated_projections(inputs, days, only))
    return projection_pages.cast_projections(
        rows
    ), projection_pages.get_rejected_projections(rows)


def load_box_scores(inputs: Inputs, store: Warehouse, days: Days | date) -> None:
    lines, rejects = build_box_score_batch(inputs, days)
    run_concurrently(
        inputs.spark,
        lambda: store.table("page_box_scores").replace_days(lines, days),
        lambda: store.reject("box_scores", rejects, days),
    )


def load_projections(
    inputs: Inputs, store: Warehouse, days: Days | date, only: DataFrame | None = None
) -> None:
    projections, rejects = build_projection_batch(inputs, days, only)
    run_concurrently(
        inputs.spark,
        lambda: overwrite_days(
            store.table("page_projections"), projections, days, only
        ),
        lambda: overwrite_days(store.quarantine("projections"), rejects, days, only),
    )


def overwrite_days(
    table: PartitionedTable, df: DataFrame, days: Days | date, only: DataFrame | None
) -> None:
    """Overwrite the given days, or just the league-days in `only`, with `df`."""
    if only is None:
        table.replace_days(df, days)
    else:
        table.replace_groups(df, only)


def _load_archived_lines(inputs: Inputs, store: Warehouse, days: Days) -> DataFrame:
    files = checkpoint(archive.read_files(inputs.stat_files(days), days))
    store.reject("stat_files", archive.corrupt_files(files), days)
    return archive.archived_lines(files).drop("line_idx")
