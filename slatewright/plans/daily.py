"""Restartable end-to-end pipeline for one contest day."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slatewright.operators import features, identity, roster
from slatewright.plans.ingest import load_projections
from slatewright.plans.lineups import pick_page_lineups
from slatewright.plans.mirrors import BOX_SCORES, GAME_LOG
from slatewright.plans.modeling import CONTEXT
from slatewright.plans.page_upkeep import (
    PROJECTION_PAGES,
    RESULT_PAGES,
    load_changed_pages,
)
from slatewright.plans.teams import compute_fantasy_ratings, compute_point_ratings
from slatewright.plans.upkeep import (
    SCORED_LINE,
    publish_roster,
    top_up_game_log,
    upsert_box_scores,
)
from slatewright.plans.views import POOL_COLUMNS
from slatewright.rules import PORTFOLIO_SIZE
from slatewright.season import (
    ALL_DAYS,
    RATING_LOOKBACK_DAYS,
    RUN_DATE,
    SEASON_START,
    Days,
)
from slatewright.session import run_concurrently
from slatewright.sources.inputs import Inputs
from slatewright.sources.warehouse import Warehouse

PICK_KEYS = ("page_id", "round_no", "row_idx")


def daily_run(
    spark: SparkSession,
    data_dir: str,
    day: date = RUN_DATE,
    result_days: Days = ALL_DAYS,
    n_lineups: int = PORTFOLIO_SIZE,
    season_start: date = SEASON_START,
    warehouse: str | None = None,
) -> DataFrame:
    """Load results, update the game log, select the day's lineups and attach their features.

    Box pages for `result_days` are upserted first. Stages exchange data through warehouse tables,
    and independent stages run concurrently. A restart skips completed stages. Rerunning after a
    completed run executes every stage, but parses only the league-days with changed pages and the
    leagues with changed teams.
    """
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    previous_day = day - timedelta(1)
    window = Days.window(previous_day, RATING_LOOKBACK_DAYS, season_start)
    run_once = store.open_attempt(f"daily_run/{day}", last_step="features").once
    ingest = partial(load_changed_pages, inputs, store)

    def load_game_log() -> None:
        """Update the game log. A day removed from it may need reloading from an unchanged scoreboard."""
        game_log_files = inputs.files("team_games").narrowed(
            str(window), lambda df: df.filter(window.holds())
        )
        if not ingest(
            "game_log", top_up_game_log, window, ["scoreboard"], game_log_files
        ):
            GAME_LOG.follow_files(inputs, store)

    def load_box_scores() -> None:
        if not ingest("box_scores", upsert_box_scores, result_days, RESULT_PAGES):
            BOX_SCORES.follow_files(inputs, store)

    def run_lineup_stages() -> None:
        ingest_projections = partial(
            ingest, "page_projections", load_projections, day, PROJECTION_PAGES
        )
        run_once("projections", ingest_projections)
        run_once("lineups", lambda: pick_page_lineups(store, day, n_lineups))

    def run_game_stages() -> None:
        run_once("game_log", load_game_log)
        run_once("ratings", lambda: _store_ratings(store, window))

    run_concurrently(
        spark,
        lambda: run_once("box_scores", load_box_scores),
        run_game_stages,
        run_lineup_stages,
    )
    run_concurrently(
        spark,
        lambda: run_once("roster", lambda: _store_roster(inputs, store, day)),
        lambda: run_once(
            "fantasy_defense", lambda: _store_fantasy_defense(store, window)
        ),
    )
    run_once("features", lambda: _store_features(inputs, store, day))
    lineup_features = store.table("page_features").read(day)
    return lineup_features.select(
        *PICK_KEYS,
        "slate_id",
        "player_name",
        *POOL_COLUMNS,
        "team",
        "opp",
        "loc",
        *CONTEXT,
    )


def _read_scored_games(store: Warehouse, window: Days) -> DataFrame:
    return store.table("game_log").read(window).filter("score IS NOT NULL")


def _store_ratings(store: Warehouse, window: Days) -> None:
    ratings = compute_point_ratings(_read_scored_games(store, window), window.last)
    store.table("ratings").replace_days(ratings, window.last)


def _store_fantasy_defense(store: Warehouse, window: Days) -> None:
    box_scores = store.table("box_scores").read(window).select(*SCORED_LINE)
    ratings = compute_fantasy_ratings(
        _read_scored_games(store, window), box_scores, window.last
    )
    store.table("fantasy_defense").replace_days(ratings, window.last)


def _store_roster(inputs: Inputs, store: Warehouse, day: date) -> None:
    publish_roster(
        inputs, store, store.table("box_scores").read(roster.roster_window(day)), day
    )


def _store_features(inputs: Inputs, store: Warehouse, day: date) -> None:
    projections = store.table("page_projections").read(day)
    aliases = inputs.read("team_aliases")
    previous_day = day - timedelta(1)
    ratings = store.table("ratings").read(previous_day)
    defense = store.table("fantasy_defense").read(previous_day)
    pool = identity.with_name_key(projections, inputs.read("name_aliases"))
    pool = identity.recode_teams(pool, aliases, "team", "opp")
    pool = roster.orient_to_player_team(
        roster.with_team_from_roster(pool, store.snapshot("roster").read(str(day)))
    )
    matchups = features.matchups(projections, aliases, slate="page_id")
    pool = features.with_features(pool, matchups, ratings, defense)
    picks = store.table("page_lineups").read(day).select(*PICK_KEYS)
    store.table("page_features").replace_days(
        picks.join(pool, ["page_id", "row_idx"]), day
    )
