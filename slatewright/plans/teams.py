"""Team offensive and defensive ratings, adjusted for opponent strength."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.operators import game_log, ratings, stat_lines
from slatewright.operators.features import with_prior_ratings
from slatewright.operators.groups import (
    dispatch_by_group_size,
    repartition_by_row_count,
)
from slatewright.operators.ratings import (
    FANTASY_ROUNDS,
    POINT_RESIDUAL_TOLERANCE,
    POINT_ROUNDS,
)
from slatewright.plans import views
from slatewright.rules import POSITIONS
from slatewright.season import ALL_DAYS, RATING_LOOKBACK_DAYS, SEASON_START, Days
from slatewright.session import checkpoint
from slatewright.sources.inputs import Inputs
from slatewright.sources.warehouse import Warehouse

LEAGUE_KEYS = ("league_id",)
WINDOW_KEYS = ("league_id", "as_of")
# A league is rated in a single task if its windows contain at most this many games in total.
LEAGUE_ROWS = 100_000


def team_means(
    spark: SparkSession, data_dir: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Compute each team's unadjusted points scored and allowed per game."""
    games = game_log.get_latest_results(
        Inputs(spark, data_dir).read("team_games", days)
    )
    return ratings.compute_team_means(games, LEAGUE_KEYS)


def adjusted_ratings(
    spark: SparkSession,
    data_dir: str,
    days: Days | date = ALL_DAYS,
    lookback: int = RATING_LOOKBACK_DAYS,
    season_start: date = SEASON_START,
    rounds: int = POINT_ROUNDS,
) -> DataFrame:
    """Compute team ratings as of each day, using that day and the previous `lookback` days."""
    date_range = ratings.get_window_date_range(days, lookback, season_start)
    games = game_log.get_latest_results(
        Inputs(spark, data_dir).read("team_games", date_range)
    )
    return compute_point_ratings(games, days, lookback, rounds).select(
        *WINDOW_KEYS, "team", "ortg", "drtg"
    )


def fantasy_defense(
    spark: SparkSession,
    data_dir: str,
    days: Days | date = ALL_DAYS,
    lookback: int = RATING_LOOKBACK_DAYS,
    season_start: date = SEASON_START,
    warehouse: str | None = None,
) -> DataFrame:
    """Write each defense's adjusted fantasy points allowed as of each day, overwriting those days."""
    inputs = Inputs(spark, data_dir)
    date_range = ratings.get_window_date_range(days, lookback, season_start)
    games = game_log.get_latest_results(inputs.read("team_games", date_range))
    table = Warehouse(spark, warehouse).table("fantasy_defense")
    table.replace_days(
        compute_fantasy_ratings(
            games, inputs.read("box_scores", date_range), days, lookback
        ),
        days,
    )
    return table.read(days)


def season_ratings(
    spark: SparkSession, data_dir: str, season_start: date = SEASON_START
) -> DataFrame:
    """Compute full-season team ratings, iterating the adjustment until it converges."""
    converged = ratings.compute_converged_ratings(
        _load_season_games(spark, data_dir, season_start), LEAGUE_KEYS
    )
    return converged.select(*LEAGUE_KEYS, "team", "ortg", "drtg")


def rating_residual(
    spark: SparkSession,
    data_dir: str,
    season_start: date = SEASON_START,
    rounds: int = POINT_ROUNDS,
) -> DataFrame:
    """Trace the convergence of each league's season ratings across adjustment rounds."""
    return ratings.trace_convergence(
        _load_season_games(spark, data_dir, season_start), LEAGUE_KEYS, rounds
    )


def schedule_components(
    spark: SparkSession, data_dir: str, season_start: date = SEASON_START
) -> DataFrame:
    """Find the schedule's connected components. Ratings are only comparable within a component."""
    return ratings.find_connected_components(
        _load_season_games(spark, data_dir, season_start), LEAGUE_KEYS
    )


def position_fantasy_defense(
    spark: SparkSession, data_dir: str, season_start: date = SEASON_START
) -> DataFrame:
    """Compute each defense's adjusted fantasy points allowed per position over the season."""
    inputs = Inputs(spark, data_dir)
    keys = [*LEAGUE_KEYS, "pos"]
    lines = stat_lines.deduplicate_lines(inputs.read("box_scores", Days(season_start)))
    games = (
        views.with_position(inputs, lines)
        .filter(F.col("pos").isin(*POSITIONS))
        .groupBy(
            *keys, "game_date", F.expr("team AS offense"), F.expr("opp AS defense")
        )
        .agg(F.expr("sum(fp_tenths) / 10 AS score"))
    )
    ratings_df = ratings.compute_adjusted_ratings(
        checkpoint(games), keys, FANTASY_ROUNDS
    ).filter("n_against > 0")
    return ratings_df.selectExpr(
        *keys, "team AS defense", "n_against AS n_games", "drtg"
    )


def rating_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    lookback: int = RATING_LOOKBACK_DAYS,
    season_start: date = SEASON_START,
) -> DataFrame:
    """Compute per-league MAE of score forecasts from prior-day ratings and unadjusted means."""
    games = _load_season_games(spark, data_dir, season_start)
    return _compute_forecast_errors(
        _join_prior_ratings(
            games, compute_point_ratings(games, ALL_DAYS, lookback), LEAGUE_KEYS
        ),
        LEAGUE_KEYS,
    )


def lookback_sweep(
    spark: SparkSession,
    data_dir: str,
    lookbacks: Sequence[int] = (7, RATING_LOOKBACK_DAYS, 30),
    season_start: date = SEASON_START,
) -> DataFrame:
    """Run `rating_forecast_backtest` for several lookbacks at once, to choose one per league.

    All lookbacks are evaluated on the same games: those with a forecast for every lookback.
    """
    games = _load_season_games(spark, data_dir, season_start)
    lookbacks = sorted(set(lookbacks))
    games = games.withColumn("lookback", F.explode(F.lit(lookbacks)))
    windows = ratings.explode_daily_windows(games, lookback=F.col("lookback"))
    ratings_df = ratings.compute_adjusted_ratings(
        windows, [*WINDOW_KEYS, "lookback"], POINT_ROUNDS, POINT_RESIDUAL_TOLERANCE
    )
    keys = [*LEAGUE_KEYS, "lookback"]
    n_forecasts_expr = (
        f"count(*) OVER (PARTITION BY {', '.join(game_log.ENTRY_KEYS)}) AS n_forecasts"
    )
    forecasts = _join_prior_ratings(games, ratings_df, keys).selectExpr(
        "*", n_forecasts_expr
    )
    return _compute_forecast_errors(
        forecasts.filter(f"n_forecasts = {len(lookbacks)}"), keys
    )


def compute_point_ratings(
    games: DataFrame,
    as_of: Days | date,
    lookback: int = RATING_LOOKBACK_DAYS,
    rounds: int = POINT_ROUNDS,
    target_windows: DataFrame | None = None,
) -> DataFrame:
    """Compute daily point ratings from the scored `games` covering the lookback windows.

    If given, `target_windows` restricts the windows to its league and `as_of` pairs.
    """
    return _compute_window_ratings(
        games, as_of, lookback, target_windows, rounds, POINT_RESIDUAL_TOLERANCE
    )


def compute_fantasy_ratings(
    games: DataFrame,
    box_scores: DataFrame,
    as_of: Days | date,
    lookback: int = RATING_LOOKBACK_DAYS,
    target_windows: DataFrame | None = None,
) -> DataFrame:
    """Compute daily fantasy-point `drtg` per `defense` from rows covering the lookback windows."""
    lines = stat_lines.deduplicate_lines(box_scores, *stat_lines.TEAM_DAY_KEYS, "pts")
    fantasy_games = stat_lines.fantasy_games(games, lines)
    ratings_df = _compute_window_ratings(
        fantasy_games, as_of, lookback, target_windows, FANTASY_ROUNDS
    ).filter("n_against > 0")
    return ratings_df.selectExpr(*WINDOW_KEYS, "team AS defense", "drtg")


def _compute_window_ratings(
    games: DataFrame,
    as_of: Days | date,
    lookback: int,
    target_windows: DataFrame | None,
    rounds: int,
    tolerance: float = 0.0,
) -> DataFrame:
    """Compute adjusted ratings for each daily window.

    Small leagues are partitioned by league, so their games are shuffled once, not once per window.
    """

    def rate_windows(games_df: DataFrame, colocated: bool = False) -> DataFrame:
        windows = ratings.explode_daily_windows(games_df, as_of, lookback)
        windows = (
            windows
            if target_windows is None
            else windows.join(target_windows, list(WINDOW_KEYS), "left_semi")
        )
        return ratings.compute_adjusted_ratings(
            windows, WINDOW_KEYS, rounds, tolerance, together=colocated
        )

    def rate_small_leagues(small_league_games: DataFrame) -> DataFrame:
        return rate_windows(
            repartition_by_row_count(
                small_league_games, LEAGUE_KEYS, games.count() * n_windows
            ),
            colocated=True,
        )

    games, n_windows = checkpoint(games), max(lookback, 0) + 1
    if target_windows is not None:
        return rate_windows(games)
    return dispatch_by_group_size(
        games, LEAGUE_KEYS, LEAGUE_ROWS // n_windows, rate_small_leagues, rate_windows
    )


def _load_season_games(
    spark: SparkSession, data_dir: str, season_start: date
) -> DataFrame:
    team_games = Inputs(spark, data_dir).read("team_games", Days(season_start))
    return checkpoint(game_log.get_latest_results(team_games))


def _join_prior_ratings(
    games: DataFrame, ratings_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join prior-day ratings and means to games, dropping games where either team is unrated."""
    ratings_df = checkpoint(ratings_df)
    games = with_prior_ratings(
        games, ratings_df, "offense", "ortg", "mean_scored", keys=keys
    )
    games = with_prior_ratings(
        games, ratings_df, "defense", "drtg", "mean_allowed", keys=keys
    )
    return games.dropna(subset=["ortg", "drtg"])


def _compute_forecast_errors(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return forecasts.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("avg(abs(score - (ortg + drtg) / 2)) AS mae_adjusted"),
        F.expr("avg(abs(score - (mean_scored + mean_allowed) / 2)) AS mae_plain"),
    )
