"""Point-in-time training data, with no leakage from after each contest day.

The other feature jobs filter by game date, so late-arriving results affect earlier days. Here each
day's rosters and ratings use only the data that had arrived by its cutoff. They are written once
and then *frozen*, meaning they are not recomputed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.operators import (
    arrivals,
    features,
    identity,
    ratings,
    roster,
    stat_lines,
)
from slatewright.operators.actuals import PLAYER_DAY
from slatewright.operators.groups import join_lookup, distinct_after_join
from slatewright.operators.ratings import (
    FANTASY_ROUNDS,
    POINT_RESIDUAL_TOLERANCE,
    POINT_ROUNDS,
)
from slatewright.plans import views
from slatewright.plans.modeling import CONTEXT
from slatewright.plans.teams import WINDOW_KEYS
from slatewright.plans.views import MATCHUP_COLUMNS, PROJECTION_KEYS
from slatewright.season import (
    ALL_DAYS,
    CUTOFF,
    RATING_LOOKBACK_DAYS,
    ROSTER_LOOKBACK_DAYS,
    SEASON_START,
    Days,
)
from slatewright.session import checkpoint, materialize_as_parquet, run_concurrently
from slatewright.sources.inputs import Inputs
from slatewright.sources.warehouse import Warehouse


def season_replay(
    spark: SparkSession,
    data_dir: str,
    days: Days | date = ALL_DAYS,
    cutoff: time = CUTOFF,
    season_start: date = SEASON_START,
    warehouse: str | None = None,
) -> DataFrame:
    """Return projections with teams and ratings as of each day's cutoff, and actual fantasy points.

    Late rows and corrections take effect at the first `cutoff` (UTC) after they arrive. Replaying
    day by day or all days at once gives the same rows. Each cutoff has its own warehouse directory.
    """
    inputs = Inputs(spark, data_dir)
    root = Warehouse(spark, warehouse).root
    store = Warehouse(
        spark, f"{root}/replay/{season_start}_{cutoff.isoformat().replace(':', '')}"
    )
    freeze_days(inputs, store, days, cutoff, season_start)
    training_df = read_frozen_features(
        inputs,
        store,
        days,
        "fp",
        per_player=lambda pool: views.with_actuals(inputs, pool, days),
    )
    return training_df.select(
        *PROJECTION_KEYS, "fp", "player_team", "team", "opp", *CONTEXT, "actual"
    )


def freeze_days(
    inputs: Inputs,
    store: Warehouse,
    days: Days | date,
    cutoff: time,
    season_start: date,
) -> None:
    """Write all leagues' rosters and ratings for the contest days that are not frozen yet.

    A day is marked as frozen after its tables are written, and only once its cutoff has passed.
    """
    now = datetime.now(UTC)
    progress = store.progress("frozen")
    rosters = store.table("daily_rosters")
    contest_days = rosters.partitions_of(inputs.read("projections", days))
    if not (
        pending_days := contest_days - set(map(date.fromisoformat, progress.finished()))
    ):
        return
    pending_range = Days(min(pending_days), max(pending_days))
    as_of_days = {day - timedelta(1) for day in pending_days}
    is_pending = F.col("contest_day").isin(*pending_days)

    def with_validity(
        df: DataFrame, arrival_column: str, lookback_days: int
    ) -> DataFrame:
        return arrivals.with_validity_range(
            df, arrival_column, cutoff, lookback_days, pending_range
        )

    def write_rosters() -> None:
        lines = views.keyed_lines(inputs, roster.roster_window(pending_range))
        as_of_rosters = arrivals.get_rosters_as_of(
            with_validity(lines, "loaded_at", ROSTER_LOOKBACK_DAYS)
        ).filter(is_pending)
        rosters.overwrite(
            as_of_rosters.withColumnRenamed("contest_day", "game_date"), pending_days
        )

    def write_ratings() -> None:
        window = ratings.get_window_date_range(
            pending_range.shifted(-1, -1), season_start=season_start
        )
        game_log = with_validity(
            inputs.read("team_games", window), "logged_at", RATING_LOOKBACK_DAYS + 1
        )
        games = arrivals.get_results_as_of(game_log).filter(is_pending)
        games = materialize_as_parquet(
            games.withColumn("as_of", F.date_sub("contest_day", 1))
        )
        box_scores = inputs.read("box_scores", window)
        lines = stat_lines.deduplicate_lines(
            box_scores, *stat_lines.TEAM_DAY_KEYS, "loaded_at"
        )
        lines = with_validity(lines, "loaded_at", RATING_LOOKBACK_DAYS + 1)
        run_concurrently(
            inputs.spark,
            lambda: store.table("ratings").overwrite(
                _compute_point_ratings(games), as_of_days
            ),
            lambda: store.table("fantasy_defense").overwrite(
                _compute_fantasy_ratings(games, lines), as_of_days
            ),
        )

    run_concurrently(inputs.spark, write_rosters, write_ratings)
    for day in pending_days:
        if datetime.combine(day, cutoff, UTC) <= now:
            progress.mark(str(day))


def read_frozen_features(
    inputs: Inputs,
    store: Warehouse,
    days: Days | date,
    *extra_columns: str,
    per_player: Callable[[DataFrame], DataFrame] = lambda pool: pool,
) -> DataFrame:
    """Return projections oriented to the player's team, with `extra_columns` and `CONTEXT` features.

    Reads only the aliases and the projections and stored features for `days`, not their history.
    `per_player` may add columns while the rows are still partitioned by player and day.
    """
    as_of_days = Days.of(days).shifted(-1, -1)
    aliases = inputs.read("team_aliases")
    projections = inputs.read("projections", days).select(
        *PROJECTION_KEYS, *MATCHUP_COLUMNS, *extra_columns
    )
    pool = identity.with_name_key(projections, inputs.read("name_aliases"))
    teams = (
        store.table("daily_rosters")
        .read(days)
        .selectExpr(*PLAYER_DAY, "team AS player_team")
    )
    pool = join_lookup(
        identity.recode_teams(pool, aliases, "team", "opp"), teams, PLAYER_DAY
    )
    pool = per_player(distinct_after_join(pool, PLAYER_DAY))
    pool = roster.orient_to_player_team(
        pool.fillna({"player_team": identity.UNKNOWN_POSITION})
    )
    matchups = features.matchups(inputs.read("projections", days), aliases)
    point_ratings, defense_ratings = (
        store.table(name).read(as_of_days) for name in ("ratings", "fantasy_defense")
    )
    return features.with_features(pool, matchups, point_ratings, defense_ratings)


def _compute_point_ratings(games: DataFrame) -> DataFrame:
    return ratings.compute_adjusted_ratings(
        games, WINDOW_KEYS, POINT_ROUNDS, POINT_RESIDUAL_TOLERANCE
    )


def _compute_fantasy_ratings(games: DataFrame, lines: DataFrame) -> DataFrame:
    fantasy_games = checkpoint(arrivals.get_fantasy_games_as_of(games, lines))
    fantasy_ratings = ratings.compute_adjusted_ratings(
        fantasy_games, WINDOW_KEYS, FANTASY_ROUNDS
    ).filter("n_against > 0")
    return fantasy_ratings.withColumnRenamed("team", "defense")
