"""Point-in-time rosters, inferred from the box scores before each day.

Every `lines` argument holds box-score lines with a `name_key` column.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewright.operators.groups import join_lookup, all_groups_fit_task
from slatewright.operators.identity import NAME_KEYS, UNKNOWN_POSITION
from slatewright.season import ROSTER_LOOKBACK_DAYS, Days
from slatewright.session import checkpoint

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def roster_window(days: Days | date) -> Days:
    """Return the range of game dates needed to build the rosters for the given days."""
    return Days.of(days).shifted(-ROSTER_LOOKBACK_DAYS, -1)


def get_latest_teams(lines: DataFrame, date_col: str = "game_date") -> DataFrame:
    """Return each player's `last_date` and `team` on that date. Ties go to the greatest team code."""
    return (
        lines.groupBy(*NAME_KEYS)
        .agg(F.expr(f"max(struct({date_col}, team)) AS latest"))
        .selectExpr(*NAME_KEYS, "latest.team", f"latest.{date_col} AS last_date")
    )


def build_team_intervals(lines: DataFrame) -> DataFrame:
    """Build each player's team history as intervals from `valid_from` to `valid_to` inclusive.

    An interval starts the day after the first game for a team, and ends on the first game for
    another team or after a full roster window without a game. Lines are first aggregated to one
    per player and day, so the number of days bounds the size of each window partition.
    """
    player_window = Window.partitionBy(*NAME_KEYS).orderBy("game_date")
    unbounded_window = player_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interval_starts = (
        lines.groupBy(*NAME_KEYS, "game_date")
        .agg(F.max("team").alias("team"))
        .withColumns(
            {
                "team_before": F.lag("team").over(player_window),
                "date_before": F.lag("game_date").over(player_window),
                "final_date": F.max("game_date").over(unbounded_window),
            }
        )
        .filter(
            f"NOT team <=> team_before OR datediff(game_date, date_before) > {ROSTER_LOOKBACK_DAYS}"
        )
    )
    last_date = F.coalesce(F.lead("date_before").over(player_window), "final_date")
    valid_to = F.least(
        F.date_add(last_date, ROSTER_LOOKBACK_DAYS),
        F.lead("game_date").over(player_window),
    )
    return interval_starts.select(
        *NAME_KEYS,
        F.date_add("game_date", 1).alias("valid_from"),
        valid_to.alias("valid_to"),
        "team",
    )


def with_team_as_of(projections: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `player_team` with a point-in-time roster join, so later trades cannot leak in.

    Unless a name has too many lines for one task, the lines are repartitioned by name up front.
    This avoids a separate shuffle for the per-day aggregation.
    """
    if all_groups_fit_task(lines, NAME_KEYS):
        lines = lines.repartition(*NAME_KEYS)
    intervals = build_team_intervals(lines).withColumnRenamed("team", "player_team")
    joined = join_lookup(
        projections,
        intervals,
        NAME_KEYS,
        where="game_date BETWEEN valid_from AND valid_to",
    )
    return joined.drop("valid_from", "valid_to").fillna(
        {"player_team": UNKNOWN_POSITION}
    )


def with_team_from_roster(projections: DataFrame, roster: DataFrame) -> DataFrame:
    """Add `player_team` from a single roster snapshot."""
    teams = roster.selectExpr(*NAME_KEYS, "team AS player_team")
    return projections.join(teams, list(NAME_KEYS), "left").fillna(
        {"player_team": UNKNOWN_POSITION}
    )


def orient_to_player_team(projections: DataFrame) -> DataFrame:
    """Convert `team` and `opp` from home and away team to the player's team and opponent.

    Players not known to be on the home team are treated as away.
    """
    is_home = "player_team <=> team"
    return projections.withColumns(
        {
            "loc": F.expr(f"if({is_home}, 'Home', 'Away')"),
            "team": F.expr(f"if({is_home}, team, opp)"),
            "opp": F.expr(f"if({is_home}, opp, team)"),
        }
    )


def compute_stints(lines: DataFrame) -> DataFrame:
    """Return the first date, last date and number of game days per player and team."""
    stints = lines.groupBy(*NAME_KEYS, "team").agg(
        F.expr("min(game_date) AS first_date"),
        F.expr("max(game_date) AS last_date"),
        F.expr("count(DISTINCT game_date) AS n_days"),
    )
    stints = checkpoint(stints)
    return join_lookup(
        stints, stints.groupBy(*NAME_KEYS).agg(F.expr("count(*) AS n_teams")), NAME_KEYS
    )


def estimate_roster_sizes(lines: DataFrame) -> DataFrame:
    """Estimate each day's roster size by merging small HyperLogLog sketches, one per league and day."""
    as_of_dates = (
        f"sequence(date_add(game_date, 1), date_add(game_date, {ROSTER_LOOKBACK_DAYS}))"
    )
    return (
        lines.groupBy("league_id", "game_date")
        .agg(F.hll_sketch_agg(F.xxhash64("name_key"), SKETCH_BITS).alias("players"))
        .selectExpr("league_id", "players", f"explode({as_of_dates}) AS as_of")
        .groupBy("league_id", "as_of")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias("n_players"))
    )
