"""Views over the input tables, shared by several jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from slatewright.operators import actuals, entries, identity, roster, stat_lines
from slatewright.operators.groups import broadcast_if_small, distinct_after_join
from slatewright.season import ALL_DAYS, Days
from slatewright.sources.inputs import Inputs

PROJECTION_KEYS = ("slate_id", "player_id", "league_id", "game_date")
POOL_COLUMNS = ("pos", "fp", "salary")
MATCHUP_COLUMNS = ("player_name", "team", "opp")


def projections(
    inputs: Inputs, *columns: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Return one row per slate and player, with its league, date and the given columns.

    Rows with the same slate and player are exact duplicates, so it is enough to deduplicate on
    the selected columns.
    """
    return (
        inputs.read("projections", days).select(*PROJECTION_KEYS, *columns).distinct()
    )


def keyed_projections(
    inputs: Inputs, *columns: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Return `projections` with the `name_key` join key added."""
    projections_df = projections(inputs, "player_name", *columns, days=days)
    return identity.with_name_key(projections_df, inputs.read("name_aliases")).drop(
        "player_name"
    )


def oriented_projections(
    inputs: Inputs, *columns: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Return `keyed_projections` with `player_team`, `loc`, `team` and `opp`.

    Each matchup is oriented to the player's team as of the game date.
    """
    projections_df = inputs.read("projections", days).select(
        *PROJECTION_KEYS, *MATCHUP_COLUMNS, *columns
    )
    return orient_matchups(inputs, projections_df, days, distinct=True)


def oriented_picks(
    inputs: Inputs, *columns: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Return `oriented_projections` with one row per saved lineup containing the player."""
    picks = entries.deduplicate_picks(inputs.read("entered_lineups"))
    projections_df = inputs.read("projections", days).select(
        *PROJECTION_KEYS, *MATCHUP_COLUMNS, *columns
    )
    projections_df = projections_df.repartition(*entries.SLATE_PLAYER_KEYS).distinct()
    return orient_matchups(
        inputs, projections_df.join(picks, list(entries.SLATE_PLAYER_KEYS)), days
    )


def scored_projections(
    inputs: Inputs, *columns: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Return `keyed_projections` with `actual` and `actual_tenths` for league-days with box scores."""
    projections_df = keyed_projections(inputs, *columns, days=days)
    scorable_df = actuals.filter_days_with_box_scores(
        projections_df, inputs.read("box_scores", days)
    )
    return with_actuals(inputs, scorable_df, days)


def with_actuals(
    inputs: Inputs, df: DataFrame, days: Days | date = ALL_DAYS, by_name: bool = False
) -> DataFrame:
    """Add `actual` and `actual_tenths`. Duplicate box-score lines do not affect either value."""
    return actuals.with_actuals(df, keyed_lines(inputs, days), by_name).drop(
        "n_matches"
    )


def keyed_lines(
    inputs: Inputs, days: Days | date = ALL_DAYS, distinct: bool = False
) -> DataFrame:
    """Return box-score lines that have a player name, with `name_key` and `fp_tenths` added.

    Deduplication requires a shuffle, so only jobs that count or sum lines set `distinct`. The
    result then contains only the player, date and fantasy points.
    """
    box_scores = inputs.read("box_scores", days)
    if distinct:
        lines = stat_lines.deduplicate_lines(
            box_scores, *stat_lines.PLAYER_KEYS, "game_date"
        )
    else:
        lines = stat_lines.with_fp_tenths(box_scores)
    return identity.keyed_lines(lines, inputs.read("name_aliases"))


def with_position(inputs: Inputs, lines: DataFrame) -> DataFrame:
    """Add each player's most common projected position, dropping lines without a player name."""
    keyed_df = identity.keyed_lines(lines, inputs.read("name_aliases"))
    return identity.with_most_common_position(
        keyed_df, keyed_projections(inputs, "pos")
    )


def orient_matchups(
    inputs: Inputs, projections_df: DataFrame, days: Days | date, distinct: bool = False
) -> DataFrame:
    """Orient the `MATCHUP_COLUMNS` of the given days' projections to each player's team.

    With `distinct`, also deduplicate the rows, reusing the shuffle from the player-team join.
    """
    name_aliases, team_aliases = (
        broadcast_if_small(inputs.read(f"{alias_type}_aliases"))
        for alias_type in ("name", "team")
    )
    recoded_df = identity.recode_teams(
        identity.with_name_key(projections_df, name_aliases),
        team_aliases,
        "team",
        "opp",
    )
    with_team_df = roster.with_team_as_of(
        recoded_df, keyed_lines(inputs, roster.roster_window(days))
    )
    if distinct:
        with_team_df = distinct_after_join(with_team_df, identity.NAME_KEYS)
    return roster.orient_to_player_team(with_team_df.drop("player_name"))
