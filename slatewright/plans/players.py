"""Jobs for player identity resolution, team rosters and scoring statistics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.functions.scoring import WEIGHTS, fantasy_points
from slatewright.operators import identity, roster, stat_lines
from slatewright.operators.groups import group_median
from slatewright.operators.identity import NAME_KEYS
from slatewright.operators.spelling import find_closest_names
from slatewright.plans import views
from slatewright.season import ALL_DAYS, Days
from slatewright.session import materialize_as_parquet, run_concurrently
from slatewright.sources.inputs import Inputs
from slatewright.sources.warehouse import Warehouse


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct player name in box scores and projections to its normalized join key."""
    inputs = Inputs(spark, data_dir)
    box_score_names = inputs.read("box_scores").select("player_name")
    projection_names = inputs.read("projections").select("player_name")
    return identity.keyed_lines(
        box_score_names.union(projection_names).distinct(), inputs.read("name_aliases")
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name keys that cover multiple spellings or must refer to more than one player."""
    inputs = Inputs(spark, data_dir)
    return identity.find_name_collisions(
        inputs.read("box_scores"), inputs.read("name_aliases")
    )


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projected players with no box score match, and suggest the closest name as an alias."""
    inputs = Inputs(spark, data_dir)
    aliases = inputs.read("name_aliases")
    box_score_names = (
        inputs.read("box_scores").select("league_id", "player_name").distinct()
    )
    name_counts = (
        views.projections(inputs, "player_name")
        .groupBy("league_id", "player_name")
        .count()
    )
    name_counts = identity.with_name_key(name_counts, aliases).groupBy(*NAME_KEYS)
    box_score_keys, projection_keys = run_concurrently(
        spark,
        lambda: materialize_as_parquet(
            identity.keyed_lines(box_score_names, aliases).select(*NAME_KEYS).distinct()
        ),
        lambda: materialize_as_parquet(name_counts.agg(F.expr("sum(count) AS n_rows"))),
    )
    unmatched = projection_keys.join(box_score_keys, list(NAME_KEYS), "left_anti")
    return unmatched.join(
        find_closest_names(unmatched, box_score_keys), list(NAME_KEYS), "left"
    )


def team_code_resolution(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Resolve team code aliases in projections and validate against the published team list."""
    inputs = Inputs(spark, data_dir)
    teams_snapshot = Warehouse(spark, warehouse).snapshot("teams")
    teams_snapshot.replace(inputs.read("teams"))
    projections = views.projections(inputs, "team", "opp")
    return identity.resolve_codes(
        projections, inputs.read("team_aliases"), teams_snapshot.read()
    )


def player_pool(
    spark: SparkSession, data_dir: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Return projections with the name key, player's team at the time, opponent and location."""
    pool = views.oriented_projections(
        Inputs(spark, data_dir), "pos", "fp", "salary", days=days
    )
    matchup_columns = ("player_team", "loc", "team", "opp")
    return pool.select(
        *views.PROJECTION_KEYS, "name_key", "pos", *matchup_columns, "fp", "salary"
    )


def team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's teams with the first and last day on each."""
    return roster.compute_stints(views.keyed_lines(Inputs(spark, data_dir)))


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team history as non-overlapping date intervals."""
    return roster.build_team_intervals(views.keyed_lines(Inputs(spark, data_dir)))


def approx_roster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct player count over the previous 28 days for each league and day."""
    return roster.estimate_roster_sizes(views.keyed_lines(Inputs(spark, data_dir)))


def weighted_score(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Compute fantasy points for each distinct stat line."""
    lines = Inputs(spark, data_dir).read("box_scores").distinct()
    return lines.select(
        *stat_lines.TEAM_DAY_KEYS, "player_name", fantasy_points(weights).alias("fp")
    )


def team_day_total(
    spark: SparkSession, data_dir: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Sum points and fantasy points by team and day."""
    box_scores = Inputs(spark, data_dir).read("box_scores", days)
    return stat_lines.team_totals(stat_lines.deduplicate_lines(box_scores))


def player_mean_std(
    spark: SparkSession, data_dir: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Compute the mean and standard deviation of each player's fantasy points."""
    box_scores = Inputs(spark, data_dir).read("box_scores", days)
    return stat_lines.compute_player_baselines(stat_lines.named_lines(box_scores))


def group_zscore(
    spark: SparkSession, data_dir: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Compute each stat line's fantasy point z-score relative to the player's baseline."""
    lines = stat_lines.named_lines(Inputs(spark, data_dir).read("box_scores", days))
    return stat_lines.with_zscores(
        lines, stat_lines.compute_player_baselines(lines)
    ).select(
        *stat_lines.PLAYER_KEYS,
        "game_date",
        "team",
        "opp",
        "fp",
        "mean_fp",
        "std_fp",
        "perf",
    )


def position_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median player z-score for each position against each opponent."""
    inputs = Inputs(spark, data_dir)
    lines = stat_lines.named_lines(inputs.read("box_scores"))
    baselines = views.with_position(inputs, stat_lines.compute_player_baselines(lines))
    keys = ["league_id", "opp", "pos"]
    return group_median(
        stat_lines.with_zscores(lines, baselines).select(*keys, "perf"), keys, "perf"
    )
