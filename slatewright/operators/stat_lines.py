"""Team totals and player baselines computed from box-score lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.functions.scoring import (
    fantasy_tenths,
    mean_and_stddev,
    aggregate_moments,
)
from slatewright.operators.changes import digest
from slatewright.operators.groups import join_lookup

PLAYER_KEYS = ("league_id", "player_name")
TEAM_DAY_KEYS = ("league_id", "game_date", "team")


def with_fp_tenths(box_scores: DataFrame) -> DataFrame:
    return box_scores.withColumn("fp_tenths", fantasy_tenths())


def deduplicate_lines(box_scores: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicate lines and add their fantasy points (FP) as `fp_tenths`.

    If only some `columns` are requested, the others are replaced by a hash to reduce shuffle size.
    Distinct lines with equal `columns` and FP then have a 1 in 2^64 chance of colliding and being
    treated as duplicates.
    """
    if not columns:
        return with_fp_tenths(box_scores.distinct())
    other_columns_hash = digest(box_scores.drop(*columns).columns).alias("rest")
    return (
        with_fp_tenths(box_scores)
        .select(*columns, "fp_tenths", other_columns_hash)
        .distinct()
        .drop("rest")
    )


def named_lines(box_scores: DataFrame) -> DataFrame:
    """Apply `deduplicate_lines` to the lines with a non-null `player_name`."""
    return deduplicate_lines(box_scores.filter("player_name IS NOT NULL"))


def team_totals(lines: DataFrame) -> DataFrame:
    """Aggregate the line count, points and FP per team and day."""
    return lines.groupBy(*TEAM_DAY_KEYS).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(coalesce(pts, 0)) AS pts"),
        F.expr("sum(fp_tenths) / 10 AS fp"),
    )


def fantasy_games(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace each logged game's score with the offense's total FP. Games without lines are dropped."""
    totals = team_totals(lines).selectExpr(
        "league_id", "game_date", "team AS offense", "fp AS score"
    )
    return games.drop("score").join(totals, ["league_id", "game_date", "offense"])


def compute_player_baselines(lines: DataFrame) -> DataFrame:
    """Compute each player's `n_games`, `mean_fp` and sample standard deviation `std_fp`."""
    baselines = (
        lines.groupBy(*PLAYER_KEYS)
        .agg(*aggregate_moments())
        .withColumns(mean_and_stddev())
    )
    return baselines.select(*PLAYER_KEYS, "n_games", "mean_fp", "std_fp")


def with_zscores(lines: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add the columns from `compute_player_baselines`, the line's `fp`, and its z-score `perf`.

    `perf` is 0 for a player's only line, and null if all their lines are equal. The baselines are
    joined rather than computed over a window, which would send a skewed name's rows to one task.
    """
    return join_lookup(lines, baselines, PLAYER_KEYS).selectExpr(
        "*",
        "fp_tenths / 10 AS fp",
        "try_divide(fp_tenths / 10 - mean_fp, std_fp) AS perf",
    )
