"""The game log: one entry per league, day and offense, with the defense and the points scored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.functions.dates import date_spine
from slatewright.operators.groups import top_n_per_group
from slatewright.operators.schedule import unpivot_games
from slatewright.season import Days

LEAGUE_DAY_KEYS = ("league_id", "game_date")
ENTRY_KEYS = (*LEAGUE_DAY_KEYS, "offense")


def newest_entries(log: DataFrame, *more: str) -> DataFrame:
    """Return the entry with the highest `log_id` for each league, day and offense."""
    latest = top_n_per_group(log, ENTRY_KEYS, [F.desc("log_id")])
    return latest.select(*ENTRY_KEYS, "log_id", "defense", "score", *more)


def get_latest_results(log: DataFrame) -> DataFrame:
    """Return the latest entries that have a score. A null score acts as a tombstone for the game."""
    return newest_entries(log).filter("score IS NOT NULL").drop("log_id")


def build_log_entries(games: DataFrame) -> DataFrame:
    """Build log entries from scoreboard games, keeping the last listed game per team and day."""
    latest_first = [F.desc("page_id"), F.desc("table_idx"), F.desc("loc")]
    return top_n_per_group(unpivot_games(games), ENTRY_KEYS, latest_first).select(
        *ENTRY_KEYS, "defense", "score"
    )


def find_missing_days(
    leagues: DataFrame, log: DataFrame, date_range: Days
) -> DataFrame:
    """Return the days in the inclusive `date_range` on which a league has no entry."""
    calendar = F.explode(
        date_spine(F.lit(date_range.first), F.lit(date_range.last))
    ).alias("game_date")
    expected = leagues.select("league_id").distinct().select("league_id", calendar)
    return expected.join(
        log.select(*LEAGUE_DAY_KEYS).distinct(), list(LEAGUE_DAY_KEYS), "left_anti"
    )


def compact(log: DataFrame) -> DataFrame:
    """Return the latest entry per key, with its version count and whether its score was revised.

    `mirrored` flags whether the opponent's entry is also logged. A matchup has at most two entries
    per day, so a window computes the flag without a second pass.
    """
    entries = (
        log.groupBy(*ENTRY_KEYS)
        .agg(
            F.expr("max(struct(log_id, defense, score)) AS newest"),
            F.expr("count(*) AS n_copies"),
            F.expr("NOT (min(score) <=> max(score)) AS revised"),
        )
        .select(*ENTRY_KEYS, "newest.*", "n_copies", "revised")
    )
    matchup_keys = (
        "league_id, game_date, least(offense, defense), greatest(offense, defense)"
    )
    return entries.selectExpr(
        "*",
        f"offense = defense OR count(*) OVER (PARTITION BY {matchup_keys}) = 2 AS mirrored",
    )


def require_unique_entries(log: DataFrame) -> None:
    duplicate = log.groupBy(*ENTRY_KEYS).count().filter("count > 1").first()
    if duplicate:
        raise ValueError(f"The game log repeats an entry: {duplicate.asDict()}")


def reconcile_scores(games: DataFrame, team_totals: DataFrame) -> DataFrame:
    """Compare each team's logged score with its box-score total and add a match `status`."""
    join_keys = [*LEAGUE_DAY_KEYS, "team"]
    log_scores = games.selectExpr(
        *LEAGUE_DAY_KEYS, "offense AS team", "score AS log_score"
    )
    return log_scores.join(
        team_totals.selectExpr(*join_keys, "pts AS box_pts"), join_keys, "full"
    ).selectExpr(
        "*",
        """CASE WHEN log_score IS NULL THEN 'no_log' WHEN box_pts IS NULL THEN 'no_box'
                WHEN log_score = box_pts THEN 'match' ELSE 'mismatch' END AS status""",
    )
