"""Extract games from scoreboard pages.

A scoreboard has three tables per game, followed by up to three others. The first table of a
game lists the away team and then the home team, each as city and score.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.functions.dates import box_page_key, daily_file_path
from slatewright.functions.spans import cell_at
from slatewright.functions.text import parse_count
from slatewright.operators.pages import with_grids
from slatewright.operators.quarantine import filter_valid_rows, rejected

TABLES_PER_GAME = 3
TRAILING_TABLES = 3
GAME_KEYS = ("league_id", "game_date", "home")


def parse_scoreboards(pages: DataFrame) -> DataFrame:
    """Parse the first table of each game on a page into `grids`."""
    is_first_game_table = (
        f"i % {TABLES_PER_GAME} = 0 AND i < n_tables - {TRAILING_TABLES}"
    )
    return with_grids(
        pages, f"filter(tables, (content, i) -> {is_first_game_table})", fewest=1
    )


def read_schedule(scoreboards: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each game on the parsed scoreboards with its team codes and scores.

    `problem` flags a missing or unknown city. An unreadable page yields one row with its problem.
    """
    page_columns = ("page_id", "league_id", "game_date", "page_problem")
    games = (
        scoreboards.selectExpr(
            *page_columns, "posexplode_outer(grids) AS (game, sides)"
        )
        .filter("game IS NOT NULL OR page_problem IS NOT NULL")
        .selectExpr("* EXCEPT (game)", f"game * {TABLES_PER_GAME} AS table_idx")
        .withColumns(
            {
                "home_city": F.expr("get(get(sides, 1).texts, 0)"),
                "away_city": F.expr("get(get(sides, 0).texts, 0)"),
                "home_score": parse_count(F.expr(cell_at("get(sides, 1)", "1L"))),
                "away_score": parse_count(F.expr(cell_at("get(sides, 0)", "1L"))),
            }
        )
        .drop("sides")
    )
    for side in ("home", "away"):
        team_codes = teams.selectExpr(
            "league_id", f"city AS {side}_city", f"code AS {side}"
        )
        games = games.join(team_codes, ["league_id", f"{side}_city"], "left")
    return games.selectExpr(
        "* EXCEPT (page_problem)",
        """CASE WHEN page_problem IS NOT NULL THEN page_problem
                WHEN home_city IS NULL OR away_city IS NULL THEN 'absent_city'
                WHEN home IS NULL OR away IS NULL THEN 'unknown_city' END AS problem""",
    )


def get_valid_games(schedule: DataFrame) -> DataFrame:
    """Return the games from `read_schedule` whose cities are both known."""
    return filter_valid_rows(schedule).select(
        "page_id",
        "table_idx",
        "league_id",
        "game_date",
        "home",
        "away",
        "home_score",
        "away_score",
    )


def get_rejected_games(schedule: DataFrame) -> DataFrame:
    """Return the invalid games and unreadable pages from `read_schedule`, listing unknown cities."""
    unknown_cities = (
        "array(if(away IS NULL, away_city, NULL), if(home IS NULL, home_city, NULL))"
    )
    with_cities = schedule.selectExpr("*", f"array_compact({unknown_cities}) AS cities")
    return rejected(with_cities, "page_id", "table_idx", "cities")


def count_games(scoreboards: DataFrame) -> DataFrame:
    """Count pages and games per league and day from `n_tables` alone, without parsing any cells."""
    n_game_tables = f"greatest(n_tables - {TRAILING_TABLES}, 0)"
    return scoreboards.groupBy("league_id", "game_date").agg(
        F.expr("count(*) AS n_pages"),
        F.expr(f"sum(ceil({n_game_tables} / {TABLES_PER_GAME})) AS n_games"),
    )


def unpivot_games(games: DataFrame) -> DataFrame:
    """Unpivot each game into two rows, one per team as the offense, with that team's score."""
    return games.selectExpr(
        "league_id",
        "game_date",
        "page_id",
        "table_idx",
        """stack(2, 'Away', away, home, away_score, 'Home', home, away, home_score)
           AS (loc, offense, defense, score)""",
    )


def find_unfetched_games(games: DataFrame, pages: DataFrame) -> DataFrame:
    """Return games with no successful box page fetch, with their attempt counts and fetch keys."""
    attempts = (
        pages.filter("kind = 'box'")
        .groupBy(*GAME_KEYS)
        .agg(
            F.expr("count(*) AS n_attempts"),
            F.expr("max(fetched_at) AS last_attempt"),
            F.expr("bool_or(http_status = 200) AS fetched"),
        )
    )
    return (
        games.select(*GAME_KEYS)
        .distinct()
        .join(attempts, list(GAME_KEYS), "left")
        .filter("fetched IS NOT TRUE")
        .select(
            *GAME_KEYS,
            box_page_key("game_date", "home").alias("page_key"),
            daily_file_path("box_scores", "game_date").alias("file_path"),
            F.expr("coalesce(n_attempts, 0) AS n_attempts"),
            "last_attempt",
        )
    )
