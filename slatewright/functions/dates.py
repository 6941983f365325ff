"""Date ranges, and the date keys used in page names and daily file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path prefix for each daily dataset. The ISO date and `.csv` are appended to it.
DAILY_FILES = {
    "lineups": "Lineups/lineup_",
    "projections": "Projections/projection_",
    "box_scores": "Stats/stats_",
    "fantasy_defense": "Scores/score_",
}


def date_spine(start_date: Column, end_date: Column) -> Column:
    """Return the dates in an inclusive range. A reversed range gives null, not descending dates."""
    return F.when(start_date <= end_date, F.sequence(start_date, end_date))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def box_page_key(game_date: Column | str, home_team: Column | str) -> Column:
    """Build the key of a game's box score page, such as `202101110BOS`."""
    return F.concat(F.date_format(game_date, "yyyyMMdd"), F.lit("0"), home_team)


def daily_file_path(dataset: str, day: Column | str) -> Column:
    """Build the path of a dataset's daily file, such as `Stats/stats_2021-01-11.csv`."""
    return F.concat(
        F.lit(DAILY_FILES[dataset]), F.date_format(day, "yyyy-MM-dd"), F.lit(".csv")
    )


def daily_file_date(dataset: str, path: Column | str) -> Column:
    """Parse the date from a daily file path. Returns null for backups, copies and invalid dates."""
    pattern = DAILY_FILES[dataset] + r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"
    return F.regexp_extract(path, pattern, 1).try_cast("date")
