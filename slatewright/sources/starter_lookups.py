"""Seed lookup tables for the North American professional league."""

from pyspark.sql import SparkSession

from slatewright.sources import formats
from slatewright.sources.schemas import INPUT_SCHEMAS

# Maps scoreboard city names to box score team codes.
TEAM_CODES = {
    "Atlanta": "ATL",
    "Boston": "BOS",
    "Brooklyn": "BRK",
    "Charlotte": "CHO",
    "Chicago": "CHI",
    "Cleveland": "CLE",
    "Dallas": "DAL",
    "Denver": "DEN",
    "Detroit": "DET",
    "Golden State": "GSW",
    "Houston": "HOU",
    "Indiana": "IND",
    "LA Clippers": "LAC",
    "LA Lakers": "LAL",
    "Memphis": "MEM",
    "Miami": "MIA",
    "Milwaukee": "MIL",
    "Minnesota": "MIN",
    "New Orleans": "NOP",
    "New York": "NYK",
    "Oklahoma City": "OKC",
    "Orlando": "ORL",
    "Philadelphia": "PHI",
    "Phoenix": "PHO",
    "Portland": "POR",
    "Sacramento": "SAC",
    "San Antonio": "SAS",
    "Toronto": "TOR",
    "Utah": "UTA",
    "Washington": "WAS",
}

# Maps alternate team codes used in projections to box score team codes.
TEAM_ALIASES = {
    "BKN": "BRK",
    "UTAH": "UTA",
    "SA": "SAS",
    "GS": "GSW",
    "NY": "NYK",
    "WSH": "WAS",
    "PHX": "PHO",
    "NO": "NOP",
    "CHA": "CHO",
}

# Maps player names that differ between sources to the canonical name.
NAME_ALIASES = {"Patrick Mills": "Patty Mills"}


def write_starter_lookups(
    spark: SparkSession, data_dir: str, league_id: int = 1
) -> None:
    """Write the three lookup tables to `data_dir` as CSV, skipping any that already exist."""
    tables = {
        "teams": [(league_id, *pair) for pair in TEAM_CODES.items()],
        "team_aliases": [(league_id, *pair) for pair in TEAM_ALIASES.items()],
        "name_aliases": list(NAME_ALIASES.items()),
    }
    for name, rows in tables.items():
        lookup_df = spark.createDataFrame(rows, INPUT_SCHEMAS[name]).coalesce(1)
        formats.writer(lookup_df, "csv").save(f"{data_dir}/{name}.csv", mode="ignore")
