"""Parse and validate player projections from projection pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.functions import markup
from slatewright.functions.text import filled_lines, parse_decimal, parse_money
from slatewright.operators.pages import with_tables
from slatewright.operators.quarantine import filter_valid_rows, rejected
from slatewright.rules import POSITIONS

# Page layout: the player table's index, its cell names, and each field's line in the player cell.
PLAYER_TABLE_INDEX = 3
CELL_NAMES = (
    "player",
    "fp",
    "salary",
    "fp_value",
    "mins",
    "pts",
    "reb",
    "ast",
    "stl",
    "blk",
    "tov",
)
PLAYER_LINE_INDEXES = {"player_name": 1, "pos": 2, "opp": 3, "team": 5, "game": 6}

PAGE_COLUMNS = ("page_id", "league_id", "slate_id", "game_date")


def parse_projection_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's player table into `grid`, which is null if the page is unparseable."""
    rows = F.transform(
        markup.extract_rows(F.get("tables", PLAYER_TABLE_INDEX)), markup.row_data_cells
    )
    return (
        with_tables(pages, PLAYER_TABLE_INDEX + 1)
        .withColumn("grid", rows)
        .drop("tables", "n_tables")
    )


def read_projection_rows(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into non-header rows with their `cells` and any validation `problem`.

    An unparseable page, or one with an empty player table, yields a single row with the reason.
    """
    return (
        pages.select(
            *PAGE_COLUMNS,
            "page_problem",
            F.posexplode_outer("grid").alias("row_idx", "cells"),
        )
        .filter("cells IS NULL OR size(cells) > 0")
        .withColumn("lines", filled_lines(F.get("cells", 0)))
        .selectExpr(
            "* EXCEPT (page_problem)",
            f"""CASE WHEN row_idx IS NULL THEN nvl(page_problem, 'no_rows')
                     WHEN size(cells) != {len(CELL_NAMES)} THEN 'incomplete_row'
                     WHEN size(lines) <= {max(PLAYER_LINE_INDEXES.values())} THEN 'cut_player_cell'
                     END AS problem""",
        )
    )


def cast_projections(df: DataFrame) -> DataFrame:
    """Cast valid rows to typed columns. `team` is the home team and `opp` is the away team."""
    text_cols = [
        F.expr(f"get(lines, {line_idx}) AS {name}")
        for name, line_idx in PLAYER_LINE_INDEXES.items()
    ]
    numeric_cols = [
        (parse_money if name == "salary" else parse_decimal)(
            F.get("cells", cell_idx)
        ).alias(name)
        for cell_idx, name in enumerate(CELL_NAMES[1:], start=1)
    ]
    return with_position_flags(
        filter_valid_rows(df).select(
            *PAGE_COLUMNS, "row_idx", *text_cols, *numeric_cols
        )
    )


def get_rejected_projections(df: DataFrame) -> DataFrame:
    return rejected(df, "page_id", "row_idx", "cells")


def with_position_flags(
    df: DataFrame, positions: Sequence[str] = POSITIONS
) -> DataFrame:
    """Add a 0/1 indicator column per position, such as `is_pg`."""
    return df.selectExpr(
        "*", *(f"int(pos <=> '{p}') AS `is_{p.lower()}`" for p in positions)
    )


def build_page_pools(projections: DataFrame) -> DataFrame:
    """Build each page's player pool, deduplicating players by keeping their first row."""
    return (
        projections.dropna(subset=["fp", "salary"])
        .groupBy(
            "page_id", "slate_id", "game_date", "player_name", "pos", "team", "salary"
        )
        .agg(F.expr("min(row_idx) AS row_idx"), F.expr("min_by(fp, row_idx) AS fp"))
        .drop("team")
    )
