"""Filter and deduplicate page fetches, and extract their HTML tables.

Parsed arrays are always exploded with the `_outer` functions. For the non-outer variants, Spark
adds a filter on the array size, which parses every page a second time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.functions import markup
from slatewright.operators.groups import repartition_small_scan, top_n_per_group
from slatewright.season import ALL_DAYS, Days

URL_KEYS = ("league_id", "url")
FETCH_ORDER = ("fetched_at", "page_id")
# Page-level parse errors: the page is truncated, or it lacks the table required for its kind.
UNCLOSED_TABLE, NO_TABLE = PAGE_PROBLEMS = ("unclosed_table", "no_table")


def filter_successful_fetches(pages: DataFrame, *kinds: str) -> DataFrame:
    """Return the fetches of the given page kinds that have HTTP status 200."""
    return pages.filter("http_status = 200").filter(F.col("kind").isin(*kinds))


def get_latest_fetches(fetches: DataFrame, keys: Sequence[str] = URL_KEYS) -> DataFrame:
    """Return the latest fetch per key by fetch time, then page id, regardless of arrival order."""
    return top_n_per_group(fetches, keys, [F.desc(name) for name in FETCH_ORDER]).drop(
        "rank"
    )


def parse_latest_pages(
    pages: DataFrame,
    kind: str,
    parse: Callable[[DataFrame], DataFrame],
    days: Days | date = ALL_DAYS,
    only: DataFrame | None = None,
) -> DataFrame:
    """Parse each URL's latest successful fetch, if its game date is within `days`.

    `only` further restricts the result to the league-days it lists. A URL's game date can change,
    so later fetches outside the range still supersede earlier ones. Their markup is not read.
    """
    fetches = filter_successful_fetches(pages, kind)
    latest = get_latest_fetches(parsed(fetches, parse, days, only))
    if days == ALL_DAYS and only is None:
        return latest
    return latest.join(
        get_latest_fetches(fetches).select("page_id"), "page_id", "left_semi"
    )


def parsed(
    fetches: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    days: Days | date = ALL_DAYS,
    only: DataFrame | None = None,
) -> DataFrame:
    """Parse the fetches for the given days or league-days at scan time, keeping only needed cells.

    Parsing superseded pages is cheaper than sorting and shuffling all markup to deduplicate first.
    It is also safe: parsing never fails, and any error is recorded on the page's own row.
    """
    filtered = fetches.filter(Days.of(days).holds())
    if only is not None:
        dates = [row.game_date for row in only.select("game_date").distinct().collect()]
        filtered = filtered.filter(F.col("game_date").isin(dates)).join(
            only, only.columns, "left_semi"
        )
    return parse(repartition_small_scan(filtered))


def with_tables(pages: DataFrame, fewest: int = 0) -> DataFrame:
    """Replace `html` with the `tables` array, its length `n_tables`, and a nullable `page_problem`.

    A page with an unclosed table, or with fewer than `fewest` tables, gets an empty array.
    """
    normalized_html, tables, has_unclosed_table = _page_columns()
    problem_expr = f"""CASE WHEN unclosed THEN '{UNCLOSED_TABLE}'
                       WHEN size(tables) < {fewest} THEN '{NO_TABLE}' END AS page_problem"""
    return (
        pages.withColumn("html", normalized_html)
        .withColumns({"tables": tables, "unclosed": has_unclosed_table})
        .selectExpr("* EXCEPT (html, unclosed)", problem_expr)
        .withColumn("tables", F.expr("if(page_problem IS NULL, tables, array())"))
        .withColumn("n_tables", F.size("tables"))
    )


def with_grids(pages: DataFrame, tables_expr: str, fewest: int) -> DataFrame:
    """Apply `with_tables`, then parse the rows of each table in `tables_expr` into `grids`.

    Cell spans are stored as numbers, not expanded, so no page uses more memory than its markup.
    """
    tables = with_tables(pages, fewest)
    return tables.withColumn("grids", _grids_expr(tables_expr)).drop(
        "tables", "n_tables"
    )


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Return the cell texts for each page, table and table row. Truncated pages yield no rows."""
    rows = F.posexplode_outer(markup.extract_rows("content")).alias("row_idx", "row")
    row = F.col("row")
    return (
        with_tables(repartition_small_scan(pages))
        .selectExpr(
            "page_id", "n_tables", "posexplode_outer(tables) AS (table_idx, content)"
        )
        .select("page_id", "n_tables", "table_idx", rows)
        .filter("row_idx IS NOT NULL")
        .withColumns(
            {"is_header": markup.is_header_row(row), "cells": markup.extract_cells(row)}
        )
        .drop("row")
    )


@cache
def _page_columns() -> tuple[Column, Column, Column]:
    normalized_html = markup.normalize_markup(F.expr("coalesce(html, '')"))
    return (
        normalized_html,
        markup.extract_tables("html"),
        markup.has_unclosed_table("html"),
    )


@cache
def _grids_expr(tables: str) -> Column:
    """Build the `grids` expression.

    Cached because it takes hundreds of JVM calls and streaming jobs need it for every micro-batch.
    """
    return F.transform(
        F.expr(tables),
        lambda table: F.transform(markup.extract_rows(table), markup.row_spans),
    )
