"""Data quality audits for the inputs and the values inferred from them."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.operators import archive, box_pages, pages
from slatewright.operators.actuals import PLAYER_DAY
from slatewright.operators.game_log import LEAGUE_DAY_KEYS
from slatewright.operators.groups import join_lookup
from slatewright.operators.identity import UNKNOWN_POSITION
from slatewright.plans import views
from slatewright.plans.ingest import read_validated_projections, read_validated_schedule
from slatewright.season import ALL_DAYS, Days
from slatewright.sources.inputs import Inputs


def ingest_quality(
    spark: SparkSession, data_dir: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Count accepted and rejected records per league, day, source and rejection reason.

    A spike in the rejection rate is the first sign that a site has changed its layout.
    """
    inputs = Inputs(spark, data_dir)
    days = Days.of(days)
    fetches = inputs.read("raw_pages")
    parsed_box_pages = pages.parse_latest_pages(
        fetches, "box", box_pages.parse_box_pages, days
    )
    sources = {
        "games": read_validated_schedule(inputs, days),
        "box_rows": box_pages.check_rows(box_pages.read_box_rows(parsed_box_pages)),
        "projection_rows": read_validated_projections(inputs, days),
        "stat_files": archive.read_files(inputs.stat_files(days), days),
    }
    outcomes = (
        validated.selectExpr(
            *LEAGUE_DAY_KEYS,
            f"'{name}' AS source",
            "coalesce(problem, 'ok') AS outcome",
        )
        for name, validated in sources.items()
    )
    share_expr = "n_items / sum(n_items) OVER (PARTITION BY league_id, game_date, source) AS share"
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy(*LEAGUE_DAY_KEYS, "source", "outcome")
        .agg(F.expr("count(*) AS n_items"))
        .selectExpr("*", share_expr)
    )


def roster_accuracy(
    spark: SparkSession, data_dir: str, days: Days | date = ALL_DAYS
) -> DataFrame:
    """Measure how often a projected player's inferred team matches their actual team, per league.

    A wrong or unknown team gives a player the wrong opponent, and therefore the wrong ratings.
    Names that appear for multiple teams on the same day are ambiguous and are excluded.
    """
    inputs = Inputs(spark, data_dir)
    actual_teams = (
        views.keyed_lines(inputs, days)
        .groupBy(*PLAYER_DAY)
        .agg(F.expr("if(min(team) = max(team), min(team), NULL) AS real_team"))
        .filter("real_team IS NOT NULL")
    )
    return (
        join_lookup(
            views.oriented_projections(inputs, days=days),
            actual_teams,
            PLAYER_DAY,
            "inner",
        )
        .groupBy("league_id")
        .agg(
            F.expr("count(*) AS n_played"),
            F.expr("count_if(player_team = real_team) AS n_right"),
            F.expr(
                f"count_if(player_team NOT IN (real_team, '{UNKNOWN_POSITION}')) AS n_wrong"
            ),
        )
        .selectExpr(
            "*",
            "n_played - n_right - n_wrong AS n_unknown",
            "n_right / n_played AS accuracy",
        )
    )
