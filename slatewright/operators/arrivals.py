"""Point-in-time views per contest day, built from late-arriving and corrected rows.

A row is valid on the contest days from `first_day` to `last_day`, inclusive. Using these validity
ranges replays all days in one pass, instead of filtering the whole history once per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewright.functions.dates import date_spine
from slatewright.operators.game_log import ENTRY_KEYS, LEAGUE_DAY_KEYS
from slatewright.operators.identity import NAME_KEYS
from slatewright.season import Days

MICROSECOND = timedelta(microseconds=1)
MICROS_PER_DAY = timedelta(days=1) // MICROSECOND


def with_validity_range(
    df: DataFrame,
    arrival_col: str,
    cutoff: time,
    lookback_days: int,
    contest_days: Days,
) -> DataFrame:
    """Add `first_day` and `last_day`, clipped to `contest_days`, and drop rows with an empty range.

    A row is valid for `lookback_days` days after its game, but only once it has arrived strictly
    before a day's `cutoff`, which is in UTC.
    """
    if cutoff.utcoffset():
        raise ValueError("The cutoff must be given in UTC.")
    offset = datetime.combine(datetime.min, cutoff, tzinfo=None) - datetime.min
    shifted_micros = f"(unix_micros({arrival_col}) - {offset // MICROSECOND})"
    available_from = F.expr(
        f"date_from_unix_date(int(({shifted_micros} - pmod({shifted_micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}) + 1)"
    )
    valid_from = F.greatest(
        available_from, F.date_add("game_date", 1), F.lit(contest_days.first)
    )
    valid_to = F.least(F.date_add("game_date", lookback_days), F.lit(contest_days.last))
    return df.withColumns({"first_day": valid_from, "last_day": valid_to}).filter(
        "first_day <= last_day"
    )


def get_results_as_of(log: DataFrame) -> DataFrame:
    """Return the latest log entries as of each `contest_day`, excluding those with a null score."""
    latest = _close_superseded_ranges(log, ENTRY_KEYS, ["log_id", "defense", "score"])
    return _explode_contest_days(latest.filter("score IS NOT NULL").drop("log_id"))


def get_fantasy_games_as_of(results: DataFrame, stat_lines: DataFrame) -> DataFrame:
    """Rescore `get_results_as_of` with the offense's as-of FP, dropping games without stat lines."""
    team_day_keys = [*LEAGUE_DAY_KEYS, "offense"]
    grouped = stat_lines.withColumnRenamed("team", "offense").groupBy(
        *team_day_keys, "first_day", "last_day"
    )
    totals = _explode_contest_days(
        grouped.agg(F.expr("sum(fp_tenths) AS fp_tenths")).repartition(*team_day_keys)
    )
    totals = totals.groupBy(*team_day_keys, "contest_day").agg(
        F.expr("sum(fp_tenths) / 10 AS score")
    )
    return results.drop("score").join(totals, [*team_day_keys, "contest_day"])


def get_rosters_as_of(stat_lines: DataFrame) -> DataFrame:
    """Return the `team` and `last_date` of each player's latest stat line as of each `contest_day`."""
    latest = _close_superseded_ranges(stat_lines, NAME_KEYS, ["game_date", "team"])
    return _explode_contest_days(latest).withColumnRenamed("game_date", "last_date")


def _close_superseded_ranges(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """End each row's validity the day before a newer row of its key, by `order_cols`, takes effect.

    A newer row must not expire earlier. Rows are first deduplicated to one per key and start day,
    so the number of calendar days bounds the size of each window partition.
    """
    latest_version = F.max(F.struct(*order_cols, "last_day")).alias("best")
    window = Window.partitionBy(*keys).orderBy(F.desc("best"), "first_day")
    superseded_on = F.min("first_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(*keys, "first_day")
        .agg(latest_version)
        .select(*keys, "best.*", "first_day", superseded_on.alias("overtaken"))
        .withColumn("last_day", F.least("last_day", F.date_sub("overtaken", 1)))
        .drop("overtaken")
    )


def _explode_contest_days(df: DataFrame) -> DataFrame:
    days = F.explode(date_spine(F.col("first_day"), F.col("last_day")))
    return df.withColumn("contest_day", days).drop("first_day", "last_day")
