"""Streaming jobs that maintain the game log and daily ratings from new and corrected log rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from slatewright.operators import ratings
from slatewright.operators.game_log import LEAGUE_DAY_KEYS, newest_entries
from slatewright.operators.groups import join_lookup
from slatewright.operators.ratings import POINT_RESIDUAL_TOLERANCE, POINT_ROUNDS
from slatewright.plans.teams import WINDOW_KEYS
from slatewright.season import RATING_LOOKBACK_DAYS, SEASON_START, Days
from slatewright.session import checkpoint
from slatewright.streaming.feeds import REPLAY_FEED, Feed, StreamingJob


def stream_game_log(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = REPLAY_FEED,
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert the latest entry per league, day and offense, regardless of arrival order."""
    job = StreamingJob(spark, data_dir, "game_log", feed, warehouse)
    game_log = job.store.table("live_game_log")
    job.run(
        job.read("team_games"), lambda batch, _: game_log.merge(batch, newest_entries)
    )
    return game_log.read()


def stream_adjusted_ratings(
    spark: SparkSession,
    data_dir: str,
    lookback: int = RATING_LOOKBACK_DAYS,
    season_start: date = SEASON_START,
    feed: Feed = REPLAY_FEED,
    warehouse: str | None = None,
) -> DataFrame:
    """Update daily ratings incrementally, recomputing only the windows with changed entries."""
    job = StreamingJob(spark, data_dir, "ratings", feed, warehouse)
    game_log = job.store.table("live_game_log")
    ratings_table = job.store.table("live_ratings")

    def process_batch(batch: DataFrame, _: int) -> None:
        changed = game_log.read_partitions(game_log.merge(batch, newest_entries))
        changed = changed.join(batch, "log_id", "left_semi").select(*LEAGUE_DAY_KEYS)
        windows = ratings.explode_daily_windows(changed, lookback=lookback).select(
            *WINDOW_KEYS
        )
        windows = checkpoint(windows.distinct())
        input_dates = {
            d - timedelta(n)
            for d in ratings_table.partitions_of(windows)
            for n in range(lookback + 1)
        }
        games = game_log.read_partitions(input_dates).filter("score IS NOT NULL")
        games = ratings.explode_daily_windows(games, lookback=lookback)
        games = join_lookup(games, windows, WINDOW_KEYS, "left_semi")
        new_ratings = ratings.compute_adjusted_ratings(
            games, WINDOW_KEYS, POINT_ROUNDS, POINT_RESIDUAL_TOLERANCE
        )
        ratings_table.replace_groups(new_ratings, windows)

    job.run(job.read("team_games").filter(Days(season_start).holds()), process_batch)
    return ratings_table.read()
