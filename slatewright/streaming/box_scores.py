"""Rosters, totals, baselines and projection errors computed from a stream of stat lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.functions.scoring import MOMENTS, mean_and_stddev, aggregate_moments
from slatewright.operators.actuals import PLAYER_DAY, with_actuals
from slatewright.operators.groups import join_lookup, distinct_after_join
from slatewright.operators.identity import NAME_KEYS, keyed_lines
from slatewright.operators.ratings import explode_daily_windows
from slatewright.operators.roster import get_latest_teams
from slatewright.operators.stat_lines import PLAYER_KEYS, TEAM_DAY_KEYS, with_fp_tenths
from slatewright.season import ROSTER_LOOKBACK_DAYS, SEASON_START, Days
from slatewright.session import checkpoint, run_concurrently
from slatewright.sources.tables import IncrementalAggregate
from slatewright.streaming.feeds import REPLAY_FEED, Feed, StreamingJob
from slatewright.streaming.tallies import (
    for_each_deduplicated_batch,
    update_daily_totals,
)

# A stat line loaded at least this many days after its game counts as late.
ALLOWED_LATENESS_DAYS = 2


def stream_roster(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = REPLAY_FEED,
    warehouse: str | None = None,
) -> DataFrame:
    """Track each player's latest team and flag players active in the league's last 28 days.

    Selecting the latest team is order-independent, so a late or replayed stat line never reverts
    a team change.
    """
    stream = StreamingJob(spark, data_dir, "roster", feed, warehouse)
    table = stream.store.table("live_roster")
    latest_teams = IncrementalAggregate(
        table, lambda df: get_latest_teams(df, "last_date")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_teams.add(
            get_latest_teams(keyed_lines(batch_df, stream.inputs.read("name_aliases"))),
            batch_id,
        )

    stream.run(stream.read("box_scores"), process_batch)
    roster_df = latest_teams.read()
    latest_dates_df = roster_df.groupBy("league_id").agg(
        F.expr("max(last_date) AS newest")
    )
    return join_lookup(roster_df, latest_dates_df, ["league_id"]).selectExpr(
        *NAME_KEYS,
        "team",
        "last_date",
        f"datediff(newest, last_date) < {ROSTER_LOOKBACK_DAYS} AS active",
    )


def stream_team_day_totals(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = REPLAY_FEED,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain daily FP totals per team, handling duplicate and late-arriving stat lines."""
    stream = StreamingJob(spark, data_dir, "team_totals", feed, warehouse)
    table = stream.store.table("live_team_totals")

    def aggregate_batch(lines_df: DataFrame) -> DataFrame:
        return lines_df.groupBy(*TEAM_DAY_KEYS).agg(
            F.expr("count(*) AS n_rows"),
            F.expr(
                f"count_if(datediff(load_date, game_date) >= {ALLOWED_LATENESS_DAYS}) AS n_late"
            ),
            F.expr("sum(fp_tenths) AS sum_tenths"),
        )

    measures = dict.fromkeys(("n_rows", "n_late", "sum_tenths"), "sum")
    update_daily_totals(
        stream, stream.read("box_scores"), table, aggregate_batch, measures
    )
    return table.read().selectExpr(
        *TEAM_DAY_KEYS, "n_rows", "n_late", "sum_tenths / 10 AS fp"
    )


def stream_trailing_fp_allowed(
    spark: SparkSession,
    data_dir: str,
    season_start: date = SEASON_START,
    feed: Feed = REPLAY_FEED,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain each defense's FP allowed per game over 16-day sliding windows.

    Each window tracks its game dates in a bitmask, so a date split across batches is counted once.
    """
    stream = StreamingJob(spark, data_dir, "fp_allowed", feed, warehouse)
    table = stream.store.table("live_fp_allowed")
    window_keys = ("league_id", "as_of", "defense")

    def aggregate_batch(lines_df: DataFrame) -> DataFrame:
        daily_groups = lines_df.groupBy(
            "league_id", "game_date", F.expr("opp AS defense")
        )
        return (
            explode_daily_windows(
                daily_groups.agg(F.expr("sum(fp_tenths) AS fp_tenths"))
            )
            .groupBy(*window_keys)
            .agg(
                F.expr("bit_or(shiftleft(1L, datediff(as_of, game_date))) AS day_bits"),
                F.expr("sum(fp_tenths) AS sum_tenths"),
            )
        )

    season_df = stream.read("box_scores").filter(Days(season_start).holds())
    update_daily_totals(
        stream,
        season_df,
        table,
        aggregate_batch,
        {"day_bits": "bit_or", "sum_tenths": "sum"},
    )
    return table.read().selectExpr(
        *window_keys,
        "bigint(bit_count(day_bits)) AS n_games",
        "sum_tenths / (10 * bit_count(day_bits)) AS fp_allowed",
    )


def stream_player_baselines(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = REPLAY_FEED,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain each player's running FP mean and standard deviation, computed from exact sums."""
    stream = StreamingJob(spark, data_dir, "baselines", feed, warehouse)
    table = stream.store.table("live_baselines")
    sum_exprs = [F.sum(m).alias(m) for m in MOMENTS]
    running_sums = IncrementalAggregate(
        table, lambda df: df.groupBy(*PLAYER_KEYS).agg(*sum_exprs)
    )

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        running_sums.add(
            lines_df.groupBy(*PLAYER_KEYS).agg(*aggregate_moments()), batch_id
        )

    for_each_deduplicated_batch(
        stream,
        stream.read("box_scores").filter("player_name IS NOT NULL"),
        process_batch,
    )
    baselines_df = running_sums.read().withColumns(mean_and_stddev())
    return baselines_df.select(*PLAYER_KEYS, "n_games", "mean_fp", "std_fp")


def stream_projection_actuals(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = REPLAY_FEED,
    warehouse: str | None = None,
) -> DataFrame:
    """Join projections to actuals and compute the FP error, regardless of which arrives first."""
    stream = StreamingJob(spark, data_dir, "projection_actuals", feed, warehouse)
    join_state = stream.store.table("live_match_sides")
    table = stream.store.table("live_matches")
    common_cols = ("league_id", "game_date", "player_name")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        keyed_df = checkpoint(keyed_lines(batch_df, stream.inputs.read("name_aliases")))
        days, parts, _ = run_concurrently(
            spark,
            lambda: join_state.partitions_of(keyed_df),
            lambda: table.parts_of(keyed_df),
            lambda: join_state.append(keyed_df),
        )
        # Affected parts are fully rewritten, so recomputing the join moves less data than a merge.
        state_df = table.within(join_state.read_partitions(days), parts)
        projections_df = state_df.filter("slate_id IS NOT NULL").drop("fp_tenths")
        matched_df = with_actuals(projections_df, state_df.filter("slate_id IS NULL"))
        matched_df = distinct_after_join(matched_df, PLAYER_DAY).filter("n_matches > 0")
        table.rewrite(matched_df.selectExpr("*", "actual - fp AS fp_error"), parts)

    projections_stream = stream.read("projections").select(
        *common_cols, "slate_id", "player_id", "fp"
    )
    actuals_stream = with_fp_tenths(stream.read("box_scores")).select(
        *common_cols, "fp_tenths"
    )
    stream.run(
        projections_stream.unionByName(actuals_stream, allowMissingColumns=True),
        process_batch,
    )
    return table.read().drop("name_key")
