"""Streaming jobs that build box scores and lineups from fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.operators import projection_pages
from slatewright.operators.box_pages import latest_per_game, parse_box_pages
from slatewright.operators.game_log import LEAGUE_DAY_KEYS
from slatewright.operators.groups import join_lookup
from slatewright.operators.lineups import pick_lineups
from slatewright.operators.pages import (
    FETCH_ORDER,
    URL_KEYS,
    get_latest_fetches,
    parsed,
    filter_successful_fetches,
)
from slatewright.operators.schedule import GAME_KEYS, parse_scoreboards, read_schedule
from slatewright.plans.ingest import score_games
from slatewright.rules import DEFAULT_RULES, Rules
from slatewright.session import checkpoint, run_concurrently
from slatewright.streaming.feeds import REPLAY_FEED, Feed, StreamingJob

# Number of hash partitions in the URL index. A batch reads only those that contain its URLs.
URL_BUCKETS = 16


def stream_box_ingest(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = REPLAY_FEED,
    warehouse: str | None = None,
) -> DataFrame:
    """Update scored box scores incrementally as scoreboards and box pages arrive in any order.

    Each page is parsed at most once, on arrival, and its cells are persisted. Each batch then
    rebuilds the games of the affected league-days from the latest pages. An unparseable page is
    quarantined until a later fetch replaces it, and does not block other pages.
    """
    job = StreamingJob(spark, data_dir, "box_ingest", feed, warehouse)
    scoreboards, box_pages, box_scores = map(
        job.store.table, ("live_scoreboards", "live_box_pages", "live_box_scores")
    )

    def append_scoreboards(fetches: DataFrame) -> DataFrame:
        """Append the latest scoreboards, with tombstones for the other dates their URLs covered."""
        updated_urls = _find_updated_urls(job, fetches)
        boards = get_latest_fetches(parsed(fetches, parse_scoreboards))
        boards = boards.withColumnRenamed("game_date", "own_date").join(
            updated_urls, [*URL_KEYS, "page_id"]
        )
        is_page_date = F.expr("game_date = own_date")
        content_cols = {
            name: F.when(is_page_date, F.col(name))
            for name in ("grids", "page_problem")
        }
        scoreboards.append(boards.withColumns(content_cols))
        return updated_urls.select(*LEAGUE_DAY_KEYS)

    def process_batch(batch: DataFrame, _: int) -> None:
        box_fetches = filter_successful_fetches(batch, "box")
        scoreboard_keys, _ = run_concurrently(
            spark,
            lambda: append_scoreboards(filter_successful_fetches(batch, "scoreboard")),
            lambda: box_pages.append(
                latest_per_game(parsed(box_fetches, parse_box_pages))
            ),
        )
        affected_keys = checkpoint(
            scoreboard_keys.union(box_fetches.select(*LEAGUE_DAY_KEYS)).distinct()
        )
        dates = box_scores.partitions_of(affected_keys)
        if not dates:
            return
        boards = scoreboards.read_partitions(dates).join(
            affected_keys, list(LEAGUE_DAY_KEYS), "left_semi"
        )
        boards = get_latest_fetches(boards, [*URL_KEYS, "game_date"])
        boxes = box_pages.read_partitions(dates).join(
            affected_keys, list(LEAGUE_DAY_KEYS), "left_semi"
        )
        # Deduplicate because a batch replayed after a restart appends its pages twice.
        boxes = latest_per_game(boxes).dropDuplicates([*GAME_KEYS, "page_id"])
        games = checkpoint(read_schedule(boards, job.inputs.read("teams")))
        stat_lines, rejects = score_games(games, boxes)
        run_concurrently(
            spark,
            lambda: box_scores.replace_groups(stat_lines, affected_keys),
            lambda: job.store.quarantine("box_scores").replace_groups(
                rejects, affected_keys
            ),
        )

    job.run(job.read("raw_pages"), process_batch)
    return box_scores.read().drop("home", "other_stats")


def stream_lineup_refresh(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    feed: Feed = REPLAY_FEED,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain the best lineup for each URL's latest projections page.

    A page with no feasible lineup is stored without picks so that it still supersedes older pages.
    """
    job = StreamingJob(spark, data_dir, "lineups", feed, warehouse)
    lineups_table = job.store.table("live_lineups")
    player_cols = ("player_name", "pos", "fp", "salary")

    def process_batch(batch: DataFrame, _: int) -> None:
        fetches = filter_successful_fetches(batch, "projections")
        updated_urls = _find_updated_urls(job, fetches)
        pages = get_latest_fetches(
            parsed(fetches, projection_pages.parse_projection_pages)
        )
        pages = checkpoint(pages.join(updated_urls, "page_id", "left_semi"))
        projections = projection_pages.cast_projections(
            projection_pages.read_projection_rows(pages)
        )
        pools = projection_pages.build_page_pools(projections)
        picks = pick_lineups(pools, ["page_id"], player="row_idx", rules=rules).groupBy(
            "page_id"
        )
        picks = picks.agg(
            F.collect_list(F.struct("row_idx", *player_cols)).alias("picks")
        )
        lineups_table.replace_groups(
            pages.join(picks, "page_id", "left"), updated_urls.drop("page_id")
        )

    job.run(job.read("raw_pages"), process_batch)
    picks = lineups_table.read().selectExpr("*", "inline(picks)")
    return picks.select(*URL_KEYS, "row_idx", "page_id", "slate_id", *player_cols)


def _find_updated_urls(job: StreamingJob, fetches: DataFrame) -> DataFrame:
    """Update the URL index and return the URLs whose latest fetch is in this batch.

    The result has one row for each date a URL has covered, with the latest fetch's `page_id`.
    """
    url_index = job.store.table("live_urls")
    bucket_expr = f"int(pmod(xxhash64({', '.join(URL_KEYS)}), {URL_BUCKETS})) AS bucket"
    incoming = checkpoint(
        get_latest_fetches(
            fetches.selectExpr(*URL_KEYS, *FETCH_ORDER, "game_date", bucket_expr)
        )
    )
    history = url_index.read_partitions(url_index.partitions_of(incoming))
    history = join_lookup(
        history, incoming.select(*URL_KEYS), URL_KEYS, "left_semi"
    ).unionByName(incoming)
    latest = (
        get_latest_fetches(history)
        .join(incoming, "page_id", "left_semi")
        .select(*URL_KEYS, "page_id")
    )
    updated_urls, _ = run_concurrently(
        job.spark,
        lambda: checkpoint(
            history.select(*URL_KEYS, "game_date")
            .distinct()
            .join(latest, list(URL_KEYS))
        ),
        lambda: url_index.append(incoming),
    )
    return updated_urls
