"""Tests that streams with league-bucketed tables touch only the buckets in each micro-batch."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from slatewright.cli import discover_jobs
from slatewright.sources.schemas import INPUT_SCHEMAS
from slatewright.sources.warehouse import BUCKET_SETTING
from slatewright.streaming.feeds import Feed
from tests.made_up_pages import (
    TEAMS,
    make_box_page,
    make_full_pool,
    make_box_score_row,
    make_projections_page,
    scoreboard,
)
from tests.made_up_rows import make_game_log_record, played, make_projection_record
from tests.support import create_arrow_table, rows_of, settings, write_inputs

# Per stream: (output column, expected value) after a 10-point batch and then a 30-point batch.
AFTER_CORRECTION = {
    "stream_box_ingest": ("pts", 30),
    "stream_lineup_refresh": ("fp", 30),
    "stream_game_log": ("score", 30),
    "stream_adjusted_ratings": ("ortg", 30),
    "stream_team_day_totals": ("fp", 40),
    "stream_trailing_fp_allowed": ("fp_allowed", 40),
    "stream_projection_actuals": ("actual", 30),
}


def make_game_batch(league, points):
    """Build one league game's rows for every streaming source. IDs increase with `points`."""
    league_fields = {"league_id": league}
    first_id = 100 * points + 10 * league
    return {
        "raw_pages": [
            scoreboard(first_id, ("Cédar", 1, "Alder", 2), **league_fields),
            make_box_page(
                first_id + 1,
                "ALD",
                [make_box_score_row("Ann", points)],
                [],
                **league_fields,
            ),
            make_projections_page(
                first_id + 2, make_full_pool(points), slate_id=league, **league_fields
            ),
        ],
        "team_games": [make_game_log_record(first_id, 5, "ALD", "CED", points, league)],
        "box_scores": [played("Ann", points, **league_fields)],
        "projections": [
            make_projection_record(1, "Ann", 9, slate_id=league, **league_fields)
        ],
    }


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Return a future per stream with each batch's output and the unaffected bucket's files."""
    teams = [
        (league, city, code)
        for league in (1, 2)
        for team_league, city, code in TEAMS
        if team_league == 1
    ]
    base_dir = tmp_path_factory.mktemp("buckets")
    data = write_inputs(base_dir / "static", teams=teams)

    def run_batch(job, leagues, points):
        landing = base_dir / job / "landing"
        root = base_dir / job / "warehouse"
        for table in make_game_batch(1, points):
            rows = [
                row
                for league in leagues
                for row in make_game_batch(league, points)[table]
            ]
            (landing / table).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                create_arrow_table(INPUT_SCHEMAS[table], rows),
                landing / table / f"{points}.parquet",
            )
        result = discover_jobs()[job](
            spark, data, feed=Feed(str(landing)), warehouse=str(root)
        )
        result = result.select("league_id", AFTER_CORRECTION[job][0]).dropna()
        return set(rows_of(result)), set(root.rglob("league_bucket=0/*.parquet"))

    def run_both_batches(job):
        return run_batch(job, [1, 2], 10), run_batch(job, [1], 30)

    with settings(spark, {BUCKET_SETTING: "2"}), ThreadPoolExecutor(4) as executor:
        return {job: executor.submit(run_both_batches, job) for job in AFTER_CORRECTION}


@pytest.mark.parametrize("job", AFTER_CORRECTION)
def test_batch_does_not_rewrite_other_league_buckets(outcomes, job):
    (rows_before, files_before), (rows_after, files_after) = outcomes[job].result()
    assert rows_before == {(1, 10), (2, 10)}
    assert rows_after == {(1, AFTER_CORRECTION[job][1]), (2, 10)}
    assert files_before and files_after == files_before
