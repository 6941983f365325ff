"""Tests for streaming jobs with out-of-order files, mid-batch failures and restarts."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from slatewright.sources.schemas import INPUT_SCHEMAS
from slatewright.sources.tables import PartitionedTable
from slatewright.sources.warehouse import Warehouse
from slatewright.streaming import box_scores, games, pages
from slatewright.streaming.feeds import REPLAY_FEED, Feed, StreamingJob
from tests.made_up_pages import (
    TEAMS,
    make_box_page,
    make_full_pool,
    make_box_score_row,
    make_projections_page,
    scoreboard,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    day,
    moment,
    rows_of,
    write_inputs,
)


@pytest.fixture
def deliver(spark, tmp_path, root):
    """Return a helper that writes one file per given table and runs a streaming job.

    Each file's modification time is one year earlier than the previous file's.
    """
    data = write_inputs(tmp_path / "static", teams=TEAMS)
    file_counter = count()

    def write_files_and_run(job, **rows_by_table):
        for table, rows in rows_by_table.items():
            (tmp_path / table).mkdir(exist_ok=True)
            file_no = next(file_counter)
            path = tmp_path / table / f"{file_no}.parquet"
            pq.write_table(create_arrow_table(INPUT_SCHEMAS[table], rows), path)
            os.utime(path, (0, moment(-365 * file_no).timestamp()))
        return job(spark, data, feed=Feed(str(tmp_path)), warehouse=root)

    return write_files_and_run


@contextmanager
def stop_before_commit():
    """Fail a micro-batch after its writes but before its commit, so it is replayed on restart."""
    original_run = StreamingJob.run

    def run_and_fail(stream, df, update):
        def update_and_fail(batch_df, batch_id):
            update(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        original_run(stream, df, update_and_fail)

    with patch.object(StreamingJob, "run", run_and_fail):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


def make_box_score_record(name, pts, on=5, team="ALD", loaded=6):
    game = {
        "league_id": 1,
        "game_date": day(on),
        "team": team,
        "opp": "CED",
        "loc": "Home",
    }
    return {**game, "player_name": name, "pts": pts, "loaded_at": moment(loaded, 23)}


def test_replay_feed_produces_three_batches(spark, small_data, root):
    stream = StreamingJob(spark, small_data, "counts", REPLAY_FEED, root)
    batch_sizes = []
    stream.run(
        stream.read("team_games"),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert len(batch_sizes) == 3 and all(batch_sizes)
    assert sum(batch_sizes) == stream.inputs.read("team_games").count()


def test_box_scores_are_deduplicated_across_batches_and_replays(deliver):
    job = box_scores.stream_team_day_totals
    ann = make_box_score_record("Ann", 10)
    deliver(job, box_scores=[ann, ann, make_box_score_record(None, 1)])
    with stop_before_commit():
        deliver(
            job,
            box_scores=[
                ann,
                make_box_score_record(None, 1),
                make_box_score_record("Bo", 5, loaded=7),
            ],
        )
    result = deliver(job, box_scores=[make_box_score_record("Bo", 5, loaded=7)])
    assert rows_of(result) == [(1, day(5), "ALD", 3, 1, 16.0)]


def test_game_split_across_batches_is_counted_once(deliver):
    job = box_scores.stream_trailing_fp_allowed
    deliver(
        job,
        box_scores=[
            make_box_score_record("Ann", 10),
            make_box_score_record("Ann", 30, on=20),
        ],
    )
    result = deliver(
        job,
        box_scores=[
            make_box_score_record("Bo", 4),
            make_box_score_record("Bo", 99, on=-20),
        ],
    )
    expected = [(day(n), 1, 14.0) for n in range(5, 20)] + [(day(20), 2, 22.0)]
    expected += [(day(n), 1, 30.0) for n in range(21, 36)]
    assert rows_of(result, "as_of", "n_games", "fp_allowed") == expected


def test_late_record_does_not_overwrite_latest_team(deliver):
    job = box_scores.stream_roster
    with stop_before_commit():
        deliver(
            job,
            box_scores=[
                make_box_score_record("Ann", 1, on=30),
                make_box_score_record("Bo", 1, on=2),
            ],
        )
    late_records = [
        make_box_score_record("Ann", 1, on=29, team="ZZZ"),
        make_box_score_record("Cy", 1, on=3),
    ]
    assert rows_of(
        deliver(job, box_scores=late_records), "name_key", "team", "active"
    ) == [
        ("Ann", "ALD", True),
        ("Bo", "ALD", False),
        ("Cy", "ALD", True),
    ]


def test_projections_join_actuals_in_either_arrival_order(deliver):
    job = box_scores.stream_projection_actuals
    slate = {"slate_id": 1, "league_id": 1, "game_date": day(5)}
    projection_a, projection_b = (
        {**slate, "player_id": n, "player_name": x, "fp": 8.0}
        for n, x in enumerate("AB")
    )
    assert deliver(
        job, projections=[projection_a], box_scores=[make_box_score_record("B", 5)]
    ).isEmpty()
    with stop_before_commit():
        deliver(
            job,
            projections=[projection_b, projection_a],
            box_scores=[make_box_score_record("A", 9)],
        )
    result = deliver(
        job, box_scores=[make_box_score_record("Á", 12), make_box_score_record("B", 2)]
    )
    assert rows_of(result, "player_id", "actual", "fp_error") == [
        (0, 12.0, 4.0),
        (1, 5.0, -3.0),
    ]


def test_retracting_game_deletes_its_windows_without_rewriting_others(
    spark, deliver, root
):
    job = games.stream_adjusted_ratings
    deliver(
        job, team_games=[(5, 1, day(1), "A", "B", 100), (6, 1, day(20), "A", "B", 80)]
    )
    table = Warehouse(spark, f"{root}/streams/ratings").table("live_ratings")
    unaffected_files = table.read(day(25)).inputFiles()
    with stop_before_commit():
        deliver(
            job,
            team_games=[(7, 1, day(1), "A", "B", None), (1, 1, day(20), "A", "B", 1)],
        )
    team_ratings = [("A", 80.0, None), ("B", None, 80.0)]
    assert_same_rows(
        deliver(job),
        [(1, day(n), *rating) for n in range(20, 36) for rating in team_ratings],
    )
    assert table.read(day(25)).inputFiles() == unaffected_files


def test_box_ingest_uses_latest_successful_fetch_and_waits_for_scoreboard(
    spark, deliver, root
):
    def make_page(page_id, hour, *rows, **overrides):
        return make_box_page(
            page_id, "ALD", rows, rows[:1], fetched_at=moment(6, hour), **overrides
        )

    job = pages.stream_box_ingest
    game = ("Cédar", 1, "Alder", 2)
    assert deliver(
        job,
        raw_pages=[
            make_page(1, 5, make_box_score_row("Ann", 1), make_box_score_row("Bo", "x"))
        ],
    ).isEmpty()
    ignored_pages = [
        make_page(2, 4, make_box_score_row("Old", 1)),
        make_page(3, 9, make_box_score_row("Failed", 1), http_status=503),
    ]
    with stop_before_commit():
        deliver(job, raw_pages=[scoreboard(4, game), *ignored_pages])
    assert rows_of(deliver(job), "player_name") == [("Ann",)] * 2
    quarantine_table = Warehouse(spark, f"{root}/streams/box_ingest").quarantine(
        "box_scores"
    )
    assert rows_of(quarantine_table.read(), "reason") == [("bad_stat",)]
    rescheduled_page = scoreboard(5, game, url=scoreboard(4)["url"], game_date=day(9))
    assert deliver(job, raw_pages=[rescheduled_page]).isEmpty()


def test_page_without_feasible_lineup_still_supersedes_older_pages(deliver):
    def make_page(hour, rows):
        return make_projections_page(hour, rows, fetched_at=moment(5, hour))

    job = pages.stream_lineup_refresh
    assert (
        rows_of(deliver(job, raw_pages=[make_page(1, make_full_pool(10))]), "fp")
        == [(10.0,)] * 9
    )
    with stop_before_commit():
        deliver(job, raw_pages=[make_page(3, make_full_pool(30)[:-1])])
    assert deliver(job, raw_pages=[make_page(2, make_full_pool(20))]).isEmpty()


def make_pages_for_day(day_no):
    overrides = {"game_date": day(day_no)}
    return [
        scoreboard(day_no, ("Cédar", 1, "Alder", 2), **overrides),
        make_box_page(
            100 + day_no, "ALD", [make_box_score_row("Ann", 1)], [], **overrides
        ),
        make_projections_page(200 + day_no, make_full_pool(10), **overrides),
    ]


@pytest.mark.parametrize(
    "job",
    [
        box_scores.stream_roster,
        box_scores.stream_player_baselines,
        pages.stream_box_ingest,
        pages.stream_lineup_refresh,
    ],
)
def test_small_batch_does_not_scan_or_rewrite_existing_files(spark, deliver, root, job):
    def ingest_day(day_no):
        records = [make_box_score_record(f"P{day_no}", 1, on=day_no, loaded=day_no)]
        return deliver(job, box_scores=records, raw_pages=make_pages_for_day(day_no))

    def run_with_scan_tracking(stream, df, update):
        with patch.object(PartitionedTable, "_scan", track_scan):
            original_run(stream, df, update)

    def track_scan(table, partition_values):
        df = original_scan(table, partition_values)
        scanned_files.update(Path(file).name for file in df.inputFiles())
        return df

    n_rows = ingest_day(1).count()
    original_run = StreamingJob.run
    original_scan = PartitionedTable._scan
    scanned_files = set()
    existing_files = set(Path(root).glob("streams/*/live_*/*/*.parquet"))
    temp_dirs = set(Path(spark.conf.get("spark.checkpoint.dir")).glob("table-*"))
    with patch.object(StreamingJob, "run", run_with_scan_tracking):
        assert ingest_day(2).count() == 2 * n_rows > 0
    assert all(
        file.exists() and file.name not in scanned_files for file in existing_files
    )
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).glob("table-*")) == temp_dirs
    )
