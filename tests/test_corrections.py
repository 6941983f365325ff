"""Tests for incremental warehouse updates when input files are rewritten, deleted or added."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from slatewright.cli import discover_jobs
from slatewright.plans.syncing import corrected_files_sync, store_drift
from slatewright.sources import folders, ledger
from slatewright.sources.inputs import Inputs
from slatewright.sources.schemas import INPUT_SCHEMAS
from slatewright.sources.warehouse import Warehouse
from tests.made_up_pages import (
    TEAMS,
    make_box_page,
    make_full_pool,
    make_box_score_row,
    make_projections_page,
    scoreboard,
)
from tests.made_up_rows import (
    make_game_log_record,
    played,
    make_projection_record,
    make_saved_lineup_records,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    day,
    rows_of,
    write_inputs,
)

INCREMENTAL_TABLES = ("box_scores", "team_games", "projections", "raw_pages")
INCREMENTAL_JOBS = (
    """box_score_day_upsert projection_slate_upsert game_log_refresh daily_run
    pages_to_features pages_to_archetypes feature_set""".split()
)


class IncrementalInputFolder:
    """An input directory that stores each incremental table as a directory of named files."""

    def __init__(self, folder, **static_tables):
        self.folder = write_inputs(
            folder, teams=TEAMS, **static_tables, **dict.fromkeys(INCREMENTAL_TABLES)
        )
        for table in INCREMENTAL_TABLES:
            Path(folder, f"{table}.parquet").mkdir()

    def file(self, table, name):
        return Path(self.folder, f"{table}.parquet", f"{name}.parquet")

    def put(self, table, name, *rows):
        pq.write_table(
            create_arrow_table(INPUT_SCHEMAS[table], rows), self.file(table, name)
        )

    def slip_in(self, table, name, *rows):
        """Overwrite a file, preserving its size and modification time."""
        path = self.file(table, name)
        original_stat = path.stat()
        self.put(table, name, *rows)
        assert path.stat().st_size == original_stat.st_size
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    def spoil(self, table, name):
        """Corrupt a file so that reads fail, preserving its size and modification time."""
        path = self.file(table, name)
        original_stat = path.stat()
        path.write_bytes(b"x" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def data(tmp_path):
    return IncrementalInputFolder(
        tmp_path / "in put", entered_lineups=make_saved_lineup_records(1, 1)
    )


@pytest.fixture
def follow(spark, data, root):
    """Provide a function that runs ledger change detection on the box score files.

    It returns "all" for a full load, the changed league-days and their player names for an
    incremental update, or None if nothing changed.
    """

    def run(on_update=lambda: None, recount=False):
        files = Inputs(spark, data.folder).files("box_scores")
        updates = []

        def record_update(change):
            player_names = change and [
                row[0] for row in rows_of(change.rows_of(files), "player_name")
            ]
            league_days = change and [
                (league_id, game_date.day)
                for league_id, game_date in rows_of(change.league_days)
            ]
            updates.append((league_days, player_names) if change else "all")
            on_update()

        file_ledger = ledger.FileLedger(Warehouse(spark, root), "test")
        assert file_ledger.follow([files], record_update, recount) == bool(updates)
        return updates[0] if updates else None

    return run


def get_files_by_partition(root):
    files = Path(root).glob("*/game_date=*/*/*.parquet")
    return {str(file.parent.relative_to(root)): file.name for file in files}


@pytest.mark.parametrize("named_files", [ledger.NAMED_FILES, 0])
def test_ledger_reports_only_changed_league_days(data, follow, named_files):
    ann = played("Ann", 1, 4)
    bo = played("Bo", 2, 4, league_id=2)
    cy = played("Cy", 3, 5)
    data.put("box_scores", "a", ann, bo)
    data.put("box_scores", "b", cy)
    with patch.object(ledger, "NAMED_FILES", named_files):
        assert [follow(), follow()] == ["all", None]
        data.put("box_scores", "a", {**ann, "game_date": day(5)}, bo)
        assert follow() == ([(1, 4), (1, 5)], ["Ann", "Cy"])
        data.file("box_scores", "b").unlink()
        assert follow() == ([(1, 5)], ["Ann"])
        data.file("box_scores", "a").unlink()
        assert follow() == ([(1, 5), (2, 4)], [])


def test_ledger_ignores_rows_moved_between_files_but_detects_values_moved_between_columns(
    data, follow
):
    ann = played("Ann", 1, fg=7)
    bo = played("Bo", 2, league_id=2)
    data.put("box_scores", "a", ann, bo)
    follow()
    data.put("box_scores", "a", bo)
    data.put("box_scores", "b", ann)
    assert follow() is None
    data.put("box_scores", "b", played("Ann", 1, fga=7))
    assert follow() == ([(1, 5)], ["Ann"])


def test_interrupted_update_is_retried_even_if_files_are_reverted(data, follow):
    def interrupt():
        raise InterruptedError

    follow()
    data.put("box_scores", "a", played("Ann", 1))
    with pytest.raises(InterruptedError):
        follow(interrupt)
    data.file("box_scores", "a").unlink()
    assert [follow(), follow()] == [([(1, 5)], []), None]


def test_file_arriving_during_startup_is_processed_by_next_run(data, follow):
    def read_then_add_file(inputs, name, original_read=Inputs.read):
        df = original_read(inputs, name)
        data.put("box_scores", "late", played("Bo", 2, 6))
        return df

    data.put("box_scores", "a", played("Ann", 1))
    follow()
    with patch.object(Inputs, "read", read_then_add_file):
        assert follow() is None
    assert follow() == ([(1, 6)], ["Bo"])


def test_recount_detects_changes_with_same_file_size_and_mtime(data, follow):
    data.put("box_scores", "a", played("Ann", 1, 4))
    follow()
    data.slip_in("box_scores", "a", played("Ann", 1, 6))
    assert [follow(), follow(recount=True)] == [None, ([(1, 4), (1, 6)], ["Ann"])]
    data.file("box_scores", "a").unlink()
    assert follow() == ([(1, 6)], [])


@patch.object(ledger, "CARRY_AFTER", 2)
def test_ledger_snapshot_supersedes_earlier_entries_once_committed(data, follow, root):
    for name, n in [("a", 1), ("b", 2)]:
        data.put("box_scores", name, played("Ann", n, n))
        follow()
    data.put("box_scores", "b", played("Bo", 3, 3))
    with patch.object(folders, "touch", side_effect=OSError), pytest.raises(OSError):
        follow()
    assert follow() == ([(1, 2), (1, 3)], ["Bo"])

    for file in Path(root).glob("ledgers/test/*/*.parquet"):
        file.write_bytes(b"deliberately corrupted, so that reading it fails")
    data.file("box_scores", "a").unlink()
    assert [follow(), follow()] == [([(1, 1)], []), None]


def test_sync_retracts_rows_and_rewrites_only_affected_partitions(spark, data, root):
    data.put(
        "box_scores",
        "a",
        played("Ann", 10),
        played("Ann", 10),
        played("Bo", 4, league_id=2),
    )
    data.put("box_scores", "old", played("Cy", None, 1))
    data.put("team_games", "a", make_game_log_record(1, 5, "ALD", "CED", 70))
    data.put("team_games", "b", make_game_log_record(2, 5, "ALD", "CED", None))
    data.put("projections", "a", make_projection_record(1, "Ann", 9, game="7PM"))
    assert {
        row[3:] for row in rows_of(corrected_files_sync(spark, data.folder, root))
    } == {(0, 1, 0, total, True) for total in (10, 4, 0, 5000)}
    original_files = get_files_by_partition(root)
    data.spoil("box_scores", "old")
    assert corrected_files_sync(spark, data.folder, root).filter("changed").isEmpty()
    assert get_files_by_partition(root) == original_files

    data.put("box_scores", "a", played("Ann", 12), played("Bo", 4, league_id=2))
    data.file("team_games", "b").unlink()
    data.put("projections", "a", make_projection_record(1, "Ann", 9, game="8PM"))
    assert rows_of(corrected_files_sync(spark, data.folder, root)) == [
        ("box_scores", 1, day(1), 1, 1, 0, 0, False),
        ("box_scores", 1, day(5), 1, 1, 10, 12, True),
        ("box_scores", 2, day(5), 1, 1, 4, 4, False),
        ("projections", 1, day(5), 1, 1, 5000, 5000, True),
        ("team_games", 1, day(5), 1, 1, 0, 70, True),
    ]
    rewritten_partitions = {
        partition
        for partition, file in get_files_by_partition(root).items()
        if original_files[partition] != file
    }
    tables = ("box_scores", "game_log", "projections")
    assert rewritten_partitions == {
        f"{name}/game_date={day(5)}/league_bucket=1" for name in tables
    }


def test_drift_report_previews_sync_and_detects_missing_file(spark, data, root):
    data.put("box_scores", "a", played("Ann", 10))
    drift_df = store_drift(spark, data.folder, root)
    assert rows_of(drift_df) == [("box_scores", 1, day(5), 0, 1, 0, 10)]
    data.put("team_games", "a", make_game_log_record(1, 5, "ALD", "CED", 70))
    data.put("projections", "a", make_projection_record(1, "Ann", 9))
    corrected_files_sync(spark, data.folder, root)
    assert store_drift(spark, data.folder, root).isEmpty()
    next(Path(root, "game_log").rglob("*.parquet")).unlink()
    assert rows_of(store_drift(spark, data.folder, root), "source") == [("team_games",)]


def test_sync_fails_before_writing_if_input_table_is_missing(spark, tmp_path, root):
    data_dir = write_inputs(tmp_path, box_scores=[played("Ann", 1)], team_games=None)
    with pytest.raises(FileNotFoundError, match="team_games"):
        corrected_files_sync(spark, data_dir, root)
    assert not Path(root).exists()


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run each job before input corrections, then rerun on the same warehouse and a fresh one."""
    base_dir = tmp_path_factory.mktemp("corrections")
    data = IncrementalInputFolder(
        base_dir / "in", entered_lineups=make_saved_lineup_records(1, 1)
    )
    game = ("Cédar", 61, "Alder", 62)
    date_kwargs = {n: {"game_date": day(n)} for n in range(34, 39)}
    data.put("box_scores", "kept", played("Player 1", 9, 33), played("Hidden", 20, 37))
    data.put("box_scores", "wrong", played("Player 2", 30, 34))
    data.put("box_scores", "gone", played("Player 3", 5, 35))
    data.put("team_games", "kept", make_game_log_record(1, 33, "ALD", "BIR", 70))
    data.put("team_games", "wrong", make_game_log_record(2, 34, "ALD", "CED", 80))
    data.put(
        "team_games",
        "gone",
        make_game_log_record(3, 33, "ALD", "BIR", 7),
        make_game_log_record(4, 36, "BIR", "ALD", 1),
    )
    data.put(
        "projections",
        "kept",
        make_projection_record(7, "Hidden", 1, on=38, slate_id=60),
    )
    data.put("projections", "wrong", make_projection_record(1, "Player 1", 8, on=36))
    data.put(
        "projections",
        "gone",
        make_projection_record(2, "Player 3", 8, on=37, slate_id=2),
    )
    unchanged_pages = [scoreboard(n, game, **date_kwargs[n]) for n in (36, 37)]
    data.put(
        "raw_pages",
        "kept",
        *unchanged_pages,
        make_projections_page(1, make_full_pool(10), **date_kwargs[38]),
    )
    data.put("raw_pages", "wrong", scoreboard(2, game, **date_kwargs[35]))
    other_slate = make_projections_page(
        4, make_full_pool(11), slate_id=60, url="other", **date_kwargs[38]
    )
    data.put(
        "raw_pages",
        "gone",
        make_box_page(3, "ALD", [make_box_score_row("Ann", 1)], [], **date_kwargs[37]),
        other_slate,
    )

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    job_names = [
        test.callspec.params["job"]
        for test in module_tests
        if "outcomes" in test.fixturenames
    ]

    def run_jobs(suffix):
        def run_job(name):
            return discover_jobs()[name](
                spark, data.folder, warehouse=f"{base_dir}/{name}{suffix}"
            ).toArrow()

        with ThreadPoolExecutor(4) as executor:
            return {name: executor.submit(run_job, name) for name in job_names}

    initial_futures = run_jobs("")
    for table in INCREMENTAL_TABLES:
        data.file(table, "gone").unlink()
    data.put("box_scores", "wrong", played("Player 2", 30, 32))
    data.put("team_games", "wrong", make_game_log_record(2, 32, "ALD", "CED", 80))
    data.put("projections", "wrong", make_projection_record(1, "Player 1", 8, on=37))
    data.put(
        "raw_pages", "wrong", scoreboard(2, ("Cédar", 3, "Alder", 4), **date_kwargs[35])
    )
    return initial_futures, run_jobs(""), run_jobs("-new")


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_incremental_run_matches_full_rebuild_after_file_rewrites_and_deletes(
    outcomes, job
):
    initial, incremental, rebuilt = (futures[job].result() for futures in outcomes)
    assert initial.num_rows and rows_of(initial) != rows_of(rebuilt)
    assert_same_rows(incremental, rebuilt)
