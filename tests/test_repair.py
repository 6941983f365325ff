"""Tests for repairing warehouse drift that input file listings cannot detect."""

import shutil
from pathlib import Path

import pytest

from slatewright.plans.syncing import corrected_files_sync, store_drift, store_repair
from tests.made_up_rows import make_game_log_record, played, make_projection_record
from tests.support import day, rows_of
from tests.test_corrections import IncrementalInputFolder, get_files_by_partition


@pytest.fixture
def data(tmp_path):
    return IncrementalInputFolder(tmp_path / "in")


def test_repair_fixes_undetected_rewrites_and_missing_and_duplicate_files(
    spark, data, root
):
    data.put("box_scores", "a", played("Ann", 10, 4))
    data.put("box_scores", "b", played("Bo", 4, 4, league_id=2))
    data.put("team_games", "a", make_game_log_record(1, 5, "ALD", "CED", 70))
    data.put("projections", "a", make_projection_record(1, "Ann", 9))
    corrected_files_sync(spark, data.folder, root)
    intact_partition = f"box_scores/game_date={day(4)}/league_bucket=2"
    intact_file = get_files_by_partition(root)[intact_partition]

    data.slip_in("box_scores", "a", played("Ann", 10, 6))
    next(Path(root, "game_log").rglob("*.parquet")).unlink()
    projection_file = next(Path(root, "projections").rglob("*.parquet"))
    shutil.copy(projection_file, projection_file.with_name("copy.parquet"))
    assert rows_of(store_repair(spark, data.folder, root)) == [
        ("box_scores", 1, day(4), 1, 0, 10, 0),
        ("box_scores", 1, day(6), 0, 1, 0, 10),
        ("projections", 1, day(5), 2, 1, 10_000, 5000),
        ("team_games", 1, day(5), 0, 1, 0, 70),
    ]
    assert store_drift(spark, data.folder, root).isEmpty()
    files_after = get_files_by_partition(root)
    assert files_after[intact_partition] == intact_file
    assert (
        store_repair(spark, data.folder, root).isEmpty()
        and get_files_by_partition(root) == files_after
    )
