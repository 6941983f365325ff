"""Tests for point-in-time replay of contest days, using only data loaded before each cutoff."""

from datetime import date, time, timedelta

import pytest

from slatewright import cli
from slatewright.plans import replay
from slatewright.season import SEASON_START, Days
from slatewright.sources.inputs import Inputs
from slatewright.sources.warehouse import Warehouse
from tests.made_up_rows import make_game_log_record, played, make_projection_record
from tests.support import day, moment, rows_of, write_inputs

MINUS_ONE_MICROSECOND = -timedelta(microseconds=1)
TABLES = {
    "projections": [
        make_projection_record(1, "Ann", None, on=n, slate_id=n)
        for n in (6, 7, 8, 9, 34, 35)
    ],
    # Two score corrections arrive out of order, then a null score retracts the result.
    "team_games": [
        (1, 1, day(5), "ALD", "CED", 70, moment(6, 12) + MINUS_ONE_MICROSECOND),
        (3, 1, day(5), "ALD", "CED", 90, moment(6, 12)),
        make_game_log_record(2, 5, "ALD", "CED", 80, arrived=8),
        make_game_log_record(4, 5, "ALD", "CED", None, arrived=9),
    ],
    # Ann moves to CED on day 6, but the record is not loaded until day 9.
    "box_scores": [
        *[played("Ann", 10)] * 2,
        played("Bo", 5, loaded_at=moment(7, 12)),
        played("Ann", 20, 6, team="CED", loaded_at=moment(9)),
    ],
}
CHECKED_COLUMNS = ("slate_id", "player_team", "opp", "l_ortg", "dscore", "actual")
EXPECTED = [
    (6, "ALD", "CED", 70, 10, 20),
    (7, "ALD", "CED", 90, 10, None),
    (8, "ALD", "CED", 90, 15, None),
    (9, "CED", "ALD", None, None, None),
    (34, "CED", "ALD", None, None, None),
    (35, "UNK", "ALD", None, None, None),
]


@pytest.fixture
def data(tmp_path):
    return write_inputs(tmp_path / "in", **TABLES)


def test_rows_become_visible_at_first_cutoff_after_arrival(spark, data):
    assert rows_of(replay.season_replay(spark, data), *CHECKED_COLUMNS) == EXPECTED


def test_replay_supports_arbitrary_date_ranges(spark, data, root):
    for days, expected in [
        (day(8), EXPECTED[2:3]),
        (Days(day(6), day(9)), EXPECTED[:4]),
    ]:
        assert (
            rows_of(
                replay.season_replay(spark, data, days, warehouse=root),
                *CHECKED_COLUMNS
            )
            == expected
        )
    later_cutoff_df = replay.season_replay(
        spark, data, day(6), time(12, 0, 1), warehouse=root
    )
    assert rows_of(later_cutoff_df, "l_ortg") == [(90,)]


def test_frozen_snapshot_is_immutable_and_needs_no_source_history(
    spark, data, tmp_path, root
):
    warehouse = Warehouse(spark, root)
    freeze_args = (day(7), time(12), SEASON_START)
    replay.freeze_days(Inputs(spark, data), warehouse, *freeze_args)
    no_history_data = write_inputs(
        tmp_path / "bare", **{**TABLES, "team_games": None, "box_scores": None}
    )
    replay.freeze_days(Inputs(spark, no_history_data), warehouse, *freeze_args)
    features_df = replay.read_frozen_features(
        Inputs(spark, no_history_data), warehouse, day(7)
    )
    assert rows_of(features_df, *CHECKED_COLUMNS[:-1]) == [EXPECTED[1][:-1]]


def test_day_is_not_frozen_before_its_cutoff(spark, tmp_path, root):
    future_projection = {
        **make_projection_record(1, "Ann", 1),
        "game_date": date.today() + timedelta(3),
    }
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path,
            projections=[future_projection, make_projection_record(2, "Bo", 1)],
        ),
    )
    replay.freeze_days(inputs, Warehouse(spark, root), Days(), time(12), SEASON_START)
    assert Warehouse(spark, root).progress("frozen").finished() == {str(day(5))}


def test_cli_parses_cutoff_option():
    arguments = ["season_replay", "in", "--cutoff", "17:30"]
    assert cli.build_parser().parse_args(arguments).cutoff == time(17, 30)
