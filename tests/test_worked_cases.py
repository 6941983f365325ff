"""Tests that run jobs on small inputs and compare the output with hand-calculated results."""

import pytest

from slatewright.plans import ingest, players, styles
from tests.made_up_pages import make_box_page, make_box_score_row
from tests.made_up_rows import played, make_projection_record
from tests.support import assert_same_rows, day, moment, write_inputs


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_inputs(tmp_path, **tables))


def test_corrections_compare_first_and_latest_fetch(run):
    page_versions = {
        (9, 1): [
            make_box_score_row("Same", 1),
            make_box_score_row("Ann", 2),
            make_box_score_row("Ann", 50),
            make_box_score_row("Cut", 3),
        ],
        (1, 2): [make_box_score_row("Between", 9)],
        (2, 3): [make_box_score_row("Tied", 9)],
        (3, 3): [
            make_box_score_row("Same", 1),
            make_box_score_row("Ann", 5),
            make_box_score_row("Cut", "x"),
            make_box_score_row("New", ""),
        ],
    }
    pages = [
        make_box_page(page_id, "ALD", rows, [], fetched_at=moment(6, hour))
        for (page_id, hour), rows in page_versions.items()
    ]
    result_df = run(ingest.box_page_corrections, raw_pages=pages).drop(
        "league_id", "url", "loc"
    )
    assert_same_rows(
        result_df, [("Ann", 2.0, 5.0), ("Cut", 3.0, None), ("New", None, 0.0)]
    )


def test_roster_stint_continues_after_28_day_gap_but_splits_after_29(run):
    games = [(1, "A"), (29, "A"), (58, "A"), (60, "A"), (60, "B"), (61, "A")]
    box_scores = [
        played("A.J. Lée Jr.", 1, day_num, team=team) for day_num, team in games
    ]
    stints = [(2, 57, "A"), (59, 60, "A"), (61, 61, "B"), (62, 89, "A")]
    expected = [
        (1, "AJ Lee", day(start_day), day(end_day), team)
        for start_day, end_day, team in stints
    ]
    assert_same_rows(run(players.roster_history, box_scores=box_scores), expected)


def test_position_matchups_use_most_frequent_position_and_skip_undefined_scores(run):
    box_scores = [
        played("Ann", 10, 1),
        played("Ann", 20, 2),
        played("Ann", 30, 3, opp="BIR"),
    ]
    box_scores += [
        played("Even", 5, 1),
        played("Even", 5, 2),
        played("Once", 9, opp="BIR"),
    ]
    projections = [
        *[make_projection_record(1, "Ann", 1, pos="SG")] * 3,
        make_projection_record(2, "Ann", 1, pos="PF"),
    ]
    result_df = run(
        players.position_matchups, box_scores=box_scores, projections=projections
    ).drop("league_id")
    known_position_rows = [("CED", "PF", 2, -0.5), ("BIR", "PF", 1, 1.0)]
    assert_same_rows(
        result_df,
        [*known_position_rows, ("CED", "UNK", 2, None), ("BIR", "UNK", 1, 0.0)],
    )


def test_projection_is_adjusted_by_median_of_prior_games_against_opponent(run):
    box_scores = [
        played("Ann", 10, 1),
        played("Ann", 20, 2),
        played("Ann", 30, 3, opp="BIR"),
    ]
    box_scores += [played("Ann", 99, 20)]
    projections = [
        make_projection_record(1, "Ánn", 25, on=20),
        make_projection_record(2, "New", 7, on=20),
    ]
    projections += [make_projection_record(3, "Ann", 25, on=21, slate_id=2, opp="BIR")]
    result_df = run(
        styles.matchup_adjusted_projections,
        box_scores=box_scores,
        projections=projections,
    )
    expected = [
        (1, "CED", 25.0, "Ann", 10.0, -1, -0.5, 20.0, 99.0),
        (2, "ALD", 7.0, None, None, -1, None, 7.0, None),
        (3, "BIR", 25.0, "Ann", 10.0, -1, 1.0, 35.0, None),
    ]
    assert_same_rows(result_df.drop("slate_id", "league_id"), expected)
