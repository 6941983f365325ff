"""Tests comparing simulated lineup totals with a brute-force evaluation of every scenario."""

import numpy as np
import pytest

from slatewright.operators import risk
from slatewright.statements import get_job_sql
from tests.made_up_rows import played
from tests.support import day, create_df, rows_of


def test_outcomes_per_player_are_capped_at_scenario_count(spark):
    schema = "league_id bigint, name_key string, game_date date, fp double"
    players_df = create_df(spark, schema, [(1, "Ann", day(9), 1.0)])
    box_scores_df = spark.range(100_001).selectExpr(
        "1L AS league_id",
        "'Ann' AS name_key",
        f"DATE '{day(5)}' AS game_date",
        "id AS fp_tenths",
    )
    row = risk.with_outcomes(players_df, box_scores_df, n_scenarios=4).first()
    assert row.mean_fp == 5000
    assert [(round(score / 1e6), n_draws) for score, n_draws in row.outcomes] == [
        (fp, 1) for fp in (1250, 3750, 6250, 8750)
    ]


@pytest.mark.parametrize("highest", [4, 900, 10**10])
def test_scaled_totals_match_direct_sum_in_millionths(highest):
    rng = np.random.default_rng(highest)
    n_scenarios = 60
    scores = [
        np.sort(rng.choice(highest, n, replace=False)) * 100_000
        for n in (1, 2, 3, 4) * 3
    ]
    scores += [np.array([fixed_score]) for fixed_score in (123_456, -7, -(10**15))]
    draw_counts = [
        np.full(len(outcomes), n_scenarios // len(outcomes)) for outcomes in scores
    ]
    lineup_matrix = np.tile(rng.integers(0, 2, (9, len(scores))), (2, 1))
    permutations = (
        risk._scenario_permutation(0, index, n_scenarios)
        for index in range(len(scores))
    )
    totals = lineup_matrix @ [
        outcomes.repeat(n)[perm]
        for outcomes, n, perm in zip(scores, draw_counts, permutations)
    ]
    wins = np.bincount(totals.argmax(0), minlength=len(lineup_matrix))
    offsets = np.cumsum([0, *map(len, scores)])
    result = risk._simulate_slate(
        lineup_matrix, np.concatenate(scores), np.concatenate(draw_counts), offsets, 0
    )
    assert np.array_equal(
        result, [*np.sort(totals)[:, [5, 53]].T / 1e6, wins / n_scenarios]
    )
