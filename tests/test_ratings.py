import random
from itertools import islice

import pytest

from slatewright.operators import ratings
from slatewright.operators.groups import TASK_ROWS
from slatewright.plans import teams
from slatewright.season import Days
from slatewright.sources.warehouse import Warehouse
from slatewright.statements import get_job_sql
from tests import plain
from tests.support import assert_same_rows, day, create_df, rows_of, run_sql

BOTH_EXECUTION_MODES = pytest.mark.parametrize(
    "task_rows", [TASK_ROWS, 1], ids=["in_one_task", "by_joins"]
)


def expand_to_team_rows(*games):
    return [
        row
        for a, a_score, b, b_score in games
        for row in ((a, b, a_score), (b, a, b_score))
    ]


def chain(length):
    rng = random.Random(length)
    team_codes = rng.sample([f"T{n}" for n in range(length)], length)
    return [(a, b, rng.randint(70, 130)) for a, b in zip(team_codes, team_codes[1:])]


LEAGUES = {
    "triangle": expand_to_team_rows(
        ("BOS", 110, "MIA", 100), ("MIA", 105, "NYK", 95), ("NYK", 90, "BOS", 120)
    ),
    "perfect fit": expand_to_team_rows(("BOS", 110, "MIA", 100)),
    "stops midway": [("A", "B", 100), ("A", "C", 101), ("D", "C", 101)],
    "lost mirrors": [
        ("A", "B", 90),
        ("A", "B", 99),
        ("é", "B", 80),
        ("Z", "Z", 0),
        ("X", "Y", -4),
    ],
    "one row": [("A", "B", 100)],
}


def create_games_df(spark, leagues):
    rows = [(league, *game) for league, games in leagues.items() for game in games]
    return create_df(
        spark, "league string, offense string, defense string, score int", rows
    )


def make_team_rating_rows(league, ortg, drtg):
    return [(league, team, ortg.get(team), drtg.get(team)) for team in {*ortg, *drtg}]


def test_ratings_match_three_team_worked_example(spark):
    games_df = create_games_df(spark, {"triangle": LEAGUES["triangle"]})
    result = ratings.compute_adjusted_ratings(games_df, ["league"], 20).select(
        "team", "ortg", "drtg"
    )
    expected = [
        ("BOS", 123.317477, 96.650811),
        ("MIA", 100.007928, 100.007928),
        ("NYK", 86.674595, 113.341261),
    ]
    assert_same_rows(result, expected, tolerance=1e-8)


@BOTH_EXECUTION_MODES
def test_early_stopping_is_evaluated_per_league(spark, task_rows):
    expected, stop_iterations = [], set()
    for league, games in LEAGUES.items():
        iterations = enumerate(plain.iterate_ratings(games))
        stop_iteration, (ortg, drtg, _) = next(
            (n, state) for n, state in iterations if n == 5 or state[2] < 1
        )
        expected += make_team_rating_rows(league, ortg, drtg)
        stop_iterations.add(stop_iteration)
    assert len(stop_iterations) == 3
    result = ratings.compute_adjusted_ratings(
        create_games_df(spark, LEAGUES), ["league"], 5, 1.0, task_rows
    )
    assert_same_rows(result.select("league", "team", "ortg", "drtg"), expected)


@BOTH_EXECUTION_MODES
def test_convergence_trace_records_every_iteration(spark, task_rows):
    expected = []
    for league, games in LEAGUES.items():
        previous = None
        for n, (ortg, drtg, fit_error) in enumerate(
            islice(plain.iterate_ratings(games), 3)
        ):
            current = [*ortg.values(), *drtg.values()]
            max_change = previous and max(abs(a - b) for a, b in zip(current, previous))
            expected.append((league, n, fit_error, max_change))
            previous = current
    assert_same_rows(
        ratings.trace_convergence(
            create_games_df(spark, LEAGUES), ["league"], 2, task_rows
        ),
        expected,
    )


@BOTH_EXECUTION_MODES
def test_converged_ratings_match_reference_fixed_point(spark, task_rows):
    expected = [
        r
        for k, games in LEAGUES.items()
        for r in make_team_rating_rows(k, *plain.rating_limit(games))
    ]
    result = ratings.compute_converged_ratings(
        create_games_df(spark, LEAGUES), ["league"], task_rows
    )
    assert_same_rows(
        result.select("league", "team", "ortg", "drtg"), expected, tolerance=1e-7
    )


def test_long_chain_reaches_fixed_point_despite_slow_convergence(spark):
    games = chain(150) + [(a, a, 100) for a, _, _ in chain(150)]
    games += [(a, b, 9) for a, b, _ in chain(9)]
    result = ratings.compute_converged_ratings(
        create_games_df(spark, {"chain": games}), ["league"]
    )
    expected = make_team_rating_rows("chain", *plain.rating_limit(games))
    assert_same_rows(
        result.select("league", "team", "ortg", "drtg"), expected, tolerance=1e-6
    )


def test_season_ratings_converge_in_every_league(spark, rough_data):
    results = run_sql(rough_data, get_job_sql("season_results"))
    leagues = {}
    for league, *game in rows_of(results, "league_id", "offense", "defense", "score"):
        leagues.setdefault(league, []).append(game)
    expected = [
        r
        for k, games in leagues.items()
        for r in make_team_rating_rows(k, *plain.rating_limit(games))
    ]
    assert_same_rows(teams.season_ratings(spark, rough_data), expected, tolerance=1e-7)


@BOTH_EXECUTION_MODES
def test_connected_components_span_chains_of_any_length(spark, task_rows):
    leagues = {"chain": chain(40), "apart": LEAGUES["lost mirrors"]}
    components = [
        ("chain", [f"T{n}" for n in range(40)]),
        *(("apart", c) for c in ("ABé", "Z", "XY")),
    ]
    expected = [
        (league, team, min(members), len(members))
        for league, members in components
        for team in members
    ]
    assert_same_rows(
        ratings.find_connected_components(
            create_games_df(spark, leagues), ["league"], task_rows
        ),
        expected,
    )


def test_incremental_ratings_match_full_recompute(spark, rough_data, root):
    for date_range in (Days(last=day(10)), Days(day(8))):
        teams.fantasy_defense(spark, rough_data, date_range, warehouse=root)
    stored_df = Warehouse(spark, root).table("fantasy_defense").read()
    assert_same_rows(stored_df, run_sql(rough_data, get_job_sql("fantasy_defense")))


def test_lookback_sweep_evaluates_only_games_forecast_by_every_lookback(
    spark, rough_data
):
    def build_backtest_sql(lookback):
        return get_job_sql("rating_forecast_backtest").replace(
            "range(16)", f"range({lookback + 1})"
        )

    select_clause = "SELECT league_id, game_date, offense, count(*) AS n_rows"
    common_games_sql = build_backtest_sql(2).replace(
        "SELECT league_id, count(*) AS n_rows", select_clause
    )
    expected = []
    for lookback in (2, 15):
        sql = f"""{build_backtest_sql(lookback).rpartition("GROUP BY")[0]}
                  SEMI JOIN ({common_games_sql}) USING (league_id, game_date, offense) GROUP BY ALL"""
        errors = rows_of(run_sql(rough_data, sql))
        expected += [(league, lookback, *metrics) for league, *metrics in errors]
    assert errors != rows_of(run_sql(rough_data, build_backtest_sql(15)))
    assert_same_rows(teams.lookback_sweep(spark, rough_data, [2, 15]), expected)
