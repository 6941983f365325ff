import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from slatewright.operators.lineups import pick_lineups
from slatewright.rules import Rules
from slatewright.statements import get_job_sql
from tests import plain
from tests.support import day, create_df, moment, rows_of

# Players as (id, position, salary, fantasy points).
EXAMPLE_POOL = [
    *[(1, "PG", 10000, 50), (2, "PG", 7000, 36), (3, "PG", 4500, 22)],
    *[(4, "SG", 8500, 42), (5, "SG", 6000, 31), (6, "SG", 4000, 19)],
    *[(7, "SF", 9500, 47), (8, "SF", 6500, 33), (9, "SF", 3500, 16)],
    *[(10, "PF", 8000, 40), (11, "PF", 5500, 27), (12, "PF", 4000, 21)],
    *[(13, "C", 10500, 54), (14, "C", 5000, 26)],
]


def run_lineup_selection(spark, pools, **options):
    """Return each slate's lineups in round order, as sorted lists of player IDs."""
    rows = [
        (slate_id, *player) for slate_id, players in pools.items() for player in players
    ]
    schema = "slate_id bigint, player_id bigint, pos string, salary int, points bigint"
    picks_df = pick_lineups(
        create_df(spark, schema, rows), value=F.col("points"), **options
    )
    lineups = {slate_id: {} for slate_id in pools}
    for slate_id, round_no, player_id in rows_of(
        picks_df, "slate_id", "round_no", "player_id"
    ):
        lineups[slate_id].setdefault(round_no, []).append(player_id)
    return {slate_id: list(rounds.values()) for slate_id, rounds in lineups.items()}


def scale_values_to_millionths(players):
    return [(*player[:3], round(player[3] * 1e6)) for player in players]


def listed(slate, players, day_no=5):
    slate = {
        "slate_id": slate,
        "league_id": 1,
        "game_date": day(day_no),
        "loaded_at": moment(day_no),
    }
    fields = ("player_id", "pos", "salary", "fp")
    return [
        {**slate, "player_name": f"P {p[0]}", **dict(zip(fields, p))} for p in players
    ]


def test_portfolio_matches_worked_example(spark):
    assert run_lineup_selection(
        spark, {1: scale_values_to_millionths(EXAMPLE_POOL)}, n_lineups=4
    )[1] == [
        [1, 2, 5, 6, 7, 8, 10, 12, 14],
        [2, 3, 4, 5, 8, 9, 10, 11, 13],
        [1, 3, 4, 6, 7, 9, 11, 12, 13],
        [1, 2, 5, 6, 7, 8, 10, 12, 14],
    ]


def test_packed_output_groups_rounds_by_player(spark):
    schema = "slate_id bigint, player_id bigint, pos string, salary int, fp double"
    pools_df = create_df(
        spark, schema, [(1, *player) for player in EXAMPLE_POOL] + [(2, 1, "C", 1, 1)]
    )
    rounds_by_player = {}
    for player_id, round_no in rows_of(
        pick_lineups(pools_df, n_lineups=4), "player_id", "round_no"
    ):
        rounds_by_player.setdefault(player_id, []).append(round_no)
    packed_df = pick_lineups(pools_df, n_lineups=4, packed=True)
    assert rows_of(packed_df, "player_id", "rounds") == list(rounds_by_player.items())


def test_portfolios_match_reference_with_ties_negative_values_and_irregular_salaries(
    spark,
):
    rng = random.Random(5)

    def make_pool(size, salary_fn, value_fn):
        positions = [*plain.POSITION_QUOTAS, "G", "pg"]
        ids = rng.sample(range(-50, 999), size)
        return [
            (n, rng.choice(positions), salary := salary_fn(), value_fn(salary))
            for n in ids
        ]

    def sample_salary():
        return rng.randrange(3_500, 12_000, 500)

    pools = {
        1: make_pool(
            60,
            sample_salary,
            lambda salary: salary * 4_500 + rng.randint(-3, 3) * 10**6,
        ),
        2: make_pool(50, sample_salary, lambda salary: salary * 5_000),
        3: make_pool(50, lambda: 5_000, lambda salary: 10**7),
        4: make_pool(40, sample_salary, lambda salary: rng.randint(-30, 5)),
        5: make_pool(
            28,
            lambda: rng.randint(0, 13_000),
            lambda salary: salary * 999 + rng.randint(0, 9),
        ),
        6: make_pool(8, sample_salary, lambda salary: 1),
        7: make_pool(40, lambda: 6_667, lambda salary: 1),
    }
    expected = {
        k: [sorted(ids) for ids in plain.build_portfolio(pool, 25)]
        for k, pool in pools.items()
    }
    assert [len(rounds) for rounds in expected.values()] == [25] * 5 + [0] * 2
    assert run_lineup_selection(spark, pools, n_lineups=25) == expected


def test_pruning_large_pool_does_not_change_lineups(spark):
    rng = random.Random(2)
    rules = Rules({"G": 3, "C": 1}, cap=17, decay_pct=50)
    players = [
        (n, "GC"[n % 2], rng.randint(3, 5), rng.randint(900, 999)) for n in range(6_000)
    ]
    expected = plain.build_portfolio(
        players, 6, rules.decay_pct, quotas=rules.quotas, cap=rules.cap
    )
    assert run_lineup_selection(spark, {1: players}, rules=rules, n_lineups=6)[
        1
    ] == list(map(sorted, expected))


@pytest.mark.parametrize(
    "wrong", [{"quotas": {}}, {"quotas": {"C": 0}}, {"decay_pct": 101}]
)
def test_invalid_rules_raise_value_error(wrong):
    with pytest.raises(ValueError):
        Rules(**wrong)
