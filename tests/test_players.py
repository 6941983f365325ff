import random
from collections import Counter

from slatewright.operators.spelling import find_closest_names
from slatewright.plans import players
from slatewright.season import Days
from slatewright.statements import get_job_sql
from tests import plain
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    moment,
    rows_of,
    run_sql,
    write_inputs,
)

APPEARANCES = {
    "Tra Ded": [("BOS", 5), ("MIA", 20)],
    "Re Turned": [("BOS", 5), ("MIA", 10), ("BOS", 25)],
    "Ti Ed": [("MIA", 15), ("BOS", 15)],
    "First Day": [("NYK", 1)],
    "Out Side": [("NYK", 0), ("NYK", 29)],
}
BOX_SCORES = [
    {"league_id": 1, "game_date": day(n), "player_name": name, "team": team}
    for name, games in APPEARANCES.items()
    for team, n in games
]


def test_player_pool_resolves_aliases_before_home_away_without_lookahead(
    spark, tmp_path
):
    listings = [("T.ra Déd Jr.", 20), ("Trader", 21), ("Out Side", 29)]
    matchup = {
        "slate_id": 1,
        "league_id": 1,
        "team": "BO",
        "opp": "MIA",
        "loaded_at": moment(1),
    }
    data = write_inputs(
        tmp_path,
        box_scores=BOX_SCORES,
        projections=[
            {**matchup, "player_id": n, "player_name": name, "game_date": day(n)}
            for name, n in listings
        ],
        team_aliases=[(1, "BO", "BOS"), (1, "BOS", "NYK"), (2, "MIA", "NYK")],
        name_aliases=[("Trader", "Tra Ded III"), ("Tra Ded III", "Re Turned")],
    )
    pool_df = players.player_pool(spark, data, Days(day(20), day(29)))
    assert rows_of(pool_df, "player_id", "player_team", "loc", "team", "opp") == [
        (20, "BOS", "Home", "BOS", "MIA"),
        (21, "MIA", "Away", "MIA", "BOS"),
        (29, "UNK", "Away", "MIA", "BOS"),
    ]


def test_fuzzy_matching_misses_no_match_within_edit_distance_two(spark):
    rng = random.Random(11)
    alphabet = "abcAB øЖж🏀"

    def apply_random_edits(name):
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(name))
            name = (
                name[:index]
                + rng.choice(["", *alphabet])
                + name[index + rng.randint(0, 1) :]
            )
        return name

    lengths = [
        rng.choice([0, 1, 2, 3, 5, 6, 7, 11, 12, 13, 20, 41]) for _ in range(1_200)
    ]
    known = {
        (n // 4, "".join(rng.choices(alphabet, k=length)))
        for n, length in enumerate(lengths)
    }
    unknown = {
        (league, apply_random_edits(name)) for league, name in sorted(known) * 2
    } - known
    expected = [
        (
            league,
            name,
            *plain.find_closest_name(
                name, [k for known_league, k in known if known_league == league]
            ),
        )
        for league, name in unknown
    ]
    name_dfs = (
        create_df(spark, "league_id bigint, name_key string", rows)
        for rows in (unknown, known)
    )
    assert_same_rows(
        find_closest_names(*name_dfs), [row for row in expected if row[2] is not None]
    )


def test_unmatched_names_match_brute_force_comparison(spark, medium_data):
    known, projected = (
        rows_of(run_sql(medium_data, get_job_sql(name)), "league_id", "name_key")
        for name in ("keyed_lines", "keyed_projections")
    )
    known = set(known)
    expected = [
        (
            league,
            name,
            n_rows,
            *plain.find_closest_name(
                name, [k for known_league, k in known if known_league == league]
            ),
        )
        for (league, name), n_rows in Counter(projected).items()
        if (league, name) not in known
    ]
    assert_same_rows(players.unmatched_names(spark, medium_data), expected)


def test_approx_roster_sizes_are_within_five_percent(spark, tmp_path):
    appearances = [(1, 1 + n % 40, f"Player {n % 30_000}") for n in range(45_000)] + [
        (2, 3, "")
    ] * 2
    rows = [
        {"league_id": k, "game_date": day(n), "player_name": name}
        for k, n, name in appearances
    ]
    result = players.approx_roster_sizes(spark, write_inputs(tmp_path, box_scores=rows))
    estimates = {row[:2]: row[2] for row in rows_of(result)}
    rosters = {}
    for league, n, name in appearances:
        for as_of_day in range(n + 1, n + 29):
            rosters.setdefault((league, as_of_day), set()).add(name)
    assert len(estimates) == len(rosters)
    for (league, n), names in rosters.items():
        assert abs(estimates[league, day(n)] - len(names)) <= 0.05 * len(names)
