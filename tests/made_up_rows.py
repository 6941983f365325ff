"""Builders for synthetic input table rows."""

from tests.support import day, moment

LINEUP_POSITIONS = ["PG", "PG", "SG", "SG", "SF", "SF", "PF", "PF", "C"]


def played(name, pts, on=5, **overrides):
    game = {
        "league_id": 1,
        "game_date": day(on),
        "team": "ALD",
        "opp": "CED",
        "loc": "Home",
    }
    return {
        **game,
        "player_name": name,
        "pts": pts,
        "loaded_at": moment(on + 1),
        **overrides,
    }


def make_projection_record(player_id, name, fp, on=5, **overrides):
    slate = {
        "slate_id": 1,
        "league_id": 1,
        "game_date": day(on),
        "loaded_at": moment(on),
    }
    player = {
        "player_id": player_id,
        "player_name": name,
        "pos": "C",
        "fp": fp,
        "salary": 5000,
    }
    return {**slate, "team": "ALD", "opp": "CED", **player, **overrides}


def make_single_lineup_pool(fp=10, **overrides):
    """Build projection records for players P0 to P8, who form exactly one lineup."""
    return [
        make_projection_record(n, f"P{n}", fp, pos=pos, **overrides)
        for n, pos in enumerate(LINEUP_POSITIONS)
    ]


def make_game_log_record(
    log_id, on, offense, defense, score, league_id=1, arrived=None
):
    return (
        log_id,
        league_id,
        day(on),
        offense,
        defense,
        score,
        moment(arrived or on + 1),
    )


def make_saved_lineup_records(round_no, *player_ids, slate_id=1):
    return [(slate_id, round_no, player_id, moment(5)) for player_id in player_ids]
