"""Builders for synthetic scoreboard, box score and projection pages used in ingestion tests."""

from tests.support import day, moment

TEAMS = [
    (1, "Alder", "ALD"),
    (1, "Birch & Bay", "BIR"),
    (1, "Cédar", "CED"),
    (2, "Alder", "AL2"),
]
BOX_HEADER = ["Starters", "MP", "FG", "PTS", "TRB", "AST", "BLK", "STL", "TOV"]


def table(*rows):
    cells = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return "<table>" + "".join(f"<tr>{row}</tr>" for row in cells) + "</table>"


def page(page_id, kind, html, **overrides):
    defaults = {
        "league_id": 1,
        "game_date": day(5),
        "fetched_at": moment(6),
        "http_status": 200,
    }
    row = {"page_id": page_id, "kind": kind, "html": html, **defaults, **overrides}
    return {
        "url": f"https://pages.invalid/{kind}/{row['game_date']}/{row.get('home')}",
        **row,
    }


def scoreboard(page_id, *games, trailing=1, **overrides):
    """Build a scoreboard page from (away city, away score, home city, home score) tuples."""
    html = (
        "".join(table(game[:2], game[2:]) + table() * 2 for game in games)
        + table() * trailing
    )
    return page(page_id, "scoreboard", html, **overrides)


def make_box_page(page_id, home, away_rows, home_rows, header=BOX_HEADER, **overrides):
    html = "".join(
        table(["Banner"], header, *rows) + table() for rows in (away_rows, home_rows)
    )
    return page(page_id, "box", html, home=home, **overrides)


def make_box_score_row(name, points):
    return [name, "30:00", 4, points, 0, 0, 0, 0, 0]


def make_projection_row(name, pos, fp, salary):
    player_cell = "\n".join(
        [name[0], f" <a>{name}</a> ", "", pos, "BIR", "@", "ALD", "7:30PM"]
    )
    return [player_cell, fp, salary, *range(1, 9)]


def make_projections_page(page_id, rows, **overrides):
    players = table(*rows).replace("<table>", "<table><tr><th>Player</th></tr>")
    return page(
        page_id, "projections", table() * 3 + players, **{"slate_id": 50, **overrides}
    )


def make_full_pool(fp):
    positions = ["PG", "PG", "SG", "SG", "SF", "SF", "PF", "PF", "C"]
    return [
        make_projection_row(f"Player {n}", pos, fp, "$5,000")
        for n, pos in enumerate(positions)
    ]
