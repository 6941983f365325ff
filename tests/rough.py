"""Copy the input tables and inject synthetic nulls, duplicates and other data quality issues."""

import random
from datetime import timedelta

import pyarrow.parquet as pq

from slatewright.sources.schemas import INPUT_SCHEMAS
from tests.support import write_inputs

NULLABLE_COLUMNS = {
    "raw_pages": "slate_id home http_status html",
    "box_scores": "player_name mp fg fga trb ast stl blk tov pts plus_minus",
    "team_games": "score",
    "projections": "team opp game fp salary fp_value mins",
    "entered_lineups": "player_id",
}


def read_inputs(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }


def write_dirty_inputs(source, target):
    rng = random.Random(7)
    tables = read_inputs(source)

    def inject_rows(name, count, get_overrides):
        rows = tables[name]
        rows += [
            {**row, **get_overrides(row, n)}
            for n, row in enumerate(rng.sample(rows, count))
        ]

    for name, columns in NULLABLE_COLUMNS.items():
        for row in tables[name]:
            # Seed by row content so that duplicate rows stay identical.
            row_rng = random.Random(str(row))
            row.update(
                {column: None for column in columns.split() if row_rng.random() < 0.02}
            )

    def simulate_refetch(first_id, hours, **transforms):
        return lambda row, n: {
            "page_id": first_id + n,
            "fetched_at": row["fetched_at"] + timedelta(hours=hours),
            **{column: transform(row) for column, transform in transforms.items()},
        }

    inject_rows("raw_pages", 6, simulate_refetch(10_000, 0))
    inject_rows(
        "raw_pages",
        6,
        simulate_refetch(
            11_000, 30, game_date=lambda r: r["game_date"] - timedelta(20)
        ),
    )
    inject_rows(
        "raw_pages", 9, simulate_refetch(12_000, -1, url=lambda r: r["url"] + "?mirror")
    )
    inject_rows("box_scores", 150, lambda row, n: {})
    inject_rows(
        "box_scores",
        40,
        lambda row, n: {"team": row["opp"], "opp": row["team"], "pts": n},
    )
    inject_rows("box_scores", 20, lambda row, n: {"pf": None, "plus_minus": row["pf"]})
    inject_rows(
        "box_scores",
        20,
        lambda row, n: {"loaded_at": row["loaded_at"] + timedelta(hours=17 + n)},
    )
    inject_rows(
        "box_scores", 9, lambda row, n: {"player_name": ["", " ", ' "Q",\n\\'][n % 3]}
    )
    inject_rows(
        "team_games",
        20,
        lambda row, n: {"log_id": 10_000 + n, "score": [None, 90][n % 2]},
    )
    inject_rows(
        "team_games",
        6,
        lambda row, n: {"log_id": 11_000 + n, "defense": [row["offense"], "é"][n % 2]},
    )
    inject_rows("team_games", 3, lambda row, n: {"log_id": 12_000 + n, "league_id": 99})
    inject_rows(
        "projections",
        30,
        lambda row, n: {"player_id": 10_000 + n, "salary": 3_333 + 7 * n},
    )
    inject_rows("projections", 30, lambda row, n: {"player_id": 11_000 + n})
    inject_rows(
        "projections",
        4,
        lambda row, n: {"player_id": 12_000 + n, "salary": [0, -100][n % 2]},
    )
    inject_rows(
        "projections",
        8,
        lambda row, n: {
            "player_id": 13_000 + n,
            "game_date": row["game_date"] + timedelta(1),
        },
    )
    inject_rows("projections", 100, lambda row, n: {})
    inject_rows("entered_lineups", 100, lambda row, n: {})
    inject_rows(
        "entered_lineups", 4, lambda row, n: {"round_no": 30 + n, "player_id": None}
    )
    inject_rows("teams", 2, lambda row, n: {"city": f"Old {row['city']}"})
    return write_inputs(target, **tables)
