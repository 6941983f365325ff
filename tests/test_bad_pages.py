"""Tests for truncated pages and oversized colspans. All malformed pages are synthetic."""

import random
import re
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from slatewright.operators import pages
from slatewright.plans import ingest
from slatewright.plans.page_upkeep import page_quarantine_replay
from slatewright.sources.schemas import INPUT_SCHEMAS
from slatewright.sources.warehouse import Warehouse
from slatewright.statements import get_job_sql
from slatewright.streaming.feeds import Feed
from slatewright.streaming.pages import stream_box_ingest
from tests import plain
from tests.made_up_pages import (
    BOX_HEADER,
    TEAMS,
    make_box_page,
    make_full_pool,
    make_box_score_row,
    page,
    make_projections_page,
    scoreboard,
    table,
)
from tests.rough import read_inputs
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    day,
    create_df,
    moment,
    rows_of,
    run_sql,
    started_jobs,
    write_inputs,
)

GAME = ("Cédar", 1, "Alder", 2)
OTHER_GAME = ("Alder", 3, "Cédar", 4)
OVERSIZED_COLSPAN_TABLE = (
    "<table>" + "<tr><td colspan=999999999>x</td></tr>" * 3 + "</table>"
)
PREVIOUS_DAY = {"game_date": day(37)}
VALID_PAGES = [
    scoreboard(1, GAME, **PREVIOUS_DAY),
    make_box_page(
        2,
        "ALD",
        [make_box_score_row("Ann", 1)],
        [make_box_score_row("Bo", 2)],
        **PREVIOUS_DAY,
    ),
    make_projections_page(3, make_full_pool(10), game_date=day(38)),
]
PAGE_READER_JOBS = """schedule_extract team_game_history game_count box_score_extract ingest_box_scores
    ingest_projections ingest_quality game_log_refresh daily_run stream_box_ingest""".split()


def make_truncated_page(fetch):
    return {**fetch, "html": fetch["html"] + OVERSIZED_COLSPAN_TABLE + "<table>"}


@pytest.fixture(scope="module")
def with_and_without_bad_old_fetches(request, spark, tmp_path_factory):
    superseded_fetches = [
        {
            **fetch,
            "page_id": 10 * n + fetch["page_id"],
            "fetched_at": moment(n),
            "html": html,
        }
        for n, html in enumerate(
            [
                OVERSIZED_COLSPAN_TABLE * 9,
                OVERSIZED_COLSPAN_TABLE * 9 + "<table>",
                None,
            ],
            1,
        )
        for fetch in VALID_PAGES
    ]
    base_dir = tmp_path_factory.mktemp("superseded")
    clean_dir = write_inputs(base_dir / "clean", teams=TEAMS, raw_pages=VALID_PAGES)
    dirty_dir = write_inputs(
        base_dir / "dirty", teams=TEAMS, raw_pages=superseded_fetches + VALID_PAGES
    )
    with started_jobs(request, lambda job: job(spark, dirty_dir)) as actual:
        with started_jobs(request, lambda job: job(spark, clean_dir)) as expected:
            yield actual, expected


@pytest.mark.parametrize("job", PAGE_READER_JOBS)
def test_jobs_ignore_malformed_superseded_pages(with_and_without_bad_old_fetches, job):
    actual, expected = (
        futures[job].result() for futures in with_and_without_bad_old_fetches
    )
    assert expected.num_rows
    assert_same_rows(actual, expected)


def test_page_validation_checks_only_visible_tables(spark):
    expected_problems = {
        table() * 2: None,
        table() * 2
        + "<!-- <table> --><script><table></script><style><table></style>": None,
        table() * 2 + "</table><tablet><a title='<table>'>": None,
        table() * 2 + "<TABLE class=cut><tr><td>1": "unclosed_table",
        "<table>" + table() * 2: "unclosed_table",
        "</table>" + table() * 2 + "<table>": "unclosed_table",
        table() + "<!--" + table(): "no_table",
        "<p>No games today</p>": "no_table",
        None: "no_table",
    }
    validated_df = pages.with_tables(
        create_df(spark, "n int, html string", list(enumerate(expected_problems))), 2
    )
    assert rows_of(validated_df, "n", "page_problem") == list(
        enumerate(expected_problems.values())
    )


def test_reads_cells_after_oversized_colspans_without_expansion(spark, tmp_path, root):
    def with_colspans(fetch, **spans):
        html = fetch["html"]
        for text, span in spans.items():
            html = html.replace(f"<td>{text}<", f"<td colspan={span}>{text}<")
        return {**fetch, "html": html}

    rows = [
        make_box_score_row("Ann", 7),
        ["Bo", "Didnt"],
        make_box_score_row("Cy", 1),
        ["Di", "Suspended"],
    ]
    box_page = make_box_page(2, "ALD", rows, [make_box_score_row("Ann", 9)])
    box_page = with_colspans(
        box_page, Banner="9" * 400, Starters=10**8, Ann=10**8, Didnt=10**12, Di="9" * 30
    )
    scoreboard_page = with_colspans(scoreboard(1, GAME), **{"2": 10**15})
    data_dir = write_inputs(
        tmp_path, teams=TEAMS, raw_pages=[scoreboard_page, box_page]
    )
    assert rows_of(ingest.schedule_extract(spark, data_dir), "home", "home_score") == [
        ("ALD", 2)
    ]
    box_scores_df = ingest.ingest_box_scores(spark, data_dir, warehouse=root)
    assert rows_of(box_scores_df, "player_name", "mp", "pts") == [
        ("Ann", "30:00", 7),
        ("Ann", "30:00", 9),
    ]
    away_df = ingest.box_score_extract(spark, data_dir).filter("loc = 'Away'")
    assert rows_of(away_df, "player_name", "status", "headers", "cells") == [
        ("Ann", "played", None, None),
        ("Bo", "inactive", None, None),
        ("Cy", "missing_stat", None, list(map(str, make_box_score_row("Cy", 1)))),
        ("Di", "bad_stat", None, None),
    ]
    unexpanded_df = ingest.box_score_extract(spark, data_dir, keep_spans=True).filter(
        "player_name = 'Bo'"
    )
    assert rows_of(unexpanded_df.select("cells.*")) == [(["Bo", "Didnt"], [1, 10**12])]


def test_positional_lookup_matches_colspan_expansion(spark, tmp_path):
    rng = random.Random(1)

    def make_colspan_table(*rows):
        return re.sub(
            "<td>", lambda _: f"<td colspan={rng.choice('0111123')}>", table(*rows)
        )

    def make_stat_row():
        return ["Ann", *rng.choices(range(99), k=rng.randint(8, 14))]

    colspan_tables = [
        make_colspan_table(
            ["Banner"], BOX_HEADER, make_stat_row(), make_stat_row(), make_stat_row()
        )
        for _ in range(100)
    ]
    expanded_tables = [
        table(*(row[-1] for row in plain.parse_table_rows(0, html)))
        for html in colspan_tables
    ]
    results = []
    for name, tables in (("spanned", colspan_tables), ("built", expanded_tables)):
        teams = [(n, city, code) for n in range(100) for _, city, code in TEAMS[:3]]
        fetches = [scoreboard(-n - 1, GAME, league_id=n) for n in range(100)]
        fetches += [
            page(n, "box", tables[n] * 2, league_id=n, home="ALD") for n in range(100)
        ]
        data_dir = write_inputs(tmp_path / name, teams=teams, raw_pages=fetches)
        root = tmp_path / name
        ingest.ingest_box_scores(spark, data_dir, warehouse=str(root))
        results.append(rows_of(Warehouse(spark, root).table("page_box_scores").read()))
    assert 200 < len(results[0]) < 600 and results[0] == results[1]


def test_unparseable_pages_are_fully_quarantined_until_repaired(spark, tmp_path, root):
    fetches = [
        scoreboard(1, GAME, OTHER_GAME),
        make_box_page(
            2, "ALD", [make_box_score_row("Ann", 1)], [make_box_score_row("Bo", 2)]
        ),
        make_box_page(3, "CED", [make_box_score_row("Cy", 3)], []),
        scoreboard(4, GAME, game_date=day(6)),
        make_box_page(5, "ALD", [make_box_score_row("Di", 4)], [], game_date=day(6)),
        make_projections_page(6, make_full_pool(10)),
        scoreboard(7, ("Alder", 1, "Alder", 2), league_id=2),
        make_box_page(8, "AL2", [make_box_score_row("Ed", 5)], [], league_id=2),
        scoreboard(9, GAME, fetched_at=moment(1)),
        page(10, "box", table()),
        make_box_page(11, None, [make_box_score_row("Fay", 6)], []),
        scoreboard(12, GAME, fetched_at=moment(9), http_status=503),
    ]
    corrupted_fetches = [
        make_truncated_page(fetch) if fetch["page_id"] in (2, 4, 6, 9) else fetch
        for fetch in fetches
    ]
    data_dir = write_inputs(tmp_path, teams=TEAMS, raw_pages=corrupted_fetches)
    warehouse = Warehouse(spark, root)
    assert page_quarantine_replay(spark, data_dir, warehouse=root).dropna().isEmpty()

    def get_quarantined_pages():
        box_scores_df, projections_df = (
            warehouse.quarantine(name).read() for name in ("box_scores", "projections")
        )
        return rows_of(
            box_scores_df.union(projections_df).filter("reason LIKE '%table'"),
            "source_id",
            "reason",
        )

    assert get_quarantined_pages() == [(n, "unclosed_table") for n in (2, 4, 6)] + [
        (10, "no_table")
    ]
    other_league_files = list(
        Path(root).glob("page_box_scores/*/league_bucket=2/*.parquet")
    )
    write_inputs(tmp_path, teams=TEAMS, raw_pages=fetches)
    with patch.object(pages, "parsed", wraps=pages.parsed) as parse_spy:
        result = page_quarantine_replay(spark, data_dir, warehouse=root)
    assert rows_of(result.drop("league_id", "kind", "game_date")) == [
        (1, "read", 2, "read", 2),
        (2, "quarantined", 0, "read", 2),
        (3, "read", 1, "read", 1),
        (4, "quarantined", 0, "read", 1),
        (5, "read", 0, "read", 1),
        (6, "quarantined", 0, "read", 9),
        (7, "read", 1, "read", 1),
        (8, "read", 1, "read", 1),
        (9, "superseded", 0, "superseded", 0),
        (10, "quarantined", 0, "quarantined", 0),
        (11, "read", 0, "read", 0),
    ]
    assert (
        get_quarantined_pages() == [(10, "no_table")]
        and other_league_files
        and other_league_files[0].exists()
    )
    reloaded_league_days = {
        row for call in parse_spy.mock_calls for row in rows_of(call.args[3])
    }
    assert reloaded_league_days == {(1, day(5)), (1, day(6))}


def test_refetching_url_under_new_date_removes_games_from_old_date(
    spark, tmp_path, root
):
    original_fetch = scoreboard(1, GAME, url="today")
    next_day_fetch = scoreboard(2, GAME, url="today", game_date=day(6))
    for fetches, n_rows in [
        ([original_fetch], 1),
        ([original_fetch, next_day_fetch], 0),
        ([original_fetch], 1),
    ]:
        data_dir = write_inputs(tmp_path, teams=TEAMS, raw_pages=fetches)
        result = page_quarantine_replay(spark, data_dir, day(5), root)
        assert rows_of(result, "page_id", "final_rows") == [(1, n_rows)]


def test_fetch_reconciliation_matches_reference_sql(spark, rough_data, tmp_path):
    inputs = read_inputs(rough_data)
    fetches = [
        make_truncated_page(p) if p["html"] and p["page_id"] % 5 == 0 else p
        for p in inputs["raw_pages"]
    ]
    data_dir = write_inputs(tmp_path, teams=inputs["teams"], raw_pages=fetches)
    result = page_quarantine_replay(spark, data_dir).drop("first_status", "first_rows")
    expected = run_sql(data_dir, get_job_sql("page_accounts"))
    assert set(expected["status"].to_pylist()) == {"read", "superseded", "quarantined"}
    assert_same_rows(result.toDF(*expected.column_names), expected)


def test_strict_mode_rejects_truncated_scoreboard_but_allows_day_without_games(
    spark, tmp_path
):
    no_games_page = page(1, "scoreboard", "<p>No games today</p>")
    data_dir = write_inputs(
        tmp_path,
        raw_pages=[no_games_page, make_truncated_page(scoreboard(2, game_date=day(6)))],
    )
    assert ingest.schedule_extract(spark, data_dir, day(5), strict=True).isEmpty()
    with pytest.raises(ValueError, match="unclosed_table"):
        ingest.schedule_extract(spark, data_dir, strict=True)


def test_stream_quarantines_unparseable_page_and_ingests_refetch(spark, tmp_path, root):
    data_dir = write_inputs(tmp_path, teams=TEAMS)
    landing_dir = tmp_path / "landing" / "raw_pages"
    landing_dir.mkdir(parents=True)
    quarantine = Warehouse(spark, f"{root}/streams/box_ingest").quarantine("box_scores")

    def ingest_batch(*fetches):
        file = landing_dir / f"{fetches[0]['page_id']}.parquet"
        pq.write_table(create_arrow_table(INPUT_SCHEMAS["raw_pages"], fetches), file)
        box_scores_df = stream_box_ingest(
            spark, data_dir, Feed(str(landing_dir.parent)), root
        )
        return rows_of(box_scores_df, "page_id"), rows_of(
            quarantine.read(), "source_id", "reason"
        )

    team_rows = [make_box_score_row("Ann", 1)], [make_box_score_row("Bo", 2)]
    initial_fetches = [
        scoreboard(1, GAME, OTHER_GAME),
        make_truncated_page(make_box_page(2, "ALD", *team_rows)),
    ]
    assert ingest_batch(*initial_fetches, make_box_page(3, "CED", *team_rows)) == (
        [(3,)] * 2,
        [(2, "unclosed_table")],
    )
    assert ingest_batch(make_box_page(4, "ALD", *team_rows)) == (
        [(3,)] * 2 + [(4,)] * 2,
        [],
    )
