import json
import random

import pytest

from slatewright.plans import audits, ingest, players
from slatewright.season import Days
from slatewright.sources.starter_lookups import TEAM_ALIASES, write_starter_lookups
from slatewright.sources.warehouse import Warehouse
from tests import plain
from tests.made_up_pages import (
    TEAMS,
    make_box_page,
    make_box_score_row,
    page,
    make_projection_row,
    make_projections_page,
    scoreboard,
    table,
)
from tests.rough import read_inputs
from tests.support import assert_same_rows, day, moment, rows_of, run_sql, write_inputs

# Synthetic HTML covering parser edge cases.
EDGE_CASE_PAGES = [
    None,
    "<p>No games today</p>",
    "<table></table><TABLE><TR></TR><TR><TH>A</TH ><TD></TD></TR></TABLE >",
    "<!-- <table> --><script>'<!--'</script><table><tr><th>x<style>y</style></th></tr></table>",
    "<table><thead><tr><th> a\r\n b&nbsp;</th></tr></thead><tr><td>1<br/>2 < 3</td></tr></table>",
    "<table><tr><td COLSPAN = 2>a</td><td data-colspan='3'>b</td><td colspan=0>c</td></tr></table>",
    """<table><tr><td title="colspan=9 >" colspan='3'>&lt;b&gt;&amp;amp;</td></tr></table>""",
    """<a title="<table>">x</a><table><tr><td title="a<b" id=O'Neal><i title=">">y</i></td></tr>"""
    "</table>",
    "<tablet><table><tr><td><track>\N{IDEOGRAPHIC SPACE}&#32;z </td></tr></table></tablet>",
    table(["a" + " " * 50_000 + "&amp;" + "b" * 200_000]),
]


def generate_random_html(rng):
    """Generate a page of closed, non-nested tables with random noise wherever HTML allows it."""
    attributes = [
        "",
        "",
        "",
        " class=a",
        ' title="<td> & >"',
        " colspan=2",
        " x COLSPAN='03' y ",
    ]
    noise = [
        "",
        "",
        "\r\n",
        "<!--<tr>-->",
        "<script>a</td><td>b</script>",
        "<tbody>",
        "stray",
    ]
    texts = ["7", "a=b", "é", " ", "\n", "\N{NBSP}", " < ", ">", "& "]
    texts += ["&#160;", "&lt;td&gt;", "<b>"]

    def repeat_random(make_fragment, max_count):
        return "".join(make_fragment() for _ in range(rng.randint(0, max_count)))

    def make_element(tag, content):
        opening_tag, closing_tag = (
            rng.choice([tag, tag, tag.upper(), tag.title()]) for _ in range(2)
        )
        tag_attributes = rng.choice(attributes)
        suffix = rng.choice(noise)
        return f"<{opening_tag}{tag_attributes}>{content}</{closing_tag}>{suffix}"

    def make_cell():
        content = repeat_random(lambda: rng.choice(texts + noise), 4)
        return make_element(rng.choice(["td", "td", "th"]), content)

    return repeat_random(
        lambda: make_element(
            "table",
            repeat_random(lambda: make_element("tr", repeat_random(make_cell, 4)), 3),
        ),
        3,
    )


def quarantined(spark, root, name, *columns):
    return rows_of(Warehouse(spark, root).quarantine(name).read(), *columns)


def test_extracted_tables_match_reference_html_parser(spark, small_data, tmp_path):
    pages = read_inputs(small_data)["raw_pages"]
    synthetic_html = EDGE_CASE_PAGES + [
        generate_random_html(random.Random(seed)) for seed in range(2_000)
    ]
    pages += [page(-n, "box", html) for n, html in enumerate(synthetic_html)]
    expected = [
        row for p in pages for row in plain.parse_table_rows(p["page_id"], p["html"])
    ]
    result = ingest.html_table_extract(spark, write_inputs(tmp_path, raw_pages=pages))
    assert_same_rows(result, expected)


def test_schedule_uses_latest_successful_fetch_and_quarantines_only_invalid_games(
    spark, tmp_path, root
):
    games = [
        ("Alder", 99, "Birch &amp; Bay", 101),
        ("alder", 1, "Cédar", 2),
        ("Cédar", "", "Alder"),
    ]
    pages = [
        scoreboard(9, ("Alder", 1, "Cédar", 1), fetched_at=moment(5)),
        scoreboard(1, ("Alder", 2, "Cédar", 2)),
        scoreboard(2, *games),
        scoreboard(3, ("Alder", 3, "Cédar", 3), fetched_at=moment(7), http_status=503),
        scoreboard(4, ("Alder", 4, "Cédar", 4), trailing=0, game_date=day(6)),
    ]
    data_dir = write_inputs(tmp_path, raw_pages=pages, teams=TEAMS)
    assert rows_of(ingest.schedule_extract(spark, data_dir, warehouse=root)) == [
        (2, 0, 1, day(5), "BIR", "ALD", 101, 99),
        (2, 6, 1, day(5), "ALD", "CED", None, None),
    ]
    [(reason, detail)] = quarantined(spark, root, "games", "reason", "detail")
    assert (reason, json.loads(detail)["cities"]) == ("unknown_city", ["alder"])
    with pytest.raises(ValueError, match="unknown_city.*alder"):
        ingest.schedule_extract(spark, data_dir, strict=True)


def test_box_ingest_quarantines_only_invalid_rows_and_rerun_overwrites_only_requested_days(
    spark, tmp_path, root
):
    away_rows = [
        make_box_score_row("Ann", 10),
        ["Reserves"],
        ["Ann", "Did Not Play"],
        ["Bo", "", 1, "", 5, 0, 0, 0, 1],
    ]
    home_rows = [
        make_box_score_row("Cy", "ten"),
        ["Di", "Suspended"],
        [],
        make_box_score_row("Ed", 7),
        make_box_score_row("Team Totals", 7),
    ]
    pages = [
        scoreboard(1, ("Cédar", 1, "Alder", 2), ("Alder", 1, "Cédar", 2)),
        make_box_page(2, "ALD", away_rows, home_rows),
        scoreboard(3, ("Cédar", 1, "Alder", 2), game_date=day(6)),
        make_box_page(
            4,
            "ALD",
            [make_box_score_row("Fay", 1)],
            [make_box_score_row("Gil", 2)],
            game_date=day(6),
        ),
    ]
    data_dir = write_inputs(tmp_path / "first", raw_pages=pages, teams=TEAMS)
    result = ingest.ingest_box_scores(spark, data_dir, warehouse=root)
    assert rows_of(
        result.filter("page_id = 2"), "player_name", "team", "mp", "pts", "fp"
    ) == [
        ("Ann", "CED", "30:00", 10, 10.0),
        ("Bo", "CED", None, 0, 5.0),
        ("Ed", "ALD", "30:00", 7, 7.0),
    ]
    expected_reasons = [
        ("bad_stat", 2),
        ("missing_stat", 2),
        ("no_page", None),
        ("no_page", None),
    ]
    assert (
        quarantined(spark, root, "box_scores", "reason", "source_id")
        == expected_reasons
    )

    data_dir = write_inputs(tmp_path / "second", raw_pages=[scoreboard(5)], teams=TEAMS)
    assert ingest.ingest_box_scores(spark, data_dir, day(5), root).isEmpty()
    stored_df = Warehouse(spark, root).table("page_box_scores").read()
    other_day_rows = [("Fay", [("FG", "4")]), ("Gil", [("FG", "4")])]
    assert rows_of(stored_df, "player_name", "other_stats") == other_day_rows
    assert quarantined(spark, root, "box_scores") == []


def test_projection_ingest_nulls_invalid_numbers_and_quarantines_truncated_rows(
    spark, tmp_path, root
):
    rows = [
        make_projection_row("Ann Lee", "PG", "31.5", "$10,500"),
        make_projection_row("Bo Ray", "pg", "n/a", ""),
        make_projection_row("Cy Tam", "C", 1, "$1")[:10],
        ["D\nDi Fox\nC", *range(10)],
    ]
    pages = [
        make_projections_page(1, rows),
        page(2, "projections", table(), game_date=day(6)),
    ]
    result = ingest.ingest_projections(
        spark, write_inputs(tmp_path, raw_pages=pages), Days(), root
    )
    assert rows_of(
        result, "row_idx", "player_name", "team", "opp", "fp", "salary", "is_pg"
    ) == [
        (1, "Ann Lee", "ALD", "BIR", 31.5, 10500, 1),
        (2, "Bo Ray", "ALD", "BIR", None, None, 0),
    ]
    expected_reasons = [("cut_player_cell", 1), ("incomplete_row", 1), ("no_table", 2)]
    assert (
        quarantined(spark, root, "projections", "reason", "source_id")
        == expected_reasons
    )


def test_archive_scan_matches_csv_reader_and_quarantines_corrupt_files(
    spark, medium_data, tmp_path, root
):
    # Synthetic edge-case and corrupt CSV files.
    csv_texts = [
        '\nPTS,Starters\r\n12.0,"Lee, ""Ann""\nJr."\r\n\r\n,\r\n',
        "Starters,PTS\nAnn,1\nBo",
        "Starters,PTS\nAnn,1\nBo,1.5\n",
        "Starters,PTS,FG\nAnn,1,words\n",
    ]
    files = read_inputs(medium_data)["stat_files"]
    files += [
        {
            **files[0],
            "file_id": -n,
            "file_path": "Stats/stats_2020-12-20.csv",
            "csv_text": text,
        }
        for n, text in enumerate(csv_texts, 1)
    ]
    data_dir = write_inputs(tmp_path, stat_files=files)
    result = ingest.dated_range_scan(spark, data_dir, warehouse=root)
    archived_rows = [row for file in files for row in plain.archived_lines(file)]
    assert_same_rows(result, [row for row in archived_rows if row[2].day > 10])
    quarantined_files = quarantined(spark, root, "stat_files", "source_id", "reason")
    assert [row for row in quarantined_files if row[0] < 0] == [
        (-3, "bad_stat"),
        (-2, "field_count"),
    ]


def test_history_union_includes_both_sources_and_is_idempotent(spark, rough_data, root):
    def append_fantasy_points(row):
        weights = (10, 12, 15, 30, 30, -10)
        return *row, sum(w * (stat or 0) for w, stat in zip(weights, row[-6:])) / 10

    files = read_inputs(rough_data)["stat_files"]
    expected = [
        ("file", *append_fantasy_points(row), None)
        for f in files
        for row in plain.archived_lines(f)
    ]
    columns = "league_id, game_date, player_name, team, opp, loc, mp, pts, trb, ast, blk, stl, tov"
    stored_rows = rows_of(
        run_sql(rough_data, f"SELECT {columns}, loaded_at FROM box_scores")
    )
    expected += [
        ("stored", None, *append_fantasy_points(row), loaded_at)
        for *row, loaded_at in stored_rows
    ]
    ingest.box_history_union(spark, rough_data, warehouse=root)
    assert_same_rows(
        ingest.box_history_union(spark, rough_data, warehouse=root), expected
    )


def test_archive_scan_reads_csv_directories(spark, small_data, tmp_path):
    files = read_inputs(small_data)["stat_files"]
    for file in files:
        *_, folder, name = file["file_path"].split("/")
        path = tmp_path / "stat_files" / str(file["league_id"]) / folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["csv_text"].encode())
    expected = [
        row[1:]
        for file in files
        for row in plain.archived_lines(file)
        if row[2].day > 10
    ]
    assert expected
    assert_same_rows(
        ingest.dated_range_scan(spark, str(tmp_path)).drop("file_id"), expected
    )


def test_starter_lookups_resolve_every_alias_to_known_team_code(spark, tmp_path):
    projections = [
        {"league_id": 7, "player_id": n, "team": code}
        for n, code in enumerate(TEAM_ALIASES)
    ]
    data_dir = write_inputs(
        tmp_path, projections=projections, teams=None, team_aliases=None
    )
    write_starter_lookups(spark, data_dir, league_id=7)
    result = rows_of(
        players.team_code_resolution(spark, data_dir), "raw_code", "code", "known"
    )
    assert result == sorted((*pair, True) for pair in TEAM_ALIASES.items())


def test_quality_report_counts_every_outcome(spark, tmp_path):
    pages = [
        scoreboard(1, ("Cédar", 1, "Alder", 2), ("Nowhere", 1, "Alder", 2)),
        make_box_page(
            2,
            "ALD",
            [make_box_score_row("Ann", 1), ["Bo", "Did Not Play"]],
            [make_box_score_row("Cy", 1), make_box_score_row("Di", "x")],
        ),
        page(3, "projections", table()),
    ]
    files = [(1, 1, "Stats/stats_2021-01-05.csv", moment(6), "Starters,PTS\nAnn")]
    data_dir = write_inputs(tmp_path, raw_pages=pages, teams=TEAMS, stat_files=files)
    assert rows_of(
        audits.ingest_quality(spark, data_dir), "source", "outcome", "n_items", "share"
    ) == [
        ("box_rows", "bad_stat", 1, 0.25),
        ("box_rows", "ok", 3, 0.75),
        ("games", "ok", 1, 0.5),
        ("games", "unknown_city", 1, 0.5),
        ("projection_rows", "no_table", 1, 1.0),
        ("stat_files", "field_count", 1, 1.0),
    ]
