import csv
import html
import io
import random
import unicodedata
from datetime import date
from html.entities import html5

from pyspark.sql import functions as F

from slatewright.functions import dates, markup, names, scoring, text
from slatewright.season import Days
from tests import plain
from tests.support import day, create_df, moment, rows_of


def assert_column_function(spark, function, cases):
    df = create_df(spark, "x string", [(x,) for x in cases])
    assert dict(df.select("x", function(F.col("x"))).collect()) == cases


def test_parse_count_requires_one_to_nine_ascii_digits(spark):
    valid_cases = {"0": 0, "007": 7, "999999999": 999_999_999}
    invalid_inputs = [
        "",
        "1234567890",
        "-1",
        "+1",
        "1.0",
        " 1",
        "1\n",
        "\N{ARABIC-INDIC DIGIT THREE}",
        None,
    ]
    assert_column_function(
        spark, text.parse_count, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_money_strips_first_character_and_commas(spark):
    valid_cases = {"$10,500": 10500, "$900": 900, "€1,,2": 12, "4500": 500}
    assert_column_function(
        spark,
        text.parse_money,
        valid_cases | dict.fromkeys(["", "$", "$-5", "$1.50", "N/A"]),
    )


def test_parse_decimal_requires_plain_decimal_notation(spark):
    valid_cases = {"4": 4.0, "-0.5": -0.5, "+.5": 0.5}
    assert_column_function(
        spark,
        text.parse_decimal,
        valid_cases | dict.fromkeys(["", ".", "1e3", "NaN", "1,0", "1d"]),
    )


def test_parse_whole_number_requires_int32_value(spark):
    valid_cases = {"12": 12, "12.0": 12, "-3.00": -3, "+2147483647": 2**31 - 1}
    assert_column_function(
        spark,
        text.parse_whole_number,
        valid_cases | dict.fromkeys(["12.5", "2147483648", " 1", "x"]),
    )


def test_lines_are_trimmed_and_blank_ones_dropped(spark):
    cell = "A. Lee\n \N{NBSP}Alex  Lee\t\n\N{EM SPACE}\n\nC"
    assert_column_function(
        spark, text.filled_lines, {cell: ["A. Lee", "Alex  Lee", "C"], "": []}
    )


def test_name_key_normalizes_player_names(spark):
    cases = {
        "A.J. Núñez Jr.": "AJ Nunez",
        "Sam St. Clair": "Sam St.",
        "S.olo.": "Solo",
        "Bjørn Łađa": "Bjørn Łađa",
        "Jose\N{COMBINING ACUTE ACCENT} Šarić": "Jose Saric",
        "Пётр Άλφα": "Петр Αλφα",
        "Two  Spaces": "Two ",
        " Le.ading Space": " Le.ading",
        "No.\N{NBSP}Break. Second Third": "No\N{NBSP}Break Second",
        "": "",
        None: None,
    }
    assert_column_function(spark, names.name_key, cases)


def test_strip_accents_handles_all_unicode_scripts(spark):
    characters = (
        chr(code_point)
        for code_point in range(0x30000)
        if not 0xD800 <= code_point < 0xE000
    )
    composed = "".join(c for c in characters if unicodedata.normalize("NFD", c) != c)
    words = [composed[start : start + 7] + "a" for start in range(0, len(composed), 7)]
    assert_column_function(
        spark, names.strip_accents, {word: plain.strip_accents(word) for word in words}
    )


def test_decode_entities_matches_single_pass_html_unescape(spark):
    named_entities = [f"a&{name} b" for name in html5]
    numeric_entities = [
        "&#233;",
        "&#xE9",
        "&#X1f600;",
        "&#0000065;",
        "&#150;",
        "&#0;",
        "&#xD800;",
    ]
    edge_cases = [
        "&#99999999999999999999;",
        "&amp;lt;",
        "&#38;amp;",
        "A & B",
        "&#;",
        "&#x",
        "&what;",
        "&",
    ]
    assert_column_function(
        spark,
        markup.decode_entities,
        {x: html.unescape(x) for x in named_entities + numeric_entities + edge_cases},
    )


def test_daily_file_date_parses_only_valid_paths(spark):
    invalid_paths = ["Stats/stats_2021-02-30.csv", "stats/stats_2021-01-05.csv"]
    invalid_paths += ["Stats/stats_2021-1-5.csv", "Stats/stats_2021-13-05.csv"]
    invalid_paths += [
        "Stats/stats_2021-01-05.csv.bak",
        "Stats/stats_2021-01-05 (copy).csv",
    ]
    cases = {"a/Stats/stats_2021-01-05.csv": day(5)} | dict.fromkeys(invalid_paths)
    assert_column_function(
        spark, lambda path: dates.daily_file_date("box_scores", path), cases
    )


def test_date_keys_and_spines(spark):
    df = create_df(
        spark, "a date, b date, at timestamp", [(day(9), day(11), moment(9, 23))]
    )
    keys_df = df.select(
        dates.box_page_key("a", F.lit("BOS")),
        dates.daily_file_path("lineups", "a"),
        dates.date_spine(F.col("a"), F.col("b")),
        dates.date_spine(F.col("b"), F.col("a")),
        dates.utc_date("at"),
    )
    spine = [day(9), day(10), day(11)]
    assert rows_of(keys_df) == [
        ("202101090BOS", "Lineups/lineup_2021-01-09.csv", spine, None, day(9))
    ]


def test_windows_never_start_before_the_season():
    assert Days.window(day(20), 15) == Days(day(5), day(20))
    assert Days.window(date(2020, 12, 25), 15) == Days(
        date(2020, 12, 22), date(2020, 12, 25)
    )
    assert date(2020, 12, 20) not in Days.window(date(2020, 12, 20), 15)


def test_fantasy_points_are_exact(spark):
    stat_lines = [(25, 10, 5, 2, 1, 3), {"tov": 2}, {"trb": 3}, (2**31 - 1,) * 6]
    df = create_df(
        spark, "pts int, trb int, ast int, blk int, stl int, tov int", stat_lines
    )
    scores_df = df.select(
        scoring.fantasy_points(), scoring.fantasy_points({"trb": 1.25})
    )
    expected = [(50.5, 12.5), (-2.0, 0.0), (3.6, 3.75), (18683107728.9, 2684354558.75)]
    assert [tuple(row) for row in scores_df.collect()] == expected


def test_stddev_is_exact_at_any_magnitude(spark):
    scores_by_player = {
        "one": [7],
        "equal": [333] * 7,
        "huge": [10**11, 10**11 + 10, 10**11 + 20],
    }
    df = create_df(
        spark,
        "who string, fp_tenths bigint",
        [(player, x) for player in scores_by_player for x in scores_by_player[player]],
    )
    stats_df = (
        df.groupBy("who")
        .agg(*scoring.aggregate_moments())
        .withColumns(scoring.mean_and_stddev())
    )
    expected = [("equal", 33.3, 0.0), ("huge", 10**10 + 1, 1.0), ("one", 0.7, 1.0)]
    assert rows_of(stats_df, "who", "mean_fp", "std_fp") == expected
