"""Tests for shuffle counts, shuffled columns and job parallelism. All test data is synthetic."""

import io
import re
import shutil
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

import pytest

from slatewright import session
from slatewright.operators import entries, game_log, groups, stat_lines
from slatewright.plans import mirrors, replay, styles, syncing, teams, views
from slatewright.season import ALL_DAYS
from slatewright.sources import formats, tables
from slatewright.sources.daily_files import LeagueFolders
from slatewright.sources.inputs import Inputs
from slatewright.sources.schemas import INPUT_SCHEMAS
from slatewright.sources.warehouse import Warehouse
from slatewright.streaming.box_scores import stream_projection_actuals
from slatewright.streaming.feeds import Feed
from tests.made_up_rows import (
    make_game_log_record,
    make_single_lineup_pool,
    played,
    make_saved_lineup_records,
)
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    rows_of,
    settings,
    write_inputs,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# With a 1-byte threshold, every lookup table is too large to be broadcast automatically.
TINY_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}
# Without broadcasting, the alias joins for the player name and both teams add one shuffle each.
ALIAS_JOIN_COUNT = 3


def get_shuffle_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue()
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def count_column_shuffles(df, column):
    return sum(column in columns for columns in get_shuffle_columns(df))


@contextmanager
def shuffles_of_writes():
    """Yield a list that collects the columns of each shuffle in table writes within the context."""
    shuffles, original_writer = [], formats.writer

    def spy_writer(df, file_format):
        shuffles.extend(get_shuffle_columns(df))
        return original_writer(df, file_format)

    with patch.object(formats, "writer", spy_writer):
        yield shuffles


@pytest.fixture
def data(tmp_path):
    """Write inputs for one slate and the prior game, duplicating every box score and projection."""
    return write_inputs(
        tmp_path / "data",
        projections=make_single_lineup_pool() * 2,
        box_scores=[played(f"P{n}", n, day_num) for n in range(9) for day_num in (4, 5)]
        * 2,
        team_games=[
            make_game_log_record(1, 4, "ALD", "CED", 90),
            make_game_log_record(2, 4, "CED", "ALD", 80),
        ],
        entered_lineups=make_saved_lineup_records(1, *range(9)),
    )


def test_collect_pick_rounds_preserves_all_rounds_and_duplicates(spark):
    picks_df = create_df(
        spark, "round_no int, player_id bigint", [(1, 7), (1, 7), (31, 7), (70, None)]
    )
    assert rows_of(entries.collect_pick_rounds(picks_df)) == [
        ([1, 1, 31], 7),
        ([70], None),
    ]


def test_deduplicate_lines_keeps_rows_that_differ_in_unselected_columns(spark):
    box_scores = [
        played("Ann", 3, fg=1),
        played("Ann", 3, fg=1),
        played("Ann", 3, fga=1),
    ]
    deduplicated_df = stat_lines.deduplicate_lines(
        create_df(spark, INPUT_SCHEMAS["box_scores"], box_scores), "player_name"
    )
    assert rows_of(deduplicated_df) == [("Ann", 30)] * 2


def test_initial_load_shuffles_box_scores_once_and_keeps_page_duplicates(
    spark, data, root
):
    warehouse = Warehouse(spark, root)
    schema = f"{INPUT_SCHEMAS['box_scores']}, fp double, origin string"
    page_scores_df = create_df(
        spark, schema, [played("Ann", 1, fp=1.0, origin="page")] * 2
    )
    with shuffles_of_writes() as shuffles, patch.object(groups, "PORTION_ROWS", 8):
        mirrors.BOX_SCORES.follow_files(Inputs(spark, data), warehouse, page_scores_df)
    assert sum("fga" in columns for columns in shuffles) == 1
    expected = [("Ann", "page")] * 2 + [(f"P{n}", "stored") for n in range(9)]
    assert (
        rows_of(warehouse.table("box_scores").read(), "player_name", "origin")
        == expected
    )


def test_repair_does_not_shuffle_retained_rows(spark, tmp_path, root):
    retained_rows = [played(f"P{n}", n, league_id=4) for n in range(6)]
    inputs = Inputs(
        spark,
        write_inputs(tmp_path / "data", box_scores=[played("Ann", 1), *retained_rows]),
    )
    warehouse = Warehouse(spark, root)
    mirrors.BOX_SCORES.follow_files(inputs, warehouse)
    assert (
        count_column_shuffles(
            mirrors.BOX_SCORES.fresh_digests(inputs, warehouse), "fga"
        )
        == 0
    )

    table = warehouse.table("box_scores")
    retained_names = [(row["player_name"],) for row in retained_rows]
    delete_keys_df = create_df(spark, "league_id bigint, game_date date", [(1, day(5))])
    with patch.object(tables, "FULL_FILE_ROWS", 2), settings(spark, NO_BROADCAST_CONF):
        with shuffles_of_writes() as shuffles:
            table.replace_groups(table.empty(), delete_keys_df)
        assert not any("fga" in columns for columns in shuffles)
        assert rows_of(table.read(), "player_name") == retained_names
        mirrors.BOX_SCORES.repair(inputs, warehouse)
    assert rows_of(table.read(), "player_name") == [("Ann",), *retained_names]


@pytest.mark.parametrize("broadcast_rows", [groups.BROADCAST_ROWS, 0])
def test_correcting_few_league_days_shuffles_box_scores_once(
    spark, tmp_path, root, broadcast_rows
):
    def sync_box_scores(*box_scores):
        data_dir = write_inputs(
            tmp_path / "data", box_scores=[*box_scores, played("Bo", 4, league_id=2)]
        )
        mirrors.BOX_SCORES.follow_files(Inputs(spark, data_dir), warehouse)

    warehouse = Warehouse(spark, root)
    sync_box_scores(played("Ann", 1))
    with (
        settings(spark, TINY_BROADCAST_THRESHOLD_CONF),
        patch.object(tables, "FULL_FILE_ROWS", 1),
        patch.object(groups, "BROADCAST_ROWS", broadcast_rows),
        shuffles_of_writes() as shuffles,
    ):
        sync_box_scores(played("Ann", 2), played("Ann", 2), played("Cy", 3))
    assert (sum("fga" in columns for columns in shuffles) == 1) == bool(broadcast_rows)
    expected = [("Ann", 2), ("Bo", 4), ("Cy", 3)]
    assert (
        rows_of(warehouse.table("box_scores").read(), "player_name", "pts") == expected
    )


def test_copy_task_count_scales_with_retained_bytes(spark, tmp_path, root):
    box_scores = [
        played("Ann", day_num, day_num, league_id=league_id)
        for day_num in range(1, 13)
        for league_id in (1, 4)
    ]
    warehouse = Warehouse(spark, root)
    data_dir = write_inputs(tmp_path / "data", box_scores=box_scores)
    mirrors.BOX_SCORES.follow_files(Inputs(spark, data_dir), warehouse)
    table = warehouse.table("box_scores")
    task_counts = []
    original_writer = formats.writer

    def spy_writer(df, file_format):
        task_counts.append(df.rdd.getNumPartitions())
        return original_writer(df, file_format)

    delete_keys_df = create_df(
        spark,
        "league_id bigint, game_date date",
        [(1, day(day_num)) for day_num in range(1, 13)],
    )
    original_max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with (
        patch.object(tables, "FULL_FILE_ROWS", 2),
        patch.object(session, "SPLIT_BYTES", 8000),
        patch.object(formats, "writer", spy_writer),
    ):
        table.replace_groups(table.empty(), delete_keys_df)
    assert len(task_counts) == 2 and min(task_counts) >= 12
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )
    assert rows_of(table.read(), "league_id", "pts") == [
        (4, day_num) for day_num in range(1, 13)
    ]


def test_import_task_count_does_not_scale_with_file_count(spark, tmp_path):
    for league_id in range(30):
        (tmp_path / f"{league_id}/Lineups").mkdir(parents=True)
        for day_num in range(30):
            (tmp_path / f"{league_id}/Lineups/lineup_{day(day_num)}.csv").write_text(
                "Name\nAnn\n"
            )
    files_df = LeagueFolders(spark, str(tmp_path)).daily("lineups")
    assert files_df.rdd.getNumPartitions() == 16 and files_df.count() == 900


def test_replay_shuffles_projections_once_by_player_and_once_by_matchup(spark, data):
    with settings(spark, NO_BROADCAST_CONF):
        result_df = replay.season_replay(spark, data)
        assert count_column_shuffles(result_df, "player_id") == ALIAS_JOIN_COUNT + 2
        assert rows_of(result_df, "player_id", "actual") == [(n, n) for n in range(9)]


def test_drift_detection_does_not_shuffle_full_rows(spark, data):
    drift_df = syncing.store_drift(spark, data)
    assert count_column_shuffles(drift_df, "player_name") == 0
    expected = [("box_scores", 9, 36)] * 2 + [
        ("projections", 9, 45_000),
        ("team_games", 2, 170),
    ]
    assert rows_of(drift_df, "source", "input_rows", "input_total") == expected


def test_projection_deduplication_and_orientation_share_one_shuffle(spark, data):
    with settings(spark, NO_BROADCAST_CONF):
        projections_df = views.oriented_projections(Inputs(spark, data), "mins")
        assert count_column_shuffles(projections_df, "mins") == ALIAS_JOIN_COUNT + 1
        assert rows_of(projections_df, "player_id", "loc") == [
            (n, "Home") for n in range(9)
        ]


def test_joining_actuals_does_not_reshuffle_oriented_projections(spark, data):
    inputs = Inputs(spark, data)
    with settings(spark, NO_BROADCAST_CONF):
        result_df = views.with_actuals(
            inputs, views.oriented_projections(inputs, "mins"), by_name=True
        )
        assert count_column_shuffles(result_df, "mins") == ALIAS_JOIN_COUNT + 1
        assert rows_of(result_df, "player_id", "actual") == [(n, n) for n in range(9)]


def test_player_profile_task_count_scales_with_stored_box_score_count(spark, data):
    with (
        patch.object(groups, "PORTION_ROWS", 2),
        patch.object(
            stat_lines, "named_lines", side_effect=stat_lines.named_lines
        ) as spy,
    ):
        players_df = styles.pages_to_archetypes(spark, data)
    stat_lines_df = stat_lines.named_lines(*spy.call_args.args)
    assert (
        count_column_shuffles(stat_lines_df, "fga") == 1
        and stat_lines_df.rdd.getNumPartitions() == 10
    )
    assert rows_of(players_df, "n_games") == [(2,)] * 9


def test_fantasy_ratings_do_not_shuffle_full_box_score_rows(spark, data):
    with patch.object(
        stat_lines, "fantasy_games", side_effect=stat_lines.fantasy_games
    ) as spy:
        ratings_df = teams.fantasy_defense(spark, data, day(4))
    assert count_column_shuffles(spy.call_args.args[1], "player_name") == 0
    assert rows_of(ratings_df, "defense", "drtg") == [("CED", 36)]


def test_saved_picks_join_reuses_projection_deduplication_shuffle(spark, data):
    with settings(spark, NO_BROADCAST_CONF):
        picks_df = views.oriented_picks(Inputs(spark, data), "mins")
        assert count_column_shuffles(picks_df, "mins") == ALIAS_JOIN_COUNT + 2
        assert rows_of(picks_df, "round_no", "player_id") == [(1, n) for n in range(9)]


def test_micro_batch_shuffles_projections_only_for_write_and_join(
    spark, data, tmp_path
):
    for table_name in ("projections", "box_scores"):
        (tmp_path / table_name).mkdir()
        shutil.copy(f"{data}/{table_name}.parquet", tmp_path / table_name)
    with settings(spark, NO_BROADCAST_CONF), shuffles_of_writes() as shuffles:
        matches_df = stream_projection_actuals(spark, data, Feed(str(tmp_path)))
    assert sum("player_id" in columns for columns in shuffles) == 3
    assert rows_of(matches_df, "player_id", "fp_error") == [
        (n, n - 10) for n in range(9)
    ]


@pytest.mark.parametrize(("task_rows", "n_shuffles"), [(groups.TASK_ROWS, 4), (2, 6)])
def test_box_scores_are_preaggregated_in_separate_shuffle_only_for_skewed_names(
    spark, data, task_rows, n_shuffles
):
    inputs = Inputs(spark, data)
    with (
        settings(spark, TINY_BROADCAST_THRESHOLD_CONF),
        patch.object(groups, "TASK_ROWS", task_rows),
    ):
        result_df = views.with_actuals(
            inputs, views.oriented_projections(inputs), by_name=True
        )
        assert (
            sum(
                count_column_shuffles(result_df, column)
                for column in ("name_key", "lookup_name_key")
            )
            == n_shuffles
        )
        assert rows_of(result_df, "player_id", "loc", "actual") == [
            (n, "Home", n) for n in range(9)
        ]


def test_games_are_shuffled_once_per_window_only_for_large_leagues(spark):
    def compute_ratings(league_row_threshold):
        with patch.object(teams, "LEAGUE_ROWS", league_row_threshold):
            return teams.compute_point_ratings(games_df, ALL_DAYS, lookback=9)

    game_records = [
        make_game_log_record(
            10 * league_id + day_num,
            day_num,
            "ALD",
            ("BIR", "CED")[day_num % 2],
            70 + league_id * day_num,
            league_id,
        )
        for league_id in range(1, 7)
        for day_num in range(league_id)
    ]
    games_df = game_log.get_latest_results(
        create_df(spark, INPUT_SCHEMAS["team_games"], game_records)
    )
    all_small_df, mixed_df, all_large_df = map(compute_ratings, (60, 30, 0))
    assert [
        count_column_shuffles(ratings_df, "as_of")
        for ratings_df in (all_small_df, mixed_df, all_large_df)
    ] == [0, 1, 1]
    assert len(rows_of(all_large_df)) == 205
    assert_same_rows(all_small_df, all_large_df)
    assert_same_rows(mixed_df, all_large_df)
