"""Tests for jobs that are interrupted, rerun, or resumed from a previous run's output."""

from contextlib import contextmanager
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import PySparkRuntimeError

from slatewright.operators import game_log
from slatewright.plans import backfill, daily
from slatewright.statements import get_job_sql
from tests.made_up_pages import TEAMS, make_box_page, make_box_score_row, scoreboard
from tests.support import day, create_df, rows_of, write_inputs


@contextmanager
def stopping_at(module, step):
    with patch.object(module, step, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield


def patch_to_fail_if_called(module, step):
    return patch.object(module, step, side_effect=AssertionError(f"{step} ran again"))


def test_backfill_continues_after_failure_and_retries_only_failed_day(
    spark, tmp_path, root
):
    pages = [
        scoreboard(n, ("Cédar", 1, "Alder", 2), game_date=day(n)) for n in (1, 2, 3)
    ]
    pages += [
        make_box_page(10 + n, "ALD", [make_box_score_row("A", n)], [], game_date=day(n))
        for n in (1, 2, 3)
    ]
    data = write_inputs(tmp_path, raw_pages=pages, teams=TEAMS)
    original_load = backfill.load_box_scores

    def fail_on_second_day(inputs, warehouse, date_range):
        if date_range.first == date_range.last:
            original_load(inputs, warehouse, date_range)
        if day(2) in date_range:
            raise PySparkRuntimeError("made-up failure after the rows were written")

    with patch.object(backfill, "load_box_scores", fail_on_second_day):
        with pytest.raises(RuntimeError, match="unfinished: 2021-01-02$"):
            backfill.resumable_box_backfill(spark, data, warehouse=root)
    with patch.object(backfill, "load_box_scores", wraps=original_load) as load_spy:
        report_df = backfill.resumable_box_backfill(spark, data, warehouse=root)
    assert [
        (call.args[2].first, call.args[2].last) for call in load_spy.mock_calls
    ] == [(day(2),) * 2]
    assert rows_of(report_df) == [
        (1, day(n), 1, 1, 1, n, "complete") for n in (1, 2, 3)
    ]


def test_game_log_with_duplicate_entries_fails_validation(spark):
    log_df = create_df(
        spark,
        "league_id bigint, game_date date, offense string",
        [(1, day(1), "A")] * 2,
    )
    with pytest.raises(ValueError, match="repeats an entry"):
        game_log.require_unique_entries(log_df)
