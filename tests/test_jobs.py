"""Tests for behavior shared by all jobs and for the CLI that runs them."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from slatewright import cli
from slatewright.operators.actuals import with_all_matching_actuals
from slatewright.plans import ingest, players
from slatewright.season import Days
from slatewright.sources.inputs import Inputs
from tests.made_up_pages import page
from tests.made_up_rows import played
from tests.support import (
    day,
    get_executed_plan,
    rows_of,
    settings,
    started_jobs,
    write_inputs,
)


@pytest.fixture(scope="module")
def without_data(request, spark, tmp_path_factory):
    data_dir = write_inputs(tmp_path_factory.mktemp("empty"))
    with started_jobs(request, lambda job: job(spark, data_dir)) as futures:
        yield futures


def test_scans_use_date_predicate_pushdown_and_column_pruning(spark, small_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            players.player_pool(spark, small_data, Days(day(29), day(31)))
        )
    assert (
        "GreaterThanOrEqual(game_date,2021-01-01), LessThanOrEqual(game_date,2021-01-30)"
        in plan
    )
    assert (
        "struct<league_id:bigint,game_date:date,player_name:string,team:string>" in plan
    )
    assert not any(
        slow_operator in plan for slow_operator in ("NestedLoop", "Cartesian", "Python")
    )


def test_html_is_not_shuffled_when_input_has_enough_partitions(
    spark, small_data, tmp_path
):
    data_dir = write_inputs(tmp_path, raw_pages=None)
    pages_df = Inputs(spark, small_data).read("raw_pages")
    pages_df.repartition(12).write.parquet(f"{data_dir}/raw_pages.parquet")
    jobs = (
        ingest.box_score_extract,
        ingest.projection_extract,
        ingest.box_page_fetch_list,
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "12"}):
        executions = [job(spark, data_dir)._jdf.queryExecution() for job in jobs]
        for plan in (
            spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
            for execution in executions
        ):
            nodes = plan.split("\n\n")[1:]
            exchange_or_sort_nodes = [
                node for node in nodes if "Exchange" in node or "Sort" in node
            ]
            assert (
                "html" in plan
                and exchange_or_sort_nodes
                and not any("html" in node for node in exchange_or_sort_nodes)
            )


def test_colspan_is_fully_expanded_or_raises(spark, tmp_path):
    def get_row_widths(*spans):
        rows = "".join(f"<tr><td colspan={span}>x</td></tr>" for span in spans)
        data_dir = write_inputs(
            tmp_path, raw_pages=[page(1, "box", f"<table>{rows}</table>")]
        )
        return rows_of(
            ingest.html_table_extract(spark, data_dir).selectExpr("size(cells)")
        )

    assert get_row_widths("0000002", "1000000", "0" * 30 + "3") == [
        (2,),
        (3,),
        (1_000_000,),
    ]
    with pytest.raises(Exception, match="colspan of 9{30} cannot be built"):
        get_row_widths("9" * 30)


def test_join_on_skewed_name_key_produces_balanced_sorted_partitions(spark):
    league_day_exprs = ("1L AS league_id", f"DATE '{day(5)}' AS game_date")
    pick_exprs = (
        "string(id) AS name_key",
        "1 AS round_no",
        "1L AS slate_id",
        "id AS player_id",
    )
    picks_df = spark.range(300).selectExpr(*league_day_exprs, *pick_exprs)
    score_expr = "if(id % 2 = 0, 7, id % 5000) AS fp_tenths"
    actuals_df = spark.range(1_000_000).selectExpr(
        *league_day_exprs, "'150' AS name_key", score_expr
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        result = (
            with_all_matching_actuals(picks_df, actuals_df)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert len(result) == 1_000_299 and result.name_key.is_monotonic_increasing
    assert result.task.value_counts().max() < len(result) / 10
    assert (result.actual == 0.7).sum() == 500_200 and result.actual.isna().sum() == 299


def test_cli_runs_job(spark, tmp_path):
    box_scores = [
        {"league_id": 1, "game_date": day(n), "team": "ALD", "pts": n} for n in (1, 2)
    ]
    data_dir = write_inputs(tmp_path, box_scores=box_scores)
    output_dir = str(tmp_path / "result")
    cli.main(
        ["team_day_total", data_dir, "--days", "2021-01-02", "--output", output_dir]
    )
    assert rows_of(spark.read.parquet(output_dir)) == [(1, day(2), "ALD", 1, 2, 2.0)]
