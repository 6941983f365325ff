"""Incremental loading of changed pages, with a status report for every fetched page."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.operators import box_pages, schedule
from slatewright.operators.game_log import LEAGUE_DAY_KEYS
from slatewright.operators.groups import join_lookup
from slatewright.operators.pages import (
    PAGE_PROBLEMS,
    URL_KEYS,
    get_latest_fetches,
    filter_successful_fetches,
)
from slatewright.plans import ingest
from slatewright.season import ALL_DAYS, Days
from slatewright.session import checkpoint, run_concurrently
from slatewright.sources.inputs import Inputs
from slatewright.sources.ledger import ChangeSet, SourceFiles, FileLedger
from slatewright.sources.warehouse import Warehouse

RESULT_PAGES = ("scoreboard", "box")
PROJECTION_PAGES = ("projections",)

# Parses and stores the pages for a date range, or for just the league-days in its last argument.
Loader = Callable[[Inputs, Warehouse, Days, DataFrame | None], object]


def page_quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    days: Days | date = ALL_DAYS,
    warehouse: str | None = None,
) -> DataFrame:
    """Load games, box scores and projections from all pages, and report each fetch's status.

    A page with an unclosed table or too few tables is quarantined in full. Later runs reload only
    the league-days whose pages have changed, which releases repaired pages and the rows that depend
    on them. Each successful fetch is `superseded`, `quarantined` or `read`. Its status and stored
    row count are reported for the previous run (`first_`, null if that run did not see the page)
    and for the current run (`final_`).
    """
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    report = store.snapshot("page_accounts")
    previous_report = (
        report.read() if report.current() else spark.createDataFrame([], report.schema)
    )

    def make_load_task(
        consumer: str, loader: Loader, kinds: Sequence[str]
    ) -> Callable[[], bool]:
        return lambda: load_changed_pages(inputs, store, consumer, loader, days, kinds)

    run_concurrently(
        spark,
        make_load_task("page_games", _load_results, RESULT_PAGES),
        make_load_task("page_projections", ingest.load_projections, PROJECTION_PAGES),
    )
    report.replace(_build_fetch_report(inputs, store, days))
    previous_status = previous_report.selectExpr(
        "page_id", "status AS first_status", "n_rows AS first_rows"
    )
    comparison = report.read().join(previous_status, "page_id", "left")
    return comparison.selectExpr(
        "* EXCEPT (status, n_rows)", "status AS final_status", "n_rows AS final_rows"
    )


def load_changed_pages(
    inputs: Inputs,
    store: Warehouse,
    consumer: str,
    load: Loader,
    days: Days | date,
    kinds: Sequence[str],
    *more: SourceFiles,
) -> bool:
    """Run `load` on league-days whose pages changed since its last run; return whether any did.

    A page counts as changed if it was added, deleted or modified. So does a superseded page, as its
    URL may have moved to another day, and a scoreboard whose league's teams have changed. Changes
    in the additional source files in `more` also trigger a reload.
    """
    days = Days.of(days)
    fetches = inputs.files("raw_pages").narrowed(
        str(days), lambda df: filter_successful_fetches(df, *kinds).filter(days.holds())
    )
    latest_pages = get_latest_fetches(
        filter_successful_fetches(inputs.read("raw_pages"), *kinds), [*URL_KEYS, "kind"]
    )
    latest_pages = latest_pages.filter(days.holds()).select(*LEAGUE_DAY_KEYS, "page_id")
    dependencies = [fetches]
    if "scoreboard" in kinds:
        teams = inputs.files("teams")
        checksum = F.expr("bit_xor(xxhash64(city, code)) AS codes")
        team_checksums = teams.rows.groupBy("league_id").agg(checksum)
        latest_pages = join_lookup(latest_pages, team_checksums, ["league_id"])
        dependencies = [fetches, teams]

    def load_league_days(change_set: ChangeSet | None) -> None:
        load(
            inputs,
            store,
            days,
            change_set and change_set.league_days.filter(days.holds()),
        )

    sources = [
        fetches,
        SourceFiles.derived("current pages", latest_pages, *dependencies),
        *more,
    ]
    return FileLedger(store, f"{consumer}_from_pages").follow(sources, load_league_days)


def _load_results(
    inputs: Inputs, store: Warehouse, days: Days, only: DataFrame | None
) -> None:
    games = checkpoint(ingest.read_validated_schedule(inputs, days, only))

    def load_games() -> None:
        ingest.overwrite_days(
            store.table("page_games"), schedule.get_valid_games(games), days, only
        )
        ingest.overwrite_days(
            store.quarantine("games"), schedule.get_rejected_games(games), days, only
        )

    def load_box_scores() -> None:
        lines, rejects = ingest.score_games(
            games, ingest.read_latest_box_pages(inputs, days, only)
        )
        run_concurrently(
            inputs.spark,
            lambda: ingest.overwrite_days(
                store.table("page_box_scores"), lines, days, only
            ),
            lambda: ingest.overwrite_days(
                store.quarantine("box_scores"), rejects, days, only
            ),
        )

    run_concurrently(inputs.spark, load_games, load_box_scores)


def _build_fetch_report(
    inputs: Inputs, store: Warehouse, days: Days | date
) -> DataFrame:
    """Derive each fetch's status and row count from the stored and quarantine tables."""
    fetches = filter_successful_fetches(
        inputs.read("raw_pages"), *RESULT_PAGES, *PROJECTION_PAGES
    )
    latest_fetches = [
        get_latest_fetches(fetches.filter("kind != 'box'"), [*URL_KEYS, "kind"]),
        box_pages.latest_per_game(fetches.filter("kind = 'box'")),
    ]
    rejects = (
        store.quarantine(name).read(days)
        for name in ("games", "box_scores", "projections")
    )
    quarantined = [df.filter(F.col("reason").isin(*PAGE_PROBLEMS)) for df in rejects]
    page_tables = [
        store.table(f"page_{name}") for name in ("games", "box_scores", "projections")
    ]
    tagged_ids = [
        *(df.selectExpr("page_id", "'current' AS sign") for df in latest_fetches),
        *(df.selectExpr("source_id", "'held'") for df in quarantined),
        *(table.read(days).selectExpr("page_id", "'row'") for table in page_tables),
    ]
    status_expr = """CASE WHEN bool_or(sign = 'held') THEN 'quarantined'
                     WHEN bool_or(sign = 'current') THEN 'read' END AS status"""
    page_stats = reduce(DataFrame.union, tagged_ids).groupBy("page_id")
    page_stats = page_stats.agg(
        F.expr(status_expr), F.expr("count_if(sign = 'row') AS n_rows")
    )
    report = fetches.filter(Days.of(days).holds()).join(page_stats, "page_id", "left")
    return report.fillna({"status": "superseded", "n_rows": 0})
