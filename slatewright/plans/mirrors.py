"""Sync the stored box scores, game log and projections with their input files and parsed pages.

However the input has changed since the last run, an incremental run gives the same result as a
full load into an empty warehouse, and rewrites only the league buckets of the changed days.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.functions.scoring import fantasy_points
from slatewright.operators import changes, game_log
from slatewright.operators.game_log import LEAGUE_DAY_KEYS
from slatewright.operators.groups import join_lookup, broadcast_if_small
from slatewright.season import ALL_DAYS, Days
from slatewright.session import checkpoint, materialize_as_parquet
from slatewright.sources.inputs import Inputs
from slatewright.sources.ledger import ChangeSet, FileLedger
from slatewright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TableSyncSpec:
    """Defines how `table` is synced from input `source`: apply `as_stored`, then deduplicate.

    The table may also hold rows parsed from pages, identified by the `from_pages` predicate. Each
    group of `unit` keys takes all its rows from one origin. Page rows take precedence if
    `pages_win` is set; otherwise they are used only for groups missing from the input.
    """

    table: str
    source: str
    as_stored: Callable[[DataFrame], DataFrame]
    from_pages: str = "origin = 'page'"
    unit: tuple[str, ...] = LEAGUE_DAY_KEYS
    pages_win: bool = True

    def update(
        self,
        inputs: Inputs,
        store: Warehouse,
        batch: DataFrame,
        days: Days | date,
        league_days: DataFrame | None = None,
    ) -> None:
        """Sync input file changes, then merge the page batch. A new table gets both in one write."""
        is_new = store.table(self.table).is_new()
        rewritten = self.follow_files(inputs, store, batch if is_new else None)
        if not (is_new and rewritten):
            self.merge_pages(inputs, store, batch, days, league_days)

    def follow_files(
        self,
        inputs: Inputs,
        store: Warehouse,
        page_batch: DataFrame | None = None,
        recount: bool = False,
    ) -> bool:
        """Rebuild the league-days affected by added, modified or deleted input files.

        Returns whether this was the first run, which writes the whole table. Only that run uses
        `page_batch` in place of the stored page rows. Set `recount` to rescan all input files.
        """
        table = replace(store.table(self.table), once=f"NOT {self.from_pages}")
        ledger = FileLedger(store, self.table)
        is_first_run = not ledger.versions.published()
        files = inputs.files(self.source)

        def rebuild(change_set: ChangeSet | None) -> None:
            if change_set is None:
                page_rows = (
                    table.read().filter(self.from_pages)
                    if page_batch is None
                    else page_batch
                )
                input_rows, page_rows = self._counting(
                    files.rows.drop("file"), page_rows
                )
                table.rewrite_all(page_rows.unionByName(input_rows))
            else:
                stored = (
                    table.read_partitions(change_set.days)
                    if self._by_day
                    else table.read()
                )
                input_rows, page_rows = self._counting(
                    change_set.rows_of(files), stored.filter(self.from_pages)
                )
                table.replace_groups(
                    input_rows.unionByName(change_set.within(page_rows)),
                    change_set.league_days,
                )

        ledger.follow([files], rebuild, recount)
        return is_first_run

    def fresh(self, inputs: Inputs, store: Warehouse) -> DataFrame:
        """Compute the expected table contents from the full input and the stored page rows."""
        page_rows = store.table(self.table).read().filter(self.from_pages)
        return self.combined(inputs.read(self.source), page_rows)

    def fresh_digests(
        self, inputs: Inputs, store: Warehouse, *extra_columns: str
    ) -> DataFrame:
        """Hash the `fresh` rows by league-day, deduplicating afterwards to shuffle fewer columns."""
        table = store.table(self.table)
        dfs = self._counting(
            inputs.read(self.source), table.read().filter(self.from_pages)
        )
        input_hashes, page_hashes = (
            changes.hash_rows(df.to(table.schema), LEAGUE_DAY_KEYS, *extra_columns)
            for df in dfs
        )
        return input_hashes.distinct().union(page_hashes)

    def repair(self, inputs: Inputs, store: Warehouse) -> None:
        """Reconcile the ledger and then the table against a full scan of the input.

        An incorrect ledger would retract the wrong days the next time a file changes.
        """
        if self.follow_files(inputs, store, recount=True):
            return
        table = store.table(self.table)
        changed_groups = changes.find_changed_groups(
            self.fresh_digests(inputs, store), table.read(), LEAGUE_DAY_KEYS
        )
        drifted_keys = materialize_as_parquet(changed_groups.drop("is_gone"))
        if not drifted_keys.isEmpty():
            expected = self.fresh(inputs, store).to(table.schema)
            table.replace_groups(
                join_lookup(expected, drifted_keys, LEAGUE_DAY_KEYS, "left_semi"),
                drifted_keys,
            )

    def merge_pages(
        self,
        inputs: Inputs,
        store: Warehouse,
        batch: DataFrame,
        days: Days | date,
        league_days: DataFrame | None = None,
    ) -> None:
        """Replace the page rows for `days`, or for `league_days` if given, with `batch`.

        A group that no longer has page rows reverts to its input rows. Nothing is written if the
        batch is already stored.
        """
        table = store.table(self.table)
        batch = batch.to(table.schema)
        stored = table.read(days)
        if league_days is not None:
            stored = table.read_partitions(table.parts_of(league_days))
            stored = join_lookup(stored, league_days, LEAGUE_DAY_KEYS, "left_semi")
        if not self.pages_win:
            batch = self._without(batch, stored.filter(f"NOT {self.from_pages}"))
        changed_groups = checkpoint(
            changes.find_changed_groups(
                batch, stored.filter(self.from_pages), self.unit
            )
        )
        has_deletes = changed_groups.agg(F.bool_or("is_gone")).first()[0]
        if has_deletes is None:
            return
        updates = join_lookup(batch, changed_groups, self.unit, "left_semi")
        if has_deletes and self.pages_win:
            input_rows = inputs.read(self.source, days if self._by_day else ALL_DAYS)
            input_rows = join_lookup(
                input_rows, changed_groups.filter("is_gone"), self.unit, "left_semi"
            )
            updates = updates.unionByName(self.as_stored(input_rows).distinct())
        table.replace_groups(updates, changed_groups.select(*self.unit))

    def combined(self, input_rows: DataFrame, page_rows: DataFrame) -> DataFrame:
        """Merge deduplicated input rows with page rows, in the stored schema."""
        input_rows, page_rows = self._counting(input_rows, page_rows)
        return input_rows.distinct().unionByName(page_rows)

    def _counting(
        self, input_rows: DataFrame, page_rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the input and page rows left after applying precedence, without deduplicating."""
        input_rows = self.as_stored(input_rows)
        if not self.pages_win:
            return input_rows, self._without(page_rows, input_rows)
        # Materialize the few page keys so their size is known before Spark shuffles the input.
        page_keys = materialize_as_parquet(page_rows.select(*self.unit).distinct())
        return (
            join_lookup(
                input_rows, broadcast_if_small(page_keys), self.unit, "left_anti"
            ),
            page_rows,
        )

    @property
    def _by_day(self) -> bool:
        return "game_date" in self.unit

    def _without(self, df: DataFrame, excluded: DataFrame) -> DataFrame:
        return join_lookup(
            df, excluded.select(*self.unit).distinct(), self.unit, "left_anti"
        )


def _to_stored_lines(box_scores: DataFrame) -> DataFrame:
    return box_scores.withColumns({"fp": fantasy_points(), "origin": F.lit("stored")})


def _to_stored_entries(team_games: DataFrame) -> DataFrame:
    return game_log.newest_entries(team_games, "logged_at").selectExpr(
        "*", "false AS added"
    )


def _to_stored_projections(projections: DataFrame) -> DataFrame:
    return projections.selectExpr("*", "int(NULL) AS row_idx", "'stored' AS origin")


BOX_SCORES = TableSyncSpec("box_scores", "box_scores", _to_stored_lines)
GAME_LOG = TableSyncSpec(
    "game_log", "team_games", _to_stored_entries, "added", pages_win=False
)
PROJECTIONS = TableSyncSpec(
    "projections", "projections", _to_stored_projections, unit=("slate_id",)
)
