"""Read the input tables from a single data directory.

Each table is a file or directory named `<table>.parquet`, falling back to `<table>.csv` with a
header. The `stat_files` archive can also be raw daily files under `stat_files/<league_id>/`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slatewright.season import ALL_DAYS, Days
from slatewright.sources import folders, formats
from slatewright.sources.daily_files import LeagueFolders
from slatewright.sources.ledger import SourceFiles
from slatewright.sources.schemas import INPUT_SCHEMAS

FORMATS = ("parquet", "csv")
# These tables are optional for the stores, because pages can supply the same data.
OPTIONAL_TABLES = ("team_games",)


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    folder: str

    def read(self, table_name: str, days: Days | date = ALL_DAYS) -> DataFrame:
        """Read a table with its declared schema, filtered to the given game dates."""
        path = self._path(table_name)
        reader = formats.build_reader(
            self.spark, self._format(table_name), INPUT_SCHEMAS[table_name]
        )
        # Drop columns that partition discovery adds for subdirectories such as `delivery=1`.
        df = reader.load(path).selectExpr(
            *StructType.fromDDL(INPUT_SCHEMAS[table_name]).names
        )
        return df if days == ALL_DAYS else df.filter(Days.of(days).holds())

    def files(self, table_name: str) -> SourceFiles:
        """Return a table's rows and file listing, for change tracking by a ledger."""
        if table_name in OPTIONAL_TABLES and not self.has(table_name):
            return SourceFiles.none(
                self.spark.createDataFrame([], INPUT_SCHEMAS[table_name])
            )
        return SourceFiles.of(
            self.spark, self._path(table_name), lambda: self.read(table_name)
        )

    def stat_files(self, days: Days) -> DataFrame:
        """Read archived files, one per row, covering at least the given days."""
        if self.has("stat_files") or "stat_files" not in self._entries:
            return self.read("stat_files")
        return LeagueFolders(self.spark, f"{self.folder}/stat_files").daily(
            "box_scores", days
        )

    def has(self, table_name: str) -> bool:
        return self._format(table_name) is not None

    def _path(self, table_name: str) -> str:
        if not self.has(table_name):
            raise FileNotFoundError(
                f"{self.folder} has no {table_name}.parquet or {table_name}.csv"
            )
        return f"{self.folder}/{table_name}.{self._format(table_name)}"

    def _format(self, table_name: str) -> str | None:
        return next(
            (suffix for suffix in FORMATS if f"{table_name}.{suffix}" in self._entries),
            None,
        )

    @cached_property
    def _entries(self) -> list[str]:
        return folders.list_children(self.spark, str(self.folder))
