"""Read CSV files under `root/<league_id>/` as a table with one row per file.

Filters use only file metadata, so Spark never opens non-matching files.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from slatewright.functions.dates import daily_file_date
from slatewright.season import ALL_DAYS, Days

# Without this cap, Spark launches one task per 32 files, however small, in the scan and in each
# downstream step.
TASKS_PER_CORE = 4


class LeagueFolders:
    """Reader for per-league directories that reuses one file listing across datasets."""

    def __init__(self, spark: SparkSession, root: str):
        self._files = spark.read.text(root, wholetext=True, recursiveFileLookup=True)

    def daily(self, dataset: str, days: Days = ALL_DAYS) -> DataFrame:
        """Read a dataset's files for the given days, using the `stat_files` schema."""
        dated_files = self._files.withColumn(
            "game_date", daily_file_date(dataset, "_metadata.file_path")
        )
        return _filter_and_parse_paths(
            dated_files.filter(days.holds()).filter("game_date IS NOT NULL"),
            "[^/]+/[^/]+",
        )

    def undated(self, file_name: str) -> DataFrame:
        """Read `file_name` from each league's directory, using the `stat_files` schema."""
        return _filter_and_parse_paths(self._files, re.escape(file_name))


def _filter_and_parse_paths(files: DataFrame, path_pattern: str) -> DataFrame:
    league_path_regex = rf"r'/([0-9]+)/({path_pattern})\z'"
    return (
        files.filter(f"_metadata.file_path RLIKE {league_path_regex}")
        .selectExpr(
            f"bigint(regexp_extract(_metadata.file_path, {league_path_regex}, 1)) AS league_id",
            f"regexp_extract(_metadata.file_path, {league_path_regex}, 2) AS file_path",
            "_metadata.file_modification_time AS written_at",
            "value AS csv_text",
        )
        .selectExpr("xxhash64(league_id, file_path) AS file_id", "*")
        .coalesce(TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism)
    )
