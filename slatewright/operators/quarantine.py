"""Quarantine invalid records with a reason, instead of failing the job or dropping them.

Operators that validate their input return every row with a `problem` column, null for valid rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.filter("problem IS NULL").drop("problem")


def rejected(df: DataFrame, source_id: str, *detail_cols: str) -> DataFrame:
    """Return the invalid rows in the quarantine schema, with `detail_cols` serialized as JSON."""
    return df.filter("problem IS NOT NULL").select(
        "league_id",
        "game_date",
        F.expr(f"{source_id} AS source_id"),
        F.expr("problem AS reason"),
        F.to_json(F.struct(*detail_cols)).alias("detail"),
    )
