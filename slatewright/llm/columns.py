"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite document key that tolerates null or repeated ids. Rows with equal keys are duplicates.
IDENTITY = ["doc_id", "variant"]
# Rows are replicated in chunks of this size to bound array length for large duplicate groups.
RUN_LENGTH = 1 << 16


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_to_empty(column: str) -> Column:
    return F.coalesce(column, F.lit(""))


def hash_bucket(count: int | Column, *columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed bucket from 0 to `count` - 1."""
    return F.pmod(F.xxhash64(*columns), F.lit(count))


def select_identity_and_text(docs: DataFrame) -> DataFrame:
    """Select the `IDENTITY` columns and text, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"),
        _text_hash().alias("variant"),
        null_to_empty("text").alias("text"),
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join `findings` to `docs` on `IDENTITY`, as one struct column that is null if unmatched.

    Returns the joined DataFrame and the struct's name, which never collides with a `docs` column.
    """
    name = unique_column_name(docs, "finding")
    struct_df = findings.select(F.struct("*").alias(name))
    same_id = F.col("doc_id").eqNullSafe(F.col(name)["doc_id"])
    return (
        docs.join(
            struct_df, same_id & (_text_hash() == F.col(name)["variant"]), "left"
        ),
        name,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row by the value in the column named by `count`, then drop that column."""
    chunks = df.withColumn(
        count, F.explode(F.sequence(F.col(count), F.lit(1), F.lit(-RUN_LENGTH)))
    )
    repeats = F.sequence(F.lit(1), F.least(F.col(count), F.lit(RUN_LENGTH)))
    return chunks.withColumn(count, F.explode(repeats)).drop(count)


def _text_hash() -> Column:
    return F.xxhash64(null_to_empty("text"))
