"""Detect and remove benchmark contamination in training documents using only built-in functions.

Texts are tokenized into words on ASCII punctuation, space and control characters, with A-Z
lowercased. A benchmark *n-gram* is `n` consecutive words of an item, or all its words if it has
fewer. Every document word inside a matching n-gram is a *hit*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.llm.columns import (
    IDENTITY,
    select_identity_and_text,
    lower_ascii,
    null_to_empty,
    repeat_rows,
    join_findings,
)
from slatewright.session import materialize_as_parquet

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Documents are scanned in chunks of this many words, so row size is independent of document length.
CHUNK_WORDS = 256
BROADCAST_BYTES = 64 << 20


def find_hits(
    docs: DataFrame,
    items: DataFrame,
    n: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the `IDENTITY` columns, `n_words`, `hit_words` and `item_ids` for each row of `docs`.

    `items` has `item_id` and `text`. `hit_words` holds the zero-based positions of the hits, and
    `item_ids` the items with a matching n-gram; both are sorted, and empty for a clean document.
    Null and empty texts have no words. Items with a null id produce hits but are not listed.
    Duplicate items count once, while duplicate documents each get a row. Texts are never truncated,
    extra columns are ignored regardless of name, and empty input produces empty output.

    If the estimated size of the benchmark n-grams is at most `broadcast_bytes`, they are broadcast
    and no text is shuffled. Otherwise a shuffle join produces the same result.
    """
    return repeat_rows(_hits_by_identity(docs, items, n, broadcast_bytes), "copies")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    n: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows of `docs` that have no hits, unchanged."""
    joined, hits_col = _with_hit_words(docs, items, n, broadcast_bytes)
    return joined.filter(F.col(hits_col).isNull()).drop(hits_col)


def remove_hit_spans(
    docs: DataFrame,
    items: DataFrame,
    n: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove each hit word and its trailing separators from the text, keeping all rows of `docs`.

    The remaining text keeps its case and spacing. Null text stays null.
    """
    joined, hits_col = _with_hit_words(docs, items, n, broadcast_bytes)
    leading_separators = F.regexp_extract("text", f"^[{SEPARATORS}]*", 0)
    tokens = F.regexp_extract_all("text", F.lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0)

    def join_clean_tokens(tokens: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(tokens) - 1), F.col(hits_col)["hit_words"]
        )
        return F.array_join(F.transform(positions, lambda pos: tokens[pos]), "")

    # Pass the tokens as a lambda argument so they are evaluated once per text, not once per word.
    cleaned_text = F.concat(
        leading_separators, F.transform(F.array(tokens), join_clean_tokens)[0]
    )
    text = F.when(F.col(hits_col).isNull(), F.col("text")).otherwise(cleaned_text)
    return joined.withColumn("text", text).drop(hits_col)


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(text), F.lit(f"[^{SEPARATORS}]+"), 0)


def _with_hit_words(
    docs: DataFrame, items: DataFrame, n: int, broadcast_bytes: int
) -> tuple[DataFrame, str]:
    hits = _hits_by_identity(docs, items, n, broadcast_bytes).filter(
        "size(hit_words) > 0"
    )
    return join_findings(docs, hits.select(*IDENTITY, "hit_words"))


def _hits_by_identity(
    docs: DataFrame, items: DataFrame, n: int, broadcast_bytes: int
) -> DataFrame:
    ngrams = materialize_as_parquet(_benchmark_ngrams(items, n))
    row_bytes = F.octet_length("phrase") + F.octet_length(
        F.col("item_ids").cast("string")
    )
    estimated_bytes, lengths = ngrams.agg(
        F.sum(row_bytes + 16 * F.size("item_ids") + 96), F.collect_set("n_covered")
    ).first()

    words = _word_positions(select_identity_and_text(docs), n)
    if (estimated_bytes or 0) <= broadcast_bytes:
        # Most words start no benchmark n-gram, so check the first word before hashing a full one.
        first_words = ngrams.groupBy("head").agg(
            F.collect_set("n_covered").alias("lengths")
        )
        words = words.join(
            F.broadcast(first_words), F.xxhash64("word") == F.col("head"), "left"
        )
        ngrams = F.broadcast(ngrams)
    else:
        words = words.withColumn("lengths", F.lit(sorted(lengths)).cast("array<int>"))

    candidates = words.select(
        "*", F.posexplode_outer("lengths").alias("attempt", "length")
    ).select(
        *IDENTITY,
        "n_words",
        F.expr("base + place AS start"),
        F.expr("coalesce(base + place, 0) = 0 AND coalesce(attempt, 0) = 0 AS opens"),
        F.expr("slice(stretch, place + 1, length) AS window"),
    )
    joined = candidates.join(
        ngrams.drop("head"), F.xxhash64("window") == F.col("fingerprint"), "left"
    )
    is_match = F.expr("phrase IS NOT NULL AND phrase = array_join(window, ' ')")
    # Always keep each document's first row, so clean documents need no second scan.
    hit_positions = joined.filter(F.col("opens") | is_match).select(
        *IDENTITY,
        "n_words",
        F.expr("opens AND coalesce(first_of_hash, true) AS opens"),
        F.when(is_match, F.col("item_ids")).alias("item_ids"),
        F.posexplode_outer(
            F.when(is_match, F.expr("sequence(start, start + n_covered - 1)"))
        ),
    )
    return hit_positions.groupBy(*IDENTITY, "n_words").agg(
        F.expr("array_sort(collect_set(col)) AS hit_words"),
        F.expr(
            "array_sort(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
        ),
        F.expr("count_if(opens AND coalesce(pos, 0) = 0) AS copies"),
    )


def _word_positions(df: DataFrame, n: int) -> DataFrame:
    """Explode each text into one row per `word`, with at least one row per text.

    `place` is the word's index within its chunk (`stretch`), which starts at word offset `base`.
    """
    other_cols = [name for name in df.columns if name != "text"]
    return (
        df.select(*other_cols, extract_words(null_to_empty("text")).alias("words"))
        .selectExpr("*", "size(words) AS n_words")
        .selectExpr(
            "*",
            f"explode_outer(sequence(0, greatest(n_words - 1, 0), {CHUNK_WORDS})) AS base",
        )
        .selectExpr(
            *other_cols,
            "n_words",
            "base",
            f"slice(words, base + 1, {CHUNK_WORDS + n}) AS stretch",
        )
        .selectExpr(
            "*", f"posexplode_outer(slice(stretch, 1, {CHUNK_WORDS})) AS (place, word)"
        )
    )


def _benchmark_ngrams(items: DataFrame, n: int) -> DataFrame:
    """Return one row per distinct n-gram, with its hash, first-word hash and item ids."""
    words = _word_positions(items.select("item_id", "text"), n)
    ngrams = words.filter(f"base + place <= greatest(n_words - {n}, 0)").selectExpr(
        "item_id", f"slice(stretch, place + 1, {n}) AS window"
    )
    distinct = ngrams.groupBy("window").agg(
        F.expr("array_sort(collect_set(item_id)) AS item_ids")
    )
    return distinct.selectExpr(
        "xxhash64(window) AS fingerprint",
        "xxhash64(window[0]) AS head",
        "array_join(window, ' ') AS phrase",
        "size(window) AS n_covered",
        "item_ids",
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY fingerprint ORDER BY phrase) = 1 AS first_of_hash",
    )
