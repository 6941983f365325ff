"""Exact substring deduplication using suffix arrays.

A single corpus-wide suffix array cannot be distributed across machines. Instead, texts are split
into fragments and partitioned by content so that equal substrings land in the same shard. Each
shard's suffix array is built by external induced sorting. Identical fragments are counted and
sorted only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.llm.census import KeyCounter, choose_num_partitions
from slatewright.llm.columns import (
    IDENTITY,
    hash_bucket,
    select_identity_and_text,
    null_to_empty,
    join_findings,
)
from slatewright.llm.fragments import Fragmenter, find_shard_repeats
from slatewright.llm.induced_sort import MAX_DEPTH
from slatewright.llm.piles import collapse_large_groups
from slatewright.llm.staging import stage
from slatewright.operators.groups import join_lookup, build_output_schema

FRAGMENT_SCHEMA = "offset long, n_bytes long, route long, digest binary, data binary"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
# Length of a fifty-word passage, assuming five bytes per word including the space.
PASSAGE_BYTES = 250


@dataclass(frozen=True)
class SizeConfig:
    """Partition sizes and spill threshold. These never affect the result.

    `block` and `shard` are the bytes of text a task fragments or sorts at a time, respectively.
    A shard with more than `page` suffixes is sorted on disk.
    """

    block: int = 4 << 20
    shard: int = 4 << 20
    page: int = 1 << 22


def find_repeats(
    docs: DataFrame, length: int = 400, sizes: SizeConfig = SizeConfig()
) -> DataFrame:
    """Return the identity of each document with repeats and the UTF-8 byte `spans` to remove.

    A byte is removed if it lies in a window of `length` bytes that also occurs elsewhere, in the
    same document or another, including overlapping matches. All occurrences are removed. Spans are
    maximal and sorted.
    """
    if not 0 < length <= MAX_DEPTH:
        raise ValueError(f"The length must be from 1 to {MAX_DEPTH}.")
    size = F.octet_length("data")
    texts = (
        select_identity_and_text(docs)
        .select(*IDENTITY, _to_binary("text").alias("data"))
        .filter(size >= length)
    )
    texts, n_bytes = collapse_large_groups(
        texts, texts.withColumn("weight", size), sizes.block
    )
    texts = texts.select(F.struct(*IDENTITY).alias("source"), "data")
    windows = _find_repeated_windows(texts, n_bytes, length, (length + 1) // 2, sizes)

    byte_range = F.struct(
        F.col("first").alias("start"), (F.col("end") + length - 1).alias("end")
    )
    parts = windows.groupBy("source").agg(
        F.array_sort(F.collect_set(byte_range)).alias("parts")
    )
    span_starts = (
        "filter(parts, (part, i) -> i = 0 OR part.start > get(parts, i - 1).end)"
    )
    span_ends = (
        "filter(parts, (part, i) -> nvl(part.end < get(parts, i + 1).start, true))"
    )
    spans = f"zip_with({span_starts}, {span_ends}, (a, b) -> struct(a.start AS start, b.end AS end))"
    return stage(parts.selectExpr("source.*", f"{spans} AS spans"))


def cut_repeats(
    docs: DataFrame, length: int = 400, sizes: SizeConfig = SizeConfig()
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each row of `docs`.

    Null text is treated as empty, and texts shorter than `length` are unchanged. Duplicate rows
    count as repeats of each other, and rows with null or duplicate ids are processed normally.
    Texts are never truncated, other columns are ignored regardless of name, and empty input
    produces no rows.
    """
    joined, findings_col = join_findings(
        docs.select("doc_id", "text"), find_repeats(docs, length, sizes)
    )
    return joined.select(*_cut_columns(F.col(findings_col)["spans"]))


def remove_repeats(
    docs: DataFrame, length: int = 400, sizes: SizeConfig = SizeConfig()
) -> DataFrame:
    """Return all rows of `docs` with repeats removed from `text`, which may leave it empty.

    Partially removed multi-byte characters are dropped entirely. Null text stays null.
    """
    joined, findings_col = join_findings(docs, find_repeats(docs, length, sizes))
    return joined.withColumn(
        "text", _remaining_text(F.col(findings_col)["spans"])
    ).drop(findings_col)


def cut_at_two_lengths(
    docs: DataFrame,
    length: int = 400,
    short_length: int = PASSAGE_BYTES,
    sizes: SizeConfig = SizeConfig(),
) -> DataFrame:
    """Return `cut_repeats` at `length`, plus the `text` from `remove_repeats` at `short_length`.

    The results of both searches are combined first so that the texts are joined only once.
    """
    if short_length > length:
        raise ValueError("The second length must not exceed the first.")
    short_repeats, long_repeats = (
        find_repeats(docs, min_length, sizes) for min_length in (short_length, length)
    )
    combined = join_lookup(
        short_repeats.withColumnRenamed("spans", "shorter"), long_repeats, IDENTITY
    )
    joined, findings_col = join_findings(docs.select("doc_id", "text"), combined)
    remaining_text = _remaining_text(F.col(findings_col)["shorter"]).alias("text")
    return joined.select(*_cut_columns(F.col(findings_col)["spans"]), remaining_text)


def _cut_columns(spans: Column) -> list[Column]:
    data = _to_binary("text")
    return [
        F.col("doc_id"),
        F.octet_length(data).cast("long").alias("n_bytes"),
        F.coalesce(spans, F.array().cast(SPANS_TYPE)).alias("spans"),
        F.coalesce(_without(data, spans, b"".join, "binary"), data).alias("kept"),
    ]


def _remaining_text(spans: Column) -> Column:
    def decode_and_concat(parts: Iterator[bytes]) -> str:
        return "".join(part.decode(errors="ignore") for part in parts)

    return F.coalesce(
        _without(_to_binary("text"), spans, decode_and_concat, "string"), "text"
    )


def _find_repeated_windows(
    texts: DataFrame, n_bytes: int, length: int, anchor_length: int, sizes: SizeConfig
) -> DataFrame:
    """Return disjoint ranges [`first`, `end`) of repeated-window start offsets for each `source`.

    A route is skewed (`crowded`) if its distinct fragments would fill much of a shard, as happens
    around a passage shared by many documents. Its fragments are split again with full windows as
    anchors, which strips the surrounding context that made them distinct.
    """
    spark = texts.sparkSession
    is_full_window = anchor_length == length
    # Full-window anchors produce one key per byte.
    n_blocks = choose_num_partitions(
        spark, n_bytes, sizes.block / (8 if is_full_window else 1)
    )
    key_counter = KeyCounter(
        n_blocks if is_full_window else -(-n_blocks // 4), ("top",)
    )
    fragments = stage(
        _split_into_fragments(
            texts, Fragmenter(length, anchor_length, key_counter), n_blocks
        )
    )

    fragment_stats = fragments.groupBy("route", "digest", "n_bytes").agg(
        F.expr("count(*) > 1 AS copied"), F.min("block").alias("block")
    )
    routes = fragment_stats.groupBy("route").agg(
        F.expr(f"""CASE WHEN bool_and(copied) THEN 'settled'
                     WHEN sum(n_bytes) > {sizes.shard // 8} AND NOT {is_full_window} THEN 'crowded'
                     ELSE 'sorted' END AS fate""")
    )
    fragment_stats = stage(join_lookup(fragment_stats, routes, ["route"]))
    bytes_by_status = dict(fragment_stats.groupBy("fate").sum("n_bytes").collect())

    def get_distinct_fragments(status: str) -> DataFrame:
        selected = fragment_stats.filter(F.col("fate") == status)
        return fragments.filter("data IS NOT NULL").join(
            selected, ["digest", "block"], "left_semi"
        )

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_shard_repeats(batches, length, sizes.page)

    shard = hash_bucket(
        choose_num_partitions(spark, bytes_by_status.get("sorted"), sizes.shard),
        "route",
    ).alias("shard")
    shards = (
        get_distinct_fragments("sorted")
        .select(shard, "digest", "data")
        .groupBy("shard")
    )
    windows = stage(
        shards.applyInArrow(sort_shard, "digest binary, first long, end long")
    )
    if "crowded" in bytes_by_status:
        skewed = get_distinct_fragments("crowded").selectExpr(
            "digest AS source", "data"
        )
        windows = windows.union(
            _find_repeated_windows(
                skewed, bytes_by_status["crowded"], length, length, sizes
            )
        )

    duplicates = fragment_stats.filter("copied").selectExpr(
        "digest", "0L", f"n_bytes - {length} + 1"
    )
    windows = windows.join(duplicates, "digest", "left_anti").union(duplicates)
    occurrences = fragments.select("digest", "source", "offset").join(windows, "digest")
    return occurrences.selectExpr(
        "source", "offset + first AS first", "offset + end AS end"
    )


def _split_into_fragments(
    texts: DataFrame, fragmenter: Fragmenter, n_blocks: int
) -> DataFrame:
    block = hash_bucket(n_blocks, "source").alias("block")
    texts = texts.select(block, F.xxhash64("source").alias("tag"), "source", "data")
    blocks = texts.groupBy("block")
    key_counter = fragmenter.census
    partial_counts = blocks.applyInArrow(
        lambda rows: fragmenter.offer(rows), key_counter.schema
    )
    cogrouped = blocks.cogroup(key_counter.answers(partial_counts).groupBy("block"))
    schema = build_output_schema(texts, ["block", "source"], FRAGMENT_SCHEMA)
    return cogrouped.applyInArrow(
        lambda rows, key_stats: fragmenter.cut(rows, key_stats), schema
    )


def _to_binary(column: str) -> Column:
    return null_to_empty(column).cast("binary")


def _without(data: Column, spans: Column, concat_fn, result_type: str) -> Column:
    """Remove `spans` and combine the rest with `concat_fn`. Texts without spans stay in the JVM."""

    def remove_spans(data: bytes, spans: list[dict]) -> bytes | str:
        starts = [0, *(s["end"] for s in spans)]
        ends = [*(s["start"] for s in spans), len(data)]
        return concat_fn(data[start:end] for start, end in zip(starts, ends))

    def remove_spans_batch(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        pairs = zip(texts, all_spans.to_pylist())
        cleaned = [spans and remove_spans(text.as_py(), spans) for text, spans in pairs]
        return pa.array(cleaned, pa.type_for_alias(result_type))

    # Mark as nondeterministic so a downstream filter won't rerun it in a second Python worker per task.
    remove_spans_udf = F.arrow_udf(remove_spans_batch, result_type).asNondeterministic()
    return remove_spans_udf(F.when(spans.isNotNull(), data), spans)
