"""Pack documents into training sequences using best-fit decreasing bin packing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a sequence are split, into full windows plus a remainder. Pieces are assigned, longest first,
to the open sequence with the smallest remaining capacity that fits them.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from slatewright.llm.columns import hash_bucket
from slatewright.llm.tokens import Encoder
from slatewright.operators.groups import join_lookup
from slatewright.session import materialize_as_parquet

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACEMENT_SCHEMA = "pool long, piece_id long, sequence_id long, offset long"
SEQUENCE_SCHEMA = (
    "sequence_id long, ids binary, doc_ids array<long>, lengths array<long>"
)
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Large batches contain more repeated words; processing them in parts keeps task memory low.
TEXT_BATCH_BYTES = 16 << 20
PART_BYTES = 1 << 20


@dataclass(frozen=True)
class Packing:
    """Tokenized document `pieces` and their placements (`places`), with `piece_id` as the join key.

    Each piece has a `doc_id`, its token offset in the document (`start`), its `length`, the
    document's token count (`doc_tokens`), and its token `ids` encoded as little-endian uint32.
    Each placement has a `sequence_id` and an `offset` within that sequence. Sequence IDs are unique
    but not consecutive. `pooled` is `pieces` plus the assigned `pool`, in the range [0, `n_pools`).
    """

    pieces: DataFrame
    pooled: DataFrame
    places: DataFrame
    window: int
    n_pools: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence, with padded `ids` and its pieces' `doc_ids` and `lengths`.

        Sequences never span pools, so token IDs are shuffled once, to one partition per pool, and
        never sorted. Each task holds a single copy of them and emits sequences in small batches.
        """
        partitioned_df = self.pooled.repartitionById(
            self.n_pools, F.col("pool").cast("int")
        )
        return partitioned_df.mapInArrow(
            partial(_fill_sequences, self.window, pad_id), SEQUENCE_SCHEMA
        )


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 2048,
    end_id: int = 1,
    pool_size: int = 100_000,
) -> Packing:
    """Tokenize documents, append `end_id` to each, and pack them into sequences of `window` tokens.

    The tokenizer file is only needed on the driver and defaults to the byte-level BPE in
    `TOKENIZER_DIR`. Null or empty text yields only the end token. Duplicate rows and rows with a
    null ID are packed like any other. Ties in length are broken by `doc_id` and `start`.
    Other columns are ignored regardless of name, and empty input produces no pieces.

    Pieces are hash-partitioned into pools of about `pool_size`, each packed by one task using only
    the lengths. Pools of that size need barely more padding than a single global pool would.
    """
    if window < 1:
        raise ValueError("A sequence must hold at least one id.")
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenize = partial(
        _tokenize_and_split, Path(path).read_text(encoding="utf-8"), window, end_id
    )
    pieces_df = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, PIECE_SCHEMA
    )
    pieces_df = materialize_as_parquet(
        pieces_df.withColumn("piece_id", F.monotonically_increasing_id())
    )

    n_pools = max(1, math.ceil(pieces_df.count() / pool_size))
    pooled_df = pieces_df.withColumn("pool", hash_bucket(n_pools, "doc_id", "start"))
    # A pool is skewed only when many rows share a doc_id. Redistribute its pieces to extra pools.
    skewed_df = materialize_as_parquet(
        pooled_df.groupBy("pool").count().filter(f"count > {2 * pool_size}")
    )
    if n_extra_pools := math.ceil(
        (skewed_df.agg(F.sum("count")).first()[0] or 0) / pool_size
    ):
        pool_expr = F.nvl2(
            "count", n_pools + hash_bucket(n_extra_pools, "piece_id"), "pool"
        )
        pooled_df = (
            join_lookup(pooled_df, skewed_df, ["pool"])
            .withColumn("pool", pool_expr)
            .drop("count")
        )
    pools = pooled_df.select("piece_id", "doc_id", "start", "length", "pool").groupBy(
        "pool"
    )
    placements_df = pools.applyInArrow(
        lambda pool: _build_placements(pool, window), PLACEMENT_SCHEMA
    )
    return Packing(pieces_df, pooled_df, placements_df, window, n_pools + n_extra_pools)


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a segment tree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room = defaultdict(list)

    def add(self, sequence_id: int, capacity: int) -> None:
        self._with_room[capacity].append(sequence_id)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length`; return its ID and remaining capacity, or None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._with_room[capacity].pop()
        if not self._with_room[capacity]:
            self._set_leaf(capacity, 0)
        return sequence_id, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        tree = self._most_room
        node = self._leaves + capacity
        while node and tree[node] != value:
            tree[node] = value
            node, value = node // 2, max(value, tree[node ^ 1])


def best_fit(lengths: list[int], window: int) -> Iterator[tuple[int, int]]:
    """Yield the best-fit sequence ID (zero-based) and offset for each length, in input order."""
    open_sequences = OpenSequences(window)
    n_sequences = 0
    for length in lengths:
        sequence_id, capacity = open_sequences.take_tightest(length) or (
            n_sequences,
            window,
        )
        n_sequences = max(n_sequences, sequence_id + 1)
        if capacity > length:
            open_sequences.add(sequence_id, capacity - length)
        yield sequence_id, window - capacity


def _pack_pool(
    pool: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a pool's row indices in packing order, with their sequence IDs and offsets."""
    tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "piece_id")]
    row_indices = pc.sort_indices(
        pool, [("length", "descending"), *tie_breakers]
    ).to_numpy()
    sequence_ids, offsets = np.array(
        list(best_fit(pool["length"].take(row_indices).to_pylist(), window))
    ).T
    return row_indices, pool["pool"][0].as_py() << 32 | sequence_ids, offsets


def _build_placements(pool: pa.Table, window: int) -> pa.Table:
    row_indices, sequence_ids, offsets = _pack_pool(pool, window)
    placements = (
        pool.select(["pool", "piece_id"])
        .take(row_indices)
        .append_column("sequence_id", [sequence_ids])
    )
    return placements.append_column("offset", [offsets])


def _fill_sequences(
    window: int, pad_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    pool = pa.Table.from_batches(batches)
    rows_by_sequence = defaultdict(list)
    row_indices, sequence_ids, _ = _pack_pool(pool, window)
    for row, sequence_id in zip(row_indices.tolist(), sequence_ids.tolist()):
        rows_by_sequence[sequence_id].append(row)
    padding = pad_id.to_bytes(4, "little") * window
    long_list_type = pa.list_(pa.int64())
    for sequence_batch in batched(rows_by_sequence, max(1, PART_BYTES // len(padding))):
        token_ids, doc_ids, lengths = (
            [
                [column[row].as_py() for row in rows_by_sequence[sequence_id]]
                for sequence_id in sequence_batch
            ]
            for column in (pool["ids"], pool["doc_id"], pool["length"])
        )
        yield pa.record_batch(
            {
                "sequence_id": pa.array(sequence_batch, pa.int64()),
                "ids": [
                    joined + padding[len(joined) :]
                    for joined in map(b"".join, token_ids)
                ],
                "doc_ids": pa.array(doc_ids, long_list_type),
                "lengths": pa.array(lengths, long_list_type),
            }
        )


def _tokenize_and_split(
    definition: str, window: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches(batches, "text", TEXT_BATCH_BYTES):
        encoder = encoder or Encoder(definition)
        parts = list(split_batches([batch], "text", PART_BYTES))
        for part, encoded in zip(
            parts, encoder.in_parts([part["text"] for part in parts])
        ):
            yield _split_into_pieces(part["doc_id"], *encoded, window, end_id)


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    window: int,
    end_id: int,
) -> pa.RecordBatch:
    ids_with_eos = np.insert(token_ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // window)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    starts = concat_ranges(np.zeros_like(doc_lengths), n_pieces) * window
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": binary_array(
                ids_with_eos.astype("<u4", copy=False), 4 * lengths_to_offsets(lengths)
            ),
        }
    )
