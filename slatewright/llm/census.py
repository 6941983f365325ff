"""Corpus-wide counts of hashed keys, for documents with hundreds of keys each.

Emitting one row per key would shuffle several times the corpus size. Instead, documents are
hash-partitioned into *blocks* of a few megabytes. Each block pre-aggregates its keys and shuffles
the partial aggregates to *buckets* as packed binary rows. Each bucket merges them and returns to
each block the totals for only its duplicated keys. Even a hot key reaches its bucket just once per
block.

A key is identified by its bucket plus 32 more bits, so collisions are possible. They can only
increase a count or a maximum, so the results can rule out a match but never confirm one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from slatewright.llm.arrays import (
    binary_array,
    run_start_mask,
    flatten_bytes,
    mix64,
    chunk_by_size,
    concat_ranges,
)

# Supported per-key aggregates, as (dtype, reducer). Counts are floats, which are exact for small
# values and cannot wrap around.
FIELDS = {
    "count": (np.float32, np.add),
    "flagged": (np.float32, np.add),
    "top": (np.int64, np.maximum),
}
LOW_BITS = np.uint64(32)
REQUEST_SCHEMA = "block long, bucket long, keys binary, askers binary, floors binary"
RESPONSE_SCHEMA = "part long, askers binary, blocks binary"

Columns = dict[str, np.ndarray]


def choose_num_partitions(
    spark: SparkSession, n_bytes: int | None, target_bytes: int
) -> int:
    """Choose a partition count for about `target_bytes` each, or less if cores would be idle."""
    min_partitions = (n_bytes or 1) / target_bytes
    return math.ceil(
        max(
            min_partitions,
            min(16 * min_partitions, spark.sparkContext.defaultParallelism),
        )
    )


@dataclass(frozen=True)
class KeyCounter:
    """Counts every key and computes any additional `FIELDS` aggregates named in `extras`."""

    n_buckets: int
    extras: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        packed_fields = ", ".join(
            f"{name} binary" for name in ("keys", "count", *self.extras)
        )
        return f"block long, bucket long, {packed_fields}"

    def offer(self, block: int, keys: np.ndarray, **extras: np.ndarray) -> pa.Table:
        """Pre-aggregate a block's uniformly distributed 64-bit keys and values into packed rows."""
        keys = self._shorten(keys)
        order = np.argsort(keys) if extras else None
        keys = keys[order] if extras else np.sort(keys)
        group_starts = np.flatnonzero(run_start_mask(keys))
        totals = {"count": np.diff(group_starts, append=len(keys)).astype(np.float32)}
        for name in self.extras:
            dtype, reducer = FIELDS[name]
            totals[name] = reducer.reduceat(
                extras[name].astype(dtype)[order], group_starts
            )
        return _pack_buckets(block, keys[group_starts], totals)

    def answers(self, partials_df: DataFrame) -> DataFrame:
        """Return packed totals for each block's keys that occur more than once in the corpus."""
        return partials_df.groupBy("bucket").applyInArrow(
            lambda partials: self._answer(partials), self.schema
        )

    def look_up(self, totals: pa.Table, keys: np.ndarray) -> Columns:
        """Look up the totals for a block's keys. Keys that are unique in the corpus get zeros."""
        totals = totals.sort_by("bucket")
        low_bits, row_idx = _unpack_keys(totals)
        known_keys = (
            totals["bucket"].to_numpy().astype(np.uint64)[row_idx] << LOW_BITS
            | low_bits
        )
        indices = pc.index_in(self._shorten(keys), pa.array(known_keys))
        indices = indices.fill_null(len(known_keys)).to_numpy()
        return {
            name: np.pad(values, (0, 1))[indices]
            for name, values in self._open(totals).items()
        }

    def ask(
        self, keys: np.ndarray, requesters: np.ndarray, thresholds: np.ndarray
    ) -> pa.Table:
        """Build `holders` requests for the blocks where each key's `top` exceeds its threshold."""
        keys = self._shorten(keys)
        order = np.argsort(keys)
        return _pack_buckets(
            0, keys[order], {"askers": requesters[order], "floors": thresholds[order]}
        )

    def holders(self, partials_df: DataFrame, requests_df: DataFrame) -> DataFrame:
        """Pair each requester (`asker`) with every `block` that matches one of its requests."""
        cogrouped = partials_df.groupBy("bucket").cogroup(requests_df.groupBy("bucket"))
        replies = cogrouped.applyInArrow(
            lambda partials, requests: self._reply(partials, requests), RESPONSE_SCHEMA
        )
        return replies.groupBy("part").applyInArrow(
            _distinct_pairs, "asker long, block long"
        )

    def _reply(self, partials: pa.Table, requests: pa.Table) -> pa.Table:
        """Return one bucket's matching (requester, block) pairs, partitioned by requester.

        Nearly every bucket finds the same pairs, so they stay packed until they are deduplicated.
        """
        matches = _iter_matching_pairs(partials, requests) if len(requests) else []
        requesters, blocks = np.concatenate(
            [np.zeros((2, 0), np.int64), *matches], axis=1
        )
        partition_ids = (mix64(requesters) % np.uint64(self.n_buckets)).view(np.int64)
        order = np.argsort(partition_ids, kind="stable")
        starts = np.flatnonzero(run_start_mask(partition_ids[order]))
        table = pa.table({"part": partition_ids[order[starts]]})
        return _append_packed_columns(
            table, starts, {"askers": requesters[order], "blocks": blocks[order]}
        )

    def _shorten(self, keys: np.ndarray) -> np.ndarray:
        buckets = (keys >> LOW_BITS) * np.uint64(self.n_buckets) >> LOW_BITS
        return buckets << LOW_BITS | keys.astype(np.uint32)

    def _open(self, packed: pa.Table) -> Columns:
        return {
            name: _unpack_values(packed, name, FIELDS[name][0])
            for name in ("count", *self.extras)
        }

    def _answer(self, partials: pa.Table) -> pa.Table:
        keys, row_idx = _unpack_keys(partials)
        order, is_group_start = _argsort_keys(keys)
        group_starts = np.flatnonzero(is_group_start)
        totals = {
            name: FIELDS[name][1].reduceat(values[order], group_starts)
            for name, values in self._open(partials).items()
        }
        duplicate_groups = np.flatnonzero(totals["count"] > 1)
        sizes = np.diff(group_starts, append=len(keys))[duplicate_groups]
        key_idx = order[concat_ranges(group_starts[duplicate_groups], sizes)]
        input_order = _argsort_keys(key_idx)[0]
        key_idx = key_idx[input_order]
        group_idx = np.repeat(duplicate_groups, sizes)[input_order]

        starts = np.flatnonzero(run_start_mask(row_idx[key_idx]))
        source_rows = partials.select(["block", "bucket"]).take(
            row_idx[key_idx[starts]]
        )
        columns = {
            "keys": keys[key_idx],
            **{name: values[group_idx] for name, values in totals.items()},
        }
        return _append_packed_columns(source_rows, starts, columns)


def _distinct_pairs(replies: pa.Table) -> pa.Table:
    pairs = pa.table(
        {
            name: _unpack_values(replies, f"{name}s", np.int64)
            for name in ("asker", "block")
        }
    )
    return pairs.group_by(pairs.column_names, use_threads=False).aggregate([])


def _iter_matching_pairs(
    partials: pa.Table, requests: pa.Table
) -> Iterator[np.ndarray]:
    keys, row_idx = _unpack_keys(partials)
    order = _argsort_keys(keys)[0]
    keys = keys[order]
    row_idx = row_idx[order]
    maxima = _unpack_values(partials, "top", np.int64)[order]
    request_keys = _unpack_keys(requests)[0]
    thresholds = _unpack_values(requests, "floors", np.int64)
    requesters, inverse = np.unique(
        _unpack_values(requests, "askers", np.int64), return_inverse=True
    )
    starts = np.searchsorted(keys, request_keys)
    sizes = np.searchsorted(keys, request_keys, "right") - starts
    for start, end in chunk_by_size(sizes, 1 << 20):
        key_idx = concat_ranges(starts[start:end], sizes[start:end])
        request_idx = np.repeat(np.arange(start, end), sizes[start:end])
        pairs = (inverse[request_idx] * len(partials) + row_idx[key_idx])[
            maxima[key_idx] > thresholds[request_idx]
        ]
        requester_idx, block_idx = np.divmod(np.unique(pairs), len(partials))
        yield np.array(
            [requesters[requester_idx], partials["block"].to_numpy()[block_idx]]
        )


def _argsort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort 32-bit keys, and the run-start mask of the sorted keys."""
    indexed_keys = np.sort(
        keys.astype(np.uint64) << LOW_BITS | np.arange(len(keys), dtype=np.uint64)
    )
    return indexed_keys.astype(np.uint32).astype(np.intp), run_start_mask(
        indexed_keys >> LOW_BITS
    )


def _pack_buckets(block: int, sorted_keys: np.ndarray, columns: Columns) -> pa.Table:
    buckets = (sorted_keys >> LOW_BITS).view(np.int64)
    starts = np.flatnonzero(run_start_mask(buckets))
    table = pa.table({"block": np.full(len(starts), block), "bucket": buckets[starts]})
    return _append_packed_columns(
        table, starts, {"keys": sorted_keys.astype(np.uint32), **columns}
    )


def _append_packed_columns(
    table: pa.Table, starts: np.ndarray, columns: Columns
) -> pa.Table:
    for name, values in columns.items():
        offsets = np.append(starts, len(values)) * values.itemsize
        table = table.append_column(name, binary_array(values, offsets))
    return table


def _unpack_keys(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys in a packed table and the source row index of each."""
    data, offsets = flatten_bytes(packed["keys"])
    return data.view(np.uint32), np.repeat(
        np.arange(len(packed)), np.diff(offsets) // 4
    )


def _unpack_values(packed: pa.Table, name: str, dtype: type) -> np.ndarray:
    return flatten_bytes(packed[name])[0].view(dtype)
