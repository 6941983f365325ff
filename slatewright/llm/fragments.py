"""Split texts into candidate duplicate fragments and find the repeated substrings in a shard.

A *window* is a substring of the minimum length that counts as a repeat. Its *anchor* (minimizer) is
the shorter substring within it that has the smallest hash. Equal windows have equal anchors, so a
window with a unique anchor cannot repeat, and sharding by anchor co-locates all equal windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from slatewright.llm import induced_sort, spill
from slatewright.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    sliding_uint64,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
)
from slatewright.llm.census import KeyCounter

# Windows are hashed in chunks small enough to fit in the CPU cache.
CHUNK_SIZE = 1 << 15
POSITION_MASK = np.uint64((1 << 16) - 1)
# Each section of a long text gets its own tag, so its windows spread over many shards.
SECTION_BITS = 15
FRAGMENT_WINDOWS = 1 << 13
# In a shard's text, 0 is the end sentinel and 1 terminates each fragment, so bytes are offset by 2.
GAP, FIRST_BYTE = 1, 2


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows sharing an anchor, starting at [`first`, `end`) within `row`."""

    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class Fragmenter:
    """Fragments a block of texts with the columns `source`, `tag` (a hash of `source`) and `data`.

    An anchor's routing key (`route`) is the largest tag among its occurrences. Adjacent anchors in
    a passage usually share this key, so the passage remains a single fragment.
    """

    length: int
    anchor_length: int
    census: KeyCounter

    def offer(self, block: pa.Table) -> pa.Table:
        runs = self._runs(*flatten_bytes(block["data"]))
        tags = mix64(block["tag"].to_numpy()[runs.row] + (runs.first >> SECTION_BITS))
        candidate_routes = tags >> np.uint64(1)
        return self.census.offer(
            block["block"][0].as_py(), runs.anchor, top=candidate_routes
        )

    def cut(self, block: pa.Table, anchor_stats: pa.Table) -> pa.Table:
        """Return fragment locations and digests. Only the first copy in a block includes bytes."""
        data, offsets = flatten_bytes(block["data"])
        runs = self._runs(data, offsets)
        totals = self.census.look_up(anchor_stats, runs.anchor)
        routes = np.where(totals["count"] > 1, totals["top"], -1)
        first_runs = np.flatnonzero(run_start_mask(routes) | run_start_mask(runs.row))
        ends = np.maximum.reduceat(runs.end, first_runs)[routes[first_runs] >= 0]
        first_runs = first_runs[routes[first_runs] >= 0]

        n_parts = -(-(ends - runs.first[first_runs]) // FRAGMENT_WINDOWS)
        first_runs = np.repeat(first_runs, n_parts)
        ends = np.repeat(ends, n_parts)
        starts = runs.first[first_runs] + FRAGMENT_WINDOWS * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        sizes = np.minimum(ends - starts, FRAGMENT_WINDOWS) + self.length - 1

        digests, contents, seen = [], [], set()
        for offset, size in zip(
            (offsets[runs.row[first_runs]] + starts).tolist(), sizes.tolist()
        ):
            content = data[offset : offset + size].tobytes()
            digests.append(hashlib.blake2b(content, digest_size=16).digest())
            contents.append(None if digests[-1] in seen else content)
            seen.add(digests[-1])
        return pa.table(
            {
                "block": block["block"].take(runs.row[first_runs]),
                "source": block["source"].take(runs.row[first_runs]),
                "offset": starts,
                "n_bytes": sizes,
                "route": routes[first_runs],
                "digest": pa.array(digests, pa.binary()),
                "data": pa.array(contents, pa.binary()),
            }
        )

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Find anchor runs in the concatenated texts, then drop windows that span two texts."""
        stops = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        run_chunks = [np.zeros((2, 0), np.int64)]
        prev_position = -1
        for start in range(0, len(data) - self.length + 1, CHUNK_SIZE):
            hashes = _rolling_hashes(
                data[start:][: CHUNK_SIZE + self.length - 1], self.anchor_length
            )
            positions = _sliding_argmin(hashes, self.length - self.anchor_length + 1)
            boundaries = run_start_mask(positions)
            boundaries[0], prev_position = (
                start + positions[0] != prev_position,
                start + positions[-1],
            )
            chunk_rows = slice(
                *np.searchsorted(offsets, [start, start + len(positions)])
            )
            boundaries[text_starts := offsets[chunk_rows] - start] = True
            boundaries = np.flatnonzero(boundaries)
            anchors = hashes[positions[boundaries]].view(np.int64)
            # Periodic text has the same anchor at many positions. Two runs suffice to detect that.
            keep_mask = run_start_mask(anchors)
            keep_mask[boundaries.searchsorted(text_starts)] = True
            keep_mask[1:] |= keep_mask[:-1].copy()
            run_chunks.append(np.array([start + boundaries, anchors])[:, keep_mask])
        starts, anchors = np.concatenate(run_chunks, axis=1)
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(np.append(starts, len(data))[1:], stops[rows])
        is_valid = ends > starts
        rows = rows[is_valid]
        starts = starts[is_valid]
        ends = ends[is_valid]
        return AnchorRuns(
            rows, starts - offsets[rows], ends - offsets[rows], mix64(anchors[is_valid])
        )


def find_shard_repeats(
    fragments: Iterator[pa.RecordBatch], length: int, page_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield, per `digest`, the ranges [`first`, `end`) in which repeated windows start.

    The fragments are spooled to disk as one text. Equal windows are adjacent in its suffix array.
    """
    digests, sizes = [], []
    with spill.create_spill_file() as file:
        for batch in fragments:
            data, offsets = flatten_bytes(batch["data"])
            file.write(np.insert(data.astype(np.int16) + FIRST_BYTE, offsets[1:], GAP))
            digests += batch["digest"].to_pylist()
            sizes.append(np.diff(offsets) + 1)
        file.write(np.zeros(1, np.int16))
        file.flush()
        text = np.memmap(file, np.int16, "r").view(np.ndarray)

    suffixes = induced_sort.sort_suffixes(text, 256 + FIRST_BYTE, length, page_size)
    is_repeated = spill.spillable_zeros(len(text), bool, page_size)
    for batch in induced_sort.batches(len(text)):
        positions, lcp = induced_sort.unpack_suffix_tuples(
            suffixes[batch.start : batch.stop + 1]
        )
        pairs = np.flatnonzero(lcp[:-1] >= length)
        is_repeated[positions[pairs]] = is_repeated[positions[pairs + 1]] = True

    sizes = np.concatenate(sizes)
    starts = lengths_to_offsets(sizes)
    for first, end in chunk_by_size(sizes, page_size):
        # Windows that cross a fragment boundary may also match, but do not belong to any text.
        is_repeated[
            concat_ranges(
                starts[first + 1 : end + 1] - length, np.full(end - first, length)
            )
        ] = False
        chunk_mask = is_repeated[starts[first] : starts[end]]
        boundaries = starts[first] + np.flatnonzero(np.diff(chunk_mask, prepend=False))
        rows = np.searchsorted(starts, boundaries[::2], "right") - 1
        yield pa.record_batch(
            {
                "digest": pa.array([digests[row] for row in rows], pa.binary()),
                "first": boundaries[::2] - starts[rows],
                "end": boundaries[1::2] - starts[rows],
            }
        )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every `width`-byte substring, starting from up to eight bytes and doubling the span."""
    span = min(width, 8)
    hashes = sliding_uint64(data)[: len(data) - span + 1] << np.uint64(64 - 8 * span)
    while True:
        hashes ^= hashes >> np.uint64(32)
        hashes *= GOLDEN_RATIO_64
        if span == width:
            return hashes
        step = min(span, width - span)
        left = hashes[:-step]
        hashes = (left ^ left >> np.uint64(29)) + hashes[step:]
        span += step


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing only high bits."""
    minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & POSITION_MASK).view(np.int64)
