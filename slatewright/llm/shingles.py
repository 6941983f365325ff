"""Word shingle sets and their partition-based signatures for exact set similarity joins.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). Similar sets differ in at most H shingles, where H is derived from their sizes.
Shingles are hashed into segments, and each set allocates H + 1 *units* across its segments, at most
two per segment. By the pigeonhole principle, a similar set then either matches exactly in a segment
with one unit, or differs by at most one shingle in a segment with two.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from slatewright.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    sliding_uint64,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class ShingleSets:
    """Sets of sorted 64-bit shingle hashes. Set i is `tokens[offsets[i]:offsets[i + 1]]`."""

    tokens: np.ndarray
    offsets: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of `percent` over shingles of `width` words."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100."
            )

    def suffices(self, overlap, size, other_size):
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def holds(self, text: bytes, other: bytes) -> bool:
        """Check the threshold exactly, comparing words rather than hashes."""
        left = self._shingles(text)
        right = self._shingles(other)
        return self.suffices(len(left & right), len(left), len(right))

    def sets(self, texts: pa.ChunkedArray) -> ShingleSets:
        words, n_words = _word_hashes(*flatten_bytes(texts))
        padding = np.where(n_words > 0, np.maximum(self.width - n_words, 0), 0)
        words = np.insert(words, np.repeat(np.cumsum(n_words), padding), 0)
        n_words = n_words + padding

        rolling_hashes = np.zeros(max(len(words) - self.width + 1, 0), np.uint64)
        for i in range(self.width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += words[i : i + len(rolling_hashes)]
        counts = np.maximum(n_words - self.width + 1, 0)
        tokens = mix64(
            rolling_hashes[concat_ranges(lengths_to_offsets(n_words)[:-1], counts)]
        )
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            tokens[start:end].sort()
        is_first = run_start_mask(tokens)
        is_first[offsets[:-1][counts > 0]] = True
        return ShingleSets(
            tokens[is_first],
            offsets - np.searchsorted(np.flatnonzero(~is_first), offsets),
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[i:] for i in range(self.width)))) or {tuple(words)}


class Segments:
    """A block's shingle sets, each segmented once per size band in which it could find a match.

    A band covers sizes up to a power of two, and a pair is compared in the band of its smaller set.
    A *view* is one set in one band, and a *cell* is one segment of a view. There are 1.5 times as
    many segments as units to allocate, so a set can skip empty or frequent segments.
    """

    def __init__(self, sets: ShingleSets, percent: int):
        non_empty = np.flatnonzero(sets.sizes)
        min_band = _size_band(-(-sets.sizes[non_empty] * percent // 100))
        max_band = _size_band(sets.sizes[non_empty])
        self.view_set = np.repeat(non_empty, max_band - min_band + 1)
        sizes = sets.sizes[self.view_set]
        band_limits = 1 << concat_ranges(min_band, max_band - min_band + 1)
        max_match_size = np.where(
            sizes <= band_limits, sizes * 100 // percent, band_limits
        )
        self.units = (sizes + max_match_size) * (100 - percent) // (100 + percent) + 1
        self.n_cells = -(-3 * band_limits * (100 - percent) // (2 * percent)) + 1
        self.first_cell = lengths_to_offsets(self.n_cells)

        self._tokens = sets.tokens[concat_ranges(sets.offsets[self.view_set], sizes)]
        segment = (self._tokens >> np.uint64(32)).view(np.int64) * self.n_cells.repeat(
            sizes
        ) >> 32
        self._token_cell = segment + self.first_cell[:-1].repeat(sizes)
        # Seed each cell's hash with its band and segment, then add its shingle hashes.
        self._sums = (
            concat_ranges(band_limits << 32, self.n_cells).view(np.uint64)
            * GOLDEN_RATIO_64
        )
        np.add.at(self._sums, self._token_cell, self._tokens)
        self.filled = self._token_cell[run_start_mask(self._token_cell)]

    @cached_property
    def cell_view(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_cells)), self.n_cells)

    def filled_keys(self) -> np.ndarray:
        """Return the signature of each non-empty cell."""
        return mix64(self._sums[self.filled])

    def index(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all cell signatures followed by their 1-deletion variants, with cell indices."""
        sums = np.concatenate([self._sums, self._sums[self._token_cell] - self._tokens])
        return mix64(sums), np.concatenate(
            [np.arange(len(self._sums)), self._token_cell]
        )

    def allocate(self, exact_cost: np.ndarray, near_cost: np.ndarray) -> np.ndarray:
        """Allocate each view's units at minimum cost and return the units per cell (0 to 2).

        The cost of a cell's first unit is the number of sets that match it exactly. The cost of
        its second is the number that differ by one shingle.
        """
        costs = np.stack(
            [exact_cost, np.maximum(exact_cost, near_cost)], axis=1
        ).ravel()
        order = np.lexsort((costs, self.cell_view.repeat(2)))
        selected = order[concat_ranges(2 * self.first_cell[:-1], self.units)]
        return np.bincount(selected // 2, minlength=len(exact_cost))


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes - 1)[1].astype(np.int64)


def _word_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and split on ASCII whitespace, returning word hashes and per-text word counts."""
    data = np.insert(data, offsets, ord(" "))
    data |= (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
    is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    chunks = sliding_uint64(data)
    head = chunks[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head + lengths.view(np.uint64) * GOLDEN_RATIO_64)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_chunks)
    chunk_offset = 8 * concat_ranges(np.ones_like(long_words), n_tail_chunks)
    tail = (
        chunks[starts[word_idx] + chunk_offset]
        & BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - chunk_offset, 8)]
    )
    np.add.at(
        hashes, word_idx, mix64(tail - chunk_offset.view(np.uint64) * GOLDEN_RATIO_64)
    )
    return hashes, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
