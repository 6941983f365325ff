"""Build a shard's suffix array and longest common prefix (LCP) array by external induced sorting.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(2009), and Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"
(2013). A suffix is *L-type* (`LARGE`) if it is greater than the next one and *S-type* (`SMALL`)
otherwise. S-type suffixes that follow an L-type one are *LMS* (leftmost S-type) suffixes, stored
in `valleys`. Once these are sorted, an ascending pass through a priority queue induces the order
of the L-type suffixes, and a descending pass that of the S-type ones. The LMS suffixes are sorted
by naming (ranking) the LMS substrings and recursively sorting the reduced text.

Each queue entry is a *tuple*: a suffix's position and its LCP with the adjacent suffix, packed into
one integer. Queues spill to disk, large arrays are memory-mapped, and processing is batched, so
heap usage depends on `page` and the longest run of one symbol rather than on the text length.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from slatewright.llm import spill
from slatewright.llm.arrays import run_start_mask, chunk_by_size, concat_ranges

PREFIX_BITS = 16
PREFIX_MASK = (1 << PREFIX_BITS) - 1
MAX_DEPTH = (1 << 15) - 2
LARGE, SMALL = 0, 1
BATCH = 1 << 14

Seeds = Iterable[tuple[np.ndarray, np.ndarray]]


def sort_suffixes(
    text: np.ndarray, n_symbols: int, depth: int, page: int
) -> np.ndarray:
    """Return the packed tuples of all suffixes in ascending order of their first `depth` symbols.

    Each holds the LCP with the next suffix, capped at `depth`. The text must end in a unique zero
    sentinel. At most a few times `page` tuples are in memory at once.
    """
    if not 0 < depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from 1 to {MAX_DEPTH}.")
    if n_symbols == len(text) and _is_permutation(text, page):
        return _invert_permutation(text, page)
    level = _RecursionLevel(text, n_symbols, depth, page)
    names, n_names = level.name_valleys()
    # LMS positions are at least two apart, so half the depth suffices for the reduced text.
    reduced_suffixes = sort_suffixes(names, n_names, (depth + 1) // 2, page)
    return level.induce(level.sorted_valleys(reduced_suffixes))


def unpack_suffix_tuples(tuples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack tuples into suffix positions and LCP values."""
    return tuples >> PREFIX_BITS, tuples & PREFIX_MASK


def batches(size: int) -> list[slice]:
    return [
        slice(start, min(start + 4 * BATCH, size))
        for start in range(0, size, 4 * BATCH)
    ]


class _RecursionLevel:
    """The text and bucket state for one level of the recursion.

    Suffixes of one type that start with equally long runs of the same symbol form a *bucket*, and
    the suffix array is the concatenation of all buckets. Bucket ids (`lanes`) advance in steps of
    two, plus 1 for S-type. The LCP between adjacent buckets (`seams`) depends only on their runs.
    """

    def __init__(self, text: np.ndarray, n_symbols: int, depth: int, page: int):
        self.text = text
        self.depth = depth
        self.page = page
        index_dtype = np.min_scalar_type(-2 * len(text) - 2)
        self.lanes = self._zeros(len(text), index_dtype)
        # Run lengths, stored at the last symbol of each run and negated for S-type runs.
        self.run_ends = self._zeros(len(text) + 1, index_dtype)
        # Per symbol and suffix type: the longest run and the number of preceding buckets.
        self.longest, self.lanes_below = self._zeros(2 * n_symbols), self._zeros(
            2 * n_symbols + 1
        )
        self.valleys = self._find_runs()
        np.cumsum(self.longest, out=self.lanes_below[1:])
        self.sizes, self.seeded_sizes = (
            self._zeros(2 * self.lanes_below[-1]) for _ in range(2)
        )
        self.seams = self._zeros(self.lanes_below[-1] + 1)
        self._assign_lanes()

    def name_valleys(self) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks."""
        suffixes = self.induce(self._unsorted_valleys())
        name_dtype = np.min_scalar_type(-len(self.valleys))
        names_by_position = self._zeros(len(self.text) // 2 + 1, name_dtype)
        n_names, n_breaks, last_group_id = 0, 0, -1
        for batch in batches(len(suffixes)):
            positions, lcp = unpack_suffix_tuples(suffixes[batch])
            buckets = self.lanes.take(positions)
            differs = lcp < self.depth
            # The id increases at each new bucket and after each suffix that differs from the next.
            group_ids = buckets + (np.cumsum(differs) - differs + n_breaks)
            n_breaks += np.count_nonzero(differs)
            is_lms = buckets & ~self.lanes.take(positions - 1) & 1
            lms_indexes = np.flatnonzero(is_lms | (positions == len(self.text) - 1))
            if len(lms_indexes):
                names = (
                    n_names
                    - 1
                    + np.cumsum(
                        np.diff(group_ids[lms_indexes], prepend=last_group_id) > 0
                    )
                )
                names_by_position[positions[lms_indexes] >> 1] = names
                n_names = int(names[-1]) + 1
                last_group_id = group_ids[lms_indexes[-1]]
        reduced_text = self._zeros(len(self.valleys), name_dtype)
        for batch in batches(len(reduced_text)):
            reduced_text[batch] = names_by_position[self.valleys[batch] >> 1]
        return reduced_text, n_names

    def sorted_valleys(self, reduced_suffixes: np.ndarray) -> Seeds:
        """Map the reduced text's sorted suffixes to LMS positions and LCP values in this text."""
        for batch in batches(len(reduced_suffixes)):
            indexes, _ = unpack_suffix_tuples(reduced_suffixes[batch])
            predecessors, reduced_lcp = unpack_suffix_tuples(
                reduced_suffixes[np.arange(batch.start - 1, batch.stop - 1)]
            )
            positions, predecessors = self.valleys[indexes], self.valleys[predecessors]
            lcp = np.minimum(
                self.valleys[indexes + reduced_lcp] - positions, self.depth
            )
            active = np.flatnonzero((lcp < self.depth) & (positions != predecessors))
            while len(active):
                cursors, prev_cursors = (
                    starts[active] + lcp[active] for starts in (positions, predecessors)
                )
                active = active[self.text[cursors] == self.text[prev_cursors]]
                lcp[active] += 1
                active = active[lcp[active] < self.depth]
            # A symbol's first LMS suffix follows that symbol's L-type suffix with the longest run.
            buckets = self.lanes[positions]
            first_lms = np.flatnonzero(lcp == 0)
            l_type_keys = 2 * self.text[positions[first_lms]].astype(np.int64)
            run_lengths = self.lanes_below[l_type_keys + 2] - (buckets[first_lms] >> 1)
            lcp[first_lms] = np.minimum(run_lengths, self.longest[l_type_keys]).clip(
                max=self.depth
            )
            yield buckets, positions << PREFIX_BITS | lcp

    def induce(self, lms_seeds: Seeds) -> np.ndarray:
        ascending = self._sweep(lms_seeds, LARGE, self.seeded_sizes)
        return self._sweep(self._large_from_top(ascending), SMALL, self.sizes)[::-1]

    def _sweep(self, seeds: Seeds, kind: int, sizes: np.ndarray) -> np.ndarray:
        """Dequeue suffixes in order, enqueuing the run before each one if its type is `kind`.

        The LCP of two consecutive suffixes in a bucket is their run length plus the LCP of the two
        suffixes that induced them, which is the minimum LCP dequeued between those two.
        """
        tails = self._zeros(len(sizes))
        step = 1 if kind == LARGE else -1
        np.cumsum(sizes[::step][:-1], out=tails[::step][1:])
        result, n_out = self._zeros(int(sizes.sum())), 0
        queue = spill.DiskQueue(len(result), self.page)
        lcp_minima = _RangeMinima()
        # Per bucket: the output index just after the last suffix that induced an entry in it.
        range_starts = self._zeros(len(sizes))

        def push(
            buckets: np.ndarray, boundaries: np.ndarray, tuples: np.ndarray
        ) -> None:
            counts = boundaries[1:] - boundaries[:-1]
            next_free = tails.take(buckets)
            tails[buckets] = next_free + counts
            queue.push(
                (next_free - boundaries[:-1]).repeat(counts) + np.arange(len(tuples)),
                tuples,
            )

        def enqueue_runs(
            positions: np.ndarray, sources: np.ndarray, lengths: np.ndarray
        ) -> None:
            sources = sources.repeat(lengths)
            run_lengths = concat_ranges(1, lengths)
            induced = positions.take(sources) - run_lengths
            bits = len(run_lengths).bit_length()
            sort_keys = self.lanes.take(induced).astype(np.int64) << bits | np.arange(
                len(run_lengths)
            )
            sort_keys.sort()
            order, (buckets, boundaries) = sort_keys & (1 << bits) - 1, _groups(
                sort_keys >> bits
            )
            sources = sources.take(order)
            lcp = lcp_minima.between(
                sources, boundaries[:-1], range_starts.take(buckets)
            ) + run_lengths.take(order)
            range_starts[buckets] = sources.take(boundaries[1:] - 1) + (n_out + 1)
            push(
                buckets,
                boundaries,
                induced.take(order) << PREFIX_BITS | np.minimum(lcp, self.depth),
            )

        for buckets, tuples in seeds:
            push(*_groups(buckets), tuples)
        for tuples in queue.drain(BATCH):
            result[n_out : n_out + len(tuples)] = tuples
            lcp_minima.extend(tuples.astype(np.int16))
            positions = tuples >> PREFIX_BITS
            lengths = step * self.run_ends.take(positions - 1)
            sources = (lengths > 0).nonzero()[0]
            lengths = lengths.take(sources)
            for first, end in chunk_by_size(lengths, 2 * BATCH):
                enqueue_runs(positions, sources[first:end], lengths[first:end])
            n_out += len(tuples)
        return result

    def _find_runs(self) -> np.ndarray:
        """Scan the text backwards to compute run lengths, and return the LMS positions.

        Temporarily stores each suffix's leading run length and type in `lanes`.
        """
        lms_positions = self._zeros(len(self.text) // 2 + 1)
        n_lms = 0
        next_symbol = 0
        next_kind = SMALL
        next_end = len(self.text)
        for batch in reversed(batches(len(self.text))):
            symbols, boundaries = _groups(self.text[batch])
            starts = batch.start + boundaries[:-1]
            ends = batch.start + boundaries[1:]
            kinds = symbols < np.append(symbols[1:], next_symbol)
            if symbols[-1] == next_symbol:
                kinds[-1], ends[-1] = next_kind, next_end
            next_symbol = symbols[0]
            next_kind = kinds[0]
            next_end = ends[0]

            positions = np.arange(batch.start, batch.stop)
            self.lanes[batch] = (2 * ends + kinds).repeat(
                np.diff(boundaries)
            ) - 2 * positions
            self.run_ends[ends - 1] = (ends - starts) * (1 - 2 * kinds)
            np.maximum.at(self.longest, 2 * symbols + kinds, ends - starts)
            batch_lms = starts[
                kinds & (self.text.take(starts - 1) > symbols) | (symbols == 0)
            ]
            n_lms += len(batch_lms)
            lms_positions[len(lms_positions) - n_lms :][: len(batch_lms)] = batch_lms
        return lms_positions[len(lms_positions) - n_lms :]

    def _assign_lanes(self) -> None:
        """Assign suffixes to buckets. Longer runs sort later for L-type and earlier for S-type."""
        for batch in batches(len(self.text)):
            run_lengths = self.lanes[batch] >> 1
            kinds = self.lanes[batch] & 1
            l_type_keys = 2 * self.text[batch].astype(np.int64)
            ordinals = self.lanes_below.take(l_type_keys + 2 * kinds) + np.where(
                kinds, -run_lengths, run_lengths - 1
            )
            self.lanes[batch] = 2 * ordinals + kinds
            np.add.at(self.sizes, self.lanes[batch], 1)
        for batch in batches(len(self.valleys)):
            np.add.at(self.seeded_sizes, self.lanes[self.valleys[batch]], 1)
        self.seeded_sizes[LARGE::2] = self.sizes[LARGE::2]
        for batch in batches(len(self.seams) - 1):
            ordinals = np.arange(batch.start, batch.stop)
            group = np.searchsorted(self.lanes_below, ordinals, "right") - 1
            rank = ordinals - self.lanes_below[group]
            run_length = self.lanes_below[group + 1] - ordinals
            s_type_lcp = np.where(
                rank, run_length, np.minimum(run_length, self.longest[group - 1])
            )
            self.seams[batch] = np.where(group & 1, s_type_lcp, rank).clip(
                max=self.depth
            )

    def _unsorted_valleys(self) -> Seeds:
        """Yield LMS suffixes by first symbol only, treating all those in a bucket as equal."""
        seen = self._zeros(len(self.sizes), bool)
        for batch in batches(len(self.valleys)):
            positions = self.valleys[batch]
            positions = positions[np.argsort(self.lanes[positions], kind="stable")]
            buckets = self.lanes[positions]
            tuples = positions << PREFIX_BITS | self.depth
            unique_buckets, boundaries = _groups(buckets)
            tuples[boundaries[:-1][~seen[unique_buckets]]] -= self.depth
            seen[unique_buckets] = True
            yield buckets, tuples

    def _large_from_top(self, ascending: np.ndarray) -> Seeds:
        """Yield L-type suffixes in descending order, each with its LCP with the next greater."""
        prev_bucket, prev_lcp = -1, 0
        for batch in reversed(batches(len(ascending))):
            positions, lcp = unpack_suffix_tuples(ascending[batch][::-1])
            buckets = self.lanes.take(positions)
            bucket_starts = np.flatnonzero(np.diff(buckets, prepend=prev_bucket))
            lcp, prev_lcp = np.append(prev_lcp, lcp[:-1]), lcp[-1]
            lcp[bucket_starts], prev_bucket = (
                self.seams[(buckets[bucket_starts] >> 1) + 1],
                buckets[-1],
            )
            # Seed the sentinel explicitly: no suffix follows it, so it would never be induced.
            seed_indexes = np.flatnonzero(
                (buckets & 1 == LARGE) | (positions == len(self.text) - 1)
            )
            yield buckets.take(seed_indexes), (positions << PREFIX_BITS | lcp).take(
                seed_indexes
            )

    def _zeros(self, size: int, dtype=np.int64) -> np.ndarray:
        return spill.spillable_zeros(size, dtype, self.page)


class _RangeMinima:
    """Range minimum queries over a stream of LCP values, for ranges ending in the latest batch.

    Earlier batches are reduced to a monotonic stack of the values smaller than all later ones, so
    there is at most one entry per LCP value. A range from the start of the stream has minimum -1.
    """

    def __init__(self):
        self._places = np.zeros(1, np.int64)
        self._lows = np.full(1, -1, np.int16)
        self._batch = np.zeros(0, np.int16)
        self._first = 0

    def extend(self, batch: np.ndarray) -> None:
        if len(self._batch):
            minima = np.minimum.accumulate(self._batch[::-1])
            change_points = run_start_mask(minima).nonzero()[0][::-1]
            self._first += len(minima)
            n_retained = self._lows.searchsorted(minima[-1])
            self._places = np.concatenate(
                [self._places[:n_retained], self._first - 1 - change_points]
            )
            self._lows = np.concatenate(
                [self._lows[:n_retained], minima.take(change_points)]
            )
        self._batch = batch

    def between(
        self, ends: np.ndarray, restarts: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the minimum of each range ending at `ends`, which index into the latest batch.

        A range starts just after the previous end or, for `restarts`, at the stream `positions`.
        """
        values = np.concatenate([self._lows, self._batch])
        stops = ends + (len(self._lows) + 1)
        starts = np.empty_like(stops)
        starts[1:] = stops[:-1]
        starts[restarts] = self._places.searchsorted(positions) + np.maximum(
            positions - self._first, 0
        )

        sparse_table = np.empty((len(values).bit_length(), len(values)), np.int16)
        sparse_table[0] = values
        for level in range(len(sparse_table) - 1):
            row, span = sparse_table[level], 1 << level
            np.minimum(row[:-span], row[span:], out=sparse_table[level + 1, :-span])
        # The exponent of a double is the floor of its binary logarithm.
        levels = ((stops - starts).astype(np.float64).view(np.int64) >> 52) - 1023
        row_offsets = levels * len(values)
        return np.minimum(
            sparse_table.take(row_offsets + starts),
            sparse_table.take(row_offsets + stops - (1 << levels)),
        )


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode `values`, returning each run's value and the run boundaries."""
    is_boundary = np.empty(len(values) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return values.take(boundaries[:-1]).astype(np.int64, copy=False), boundaries


def _is_permutation(text: np.ndarray, page: int) -> bool:
    seen = spill.spillable_zeros(len(text), bool, page)
    for batch in batches(len(text)):
        seen[text[batch]] = True
    return bool(seen.all())


def _invert_permutation(text: np.ndarray, page: int) -> np.ndarray:
    """Sort suffixes by first symbol, which determines their order when all symbols are distinct."""
    suffixes = spill.spillable_zeros(len(text), np.int64, page)
    for batch in batches(len(text)):
        suffixes[text[batch]] = np.arange(batch.start, batch.stop) << PREFIX_BITS
    return suffixes
