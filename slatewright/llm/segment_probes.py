"""Steps of the similarity join, each applied to one block of distinct texts.

Every set has a rank (`standing`) and probes only for higher-ranked matches, so each pair is searched
once. Sets already known to be connected have equal rank and are never compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slatewright.llm.arrays import (
    binary_array,
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from slatewright.llm.census import KeyCounter
from slatewright.llm.shingles import Segments, ShingleSets, Similarity

FOLLOWER_SCHEMA = """
    block long, set_id long, standing long, crowded boolean, data binary, leader long,
    templated boolean"""
SCREENED_SCHEMA = (
    "digest binary, n_shingles long, crowded boolean, typical double, data binary"
)
PROBE_SCHEMA = "set_id long, component long, standing long, data binary, keys binary"
LINK_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class _Step:
    similarity: Similarity
    n_blocks: int

    def _segments(self, block: pa.Table) -> Segments:
        return Segments(self.similarity.sets(block["data"]), self.similarity.percent)


@dataclass(frozen=True)
class ScreeningStep(_Step):
    """Prefilter that finds sets whose probe units can all be allocated to unique segments.

    These sets have no match and make up most of a corpus. Sets that must allocate some units to
    segments shared by more than `crowd` sets are flagged as `crowded`.
    """

    crowd: int

    @property
    def census(self) -> KeyCounter:
        return KeyCounter(-(-self.n_blocks // 2))

    def offer(self, rows: pa.Table, requested: pa.Table) -> pa.Table:
        keys = self._segments(_first_row_per_digest(rows, requested)).filled_keys()
        return self.census.offer(rows["block"][0].as_py(), keys)

    def judge(self, rows: pa.Table, digests_and_stats: pa.Table) -> pa.Table:
        """Screen a block, setting `data` to null for sets that cannot have a match.

        `digests_and_stats` holds both the requested digests and the key counter's results.
        """
        block = _first_row_per_digest(rows, digests_and_stats)
        sets = self.similarity.sets(block["data"])
        segments = Segments(sets, self.similarity.percent)
        key_stats = digests_and_stats.filter(pc.is_null(digests_and_stats["digest"]))
        counts = self.census.look_up(key_stats, segments.filled_keys())["count"]
        views = segments.cell_view[segments.filled]

        def has_too_few_rare_segments(max_frequency: int) -> np.ndarray:
            n_rare = np.bincount(
                views[counts <= max_frequency], minlength=len(segments.units)
            )
            return (
                np.bincount(
                    segments.view_set[n_rare < segments.units], minlength=len(block)
                )
                > 0
            )

        set_indices = segments.view_set[views]
        n_cells = np.maximum(np.bincount(set_indices, minlength=len(block)), 1)
        return pa.table(
            {
                "digest": block["digest"],
                "n_shingles": sets.sizes,
                "crowded": has_too_few_rare_segments(self.crowd),
                "typical": np.bincount(set_indices, np.log1p(counts), len(block))
                / n_cells,
                "data": pc.if_else(has_too_few_rare_segments(1), block["data"], None),
            }
        )


class LeaderSelectionStep(_Step):
    """Assigns each set a `leader`: the rank that is most often highest in its shared segments.

    The most typical sets rank highest, so a near-duplicate cluster selects its most central member.

    This step also counts shingle frequencies among `crowded` sets. Such a set is `templated` if it
    has so many unique shingles that it would miss the threshold even against an equal-sized set
    containing all its other shingles. Two templated sets are never similar: their overlap is at
    most the smaller of their shared parts, and each contributes over half the allowed difference.
    """

    @property
    def census(self) -> KeyCounter:
        return KeyCounter(self.n_blocks, ("top",))

    def offer(self, block: pa.Table) -> pa.Table:
        _, keys, set_indices = self._keys(block)
        ranks = np.pad(
            block["standing"].to_numpy()[set_indices], (0, len(keys) - len(set_indices))
        )
        return self.census.offer(block["block"][0].as_py(), keys, top=ranks)

    def choose(self, block: pa.Table, key_stats: pa.Table) -> pa.Table:
        sets, keys, set_indices = self._keys(block)
        totals = self.census.look_up(key_stats, keys)
        crowded = block["crowded"].to_numpy()
        shingle_rows = np.repeat(np.arange(len(block)), sets.sizes * crowded)
        n_shared = np.bincount(
            shingle_rows[totals["count"][len(set_indices) :] > 0], minlength=len(block)
        )
        templated = crowded & ~self.similarity.suffices(
            n_shared, sets.sizes, sets.sizes
        )

        max_ranks = totals["top"][: len(set_indices)]
        votes = pa.table({"row": set_indices, "leader": max_ranks}).filter(
            max_ranks > 0
        )
        votes = votes.group_by(["row", "leader"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        votes = votes.sort_by(
            [(name, "descending") for name in ("row", "count_all", "leader")]
        )
        votes = votes.filter(run_start_mask(votes["row"].to_numpy()))
        leaders = block["standing"].to_numpy().copy()
        leaders[votes["row"].to_numpy()] = votes["leader"].to_numpy()
        return block.append_column("leader", [leaders]).append_column(
            "templated", [templated]
        )

    def _keys(self, block: pa.Table) -> tuple[ShingleSets, np.ndarray, np.ndarray]:
        """Return the shingle sets, the keys to count and the set index of each segment.

        The keys are the segment keys followed by the shingles of the `crowded` sets.
        """
        sets = self.similarity.sets(block["data"])
        segments = Segments(sets, self.similarity.percent)
        shingles = sets.tokens[np.repeat(block["crowded"].to_numpy(), sets.sizes)]
        set_indices = segments.view_set[segments.cell_view[segments.filled]]
        return sets, np.concatenate([segments.filled_keys(), shingles]), set_indices


class ProbingStep(_Step):
    """Full search over segments and their one-deletion neighborhoods, using the cheapest probes."""

    @property
    def census(self) -> KeyCounter:
        return KeyCounter(self.n_blocks, ("flagged", "top"))

    def offer(self, block: pa.Table) -> pa.Table:
        segments = self._segments(block)
        keys, cells = segments.index()
        ranks = block["standing"].to_numpy()[
            segments.view_set[segments.cell_view[cells]]
        ]
        is_full_segment = np.arange(len(keys)) < segments.first_cell[-1]
        return self.census.offer(
            block["block"][0].as_py(), keys, flagged=is_full_segment, top=ranks
        )

    def allocate(self, block: pa.Table, key_stats: pa.Table) -> pa.Table:
        """Return the sets that may have a higher-ranked match, each with the `keys` to probe."""
        segments = self._segments(block)
        (keys, cells), n_cells = segments.index(), segments.first_cell[-1]
        set_indices = segments.view_set[segments.cell_view[cells]]
        totals = self.census.look_up(key_stats, keys)
        outranked = totals["top"] > block["standing"].to_numpy()[set_indices]
        full_counts, deletion_counts = outranked * [
            totals["flagged"],
            totals["count"] - totals["flagged"],
        ]

        # Count cells that differ by one shingle, deleted from either the other cell or this one.
        near_cost = deletion_counts[:n_cells] + np.bincount(
            cells[n_cells:], full_counts[n_cells:], n_cells
        )
        units = segments.allocate(np.maximum(full_counts[:n_cells] - 1, 0), near_cost)
        probe_mask = (units[cells] == 2) & (full_counts > 0)
        probe_mask[:n_cells] |= (units == 1) & (full_counts[:n_cells] > 1)

        order = np.flatnonzero(probe_mask)[
            np.argsort(set_indices[probe_mask], kind="stable")
        ]
        rows, counts = np.unique(set_indices[order], return_counts=True)
        queries = block.select(["set_id", "component", "standing", "data"]).take(rows)
        return queries.append_column(
            "keys", binary_array(keys[order], 8 * lengths_to_offsets(counts))
        )

    def ask(self, queries: pa.RecordBatch) -> pa.Table:
        keys, offsets = flatten_bytes(queries["keys"])
        columns = (queries[name].to_numpy() for name in ("set_id", "standing"))
        query_ids, query_ranks = (
            np.repeat(values, np.diff(offsets) // 8) for values in columns
        )
        return self.census.ask(keys.view(np.uint64), query_ids, query_ranks)

    def verify(self, block: pa.Table, queries: pa.Table) -> pa.Table:
        """Link each query's component to every component with a similar set in this block."""
        block_sets = self.similarity.sets(block["data"])
        query_sets = self.similarity.sets(queries["data"])
        segments = Segments(block_sets, self.similarity.percent)
        keys, cells = segments.index()
        probes, probe_offsets = flatten_bytes(queries["keys"])
        probes, key_codes = _dictionary_encode_pair(probes.view(np.uint64), keys)
        matched = np.flatnonzero(key_codes >= 0)
        matched = matched[np.argsort(key_codes[matched], kind="stable")]
        postings = segments.view_set[segments.cell_view[cells[matched]]]
        posting_sizes = np.bincount(key_codes[matched], minlength=len(probes))
        posting_offsets = lengths_to_offsets(posting_sizes)

        query_tokens, block_tokens = _dictionary_encode_pair(
            query_sets.tokens, block_sets.tokens
        )
        in_query = np.zeros(len(query_tokens) + 1, np.int32)
        ranks = block["standing"].to_numpy()
        components = block["component"].to_numpy()
        links = set()
        for row, query in enumerate(queries.drop_columns("keys").to_pylist()):
            query_codes = probes[probe_offsets[row] // 8 : probe_offsets[row + 1] // 8]
            candidates = np.unique(
                postings[
                    concat_ranges(
                        posting_offsets[query_codes], posting_sizes[query_codes]
                    )
                ]
            )
            query_size = query_sets.sizes[row]
            sizes = block_sets.sizes[candidates]
            size_mask = self.similarity.suffices(
                np.minimum(query_size, sizes), query_size, sizes
            )
            if not len(
                candidates := candidates[
                    size_mask & (ranks[candidates] > query["standing"])
                ]
            ):
                continue
            query_codes = query_tokens[query_sets.offsets[row] :][:query_size]
            sizes = block_sets.sizes[candidates]
            in_query[query_codes] = 1
            is_shared = in_query[
                block_tokens[concat_ranges(block_sets.offsets[candidates], sizes)]
            ]
            in_query[query_codes] = 0
            overlaps = np.add.reduceat(is_shared, lengths_to_offsets(sizes)[:-1])
            for candidate in candidates[
                self.similarity.suffices(overlaps, query_size, sizes)
            ].tolist():
                if (link := (query["component"], components[candidate])) in links:
                    continue
                if self.similarity.holds(
                    query["data"], block["data"][candidate].as_py()
                ):
                    links.add(link)
        return pa.table(
            list(np.array(list(links), np.int64).reshape(-1, 2).T), names=["a", "b"]
        )


def _first_row_per_digest(rows: pa.Table, requested: pa.Table) -> pa.Table:
    return rows.take(
        pc.index_in(requested["digest"].drop_null(), rows["digest"].combine_chunks())
    )


def _dictionary_encode_pair(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode both arrays with a zero-based dictionary built from `left`. Missing values map to -1."""
    encoded = pa.array(left).dictionary_encode()
    return (
        encoded.indices.to_numpy(),
        pc.index_in(right, encoded.dictionary).fill_null(-1).to_numpy(),
    )
