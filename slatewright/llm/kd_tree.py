"""A KD-tree for batched nearest-neighbor search over one shard of vectors."""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass

import numpy as np

NO_ID = np.iinfo(np.int64).max


class InnerProduct:
    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return queries @ points.T

    @staticmethod
    def bound(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each query's upper bound: the score of the bounding box's best corner."""
        return np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low


class NegativeSquaredDistance:
    """The squared Euclidean distance, negated so that higher is better."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return (
            2 * (queries @ points.T) - (queries**2).sum(1)[:, None] - (points**2).sum(1)
        )

    @staticmethod
    def bound(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return -((queries - np.clip(queries, low, high)) ** 2).sum(1)


METRICS = {"inner_product": InnerProduct, "euclidean": NegativeSquaredDistance}


@dataclass(frozen=True)
class KdTree:
    """Array-backed KD-tree. Node i has children 2i + 1 and 2i + 2 and points [`start`, `end`)."""

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KdTree:
        """Split at the median of the widest dimension. Leaves hold up to 2 * `leaf_size` points."""
        n_nodes = 2 ** max(len(ids) // leaf_size, 1).bit_length() - 1
        order = np.argsort(ids, kind="stable")
        start = np.zeros(n_nodes, np.int64)
        end = np.full(n_nodes, len(ids))
        low, high = np.empty((2, n_nodes, points.shape[1]), points.dtype)
        for node in range(n_nodes):
            indexes = order[start[node] : end[node]]
            node_points = points[indexes]
            low[node], high[node] = node_points.min(0), node_points.max(0)
            if (left := 2 * node + 1) < n_nodes:
                split_dim = (high[node].astype(float) - low[node]).argmax()
                mid = len(indexes) // 2
                indexes[:] = indexes[np.argpartition(node_points[:, split_dim], mid)]
                start[left], end[left] = start[node], start[node] + mid
                start[left + 1], end[left + 1] = end[left], end[node]
        return cls(ids[order], points[order], start, end, low, high)

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> KdTree:
        return cls(**np.load(io.BytesIO(data)))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        floors: np.ndarray,
        k: int,
        metric: str,
        tolerance: float = 0,
        top_k: TopKCandidates | None = None,
    ) -> TopKCandidates:
        """Return each query's top `k` points scoring at least its floor, excluding its own id.

        Best-first search expands the node with the highest upper bound for any query, considering
        only queries whose kth score it can still reach. `tolerance` covers rounding error in the
        bounds of floating-point vectors. Pass `top_k` to continue from the results of other trees.
        """
        scorer = METRICS[metric]
        top_k = top_k or TopKCandidates(floors, k)
        frontier = [(0, 0, np.arange(len(queries)), floors)]
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= top_k.floors[active]]
            if not len(active):
                continue
            active_queries = queries[active]
            if 2 * node + 1 >= len(self.start):
                leaf = slice(self.start[node], self.end[node])
                scores = scorer.scores(
                    active_queries, self.points[leaf].astype(active_queries.dtype)
                )
                ids = self.ids[leaf]
                top_k.admit(active, ids, scores, allowed=query_ids[active, None] != ids)
                continue
            for child in (2 * node + 1, 2 * node + 2):
                bounds = (
                    scorer.bound(active_queries, self.low[child], self.high[child])
                    + tolerance
                )
                heapq.heappush(frontier, (-bounds.max(), child, active, bounds))
        return top_k


class TopKCandidates:
    """Tracks each query's current top `k` points and the minimum score for new candidates."""

    def __init__(self, floors: np.ndarray, k: int):
        self.floors = floors.copy()
        self.scores = np.full((len(floors), k), lowest(floors.dtype))
        self.ids = np.full((len(floors), k), NO_ID)
        self.n_scored = 0

    def admit(
        self,
        query_indexes: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        allowed: np.ndarray,
    ) -> None:
        self.n_scored += scores.size
        rows, columns = np.nonzero(
            allowed & (scores >= self.floors[query_indexes, None])
        )
        if not len(rows):
            return
        changed = np.unique(query_indexes[rows])
        k = self.ids.shape[1]
        query_keys = np.concatenate([np.repeat(changed, k), query_indexes[rows]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[rows, columns]])
        ids = np.concatenate([self.ids[changed].ravel(), ids[columns]])
        order = np.lexsort((ids, -scores, query_keys))
        selected = order[
            np.searchsorted(query_keys[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = scores[selected], ids[selected]
        self.floors[changed] = np.maximum(
            self.floors[changed], self.scores[changed, -1]
        )


def lowest(dtype: np.dtype) -> np.generic:
    """Return a sentinel score lower than any valid score."""
    return np.float64(-np.inf) if dtype == np.float64 else np.int64(-NO_ID)
