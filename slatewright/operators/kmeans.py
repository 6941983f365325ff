"""Deterministic k-means for multiple values of k at once.

Spark ML's k-means samples its initial centers per partition, so its result depends on the
partitioning, and it supports neither restarts nor user-supplied centers. Initialization here
follows Bahmani et al., "Scalable K-Means++" (2012), but uses hash-based sampling: candidates are
sampled from and weighted by the full dataset. The restarts for every k then share each pass over
the data, and the restart with the lowest cost on the full dataset is selected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_RESTARTS = 8
# Minimum number of sampling passes, and the number of candidates sampled per cluster in each pass.
SAMPLING_PASSES = 2
OVERSAMPLING = 64
# Convergence thresholds: the maximum fraction of reassigned points and the maximum center shift.
REASSIGNMENT_TOLERANCE = 0.02
CENTER_SHIFT_TOLERANCE = 0.005


class Clustering(NamedTuple):
    """Cluster `centers` and the statistics from assigning each point to its nearest center."""

    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    within_ss: float


def fit(
    points: DataFrame, k_values: Sequence[int], seed: int = 0, max_passes: int = 100
) -> dict[int, Clustering]:
    """Fit a clustering for each k in `k_values` that does not exceed the number of distinct points.

    `points` is scanned once per pass. It needs an array column `point` and a `tag` column holding
    a hash of the row's key. A k is finished when its lowest-cost restart has converged. Raises
    RuntimeError if that takes more than `max_passes`.
    """
    candidates, weights = _sample_candidate_centers(points, max(k_values), seed)
    runs = [
        (k, restart)
        for k in k_values
        if k <= len(candidates)
        for restart in range(N_RESTARTS)
    ]
    rngs = {run: np.random.default_rng([seed, *run]) for run in runs}
    centers = {
        run: _init_centers(candidates, weights, run[0], rngs[run]) for run in runs
    }
    fitted, previous = {}, {}
    for n_passes in count():
        if not centers:
            return dict(sorted(fitted.items()))
        if n_passes == max_passes:
            raise RuntimeError(f"k-means has not settled after {max_passes} passes.")
        current, n_reassigned = _assign_clusters(
            points, centers, {run: previous[run].centers for run in previous}
        )
        for k in {k for k, _ in previous} - fitted.keys():
            # Compare costs in single precision so that rounding error cannot decide the best run.
            best_run = min(
                (np.float32(current[run].within_ss), run)
                for run in current
                if run[0] == k
            )[1]
            if _has_converged(previous[best_run], n_reassigned[best_run]):
                fitted[k] = previous[best_run]
        previous = {
            run: clustering
            for run, clustering in current.items()
            if run[0] not in fitted
        }
        centers = {
            run: _update_centers(points, clustering)
            for run, clustering in previous.items()
        }


def sum_over_points(
    points: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `block_fn` over all blocks of `point` rows. Returns an empty array for empty input."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = sum(block_fn(_matrix(batch)) for batch in batches)
        if np.ndim(totals):
            yield pa.record_batch({"slot": np.arange(len(totals)), "amount": totals})

    partials = points.select("point").mapInArrow(
        compute_partial_sums, "slot long, amount double"
    )
    totals = partials.groupBy("slot").sum("amount").collect()
    return np.array([amount for _, amount in sorted(totals)])


def squared_distance_exprs(centers: Sequence[Sequence[float]]) -> list[str]:
    """Return SQL expressions for the squared distance from `point` to each center."""
    diffs = (
        [f"(point[{i}] - {float(x)!r}D)" for i, x in enumerate(center)]
        for center in centers
    )
    return [
        " + ".join(f"{diff} * {diff}" for diff in center_diffs)
        for center_diffs in diffs
    ]


def _has_converged(clustering: Clustering, n_reassigned: float) -> bool:
    shift = np.linalg.norm(clustering.means - clustering.centers, axis=1).max()
    is_stable = (
        n_reassigned <= REASSIGNMENT_TOLERANCE * clustering.sizes.sum()
        and shift <= CENTER_SHIFT_TOLERANCE
    )
    return is_stable and clustering.sizes.all()


def _sample_candidate_centers(
    points: DataFrame, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Summarize all points as many small clusters and return their means and sizes."""
    sampled = np.zeros((0, 0))
    for pass_no in count():
        if pass_no >= SAMPLING_PASSES and len(sampled) >= k:
            break
        uniform = (
            f"(pmod(xxhash64(tag, {seed}, {pass_no}), bigint(1e15)) + 0.5D) / 1e15"
        )
        candidates = _find_farthest_points(
            points, sampled, OVERSAMPLING * k, luck=f"-1 / ln({uniform})"
        )
        candidates = np.unique([*sampled, *candidates], axis=0)
        if len(candidates) == len(sampled):
            break
        sampled = candidates
    if not len(sampled):
        return sampled, np.zeros(0)
    _, sizes, means, _ = _assign_clusters(points, {"all": sampled}, {})[0]["all"]
    return means[sizes > 0], sizes[sizes > 0]


def _find_farthest_points(
    points: DataFrame, centers: np.ndarray, n_points: int, luck: str = "1D"
) -> list:
    """Return the `n_points` points with the highest positive priority.

    Priority is the squared distance to the nearest center times the SQL expression `luck`.
    """

    def select_top_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            priority = batch["luck"].to_numpy()
            if len(centers):
                block = _matrix(batch)
                priority = priority * (
                    (block - centers[_find_nearest_centers(block, centers)]) ** 2
                ).sum(1)
            top_rows = np.argsort(-priority)[:n_points]
            yield pa.record_batch(
                {"point": batch["point"].take(top_rows), "luck": priority[top_rows]}
            )

    scored = points.selectExpr("point", f"{luck} AS luck")
    scored = scored.mapInArrow(select_top_per_batch, scored.schema).filter("luck > 0")
    # Merge on an executor to avoid collecting every partition's top points to the driver.
    top_points = scored.orderBy(F.desc("luck"), "point").limit(n_points).coalesce(1)
    return [row.point for row in top_points.collect()]


def _init_centers(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ on the candidates, then Lloyd iterations until the cost plateaus."""
    centers, cost, sampling_weights = [], np.full(len(candidates), np.inf), weights
    for _ in range(k):
        trials = candidates[
            rng.choice(len(candidates), 3, p=sampling_weights / sampling_weights.sum())
        ]
        costs = [
            np.minimum(cost, weights * ((candidates - trial) ** 2).sum(1))
            for trial in trials
        ]
        best = int(np.argmin(np.sum(costs, axis=1).astype(np.float32)))
        centers.append(trials[best])
        cost = sampling_weights = costs[best]
    centers, within_ss = np.array(centers), np.inf
    while True:
        clustering = _build_clustering(
            centers,
            _sums(
                candidates, weights, centers, _find_nearest_centers(candidates, centers)
            ),
        )
        if clustering.within_ss >= 0.9999 * within_ss:
            return clustering.means
        centers = clustering.means
        within_ss = clustering.within_ss


def _update_centers(points: DataFrame, clustering: Clustering) -> np.ndarray:
    """Return the cluster means, reseeding empty clusters at the point farthest from any center."""
    centers = clustering.means.copy()
    for empty_idx in np.flatnonzero(clustering.sizes == 0):
        (centers[empty_idx],) = _find_farthest_points(points, centers, 1)
    return centers


def _assign_clusters(
    points: DataFrame, centers: dict, prev_centers: dict
) -> tuple[dict, dict]:
    """Compute each run's clustering and number of reassigned points in one pass over the data."""
    end_offsets = np.cumsum(
        [
            run_centers.size + 2 * len(run_centers) + 1
            for run_centers in centers.values()
        ]
    )

    def compute_block_sums(block: np.ndarray) -> np.ndarray:
        totals = np.zeros(end_offsets[-1])
        for run, total in zip(centers, np.split(totals, end_offsets)):
            labels = _find_nearest_centers(block, centers[run])
            total[:-1] = _sums(block, np.ones(len(block)), centers[run], labels).ravel()
            total[-1] = (
                (labels != _find_nearest_centers(block, prev_centers[run])).sum()
                if prev_centers
                else 0
            )
        return totals

    sums = sum_over_points(points, compute_block_sums)
    clusterings, n_reassigned = {}, {}
    for (run, run_centers), total in zip(centers.items(), np.split(sums, end_offsets)):
        clusterings[run], n_reassigned[run] = (
            _build_clustering(run_centers, total[:-1].reshape(-1, len(run_centers))),
            total[-1],
        )
    return clusterings, n_reassigned


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(len(batch), -1)


def _find_nearest_centers(block: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((centers**2).sum(1) / 2 - block @ centers.T).argmin(1)


def _sums(
    block: np.ndarray, weights: np.ndarray, centers: np.ndarray, labels: np.ndarray
):
    """Sum each cluster's weights, and its weighted squared distances and offsets from the center."""
    offset = block - centers[labels]
    terms = (1, np.einsum("ij,ij->i", offset, offset), *offset.T)
    return np.array(
        [np.bincount(labels, weights * term, len(centers)) for term in terms]
    )


def _build_clustering(centers: np.ndarray, sums: np.ndarray) -> Clustering:
    sizes = sums[0]
    mean_offset = (sums[2:] / np.maximum(sums[0], 1)).T
    within_ss = max(float(sums[1].sum() - sizes @ (mean_offset**2).sum(1)), 0.0)
    return Clustering(centers, sizes, centers + mean_offset, within_ss)
