"""Vectorized NumPy solvers that process the games of many small groups within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Ratings have converged once no side's mean residual exceeds this fraction of the group's max score.
CONVERGENCE_TOLERANCE = 1e-13


class GameArrays:
    """Games with teams indexed by group and code. Side 2t is team t's offense, 2t + 1 its defense."""

    def __init__(self, table: pa.Table, group_ids: np.ndarray):
        self.table, self.group = table, group_ids
        codes = pa.concat_arrays(table["offense"].chunks + table["defense"].chunks)
        unique_codes = codes.unique().sort()
        team_keys = (
            np.tile(group_ids, 2) * len(unique_codes)
            + pc.index_in(codes, unique_codes).to_numpy()
        )
        team_keys, team_ids = np.unique(team_keys, return_inverse=True)
        self.team_group = team_keys // len(unique_codes)
        self.codes = unique_codes.take(team_keys % len(unique_codes))
        self.offense, self.defense = np.split(team_ids, 2)
        self._ends = (2 * self.offense, 2 * self.defense + 1)
        self.n_games = self._per_side(np.ones(len(group_ids)))

    def keys_of(
        self, group_ids: np.ndarray, keys: Sequence[str]
    ) -> dict[str, pa.ChunkedArray]:
        row_indices = np.searchsorted(self.group, group_ids)
        return {key: self.table[key].take(row_indices) for key in keys}

    def means(self) -> np.ndarray:
        return self._mean_per_side(self.table["score"].to_numpy())

    def rounds(self, tolerance: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the rating per side and the total absolute error per group after 0, 1, 2, ... iterations."""
        rating = self.means()
        target = 2 * self.table["score"].to_numpy()
        side_group = self.team_group.repeat(2)
        while True:
            error = target - self._paired(rating)
            total_error = 2 * np.bincount(self.group, np.abs(error))
            yield rating, total_error
            unconverged = total_error.round(9) >= tolerance
            rating = rating + unconverged[side_group] * self._mean_per_side(error) / 2

    def limit(self) -> np.ndarray:
        """Solve for each side's converged rating using the conjugate gradient method."""
        score = self.table["score"].to_numpy()
        side_group = self.team_group.repeat(2)
        max_score = np.maximum.reduceat(
            np.abs(score), np.unique(self.group, return_index=True)[1]
        )
        rating = self.means()
        preconditioner = 1 / np.maximum(self.n_games, 1)
        residual = self._per_side(2 * score - self._paired(rating))
        direction = np.zeros_like(rating)
        sq_norm = np.zeros_like(max_score)
        while True:
            mean_residual = residual * preconditioner
            unconverged = (
                np.bincount(
                    side_group,
                    np.abs(mean_residual)
                    > CONVERGENCE_TOLERANCE * max_score[side_group],
                )
                > 0
            )
            if not unconverged.any():
                return rating
            sq_norm, prev_sq_norm = (
                np.bincount(side_group, residual * mean_residual),
                sq_norm,
            )
            direction = (
                mean_residual
                + _safe_divide(unconverged * sq_norm, prev_sq_norm)[side_group]
                * direction
            )
            matvec = self._per_side(self._paired(direction))
            step = _safe_divide(
                unconverged * sq_norm, np.bincount(side_group, direction * matvec)
            )[side_group]
            rating = rating + step * direction
            residual = residual - step * matvec

    def roots(self) -> np.ndarray:
        """Return the smallest team index in each team's connected component of the game graph."""
        root = np.arange(len(self.codes))
        while (root[self.offense] != root[self.defense]).any():
            endpoint_roots = root[self.offense], root[self.defense]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root != root[root]).any():
                root = root[root]
        return root

    def _paired(self, side_values: np.ndarray) -> np.ndarray:
        return side_values[self._ends[0]] + side_values[self._ends[1]]

    def _per_side(self, game_values: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(side_ids, game_values, 2 * len(self.codes))
            for side_ids in self._ends
        )

    def _mean_per_side(self, game_values: np.ndarray) -> np.ndarray:
        return self._per_side(game_values) / np.maximum(self.n_games, 1)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
