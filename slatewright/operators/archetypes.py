"""Player archetypes: mean stat profiles, reduced with PCA and clustered with k-means."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.functions.scoring import MOMENTS, mean_and_stddev, aggregate_moments
from slatewright.operators import kmeans
from slatewright.operators.stat_lines import PLAYER_KEYS
from slatewright.session import checkpoint

# The box-score columns of a profile, in order. Mean FP is appended as the last feature.
PROFILE_STATS = (
    "fg",
    "fga",
    "fg3",
    "fg3a",
    "ft",
    "fta",
    "orb",
    "trb",
    "ast",
    "stl",
    "blk",
    "tov",
    "pf",
    "pts",
    "plus_minus",
)
PROFILE_WIDTH = len(PROFILE_STATS) + 1
# Players need a mean FP above this to get a profile; all others have no archetype.
MIN_MEAN_FP = 15
NO_ARCHETYPE = -1
N_AXES = 5
N_ARCHETYPES = 7


@dataclass(frozen=True)
class StyleModel:
    """Fitted archetype model: mean unit profile, principal axes and cluster centers in PCA space."""

    mean: list[float]
    axes: list[list[float]]
    centers: list[list[float]] = field(default_factory=list)

    def project(self, profiles: DataFrame) -> DataFrame:
        """Add `point`, the centered `unit_profile` projected onto the principal axes."""
        coordinates = (
            " + ".join(
                f"{loading!r}D * (unit_profile[{i}] - {mean!r}D)"
                for i, (loading, mean) in enumerate(zip(axis, self.mean))
            )
            for axis in self.axes
        )
        # Round so that profiles differing only by floating-point error map to the same point.
        rounded = ", ".join(f"rint(({value}) * 1e12) / 1e12" for value in coordinates)
        return profiles.selectExpr("*", f"array({rounded}) AS point")

    def classify(self, points: DataFrame) -> DataFrame:
        """Assign each `point` to its nearest cluster, adding `archetype` and `center`."""
        centers = ", ".join(
            f"array({', '.join(f'{x!r}D' for x in c)})" for c in self.centers
        )
        distances = f"array({', '.join(kmeans.squared_distance_exprs(self.centers))})"
        nearest = "int(array_position(distances, array_min(distances))) - 1"
        return (
            points.selectExpr("*", f"{distances} AS distances")
            .selectExpr("*", f"{nearest} AS archetype")
            .selectExpr(
                "* EXCEPT (distances)", f"array({centers})[archetype] AS center"
            )
        )


def summarize_players(
    stat_lines: DataFrame, *extra_aggs: Column, min_mean_fp: float = MIN_MEAN_FP
) -> DataFrame:
    """Compute each player's `n_games`, `mean_fp`, `std_fp`, mean stat line and any `extra_aggs`.

    `unit_profile` is the L2-normalized `profile`, or null unless `mean_fp` exceeds `min_mean_fp`.
    """
    mean_cols = [f"mean_{name}" for name in (*PROFILE_STATS, "fp")]
    stat_aggs = (
        F.expr(f"coalesce(sum({s}), 0) / count(*) AS mean_{s}") for s in PROFILE_STATS
    )
    normalized_sql = f"array({', '.join(f'{m} / length' for m in mean_cols)})"
    return (
        stat_lines.groupBy(*PLAYER_KEYS)
        .agg(*aggregate_moments(), *stat_aggs, *extra_aggs)
        .withColumns(mean_and_stddev())
        .selectExpr(
            "*", f"sqrt({' + '.join(f'{m} * {m}' for m in mean_cols)}) AS length"
        )
        .selectExpr(
            "*",
            f"array({', '.join(mean_cols)}) AS profile",
            f"if(mean_fp > {min_mean_fp}, {normalized_sql}, NULL) AS unit_profile",
        )
        .drop(*mean_cols[:-1], *MOMENTS[1:], "length")
    )


def build_profiles(
    stat_lines: DataFrame, min_mean_fp: float = MIN_MEAN_FP
) -> DataFrame:
    """Return the raw and L2-normalized mean stat line of each player above `min_mean_fp`."""
    players = summarize_players(stat_lines, min_mean_fp=min_mean_fp).filter(
        f"mean_fp > {min_mean_fp}"
    )
    return players.select(*PLAYER_KEYS, "n_games", "profile", "unit_profile")


def fit_pca(profiles: DataFrame, n_axes: int = N_AXES) -> StyleModel | None:
    """Fit PCA on the unit profiles in one pass. Return None unless players outnumber axes.

    The sign of each axis is chosen so that its largest-magnitude loading is positive.
    """

    def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
        augmented = np.pad(block, [(0, 0), (1, 0)], constant_values=1)
        return (augmented.T @ augmented).ravel()

    sums = kmeans.sum_over_points(
        profiles.selectExpr("unit_profile AS point"), compute_gram_matrix
    )
    if not len(sums) or sums[0] <= n_axes:
        return None
    moments = sums.reshape(PROFILE_WIDTH + 1, -1) / sums[0]
    mean = moments[0, 1:]
    axes = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean)).eigenvectors.T[::-1][
        :n_axes
    ]
    signs = np.sign(axes[np.arange(n_axes), np.abs(axes).argmax(1)])
    return StyleModel(mean.tolist(), (axes * signs[:, None]).tolist())


def fit_kmeans(
    points: DataFrame, k_values: Sequence[int]
) -> dict[int, kmeans.Clustering]:
    return kmeans.fit(points.withColumn("tag", F.xxhash64(*PLAYER_KEYS)), k_values)


def fit_archetypes(profiles: DataFrame, k: int = N_ARCHETYPES) -> StyleModel | None:
    """Fit PCA and `k` clusters, ordered by minimum player key. Return None if given too few points."""
    model = fit_pca(profiles)
    if model is None:
        return None
    points = checkpoint(model.project(profiles).select(*PLAYER_KEYS, "point"))
    clustering = fit_kmeans(points, [k]).get(k)
    if clustering is None:
        return None
    assignments = replace(model, centers=clustering.centers.tolist()).classify(points)
    min_members = (
        assignments.groupBy("archetype")
        .agg(F.min(F.struct(*PLAYER_KEYS)).alias("member"))
        .collect()
    )
    order = [row.archetype for row in sorted(min_members, key=lambda row: row.member)]
    return replace(model, centers=clustering.centers[order].tolist())
