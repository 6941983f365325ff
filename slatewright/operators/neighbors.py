"""Exact k-nearest-neighbor search within groups of any size.

A small group is searched in one task. A large group is first partitioned into cells of bounded
size, like the leaves of a k-d tree. Searching a point's own cell gives an upper bound on its
neighbor distances, so only the other cells within that radius need to be searched.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.operators.groups import (
    join_lookup,
    dispatch_by_group_size,
    map_groups,
    build_output_schema,
    split_by_group_size,
    top_n_per_group,
)
from slatewright.session import materialize_as_parquet

MAX_CELL_SIZE = 8192
# Approximate number of distances computed per block, to bound memory and stay cache-friendly.
BLOCK_SIZE = 1 << 17


def find_nearest_neighbors(
    points: DataFrame, keys: Sequence[str], k: int, cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Find each point's `k` nearest neighbors in its group, as `place`, `neighbor` and `distance`.

    `points` needs a `vector` and a `name` that is unique within its group. It is scanned more
    than once.
    """
    if cell_size <= k:
        raise ValueError("A cell must have room for a point and all its neighbors.")
    return dispatch_by_group_size(
        points.select(*keys, "name", "vector"),
        keys,
        cell_size,
        lambda small: _search_within_groups(
            _with_role_flags(small, resident=True, seeking=True), keys, k
        ),
        lambda large: _search_large_groups(large, keys, k, cell_size),
    )


def _search_large_groups(
    points: DataFrame, keys: Sequence[str], k: int, cell_size: int
) -> DataFrame:
    """Search large groups, retaining at most `k + 1` points per distinct vector.

    No split can separate identical vectors, so the excess duplicates skip the search and use
    the retained ones as their neighbors.
    """
    vector_keys = [*keys, "vector"]
    retained = materialize_as_parquet(
        top_n_per_group(points, vector_keys, ["name"], k + 1)
    )
    representatives = retained.filter(f"rank <= {k}").selectExpr(
        *vector_keys, "rank AS place", "name AS neighbor"
    )
    duplicates = join_lookup(
        points, retained.select(*keys, "name"), [*keys, "name"], "left_anti"
    )
    duplicate_neighbors = join_lookup(
        duplicates, representatives, vector_keys, "inner"
    ).selectExpr("* EXCEPT (vector)", "0D AS distance")
    return _search_cells(retained.drop("rank"), keys, k, cell_size).unionByName(
        duplicate_neighbors
    )


def _search_cells(
    points: DataFrame, keys: Sequence[str], k: int, cell_size: int
) -> DataFrame:
    cell_keys = [*keys, "cell"]
    point_keys = [*keys, "name"]
    cell_points, splits = _partition_into_cells(points, keys, cell_size)
    local_neighbors = materialize_as_parquet(
        _search_within_groups(
            _with_role_flags(cell_points, resident=True, seeking=True), cell_keys, k
        )
    )
    squared_radii = local_neighbors.filter(f"place = {k}").selectExpr(
        *point_keys, "distance * distance AS reach"
    )
    queries = materialize_as_parquet(
        _replicate_to_nearby_cells(
            join_lookup(cell_points, squared_radii, point_keys), splits, keys
        )
    )

    # Salt hot cells to limit skew: replicate their points and spread the queries across the copies.
    salt_counts = queries.groupBy(*cell_keys).agg(
        F.expr(f"ceil(count(*) / {4 * cell_size}) AS copies")
    )
    salted_candidates = join_lookup(
        cell_points, salt_counts, cell_keys, "inner"
    ).selectExpr(
        *cell_keys, "name", "vector", "explode(sequence(0, copies - 1)) AS copy"
    )
    salted_queries = join_lookup(queries, salt_counts, cell_keys).selectExpr(
        *cell_keys, "name", "vector", "pmod(xxhash64(name), copies) AS copy"
    )
    search_input = _with_role_flags(salted_candidates, resident=True).union(
        _with_role_flags(salted_queries, seeking=True)
    )
    neighbors = local_neighbors.unionByName(
        _search_within_groups(search_input, [*cell_keys, "copy"], k).drop("copy")
    )
    nearest = top_n_per_group(neighbors, point_keys, ["distance", "neighbor"], k)
    return nearest.selectExpr(*point_keys, "rank AS place", "neighbor", "distance")


def _partition_into_cells(
    points: DataFrame, keys: Sequence[str], cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Repeatedly split oversized cells at the mean of their highest-variance axis.

    Returns the points with their assigned `cell`, and the splits at each tree level.
    """
    cell_keys = [*keys, "cell"]
    leaves = []
    splits = []
    oversized = points.selectExpr("*", "'' AS cell")
    while oversized is not None:
        split = materialize_as_parquet(
            oversized.selectExpr(*cell_keys, "posexplode(vector) AS (axis, x)")
            .groupBy(*cell_keys, "axis")
            .agg(
                F.expr("if(min(x) < max(x), var_pop(x), -1) AS spread"),
                F.expr(
                    "if(avg(x) >= min(x) AND avg(x) < max(x), avg(x), min(x)) AS border"
                ),
            )
            .groupBy(*cell_keys)
            .agg(F.expr("max(struct(spread, axis, border)) AS widest"))
            .select(*cell_keys, "widest.axis", "widest.border")
        )
        children = join_lookup(oversized, split, cell_keys).selectExpr(
            *keys,
            "name",
            "vector",
            "cell || if(vector[axis] > border, '1', '0') AS cell",
        )
        within_limit, oversized = split_by_group_size(
            materialize_as_parquet(children), cell_keys, cell_size
        )
        leaves.append(within_limit)
        splits.append(split)
    return materialize_as_parquet(reduce(DataFrame.unionByName, leaves)), splits


def _replicate_to_nearby_cells(
    cell_points: DataFrame, splits: list[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Replicate each point to every other cell within its squared search radius, `reach`.

    A null `reach` matches all other cells. `gaps` holds the per-axis squared distance from the
    point to the current cell in the tree traversal.
    """
    frontier = cell_points.selectExpr(
        "* EXCEPT (cell)",
        "cell AS home",
        "'' AS cell",
        "transform(vector, x -> 0 * x) AS gaps",
    )
    near = "CASE WHEN vector[axis] > border THEN '1' WHEN axis IS NOT NULL THEN '0' ELSE '' END"
    far = "CASE WHEN vector[axis] > border THEN '0' WHEN axis IS NOT NULL THEN '1' END"
    far_gaps = (
        "transform(gaps, (gap, i) -> if(i = axis, pow(vector[i] - border, 2), gap))"
    )
    within_radius = (
        "reach IS NULL OR aggregate(far_gaps, 0D, (sum, gap) -> sum + gap) < reach"
    )
    for split in splits:
        frontier = (
            join_lookup(frontier, split, [*keys, "cell"])
            .selectExpr("*", f"{far_gaps} AS far_gaps")
            .selectExpr(
                "* EXCEPT (cell, gaps, far_gaps, axis, border)",
                f"""stack(2, cell || {near}, gaps, if({within_radius}, cell || {far}, NULL), far_gaps)
                    AS (cell, gaps)""",
            )
            .filter("cell IS NOT NULL")
        )
    return frontier.filter("cell != home").select(*keys, "cell", "name", "vector")


def _with_role_flags(
    points: DataFrame, resident: bool = False, seeking: bool = False
) -> DataFrame:
    return points.selectExpr("*", f"{resident} AS resident", f"{seeking} AS seeking")


def _search_within_groups(points: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Find the `k` nearest candidates (`resident`) for each query point (`seeking`) in a group.

    Groups must be of bounded size. Self-matches are excluded.
    """

    def search(table: pa.Table, group_ids: np.ndarray) -> Iterator[pa.Table]:
        vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group_ids), -1)
        )
        is_candidate = table["resident"].to_numpy()
        is_query = table["seeking"].to_numpy()
        pairs = [np.empty((2, 0), int)]
        for rows in np.split(
            np.arange(len(group_ids)), np.flatnonzero(np.diff(group_ids)) + 1
        ):
            pairs += _iter_nearest_pairs(
                vectors, rows[is_query[rows]], rows[is_candidate[rows]], k
            )
        query_idx, neighbor_idx = np.hstack(pairs)
        distance = np.linalg.norm(vectors[query_idx] - vectors[neighbor_idx], axis=1)
        order = np.lexsort((neighbor_idx, distance, query_idx))
        query_idx = query_idx[order]
        neighbor_idx = neighbor_idx[order]
        distance = distance[order]
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
        neighbor_cols = [
            rank.astype(np.int32),
            table["name"].take(neighbor_idx),
            distance,
        ]
        yield pa.table(
            [*table.select([*keys, "name"]).take(query_idx).columns, *neighbor_cols],
            schema.names,
        )

    schema = build_output_schema(
        points, [*keys, "name"], "place int, neighbor string, distance double"
    )
    return map_groups(points, keys, search, schema, order=["name"])


def _iter_nearest_pairs(
    vectors: np.ndarray, query_rows: np.ndarray, candidate_rows: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield (query, neighbor) row index pairs for each query's `k` nearest candidates."""
    candidate_vectors = vectors[candidate_rows].T.copy()
    half_norms = (candidate_vectors**2).sum(0) / 2
    step = max(BLOCK_SIZE // len(candidate_rows), 1)
    for start in range(0, len(query_rows), step):
        block = query_rows[start : start + step]
        rows = np.arange(len(block))
        self_idx = np.searchsorted(candidate_rows, block) % len(candidate_rows)
        scores = half_norms - vectors[block] @ candidate_vectors
        scores[rows, self_idx] = np.where(
            candidate_rows[self_idx] == block, np.inf, scores[rows, self_idx]
        )
        for _ in range(k):
            nearest = scores.argmin(1)
            yield np.stack([block, candidate_rows[nearest]])[
                :, scores[rows, nearest] < np.inf
            ]
            scores[rows, nearest] = np.inf
