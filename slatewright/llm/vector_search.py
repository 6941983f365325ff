"""Exact top-k vector search with one KD-tree per shard.

Vectors are hash-partitioned into shards of bounded size, and queries into blocks. Each block first
searches one shard to get a kth-best score per query. That score is then used as a lower bound in
all shards, to prune bounding boxes that cannot reach it and to discard lower-scoring results.

Shards and blocks are cogrouped into *tiles* holding many of each, which avoids replicating them for
every shard-block pair. Within a tile, the lower bound tightens as each shard is searched.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from slatewright.llm.columns import hash_bucket
from slatewright.llm.kd_tree import METRICS, KdTree, TopKCandidates, lowest
from slatewright.operators.groups import top_n_per_group
from slatewright.session import checkpoint


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    shard_values: int = 1 << 19,
    block_values: int = 1 << 16,
    leaf_size: int = 64,
    tile_values: int = 1 << 23,
) -> DataFrame:
    """Return the top `k` vectors for each query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. The score is the inner product, or the negated
    squared distance for `euclidean`. It is an exact integer if both inputs hold integers, and a
    double otherwise; integers that could overflow a 64-bit score raise an error. Ties go to the
    smaller id. A query never matches its own id, and gets all candidates if fewer than `k` exist.

    Rows with a null id or an invalid vector are dropped, and the rest are deduplicated. Short
    vectors are zero-padded. Other columns are ignored regardless of name, and the result is empty
    if either input is empty. A shard holds about `shard_values` components, a block
    `block_values`, and a tile `tile_values` from each side.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive, and the metric one of {list(METRICS)}.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    ]
    is_integral = all(isinstance(dtype, IntegralType) for dtype in element_types)
    sql_type = "bigint" if is_integral else "double"
    vectors, queries = _select_valid_vectors(vectors, sql_type), _select_valid_vectors(
        queries, sql_type
    )

    combined = vectors.withColumn("asks", F.lit(False)).union(
        queries.withColumn("asks", F.lit(True))
    )
    n_vectors, n_queries, n_dims, max_abs = combined.selectExpr(
        "count_if(NOT asks)",
        "count_if(asks)",
        "greatest(max(size(embedding)), 1)",
        "coalesce(max(array_max(transform(embedding, x -> abs(double(x))))), 0d)",
    ).first()
    search = _Search(k, metric, leaf_size, n_dims, max_abs, is_integral)
    if is_integral and search.reach >= 2**62:
        raise ValueError(
            "The vectors are too large for exact 64-bit scores; pass doubles."
        )
    n_shards = max(1, math.ceil(n_vectors * n_dims / shard_values))
    n_blocks = max(1, math.ceil(n_queries * n_dims / block_values))

    sharded = vectors.distinct().withColumn(
        "shard", hash_bucket(n_shards, "vec_id", "embedding")
    )
    shards = sharded.groupBy("shard")
    trees = checkpoint(
        shards.applyInArrow(lambda shard: search.grow(shard), "shard long, tree binary")
    )
    blocks = queries.distinct().groupBy(
        hash_bucket(n_blocks, "vec_id", "embedding").alias("block")
    )
    blocks = blocks.agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
    )

    assigned_blocks = blocks.selectExpr("*", f"block % {n_shards} AS shard")
    blocks_with_bounds = assigned_blocks.join(trees, "shard", "left")
    blocks_with_bounds = blocks_with_bounds.mapInArrow(
        search.find_floors, "block long, packed binary"
    )

    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_rows = min(n_shards, max(cores, math.ceil(n_vectors * n_dims / tile_values)))
    n_columns = min(
        n_blocks, max(cores // n_rows, math.ceil(n_queries * n_dims / tile_values), 1)
    )
    explode_range = "explode(sequence(0L, {} - 1)) AS {}".format
    tiled_trees = trees.selectExpr(
        "tree", f"shard % {n_rows} AS y", explode_range(n_columns, "x")
    )
    tiled_blocks = blocks_with_bounds.selectExpr(
        "packed", explode_range(n_rows, "y"), f"block % {n_columns} AS x"
    )
    cogrouped = tiled_trees.groupBy("y", "x").cogroup(tiled_blocks.groupBy("y", "x"))
    candidates = cogrouped.applyInArrow(
        lambda tree_group, block_group: search.find_best(tree_group, block_group),
        f"query_id long, vec_id long, score {sql_type}",
    )
    ranked = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame, sql_type: str) -> DataFrame:
    df = df.filter(F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding")))
    return df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{sql_type}>")
    )


@dataclass(frozen=True)
class _Search:
    k: int
    metric: str
    leaf_size: int
    width: int
    largest: float
    whole: bool

    @property
    def reach(self) -> float:
        """Upper bound on the magnitude of any score or partial sum."""
        return (
            (4 if self.metric == "euclidean" else 1)
            * self.width
            * self.largest
            * self.largest
        )

    @property
    def dtype(self) -> np.dtype:
        """Scoring dtype. Doubles multiply fastest and are exact for integers below 2^53."""
        return np.dtype(np.int64 if self.whole and self.reach >= 2**53 else np.float64)

    def grow(self, shard: pa.Table) -> pa.Table:
        points = self._compact(self._matrix(shard["embedding"].combine_chunks()))
        tree = KdTree.build(shard["vec_id"].to_numpy(), points, self.leaf_size)
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    def find_floors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Serialize each block's ids and queries with their kth-best scores from one shard."""
        for batch in batches:
            packed = []
            for queries, tree in zip(batch["queries"], batch["tree"]):
                ids = queries.values.field("vec_id").to_numpy()
                matrix = self._matrix(queries.values.field("embedding"))
                lower_bounds = np.full(len(ids), lowest(self.dtype))
                trees = [KdTree.from_bytes(tree.as_py())] if tree.is_valid else []
                lower_bounds = (
                    self._visit(trees, ids, matrix, lower_bounds).floors - self._slack
                )
                np.savez(
                    buffer := io.BytesIO(), ids, self._compact(matrix), lower_bounds
                )
                packed.append(buffer.getvalue())
            yield pa.record_batch({"block": batch["block"], "packed": packed})

    def find_best(self, shards: pa.Table, blocks: pa.Table) -> pa.Table:
        """Return each query's top `k` results across all shards in a tile."""
        trees = [KdTree.from_bytes(tree.as_py()) for tree in shards["tree"]]
        results = []
        for packed in blocks["packed"]:
            ids, matrix, lower_bounds = np.load(io.BytesIO(packed.as_py())).values()
            candidates = self._visit(
                trees, ids, matrix.astype(self.dtype), lower_bounds
            )
            is_match = candidates.scores > lowest(self.dtype)
            results.append(
                [
                    np.repeat(ids, is_match.sum(1)),
                    candidates.ids[is_match],
                    candidates.scores[is_match],
                ]
            )
        dtypes = {"query_id": int, "vec_id": int, "score": int if self.whole else float}
        columns = zip(dtypes, zip(*results, [np.zeros(0, int)] * 3))
        return pa.table(
            {
                name: np.concatenate(chunks).astype(dtypes[name])
                for name, chunks in columns
            }
        )

    @property
    def _slack(self) -> float:
        return 0 if self.whole else 1e-12 * self.reach

    def _visit(
        self,
        trees: list[KdTree],
        ids: np.ndarray,
        matrix: np.ndarray,
        lower_bounds: np.ndarray,
    ) -> TopKCandidates:
        candidates = TopKCandidates(lower_bounds, self.k)
        for tree in trees:
            tree.search(
                ids,
                matrix,
                candidates.floors,
                self.k,
                self.metric,
                self._slack,
                candidates,
            )
        return candidates

    def _compact(self, matrix: np.ndarray) -> np.ndarray:
        return (
            matrix.astype(np.min_scalar_type(-int(self.largest) - 1))
            if self.whole
            else matrix
        )

    def _matrix(self, vectors: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(vectors), self.width), self.dtype)
        has_value = np.arange(self.width) < vectors.value_lengths().to_numpy()[:, None]
        matrix[has_value] = vectors.flatten().to_numpy()
        return matrix
