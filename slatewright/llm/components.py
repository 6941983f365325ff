"""Join-based connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.operators.groups import join_lookup
from slatewright.session import materialize_as_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to its `root`, the smallest node in its component.

    Roots themselves get no row. Implements the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), as aggregations and joins that Spark can
    split on skewed, high-degree nodes. Each iteration is materialized, so losing an executor never
    recomputes earlier ones.
    """
    edges = edge_list.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while not _has_converged(edges := materialize_as_parquet(edges.distinct())):
        min_roots = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        edges = join_lookup(edges, min_roots, ["root"]).selectExpr(
            "node", "nvl(lowest, root) AS root"
        )
        min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        edges = join_lookup(edges, min_roots, ["node"]).selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and is not itself a root."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    node_status = endpoints.groupBy("id").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return node_status.filter("tangled").isEmpty()
