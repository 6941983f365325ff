"""Skew handling for heavily duplicated rows.

Duplicate texts are distributed across tasks by id. Rows that also share an id, or have none, land
in the same partition whichever columns are hashed. A group of such rows that is large enough to
overload a task is a *skewed group*, flagged by `is_pile`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.llm.columns import IDENTITY
from slatewright.llm.staging import stage
from slatewright.operators.groups import join_lookup


def collapse_large_groups(
    texts: DataFrame, weights: DataFrame, limit: int
) -> tuple[DataFrame, int]:
    """Collapse each skewed group in `texts` to two rows and return the result and its total weight.

    `weights` holds the identity and `weight` of every row of `texts`. A group is skewed if
    collapsing it removes more than `limit` weight. Two rows are enough to detect that a text is
    duplicated, and the results for their identity apply to the whole group.
    """
    group_counts = weights.groupBy(*IDENTITY, "weight").count()
    group_counts = group_counts.withColumn(
        "is_pile", F.expr(f"(count - 2) * weight > {limit}")
    )
    totals = group_counts.selectExpr(
        "nvl(sum(if(is_pile, 2, count) * weight), 0)", "bool_or(is_pile)"
    )
    total_weight, has_skew = totals.first()
    if not has_skew:
        return texts, total_weight
    skewed_keys = stage(group_counts.filter("is_pile").select(*IDENTITY))
    deduplicated = stage(
        join_lookup(texts, skewed_keys, IDENTITY, "left_semi").distinct()
    )
    return (
        join_lookup(texts, skewed_keys, IDENTITY, "left_anti")
        .union(deduplicated)
        .union(deduplicated),
        total_weight,
    )
