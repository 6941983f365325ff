import random
from itertools import accumulate
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from slatewright.operators import groups
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    rows_of,
    settings,
)


def test_join_lookup_splits_skewed_partition(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id < 50000, 0, id) AS key", "id"
    )
    joined_df = groups.join_lookup(df, df.groupBy("key").count(), ["key"])
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(joined_df)


def test_map_groups_passes_complete_sorted_groups(spark):
    def count_group_rows(table, group_ids):
        ids = table["id"].to_numpy()
        assert ((np.diff(ids) > 0) | (np.diff(group_ids) > 0)).all()
        group_starts = np.unique(group_ids, return_index=True)[1]
        yield pa.table(
            {"key": table["key"].take(group_starts), "count": np.bincount(group_ids)}
        )

    key_expr = "CASE WHEN id < 120000 THEN 'big' WHEN id % 7 > 0 THEN string(id % 999) END AS key"
    df = spark.range(400_000).selectExpr(key_expr, "id")
    schema = StructType.fromDDL("key string, count bigint")
    counts_df = groups.map_groups(df, ["key"], count_group_rows, schema, order=["id"])
    assert rows_of(counts_df) == rows_of(df.groupBy("key").count())


def test_cumulative_weight_spans_range_partitions(spark):
    weights_by_key = {"hot": [n % 5 for n in range(500)], "cold": [3, 4], None: [1]}
    rows = [
        (key, n, w)
        for key, weights in weights_by_key.items()
        for n, w in enumerate(weights)
    ]
    rows = create_df(spark, "key string, n int, weight bigint", rows[::-1])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = groups.with_cumulative_weight(rows, ["key"], "n")
    expected = [
        (key, n, preceding_weight, sum(weights))
        for key, weights in weights_by_key.items()
        for n, preceding_weight in enumerate(accumulate(weights[:-1], initial=0))
    ]
    assert rows_of(result, "key", "n", "before", "total") == rows_of(expected)


@pytest.mark.parametrize("task_rows", [groups.TASK_ROWS, 3])
def test_medians_are_exact_for_groups_of_any_size(spark, task_rows):
    rng = random.Random(3)
    values_by_key = {
        "even": [rng.random() for _ in range(400)],
        "odd": [rng.random() for _ in range(201)] + [None],
        "ties": [float(rng.randint(0, 3)) for _ in range(100)],
        "split": [1.0, 1.0, 2.0, 2.0],
        "nulls": [None] * 5,
        "small": [1.0, 4.0],
    }
    df = create_df(
        spark,
        "key string, x double",
        [(key, x) for key in values_by_key for x in values_by_key[key]],
    )
    non_null_by_key = {
        key: [x for x in values if x is not None]
        for key, values in values_by_key.items()
    }
    expected = [
        (key, len(values_by_key[key]), median(values) if values else None)
        for key, values in non_null_by_key.items()
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            groups.group_median(df, ["key"], "x", task_rows=task_rows), expected
        )
