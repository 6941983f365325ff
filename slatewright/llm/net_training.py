"""Distributed training and scoring of the character network on labelled datasets of any size.

Training uses parameter mixing, based on McDonald, Hall and Mann, "Distributed Training Strategies
for the Structured Perceptron" (2010). Examples are hash-partitioned into shards of bounded size.
The first shard provides a shared warm start. The remaining shards then train in parallel, in
rounds, and Spark averages their weights after each round. Results are independent of row order and
input partitioning.

Input DataFrames must have the three `ZONES` columns and `is_secret`, and are scanned several times.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.llm import char_net
from slatewright.llm.char_net import CharNet, Example
from slatewright.llm.columns import hash_bucket
from slatewright.llm.secret_patterns import image, is_assigned

ZONES = ("before", "value", "after")
# Target shard size in characters.
SHARD_CHARS = 1 << 20
# Examples of a class too rare to meet this minimum are replicated across shards.
MIN_EXAMPLES_PER_SHARD = 256
# Learning rate for each training round.
ROUND_LEARNING_RATES = (0.004, 0.002)
# Weights are summed in fixed point with this step, so rounding does not depend on shard order.
WEIGHT_UNIT = 2.0**-32
# Logits are quantized to this step, so the histogram size does not grow with the dataset.
LOGIT_UNIT = 2.0**-8


def train(df: DataFrame, shard_chars: int = SHARD_CHARS) -> CharNet:
    """Train a network on all rows of `df`. Both classes must be present."""
    n_chars = F.sum(F.length(F.concat(*ZONES))).alias("n_chars")
    class_stats = (
        df.groupBy("is_secret").agg(F.expr("count(*) AS n"), n_chars).collect()
    )
    n_shards = math.ceil(sum(row.n_chars for row in class_stats) / shard_chars)
    buckets_per_class = {
        row.is_secret: min(max(row.n // MIN_EXAMPLES_PER_SHARD, 1), n_shards)
        for row in class_stats
    }
    n_shards = max(buckets_per_class.values())
    n_buckets = (
        F.when(F.col("is_secret"), buckets_per_class[True])
        .otherwise(buckets_per_class[False])
        .cast("long")
    )
    shard_ids = F.sequence(
        hash_bucket(n_buckets, *ZONES), F.lit(n_shards - 1).cast("long"), n_buckets
    )
    sharded_df = df.select(*ZONES, "is_secret", F.explode(shard_ids).alias("shard"))

    net = _train_and_average(sharded_df.filter("shard = 0"))
    for first_shard, learning_rate in enumerate(ROUND_LEARNING_RATES, 1):
        if round_shards := range(first_shard, n_shards, len(ROUND_LEARNING_RATES)):
            round_df = sharded_df.filter(
                f"shard >= {first_shard} AND (shard - {first_shard}) % {round_shards.step} = 0"
            )
            net = _train_and_average(
                round_df.repartition(len(round_shards), "shard"),
                start=net,
                least_steps=0,
                rate=learning_rate,
            )
    return net


def count_logits(df: DataFrame, net: CharNet) -> DataFrame:
    """Score the rows and count them by quantized `logit`, `is_secret` and `assigned`."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            examples = _to_examples(batch)
            logits = (
                np.rint(net.logits(examples).astype(float) / LOGIT_UNIT) * LOGIT_UNIT
            )
            columns = [logits, batch["is_secret"], list(map(is_assigned, examples))]
            yield pa.record_batch(columns, names=["logit", "is_secret", "assigned"])

    scored_df = df.mapInArrow(
        score_partition, "logit double, is_secret boolean, assigned boolean"
    )
    return scored_df.groupBy(*scored_df.columns).count()


def _train_and_average(sharded_df: DataFrame, **train_kwargs) -> CharNet:
    """Train one network per shard and average their weights."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in shard.column_names])
        labels = shard["is_secret"].to_numpy()
        seed = shard["shard"][0].as_py()
        net = char_net.train(_to_examples(shard), labels, seed=seed, **train_kwargs)
        weights = np.concatenate([param.ravel() for param in net.arrays()], dtype=float)
        quantized = np.rint(weights / WEIGHT_UNIT).astype(np.int64)
        return pa.table({"place": np.arange(len(quantized)), "units": quantized})

    weights_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "place bigint, units bigint"
    )
    mean_expr = F.expr("double(sum(CAST(units AS decimal(20, 0)))) / count(*) AS units")
    means = weights_df.groupBy("place").agg(mean_expr).toArrow().sort_by("place")
    weights = (means["units"].to_numpy() * WEIGHT_UNIT).astype(np.float32)
    template_params = CharNet.random(np.random.default_rng(0)).arrays()
    parts = np.split(weights, np.cumsum([param.size for param in template_params]))
    return CharNet(
        *(part.reshape(param.shape) for part, param in zip(parts, template_params))
    )


def _to_examples(batch: pa.Table | pa.RecordBatch) -> list[Example]:
    return list(zip(*(map(image, batch[zone].to_pylist()) for zone in ZONES)))
