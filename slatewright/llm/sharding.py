"""Size-balanced sharding using fixed virtual slots.

Each record hashes to one of thousands of slots, and a small versioned map assigns slots to shards.
Rebalancing updates the map, so only records in reassigned slots move.
"""

from __future__ import annotations

import heapq
from dataclasses import asdict, dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slatewright.llm.columns import hash_bucket, unique_column_name, null_to_empty
from slatewright.sources.warehouse import VersionedFolder

RECORD_OVERHEAD = 8
# Buckets (lanes) per shard for computing positions, so that no task processes a whole shard.
LANES = 1024
MAP_SCHEMA = """
    version int, n_shards int, shards array<int>, split_groups array<bigint>, bounds array<int>"""


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slots to shards.

    Identical texts share a slot below `bounds[0]`, and therefore a shard. The exception is
    `split_groups`, the fingerprints of texts whose duplicates would overflow a shard. Each of these
    is salted by `doc_id` across dedicated slots between two consecutive `bounds`, and those slots
    fill shards sequentially.
    """

    version: int
    n_shards: int
    shards: list[int]
    split_groups: list[int]
    bounds: list[int]

    def virtual_slot(self, group: Column) -> Column:
        return _virtual_slot(group, self.split_groups, self.bounds)

    def shard(self, virtual_slot: Column) -> Column:
        return _array_literal(self.shards, "int")[virtual_slot]


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32` and `group` (text fingerprint) for each row of `docs`.

    The size is the text's full UTF-8 byte length plus 8. Null text is treated as empty, and other
    columns are ignored regardless of name.
    """
    data = null_to_empty("text").cast("binary")
    return docs.select(
        "doc_id",
        (F.octet_length(data).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(data).alias("text_crc32"),
        _text_fingerprint().alias("group"),
    )


def plan_shards(
    records: DataFrame,
    n_shards: int,
    folder: str,
    n_slots: int = 4096,
    tolerance: float = 0.005,
) -> SlotMap:
    """Balance slots across shards by byte size and publish the map as the next version in `folder`.

    An existing map is updated incrementally: its slot count is preserved, and slots move only until
    shard sizes differ by at most `tolerance` times the mean. If no update is needed, the existing
    map is returned. With no records, slots are distributed evenly.

    A group that fits in one shard is never split. Oversized groups together occupy as few shards
    as possible, and each spans at most one more shard than it would need alone.
    """
    if not 0 < n_shards <= n_slots:
        raise ValueError(
            "There must be at least one shard, and at least as many slots."
        )
    spark = records.sparkSession
    previous = load_map(spark, folder)
    n_slots = previous.bounds[0] if previous else n_slots

    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    groups = records.groupBy("group").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    # There are fewer oversized groups than shards, so each gets at least one extra slot.
    oversized = sorted(
        groups.filter(f"size > {total_bytes // n_shards} AND n > 1").collect()
    )
    bounds = list(
        accumulate(
            (row.size * n_slots // total_bytes for row in oversized), initial=n_slots
        )
    )
    oversized, loads = [row.group for row in oversized], np.zeros(bounds[-1], np.int64)
    slot = _virtual_slot(F.col("group"), oversized, bounds)
    for index, size in records.groupBy(slot).sum("size").collect():
        loads[index] = size

    midpoints = np.cumsum(loads[n_slots:]) - (loads[n_slots:] + 1) / 2
    split_shards = (midpoints * n_shards / max(total_bytes, 1)).astype(int)
    shards = np.append(
        previous.shards[:n_slots] if previous else [-1] * n_slots, split_shards
    )
    shards = _place_unassigned_slots(shards, loads, n_shards)
    shards = _rebalance_shards(shards, loads, n_slots, n_shards, tolerance)
    layout = n_shards, shards.tolist(), oversized, bounds
    if previous and previous == SlotMap(previous.version, *layout):
        return previous
    updated = SlotMap(previous.version + 1 if previous else 1, *layout)
    map_df = spark.range(1, numPartitions=1).select(
        F.from_json(F.lit(str(asdict(updated))), MAP_SCHEMA).alias("map")
    )
    VersionedFolder(spark, folder).publish(
        map_df.select("map.*").write.parquet, f"v{updated.version}"
    )
    return updated


def load_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load the given version of the slot map (latest by default), or return None if there is none."""
    path = VersionedFolder(spark, folder).current(f"v{version}" if version else "")
    return (
        SlotMap(*spark.read.schema(MAP_SCHEMA).parquet(path).first()) if path else None
    )


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's `virtual_slot`, `shard` and contiguous zero-based `position` in the shard.

    The order within a shard is pseudorandom but deterministic. Duplicate rows and rows with null
    ids each get a distinct position.
    """
    assigned = records.withColumn(
        "virtual_slot", slot_map.virtual_slot(F.col("group"))
    ).withColumns(
        {
            "shard": slot_map.shard(F.col("virtual_slot")),
            "lane": hash_bucket(LANES, "doc_id", "group"),
        }
    )
    shard_window = Window.partitionBy("shard").orderBy("lane")
    lane_offsets = assigned.groupBy("shard", "lane").count()
    lane_offsets = lane_offsets.select(
        "shard",
        "lane",
        (F.sum("count").over(shard_window) - F.col("count")).alias("start"),
    )
    lane_window = Window.partitionBy("shard", "lane").orderBy(
        F.hash("doc_id"), "doc_id", "group"
    )
    numbered = assigned.withColumn("position", F.row_number().over(lane_window) - 1)
    numbered = numbered.join(lane_offsets, ["shard", "lane"])
    position = (F.col("start") + F.col("position")).alias("position")
    return numbered.select(*records.columns, "virtual_slot", "shard", position)


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write all columns of `docs` to a new directory, partitioned into `shard=N` subdirectories.

    If `docs` already has a `shard` column, underscores are added to the partition column's name.
    """
    partition_col = unique_column_name(docs, "shard")
    sharded = docs.withColumn(
        partition_col, slot_map.shard(slot_map.virtual_slot(_text_fingerprint()))
    )
    sharded.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
        path
    )


def _text_fingerprint() -> Column:
    return F.xxhash64(null_to_empty("text"))


def _array_literal(values: list[int], element_type: str) -> Column:
    return F.from_json(F.lit(str(values)), f"array<{element_type}>")


def _virtual_slot(group: Column, split_groups: list[int], bounds: list[int]) -> Column:
    range_index = F.array_position(_array_literal(split_groups, "bigint"), group).cast(
        "int"
    )
    start = _array_literal([0, *bounds], "int")[range_index]
    end = _array_literal(bounds, "int")[range_index]
    return (
        start
        + hash_bucket(end - start, group, F.when(range_index > 0, F.col("doc_id")))
    ).cast("int")


def _shard_bytes(shards: np.ndarray, loads: np.ndarray, n_shards: int) -> np.ndarray:
    totals = np.zeros(n_shards, np.int64)
    np.add.at(totals, shards, loads)
    return totals


def _place_unassigned_slots(
    shards: np.ndarray, loads: np.ndarray, n_shards: int
) -> np.ndarray:
    """Greedily assign each slot without a valid shard to the least-loaded shard, largest first."""
    shards, is_assigned = shards.copy(), (shards >= 0) & (shards < n_shards)
    totals = _shard_bytes(shards[is_assigned], loads[is_assigned], n_shards)
    load_heap = sorted(zip(totals.tolist(), range(n_shards)))
    for slot in sorted(
        np.flatnonzero(~is_assigned & (loads > 0)), key=lambda slot: -loads[slot]
    ):
        total, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (total + int(loads[slot]), int(shards[slot])))
    empty_slots = np.flatnonzero(~is_assigned & (loads == 0))
    shards[empty_slots] = np.arange(len(empty_slots)) % n_shards
    return shards


def _rebalance_shards(
    shards: np.ndarray,
    loads: np.ndarray,
    n_movable: int,
    n_shards: int,
    tolerance: float,
) -> np.ndarray:
    """Move slots one at a time from the most-loaded shard with a movable slot to the least-loaded."""
    totals = _shard_bytes(shards, loads, n_shards)
    loads = loads[:n_movable]
    while True:
        target_shard = totals.argmin()
        shard_gaps = totals - totals[target_shard]
        slot_gaps = shard_gaps[shards[:n_movable]]
        movable = np.flatnonzero(
            (loads > 0) & (loads < slot_gaps) & (slot_gaps > tolerance * totals.mean())
        )
        if not len(movable):
            return shards
        residual_gaps = np.abs(2 * loads[movable] - slot_gaps[movable])
        slot = movable[np.lexsort((residual_gaps, -slot_gaps[movable]))[0]]
        totals[shards[slot]] -= loads[slot]
        totals[target_shard] += loads[slot]
        shards[slot] = target_shard
