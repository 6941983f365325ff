import random
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from slatewright.llm import queries, sharding
from tests.llm.corpus import documents, generate_random_text, read_table_rows
from tests.support import rows_of


def sum_bytes_by_shard(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return totals


def assert_contiguous_positions(rows, column="position"):
    positions = defaultdict(list)
    for row in rows:
        positions[row.shard].append(row[column])
    assert all(
        sorted(indices) == list(range(len(indices))) for indices in positions.values()
    )


def test_sample_data_is_balanced_across_24_shards_with_duplicates_colocated(
    spark, medium_data
):
    rows = queries.document_shards(spark, medium_data).collect()
    texts = {
        i: text.encode()
        for i, text in read_table_rows(medium_data, "documents", "doc_id", "text")
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (i, len(text) + 8, zlib.crc32(text)) for i, text in texts.items()
    )
    totals = sum_bytes_by_shard(rows)
    assert sorted(totals) == list(range(24))
    assert max(totals.values()) < 1.01 * min(totals.values())
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_contiguous_positions(rows, "slot")


def test_splits_skewed_duplicate_group_and_assigns_edge_case_rows(spark, root):
    rng = random.Random(1)
    rows = [
        (i, generate_random_text(rng, 20) if i % 3 else "same words " * 10)
        for i in range(3000)
    ]
    rows += [
        (None, "no id"),
        (None, None),
        (1, rows[1][1]),
        (5000, ""),
        (5001, "é" * 9000),
    ]
    records = sharding.measure_documents(documents(spark, rows))
    slot_map = sharding.plan_shards(records, 8, root)
    assigned = sharding.assign_shards(records, slot_map).collect()
    assert len(slot_map.split_groups) == 1 and len(assigned) == len(rows)
    assert max(sum_bytes_by_shard(assigned).values()) < 1.01 * min(
        sum_bytes_by_shard(assigned).values()
    )
    assert {(None, 8, 0), (5000, 8, 0)} < {row[:3] for row in assigned}
    assert_contiguous_positions(assigned)


@pytest.mark.parametrize(
    ("n_copies", "n_homes"), [(180, 1), (245, 1), (300, 2), (1900, 8)]
)
def test_duplicates_use_minimum_number_of_shards(spark, root, n_copies, n_homes):
    """All 6,000 texts have the same length, so the target shard size is 250 documents."""
    rows = [(i, f"{max(i, n_copies - 1):09}") for i in range(6000)]
    records = sharding.measure_documents(documents(spark, rows))
    assigned = sharding.assign_shards(
        records, sharding.plan_shards(records, 24, root)
    ).collect()
    assert len({row.shard for row in assigned if row.doc_id < n_copies}) == n_homes
    assert max(sum_bytes_by_shard(assigned).values()) < 1.03 * min(
        sum_bytes_by_shard(assigned).values()
    )


def test_slots_and_initial_map_match_greedy_reference(spark, root):
    rng = random.Random(3)
    texts = [generate_random_text(rng, rng.randint(1, 99)) for _ in range(500)]
    groups = (xxhash.xxh64_intdigest(text.encode(), 42) for text in texts)
    slots = [
        xxhash.xxh64_intdigest(group.to_bytes(8, "little"), 42) % 64 for group in groups
    ]
    slot_bytes = Counter()
    shard_bytes = [0] * 5
    shard_by_slot = {}
    for slot, text in zip(slots, texts):
        slot_bytes[slot] += len(text) + 8
    for slot in sorted(slot_bytes, key=lambda slot_id: (-slot_bytes[slot_id], slot_id)):
        shard_by_slot[slot] = shard_bytes.index(min(shard_bytes))
        shard_bytes[shard_by_slot[slot]] += slot_bytes[slot]
    records = sharding.measure_documents(documents(spark, list(enumerate(texts))))
    assigned = sharding.assign_shards(
        records, sharding.plan_shards(records, 5, root, 64, 0.5)
    )
    expected = [(i, slot, shard_by_slot[slot]) for i, slot in enumerate(slots)]
    assert rows_of(assigned, "doc_id", "virtual_slot", "shard") == expected


def test_rebalancing_limits_data_movement_and_retains_old_versions(spark, root):
    rng = random.Random(2)
    records = sharding.measure_documents(
        documents(spark, [(i, generate_random_text(rng, 9)) for i in range(4000)])
    )
    old_map = sharding.plan_shards(records, 9, root)
    assert sharding.plan_shards(records, 9, root) == old_map
    new_map = sharding.plan_shards(records, 10, root)
    before, after = (
        sharding.assign_shards(records, m).collect() for m in (old_map, new_map)
    )
    old_shard_by_doc = {row.doc_id: row.shard for row in before}
    moved_bytes = sum(
        row.size for row in after if row.shard != old_shard_by_doc[row.doc_id]
    )
    assert moved_bytes < 0.11 * sum(sum_bytes_by_shard(after).values())
    assert max(sum_bytes_by_shard(after).values()) < 1.01 * min(
        sum_bytes_by_shard(after).values()
    )
    assert (new_map.version, sharding.load_map(spark, root, 1)) == (2, old_map)
    assert set(sharding.plan_shards(records, 3, root).shards) == {0, 1, 2}


def test_written_shards_match_assignment(spark, root):
    docs = documents(spark, [(i, f"text {i % 40}") for i in range(60)])
    records = sharding.measure_documents(docs)
    slot_map = sharding.plan_shards(records, 4, f"{root}/map")
    sharding.write_shards(docs, slot_map, f"{root}/shards")
    assigned = rows_of(sharding.assign_shards(records, slot_map), "doc_id", "shard")
    assert rows_of(spark.read.parquet(f"{root}/shards"), "doc_id", "shard_") == assigned


def test_empty_input_produces_balanced_slot_map(spark, root):
    records = sharding.measure_documents(documents(spark, []))
    slot_map = sharding.plan_shards(records, 4, root)
    assert set(Counter(slot_map.shards).values()) == {1024}
    assert sharding.assign_shards(records, slot_map).collect() == []
