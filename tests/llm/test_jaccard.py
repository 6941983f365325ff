import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slatewright.llm import jaccard, queries
from slatewright.llm.components import connected_components
from slatewright.llm.shingles import Segments, Similarity
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_random_text,
    read_table_rows,
)
from tests.support import create_df, rows_of


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_duplicate_groups(rows, width=5, percent=75):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if (
            0
            < percent * max(len(set_a), len(set_b))
            <= 100 * min(len(set_a), len(set_b))
        ):
            overlap = len(set_a & set_b)
            if (
                100 * overlap >= percent * (len(set_a) + len(set_b) - overlap)
                and b not in groups[a]
            ):
                groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    )


def generate_similar_texts(rng):
    """Generate edit chains, dense clusters and near-threshold pairs across many size bands."""
    texts = []
    for n_words in [*range(1, 22), 36, 37, 66, 70, 130, 135, 300]:
        texts.append(generate_random_text(rng, n_words))
        for _ in range(4):
            texts.append(apply_random_edits(rng, texts[-1], 1 + n_words // 45))
            texts.append(f"{texts[-1]} {generate_random_text(rng, 1 + n_words // 4)}")
    base_text = generate_random_text(rng, 120)
    footer = generate_random_text(rng, 40)
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 8)) for _ in range(150)]
    texts += [
        f"{generate_random_text(rng, rng.randint(1, 25))} {footer}" for _ in range(80)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(4, 40))) for _ in range(80)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("width", "percent", "crowd"), [(5, 75, 8), (2, 40, 10**6)])
def test_groups_match_brute_force(spark, width, percent, crowd):
    rows = list(enumerate(generate_similar_texts(random.Random(percent)), -9))
    result = jaccard.near_duplicate_groups(
        documents(spark, rows),
        Similarity(width, percent),
        block_bytes=20_000,
        crowd=crowd,
    )
    assert rows_of(result.drop("variant")) == reference_duplicate_groups(
        rows, width, percent
    )


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_segment_allocation_has_no_false_negatives(percent):
    texts = generate_similar_texts(random.Random(5))[:250]
    rng = np.random.default_rng(5)
    similarity = Similarity(5, percent)
    shingle_sets = [shingles(text) for text in texts]
    assert similarity.sets(pa.array(texts)).sizes.tolist() == list(
        map(len, shingle_sets)
    )
    for (text_a, set_a), (text_b, set_b) in combinations(zip(texts, shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b):
            segments = Segments(similarity.sets(pa.array([text_a, text_b])), percent)
            (keys, cells), n_cells = segments.index(), segments.first_cell[-1]
            is_from_b = segments.view_set[segments.cell_view[cells]] == 1
            # Use adversarial costs so the allocation avoids cells matching set B where possible.
            exact_matches = np.isin(keys, keys[:n_cells][is_from_b[:n_cells]])
            near_matches = np.bincount(cells, exact_matches) + np.isin(
                keys[:n_cells], keys[is_from_b]
            )
            allocation = segments.allocate(
                exact_matches[:n_cells] + rng.random(n_cells) / 2, near_matches
            )
            is_hit = (allocation >= 1) & exact_matches[:n_cells] | (allocation == 2) & (
                near_matches > 0
            )
            assert is_hit[~is_from_b[:n_cells]].any()


def test_edge_cases_and_exact_threshold(spark):
    long_text = generate_random_text(random.Random(6), 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, ""),
        (5, "A\x0bb"),
        (6, "a  B"),
        (7, "a\xa0b"),
    ]
    rows += [(8, "É"), (9, "é")]
    rows += [(10, "1 2 3 4 5 6 7"), (11, "1 2 3 4 5 6 7 8"), (12, "1 2 3 4 5 6")]
    rows += [
        (13, long_text),
        (14, f"x {long_text}"),
        (15, "x" * 100_000),
        (16, "x" * 100_001),
    ]
    docs = documents(spark, [*rows, rows[5], (None, "a b"), (None, "alone")])
    expected = [
        *reference_duplicate_groups(rows),
        (6, 1, 5),
        (None, 1, 5),
        (None, 1, None),
    ]
    assert {(11, 4, 10), (12, 2, 12), (4, 0, 4), (9, 1, 9)} < set(expected)
    assert rows_of(jaccard.near_duplicate_groups(docs).drop("variant")) == rows_of(
        expected
    )


def test_shared_boilerplate_generates_no_candidate_pairs(spark, monkeypatch):
    rng, probe_counts = random.Random(8), []
    footer = generate_random_text(rng, 100)
    original_stage = jaccard.stage

    def stage_and_count_probes(df):
        df = original_stage(df)
        probe_counts.extend([df.count()] if "keys" in df.columns else [])
        return df

    monkeypatch.setattr(jaccard, "stage", stage_and_count_probes)
    rows = [(i, f"{generate_random_text(rng, 20)} {footer}") for i in range(2000)]
    groups = jaccard.near_duplicate_groups(documents(spark, rows))
    assert groups.filter("component_id = doc_id").count() == 2000 and probe_counts == [
        0
    ]


def test_templated_documents_near_threshold_match_brute_force(spark):
    rng, texts = random.Random(9), []
    for body_lengths in ([14, 15, 16, 17, 18, 19, 20], [16, 17, 18], [17] * 50 + [15]):
        footer = generate_random_text(rng, 100)
        texts += [
            f"{generate_random_text(rng, n)} {footer}" for n in (body_lengths * 30)[:90]
        ]
        texts += [apply_random_edits(rng, text, 1) for text in texts[-3:]]
    rows = list(enumerate(texts))
    result = jaccard.near_duplicate_groups(
        documents(spark, rows), block_bytes=40_000, crowd=4
    )
    assert rows_of(result.drop("variant")) == reference_duplicate_groups(rows)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (1, "a b", "y"),
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "A b", "w"),
        (2, "A b", "w"),
    ]
    docs = create_df(
        spark, "doc_id bigint, text string, row string", [*rows, (3, "c", None)]
    )
    assert rows_of(jaccard.drop_near_duplicates(docs)) == [
        (1, "a b", "x"),
        (3, "c", None),
    ]


def test_sample_data_matches_brute_force(spark, medium_data):
    expected = reference_duplicate_groups(
        read_table_rows(medium_data, "documents", "doc_id", "text")
    )
    assert rows_of(queries.near_duplicate_components(spark, medium_data)) == expected


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(7).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, i) for i in range(500, 600)), (2000, 2000)]
    expected = [(i, 0) for i in range(1, 200)] + [
        (i, 500) for i in [*range(501, 600), 999]
    ]
    assert (
        rows_of(connected_components(create_df(spark, "a bigint, b bigint", edges)))
        == expected
    )
