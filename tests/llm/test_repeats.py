import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slatewright.llm import induced_sort, queries, repeats
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_random_text,
    read_table_rows,
)
from tests.support import rows_of

PHRASE = st.tuples(st.lists(st.integers(1, 3), max_size=12), st.integers(1, 6))
TEXT = st.lists(PHRASE, max_size=6).map(
    lambda parts: [x for part, n in parts for x in part * n]
)


def reference_remove_repeats(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, masked in zip(text, mask) if not masked
        )


def run_remove_repeats(docs, *options):
    rows = repeats.cut_repeats(docs, *options).collect()
    return rows_of(
        (i, n, list(map(tuple, spans)), bytes(deduped)) for i, n, spans, deduped in rows
    )


def assert_suffixes_sorted(text, depth, page):
    tuples = induced_sort.sort_suffixes(
        np.array(text, np.int16), max(text) + 1, depth, page
    )
    positions, lcp = induced_sort.unpack_suffix_tuples(tuples)
    prefixes = [text[i : i + depth] for i in positions]
    assert sorted(positions) == list(range(len(text))) and prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix(p)) for p in zip(prefixes, [*prefixes[1:], []])
    ]


@settings(deadline=None, max_examples=200)
@given(TEXT, st.sampled_from([1, 2, 5, 16, 999]), st.sampled_from([4, 32, 10**6]))
def test_suffix_and_lcp_arrays_match_naive_sort(text, depth, page):
    assert_suffixes_sorted([*text, 0], depth, page)


def test_runs_and_lms_names_carry_across_batch_boundaries(monkeypatch):
    monkeypatch.setattr(induced_sort, "BATCH", 2)
    rng = random.Random(8)
    for depth in (3, 12, 500) * 8:
        text = [
            x
            for _ in range(25)
            for x in [rng.randint(1, 3)] * rng.choice([1, 1, 2, 19])
        ]
        assert_suffixes_sorted([*text, *text[5:], 0], depth, page=16)


def test_peak_heap_usage_is_below_half_of_suffix_array_size(monkeypatch):
    monkeypatch.setattr(induced_sort, "BATCH", 512)
    text = np.append(np.random.default_rng(0).integers(1, 5, 400_000), 0).astype(
        np.int16
    )
    tracemalloc.start()
    tuples = induced_sort.sort_suffixes(text, 5, 20, page=4096)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < tuples.nbytes / 2
    data = text.astype(np.uint8).tobytes()
    prefixes = [
        data[i : i + 20] for i in induced_sort.unpack_suffix_tuples(tuples)[0].tolist()
    ]
    assert prefixes == sorted(data[i : i + 20] for i in range(len(data)))


@pytest.mark.parametrize(
    ("length", "shard"), [(400, 40_000), (23, 8_000), (1, 1 << 20)]
)
def test_repeat_removal_matches_sliding_window_reference(spark, length, shard):
    rng = random.Random(length)
    passage = generate_random_text(rng, 100)
    base_text = generate_random_text(rng, 400)
    exact = generate_random_text(rng, 99)[:length]
    texts = [
        f"{generate_random_text(rng, 50)} {passage} {generate_random_text(rng, rng.randint(0, 50))}"
        for _ in range(60)
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(25)]
    texts += [f"X{exact}Y", f"Z{exact}W", f"V{exact[:-1]}", exact[:5], exact[5:]]
    texts += [
        "q" * length,
        "r" * (length + 1),
        "st" * 20_000,
        "u" * 30_000,
        None,
        "",
        "é" * 300,
    ]
    long_text = generate_random_text(rng, 25_000)
    texts += [long_text + long_text[70_000:90_000]]
    rows = list(enumerate(texts))
    rows += [
        (900, duplicate := generate_random_text(rng, 90)),
        (900, duplicate),
        (900, generate_random_text(rng, 90)),
        (None, passage),
    ]
    sizes = repeats.SizeConfig(block=30_000, shard=shard, page=5000)
    assert run_remove_repeats(documents(spark, rows), length, sizes) == rows_of(
        reference_remove_repeats(rows, length)
    )


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    # Both accented letters share a leading UTF-8 byte, so the repeat ends mid-character.
    rows = [
        (1, "one 0123456789é end"),
        (2, "two-0123456789è!"),
        (3, None),
        (4, "short"),
    ]
    docs = documents(spark, rows)
    result = repeats.remove_repeats(docs, 10)
    assert result.columns == docs.columns
    assert rows_of(result) == rows_of(
        documents(spark, [(1, "one  end"), (2, "two-!"), *rows[2:]])
    )


def test_repeated_passages_matches_reference_on_sample_data(spark, small_data):
    rows = read_table_rows(small_data, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in reference_remove_repeats(rows, 400)
    ]
    texts = [
        deduped.decode(errors="ignore")
        for *_, deduped in reference_remove_repeats(rows, 250)
    ]
    expected = [
        (*row, row[1] - len(text.encode()), text) for row, text in zip(expected, texts)
    ]
    assert rows_of(queries.repeated_passages(spark, small_data)) == rows_of(expected)


def test_removal_at_two_lengths_matches_independent_runs(spark):
    rng = random.Random(3)
    parts = [generate_random_text(rng, n) for n in (2, 4, 6, 8, 12, 20)]
    texts = [
        f"{generate_random_text(rng, 5)}{''.join(rng.sample(parts, rng.randint(0, 2)))}"
        for _ in range(25)
    ]
    rows = [
        *enumerate(texts),
        (None, None),
        (None, parts[5]),
        *[(1, generate_random_text(rng, 9))] * 2,
        (2, ""),
    ]
    references = zip(
        rows, reference_remove_repeats(rows, 40), reference_remove_repeats(rows, 15)
    )
    expected = [
        (i, long[3], text and short[3].decode())
        for (i, text), long, short in references
    ]
    result = repeats.cut_at_two_lengths(documents(spark, rows), 40, 15)
    assert rows_of(result, "doc_id", "kept", "text") == rows_of(expected)


def test_empty_input_returns_no_rows(spark):
    assert repeats.cut_at_two_lengths(documents(spark, [])).collect() == []
