import random
import re

import pytest

from slatewright.llm import decontamination, queries
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    generate_random_text,
    run_reference_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, rows_of


def benchmark(spark, rows):
    return add_conflicting_columns(
        create_df(spark, "item_id bigint, text string", rows)
    )


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination_hits(text, items):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = words(item)
        n = min(len(item), 10)
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_hits_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(3)
    long_text = generate_random_text(rng, 600)
    short_text = generate_random_text(rng, 14)
    items = [
        (1, long_text),
        (2, short_text),
        (2, short_text),
        (10, short_text),
        (3, "Été, deux"),
        (4, "été"),
    ]
    items += [(5, None), (6, "?!"), (None, "no name"), (7, "one one one")]
    rows = [
        (
            i,
            f"{generate_random_text(rng, 245 + i)} {short_text.upper()}. {generate_random_text(rng, 5)}",
        )
        for i in range(14)
    ]
    rows += [
        (20, None),
        (21, ""),
        (22, "Été_deux"),
        (22, "Été_deux"),
        (22, "ÉTÉ"),
        (None, "été"),
    ]
    rows += [(23, " ".join(short_text.split()[:9])), (24, "one " * 9), (25, "No; name")]
    rows += [(26, f"{generate_random_text(rng, 30_000)} {long_text[1200:2000]}")]
    hits = decontamination.find_hits(
        documents(spark, rows), benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    expected = [
        (doc_id, *reference_contamination_hits(text, items)) for doc_id, text in rows
    ]
    assert rows_of(hits.drop("variant")) == rows_of(expected)


def test_removes_contaminated_spans_or_documents(spark):
    items = benchmark(spark, [(1, "red green blue")])
    rows = [(1, "- Keep THIS: Red, green\nblue! And é."), (1, "red green"), (2, None)]
    docs = documents(spark, [*rows, (None, "red green blue")])
    cleaned = decontamination.remove_hit_spans(docs, items)
    expected = [(1, "- Keep THIS: And é."), *rows[1:], (None, "")]
    assert rows_of(cleaned) == rows_of(documents(spark, expected))
    filtered = decontamination.drop_contaminated(docs, items)
    assert rows_of(filtered) == rows_of(documents(spark, rows[1:]))
    assert cleaned.columns == filtered.columns == docs.columns


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    items = benchmark(spark, [(1, "a")])
    result = decontamination.find_hits(docs, benchmark(spark, [])).drop("variant")
    assert rows_of(result) == [(1, 2, [], [])]
    assert decontamination.find_hits(documents(spark, []), items).collect() == []


def test_job_matches_reference_sql_and_uses_native_plan(spark, small_data):
    result = queries.benchmark_contamination(spark, small_data)
    assert_same_rows(result, run_reference_sql(small_data, "benchmark_contamination"))
    assert_native_plan(result)
