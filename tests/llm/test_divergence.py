import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slatewright.llm import queries, stripes
from slatewright.llm.divergence import SizeConfig, audit_sources, smoothed_probabilities
from tests.llm.corpus import run_reference_sql, add_conflicting_columns
from tests.support import assert_same_rows, create_df, rows_of, settings

TERM_PATTERN = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = ("lang", "source", "text")


def corpus(spark, rows):
    return add_conflicting_columns(
        create_df(spark, "lang string, source string, text string", rows)
    )


def reference_divergence(rows, min_docs, n_typical):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = [
            term.decode()
            for term in TERM_PATTERN.findall((text or "").encode().lower())
        ]
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def rank_by_score(scores):
        order = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [(item, scores[item], rank) for rank, item in enumerate(order, 1)]

    def compute_probabilities(counts, vocab):
        total = sum(counts[term] + 5 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}

    for lang, sources in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_docs]
        p = {
            source: compute_probabilities(counts, vocab)
            for source, counts in sources.items()
        }
        q = compute_probabilities(sum(sources.values(), Counter()), vocab)
        for a, counts in sources.items():
            distances = {
                b: sum(abs(p[a][t] - p[b][t]) for t in vocab) for b in sources if b != a
            }
            terms = {t: p[a][t] - q[t] for t in vocab if counts[t] and p[a][t] > q[t]}
            yield from ((lang, a, "pair", *row) for row in rank_by_score(distances))
            yield from (
                (lang, a, "term", *row) for row in rank_by_score(terms)[:n_typical]
            )


def test_sample_data_matches_reference_sql(spark, medium_data):
    expected = run_reference_sql(medium_data, "source_divergences")
    assert set(expected["part"].to_pylist()) == {"pair", "term"}
    assert_same_rows(queries.source_divergences(spark, medium_data), expected)


def test_two_sources_match_hand_computed_values(spark):
    """Smoothed (x, y) counts are (8, 6) for source a, (6, 8) for b and (9, 9) for the language."""
    rows = [("en", "a", "x X x, y rare"), ("en", "b", "x1y_y`y")]
    assert rows_of(audit_sources(corpus(spark, rows), min_docs=2)) == [
        ("en", "a", "pair", "b", 2 * (571_428_571 - 428_571_428), 1),
        ("en", "a", "term", "x", 71_428_571, 1),
        ("en", "b", "pair", "a", 2 * (571_428_571 - 428_571_428), 1),
        ("en", "b", "term", "y", 71_428_571, 1),
    ]


@pytest.mark.parametrize(
    "sizes", [SizeConfig(), SizeConfig(spill_bytes=900, block_cells=20)]
)
def test_edge_cases_match_reference_across_spill_and_block_sizes(spark, sizes):
    rng = random.Random(1)
    words = "the THE É é Éa z Z ～ 🏀 a1b x_y @ [ ` { ab ac ad ae af".split() + [
        "\N{NBSP}",
        "\0",
    ]
    langs = ["en", "en", "de", None, ""]
    sources = ["hot"] * 3 + ["b", "é", "～", "🏀", "", None]
    texts = (" ".join(rng.choices(words, k=rng.randint(0, 9))) for _ in range(600))
    rows = [(rng.choice(langs), rng.choice(sources), text) for text in texts]
    rows += [
        ("en", "silent", None),
        ("en", "mute", ""),
        ("en", "long", "ab ac, " * 400_000),
    ]
    rows += [("rare", source, "once only") for source in "abc"] + [
        ("alone", "a", "same")
    ] * 9
    rows += [("de", "unbroken", "w" * 100_000)] * 4
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = rows_of(
            audit_sources(corpus(spark, rows), 4, n_typical=3, sizes=sizes)
        )
    assert result == rows_of(reference_divergence(rows, 4, 3))
    assert ("rare", "a", "pair", "c", 0, 2) in result


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(corpus(spark, [])).collect() == []


def test_emits_each_term_once_per_spill_and_merges_partial_counts():
    batch = pa.record_batch(
        [["en"] * 3, ["a", "b", "a"], ["the the", "The", "cat"]], COLUMNS
    )

    def collect_stripes(batches):
        rows = (
            row
            for row in pa.Table.from_batches(batches).to_pylist()
            if row["term"] == "the"
        )
        return [
            (row["n_docs"], dict(zip(row["sources"], row["counts"]))) for row in rows
        ]

    assert collect_stripes(stripes.fold([batch] * 50, 2000)) == [
        (100, {"a": 100, "b": 50})
    ]
    spilled = list(stripes.fold([batch] * 50, 1))
    assert collect_stripes(spilled) == [(2, {"a": 2, "b": 1})] * 50
    sorted_batches = (
        pa.Table.from_batches(spilled).sort_by("term").to_batches(max_chunksize=7)
    )
    assert collect_stripes(stripes.merge(sorted_batches, 100)) == [
        (100, {"a": 100, "b": 50})
    ]
    assert collect_stripes(stripes.merge(sorted_batches, 101)) == []


@given(st.integers(0, 4 * 10**15), st.integers(0, 4 * 10**15), st.integers(1, 10**9))
def test_smoothed_probabilities_are_exact_without_int64_overflow(
    count, other_count, n_terms
):
    expected = 1 + 10**9 * (count + 5) // (count + other_count + 5 * n_terms)
    assert smoothed_probabilities(
        np.array([count]), np.int64(count + other_count), n_terms, 5
    ) == [expected]
