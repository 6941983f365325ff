import random
from collections import Counter

from slatewright.llm import columns, jaccard, repeats
from slatewright.llm.piles import collapse_large_groups
from tests.llm.corpus import documents, generate_random_text
from tests.llm.test_repeats import run_remove_repeats, reference_remove_repeats
from tests.support import create_df, rows_of

RNG = random.Random(15)
PILED = generate_random_text(RNG, 100)
NAMELESS = generate_random_text(RNG, 100)
ROWS = [
    (1, f"{PILED} more"),
    (2, generate_random_text(RNG, 100)),
    *[(3, PILED), (None, NAMELESS)] * 300,
]


def test_collapses_only_large_duplicate_groups(spark):
    rows = [(1, "a")] * 500 + [(None, "a")] * 400 + [(1, "b")] * 4 + [(2, None)]
    texts = columns.select_identity_and_text(documents(spark, rows))
    collapsed, weight = collapse_large_groups(
        texts, texts.selectExpr("*", "10 AS weight"), limit=100
    )
    row_counts = Counter(map(tuple, collapsed.select("doc_id", "text").collect()))
    assert row_counts == {(1, "a"): 2, (None, "a"): 2, (1, "b"): 4, (2, ""): 1}
    assert weight == 90


def test_assigns_component_to_every_row_of_large_duplicate_group(spark):
    groups = jaccard.near_duplicate_groups(documents(spark, ROWS), block_bytes=20_000)
    row_counts = Counter(map(tuple, groups.select("doc_id", "component_id").collect()))
    assert row_counts == {(1, 1): 1, (2, 2): 1, (3, 1): 300, (None, None): 300}


def test_removes_repeated_spans_from_every_row_of_large_duplicate_group(spark):
    result = run_remove_repeats(
        documents(spark, ROWS), 400, repeats.SizeConfig(block=20_000)
    )
    assert result == rows_of(reference_remove_repeats(ROWS, 400))


def test_repeat_rows_handles_counts_above_run_length(spark, monkeypatch):
    monkeypatch.setattr(columns, "RUN_LENGTH", 4)
    counts = create_df(spark, "id bigint, n bigint", [(n, n) for n in range(1, 11)])
    repeated = columns.repeat_rows(counts, "n").collect()
    assert Counter(row.id for row in repeated) == {n: n for n in range(1, 11)}
