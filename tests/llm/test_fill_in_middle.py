import hashlib
import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from slatewright.llm import queries
from slatewright.llm.fill_in_middle import (
    STRIDE,
    FimConfig,
    fill_in_middle,
    restore_text,
)
from tests.llm.corpus import documents, generate_random_text, run_reference_sql
from tests.support import assert_same_rows, get_executed_plan, rows_of

UNIT_PATTERN = re.compile("[A-Za-z]+|[^A-Za-z]")


def reference_fill_in_middle(doc_id, text):
    text = text or ""
    units = UNIT_PATTERN.findall(text)
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    h1, h2, h3, h4 = (int(digest[start : start + 8], 16) for start in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted([h1 % (len(units) + 1), h2 % (len(units) + 1)])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    prompts = {"psm": f"<P>{prefix}<S>{suffix}<M>", "spm": f"<S>{suffix}<P>{prefix}<M>"}
    mode = "spm" if h4 % 100 < 20 else "psm"
    return doc_id, len(units), mode, len(prefix), len(middle), prompts[mode] + middle


def test_sample_data_matches_reference_sql(spark, medium_data):
    expected = run_reference_sql(medium_data, "infilling_examples")
    assert_same_rows(queries.infilling_examples(spark, medium_data), expected)


def test_edge_cases_match_reference_and_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        ">",
        "P",
        "S",
        "M",
        "<P",
        "S>",
        "<M",
        "é",
        "🏀",
        "\n",
        "\0",
        "word",
        " ",
        "ſ",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 12))))
        for i in range(-500, 2000)
    ]
    rows += [
        (None, "no id at all"),
        (None, None),
        (1, None),
        (2, ""),
        *[(3, "said twice")] * 2,
    ]
    rows += [
        (4, "a" * 2 * STRIDE),
        (5, "é b" * STRIDE),
        (2**63 - 1, generate_random_text(rng, 50)),
    ]
    examples = fill_in_middle(documents(spark, rows))
    assert rows_of(examples) == rows_of(reference_fill_in_middle(*row) for row in rows)
    originals = [(doc_id, text or "") for doc_id, text in rows]
    assert rows_of(examples.select("doc_id", restore_text())) == rows_of(originals)
    assert "Exchange" not in get_executed_plan(examples.select("n"))


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


@given(st.text("ab Zé🏀\n1"), st.integers(1, 9))
def test_unit_boundaries_are_independent_of_stride(text, stride):
    expected = list(accumulate(map(len, UNIT_PATTERN.findall(text))))
    assert (
        list(FimConfig().unit_ends(text))
        == list(FimConfig().unit_ends(text, stride))
        == expected
    )


def test_samples_fim_modes_at_configured_rates():
    mode_counts = Counter(
        FimConfig().apply(doc_id, "some text")[2] for doc_id in range(20_000)
    )
    rates = {mode: count / 20_000 for mode, count in mode_counts.items()}
    assert rates == pytest.approx({"plain": 0.1, "spm": 0.18, "psm": 0.72}, abs=0.01)


def test_custom_config_splits_on_line_boundaries(spark):
    config = FimConfig(7, 100, 50, r"[^\n]*\n|[^\n]+", ("«pre»", "«suf»", "«mid»"))
    text = "one <P>\n" * 9
    examples = fill_in_middle(documents(spark, [(i, text) for i in range(50)]), config)
    for row in examples.withColumn("back", restore_text(config)).collect():
        assert (row.n, row.prefix_chars % 8, row.middle_chars % 8, row.back) == (
            9,
            0,
            0,
            text,
        )


def test_rejects_lossy_configs():
    for markers in [
        ("<A>", "<A>", "<B>"),
        ("ab", "bc", "x"),
        ("aba", "x", "y"),
        ("", "x", "y"),
    ]:
        with pytest.raises(ValueError, match="ambiguous"):
            FimConfig(markers=markers)
    with pytest.raises(ValueError, match="empty"):
        FimConfig(unit="[a-z]*")
    with pytest.raises(ValueError, match="cover"):
        FimConfig(unit="[a-z]+").unit_ends("a" * 5000 + "!")
