"""Secret scanner tests. All keys, tokens and passwords are synthetic and mostly random."""

import hashlib
import random
import re
import string
from dataclasses import replace
from math import comb
from unittest.mock import patch

import numpy as np
import pytest

from slatewright.llm import char_net, net_training, secret_scan
from slatewright.llm.calibration import fit_platt_scaling, recall_threshold
from slatewright.llm.char_net import CLOSE, GAP, OPEN, WIDTH, CharNet, sigmoid
from slatewright.llm.secret_scan import Scanner
from tests.llm.corpus import documents, generate_random_text, add_conflicting_columns
from tests.support import get_executed_plan, create_df, rows_of

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
]
REFERENCE_RULES += [("hex", "[0-9a-f]+", 0, 24)]
EXAMPLES = [
    (b"key = ", b"aB3dE5fG", b" and"),
    (b"", b"x" * 40, b""),
    (b"a", b"01234" * 18, b""),
]


def reference_secret_spans(text):
    matches = [
        (match.start(), rule_idx, kind, match.end())
        for rule_idx, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def random_string(rng, alphabet, min_length=20, max_length=40):
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def finding(rng):
    """Generate a labeled finding: tokens are always secret, serial numbers only after `pin`."""
    token = random_string(rng, string.ascii_letters + string.digits)
    serial = random_string(rng, "0123456789ABCDEF", 12, 20)
    prefix, value, is_secret = rng.choice(
        [
            ("", token, True),
            ("pin: ", serial, True),
            ("order: ", serial, False),
            ("", generate_random_text(rng, 4).replace(" ", rng.choice("_/-.")), False),
        ]
    )
    return (
        f"{generate_random_text(rng, 9)} {prefix}",
        value,
        f" {generate_random_text(rng, 4)}",
        is_secret,
    )


@pytest.fixture(scope="module")
def findings(spark):
    rng = random.Random(1)
    rows = [finding(rng) for _ in range(4000)]
    rows += [
        (None, "no-context", None, False),
        ("a", None, "b", True),
        ("a", "open", "", None),
    ]
    return add_conflicting_columns(
        create_df(
            spark, FINDINGS_SCHEMA, rows + rows[:9] + [("", "z" * 10**6, "", True)]
        )
    )


@pytest.fixture(scope="module")
def scanner(findings):
    return secret_scan.fit_scanner(findings)


def test_rules_match_reference_regexes_on_edge_cases(spark, scanner):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "toKen",
        "Passwd",
        "=",
        ":",
        " ",
        '"',
        "'",
        "é",
        "🏀",
    ]
    fragments += ["AKIA", "ABCDEFGH", "0123456789ab", "abc", "\n", "?"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 25)))) for i in range(3000)
    ]
    rows += [
        (None, None),
        (1, ""),
        *[(2, "token=" + "a" * 24)] * 2,
        (3, "token=token=abcdef"),
    ]
    rows += [
        (4, "é " * 500_000 + "secret: AKIA" + "7" * 500_000),
        (5, "a-b-c-d-e " * 9000),
    ]
    result = secret_scan.find_secrets(documents(spark, rows), scanner)
    actual = [
        (i, [s[:3] for s in spans if s.kind != "learned"])
        for i, spans in result.collect()
    ]
    assert rows_of(actual) == rows_of(
        (i, reference_secret_spans(text)) for i, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    plan = get_executed_plan(result.filter("size(spans) > 99"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_detects_unseen_secrets_by_format_or_context(spark, scanner):
    rng = random.Random(3)
    cases = [finding(rng) for _ in range(2000)]
    docs = documents(
        spark, [(i, "é🏀" + "".join(case[:3])) for i, case in enumerate(cases)]
    )
    detected_by_label = {False: [], True: []}
    for doc_id, spans in secret_scan.find_secrets(docs, scanner).collect():
        before, value, _, is_secret = cases[doc_id]
        value_span = ("learned", 2 + len(before), 2 + len(before + value))
        detected_by_label[is_secret].append(value_span in [span[:3] for span in spans])
    assert (
        np.mean(detected_by_label[True]) >= 0.98
        and np.mean(detected_by_label[False]) <= 0.01
    )


def test_threshold_is_lowered_to_maintain_recall_with_noisy_labels(spark):
    """20% of order numbers are randomly labeled secret, so context cannot predict the label."""
    rng = random.Random(4)
    cases = [finding(rng) for _ in range(12_000)]
    cases = [
        (*case[:3], case[3] or "order" in case[0] and rng.random() < 0.2)
        for case in cases
    ]
    noisy_scanner = secret_scan.fit_scanner(
        create_df(spark, FINDINGS_SCHEMA, cases[:9000])
    )
    secrets = ["".join(case[:3]) for case in cases[9000:] if case[3]]

    def recall(model):
        return np.mean([bool(spans) for spans in model.scan(secrets)])

    assert (
        recall(noisy_scanner)
        >= 0.98
        > recall(replace(noisy_scanner, thresholds=(0.5, 0.5)))
    )
    assert noisy_scanner.thresholds[0] == 0.5 > noisy_scanner.thresholds[1]
    orders = [case for case in cases[9000:] if "order" in case[0]]
    examples = [
        (a.encode()[-32:], value.encode(), b.encode()[:12]) for a, value, b, _ in orders
    ]
    assert noisy_scanner.probabilities(examples).mean() == pytest.approx(0.2, abs=0.05)


def test_fit_is_independent_of_row_order_and_partitioning(findings, scanner):
    refitted = secret_scan.fit_scanner(findings.repartition(7))
    assert all(map(np.array_equal, refitted.net.arrays(), scanner.net.arrays()))


def test_scanner_learns_from_long_findings(spark):
    rng = random.Random(8)
    rows = [
        ("", random_string(rng, string.digits, 1100, 1200), "", True) for _ in range(40)
    ]
    rows += [
        ("", random_string(rng, string.ascii_lowercase, 1100, 1200), "", False)
        for _ in range(40)
    ]
    fitted = secret_scan.fit_scanner(create_df(spark, FINDINGS_SCHEMA, rows))
    assert [bool(spans) for spans in fitted.scan([rows[0][1], rows[-1][1]])] == [
        True,
        False,
    ]
    assert fitted.probabilities([(b"", rows[0][1].encode(), b"")]) > 0.5


def test_training_uses_all_shards_regardless_of_partitioning(spark):
    rng = random.Random(9)
    cases = [finding(rng) for _ in range(3000)]
    train_df = create_df(spark, FINDINGS_SCHEMA, cases)
    net, retrained = (
        net_training.train(df, 40_000) for df in (train_df, train_df.repartition(5))
    )
    assert all(map(np.array_equal, net.arrays(), retrained.arrays()))
    logit_counts = net_training.count_logits(train_df, net).collect()
    assert sum(row["count"] for row in logit_counts) == len(cases)
    assert (
        sum(row["count"] for row in logit_counts if (row.logit > 0) != row.is_secret)
        <= 30
    )


def test_training_reads_every_example():
    examples = [(b"", b"%d" % n, b"") for n in range(700)]
    with patch.object(
        CharNet, "gradients", autospec=True, side_effect=CharNet.gradients
    ) as spy:
        char_net.train(examples, np.arange(700) < 5, least_steps=2)
    assert {example for call in spy.call_args_list for example in call.args[1]} == set(
        examples
    )


def test_gradients_are_independent_of_chunk_size():
    rng = np.random.default_rng(10)
    labels = np.array([True, False])
    net = CharNet(*(rng.normal(param, 0.05) for param in CharNet.random(rng).arrays()))
    examples = [EXAMPLES[0], (b"a", string.ascii_letters.encode(), b"b")]
    unchunked, chunked = (
        net.gradients(examples, labels, step=step).arrays() for step in (999, 7)
    )
    assert all(map(np.allclose, unchunked, chunked))


def test_weighted_calibration_matches_repeated_scores():
    scores = np.array([1.0, -2, 0, 3])
    labels = np.array([False, False, True, True])
    counts = np.array([900, 30, 70, 4000])
    repeated_scores = scores.repeat(counts)
    expected = fit_platt_scaling(repeated_scores, labels.repeat(counts))
    assert fit_platt_scaling(scores, labels, counts) == pytest.approx(expected)
    for recall, threshold in ((0.5, 3), (0.9, 1), (0.99, 0), (0.999, -2)):
        assert recall_threshold(scores, recall, 0.95, counts) == threshold
        assert recall_threshold(repeated_scores, recall, 0.95) == threshold


def test_falls_back_to_rules_when_a_class_is_missing(spark):
    for rows in ([], [("", f"value {n}", "", True) for n in range(50)]):
        assert (
            secret_scan.fit_scanner(create_df(spark, FINDINGS_SCHEMA, rows))
            == Scanner()
        )
    assert Scanner().scan(["token=aB3dE5fG7hI9jK1"]) == [[("assign", 0, 21, None)]]


def test_assignment_spans_full_match_and_min_length_applies_to_value():
    texts = [f"é my_API_KEY' : '{'ab12' * 6}'", "password = 12345"]
    assert Scanner().scan(texts) == [
        [("assign", 5, 41, None), ("hex", 17, 41, None)],
        [],
    ]


def test_empty_input_returns_no_rows(spark, scanner):
    assert secret_scan.find_secrets(documents(spark, []), scanner).collect() == []
    assert secret_scan.redact_secrets(documents(spark, []), scanner).collect() == []
    assert secret_scan.list_candidates(documents(spark, [])).collect() == []


def test_redaction_merges_overlapping_spans_and_preserves_other_columns(spark, scanner):
    texts = {
        f"é token = '{'ab12' * 8}' ok": "é token = '<SECRET>' ok",
        f"{'f' * 24} then aB3dE5fG7hI9jK1lM3nO5pQ.": "<SECRET> then <SECRET>.",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    redacted = secret_scan.redact_secrets(
        documents(spark, list(enumerate(texts))), scanner
    )
    assert rows_of(redacted) == rows_of(
        documents(spark, list(enumerate(texts.values())))
    )


def test_logits_match_reference_for_any_chunk_size():
    net = CharNet.random(np.random.default_rng(5))

    def reference_logit(before, value, after):
        segments = [GAP + before, OPEN + value + CLOSE, after + GAP]
        symbols = list(b"".join([GAP, *segments, GAP]))
        offset = 0
        pooled = []
        for segment in segments:
            positions = range(offset, offset := offset + len(segment))
            windows = [
                net.embedding.T[symbols[i : i + WIDTH]].ravel() for i in positions
            ]
            activations = np.maximum(
                np.array(windows) @ net.filters.T + net.filter_bias.T, 0
            )
            pooled += [*activations.max(0), *activations.mean(0)]
        return np.maximum(pooled @ net.hidden + net.hidden_bias, 0) @ net.output

    expected = [reference_logit(*example) for example in EXAMPLES]
    for chunk_size in (1, 7, 4096):
        assert net.logits(EXAMPLES, chunk_size) == pytest.approx(expected, abs=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    labels = np.array([True, False, True])
    # Add noise: digit embeddings start equal, and the loss is not differentiable at max-pool ties.
    net = CharNet(*(rng.normal(param, 0.05) for param in CharNet.random(rng).arrays()))

    def loss():
        logits = net.logits(EXAMPLES)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradients in zip(
        net.arrays(), net.gradients(EXAMPLES, labels).arrays()
    ):
        base_loss = loss()
        delta = 1e-8 * rng.normal(size=weights.shape)
        weights += delta
        assert loss() - base_loss == pytest.approx(
            (gradients * delta).sum(), rel=1e-3, abs=1e-15
        )


def test_platt_scaling_recovers_coefficients_and_stays_finite():
    rng = np.random.default_rng(7)
    scores = rng.normal(0, 4, 50_000)
    labels = rng.random(len(scores)) < sigmoid(0.5 * scores - 1)
    assert fit_platt_scaling(scores, labels) == pytest.approx((0.5, -1), abs=0.05)
    for scores in (np.array([-9.0, 9.0]), np.zeros(2)):
        assert np.isfinite(fit_platt_scaling(scores, np.array([False, True]))).all()


@pytest.mark.parametrize("n", [0, 28, 29, 500])
def test_recall_threshold_is_highest_within_binomial_tail_bound(n):
    def binomial_cdf(misses):
        return sum(comb(n, k) * 0.1**k * 0.9 ** (n - k) for k in range(misses + 1))

    expected = max(
        (misses for misses in range(n) if binomial_cdf(misses) <= 0.05), default=None
    )
    assert recall_threshold(np.arange(n)[::-1], 0.9, 0.95) == expected
