"""Detect keys, tokens and passwords in documents using rules and a trained classifier.

Rules cover the few secret types that a pattern identifies reliably. Every candidate string is also
scored in context by a character-level CNN trained on labelled findings. Scores are calibrated to
probabilities, and thresholds are chosen to meet a target recall.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from slatewright.llm import char_net, net_training, secret_patterns
from slatewright.llm.arrays import split_batches
from slatewright.llm.calibration import fit_platt_scaling, recall_threshold
from slatewright.llm.char_net import CharNet, Example
from slatewright.llm.columns import hash_bucket, null_to_empty
from slatewright.llm.net_training import LOGIT_UNIT
from slatewright.llm.secret_patterns import (
    AFTER,
    BEFORE,
    image,
    in_context,
    is_assigned,
)
from slatewright.llm.staging import stage

# The `kind` of spans detected by the model.
LEARNED = "learned"
SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
)
CANDIDATES_TYPE = """array<struct<
    start: bigint, end: bigint, before: string, value: string, after: string, by_rule: boolean>>"""
BATCH_BYTES = 1 << 18
# Number of candidates per inference batch.
BATCH_EXAMPLES = 1 << 12
# One in this many labelled values is held out for calibration.
HELD_OUT_EVERY = 4

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scanner:
    """Secret scanner with a model, its Platt scaling parameters and probability thresholds.

    The first threshold applies to standalone strings and the second to assigned values. Without
    a model, only the rules are applied.
    """

    net: CharNet | None = None
    slope: float = 1.0
    shift: float = 0.0
    thresholds: tuple[float, float] = (0.5, 0.5)

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        return char_net.sigmoid(
            self.slope * self.net.logits(examples).astype(float) + self.shift
        )

    def scan(
        self, texts: Sequence[str | None], secrets_only: bool = False
    ) -> list[list[tuple]]:
        """Return each text's spans sorted by start. Ties follow rule order, with learned spans last.

        With `secrets_only`, an assignment's span covers only its value.
        """
        encoded_texts = list(map(image, texts))
        rule_matches = (
            secret_patterns.rule_spans(text, secrets_only) for text in encoded_texts
        )
        spans_by_text = [[(*span, None) for span in spans] for spans in rule_matches]
        candidates = [
            (row, span)
            for row, text in enumerate(encoded_texts if self.net else [])
            for span in secret_patterns.candidate_spans(text)
        ]
        for offset in range(0, len(candidates), BATCH_EXAMPLES):
            batch = candidates[offset : offset + BATCH_EXAMPLES]
            examples = [in_context(encoded_texts[row], *span) for row, span in batch]
            for (row, span), example, probability in zip(
                batch, examples, self.probabilities(examples)
            ):
                if probability >= self.thresholds[is_assigned(example)]:
                    spans_by_text[row].append((LEARNED, *span, probability))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]


def list_candidates(docs: DataFrame) -> DataFrame:
    """Return every candidate the model would score, with its context, for labelling.

    Each row has `doc_id`, `start` and `end`. `by_rule` flags overlap with a rule-matched secret.
    """

    def extract_candidates(text: bytes) -> Iterator[tuple]:
        rule_mask = np.zeros(len(text), bool)
        for _, start, end in secret_patterns.rule_spans(text, secrets_only=True):
            rule_mask[start:end] = True
        for start, end in secret_patterns.candidate_spans(text):
            yield start, end, *in_context(text, start, end), rule_mask[start:end].any()

    candidates = _apply_text_udf(
        lambda texts: [list(extract_candidates(image(text))) for text in texts],
        CANDIDATES_TYPE,
    )
    return docs.select("doc_id", F.inline(candidates))


def fit_scanner(
    findings: DataFrame, recall: float = 0.98, confidence: float = 0.95
) -> Scanner:
    """Train a scanner on findings with a `value`, `before` and `after` context, and `is_secret`.

    All distinct findings are used, with no limit on count or length. A quarter of the values are
    held out to calibrate scores to the base rate of secrets across all findings. The rest train
    the model on the executors. Only weights and score counts are collected to the driver.

    Thresholds default to 0.5 and are lowered as needed to reach the target `recall` at the given
    `confidence`, for both assigned and standalone strings. If too few secrets are held out to
    guarantee this, a warning is logged and the threshold is set to detect all of them.

    Rows without a label or value are skipped, and null context is treated as empty. Falls back to
    a rules-only scanner unless both classes appear in both the training and held-out splits.
    """
    if not (0 < recall < 1 and 0 < confidence < 1):
        raise ValueError("Recall and confidence must lie between 0 and 1.")
    labelled = stage(_prepare_labelled_findings(findings))
    count_rows = labelled.groupBy("held_out", "is_secret").count().collect()
    class_counts = {(held_out, label): count for held_out, label, count in count_rows}
    if len(class_counts) < 4:
        log.warning(
            "There are too few labelled findings to learn from; only the rules will apply."
        )
        return Scanner()

    net = net_training.train(labelled.where("NOT held_out"))
    logit_counts = net_training.count_logits(labelled.where("held_out"), net)
    logits, is_secret, assigned, counts = map(
        np.array, zip(*sorted(logit_counts.collect()))
    )
    slope, shift = fit_platt_scaling(logits, is_secret, counts)
    n_positive, n_negative = (
        class_counts[True, label] + class_counts[False, label]
        for label in (True, False)
    )
    shift += math.log(n_positive / n_negative) - math.log(
        class_counts[True, True] / class_counts[True, False]
    )

    # Use the lowest probability for each quantized logit so that rounding never reduces recall.
    probabilities = char_net.sigmoid(
        slope * logits + shift - abs(slope) * LOGIT_UNIT / 2
    )
    thresholds = []
    for mask in (is_secret & ~assigned, is_secret & assigned):
        if (
            threshold := recall_threshold(
                probabilities[mask], recall, confidence, counts[mask]
            )
        ) is None:
            n_held_out = counts[mask].sum()
            log.warning(
                "%d held-out secrets cannot assure a recall of %g.", n_held_out, recall
            )
            threshold = float(probabilities[is_secret].min())
        thresholds.append(min(threshold, 0.5))
    return Scanner(net, slope, shift, tuple(thresholds))


def find_secrets(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, as end-exclusive code point offsets.

    A span's `kind` is either its rule or `learned`, in which case it has a `probability`. The model
    never suppresses a rule match, so spans of different kinds may overlap. Spans are sorted by
    start, with ties ordered assign, access, hex, learned. A rule's span covers the full match, so
    an assignment's span runs from the name to the end of the value.

    Null and empty texts have no spans. Texts and candidates are never truncated. Rows are scanned
    independently, so there is no shuffle, and duplicate rows and null ids are processed normally.
    Other columns are ignored regardless of name, and empty input produces no rows.
    """
    return docs.select(
        "doc_id", _apply_text_udf(scanner.scan, SPANS_TYPE).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, scanner: Scanner, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each run of overlapping or adjacent secret spans in `text` with a single `mask`.

    All rows and columns are preserved. Only an assignment's value is masked. Null text stays null.
    """

    def redact_text(text: str, spans: list[tuple]) -> str:
        parts, cursor = [], 0
        for _, start, end, _ in spans:
            if start > cursor or not parts:
                parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*parts, text[cursor:]])

    def redact_batch(texts: list[str | None]) -> list[str | None]:
        spans_by_text = scanner.scan(texts, secrets_only=True)
        return [
            text and redact_text(text, spans)
            for text, spans in zip(texts, spans_by_text)
        ]

    return docs.withColumn("text", _apply_text_udf(redact_batch, "string"))


def _apply_text_udf(batch_fn, result_type: str) -> Column:
    """Apply `batch_fn` to small batches of the `text` column using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in arrays)
        for batch in split_batches(batches, "text", BATCH_BYTES):
            yield pa.array(batch_fn(batch["text"].to_pylist()), arrow_type)

    # Mark as nondeterministic so a downstream filter won't scan every text a second time.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()("text")


def _prepare_labelled_findings(findings: DataFrame) -> DataFrame:
    """Deduplicate the findings that have a label and a value, and add a `held_out` flag."""
    labelled = findings.where(
        F.col("is_secret").isNotNull() & (F.length("value") > 0)
    ).select(
        F.right(null_to_empty("before"), F.lit(BEFORE)).alias("before"),
        "value",
        F.left(null_to_empty("after"), F.lit(AFTER)).alias("after"),
        F.col("is_secret").cast("boolean"),
    )
    return labelled.distinct().withColumn(
        "held_out", hash_bucket(HELD_OUT_EVERY, "value") == 0
    )
