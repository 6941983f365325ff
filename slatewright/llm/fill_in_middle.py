"""Build fill-in-the-middle (FIM) training examples by moving the middle of a text to its end.

Based on Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022).
Texts are split only on *unit* boundaries, so words stay intact. The `regex` library captures every
repetition of a group, so one full match of `(unit)*` gives the unit count and both split offsets.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatewright.llm.arrays import split_batches
from slatewright.llm.columns import null_to_empty

EXAMPLE_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
# Maximum units per match. Each repetition uses about 150 bytes, so long texts are matched in chunks.
STRIDE = 1 << 19


@dataclass(frozen=True)
class FimConfig:
    """Sampling rates, split boundaries and sentinel tokens for the FIM transform.

    `rate` percent of the texts are transformed. `spm_rate` percent of those use the `spm` format
    (suffix, prefix, middle), and the rest `psm`. `markers` precede the prefix, suffix and middle.
    `unit` must match at least one character wherever the previous unit ends.
    """

    seed: int = 1
    rate: int = 90
    spm_rate: int = 20
    unit: str = "[A-Za-z]+|[^A-Za-z]"
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        is_nested = any(
            marker in other for marker, other in permutations(self.markers, 2)
        )
        suffixes = (
            marker[start:] for marker in self.markers for start in range(1, len(marker))
        )
        if is_nested or any(
            marker.startswith(suffix)
            for suffix, marker in product(suffixes, self.markers)
        ):
            raise ValueError(
                "Markers that can overlap would make the output ambiguous."
            )
        if regex.fullmatch(self.unit, ""):
            raise ValueError("A unit must not be empty.")

    def unit_ends(self, text: str, stride: int = STRIDE) -> Sequence[int]:
        """Return the end offset of each unit in the text, in code points."""
        if len(text) <= stride:
            return _require_match(self._all_units.fullmatch(text)).ends(1)
        chunk_pattern = regex.compile(f"((?>{self.unit})){{1,{stride}}}")
        chunks = []
        start = 0
        while start < len(text):
            chunks.append(
                np.array(
                    _require_match(chunk_pattern.match(text, start)).ends(1), np.int32
                )
            )
            start = int(chunks[-1][-1])
        return np.concatenate(chunks)

    def apply(self, doc_id: int | None, text: str) -> tuple:
        """Transform one document into a row matching `EXAMPLE_SCHEMA`."""
        key = f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        split_a, split_b, fim_draw, spm_draw = struct.unpack_from(
            ">4I", hashlib.sha256(key).digest()
        )
        ends = self.unit_ends(text)
        n = len(ends)
        if (
            not text
            or fim_draw % 100 >= self.rate
            or any(marker in text for marker in self.markers)
        ):
            return doc_id, n, "plain", None, None, text

        split_points = sorted([split_a % (n + 1), split_b % (n + 1)])
        start, end = (int(ends[point - 1]) if point else 0 for point in split_points)
        parts = zip(self.markers, (text[:start], text[end:], text[start:end]))
        prefix, suffix, middle = (marker + part for marker, part in parts)
        if spm_draw % 100 < self.spm_rate:
            return doc_id, n, "spm", start, end - start, suffix + prefix + middle
        return doc_id, n, "psm", start, end - start, prefix + suffix + middle

    @cached_property
    def _all_units(self) -> regex.Pattern:
        """Pattern for a sequence of units. The atomic group makes non-matching text fail fast."""
        return regex.compile(f"((?>{self.unit}))*")


def fill_in_middle(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Return the `doc_id`, unit count `n`, sampled `form` and FIM `output` for each row of `docs`.

    `prefix_chars` and `middle_chars` count code points, and are null for the `plain` form, whose
    output is the unchanged text. Null and empty texts produce empty `plain` output, and texts that
    contain a marker are also left `plain`. Any part may be empty, e.g. if the split points coincide.

    Sampling depends only on the seed and `doc_id`, so duplicate rows and reruns give the same
    output. A null id is hashed as an empty string. Texts are never truncated, extra columns are
    ignored regardless of name, and empty input produces empty output. No shuffle is required.
    """
    schema = StructType.fromDDL(EXAMPLE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 4 << 20):
            rows = map(
                config.apply, batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            )
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(transform_partition, schema)


def restore_text(config: FimConfig = FimConfig()) -> Column:
    """Reconstruct the original text using only the `output` and `form` columns."""
    prefix, suffix, middle = config.markers

    def between(start_marker: str, end_marker: str) -> Column:
        return F.substring_index(
            F.substring_index("output", end_marker, 1), start_marker, -1
        )

    middle_text = F.substring_index("output", middle, -1)
    form = F.col("form")
    return (
        F.when(
            form == "psm",
            F.concat(between(prefix, suffix), middle_text, between(suffix, middle)),
        )
        .when(
            form == "spm",
            F.concat(between(prefix, middle), middle_text, between(suffix, prefix)),
        )
        .otherwise(F.col("output"))
    )


def _require_match(match: regex.Match | None) -> regex.Match:
    if match is None:
        raise ValueError("The unit pattern does not cover every character of a text.")
    return match
