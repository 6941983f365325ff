"""Fuzzy name matching within an edit distance of two, using blocking to avoid a cross join.

If a known name is split into six segments, two edits leave at least four of them intact. Each known
name is therefore indexed by 15 signatures, one per pair of omitted segments. An unknown name probes
the corresponding signatures for names up to two characters longer or shorter. No match is missed,
and names become a candidate pair only if two thirds of their characters already match.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.operators.identity import NAME_KEYS

MAX_EDIT_DISTANCE = 2
N_SEGMENTS = 6


def find_closest_names(unknown_names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return the closest `suggestion` and its `distance` for each unknown key with a match in its league.

    Both inputs hold distinct league and name keys. Matching is case-insensitive, and ties go to the
    suggestion that sorts first. Neither input is broadcast, because Spark's size estimates do not
    account for the exploded signatures.
    """
    known_signatures = _explode_signatures(known_names, [(0, 0)]).withColumnsRenamed(
        {"name_key": "suggestion", "folded": "folded_suggestion"}
    )
    return (
        _explode_signatures(unknown_names, list(product((-1, 0, 1), repeat=2)))
        .join(known_signatures.hint("merge"), ["league_id", "signature"])
        .withColumn("distance", F.levenshtein("folded", "folded_suggestion"))
        .filter(f"distance <= {MAX_EDIT_DISTANCE}")
        .groupBy(*NAME_KEYS)
        .agg(F.expr("min(struct(distance, suggestion)) AS closest"))
        .select(*NAME_KEYS, "closest.suggestion", "closest.distance")
    )


def _explode_signatures(
    names: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash each name with segments i and j omitted, assuming their lengths changed by a and b."""
    variants = ", ".join(
        f"({i}, {j}, {a}, {b})"
        for (i, j), (a, b) in product(combinations(range(N_SEGMENTS), 2), length_deltas)
    )

    def segment_offset(segment: str) -> str:
        return f"int(({segment}) * known_length div {N_SEGMENTS})"

    prefix = f"substring(folded, 1, {segment_offset('i')})"
    middle = f"substring(folded, {segment_offset('i + 1')} + a + 1, {segment_offset('j')} - {segment_offset('i + 1')})"
    suffix = f"substring(folded, {segment_offset('j + 1')} + a + b + 1)"
    signature = f"xxhash64(known_length, i, j, {prefix}, {middle}, {suffix})"
    return (
        names.selectExpr(*NAME_KEYS, "lower(name_key) AS folded")
        .selectExpr("*", f"inline(array({variants})) AS (i, j, a, b)")
        .selectExpr("*", "length(folded) - a - b AS known_length")
        .selectExpr(*NAME_KEYS, "folded", f"{signature} AS signature")
    )
