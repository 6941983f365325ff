"""Measure the divergence between the term distributions of corpus sources, per language.

Each source assigns a smoothed probability, as an integer scaled by 10^9, to every term in its
language's vocabulary. The divergence of two sources is the L1 distance between their distributions,
and a source's typical terms are those whose probability most exceeds the language-wide one. All
arithmetic is on integers, so results do not depend on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewright.llm import stripes
from slatewright.llm.columns import hash_bucket, null_to_empty
from slatewright.llm.staging import stage
from slatewright.llm.stripes import TOTALS_TERM, STRIPE_SCHEMA
from slatewright.operators.groups import join_lookup

DIVERGENCE_SCHEMA = "lang string, source string, part string, item string, value long"


@dataclass(frozen=True)
class SizeConfig:
    """Task sizing options, which never affect the result.

    A task spills its stripes at `spill_bytes`, and compares `block_cells` counts at a time.
    """

    spill_bytes: int = 48 << 20
    block_cells: int = 1 << 19


def build_term_stripes(
    docs: DataFrame, min_docs: int = 30, sizes: SizeConfig = SizeConfig()
) -> DataFrame:
    """Per language, build a totals stripe and one stripe per term in at least `min_docs` documents."""
    df = docs.select(
        *(null_to_empty(name).alias(name) for name in ("lang", "source", "text"))
    )
    partial_stripes = df.mapInArrow(
        partial(stripes.fold, spill_bytes=sizes.spill_bytes), STRIPE_SCHEMA
    )
    sorted_stripes = partial_stripes.repartition("term", "lang").sortWithinPartitions(
        "term", "lang"
    )
    return sorted_stripes.mapInArrow(
        partial(stripes.merge, min_docs=min_docs), STRIPE_SCHEMA
    )


def audit_sources(
    docs: DataFrame,
    min_docs: int = 30,
    smoothing: int = 5,
    n_typical: int = 50,
    sizes: SizeConfig = SizeConfig(),
) -> DataFrame:
    """Return two ranked lists of (`item`, `value`) per `lang` and `source`, identified by `part`.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary is the V terms that occur in at least `min_docs` of its documents. A term with c of
    the N in-vocabulary occurrences in a source or language has the scaled probability
    1 + floor(10^9 * (c + smoothing) / (N + smoothing * V)).

    Part `pair` lists the L1 distance to every other source in the language, which is 0 if V is 0.
    Part `term` lists the `n_typical` terms that occur in the source and whose probability most
    exceeds the language's. `rank` orders by descending value, with ties broken by the UTF-8 order
    of `item`.

    A null text, language or source is treated as empty, and sources without terms are still
    compared. Rows are not deduplicated, texts are never truncated, extra columns are ignored
    regardless of name, and empty input produces empty output.
    """
    if smoothing < 1:
        raise ValueError(
            "Without smoothing, a source that has no terms would have no shares."
        )

    def compare_sources(block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compute_block_divergences(
            pa.Table.from_batches(block), smoothing, n_typical
        )

    blocks = _assign_blocks(
        stage(build_term_stripes(docs, min_docs, sizes)), sizes.block_cells
    )
    scores = blocks.groupBy("lang", "block").applyInArrow(
        compare_sources, DIVERGENCE_SCHEMA
    )
    scores = scores.groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value")
    )
    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        F.desc("value"), "item"
    )
    ranked = scores.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(f"part = 'pair' OR rank <= {n_typical}")


def smoothed_probabilities(
    counts: np.ndarray, total: np.ndarray, n_terms: int, smoothing: int
) -> np.ndarray:
    """Return additively smoothed probabilities as integers scaled by 10^9.

    Uses long division, three digits at a time, which is exact for totals up to 9 * 10^15.
    """
    quotient = 0
    remainder = counts + smoothing
    divisor = total + smoothing * n_terms
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, divisor)
        quotient = 1000 * quotient + digits
    return 1 + quotient


def _assign_blocks(stripes_df: DataFrame, block_cells: int) -> DataFrame:
    """Hash-partition each language's stripes into blocks and replicate its totals to every block.

    The totals are also a stripe, with V as its document frequency and each source's N as its counts.
    """
    is_term = F.col("term") != TOTALS_TERM
    cells = stripes_df.select(
        "lang", "term", F.posexplode(F.arrays_zip("sources", "counts"))
    )
    source_totals = cells.groupBy("lang", F.col("col.sources").alias("source")).agg(
        F.sum(F.when(is_term, F.col("col.counts")).otherwise(0)).alias("total"),
        F.count_if(is_term & (F.col("pos") == 0)).alias("n_terms"),
    )
    totals = source_totals.groupBy("lang").agg(
        F.expr("sum(n_terms) AS n_terms"),
        F.expr("collect_list(struct(source, total)) AS roll"),
        F.expr(
            f"greatest(ceil(sum(n_terms) * count(*) / {block_cells}), 1) AS n_blocks"
        ),
    )
    totals = stage(totals)
    block_ids = F.expr("explode(sequence(0, n_blocks - 1))")
    block_totals = totals.select(
        "lang", F.lit(TOTALS_TERM), "n_terms", "roll.source", "roll.total", block_ids
    )
    terms = join_lookup(
        stripes_df.filter(is_term), totals.select("lang", "n_blocks"), ["lang"]
    )
    block = hash_bucket(F.col("n_blocks"), "term").alias("block")
    return terms.select(*stripes_df.columns, block).union(block_totals)


def _compute_block_divergences(
    block: pa.Table, smoothing: int, n_typical: int
) -> Iterator[pa.RecordBatch]:
    """Yield each source's partial L1 distances and most typical terms within one block."""
    block = block.sort_by("term")
    (totals,), terms = block.slice(0, 1).to_pylist(), block.slice(1)
    sources = pa.array(totals["sources"])
    n_terms = totals["n_docs"]
    counts = stripes.stripes_to_matrix(terms, sources)
    sums = np.array(totals["counts"])
    probs = smoothed_probabilities(counts, sums[:, None], n_terms, smoothing)
    excess = (
        probs - smoothed_probabilities(counts.sum(0), sums.sum(), n_terms, smoothing)
    ) * (counts > 0)

    def build_batch(
        source: str, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        labels = {"lang": totals["lang"], "source": source, "part": part}
        labels = {name: pa.repeat(label, len(items)) for name, label in labels.items()}
        return pa.record_batch({**labels, "item": items, "value": values})

    term_names = terms["term"].combine_chunks()
    for index, source in enumerate(totals["sources"]):
        is_other = np.arange(len(sources)) != index
        yield build_batch(
            source,
            "pair",
            sources.filter(is_other),
            np.abs(probs - probs[index]).sum(1)[is_other],
        )
        top_indices = np.flatnonzero(excess[index] > 0)
        top_indices = top_indices[
            np.argsort(-excess[index, top_indices], kind="stable")[:n_typical]
        ]
        yield build_batch(
            source, "term", term_names.take(top_indices), excess[index, top_indices]
        )
