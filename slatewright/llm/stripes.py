"""Term statistics as stripes (Lin and Dyer, "Data-Intensive Text Processing with MapReduce").

A *stripe* maps a language and term to its document frequency and per-source counts. Each task
aggregates whole documents into stripes and spills them when its buffer is full. A stripe is
therefore shuffled once per spill, regardless of term or source skew.

Real terms are never empty, so the empty term is reserved for each language's per-source totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slatewright.llm.arrays import (
    binary_array,
    run_start_mask,
    flatten_bytes,
    split_batches,
)

STRIPE_SCHEMA = (
    "lang string, term string, n_docs long, sources array<string>, counts array<long>"
)
TOTALS_TERM = ""
STRIPE_KEY = ["lang", "term"]
# Maximum bytes of text tokenized per batch, unless a single text is larger.
BATCH_BYTES = 2 << 20


def fold(
    documents: Iterator[pa.RecordBatch], spill_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into partial stripes. `lang`, `source` and `text` must be non-null."""
    buffer: list[pa.Table] = []
    for batch in split_batches(documents, "text", BATCH_BYTES):
        buffer.append(_documents_to_cells(batch))
        if sum(cells.nbytes for cells in buffer) > spill_bytes:
            buffer = [_sum_cells(buffer)]
            if 2 * buffer[0].nbytes > spill_bytes:
                yield from _cells_to_stripes(buffer.pop()).to_batches()
    if buffer:
        yield from _cells_to_stripes(_sum_cells(buffer)).to_batches()


def merge(spilled: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Merge key-sorted stripes, keeping totals and terms found in at least `min_docs` documents.

    The last key of a batch may continue in the next one, so its partial sum is carried over.
    """
    keep_filter = (pc.field("n_docs") >= min_docs) | (pc.field("term") == TOTALS_TERM)
    carryover: list[pa.Table] = []
    for batch in filter(len, spilled):
        cells = _sum_cells([*carryover, _stripes_to_cells(batch)])
        is_last_key = (pc.field("term") == batch["term"][-1]) & (
            pc.field("lang") == batch["lang"][-1]
        )
        yield from _cells_to_stripes(cells.filter(~is_last_key)).filter(
            keep_filter
        ).to_batches()
        carryover = [cells.filter(is_last_key)]
    for cells in carryover:
        yield from _cells_to_stripes(cells).filter(keep_filter).to_batches()


def stripes_to_matrix(stripes: pa.Table, sources: pa.Array) -> np.ndarray:
    """Convert merged stripes to a count matrix with a row per source and a column per stripe."""
    matrix = np.zeros((len(sources), len(stripes)), np.int64)
    if len(stripes):
        rows = pc.index_in(pc.list_flatten(stripes["sources"]), sources).to_numpy()
        columns = pc.list_parent_indices(stripes["sources"]).to_numpy()
        matrix[rows, columns] = pc.list_flatten(stripes["counts"]).to_numpy()
    return matrix


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased runs of ASCII letters and non-ASCII characters, and per-text counts."""
    data, offsets = flatten_bytes(texts)
    lowered = np.where(data < 128, data | np.uint8(32), data)
    in_term = (lowered - np.uint8(ord("a")) < 26) | (data >= 128)
    prev_in_term = np.append(False, in_term)
    prev_in_term[offsets] = False
    is_term_start = in_term & ~prev_in_term[:-1]
    term_bytes = lowered[in_term]
    terms = binary_array(
        term_bytes, np.append(np.flatnonzero(is_term_start[in_term]), len(term_bytes))
    )
    return terms, np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets))


def _documents_to_cells(batch: pa.RecordBatch) -> pa.Table:
    """Count per (lang, term, source) *cell*. Cells are additive, as a document has one source."""
    batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
    langs, sources = (
        batch[name].dictionary_encode().indices for name in ("lang", "source")
    )
    is_group_start = run_start_mask(langs.to_numpy()) | run_start_mask(
        sources.to_numpy()
    )
    terms, n_terms = _extract_terms(batch["text"])
    totals_terms = pa.repeat(pa.scalar(TOTALS_TERM.encode()), len(batch))
    terms = pa.concat_arrays([terms, totals_terms]).dictionary_encode()
    doc_indices = np.arange(len(batch))

    occurrences = terms.indices.to_numpy().astype(np.int64) << 32
    occurrences = np.sort(
        occurrences | np.append(np.repeat(doc_indices, n_terms), doc_indices)
    )
    term = occurrences >> 32
    document = occurrences & 0xFFFFFFFF
    cell_starts = np.flatnonzero(
        run_start_mask(term) | run_start_mask(np.cumsum(is_group_start)[document])
    )
    return pa.table(
        {
            "lang": batch["lang"].take(document[cell_starts]),
            "term": terms.dictionary.view(pa.string()).take(term[cell_starts]),
            "source": batch["source"].take(document[cell_starts]),
            "n_docs": np.add.reduceat(
                run_start_mask(occurrences), cell_starts, dtype=np.int64
            ),
            "count": np.diff(cell_starts, append=len(occurrences)),
        }
    )


def _stripes_to_cells(batch: pa.RecordBatch) -> pa.Table:
    stripe_idx = pc.list_parent_indices(batch["sources"]).to_numpy()
    return pa.table(
        {
            "lang": batch["lang"].take(stripe_idx),
            "term": batch["term"].take(stripe_idx),
            "source": batch["sources"].flatten(),
            "n_docs": batch["n_docs"].to_numpy()[stripe_idx]
            * run_start_mask(stripe_idx),
            "count": batch["counts"].flatten(),
        }
    )


def _sum_cells(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by(
        [*STRIPE_KEY, "source"], use_threads=False
    )
    sums = grouped.aggregate([("n_docs", "sum"), ("count", "sum")])
    return sums.rename_columns({"n_docs_sum": "n_docs", "count_sum": "count"})


def _cells_to_stripes(cells: pa.Table) -> pa.Table:
    grouped = cells.group_by(STRIPE_KEY, use_threads=False)
    stripes = grouped.aggregate(
        [("n_docs", "sum"), ("source", "list"), ("count", "list")]
    )
    renames = {"n_docs_sum": "n_docs", "source_list": "sources", "count_list": "counts"}
    return stripes.rename_columns(renames)
