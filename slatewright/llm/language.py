"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of character n-grams and assigned the
language of the centroid with the highest cosine similarity. It is *rejected* if that similarity is
below a threshold. The threshold depends on text length, since short texts naturally score lower
against every centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.llm.arrays import split_batches
from slatewright.llm.columns import hash_bucket, unique_column_name
from slatewright.llm.letter_grams import (
    FEATURE_BITS,
    N_FEATURES,
    NgramCounter,
    SparseVectors,
    spherical_kmeans,
)
from slatewright.operators.groups import top_n_per_group

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
BATCH_BYTES = 1 << 17
# A text's length band is the bit length of its distinct n-gram count.
N_BANDS = FEATURE_BITS + 2
COSINE_STEPS = 100


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids, each with a language and a minimum similarity per length band."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least_cosines: np.ndarray

    def judge(self, counts: SparseVectors) -> pa.StructArray:
        has_letters = counts.sizes > 0
        nearest = np.zeros(len(has_letters), int)
        score = has_letters * 0.0
        rejected = ~has_letters
        if self.languages:
            cosines = counts.tf_idf(self.idf).cosines(self.centroids)
            nearest = cosines.argmax(1)
            score = cosines.max(1).astype(float)
            rejected |= score < self.least_cosines[nearest, _size_band(counts)]
        labels = pa.array([*self.languages, UNDETERMINED])
        labels = labels.take(np.where(has_letters, nearest, len(self.languages)))
        predictions = pa.record_batch(
            {"lang_pred": labels, "score": score, "rejected": rejected}
        )
        return predictions.to_struct_array()


def fit_languages(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    strictness: float = 0.4,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a language identification model on rows with non-null `text` and `lang`.

    Centroids are fitted on a hash-based sample of at most `sample_per_language` distinct texts per
    language. Document frequencies and rejection thresholds use all rows. The threshold is
    `strictness` times the median cosine similarity for each language and length band. Centroids
    that mostly match texts of other languages are treated as label noise and dropped.
    To bound the model size, more than `max_languages` distinct labels raise a `ValueError`.
    """
    train_df = labelled_df.select(F.col("lang").cast("string"), "text").dropna()
    text_counts = train_df.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
    text_counts = dict(text_counts.limit(max_languages + 1).collect())
    if len(text_counts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")

    idf = _compute_idf(train_df)
    grouped_sample = _sample_per_language(
        train_df, text_counts, sample_per_language
    ).groupBy("lang")
    centroid_rows = grouped_sample.applyInArrow(
        lambda sample: _cluster_language(sample, idf, centroids_per_language),
        "lang string, centroid binary",
    )
    centroid_rows = sorted(centroid_rows.collect())
    languages = [row.lang for row in centroid_rows]
    centroids = np.array(
        [np.frombuffer(row.centroid, np.float32) for row in centroid_rows]
    )
    model = LanguageModel(
        idf, languages, centroids, np.zeros((len(languages), N_BANDS))
    )
    return _calibrate(model, train_df, strictness) if languages else model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (cosine similarity) and `rejected` for each document.

    Each text is classified as a whole. Null texts and texts without letters are labelled `und`,
    score 0 and are rejected. All others get the nearest language even if rejected, with ties broken
    alphabetically. A model with no centroids always predicts `und` but rejects no text with letters.
    Rows are scored independently regardless of text length. Other columns are ignored regardless of
    name, and empty input produces empty output.
    """
    predictions_df = docs.select(
        "doc_id", _make_predict_udf(model)("text").alias("verdict")
    )
    return predictions_df.select("doc_id", "verdict.*")


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop rows rejected by `identify_language` without a shuffle, leaving the rest unchanged."""
    temp_col = unique_column_name(docs, "verdict")
    return (
        docs.withColumn(temp_col, _make_predict_udf(model)("text"))
        .filter(~F.col(temp_col)["rejected"])
        .drop(temp_col)
    )


def _make_predict_udf(model: LanguageModel):
    def predict(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        return (model.judge(counts) for _, counts in _count_batch_ngrams(batches))

    return F.arrow_udf(predict, PREDICTION_SCHEMA)


def _count_batch_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, SparseVectors]]:
    count_ngrams = NgramCounter()
    for batch in split_batches(batches, "text", BATCH_BYTES):
        yield batch, count_ngrams(batch["text"].to_pylist())


def _size_band(counts: SparseVectors) -> np.ndarray:
    return np.frexp(counts.sizes)[1]


def _compute_idf(df: DataFrame) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        frequencies = np.zeros(N_FEATURES + 1, np.int64)
        for batch, counts in _count_batch_ngrams(batches):
            frequencies[:-1] += np.bincount(counts.features, minlength=N_FEATURES)
            frequencies[-1] += len(batch)
        return frequencies

    frequencies = _sum_over_partitions(
        df.select("text"), count_doc_frequencies, N_FEATURES + 1
    )
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _sample_per_language(
    df: DataFrame, text_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Return the `sample_size` distinct texts with the lowest hashes for each language.

    Texts whose hash is far above the expected cutoff are filtered out before the shuffle.
    """
    scale = 1 << 52
    count_map = F.map_from_arrays(
        F.lit(list(text_counts)).cast("array<string>"),
        F.lit(list(text_counts.values())),
    )
    hashed_df = df.withColumn("draw", hash_bucket(scale, "text") / scale)
    candidates_df = hashed_df.filter(
        F.col("draw") * count_map[F.col("lang")].cast("double") < 1.5 * sample_size + 50
    )
    return top_n_per_group(
        candidates_df.distinct(), ["lang"], ["draw"], sample_size
    ).select("lang", "rank", "text")


def _cluster_language(sample: pa.Table, idf: np.ndarray, k: int) -> pa.Table:
    counts = SparseVectors.stack(
        [part for _, part in _count_batch_ngrams(sample.sort_by("rank").to_batches())]
    )
    non_empty = SparseVectors(np.unique(counts.offsets), counts.features, counts.values)
    centroids = (
        spherical_kmeans(non_empty.tf_idf(idf), k) if len(non_empty.features) else []
    )
    centroids = pa.array([centroid.tobytes() for centroid in centroids], pa.binary())
    return pa.table(
        {"lang": pa.repeat(sample["lang"][0], len(centroids)), "centroid": centroids}
    )


def _calibrate(model: LanguageModel, df: DataFrame, strictness: float) -> LanguageModel:
    languages, centroid_labels = np.unique(model.languages, return_inverse=True)
    lang_to_index = {lang: index for index, lang in enumerate(languages.tolist())}
    shape = (len(languages), N_BANDS, COSINE_STEPS + 1)

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        margins = np.zeros(len(centroid_labels), np.int64)
        histogram = np.zeros(shape, np.int64)
        for batch, counts in _count_batch_ngrams(batches):
            labels = np.array(
                [lang_to_index.get(lang, -1) for lang in batch["lang"].to_pylist()]
            )
            is_valid = (labels >= 0) & (counts.sizes > 0)
            cosines = counts.tf_idf(model.idf).cosines(model.centroids)[is_valid]
            labels = labels[is_valid]
            nearest = cosines.argmax(1)
            np.add.at(
                margins, nearest, np.where(centroid_labels[nearest] == labels, 1, -1)
            )
            bins = (cosines * (centroid_labels == labels[:, None])).max(
                1
            ) * COSINE_STEPS
            np.add.at(
                histogram, (labels, _size_band(counts)[is_valid], bins.astype(int)), 1
            )
        return np.concatenate([margins, histogram.ravel()])

    totals = _sum_over_partitions(
        df, compute_stats, len(centroid_labels) + np.prod(shape)
    )
    margins = totals[: len(centroid_labels)]
    cum_counts = totals[len(centroid_labels) :].reshape(shape).cumsum(2)
    medians = (2 * cum_counts >= cum_counts[..., -1:]).argmax(2) / COSINE_STEPS
    # Forward-fill empty length bands from the next shorter band. Below the shortest observed band,
    # extrapolate: cosine similarity scales with the square root of the n-gram count.
    for band in range(1, N_BANDS):
        medians[:, band] = np.where(
            cum_counts[:, band, -1], medians[:, band], medians[:, band - 1]
        )
    for band in reversed(range(N_BANDS - 1)):
        medians[:, band] += (medians[:, band] == 0) * medians[:, band + 1] / np.sqrt(2)

    best_margins = np.array(
        [margins[centroid_labels == label].max() for label in centroid_labels]
    )
    keep_indices = np.flatnonzero(margins >= np.minimum(best_margins, 0))
    thresholds = strictness * medians[centroid_labels[keep_indices]]
    return LanguageModel(
        model.idf,
        [model.languages[i] for i in keep_indices],
        model.centroids[keep_indices],
        thresholds,
    )


def _sum_over_partitions(df: DataFrame, count_fn, size: int) -> np.ndarray:
    """Apply `count_fn` to each partition's batches and sum the resulting arrays of length `size`."""

    def emit_nonzero_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = count_fn(batches)
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "n": counts[indices]})

    totals = np.zeros(size, np.int64)
    partial_sums_df = df.mapInArrow(emit_nonzero_counts, "cell long, n long")
    for index, n in partial_sums_df.groupBy("cell").sum("n").collect():
        totals[index] = n
    return totals
