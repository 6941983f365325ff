"""Sparse TF-IDF vectors of hashed character n-grams, and spherical k-means clustering."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np

from slatewright.llm.arrays import run_start_mask, lengths_to_offsets

FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
# Three of the 32-bit primes of xxHash, one for each letter of a trigram.
HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
SPACE = np.uint32(32)
# Long texts are processed in chunks of this many characters.
CHUNK_SIZE = 1 << 19
# Tolerance for treating float32 cosine similarities as equal.
ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseVectors:
    """Sparse rows in CSR format: row i spans `offsets[i]:offsets[i + 1]` of features and values."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @classmethod
    def stack(cls, parts: list[SparseVectors]) -> SparseVectors:
        sizes, features, values = zip(
            *((part.sizes, part.features, part.values) for part in parts)
        )
        return cls(
            lengths_to_offsets(np.concatenate(sizes)),
            *map(np.concatenate, (features, values)),
        )

    def tf_idf(self, idf: np.ndarray) -> SparseVectors:
        """Convert counts to L2-normalized TF-IDF weights, using logarithmic term frequency."""
        weights = (1 + np.log(self.values)) * idf[self.features]
        weights /= np.repeat(np.sqrt(self._row_sums(weights * weights)), self.sizes)
        return SparseVectors(self.offsets, self.features, weights)

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities, with one row per vector and one column per centroid."""
        dot_products = (
            self._row_sums(self.values * centroid.take(self.features))
            for centroid in centroids
        )
        return np.stack(list(dot_products), axis=1).clip(0, 1)

    def centroids(self, labels: np.ndarray) -> np.ndarray:
        """Return the L2-normalized centroid of each non-empty cluster."""
        cluster_ids, labels = np.unique(labels, return_inverse=True)
        flat_indices = np.repeat(labels, self.sizes) * N_FEATURES + self.features
        sums = np.bincount(
            flat_indices, self.values, len(cluster_ids) * N_FEATURES
        ).reshape(len(cluster_ids), -1)
        return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)

    def _row_sums(self, values: np.ndarray) -> np.ndarray:
        non_empty = self.sizes > 0
        sums = np.zeros(len(non_empty), np.float32)
        sums[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return sums


class NgramCounter:
    """Counts lowercase character 1- to 3-grams of words, treating non-letters as spaces."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._folded = np.where(
            np.strings.isalpha(code_points.view("U1")), code_points, SPACE
        )

    def __call__(self, texts: list[str | None]) -> SparseVectors:
        texts = [(text or "").lower() for text in texts]
        joined = " ".join(["", *texts, ""]).encode("utf-32-le")
        code_points = self._folded.take(np.frombuffer(joined, np.uint32))
        index_dtype = np.promote_types(
            np.min_scalar_type(len(texts) << FEATURE_BITS), np.uint32
        )
        row_starts = np.arange(len(texts) + 1, dtype=index_dtype) << FEATURE_BITS
        row_offsets = np.repeat(row_starts[:-1], [len(text) + 1 for text in texts])

        flat_indices = np.zeros(0, index_dtype)
        counts = np.zeros(0, np.int64)
        for start in range(0, len(code_points) - 2, CHUNK_SIZE):
            chunk_indices = np.sort(
                _ngram_indices(
                    code_points[start : start + CHUNK_SIZE + 2], row_offsets[start:]
                )
            )
            run_starts = np.flatnonzero(run_start_mask(chunk_indices))
            flat_indices = np.concatenate([flat_indices, chunk_indices[run_starts]])
            counts = np.concatenate(
                [counts, np.diff(run_starts, append=len(chunk_indices))]
            )
            if start:
                flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
                counts = np.bincount(inverse, counts)
        features = (flat_indices & (N_FEATURES - 1)).astype(np.intp)
        return SparseVectors(
            np.searchsorted(flat_indices, row_starts),
            features,
            counts.astype(np.float32),
        )


def _ngram_indices(code_points: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
    """Return flat (row, feature) indices for the n-grams of each interior letter.

    Each letter yields its unigram, the bigram ending at it and the trigram centered on it.
    """
    positions = np.flatnonzero(code_points[1:-1] != SPACE)
    hashes = np.empty((3, len(positions)), np.uint32)
    hashes[0] = code_points[1:].take(positions) * HASH_MULTIPLIERS[0]
    hashes[1] = (hashes[0] + code_points.take(positions)) * HASH_MULTIPLIERS[1]
    hashes[2] = (hashes[1] + code_points[2:].take(positions)) * HASH_MULTIPLIERS[2]
    return (
        hashes >> np.uint32(32 - FEATURE_BITS) | row_offsets.take(positions)
    ).ravel()


def spherical_kmeans(vectors: SparseVectors, k: int) -> np.ndarray:
    """Cluster non-empty unit vectors until assignments stop changing; return up to `k` centroids.

    Clusters are initialized as equal-sized groups of rows, ranked by similarity to the global
    centroid. A row is reassigned only if the gain exceeds the rounding tolerance, so each iteration
    increases the total cosine similarity and convergence is guaranteed.
    """
    global_similarity = vectors.cosines(
        vectors.centroids(np.zeros(len(vectors.sizes), int))
    )[:, 0]
    labels = (
        np.argsort(np.argsort(global_similarity, kind="stable"))
        * k
        // len(global_similarity)
    )
    while True:
        centroids = vectors.centroids(labels)
        cosines = vectors.cosines(centroids)
        labels = np.unique(labels, return_inverse=True)[1]
        reassign_mask = (
            cosines.max(1)
            > cosines[np.arange(len(labels)), labels] + ROUNDING_TOLERANCE
        )
        if not reassign_mask.any():
            return centroids
        labels[reassign_mask] = cosines[reassign_mask].argmax(1)
