"""A small character-level CNN that scores a string in its surrounding context.

Based on Kim, "Convolutional Neural Networks for Sentence Classification" (2014). Characters are
embedded and convolved, then each filter is max- and mean-pooled over three *zones*: the left
context, the string itself, and the right context. A hidden layer maps the result to a logit.

Examples are packed into a single sequence instead of a padded matrix, so strings are never
truncated and the cost of a batch is proportional to its character count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from slatewright.llm.arrays import run_start_mask

# (left context, string, right context), ASCII-encoded.
Example = tuple[bytes, bytes, bytes]

N_ZONES = 3
WIDTH = 5
EMBEDDING = 10
FILTERS = 32
HIDDEN = 32
KERNEL_RADIUS = WIDTH // 2
# Non-ASCII special tokens: padding so the kernel never spans two examples, and string delimiters.
GAP = b"\x80" * KERNEL_RADIUS
OPEN = b"\x81"
CLOSE = b"\x82"
N_SYMBOLS = 0x83
LOWER, UPPER, DIGITS = (
    list(chars.encode()) for chars in (ascii_lowercase, ascii_uppercase, digits)
)
# Convolution chunk sizes, in characters, for inference and training.
STEP, TRAINING_STEP = 1 << 12, 1 << 14
# The minority class is oversampled to this fraction of a batch, using examples up to this length.
LEAST_SHARE, LONGEST_REPEATED = 1 / 8, 1 << 10


@dataclass(frozen=True)
class PackedBatch:
    """Concatenated examples, padded at both ends, with the length of each zone."""

    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, examples: Sequence[Example]) -> PackedBatch:
        delimited = (
            (GAP + left, OPEN + target + CLOSE, right + GAP)
            for left, target, right in examples
        )
        zones = [zone for example in delimited for zone in example]
        symbols = np.frombuffer(b"".join([GAP, *zones, GAP]), np.uint8)
        return cls(symbols, np.fromiter(map(len, zones), np.int64, len(zones)))

    def zones(self) -> np.ndarray:
        """Return the zone index of each character."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)


@dataclass(frozen=True)
class ConvChunk:
    """A convolved chunk of a packed batch. `pools` selects its zones in the pooled arrays."""

    symbols: np.ndarray
    windows: np.ndarray
    active: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    pools: tuple[slice, slice]

    def per_character(self, per_zone: np.ndarray) -> np.ndarray:
        return per_zone[self.pools].repeat(self.lengths, 1)


@dataclass(frozen=True)
class CharNet:
    """The weights of the network, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> CharNet:
        """Initialize the weights randomly.

        All digits start with the same embedding. A letter's two cases differ in one component.
        """

        def init_weights(fan_in: int, *shape: int) -> np.ndarray:
            return rng.normal(0, np.sqrt(1 / fan_in), shape).astype(np.float32)

        embedding = init_weights(EMBEDDING, EMBEDDING, N_SYMBOLS)
        n_pooled = 2 * FILTERS * N_ZONES
        embedding[:, UPPER], embedding[:, DIGITS] = (
            embedding[:, LOWER],
            embedding[:, DIGITS[:1]],
        )
        embedding[0, UPPER] += 1
        embedding[1, DIGITS] += 2
        return cls(
            embedding=embedding,
            filters=init_weights(WIDTH * EMBEDDING, FILTERS, WIDTH * EMBEDDING),
            filter_bias=np.zeros((FILTERS, 1), np.float32),
            hidden=init_weights(n_pooled, n_pooled, HIDDEN),
            hidden_bias=np.zeros(HIDDEN, np.float32),
            output=init_weights(HIDDEN, HIDDEN),
            output_bias=np.zeros(1, np.float32),
        )

    def logits(self, examples: Sequence[Example], step: int = STEP) -> np.ndarray:
        """Return one logit per example, pooling chunk by chunk to limit memory use."""
        batch = PackedBatch.of(examples)
        maxima, sums = self._pool(batch, self._stretches(batch, step))
        return self._decide(_pooled_features(maxima, sums, batch.lengths))[1]

    def gradients(
        self,
        examples: Sequence[Example],
        labels: np.ndarray,
        sample_weights: np.ndarray | None = None,
        step: int = TRAINING_STEP,
    ) -> CharNet:
        """Compute the gradients of the mean cross-entropy, optionally weighted by `sample_weights`.

        For batches longer than `step`, activations are recomputed on each pass to limit memory use.
        """
        batch = PackedBatch.of(examples)
        cached_chunks = (
            list(self._stretches(batch, step)) if len(batch.symbols) <= step else None
        )
        maxima, sums = self._pool(batch, cached_chunks or self._stretches(batch, step))
        pooled = _pooled_features(maxima, sums, batch.lengths)
        hidden, logits = self._decide(pooled)

        sample_weights = 1 / len(labels) if sample_weights is None else sample_weights
        d_logit = ((sigmoid(logits) - labels) * sample_weights).astype(logits.dtype)
        d_hidden = np.outer(d_logit, self.output) * (hidden > 0)
        d_max, d_mean = np.split(
            (d_hidden @ self.hidden.T).reshape(-1, 2 * FILTERS).T, 2
        )
        # Split the max-pooling gradient evenly among tied positions.
        n_tied = np.zeros(maxima.shape, np.int32)
        for chunk in cached_chunks or self._stretches(batch, step):
            is_max = chunk.active == chunk.per_character(maxima)
            n_tied[chunk.pools] += np.add.reduceat(is_max, chunk.firsts, 1, np.int32)
        d_max /= np.maximum(n_tied, 1)
        d_mean /= batch.lengths

        d_embedding = d_filters = d_bias = 0
        for chunk in cached_chunks or self._stretches(batch, step):
            is_max = (
                is_max if cached_chunks else chunk.active == chunk.per_character(maxima)
            )
            d_activations = chunk.per_character(d_max) * is_max + chunk.per_character(
                d_mean
            )
            d_activations *= chunk.active > 0
            d_embedded = np.zeros((EMBEDDING, len(chunk.symbols)), logits.dtype)
            for shift, part in enumerate(
                np.split(self.filters.T @ d_activations, WIDTH)
            ):
                d_embedded[:, shift : shift + part.shape[1]] += part
            d_embedding += np.array(
                [np.bincount(chunk.symbols, x, N_SYMBOLS) for x in d_embedded]
            )
            d_filters += d_activations @ chunk.windows.T
            d_bias += d_activations.sum(1, keepdims=True)
        return CharNet(
            embedding=d_embedding,
            filters=d_filters,
            filter_bias=d_bias,
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(0),
            output=hidden.T @ d_logit,
            output_bias=d_logit.sum(keepdims=True),
        )

    def arrays(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def _stretches(self, batch: PackedBatch, step: int) -> Iterator[ConvChunk]:
        zones = batch.zones()
        for start in range(0, len(zones), step):
            zone_ids = zones[start : start + step]
            symbols = batch.symbols[start : start + step + 2 * KERNEL_RADIUS]
            windows = self._windows(symbols)
            offsets = np.flatnonzero(run_start_mask(zone_ids))
            lengths = np.diff(offsets, append=len(zone_ids))
            pools = np.s_[:, zone_ids[0] : zone_ids[-1] + 1]
            yield ConvChunk(
                symbols, windows, self._convolve(windows), offsets, lengths, pools
            )

    def _pool(
        self, batch: PackedBatch, chunks: Iterable[ConvChunk]
    ) -> tuple[np.ndarray, np.ndarray]:
        maxima, sums = np.zeros((2, FILTERS, len(batch.lengths)), self.filters.dtype)
        for chunk in chunks:
            chunk_maxima = np.maximum.reduceat(chunk.active, chunk.firsts, 1)
            np.maximum(maxima[chunk.pools], chunk_maxima, out=maxima[chunk.pools])
            sums[chunk.pools] += np.add.reduceat(chunk.active, chunk.firsts, 1)
        return maxima, sums

    def _windows(self, symbols: np.ndarray) -> np.ndarray:
        """Build one im2col column per character with `KERNEL_RADIUS` neighbors on both sides."""
        embedded = self.embedding.take(symbols, 1)
        count = len(symbols) - 2 * KERNEL_RADIUS
        return np.concatenate(
            [embedded[:, shift : shift + count] for shift in range(WIDTH)]
        )

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        return np.maximum(self.filters @ windows + self.filter_bias, 0)

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return hidden, hidden @ self.output + self.output_bias


def train(
    examples: Sequence[Example],
    labels: np.ndarray,
    start: CharNet | None = None,
    least_steps: int = 1000,
    batch_size: int = 64,
    rate: float = 0.01,
    seed: int = 0,
) -> CharNet:
    """Train with Adam and linear learning rate decay, weighting both classes equally per batch.

    Every example is seen at least once, even if that takes more than `least_steps` steps.
    """
    rng = np.random.default_rng(seed)
    net = CharNet(*map(np.copy, start.arrays())) if start else CharNet.random(rng)
    n_steps = max(least_steps, math.ceil(len(labels) / batch_size))
    min_samples = int(batch_size * max(least_steps / 2, n_steps * LEAST_SHARE))
    is_short = np.array(
        [sum(map(len, example)) <= LONGEST_REPEATED for example in examples]
    )

    def sample_batches(class_mask: np.ndarray) -> list[np.ndarray]:
        indices = np.flatnonzero(class_mask)
        short = np.flatnonzero(class_mask & is_short)
        oversampled = (
            rng.choice(short, max(min_samples - len(indices), 0))
            if len(short)
            else short
        )
        return np.array_split(rng.permutation(np.append(indices, oversampled)), n_steps)

    batches = filter(
        len, map(np.append, sample_batches(labels), sample_batches(~labels))
    )
    moments = [np.zeros((2, *weights.shape), np.float32) for weights in net.arrays()]
    for step, batch in enumerate(batches, 1):
        batch_labels = labels[batch]
        sample_weights = 0.5 / np.where(
            batch_labels, batch_labels.sum(), (~batch_labels).sum()
        )
        grads = net.gradients(
            [examples[i] for i in batch], batch_labels, sample_weights
        ).arrays()
        step_size = (
            rate
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, (mean, mean_square) in zip(net.arrays(), grads, moments):
            mean += 0.1 * (grad - mean)
            mean_square += 0.001 * (grad * grad - mean_square)
            weights -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
    return net


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _pooled_features(
    maxima: np.ndarray, sums: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    means = sums / lengths.astype(sums.dtype)
    return np.concatenate([maxima, means]).T.reshape(-1, 2 * FILTERS * N_ZONES)
