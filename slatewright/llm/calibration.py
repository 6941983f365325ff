"""Calibrate probabilities and thresholds from a classifier's scores on held-out examples."""

from __future__ import annotations

import math

import numpy as np

from slatewright.llm.char_net import sigmoid


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | int = 1
) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to the log odds of a positive label.

    Follows Platt, "Probabilistic Outputs for Support Vector Machines" (1999). Smoothed targets keep
    the fit finite when the classes are separable. Uses Newton's method with step halving, and stops
    when the loss no longer improves. `counts` is the number of examples each entry represents.
    """
    counts = np.broadcast_to(counts, len(scores))
    n_pos = counts[labels].sum()
    n_neg = counts[~labels].sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    features = np.stack([scores, np.ones(len(scores))], axis=1)

    def log_loss(params: np.ndarray) -> float:
        logits = features @ params
        return np.average(np.logaddexp(0, logits) - targets * logits, weights=counts)

    params, improvement = np.zeros(2), np.inf
    while improvement > 1e-12:
        probs = sigmoid(features @ params)
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (targets - probs)))
        while (improvement := log_loss(params) - log_loss(params + step)) < 0:
            step /= 2
        params += step
    return float(params[0]), float(params[1])


def recall_threshold(
    scores: np.ndarray, recall: float, confidence: float, counts: np.ndarray | int = 1
) -> float | None:
    """Return the highest threshold that achieves the target `recall` with the given `confidence`.

    `scores` come from held-out positive examples. The kth lowest score is too high only if fewer
    than k of them fall in the bottom 1 - `recall` of the population. That probability is a binomial
    tail regardless of the score distribution. Returns None if the sample is too small for even the
    lowest score to qualify. `counts` is the number of examples each entry represents.
    """
    counts = np.broadcast_to(counts, len(scores))
    order = np.argsort(scores)
    n = int(counts.sum())
    # Miss counts further than this margin from the mean contribute negligibly to the tail.
    mean = n * (1 - recall)
    margin = 10 * math.sqrt(n) + 10
    min_misses = max(int(mean - margin), 0)
    misses = np.arange(min_misses, min(int(mean + margin), n))
    log_binom = np.append(0, np.cumsum(np.log((n - misses) / (misses + 1))))[:-1]
    log_binom += (
        math.lgamma(n + 1)
        - math.lgamma(min_misses + 1)
        - math.lgamma(n - min_misses + 1)
    )
    cdf = np.cumsum(
        np.exp(log_binom + misses * np.log1p(-recall) + (n - misses) * np.log(recall))
    )
    rank = min_misses + np.count_nonzero(cdf <= 1 - confidence)
    return (
        float(scores[order][np.searchsorted(counts[order].cumsum(), rank)])
        if rank
        else None
    )
