"""Multinomial logistic regression on TF-IDF character n-grams: feature extraction, training and calibration."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3

SparseVector = tuple[np.ndarray, np.ndarray]
"""The feature indices of a text and their values."""

_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_TEMPERATURES = np.geomspace(0.05, 20, 121)
_MIN_CALIBRATION_EXAMPLES = 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. ``weights`` has a row per feature and a column per language, and is mostly zero."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: Iterable[str]) -> np.ndarray:
        """Return one row of uncalibrated scores per text."""
        vectors = (tf_idf(text, self.idf) for text in texts)
        rows = [
            values @ self.weights.take(features, axis=0) for features, values in vectors
        ]
        return np.array(rows, np.float64).reshape(len(rows), len(self.languages))


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with elastic-net penalties (McMahan et al. 2013).

    The state holds two accumulators per weight: the sum of adjusted gradients and the sum of squared gradients.
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute weights from the state. A weight is exactly zero if its absolute gradient sum is at most ``l1``."""
        grad_sums, squared_grad_sums = state
        thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return thresholded / (
            (self.smoothing + np.sqrt(squared_grad_sums)) / self.rate + self.l2
        )

    def learn(self, state: np.ndarray, vector: SparseVector, label: int) -> None:
        """Update the state in place with one training example."""
        features, values = vector
        active_state = state.take(features, axis=1)
        weights = self.weights(active_state)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradients = np.outer(values, errors)
        squared_grad_sums = active_state[1] + gradients**2
        active_state[0] += (
            gradients
            - (np.sqrt(squared_grad_sums) - np.sqrt(active_state[1]))
            / self.rate
            * weights
        )
        active_state[1] = squared_grad_sums
        state[:, features] = active_state


def count_ngrams(text: str) -> SparseVector:
    """Count the hashed character n-grams of a text, after lowercasing it and padding each end with a space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes_by_order = [code_points * _GOLDEN_RATIO]
    for shift in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = hashes_by_order[-1][:-1]
        hashes_by_order.append(
            (prefix_hashes ^ prefix_hashes >> 15 ^ code_points[shift:]) * _GOLDEN_RATIO
        )
    features = np.concatenate(hashes_by_order) >> 32 - FEATURE_BITS
    features.sort()
    run_offsets = np.concatenate(
        [[True], features[1:] != features[:-1], [True]]
    ).nonzero()[0]
    return features[run_offsets[:-1]], run_offsets[1:] - run_offsets[:-1]


def tf_idf(text: str, idf: np.ndarray) -> SparseVector:
    """Return the L2-normalised TF-IDF vector of a text, using sublinear term frequency."""
    features, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out examples, or 1 if there are too few.

    Targets are smoothed as in Platt scaling. Otherwise a model that classifies every example correctly
    would be calibrated to be overconfident.
    """
    if len(labels) < _MIN_CALIBRATION_EXAMPLES:
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(_TEMPERATURES, key=log_loss))
