"""A linear-chain conditional random field (CRF), vectorised over batches of sequences."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Long sequences are split into chunks of this many words, which are processed simultaneously.
STRETCH_WORDS = 128

# A message has converged when its mean relative change is within this tolerance.
_ROUNDING_TOLERANCE = 1e-6


class Features(NamedTuple):
    """Sparse features of distinct words, as paired word (`owners`) and feature (`ids`) indices."""

    owners: np.ndarray
    ids: np.ndarray
    n_words: int


@dataclass(frozen=True)
class Crf:
    """CRF parameters in log space.

    Attributes:
        weights: emission weights, indexed by label and feature.
        transitions: transition scores, indexed by current label and next label.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_labels: int, n_features: int) -> "Crf":
        """Create a zero-initialised model in which all label sequences are equally likely."""
        shapes = (n_labels, n_features), (n_labels, n_labels)
        return cls(*(np.zeros(shape, np.float32) for shape in shapes))

    def marginals(
        self, features: Features, word_ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Compute each word's marginal label probabilities, given its entire sequence.

        Args:
            word_ids: the concatenated sequences, as word indices into `features`.
            bounds: the start offset of each sequence, followed by the end offset of the last.
        """
        forward, backward = _forward_backward(
            self._emissions(features)[word_ids], self._steps(), bounds
        )
        return _normalise_rows(forward * backward)

    def gradient(
        self,
        features: Features,
        word_ids: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
    ) -> "Crf":
        """Compute the gradient of the labels' log-likelihood: observed minus expected counts."""
        emissions = self._emissions(features)[word_ids]
        transitions = self._steps()
        forward, backward = _forward_backward(emissions, transitions, bounds)
        observed = np.eye(len(transitions))[labels]
        residuals = (observed - _normalise_rows(forward * backward)).T
        word_residuals = [
            np.bincount(word_ids, row, features.n_words) for row in residuals
        ]
        n_features = self.weights.shape[1]
        weight_grad = [
            np.bincount(features.ids, row[features.owners], n_features)
            for row in word_residuals
        ]

        non_start = np.setdiff1d(np.arange(len(word_ids)), bounds)
        left = forward[non_start - 1]
        right = (emissions * backward)[non_start]
        right = right / ((left @ transitions) * right).sum(axis=1, keepdims=True)
        transition_grad = observed[non_start - 1].T @ observed[
            non_start
        ] - transitions * (left.T @ right)
        return Crf(
            np.array(weight_grad, np.float32), transition_grad.astype(np.float32)
        )

    def _emissions(self, features: Features) -> np.ndarray:
        word_ids, feature_ids, n_words = features
        scores = np.column_stack(
            [np.bincount(word_ids, row[feature_ids], n_words) for row in self.weights]
        )
        # Clamp the scores so that products of emissions avoid slow subnormal floats.
        return np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), -40),
            dtype=np.float32,
        )

    def _steps(self) -> np.ndarray:
        return np.exp(self.transitions - self.transitions.max())


class AdaGrad:
    """Gradient ascent with per-parameter learning rates that decay as gradients accumulate."""

    def __init__(self, crf: Crf, learning_rate: float = 0.25) -> None:
        self._parameters = crf.weights, crf.transitions
        self._squares = [np.ones_like(param) for param in self._parameters]
        self._rate = learning_rate

    def step(self, gradient: Crf) -> None:
        """Update the model parameters in place."""
        grads = gradient.weights, gradient.transitions
        for param, sum_squares, grad in zip(
            self._parameters, self._squares, grads, strict=True
        ):
            sum_squares += grad**2
            param += self._rate * grad / np.sqrt(sum_squares)


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the scaled forward and backward vectors for every word."""
    from_left = _forward_messages(emissions, transitions, bounds)
    from_right = _forward_messages(
        emissions[::-1].copy(), transitions.T, bounds[-1] - bounds[::-1]
    )
    return _normalise_rows(from_left * emissions), from_right[::-1]


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute each word's incoming message from the preceding words of its sequence.

    Each matrix product advances all active positions by one word. Chunks that start mid-sequence
    lack their left context, so each pass continues into the next chunk and updates its messages
    until they converge. The influence of the initial state decays quickly along the chain, so the
    number of products does not grow with sequence length.
    """
    messages = np.ones_like(emissions)
    is_last = np.zeros(len(emissions), bool)
    is_last[bounds[bounds > 0] - 1] = True
    positions = np.union1d(bounds, np.arange(0, bounds[-1], STRETCH_WORDS))[:-1]
    while len(positions := positions[~is_last[positions]]):
        forward = messages.take(positions, axis=0) * emissions.take(positions, axis=0)
        new_messages = _normalise_rows(forward @ transitions)
        positions += 1
        delta = np.einsum(
            "ij->i", np.abs(messages.take(positions, axis=0) / new_messages - 1)
        )
        messages[positions] = new_messages
        positions = positions[delta > _ROUNDING_TOLERANCE * len(transitions)]
    return messages


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.einsum("ij->i", matrix)[:, None]
