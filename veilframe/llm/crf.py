"""A linear-chain conditional random field that tags tokens as inside or outside a span.

The score of a tag sequence is the sum of the feature weights of its inside tokens, plus a
transition weight for each adjacent pair of inside tokens. With two tags this is fully general,
because the other transitions are absorbed into the bias. Documents are concatenated into a single
sequence, delimited by separator tokens that are constrained to be outside.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Token labels. Unknown labels are marginalised out during training (Tsuboi et al., 2008).
OUTSIDE, INSIDE, UNKNOWN = 0, 1, -1

# Scores are clipped to avoid overflow. A token with this score is effectively always inside.
MAX_SCORE = 40.0

# Fraction of outside tokens whose features are masked in training, to generalise to unseen words.
DROPOUT = 0.1


class TokenSequence(NamedTuple):
    """``features`` has one column of weight indices per token; ``is_break`` separates documents."""

    features: np.ndarray
    is_break: np.ndarray


@dataclass(frozen=True)
class Crf:
    """``weights`` starts with 0 for masked features and ends with the bias and transition weight."""

    weights: np.ndarray

    def marginals(self, sequence: TokenSequence) -> np.ndarray:
        """Return each token's marginal probability of being inside a span."""
        return forward_backward(self._odds(sequence), self.weights[-1])[0]

    def gradient(self, sequence: TokenSequence, labels: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood gradient: model minus label-clamped expected counts."""
        odds = self._odds(sequence)
        clamped_odds = np.select(
            [labels == OUTSIDE, labels == INSIDE], [0, math.exp(MAX_SCORE)], odds
        )
        model_marginals, model_pairs = forward_backward(odds, self.weights[-1])
        clamped_marginals, clamped_pairs = forward_backward(
            clamped_odds, self.weights[-1]
        )
        errors = model_marginals - clamped_marginals
        feature_errors = np.tile(errors, len(sequence.features))
        gradient = np.bincount(
            sequence.features.ravel(), feature_errors, len(self.weights)
        )
        gradient[-2:] = errors.sum(), model_pairs - clamped_pairs
        return gradient

    def _odds(self, sequence: TokenSequence) -> np.ndarray:
        scores = (
            self.weights.take(sequence.features).sum(axis=0, dtype=np.float64)
            + self.weights[-2]
        )
        return np.where(sequence.is_break, 0, np.exp(np.minimum(scores, MAX_SCORE)))


def train(
    batches: Sequence[tuple[TokenSequence, np.ndarray]],
    n_features: int,
    min_steps: int = 300,
    learning_rate: float = 0.5,
) -> Crf:
    """Train a CRF on labelled sequences with AdaGrad, for at least two epochs."""
    n_inside = sum(np.count_nonzero(labels == INSIDE) for _, labels in batches)
    n_tokens = sum(len(labels) for _, labels in batches)
    model = Crf(np.zeros(n_features + 2, np.float32))
    model.weights[-2] = math.log((n_inside + 0.01) / (n_tokens - n_inside + 1))
    # A positive initial accumulator keeps features with little evidence from taking a full step.
    squared_grads = np.full(n_features + 2, 0.1)
    rng = np.random.default_rng(0)
    for _ in range(max(2, math.ceil(min_steps / max(len(batches), 1)))):
        for batch_index in rng.permutation(len(batches)):
            sequence, labels = batches[batch_index]
            dropout_mask = (labels == OUTSIDE) & (rng.random(len(labels)) < DROPOUT)
            masked = sequence._replace(
                features=np.where(dropout_mask, 0, sequence.features)
            )
            gradient = model.gradient(masked, labels)
            gradient[0] = 0
            active = np.flatnonzero(gradient != 0)
            squared_grads[active] += gradient[active] ** 2
            model.weights[active] -= (
                learning_rate * gradient[active] / np.sqrt(squared_grads[active])
            )
    return model


def forward_backward(
    odds: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, float]:
    """Return each token's probability of being inside, and the expected count of inside pairs.

    ``odds`` holds the unary potentials: each token's odds before transitions are applied.
    """
    transition_factor = math.exp(transition_weight)
    forward_odds = odds * _compute_messages(odds, transition_factor)
    posterior_odds = (
        forward_odds * _compute_messages(odds[::-1], transition_factor)[::-1]
    )
    marginals = posterior_odds / (1 + posterior_odds)
    previous_odds = transition_factor * forward_odds[:-1]
    return marginals, float(np.sum(marginals[1:] * previous_odds / (1 + previous_odds)))


def _compute_messages(odds: np.ndarray, transition_factor: float) -> np.ndarray:
    """Compute forward messages: the factor by which preceding tokens scale each token's odds.

    The recurrence is sequential, so it is vectorised by splitting the sequence into chunks, one per
    column. The first pass computes each chunk's transfer matrix, and the second runs every chunk
    from its actual initial state. The result is exact.
    """
    chunk_size = max(1, math.isqrt(len(odds) // 16))
    grid = np.ascontiguousarray(
        np.pad(odds, (0, -len(odds) % chunk_size)).reshape(-1, chunk_size).T
    )
    n_chunks = grid.shape[1]

    # Weights of ending outside or inside, given an initial state of outside (row 0) or inside (row 1).
    outside, inside = np.zeros((2, 2, n_chunks))
    outside[0] = inside[1] = 1
    for row in grid:
        outside, inside = outside + inside, (outside + transition_factor * inside) * row
        outside, inside = outside / outside[0], inside / outside[0]
    initial_states = [0.0]
    for a, b, c, d in zip(*inside.tolist(), *outside.tolist()):
        initial_states.append(
            (a + b * initial_states[-1]) / (c + d * initial_states[-1])
        )

    state = np.array(initial_states[:-1])
    messages = np.empty_like(grid)
    for row, message in zip(grid, messages):
        message[:] = (1 + transition_factor * state) / (1 + state)
        state = row * message
    return messages.T.ravel()[: len(odds)]
