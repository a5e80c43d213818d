"""Optimisation and calibration utilities shared by the small models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


@dataclass(frozen=True)
class Calibration:
    """Converts raw scores to probabilities with Platt scaling (Platt, 1999)."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit with Newton's method. Label smoothing keeps the slope finite for separable scores."""
    n_pos = np.count_nonzero(labels)
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    inputs = np.stack([scores, np.ones(len(scores))], axis=1)

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return float(np.sum(np.logaddexp(0, logits) - targets * logits))

    weights = np.zeros(2)
    for _ in range(40):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
        weights = min(
            (weights - step_size * step for step_size in (1, 0.5, 0.1, 0)), key=loss
        )
    return Calibration(*weights.tolist())
