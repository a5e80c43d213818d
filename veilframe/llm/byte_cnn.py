"""A convolutional network that classifies fixed-length windows of bytes.

Filters of several widths are convolved over one-hot encoded bytes, followed by global max pooling
and a softmax layer (Kim, 2014). On one-hot input a convolution is a sum of table lookups, and max
pooling routes the gradient to a single position, so the forward and backward passes are both cheap.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from veilframe.llm.fitting import Adam

WINDOW_BYTES = 64

# Pads the last window of a text. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

# Sized so that the activations of one batch fit in the CPU cache.
WINDOWS_PER_BATCH = 128


@dataclass(frozen=True)
class ByteCnn:
    """Byte-level CNN. ``filters`` holds one array of shape (width, 256, n_filters) per width."""

    filters: tuple[np.ndarray, ...]
    filter_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.filter_bias, self.dense, self.dense_bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        result = np.empty((len(windows), len(self.dense_bias)), self.dense.dtype)
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            pooled = [
                feature_map.max(axis=0)
                for feature_map in self._convolve(windows[batch])
            ]
            result[batch] = self._classify(pooled)[1]
        return result

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of ``parameters``."""
        feature_maps = list(self._convolve(windows))
        hidden, logit_grads = self._classify(
            [values.max(axis=0) for values in feature_maps]
        )
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        hidden_grads = (logit_grads @ self.dense.T) * (hidden > 0)

        conv_grads = []
        pooled_grads = np.split(hidden_grads, len(self.filters), axis=1)
        for weights, values, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads
        ):
            width, _, n_filters = weights.shape
            offsets = np.arange(width)[:, None, None]
            input_bytes = windows[
                np.arange(len(windows))[:, None], values.argmax(axis=0) + offsets
            ]
            indices = (offsets * 256 + input_bytes) * n_filters + np.arange(n_filters)
            sums = np.bincount(
                indices.ravel(), np.tile(pooled_grad.ravel(), width), weights.size
            )
            conv_grads.append(sums.reshape(weights.shape))
        return [
            *conv_grads,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one feature map per filter width, indexed by (position, window, filter)."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        for weights in self.filters:
            n_outputs = len(by_position) - len(weights) + 1
            feature_map = weights[0].take(by_position[:n_outputs], axis=0)
            for offset in range(1, len(weights)):
                feature_map += weights[offset].take(
                    by_position[offset : offset + n_outputs], axis=0
                )
            yield feature_map

    def _classify(self, pooled: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(np.hstack(pooled) + self.filter_bias, 0)
        logits = hidden @ self.dense + self.dense_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def to_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows of ``WINDOW_BYTES``, and return them with the count per text.

    Each text is wrapped in spaces so its first and last words have the same boundaries as the rest.
    """
    counts = [(len(text) + 1) // WINDOW_BYTES + 1 for text in texts]
    padded = b"".join(
        (b" " + text + b" ").ljust(count * WINDOW_BYTES, bytes([PADDING_BYTE]))
        for text, count in zip(texts, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), np.array(
        counts, np.int64
    )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 24,
    steps: int = 800,
    learning_rate: float = 0.02,
) -> ByteCnn:
    """Train a network on windows with zero-based class labels. Training is deterministic."""
    rng = np.random.default_rng(0)
    n_hidden = len(widths) * filters_per_width
    n_classes = labels.max() + 1

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    network = ByteCnn(
        tuple(init_weights(width, 256, filters_per_width) for width in widths),
        np.zeros(n_hidden, np.float32),
        init_weights(n_hidden, n_classes),
        np.zeros(n_classes, np.float32),
    )
    optimiser = Adam(network.parameters)
    for step in range(steps):
        indices = rng.integers(len(windows), size=WINDOWS_PER_BATCH)
        # Truncate about a quarter of the windows so the model generalises to very short texts.
        lengths = rng.integers(4, 4 * WINDOW_BYTES, size=(WINDOWS_PER_BATCH, 1))
        batch = np.where(
            np.arange(WINDOW_BYTES) < lengths, windows[indices], PADDING_BYTE
        )
        optimiser.step(
            network.gradients(batch, labels[indices]),
            learning_rate * (1 - step / steps),
        )
    return network
