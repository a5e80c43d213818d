"""Histogram-based gradient-boosted decision trees for binary classification.

Each tree takes a Newton step on the logistic loss (Friedman, 2001; Chen and Guestrin, 2016). Trees
are complete and stored in level order, so traversal is vectorized across all rows and trees.
"""

from dataclasses import dataclass

import numpy as np

from veilframe.llm.fitting import sigmoid

N_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble with one array row per tree. Samples above a node's threshold go right."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        n_trees, n_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - n_nodes].sum(axis=1)


def train(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    n_features = samples.shape[1]
    n_nodes = 2**depth - 1
    bin_edges = np.stack([_cuts(column) for column in samples.T])
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], axis=1
    )
    global_bins = bins + np.arange(n_features) * N_BINS
    model = BoostedTrees(
        np.zeros((n_trees, n_nodes), np.intp),
        np.zeros((n_trees, n_nodes)),
        np.zeros((n_trees, n_nodes + 1)),
    )
    margins = np.zeros(len(samples))
    for tree in range(n_trees):
        probs = sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        for width in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                global_bins, nodes, width, gradients, hessians
            )
            model.features[tree, width - 1 : 2 * width - 1] = feature
            model.thresholds[tree, width - 1 : 2 * width - 1] = bin_edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (
                bins[np.arange(len(samples)), feature[nodes]] > split_bin[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, n_nodes + 1) for values in (gradients, hessians)
        )
        model.leaves[tree] = -learning_rate * grad_sum / (hess_sum + 1)
        margins += model.leaves[tree, nodes]
    return model


def _cuts(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at quantiles of a feature's distinct values. The last bin is unbounded."""
    return np.append(
        np.quantile(np.unique(values), np.arange(1, N_BINS) / N_BINS), np.inf
    )


def _find_best_splits(
    global_bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level as (feature, last bin of the left child)."""
    shape = (width, global_bins.shape[1], N_BINS)
    hist_indices = (global_bins + nodes[:, None] * shape[1] * N_BINS).ravel()
    left_grad, left_hess = (
        np.bincount(hist_indices, values.repeat(shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )
    right_grad = left_grad[:, :, -1:] - left_grad
    right_hess = left_hess[:, :, -1:] - left_hess
    gain = left_grad**2 / (left_hess + 1) + right_grad**2 / (right_hess + 1)
    return np.divmod(gain.reshape(width, -1).argmax(axis=1), N_BINS)
