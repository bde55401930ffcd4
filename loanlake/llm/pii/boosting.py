"""Gradient-boosted trees on small integer features, fitted in NumPy and evaluated in Spark SQL."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sequence, size

from loanlake.functions.expressions import typed_literal, let

_TREE_DEPTH = 4
_LEARNING_RATE = 0.4
_L2 = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, with internal nodes indexed before leaves.

    Node ``i`` branches to ``2i + 2`` if its feature exceeds the split threshold, else ``2i + 1``.
    """

    trees: list[dict[str, list]]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_trees: int
    ) -> "BoostedTrees":
        """Fit the ensemble using Newton boosting with logistic loss."""
        margins, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            trees.append(_grow_tree(features, probs - labels, probs * (1 - probs)))
            margins += cls(trees[-1:]).margins(features)
        return cls(trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for tree in self.trees:
            nodes = np.zeros(len(features), np.int64)
            for _ in range(_TREE_DEPTH):
                values = features[rows, np.take(tree["features"], nodes)]
                nodes = 2 * nodes + 1 + (values > np.take(tree["cuts"], nodes))
            total += np.take(tree["leaves"], nodes - len(tree["cuts"]))
        return total

    def margin(self, features: Column) -> Column:
        """Return :meth:`margins` as a column expression.

        The trees are embedded as a single literal to keep the query plan small.
        """
        trees = typed_literal(
            self.trees,
            "array<struct<features array<int>, cuts array<int>, leaves array<double>>>",
        )

        def score_tree(tree: Column, values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (values[tree.features[node]] > tree.cuts[node]).cast("int")
                )

            node = aggregate(sequence(lit(1), lit(_TREE_DEPTH)), lit(0), descend)
            return tree.leaves[node - size(tree.cuts)]

        def sum_tree_scores(values: Column) -> Column:
            return aggregate(
                trees, lit(0.0), lambda acc, tree: acc + score_tree(tree, values)
            )

        return let(features, sum_tree_scores)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map holdout margins to calibrated log odds."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(coefficients @ design)
        hessian = design * probs * (1 - probs) @ design.T + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> dict[str, list]:
    """Grow one tree level by level, using histograms vectorised over nodes, features and values."""
    n_features = features.shape[1]
    n_bins = int(features.max()) + 1
    rows = np.arange(len(features))
    nodes = np.zeros(len(features), np.int64)
    tree = {"features": [], "cuts": []}
    for depth in range(_TREE_DEPTH):
        shape = (2**depth, n_features, n_bins)
        bin_indices = np.ravel_multi_index(
            (nodes[:, None], np.arange(n_features), features), shape
        )
        histograms = [
            np.bincount(
                bin_indices.ravel(), np.repeat(values, n_features), np.prod(shape)
            )
            for values in (gradients, hessians)
        ]
        grad_sum, hess_sum = np.reshape(histograms, (2, *shape)).cumsum(axis=-1)
        gains = grad_sum**2 / (hess_sum + _L2)
        gains += (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + _L2
        )
        split_features, thresholds = np.divmod(
            gains.reshape(2**depth, -1).argmax(axis=1), n_bins
        )
        tree["features"] += split_features.tolist()
        tree["cuts"] += thresholds.tolist()
        nodes = 2 * nodes + (features[rows, split_features[nodes]] > thresholds[nodes])
    grad_sum = np.bincount(nodes, gradients, 2**_TREE_DEPTH)
    hess_sum = np.bincount(nodes, hessians, 2**_TREE_DEPTH)
    return tree | {"leaves": (-_LEARNING_RATE * grad_sum / (hess_sum + _L2)).tolist()}
