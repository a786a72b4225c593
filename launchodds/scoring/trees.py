"""Array-backed decision tree, evaluated one batch of rows at a time inside a Spark task."""

from typing import NamedTuple

import numpy as np

# Number of levels to traverse before dropping rows that have reached a leaf from the active set.
_LEVELS_PER_PASS = 6


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without bounds checking, which would account for half of the runtime."""
    return values.take(indices, mode="clip")


class Tree(NamedTuple):
    """Decision tree rooted at node 0. Values below a split's threshold go to ``left``, all others to ``left + 1``.

    A leaf's ``left`` points to itself and its threshold is NaN, so rows that reach it early stay there. ``cover`` is
    the training weight that reached each node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    depth: int
    value: np.ndarray | None = None
    cover: np.ndarray | None = None

    def is_leaf(self, node: int) -> bool:
        """Return whether the node has no children."""
        return self.left[node] == node

    def descend(
        self, matrix: np.ndarray, nodes: np.ndarray, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the next node for each matrix row, or only for the row indices in ``rows`` if given."""
        offsets = (
            np.arange(0, matrix.size, matrix.shape[1])
            if rows is None
            else rows * matrix.shape[1]
        )
        offsets += _gather(self.feature, nodes)
        return _gather(self.left, nodes) + (
            _gather(matrix.ravel(), offsets) >= _gather(self.threshold, nodes)
        )

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of the matrix."""
        leaves = np.empty(len(matrix), np.intp)
        rows = np.arange(len(matrix))
        nodes = np.zeros(len(matrix), np.intp)
        for level in range(self.depth):
            if level and level % _LEVELS_PER_PASS == 0:
                leaves[rows] = nodes
                active_indices = np.flatnonzero(_gather(self.left, nodes) != nodes)
                rows = _gather(rows, active_indices)
                nodes = _gather(nodes, active_indices)
            nodes = self.descend(matrix, nodes, rows).astype(np.intp, copy=False)
        leaves[rows] = nodes
        return leaves

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return _gather(self.value, self.leaves(matrix))

    def children(self, node: int) -> list[tuple[int, float]]:
        """Return a split's left and right children, each with its fraction of the training weight."""
        child_nodes = [self.left[node], self.left[node] + 1]
        return [
            (child, self.cover[child] / self.cover[child_nodes].sum())
            for child in child_nodes
        ]

    def expected_value(self, node: int = 0) -> float:
        """Return the cover-weighted mean leaf value of the node's subtree."""
        if self.is_leaf(node):
            return float(self.value[node])
        return float(
            sum(
                fraction * self.expected_value(child)
                for child, fraction in self.children(node)
            )
        )

    def add_shapley_values(
        self, feature_values: np.ndarray, shap_values: np.ndarray
    ) -> None:
        """Add the tree's exact Shapley values to ``shap_values`` in place. Both arrays have one row per feature.

        A Shapley value is the integral of the game's partial derivative along the diagonal (Owen, 1972). If each
        feature is present with probability t, a leaf's weight is the product over its path's features of
        t * on_path + (1 - t) * fraction. This is a polynomial, so a few Gauss-Legendre points integrate it exactly.
        A single traversal, vectorized over rows, propagates the products down and the leaf sums back up.
        """
        points, weights = np.polynomial.legendre.leggauss(max(1, (self.depth + 1) // 2))
        t, weights = (points[:, None] + 1) / 2, weights / 2

        def traverse(node: int, product: np.ndarray, path: dict) -> np.ndarray:
            if self.is_leaf(node):
                return product * self.value[node]
            feature = self.feature[node]
            prev_on_path, prev_fraction, prev_factor, prev_slope = path.get(
                feature, (True, 1.0, 1.0, 0.0)
            )
            goes_right = feature_values[feature] >= self.threshold[node]
            other_factors, result = product / prev_factor, 0.0
            for (child, child_fraction), child_mask in zip(
                self.children(node), (~goes_right, goes_right), strict=True
            ):
                on_path = prev_on_path & child_mask
                fraction = prev_fraction * child_fraction
                delta = on_path - fraction
                factor = t * delta + fraction
                slope = delta / factor
                leaf_sum = traverse(
                    child,
                    other_factors * factor,
                    path | {feature: (on_path, fraction, factor, slope)},
                )
                shap_values[feature] += weights @ (leaf_sum * (slope - prev_slope))
                result = result + leaf_sum
            return result

        traverse(0, np.ones_like(t), {})
