"""Brute-force reference implementations of the metrics and models, written directly from their definitions."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Return the fraction of positive-negative pairs that are ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def f1(labels: Sequence[int], predicted: Sequence[int]) -> float:
    """Return the F1 score of the positive class."""
    labels = np.asarray(labels)
    predicted = np.asarray(predicted)
    return float(
        2 * (labels & predicted).sum() / max(labels.sum() + predicted.sum(), 1)
    )


def fit_balanced_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the intercept and L2-regularized coefficients (strength 1) by Newton's method, with balanced class weights."""
    design = np.column_stack([np.ones(len(labels)), features])
    weights = len(labels) / 2 / np.bincount(labels)[labels]
    coefs = np.zeros(design.shape[1])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (weights * probs * (1 - probs)) @ design + penalty
        coefs -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + penalty @ coefs
        )
    return coefs


def shapley_values(
    nodes: Sequence[Mapping], values: Mapping[str, float]
) -> tuple[dict[str, float], float]:
    """Return each feature's exact Shapley value over all coalitions, and the base value (the empty coalition's)."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    roots = set(nodes_by_id) - {
        node[side] for node in nodes for side in ("left_id", "right_id")
    }

    def expected_value(node_id: int, coalition: frozenset) -> float:
        node = nodes_by_id[node_id]
        if node["feature"] is None:
            return node["leaf_value"]
        children = [node["left_id"], node["right_id"]]
        if node["feature"] in coalition:
            return expected_value(
                children[values[node["feature"]] >= node["threshold"]], coalition
            )
        return (
            sum(
                nodes_by_id[child]["cover"] * expected_value(child, coalition)
                for child in children
            )
            / node["cover"]
        )

    coalitions = [
        frozenset(subset)
        for size in range(len(values) + 1)
        for subset in combinations(values, size)
    ]
    payoffs = {
        coalition: sum(expected_value(root, coalition) for root in roots)
        for coalition in coalitions
    }
    contributions = {
        feature: sum(
            (payoffs[coalition | {feature}] - payoffs[coalition])
            / len(values)
            / math.comb(len(values) - 1, len(coalition))
            for coalition in coalitions
            if feature not in coalition
        )
        for feature in values
    }
    return contributions, payoffs[frozenset()]


def boosted_margins(features: np.ndarray, labels: np.ndarray, params) -> np.ndarray:
    """Return the training margins of class-balanced gradient boosting with exact greedy splits and leaf-wise growth."""
    weights = np.where(labels, (labels == 0).sum() / labels.sum(), 1.0)
    margins = np.zeros(len(labels))
    for _ in range(params.n_estimators):
        probs = 1 / (1 + np.exp(-margins))
        margins += _fit_predict_tree(
            features, weights * (probs - labels), weights * probs * (1 - probs), params
        )
    return margins


def _fit_predict_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, params
) -> np.ndarray:
    def l1_gradient(mask: np.ndarray) -> float:
        return np.sign(gradients[mask].sum()) * max(
            abs(gradients[mask].sum()) - params.l1_penalty, 0
        )

    def newton_step(mask: np.ndarray) -> float:
        return l1_gradient(mask) / (hessians[mask].sum() + params.l2_penalty)

    def make_leaf(mask: np.ndarray, depth: int) -> dict:
        best = {
            "rows": mask,
            "depth": depth,
            "gain": params.min_split_gain,
            "parts": None,
        }
        for column in features.T if depth < params.max_depth else []:
            for threshold in np.unique(column[mask])[1:]:
                children = mask & (column < threshold), mask & (column >= threshold)
                gain = sum(
                    l1_gradient(child) * newton_step(child) for child in children
                ) - l1_gradient(mask) * newton_step(mask)
                if (
                    gain > best["gain"]
                    and min(hessians[child].sum() for child in children)
                    >= params.min_child_weight
                ):
                    best |= {"gain": gain, "parts": children}
        return best

    leaves = [make_leaf(np.ones(len(features), bool), 0)]
    while len(leaves) < (params.max_leaves or math.inf) and leaves[-1]["parts"]:
        parent = leaves.pop()
        leaves += [make_leaf(child, parent["depth"] + 1) for child in parent["parts"]]
        leaves.sort(key=lambda leaf: leaf["gain"])
    return sum(
        -params.learning_rate * newton_step(leaf["rows"]) * leaf["rows"]
        for leaf in leaves
    )


def random_forest(
    features: np.ndarray, labels: np.ndarray, is_training: np.ndarray, num_trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the test scores and feature importances of a class-balanced random forest, grown node by node."""
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    sample_weights = (
        is_training * (is_training.sum() / 2 / np.bincount(labels[is_training]))[labels]
    )
    votes = np.zeros(len(labels))
    importances = np.zeros((num_trees, num_features))

    def build_subtree(tree_id: int, weights: np.ndarray, rows: np.ndarray) -> None:
        def gini_impurity(subset: np.ndarray) -> float:
            positive_weight = weights[subset] @ labels[subset]
            total_weight = weights[subset].sum()
            return 2 * positive_weight * (total_weight - positive_weight) / total_weight

        in_bag, splits = rows[weights[rows] > 0], []
        for num_tried, feature in enumerate(
            rng.permutation(num_features) if np.ptp(labels[in_bag]) else [], start=1
        ):
            for threshold in np.unique(features[in_bag, feature])[:-1]:
                goes_left = features[rows, feature] <= threshold
                splits.append(
                    (
                        gini_impurity(rows[goes_left])
                        + gini_impurity(rows[~goes_left]),
                        feature,
                        threshold,
                    )
                )
            if splits and num_tried >= math.isqrt(num_features):
                break
        if not splits:
            votes[rows] += np.average(labels[rows], weights=weights[rows])
            return
        child_impurity, feature, threshold = min(splits)
        importances[tree_id, feature] += gini_impurity(rows) - child_impurity
        build_subtree(tree_id, weights, rows[features[rows, feature] <= threshold])
        build_subtree(tree_id, weights, rows[features[rows, feature] > threshold])

    for tree_id in range(num_trees):
        build_subtree(
            tree_id,
            sample_weights * rng.poisson(size=len(labels)),
            np.arange(len(labels)),
        )
    return votes[~is_training] / num_trees, (
        importances / importances.sum(axis=1, keepdims=True)
    ).mean(axis=0)
