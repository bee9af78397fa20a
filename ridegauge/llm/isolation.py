"""An isolation forest (Liu, Ting and Zhou, 2008) for features in the range [0, 1]."""

from typing import NamedTuple

import numpy as np


def average_path_length(n_points: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional random splits needed to isolate one of ``n_points`` points."""
    clamped_n = np.maximum(n_points, 3)
    return np.where(
        n_points > 2,
        2 * (np.log(clamped_n - 1) + np.euler_gamma - (clamped_n - 1) / clamped_n),
        np.maximum(n_points - 1, 0),
    )


class IsolationTree(NamedTuple):
    """A complete binary tree in heap order. Every leaf below a terminal node stores that node's path length."""

    features: np.ndarray
    cuts: np.ndarray
    paths: np.ndarray

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        row_indices = np.arange(len(points))
        for _ in range(len(self.cuts).bit_length() - 1):
            node = 2 * node + (
                points[row_indices, self.features[node]] > self.cuts[node]
            )
        return self.paths[node - len(self.cuts)]


def fit_isolation_tree(
    points: np.ndarray, max_depth: int, rng: np.random.Generator
) -> IsolationTree:
    """Fit a tree by splitting at random until each point is isolated or ``max_depth`` is reached.

    Thresholds are drawn from a node's full bounds rather than the range of its points. Otherwise a feature that is
    constant across inliers would never be split, and extreme values of it would go undetected.
    """
    n_leaves = 1 << max_depth
    n_features = points.shape[1]
    tree = IsolationTree(
        np.zeros(n_leaves, np.int8),
        np.zeros(n_leaves, np.float32),
        np.zeros(n_leaves, np.float32),
    )
    stack = [(1, 0, points, np.zeros(n_features), np.ones(n_features))]
    while stack:
        node, depth, node_points, low, high = stack.pop()
        if depth == max_depth or len(node_points) <= 1:
            first_leaf = (node << (max_depth - depth)) - n_leaves
            tree.paths[first_leaf : first_leaf + (1 << (max_depth - depth))] = (
                depth + average_path_length(len(node_points))
            )
            continue
        feature = tree.features[node] = rng.integers(n_features)
        tree.cuts[node] = rng.uniform(low[feature], high[feature])
        is_above = node_points[:, feature] > tree.cuts[node]
        is_split_feature = np.arange(n_features) == feature
        stack.append(
            (
                2 * node,
                depth + 1,
                node_points[~is_above],
                low,
                np.where(is_split_feature, tree.cuts[node], high),
            )
        )
        stack.append(
            (
                2 * node + 1,
                depth + 1,
                node_points[is_above],
                np.where(is_split_feature, tree.cuts[node], low),
                high,
            )
        )
    return tree


class IsolationForest(NamedTuple):
    trees: list[IsolationTree]
    points_per_tree: int

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1], higher for shorter paths. An empty forest scores every point as 0."""
        if not self.trees:
            return np.zeros(len(points))
        total_path_length = sum(
            tree.path_lengths(points).astype(float) for tree in self.trees
        )
        return 2 ** (
            -total_path_length
            / len(self.trees)
            / average_path_length(self.points_per_tree)
        )


def fit_isolation_forest(
    points: np.ndarray, n_trees: int, points_per_tree: int, seed: int
) -> IsolationForest:
    """Fit each tree on a random subsample of ``points``. The forest is empty if there are fewer than two points."""
    rng = np.random.default_rng(seed)
    sample_size = min(points_per_tree, len(points))
    max_depth = (points_per_tree - 1).bit_length()
    subsamples = (
        rng.choice(points, sample_size, replace=False)
        for _ in range(n_trees if sample_size > 1 else 0)
    )
    return IsolationForest(
        [fit_isolation_tree(subsample, max_depth, rng) for subsample in subsamples],
        sample_size,
    )
