"""A tree-structured conditional random field with exact sum-product inference, trained by gradient ascent."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Potentials(NamedTuple):
    """Log-potentials. ``node`` is indexed by (feature, state) and ``edge`` by (parent state, child state)."""

    node: np.ndarray
    edge: np.ndarray


class Forest(NamedTuple):
    """A batch of trees with global node indices. ``levels`` lists the nodes at each depth; a root's parent is -1."""

    features: np.ndarray
    parents: np.ndarray
    levels: list[np.ndarray]


def build_forest(
    features: Sequence[np.ndarray], parents: Sequence[Sequence[int]]
) -> Forest:
    """Combine trees into one forest. Within each tree, parents must precede their children."""
    global_parents, depths = [], []
    for tree in parents:
        offset = len(global_parents)
        for parent in tree:
            global_parents.append(offset + parent if parent >= 0 else -1)
            depths.append(depths[offset + parent] + 1 if parent >= 0 else 0)
    levels = np.split(
        np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
    )
    return Forest(np.vstack(features), np.array(global_parents), levels)


def compute_marginals(
    forest: Forest, potentials: Potentials
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's marginal state probabilities and the expected edge count for each pair of states."""
    transitions = np.exp(potentials.edge)
    log_inside = forest.features @ potentials.node
    inside = np.empty_like(log_inside)
    upward = np.empty_like(log_inside)
    for depth, level in reversed(list(enumerate(forest.levels))):
        inside[level] = np.exp(
            log_inside[level] - log_inside[level].max(axis=1, keepdims=True)
        )
        if depth:
            upward[level] = inside[level] @ transitions.T
            np.add.at(log_inside, forest.parents[level], np.log(upward[level]))

    beliefs = inside / inside.sum(axis=1, keepdims=True)
    expected_pairs = np.zeros_like(transitions)
    for level in forest.levels[1:]:
        downward = beliefs[forest.parents[level]] / upward[level]
        beliefs[level] = (downward @ transitions) * inside[level]
        expected_pairs += (downward.T @ inside[level]) * transitions
    return beliefs, expected_pairs


def fit_potentials(
    forest: Forest,
    states: np.ndarray,
    prior: Potentials,
    prior_weight: float,
    steps: int = 80,
    lr: float = 0.5,
) -> Potentials:
    """Maximise the likelihood of ``states`` under a Gaussian prior with precision ``prior_weight``, using AdaGrad."""
    observed = np.eye(len(prior.edge))[states]
    has_parent = forest.parents >= 0
    observed_pairs = observed[forest.parents[has_parent]].T @ observed[has_parent]
    prior_mean = np.vstack(prior)
    weights = prior_mean.copy()
    squared_grad_sum = np.ones_like(prior_mean)
    for _ in range(steps):
        beliefs, expected_pairs = compute_marginals(
            forest, Potentials(*np.split(weights, [len(prior.node)]))
        )
        gradient = np.vstack(
            [forest.features.T @ (observed - beliefs), observed_pairs - expected_pairs]
        )
        gradient -= prior_weight * (weights - prior_mean)
        squared_grad_sum += gradient**2
        weights += lr * gradient / np.sqrt(squared_grad_sum)
    return Potentials(*np.split(weights, [len(prior.node)]))
