"""Executor-side operations for :mod:`ridegauge.ml.joint_boosting`. Each task processes one block of cells.

A block is a dictionary of arrays: the cells' ``weights``, their ``bins`` by feature and sets of mean ``residuals``.
Each candidate split is a (feature, highest bin sent left) row; the last candidate sends all cells left.
A tree is encoded as its depth and three per-node arrays: feature, threshold bin and left child. A leaf is its own
left child.
"""

import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache, reduce

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEARNED, WATCHED, HELD_OUT = range(3)
# Features with at most this many distinct value combinations in a block are bundled into one histogram.
MAX_BUNDLE_CARDINALITY = 64
# Number of tree nodes whose sums share one shuffle key.
NODES_PER_KEY = 256
# Down to this depth, applying a bitmask over all cells at every node is faster than looking up each cell's split.
TOP_LEVELS = 8
# Gains within this relative tolerance are treated as tied, and the first candidate is chosen.
TIE_TOLERANCE = 1e-9
# A GC-tracked object count above this means the worker has imported modules; these tasks allocate far fewer.
MAX_TRACKED_OBJECTS = 20_000


def as_block(
    cells: Iterable[tuple], candidates: np.ndarray | None = None
) -> Iterator[dict]:
    """Convert a partition's cells to one block: for training if ``candidates`` is given, otherwise for evaluation."""
    columns = list(zip(*map(tuple, cells)))
    if not columns:
        return
    roles, weights, means, squares = np.array(columns[:4], float)
    bins = np.frombuffer("".join(columns[4]).encode("latin-1"), np.uint8).reshape(
        len(roles), -1
    )
    block = {"bins": bins.T.copy(), "weights": weights, "residuals": [means]}
    if candidates is None:
        roles = roles.astype(np.uint8)
        yield block | {
            "roles": roles,
            "squares": np.bincount(roles, squares, HELD_OUT + 1),
        }
    else:
        yield block | {
            "bundles": list(_iter_feature_bundles(block["bins"], candidates)),
            "n_candidates": len(candidates),
        }


def left_sums(block: dict, questions: dict[int, tuple]) -> Iterator[tuple]:
    """Yield the row count and residual sum left of each candidate split, for requested nodes with cells in this block.

    Each request in ``questions`` holds a residual set index, a tree, the target nodes, their row counts and an optional
    minimum leaf size. If the minimum is given, nodes contained entirely in this block are split locally. Each output
    value holds the remaining nodes, their sums and the local splits.
    """
    _freeze_imports()
    split_mask = _packed_split_masks(block["bins"])
    for request_id, (
        residual_idx,
        tree,
        target_nodes,
        row_counts,
        min_rows,
    ) in questions.items():
        cells, cell_nodes = _route_cells(
            block["bins"], split_mask, tree, _mark_ancestors(tree, target_nodes)
        )
        nodes, sums = _node_sums(
            block, block["residuals"][residual_idx], cells, cell_nodes
        )
        is_local = (
            sums[0, :, -1] == row_counts[np.searchsorted(target_nodes, nodes)]
        ) & (min_rows is not None)
        keys = nodes // NODES_PER_KEY
        for key in np.unique(keys).tolist():
            local = (keys == key) & is_local
            shared = (keys == key) & ~is_local
            splits = (
                [best_splits(nodes[local], sums[:, local], min_rows)]
                if local.any()
                else []
            )
            yield (request_id, key), (nodes[shared], sums[:, shared], splits)


def added(first: tuple, second: tuple) -> tuple:
    """Merge the :func:`left_sums` results of two blocks."""
    if np.array_equal(first[0], second[0]):
        return first[0], first[1] + second[1], first[2] + second[2]
    nodes = np.union1d(first[0], second[0])
    sums = np.zeros((2, len(nodes), first[1].shape[2]))
    for block_nodes, block_sums, _ in (first, second):
        sums[:, np.searchsorted(nodes, block_nodes)] += block_sums
    return nodes, sums, first[2] + second[2]


def best_splits(nodes: np.ndarray, sums: np.ndarray, min_rows: int) -> np.ndarray:
    """Find the highest-gain split for each node.

    Returns one row per node: node id, best candidate (-1 if none has positive gain), mean residual, left and right
    mean residuals, and left and right row counts.
    """
    n_left, left_sum = sums
    n, total = n_left[:, -1:], left_sum[:, -1:]
    is_valid = np.minimum(n_left, n - n_left) >= min_rows
    gains = (
        is_valid
        * (left_sum * n - total * n_left) ** 2
        / np.maximum(n_left * (n - n_left), 1)
    )
    max_gain = gains.max(axis=1, keepdims=True)
    best = (gains >= max_gain * (1 - TIE_TOLERANCE)).argmax(axis=1, keepdims=True)
    n_left, left_sum = np.take_along_axis(sums, best[None], 2)
    means = (
        total / n,
        left_sum / np.maximum(n_left, 1),
        (total - left_sum) / np.maximum(n - n_left, 1),
    )
    return np.hstack(
        [nodes[:, None], np.where(max_gain > 0, best, -1), *means, n_left, n - n_left]
    )


def boosted(block: dict, moves: list[tuple]) -> dict:
    """Apply boosting steps and return the block with one residual set per entry in ``moves``.

    Each entry holds the index of an existing residual set and the (tree, leaf values) steps to apply to it.
    Evaluation blocks also get ``errors``, the sum of squared errors over their rows by step and role.
    """
    _freeze_imports()
    residual_sets = []
    errors = []
    split_mask = _packed_split_masks(block["bins"])
    for residual_idx, steps in moves:
        residuals = block["residuals"][residual_idx]
        for tree, leaf_values in steps:
            residuals = residuals - leaf_values.take(
                _route_cells(block["bins"], split_mask, tree)[1]
            )
            if "roles" in block:
                errors.append(
                    block["squares"]
                    + np.bincount(
                        block["roles"], block["weights"] * residuals**2, HELD_OUT + 1
                    )
                )
        residual_sets.append(residuals)
    return block | {"residuals": residual_sets, "errors": np.array(errors)}


def _freeze_imports() -> None:
    """Exclude imported modules from garbage collection.

    Workers run the collector after every task, and scanning the modules takes longer than these tasks do.
    """
    if len(gc.get_objects()) > MAX_TRACKED_OBJECTS:
        gc.freeze()


def _node_sums(
    block: dict,
    residuals: np.ndarray,
    cells: np.ndarray | slice,
    cell_nodes: np.ndarray,
) -> tuple:
    has_cells = np.zeros(cell_nodes.max(initial=0) + 1, bool)
    has_cells[cell_nodes] = True
    nodes = np.flatnonzero(has_cells)
    offsets = ((np.cumsum(has_cells) - 1) * MAX_BUNDLE_CARDINALITY).take(cell_nodes)
    # Store row counts and residual sums as real and imaginary parts to accumulate both in one pass.
    terms = block["weights"][cells].astype(complex)
    np.multiply(terms.real, residuals[cells], out=terms.imag)
    sums = np.empty((2, len(nodes), block["n_candidates"]))
    flat_indices = np.empty_like(offsets)
    for codes, candidate_ids, goes_left in block["bundles"]:
        histogram = np.zeros((len(nodes), MAX_BUNDLE_CARDINALITY), complex)
        np.add.at(
            histogram.ravel(), np.add(offsets, codes[cells], out=flat_indices), terms
        )
        sums[:, :, candidate_ids] = np.stack(
            [histogram.real, histogram.imag]
        ) @ goes_left.astype(float)
    return nodes, sums


def _packed_split_masks(bins: np.ndarray) -> Callable[[int, int], np.ndarray]:
    """Return a cached function that maps a feature and threshold to a packed bitmask of the cells sent right."""
    return cache(lambda feature, threshold: np.packbits(bins[feature] > threshold))


def _mark_ancestors(tree: tuple, nodes: np.ndarray) -> np.ndarray:
    """Return a mask of the given deepest-level ``nodes`` and their ancestors.

    Assumes that children are numbered in the order of their parents.
    """
    depth, *_, left_children = tree
    internal_nodes = np.flatnonzero(left_children != np.arange(len(left_children)))
    mask = np.arange(len(left_children)) == 0
    for _ in range(depth):
        mask[nodes] = True
        nodes = internal_nodes[(nodes - 1) // 2]
    return mask


def _route_cells(
    bins: np.ndarray,
    split_mask: Callable,
    tree: tuple,
    node_mask: np.ndarray | None = None,
) -> tuple:
    """Return the cells whose paths stay within ``node_mask`` (all cells by default) and the final node of each."""
    (depth, features, thresholds, left_children), n_cells = tree, bins.shape[1]
    empty_mask = np.packbits(np.zeros(n_cells, bool))
    paths = np.zeros(n_cells, np.uint8)
    level = [(0, 0, ~empty_mask)]
    for _ in range(min(depth, TOP_LEVELS)):
        goes_right, next_level = empty_mask.copy(), []
        for node, path, members in level:
            if (left := left_children.item(node)) == node:
                next_level.append((node, 2 * path, members))
            else:
                right_members = members & split_mask(
                    features.item(node), thresholds.item(node)
                )
                goes_right |= right_members
                next_level += [
                    (left, 2 * path, members ^ right_members),
                    (left + 1, 2 * path + 1, right_members),
                ]
        paths += paths + np.unpackbits(goes_right, count=n_cells)
        level = [
            entry for entry in next_level if node_mask is None or node_mask[entry[0]]
        ]
    node_by_path = np.zeros(2**TOP_LEVELS, np.intp)
    cells = slice(None)
    node_by_path[[path for _, path, _ in level]] = [node for node, _, _ in level]
    if depth and node_mask is not None:
        members = reduce(np.bitwise_or, (members for *_, members in level), empty_mask)
        cells = np.flatnonzero(np.unpackbits(members, count=n_cells).view(bool))
    nodes = node_by_path.take(paths[cells])
    if depth > TOP_LEVELS:
        return _traverse_levels(bins, tree, node_mask, np.arange(n_cells)[cells], nodes)
    return cells, nodes


def _traverse_levels(
    bins: np.ndarray,
    tree: tuple,
    node_mask: np.ndarray | None,
    cells: np.ndarray,
    nodes: np.ndarray,
):
    depth, features, thresholds, left_children = tree
    left_children = left_children.astype(np.intp)
    offsets = features.astype(np.intp) * bins.shape[1]
    for remaining in reversed(range(depth - TOP_LEVELS)):
        nodes = left_children.take(nodes) + (
            bins.take(offsets.take(nodes) + cells) > thresholds.take(nodes)
        )
        if node_mask is not None and remaining % 3 == 0:
            active_indices = np.flatnonzero(node_mask.take(nodes))
            cells = cells.take(active_indices)
            nodes = nodes.take(active_indices)
    return cells, nodes


def _iter_feature_bundles(bins: np.ndarray, candidates: np.ndarray) -> Iterator[tuple]:
    """Yield each feature bundle's per-cell joint codes, candidate indices and code-by-candidate "goes left" mask."""
    pending = list(range(len(bins)))
    features, thresholds = candidates.T
    while pending:
        bundle, codes = [], np.zeros(bins.shape[1], np.intp)
        for feature in pending:
            joint_codes = codes * 256 + bins[feature]
            dense_ranks = np.cumsum(np.bincount(joint_codes) > 0)
            if not bundle or dense_ranks[-1] <= MAX_BUNDLE_CARDINALITY:
                bundle, codes = [*bundle, feature], dense_ranks[joint_codes] - 1
        code_bins = np.zeros((MAX_BUNDLE_CARDINALITY, len(bins)), np.uint8)
        candidate_ids = np.flatnonzero(np.isin(features, bundle))
        code_bins[codes] = bins.T
        yield codes.astype(np.uint8), candidate_ids, code_bins[
            :, features[candidate_ids]
        ] <= thresholds[candidate_ids]
        pending = [feature for feature in pending if feature not in bundle]
