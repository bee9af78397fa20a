"""Evaluate multiple gradient boosting configurations in shared passes over the data.

MLlib runs one Spark job per level, per tree, per fit. Here a single job grows one level for all fits, regardless of
their depths: each task sums the residuals of its cells (groups of rows with identical bins), and the combined sums
determine the splits. Tree growth and early stopping follow MLlib's rules, so the errors match those of
:func:`ridegauge.ml.trees.fit_ensemble`.
"""

import math
from collections.abc import Iterable, Sequence
from contextlib import closing
from functools import partial
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from ridegauge.errors import InputError
from ridegauge.frames import with_columns, project, union_by_name, aggregate_by
from ridegauge.ml import blocks
from ridegauge.ml.blocks import HELD_OUT, LEARNED, WATCHED
from ridegauge.ml.trees import BINS, MAX_TREE_DEPTH, MAX_TASK_ROWS
from ridegauge.schema import TARGET
from ridegauge.session import cached, shared_folder
from ridegauge.settings import Trees
from ridegauge.sources.files import discard_checkpoint

# Maximum number of partial sums (one per node and block) to reduce on the driver; above this, use a shuffle.
MAX_COLLECTED_SUMS = 8192
# Stages between residual checkpoints in the shared folder. Bounds recomputation after an executor is lost.
CHECKPOINT_STAGES = 20
# Maximum split nodes per level whose sums a tree retains. Splits for wider levels are computed in the tasks.
MAX_KEPT_FORKS = 128
# Evaluate once a fit has grown this many levels since the last evaluation. Stages past an early stop are discarded.
MAX_UNEVALUATED_LEVELS = 24


class JointBoosting:
    """Train boosters jointly on binned, weighted ``train`` vectors and evaluate them on ``held_out`` vectors.

    The vectors are aggregated into cells and stored in at least ``partitions`` blocks. Without held-out vectors,
    :meth:`curves` is unavailable but :meth:`grown` can still fit trees.
    """

    def __init__(
        self,
        train: DataFrame,
        held_out: DataFrame | None,
        n_features: int,
        partitions: int,
    ):
        shared_folder(train.sparkSession)
        names = [f"bin_{i}" for i in range(n_features)]
        with cached(_aggregate_cells(train, held_out, names)) as cells:
            max_bins_sql = f"array({', '.join(f'max({name})' for name in names)})"
            stats_df = aggregate_by(
                cells,
                ["role"],
                n_cells="count(*)",
                n_rows="sum(weight)",
                highest=max_bins_sql,
            )
            role_stats = {row.role: row for row in stats_df.collect()}
            if LEARNED not in role_stats or (
                held_out is not None and HELD_OUT not in role_stats
            ):
                raise InputError(
                    "too few rows: a fold has none to learn from or none to hold out"
                )
            splits = [
                (i, bin_id)
                for i, max_bin in enumerate(role_stats[LEARNED].highest)
                for bin_id in range(max_bin)
            ]
            self._candidates = np.array([*splits, (0, BINS)], np.uint8)
            self._n_rows = {role: row.n_rows for role, row in role_stats.items()}

            # Range partitioning co-locates similar cells, so a small node spans few blocks. Range boundaries are
            # sampled, though, so a final model uses hash partitioning to stay exactly reproducible.
            n_tasks = max(
                partitions, math.ceil(role_stats.pop(LEARNED).n_cells / MAX_TASK_ROWS)
            )
            train_cells = cells.filter(f"role = {LEARNED}")
            repartition = (
                train_cells.repartition
                if held_out is None
                else train_cells.repartitionByRange
            )
            self._learned = _build_block_rdd(
                repartition(n_tasks, *names), names, self._candidates
            )
            n_tasks = math.ceil(
                sum(row.n_cells for row in role_stats.values()) / MAX_TASK_ROWS
            )
            eval_cells = cells.filter(f"role != {LEARNED}")
            self._judged = (
                _build_block_rdd(eval_cells.repartition(n_tasks, *names), names)
                if n_tasks
                else None
            )
        self._curves = {}

    def curves(self, settings: tuple[Trees, ...]) -> dict[Trees, list[float]]:
        """Return the held-out mean squared error per stage for each of ``settings``. Results are cached."""
        if settings not in self._curves:
            fits = [_Fit(trees, self._n_rows) for trees in settings]
            with closing(_Residuals(self._learned, fits)) as train, closing(
                _Residuals(self._judged, fits)
            ) as val:
                self._boost(fits, train, val)
            self._curves[settings] = {fit.trees: fit.curve for fit in fits}
        return self._curves[settings]

    def grown(self, trees: Trees) -> list["Tree"]:
        """Fit a single booster for all ``max_iter`` stages and return its trees."""
        fit, fitted_trees = _Fit(trees, self._n_rows), []
        with closing(_Residuals(self._learned, [fit])) as residuals:
            while fit.is_going:
                while fit.tree.is_growing:
                    self._grow_level(residuals, [fit])
                fitted_trees.append(fit.tree)
                residuals.advance({fit: [fit.end_stage()]})
        return fitted_trees

    def _boost(
        self,
        fits: list["_Fit"],
        train_residuals: "_Residuals",
        val_residuals: "_Residuals",
    ) -> None:
        pending_updates = {fit: [] for fit in fits}
        while fits:
            # A round ends when the shallowest fits finish their trees. Deeper trees continue in the next round.
            min_depth = min(fit.tree.max_depth for fit in fits)
            while any(
                fit.tree.is_growing for fit in fits if fit.tree.max_depth == min_depth
            ):
                self._grow_level(
                    train_residuals, [fit for fit in fits if fit.tree.is_growing]
                )
            updates = {
                fit: [] if fit.tree.is_growing else [fit.end_stage()] for fit in fits
            }
            pending_updates = {fit: pending_updates[fit] + updates[fit] for fit in fits}
            pending_levels = max(
                sum(max(route[0], 1) for route, _ in steps)
                for steps in pending_updates.values()
            )
            if pending_levels >= MAX_UNEVALUATED_LEVELS or not all(
                fit.is_going for fit in fits
            ):
                val_residuals.advance(pending_updates)
                for fit, errors in val_residuals.errors().items():
                    fit.judge(errors)
                fits = [fit for fit in fits if fit.is_going]
                pending_updates = {fit: [] for fit in fits}
            train_residuals.advance({fit: updates[fit] for fit in fits})

    def _grow_level(self, residuals: "_Residuals", fits: Sequence["_Fit"]) -> None:
        """Grow each fit's tree by one level, computing sums only once for fits with identical residuals and trees."""
        queries = [(residuals.states[fit], *fit.tree.question()) for fit in fits]
        query_ids = _first_occurrence_indices(
            (state, *route, nodes, min_rows or 0)
            for state, route, nodes, _, min_rows in queries
        )
        min_rows_by_query = {i: queries[i][-1] for i in query_ids}
        best_splits = blocks.best_splits

        def finalize_splits(item: tuple) -> tuple:
            key, (nodes, sums, splits) = item
            min_rows = min_rows_by_query[key[0]]
            return (
                item
                if min_rows is None
                else (key, (nodes, None, [*splits, best_splits(nodes, sums, min_rows)]))
            )

        sums_rdd = residuals.blocks.flatMap(
            partial(blocks.left_sums, questions={i: queries[i] for i in query_ids})
        )
        if (
            residuals.n_blocks * sum(fits[i].tree.n_shared for i in set(query_ids))
            <= MAX_COLLECTED_SUMS
        ):
            results = dict(
                map(finalize_splits, sums_rdd.reduceByKeyLocally(blocks.added).items())
            )
        else:
            results_rdd = sums_rdd.reduceByKey(blocks.added, residuals.n_blocks).map(
                finalize_splits
            )
            results = results_rdd.collectAsMap()
            results_rdd.cleanShuffleDependencies()
        for fit, query_id in zip(fits, query_ids):
            fit.tree.grow(
                [results[key] for key in sorted(results) if key[0] == query_id],
                self._candidates,
            )


class Tree:
    """A regression tree grown level by level, with its routing arrays and each node's mean residual and row count.

    Narrow levels use histogram subtraction: the tree retains the sums of the latest split nodes, queries only each
    smaller child and derives its sibling by subtraction. From the first wide level on, it queries the best splits of
    all splittable nodes instead.
    """

    def __init__(self, trees: Trees, n_rows: float):
        self.max_depth = trees.max_depth or MAX_TREE_DEPTH
        self._min_rows = max(trees.min_samples_leaf, 1)
        self.route = (
            0,
            np.zeros(1, np.uint8),
            np.full(1, BINS, np.uint8),
            np.zeros(1, np.int32),
        )
        self.values = np.zeros(1)
        self.sizes = np.array([n_rows], float)
        self._asked = np.zeros(1, int)
        self._fork_sums = None
        self._is_wide = False
        # Upper bound on the number of queried nodes that span multiple blocks.
        self.n_shared = 1

    @property
    def is_growing(self) -> bool:
        """Whether any node may still be split."""
        return len(self._asked) > 0 and self.route[0] < self.max_depth

    def question(self) -> tuple:
        """Return the :func:`ridegauge.ml.blocks.left_sums` query for the next level."""
        return (
            self.route,
            self._asked,
            self.sizes[self._asked],
            self._min_rows if self._is_wide else None,
        )

    def grow(self, results: Sequence[tuple], candidates: np.ndarray) -> None:
        """Add a level from query results that are aggregated across all blocks and ordered by node."""
        nodes, sums, splits = zip(*results)
        nodes = np.concatenate(nodes)
        if self._is_wide:
            splits = np.vstack([part for parts in splits for part in parts])
        else:
            sums = np.concatenate(sums, axis=1)
            if self._fork_sums is not None:
                siblings = np.where(nodes % 2, nodes + 1, nodes - 1)
                nodes = np.append(nodes, siblings)
                sums = np.concatenate([sums, self._fork_sums - sums], axis=1)
            splits = blocks.best_splits(nodes, sums, self._min_rows)
        self.values[splits[:, 0].astype(int)] = splits[:, 2]
        node_order = splits[:, 0].argsort()
        split_indices = node_order[splits[node_order, 1] >= 0]
        children = self._fork(splits[split_indices], candidates)
        is_splittable = self.sizes[children] >= 2 * self._min_rows
        can_grow = is_splittable.any(axis=1)
        self._is_wide = self._is_wide or can_grow.sum() > MAX_KEPT_FORKS
        if self._is_wide or self.route[0] == self.max_depth:
            self._asked, self._fork_sums = children[is_splittable], None
        else:
            smaller_children = children[:, 0] + self.sizes[children].argmin(axis=1)
            self._asked, self._fork_sums = (
                smaller_children[can_grow],
                sums[:, split_indices[can_grow]],
            )
        self.n_shared = min(len(self._asked), 2 * len(nodes))

    def _fork(self, splits: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        (depth, *arrays), (nodes, candidate_indices) = self.route, splits[
            :, :2
        ].T.astype(int)
        children = len(self.values) + np.arange(2 * len(nodes))
        features, thresholds, left_child = (
            np.append(array, np.zeros(len(children), array.dtype)) for array in arrays
        )
        features[nodes], thresholds[nodes] = candidates[candidate_indices].T
        left_child[nodes], left_child[children], thresholds[children] = (
            children[::2],
            children,
            BINS,
        )
        self.route = (depth + 1, features, thresholds, left_child)
        self.values, self.sizes = np.append(self.values, splits[:, 3:5]), np.append(
            self.sizes, splits[:, 5:]
        )
        return children.reshape(-1, 2)


class _Fit:
    """Training state of one booster: its current tree and the held-out errors of its accepted stages."""

    def __init__(self, trees: Trees, n_rows: dict[int, float]):
        self.trees = trees
        self.tree = Tree(trees, n_rows[LEARNED])
        self.curve = []
        self.is_going = True
        self._n_rows = n_rows
        self._stages = 0
        self._loss = math.inf

    def end_stage(self) -> tuple:
        """Start the next tree and return the residual update for the finished one."""
        # The first tree has weight 1. Later trees fit the gradient, which is twice the residual.
        update = (
            self.tree.route,
            (2 * self.trees.learning_rate if self._stages else 1) * self.tree.values,
        )
        self.tree, self._stages = (
            Tree(self.trees, self._n_rows[LEARNED]),
            self._stages + 1,
        )
        self.is_going = self._stages < self.trees.max_iter
        return update

    def judge(self, errors: np.ndarray) -> None:
        """Record each stage's held-out MSE from its squared errors by role, stopping early if the gain is too small."""
        for errors_by_role in errors.tolist():
            if self.trees.tolerance is not None and WATCHED in self._n_rows:
                loss = errors_by_role[WATCHED] / self._n_rows[WATCHED]
                if (
                    loss >= self._loss
                    or self._loss - loss < self.trees.tolerance * max(loss, 0.01)
                ):
                    self.is_going = False
                    return
                self._loss = loss
            self.curve.append(errors_by_role[HELD_OUT] / self._n_rows[HELD_OUT])


class _Residuals:
    """Residual blocks updated at each stage, retaining only the caches and checkpoints needed to recompute the latest.

    ``states`` maps each fit to the index of its residuals within a block. Fits with identical updates share an index.
    """

    def __init__(self, start: RDD, fits: Sequence[_Fit]):
        self.blocks = start
        self.n_blocks = start.getNumPartitions()
        self.states = dict.fromkeys(fits, 0)
        self._stages = 0
        self._n_steps = []
        self._cached = []
        self._saved = []

    def advance(self, updates: dict[_Fit, list[tuple]]) -> None:
        """Apply the given fits' updates and drop all other fits. The current blocks must already be materialised."""
        self._release(keep=1)
        transitions = [(self.states[fit], steps) for fit, steps in updates.items()]
        transition_ids = _first_occurrence_indices(
            (state, *(part for route, deltas in steps for part in (*route, deltas)))
            for state, steps in transitions
        )
        unique_ids = sorted(set(transition_ids))
        self.states = {
            fit: unique_ids.index(i) for fit, i in zip(updates, transition_ids)
        }
        self._n_steps = [len(transitions[i][1]) for i in unique_ids]
        update_block = partial(
            blocks.boosted, moves=[transitions[i] for i in unique_ids]
        )
        # Serialised storage is compressed and would have to be decompressed for every level.
        self.blocks = self.blocks.map(update_block).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._cached.append(self.blocks)
        self._stages += 1
        if self._stages % CHECKPOINT_STAGES == 0:
            self.blocks.checkpoint()
            self._saved.append(self.blocks)

    def errors(self) -> dict[_Fit, np.ndarray]:
        """Return each fit's squared errors by role after each update in the last :meth:`advance` call."""
        errors_by_state = np.split(
            self.blocks.map(itemgetter("errors")).reduce(np.add),
            np.cumsum(self._n_steps),
        )
        return {fit: errors_by_state[state] for fit, state in self.states.items()}

    def close(self) -> None:
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._saved) > keep:
            discard_checkpoint(self._saved.pop(0))


def _first_occurrence_indices(items: Iterable[tuple]) -> list[int]:
    """Return the index of the first occurrence of each tuple of numbers and arrays."""
    keys = [tuple(np.asarray(part).tobytes() for part in item) for item in items]
    return [keys.index(key) for key in keys]


def _aggregate_cells(
    train: DataFrame, held_out: DataFrame | None, names: Sequence[str]
) -> DataFrame:
    """Group by role and feature bins, computing each cell's row count, mean target and sum of squared deviations."""
    df = with_columns(train, role=f"IF(watched, {WATCHED}, {LEARNED})")
    if held_out is not None:
        df = union_by_name(df, with_columns(held_out, role=str(HELD_OUT)))
    df = df.withColumn("features", vector_to_array("features"))
    binned_df = project(
        df,
        "role",
        "weight",
        TARGET,
        **{name: f"int(features[{i}])" for i, name in enumerate(names)},
    )
    sums = {
        "weight": "sum(weight)",
        "total": f"sum(weight * {TARGET})",
        "power": f"sum(weight * {TARGET} * {TARGET})",
    }
    cells = aggregate_by(binned_df, ["role", *names], **sums)
    return cells.selectExpr(
        "role",
        "weight",
        "total / weight AS mean",
        "power - total * mean AS squares",
        *names,
    )


def _build_block_rdd(
    cells: DataFrame, names: Sequence[str], candidates: np.ndarray | None = None
) -> RDD:
    """Build and checkpoint one block per partition. A cell's bins are sent to Python as a string, one character each."""
    bins_sql = f"concat({', '.join(f'char({name})' for name in names)})"
    packed_df = project(
        cells, "role", "weight", "mean", "squares", bins=bins_sql
    ).sortWithinPartitions("bins", "role")
    block_rdd = packed_df.rdd.mapPartitions(
        partial(blocks.as_block, candidates=candidates)
    ).cache()
    block_rdd.checkpoint()
    block_rdd.count()
    return block_rdd.unpersist()
