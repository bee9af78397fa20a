"""Spark MLlib random forests and gradient-boosted trees, with member predictions for estimating uncertainty."""

import json
import math
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.frames import (
    with_columns,
    with_columns_evaluated_once,
    project,
    aggregate_by,
)
from ridegauge.functions.draws import uniform_draw, is_below
from ridegauge.ml.preprocessor import Preprocessor
from ridegauge.schema import TARGET
from ridegauge.session import cached, checkpoint
from ridegauge.settings import Trees

Ensemble = GBTRegressionModel | RandomForestRegressionModel
ENSEMBLE_TYPES = {"boosting": GBTRegressionModel, "forest": RandomForestRegressionModel}

# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30
# Maximum number of bins per feature when searching for splits (MLlib's default).
BINS = 32
# Smaller datasets have few rows with identical binned features, so aggregating them costs more than it saves.
BINNING_ROW_THRESHOLD = 250_000
# Above this many rows or cells per task, training uses more partitions than configured.
MAX_TASK_ROWS = 125_000
# Fraction of training rows held out for early stopping in boosting.
VALIDATION_FRACTION = Fraction(1, 10)
# Approximate number of boosting stages, plus the last, sampled to estimate prediction confidence.
SAMPLED_STAGES = 24


def require_model_type(model_type: str) -> None:
    """Raise ``ValueError`` unless the model type is 'boosting' or 'forest'."""
    if model_type not in ENSEMBLE_TYPES:
        raise ValueError(
            f"model type must be one of {sorted(ENSEMBLE_TYPES)}, not {model_type!r}"
        )


def ignored_settings(trees: Trees) -> list[str]:
    """Return the settings the estimator does not support: it grows trees level-wise and has no L2 penalty."""
    return [
        "l2_regularization",
        *(["learning_rate"] if trees.model_type == "forest" else []),
        "max_leaf_nodes",
    ]


def get_tree_preprocessor(
    train_df: DataFrame, preprocessor: Preprocessor
) -> Preprocessor:
    """Return the preprocessor for tree training, binned if ``train_df`` exceeds ``BINNING_ROW_THRESHOLD`` rows."""
    return (
        preprocessor.binned(train_df, BINS)
        if preprocessor.n_rows > BINNING_ROW_THRESHOLD
        else preprocessor
    )


def with_feature_vector(df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Add ``features``, the vector of selected encoded features. Binned features use their bin index."""
    encoded_df, input_cols = _with_inputs(df, preprocessor)
    return encoded_df.withColumn(
        "features", array_to_vector(F.array(*input_cols))
    ).drop(*input_cols)


def row_vectors(df: DataFrame, preprocessor: Preprocessor, trees: Trees) -> DataFrame:
    """Return each row's features and target with a ``weight`` of 1, for learners that aggregate cells themselves."""
    is_validation = (
        _is_validation_row(trees) if _uses_early_stopping(trees) else "false"
    )
    return project(
        with_feature_vector(df, preprocessor),
        "features",
        TARGET,
        watched=is_validation,
        weight="1D",
    )


def training_vectors(
    train_df: DataFrame, preprocessor: Preprocessor, trees: Trees
) -> DataFrame:
    """Build and checkpoint the features and target for the rows the preprocessor was fitted on.

    With a binned preprocessor, rows with identical binned features (a cell) are aggregated into one row with their
    mean target and their count as ``weight``. No split can separate them, so under squared error the gains and leaf
    values are unchanged. The cost of each training pass then scales with the number of non-empty cells, not rows.

    MLlib matches rows to residuals and bootstrap weights by position, so a lost partition must be
    recovered in the same order. Sorting by instant or cell also makes training reproducible.
    """
    is_validation = _is_validation_row(trees)
    if preprocessor.edges is None:
        sorted_df = _repartition_and_sort(
            train_df, preprocessor.n_rows, ["instant"], trees
        )
        return checkpoint(
            project(
                with_feature_vector(sorted_df, preprocessor),
                "features",
                TARGET,
                watched=is_validation,
            )
        )
    encoded_df, input_cols = _with_inputs(
        with_columns(
            train_df, watched=is_validation if _uses_early_stopping(trees) else "false"
        ),
        preprocessor,
    )
    with cached(_aggregate_cells(encoded_df, input_cols)) as cells_df:
        sorted_df = _repartition_and_sort(
            cells_df, cells_df.count(), [*input_cols, "watched", TARGET], trees
        )
        features = array_to_vector(F.array(*input_cols)).alias("features")
        return checkpoint(sorted_df.select(features, TARGET, "watched", "weight"))


def fit_ensemble(vectors: DataFrame, trees: Trees) -> Ensemble:
    """Fit an ensemble to :func:`training_vectors` with squared error loss. Forests bootstrap whole cells."""
    require_model_type(trees.model_type)
    use_validation = (
        _uses_early_stopping(trees) and not vectors.filter("watched").isEmpty()
    )
    params = {
        "labelCol": TARGET,
        "maxDepth": trees.max_depth or MAX_TREE_DEPTH,
        "maxBins": BINS,
        "seed": trees.seed,
    }
    params |= _leaf_size_params(vectors, trees.min_samples_leaf)
    if trees.model_type == "forest":
        return RandomForestRegressor(numTrees=trees.max_iter, **params).fit(vectors)
    booster = GBTRegressor(
        maxIter=trees.max_iter, stepSize=trees.learning_rate, **params
    )
    if use_validation:
        booster.setParams(
            validationIndicatorCol="watched", validationTol=trees.tolerance
        )
    return booster.fit(vectors)


def with_member_predictions(
    vectors: DataFrame, ensemble: Ensemble, tree_leaf_values: list[list[float]]
) -> DataFrame:
    """Add ``prediction`` and the ``members`` array, whose spread measures prediction uncertainty.

    ``members`` holds per-tree predictions for a forest, and cumulative predictions at evenly spaced
    stages for boosting. ``tree_leaf_values`` is the output of :func:`leaf_values` for the ensemble.
    """
    leaves_df = ensemble.transform(
        vectors, {ensemble.leafCol: "leaves", ensemble.predictionCol: ""}
    )
    leaf_lookup = F.from_json(
        F.lit(json.dumps(tree_leaf_values)), "array<array<double>>"
    )
    leaf_indices = vector_to_array("leaves").cast("array<int>")
    outputs_df = leaves_df.withColumn(
        "outputs", F.zip_with(leaf_lookup, leaf_indices, lambda tree, leaf: tree[leaf])
    )
    if isinstance(ensemble, RandomForestRegressionModel):
        members_df = with_columns_evaluated_once(outputs_df, members="outputs")
        prediction = f"{_array_sum('members')} / size(members)"
    else:
        stage_ends = [stage + 1 for stage in sampled_stages(ensemble.getNumTrees)]
        increments = ", ".join(
            _array_sum(f"slice(outputs, {start + 1}, {end - start})")
            for start, end in zip([0, *stage_ends], stage_ends)
        )
        members_df = with_columns_evaluated_once(
            with_columns_evaluated_once(outputs_df, gains=f"array({increments})"),
            members=f"transform(gains, (gain, i) -> {_array_sum('slice(gains, 1, i + 1)')})",
        )
        prediction = "element_at(members, -1)"
    return members_df.selectExpr(
        *vectors.columns, "members", f"{prediction} AS prediction"
    )


def sampled_stages(n_stages: int) -> list[int]:
    """Return the zero-based boosting stages whose cumulative predictions are compared."""
    return sorted(
        {*range(0, n_stages, max(n_stages // SAMPLED_STAGES, 1)), n_stages - 1}
    )


def leaf_values(
    spark: SparkSession, ensemble: Ensemble, model_path: str
) -> list[list[float]]:
    """Read each tree's weighted leaf values from the saved node table, in ``leafCol`` index order."""
    leaf_nodes_df = spark.read.parquet(f"{model_path}/data").filter(
        "nodeData.leftChild < 0"
    )
    weights = ensemble.treeWeights
    values = [[] for _ in weights]
    for tree_id, _, prediction in sorted(
        leaf_nodes_df.select("treeID", "nodeData.id", "nodeData.prediction").collect()
    ):
        values[tree_id].append(weights[tree_id] * prediction)
    return values


def _uses_early_stopping(trees: Trees) -> bool:
    return trees.model_type == "boosting" and trees.tolerance is not None


def _is_validation_row(trees: Trees) -> str:
    return is_below(
        uniform_draw("instant", f"{trees.seed}:watched"), VALIDATION_FRACTION
    )


def _with_inputs(
    df: DataFrame, preprocessor: Preprocessor
) -> tuple[DataFrame, list[str]]:
    """Add one column per feature vector entry, and return the DataFrame and the new column names."""
    input_cols = {name: f"_{name}" for name in preprocessor.selected}
    encoded_df = with_columns(
        df,
        **dict(
            zip(input_cols.values(), preprocessor.expressions(preprocessor.selected))
        ),
    )
    if edges := preprocessor.edges:
        value_cols = [input_cols[name] for name in edges]
        bin_cols = {name: f"_{name}_bin" for name in edges}
        splits = [[-math.inf, *bin_edges, math.inf] for bin_edges in edges.values()]
        encoded_df = Bucketizer(
            splitsArray=splits, inputCols=value_cols, outputCols=list(bin_cols.values())
        ).transform(encoded_df)
        encoded_df, input_cols = encoded_df.drop(*value_cols), input_cols | bin_cols
    return encoded_df, list(input_cols.values())


def _aggregate_cells(encoded_df: DataFrame, input_cols: list[str]) -> DataFrame:
    """Compute the target and ``weight`` of each cell.

    A validation cell becomes two half-weight rows, one standard deviation above and below its mean. For any
    prediction they have the same squared error as the original rows, so early stopping is unaffected.
    """
    cells_df = aggregate_by(
        encoded_df,
        [*input_cols, "watched"],
        n="count(*)",
        mean=f"avg({TARGET})",
        std=f"stddev_pop({TARGET})",
    )
    exploded_df = with_columns(
        cells_df, side="explode(IF(watched, array(-1, 1), array(0)))"
    )
    return project(
        exploded_df,
        *input_cols,
        "watched",
        weight="IF(watched, n / 2, n)",
        **{TARGET: "mean + side * std"},
    )


def _repartition_and_sort(
    df: DataFrame, n_rows: int, keys: list[str], trees: Trees
) -> DataFrame:
    n_partitions = max(trees.partitions, math.ceil(n_rows / MAX_TASK_ROWS))
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def _leaf_size_params(vectors: DataFrame, min_rows: int) -> dict:
    """Return estimator params that require ``min_rows`` rows per leaf, weighting each cell by its row count."""
    if "weight" not in vectors.columns:
        return {"minInstancesPerNode": min_rows}
    (n_rows,) = vectors.filter("NOT watched").selectExpr("sum(weight)").first()
    # Subtract half a row so that rounding cannot reject a leaf of exactly the minimum size.
    min_fraction = (min_rows - 0.5) / n_rows
    return {
        "weightCol": "weight",
        **(
            {"minWeightFractionPerNode": min_fraction}
            if min_fraction < 0.5
            else {"maxDepth": 0}
        ),
    }


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, value) -> total + value)"
