"""Fit a single booster with many stages on a large dataset and return it as a standard MLlib model.

Trees are grown over blocks of cells, as in hyperparameter search. Each level aggregates only the smaller child of each
split, whereas MLlib rescans all cells.
"""

import json
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from ridegauge.frames import project, create_dataframe
from ridegauge.functions.literals import named_struct
from ridegauge.ml.joint_boosting import JointBoosting, Tree
from ridegauge.ml.preprocessor import Preprocessor
from ridegauge.ml.trees import BINS, MAX_TREE_DEPTH, row_vectors
from ridegauge.schema import TARGET
from ridegauge.session import run_concurrently, output_folder
from ridegauge.settings import Trees

# Up to this many total tree levels, the overhead of building the blocks roughly cancels out the savings.
MAX_SHORT_LEVELS = 200

_MEMBER_SCHEMA = "treeID int, metadata string, weights double"
# Node fields of a saved MLlib ensemble. Split finding needs no sums of squares, so impurity is unknown and set to 0.
_NODE = {
    "id": "int(node)",
    "prediction": "value",
    "impurity": "0D",
    "impurityStats": "array(n, n * value, n * value * value)",
    "rawCount": "bigint(n)",
    "gain": "IF(child = node, -1D, gain)",
    "leftChild": "IF(child = node, -1, child)",
    "rightChild": "IF(child = node, -1, child + 1)",
    "split": named_struct(
        {
            "featureIndex": "feature",
            "leftCategoriesOrThreshold": "array(threshold)",
            "numCategories": "-1",
        }
    ),
}


def is_long(preprocessor: Preprocessor, trees: Trees) -> bool:
    """Return whether this is a booster on binned features with a large, fixed stage count, such as a tuned model."""
    has_fixed_stages = trees.model_type == "boosting" and trees.tolerance is None
    n_levels = trees.max_iter * (trees.max_depth or MAX_TREE_DEPTH)
    return (
        has_fixed_stages
        and preprocessor.edges is not None
        and n_levels > MAX_SHORT_LEVELS
    )


def fit_long_booster(
    train: DataFrame, preprocessor: Preprocessor, trees: Trees
) -> GBTRegressionModel:
    """Fit a booster equivalent to MLlib's on the cells of ``train``. The preprocessor must be binned."""
    n_features = len(preprocessor.selected)
    ensemble = JointBoosting(
        row_vectors(train, preprocessor, trees), None, n_features, trees.partitions
    ).grown(trees)
    return _to_mllib_model(train.sparkSession, ensemble, trees, n_features)


def _to_mllib_model(
    spark: SparkSession, ensemble: Sequence[Tree], trees: Trees, n_features: int
) -> GBTRegressionModel:
    """Write the trees to the shared folder and load them, as MLlib only accepts prebuilt trees from a saved model."""
    folder = output_folder(spark, None, "booster")

    def build_metadata(name: str, params: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": name,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "timestamp": 0,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    params = {
        "labelCol": TARGET,
        "impurity": "variance",
        "maxDepth": trees.max_depth or MAX_TREE_DEPTH,
        "maxBins": BINS,
    }
    tree_metadata = build_metadata("DecisionTreeRegressionModel", params)
    params |= {"maxIter": trees.max_iter, "stepSize": float(trees.learning_rate)}
    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=n_features, numTrees=len(ensemble)
    )
    tree_rows = [
        {
            "treeID": stage,
            "metadata": tree_metadata,
            "weights": trees.learning_rate if stage else 1.0,
        }
        for stage in range(len(ensemble))
    ]
    nodes_df = spark.createDataFrame(
        pa.concat_tables(
            map(_build_node_table, range(len(ensemble)), ensemble)
        ).combine_chunks()
    )
    run_concurrently(
        spark,
        partial(
            project(nodes_df, "treeID", nodeData=named_struct(_NODE)).write.parquet,
            f"{folder}/data",
        ),
        partial(
            create_dataframe(spark, tree_rows, _MEMBER_SCHEMA).write.parquet,
            f"{folder}/treesMetadata",
        ),
        partial(
            create_dataframe(
                spark, [{"value": model_metadata}], "value string"
            ).write.text,
            f"{folder}/metadata",
        ),
    )
    return GBTRegressionModel.load(folder)


def _build_node_table(stage: int, tree: Tree) -> pa.Table:
    """Build a table with one row per node. Trees after the first predict the gradient, which is twice the residual."""
    _, features, thresholds, left_child = tree.route
    values = tree.values * (2 if stage else 1)
    counts = tree.sizes
    return pa.table(
        {
            "treeID": np.full(len(left_child), stage, np.int32),
            "node": np.arange(len(left_child)),
            "child": left_child,
            "feature": features.astype(np.int32),
            "threshold": thresholds + 0.5,
            "value": values,
            "n": counts,
            "gain": (values[left_child] - values) ** 2
            * counts[left_child]
            / np.maximum(counts - counts[left_child], 1),
        }
    )
