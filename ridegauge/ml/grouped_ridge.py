"""Fit and apply one preprocessor and ridge model per group, for any number of groups of any size."""

from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ridegauge.frames import with_columns, join_summary
from ridegauge.ml import encoding, moments
from ridegauge.ml.encoding import indicator_name, numeric_inputs, numeric_name
from ridegauge.ml.moments import Moments, cell_moments
from ridegauge.schema import CATEGORICAL, RANGES
from ridegauge.settings import Features


def fit_per_group(
    train: DataFrame, keys: Sequence[str], features: Features, alpha: float
) -> DataFrame:
    """Fit a ridge model per group and return its ``n_train``, ``intercept`` and ``weights``. All rows must be valid.

    Rows are aggregated in the JVM. Python receives only a few hundred aggregated cells per group and solves one
    small linear system for each group.
    """
    numeric_exprs = numeric_inputs(features.cyclic, features.numeric)
    feature_names = list(_encoded_feature_exprs(features.cyclic))
    k = features.k
    categorical = features.categorical

    def fit_group(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        summary = Moments.from_cells(cells, list(numeric_exprs), categorical)
        model = summary.ridge(k, alpha)
        weights = [model.weights.get(name, 0.0) for name in feature_names]
        return pd.DataFrame([(*key, summary.n, model.intercept, weights)])

    # Pickle the solver modules by value so executors do not need this package installed.
    for module in (encoding, moments):
        cloudpickle.register_pickle_by_value(module)
    key_schema = train.select(*keys).schema.toDDL()
    grouped = cell_moments(train, keys, numeric_exprs).groupBy(*keys)
    return grouped.applyInPandas(
        fit_group,
        f"{key_schema}, n_train bigint, intercept double, weights array<double>",
    )


def predict_per_group(
    df: DataFrame, models: DataFrame, keys: Sequence[str], features: Features
) -> DataFrame:
    """Add ``prediction`` and ``n_train`` columns, dropping rows whose group has no model."""
    terms = (
        f"weights[{index}] * {sql}"
        for index, sql in enumerate(_encoded_feature_exprs(features.cyclic).values())
    )
    matched = join_summary(df, models, keys, "inner")
    return with_columns(matched, prediction=" + ".join(["intercept", *terms])).drop(
        "intercept", "weights"
    )


def _encoded_feature_exprs(cyclic: bool) -> dict[str, str]:
    """Return a SQL expression for every encoded feature that valid rows can have, in the order of ``weights``."""
    exprs = {numeric_name(name): sql for name, sql in numeric_inputs(cyclic).items()}
    for column in CATEGORICAL:
        low, high = RANGES[column]
        for value in range(low, high + 1):
            exprs[indicator_name(column, value)] = f"double({column} = {value})"
    return exprs
