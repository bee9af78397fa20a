"""Means and covariances of the encoded features, used as sufficient statistics for feature scoring,
feature selection and ridge regression.

Spark aggregates any number of rows into moments per cell, a combination of category values (at most
448 for valid codes). One-hot indicators are constant within a cell, so these moments determine the
full covariance matrix, whose size is independent of the data volume. Only deviations from the mean
are multiplied, which avoids precision loss for columns with a large mean and a small variance.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ridegauge.frames import project, aggregate_by
from ridegauge.functions.literals import double
from ridegauge.ml.encoding import indicator_name, numeric_name
from ridegauge.schema import CATEGORICAL, TARGET

# A column that varies by less than this is treated as constant.
CONSTANT_TOLERANCE = 1e-9
# Scores within this relative tolerance are treated as tied.
TIE_TOLERANCE = 1e-9


def cell_moments(
    rows: DataFrame, keys: Sequence[str], numeric_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and cell, computing the row count and the means, minima, maxima and pairwise
    covariances of ``numeric_exprs`` followed by the target. Inputs must not be null."""
    columns = [*numeric_exprs, TARGET]
    pairs = combinations_with_replacement(columns, 2)

    def build_agg_array(function: str) -> str:
        return f"array({', '.join(f'{function}({name})' for name in columns)})"

    return aggregate_by(
        project(
            rows, *keys, *CATEGORICAL, **numeric_exprs, **{TARGET: f"double({TARGET})"}
        ),
        [*keys, *CATEGORICAL],
        n="count(*)",
        means=build_agg_array("avg"),
        lows=build_agg_array("min"),
        highs=build_agg_array("max"),
        covariances=f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)})",
    )


def centred_cell_moments(
    rows: DataFrame, numeric_exprs: Mapping[str, str], means: Mapping[str, float]
) -> DataFrame:
    """Compute :func:`cell_moments` without grouping keys, for inputs whose global ``means`` are known.

    Centred values can be multiplied and summed directly. This needs a third of the aggregation buffer fields that
    covariance aggregates use, few enough for Spark's whole-stage code generation.
    """
    centres = {name: double(means[name]) for name in numeric_exprs} | {TARGET: "0D"}
    deviations = {
        name: f"({sql}) - ({centres[name]})"
        for name, sql in {**numeric_exprs, TARGET: TARGET}.items()
    }

    def mean(expr: str) -> str:
        return f"(sum({expr}) / count(*))"

    def build_agg_array(template: str) -> str:
        return f"array({', '.join(f'{centre} + {template.format(name)}' for name, centre in centres.items())})"

    covariances = (
        (
            f"var_pop({TARGET})"
            if a == TARGET
            else f"{mean(f'{a} * {b}')} - {mean(a)} * {mean(b)}"
        )
        for a, b in combinations_with_replacement(centres, 2)
    )
    return aggregate_by(
        project(rows, *CATEGORICAL, **deviations),
        CATEGORICAL,
        n="count(*)",
        means=build_agg_array(mean("{}")),
        lows=build_agg_array("min({})"),
        highs=build_agg_array("max({})"),
        covariances=f"array({', '.join(covariances)})",
    )


def collect_cells(cells: DataFrame) -> pd.DataFrame:
    """Collect cells to the driver as a pandas DataFrame. The number of groups must be bounded."""
    return pd.DataFrame(cells.collect(), columns=cells.columns)


def rank_features(scores: Mapping[str, float]) -> list[str]:
    """Return feature names by descending score, breaking ties (within rounding error) by name."""
    tier_scores, tier_max = {}, None
    for name in sorted(scores, key=scores.get, reverse=True):
        if tier_max is None or scores[name] < tier_max * (1 - TIE_TOLERANCE):
            tier_max = scores[name]
        tier_scores[name] = tier_max
    return sorted(scores, key=lambda name: (-tier_scores[name], name))


@dataclass(frozen=True)
class LinearFit:
    """A linear model over encoded features in their original, unscaled units."""

    intercept: float
    weights: dict[str, float]


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of the encoded features and the target."""

    n: int
    mean: pd.Series
    covariance: pd.DataFrame

    @classmethod
    def from_cells(
        cls,
        cells: pd.DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> "Moments":
        """Combine rows of :func:`cell_moments`, one-hot encoding the observed values of ``categorical_cols``."""
        cells = cells.sort_values(list(CATEGORICAL))
        counts = cells["n"].to_numpy(float)
        means = np.stack(cells["means"])
        indicators = {
            indicator_name(column, value): cells[column].to_numpy() == value
            for column in categorical_cols
            for value in np.unique(cells[column])
        }
        one_hot = np.column_stack(list(indicators.values())).astype(float)
        n = counts.sum()
        cell_means = np.hstack([one_hot, means])
        mean = counts @ cell_means / n
        between_scatter = ((cell_means - mean).T * counts) @ (cell_means - mean)
        within_scatter = np.zeros((means.shape[1],) * 2)
        within_scatter[np.triu_indices_from(within_scatter)] = counts @ np.stack(
            cells["covariances"]
        )
        within_scatter = np.pad(
            within_scatter + np.triu(within_scatter, 1).T, (one_hot.shape[1], 0)
        )

        ranges = np.stack(cells["highs"]).max(axis=0) - np.stack(cells["lows"]).min(
            axis=0
        )
        is_nonconstant = (
            np.concatenate([np.ptp(one_hot, axis=0), ranges]) >= CONSTANT_TOLERANCE
        )
        covariance = (
            (between_scatter + within_scatter)
            / n
            * np.outer(is_nonconstant, is_nonconstant)
        )
        names = [*indicators, *map(numeric_name, numeric_cols), TARGET]
        return cls(
            int(n), pd.Series(mean, names), pd.DataFrame(covariance, names, names)
        )

    def f_scores(self) -> dict[str, float]:
        """Return each feature's univariate regression F statistic in descending order. Constant features score 0."""
        variance_products = (
            np.diag(self.covariance)[:-1] * self.covariance.at[TARGET, TARGET]
        )
        target_covariances = self.covariance[TARGET].drop(TARGET)
        r_squared = target_covariances**2 / np.where(
            variance_products > 0, variance_products, np.inf
        )
        unexplained = np.maximum(1 - r_squared, np.finfo(float).eps)
        scores = (max(self.n - 2, 0) * r_squared / unexplained).to_dict()
        return {name: scores[name] for name in rank_features(scores)}

    def ridge(self, k: int, alpha: float) -> LinearFit:
        """Fit ridge regression in closed form on the top ``k`` features.

        The penalty applies to the coefficients of standardised numeric features and unscaled
        indicators, but not to the intercept.
        """
        names = list(self.f_scores())[:k]
        gram = self.covariance.loc[names, names].to_numpy()
        is_scaled = np.array([name.startswith(numeric_name("")) for name in names])
        penalty = (
            np.where(is_scaled & (np.diag(gram) > 0), np.diag(gram), 1.0)
            * alpha
            / self.n
        )
        weights = np.linalg.lstsq(
            gram + np.diag(penalty), self.covariance.loc[names, TARGET]
        )[0]
        intercept = self.mean[TARGET] - self.mean[names] @ weights
        return LinearFit(float(intercept), dict(zip(names, weights.tolist())))

    def mean_squared_error(self, fit: LinearFit) -> float:
        """Compute a linear model's mean squared error from the moments, without another pass over the data."""
        coefficients = pd.Series({**fit.weights, TARGET: -1.0}).reindex(
            self.mean.index, fill_value=0.0
        )
        bias = fit.intercept + coefficients @ self.mean
        return float(max(coefficients @ self.covariance @ coefficients, 0.0) + bias**2)
