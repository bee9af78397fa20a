"""Imputation, scaling, one-hot encoding and feature selection, fitted on one dataset and applied to others."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from ridegauge.errors import InputError
from ridegauge.formats.report_documents import FEATURE_SCORES_FILE, FEATURE_RANKING_KEY
from ridegauge.frames import with_columns, project, create_dataframe, union_by_name
from ridegauge.functions.literals import double, sql_string_list
from ridegauge.functions.numbers import finite_or_null
from ridegauge.ml.encoding import indicator_name, numeric_inputs, numeric_name
from ridegauge.ml.moments import (
    CONSTANT_TOLERANCE,
    Moments,
    centred_cell_moments,
    collect_cells,
)
from ridegauge.operators.distributions import count_values, describe, equal_weight_bins
from ridegauge.schema import CATEGORICAL, PREPROCESSOR_FILE
from ridegauge.session import checkpoint
from ridegauge.settings import Features
from ridegauge.sources.files import read_document, write_document

# SQL expression for the fill value of each imputation strategy.
NUMERIC_FILLS = {"median": "median", "mean": "mean_value", "most_frequent": "top_value"}
CATEGORICAL_FILLS = {"median": "double(floor(median))", "most_frequent": "top_value"}


def column_statistics(rows: DataFrame, features: Features) -> DataFrame:
    """Compute preprocessing statistics for each input column from rows that may have missing values.

    Numeric columns are imputed (by default with the exact median), then centred and divided by their
    population standard deviation. Categorical columns are imputed (by default with the most frequent value).
    Category codes must be valid or null, which bounds the category lists. A column with no values has null statistics.
    """
    num_fill = NUMERIC_FILLS.get(features.numeric_fill)
    cat_fill = CATEGORICAL_FILLS.get(features.categorical_fill)
    if not (num_fill and cat_fill):
        raise ValueError(
            f"numeric_fill may be {sorted(NUMERIC_FILLS)}, categorical_fill {sorted(CATEGORICAL_FILLS)}"
        )
    inputs = {
        **numeric_inputs(features.cyclic, features.numeric),
        **{name: name for name in features.categorical},
    }
    is_categorical = f"column_name IN ({sql_string_list(features.categorical)})"
    zero_counts = [{"column_name": name, "weight": 0} for name in inputs]
    padding_df = create_dataframe(
        rows.sparkSession, zero_counts, "column_name string, weight bigint"
    )
    stats_df = describe(
        union_by_name(_materialize_value_counts(rows, inputs), padding_df),
        ["column_name"],
        {"median": 0.5},
        seen=f"collect_list(IF({is_categorical}, int(value), NULL))",
    )
    total = "nullif(n + n_missing, 0)"
    fill_offset = f"({num_fill} - mean_value)"
    stddev = (
        f"sqrt((squares + pow({fill_offset}, 2) * n * n_missing / {total}) / {total})"
    )
    return project(
        stats_df,
        "column_name",
        "n_missing",
        fill_value=f"IF({is_categorical}, {cat_fill}, {num_fill})",
        mean_value=f"IF({is_categorical}, NULL, mean_value + {fill_offset} * n_missing / {total})",
        scale=f"IF({is_categorical}, NULL, IF({stddev} < {double(CONSTANT_TOLERANCE)}, 1D, {stddev}))",
        categories=f"IF({is_categorical} AND n > 0, sort_array(array_union(seen, array(int({cat_fill})))), NULL)",
    )


def _materialize_value_counts(rows: DataFrame, inputs: dict[str, str]) -> DataFrame:
    """Checkpoint the inputs' value counts. Quantiles read them twice, which would otherwise scan ``rows`` twice."""
    return checkpoint(count_values(rows, [], inputs))


@dataclass(frozen=True)
class Preprocessor:
    """A fitted preprocessor whose few dozen parameters are applied as a single projection.

    ``columns`` maps each column name to its :func:`column_statistics` row. ``scores`` holds the F score of
    every encoded feature over the ``n_rows`` training rows, in descending order. After :meth:`binned`, ``edges``
    holds the bin edges that tree models use for each numeric feature.
    """

    cyclic: bool
    k: int
    columns: dict[str, dict]
    scores: dict[str, float] = field(default_factory=dict)
    n_rows: int = 0
    edges: dict[str, list[float]] | None = None

    @classmethod
    def fit_encoding(cls, train: DataFrame, features: Features) -> "Preprocessor":
        """Fit imputation, scaling and category encoding, without ranking the features."""
        statistics = column_statistics(train, features).collect()
        if any(row.fill_value is None for row in statistics):
            raise InputError(
                "cannot fit the preprocessor: a feature has no training values"
            )
        columns = {row.column_name: row.asDict() for row in sorted(statistics)}
        return cls(features.cyclic, features.k, columns)

    @classmethod
    def fit(cls, train: DataFrame, features: Features) -> "Preprocessor":
        """Fit the encoding and rank the encoded features against the target, in two passes over ``train``."""
        preprocessor = cls.fit_encoding(train, features)
        return preprocessor.ranked_by(preprocessor.moments(train))

    def moments(self, rows: DataFrame) -> Moments:
        """Compute the means and covariances of the imputed, unscaled features and the target."""
        exprs = self._filled_numeric()
        imputed_df = with_columns(
            rows, **{name: self._filled_code(name) for name in self._codes()}
        )
        cells = centred_cell_moments(
            imputed_df,
            exprs,
            {name: self.columns[name]["mean_value"] for name in exprs},
        )
        return Moments.from_cells(collect_cells(cells), list(exprs), self._codes())

    def ranked_by(self, moments: Moments) -> "Preprocessor":
        """Return a copy with feature scores computed from the training moments."""
        return replace(self, scores=moments.f_scores(), n_rows=moments.n)

    def binned(self, train: DataFrame, bins: int) -> "Preprocessor":
        """Return a copy with the selected numeric features binned at exact quantiles, in one pass over ``train``."""
        numeric_cols = [name for name in self.selected if name not in self.indicators()]
        edges = {}
        if numeric_cols:
            counts_df = _materialize_value_counts(
                train, dict(zip(numeric_cols, self.expressions(numeric_cols)))
            )
            for lower_bin, upper_bin in pairwise(
                sorted(equal_weight_bins(counts_df, ["column_name"], bins).collect())
            ):
                if lower_bin.column_name == upper_bin.column_name:
                    edges.setdefault(lower_bin.column_name, set()).add(
                        (lower_bin.high + upper_bin.low) / 2
                    )
        return replace(
            self,
            edges={name: sorted(column_edges) for name, column_edges in edges.items()},
        )

    @property
    def selected(self) -> list[str]:
        """The top ``k`` encoded features, by descending score."""
        return list(self.scores)[: self.k]

    def ranking(self) -> list[dict]:
        """Return each ``feature`` with its ``f_score``, by descending score."""
        return [
            {"feature": name, "f_score": score} for name, score in self.scores.items()
        ]

    def scaled_numeric(self) -> dict[str, str]:
        """Return the SQL expression for each imputed and standardised numeric input."""
        return {
            name: f"({sql} - {double(self.columns[name]['mean_value'])})"
            f" / {double(self.columns[name]['scale'])}"
            for name, sql in self._filled_numeric().items()
        }

    def indicators(self) -> dict[str, str]:
        """Return the SQL condition for each one-hot indicator. Categories unseen during fitting match none."""
        return {
            indicator_name(name, value): f"{self._filled_code(name)} = {value}"
            for name in self._codes()
            for value in self.columns[name]["categories"]
        }

    def expressions(self, names: Sequence[str], scaled: bool = True) -> list[str]:
        """Return SQL expressions for the named encoded features, each evaluating to a non-null double."""
        numeric_exprs = self.scaled_numeric() if scaled else self._filled_numeric()
        feature_exprs = {numeric_name(name): sql for name, sql in numeric_exprs.items()}
        feature_exprs |= {
            name: f"double({condition})"
            for name, condition in self.indicators().items()
        }
        return [feature_exprs[name] for name in names]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add one column per selected feature."""
        return with_columns(
            rows, **dict(zip(self.selected, self.expressions(self.selected)))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the preprocessor, along with the ranked feature scores in the format used by monitoring."""
        scores = {"k_selected": len(self.selected), FEATURE_RANKING_KEY: self.ranking()}
        write_document(spark, f"{folder}/{FEATURE_SCORES_FILE}", scores)
        write_document(spark, f"{folder}/{PREPROCESSOR_FILE}", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preprocessor":
        """Load a preprocessor written by :meth:`save`."""
        return cls(**read_document(spark, f"{folder}/{PREPROCESSOR_FILE}"))

    def _filled_numeric(self) -> dict[str, str]:
        return {
            name: f"coalesce({finite_or_null(sql)}, {double(self.columns[name]['fill_value'])})"
            for name, sql in numeric_inputs(self.cyclic).items()
            if name in self.columns
        }

    def _codes(self) -> list[str]:
        return [name for name in CATEGORICAL if name in self.columns]

    def _filled_code(self, name: str) -> str:
        return f"coalesce({name}, {int(self.columns[name]['fill_value'])})"
