"""A demand model: a preprocessor and a regressor that are fitted, saved and loaded together."""

from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridegauge.errors import InputError
from ridegauge.frames import with_columns, with_columns_evaluated_once
from ridegauge.functions.literals import double
from ridegauge.ml.long_boosting import fit_long_booster, is_long
from ridegauge.ml.moments import LinearFit
from ridegauge.ml.preprocessor import Preprocessor
from ridegauge.ml.trees import (
    ENSEMBLE_TYPES,
    Ensemble,
    fit_ensemble,
    get_tree_preprocessor,
    leaf_values,
    require_model_type,
    training_vectors,
    with_feature_vector,
    with_member_predictions,
)
from ridegauge.schema import MODEL_FILE
from ridegauge.session import output_folder
from ridegauge.settings import Features, Trees
from ridegauge.sources.files import exists, read_document, write_document


@dataclass(frozen=True)
class DemandModel:
    """Predicts hourly rentals from raw features. Cache the training data, as fitting scans it several times."""

    model_type: str
    preprocessor: Preprocessor
    regressor: Ensemble | LinearFit
    version: str = "local"
    loaded_from: str | None = None

    @classmethod
    def fit_trees(
        cls, train: DataFrame, preprocessor: Preprocessor, trees: Trees
    ) -> "DemandModel":
        """Fit an ensemble on the rows that ``preprocessor`` was fitted on."""
        preprocessor = get_tree_preprocessor(train, preprocessor)
        if is_long(preprocessor, trees):
            return cls(
                trees.model_type,
                preprocessor,
                fit_long_booster(train, preprocessor, trees),
            )
        vectors_df = training_vectors(train, preprocessor, trees)
        return cls(trees.model_type, preprocessor, fit_ensemble(vectors_df, trees))

    @classmethod
    def fit(cls, train: DataFrame, features: Features, trees: Trees) -> "DemandModel":
        """Fit a preprocessor and an ensemble."""
        require_model_type(trees.model_type)
        return cls.fit_trees(train, Preprocessor.fit(train, features), trees)

    @classmethod
    def fit_ridge(
        cls, train: DataFrame, features: Features, alpha: float
    ) -> "DemandModel":
        """Fit a preprocessor and the ridge baseline, which needs no additional pass over the data."""
        preprocessor = Preprocessor.fit_encoding(train, features)
        moments = preprocessor.moments(train)
        return cls(
            "ridge", preprocessor.ranked_by(moments), moments.ridge(features.k, alpha)
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the unclipped prediction as ``output_col``."""
        if isinstance(self.regressor, LinearFit):
            weights = self.regressor.weights
            feature_exprs = self.preprocessor.expressions(list(weights), scaled=False)
            terms = [
                f"{double(weight)} * {sql}"
                for weight, sql in zip(weights.values(), feature_exprs)
            ]
            return with_columns(
                df,
                **{output_col: " + ".join([double(self.regressor.intercept), *terms])},
            )
        vectors_df = with_feature_vector(df, self.preprocessor)
        return self.regressor.transform(
            vectors_df, {self.regressor.predictionCol: output_col}
        ).drop("features")

    def predict_with_confidence(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, per-member predictions (``members``), their ``spread`` and a ``confidence`` score.

        Confidence is 1 when all ensemble members agree (a linear model has a single member) and
        approaches 0 as their standard deviation grows relative to the magnitude of the prediction.
        """
        if isinstance(self.regressor, LinearFit):
            scored_df = with_columns(self.predict(df), members="array(prediction)")
        else:
            vectors_df = with_feature_vector(df, self.preprocessor)
            scored_df = with_member_predictions(
                vectors_df, self.regressor, self._leaves
            ).drop("features")
        # As a regular column, the mean would be recomputed for each member.
        mean_df = with_columns_evaluated_once(scored_df, centre=_member_mean("member"))
        spread_df = with_columns(
            mean_df, spread=f"sqrt({_member_mean('pow(member - centre, 2)')})"
        )
        return with_columns(
            spread_df, confidence="1 / (1 + spread / (abs(prediction) + 1e-9D))"
        ).drop("centre")

    @cached_property
    def _leaves(self) -> list[list[float]]:
        """Leaf values per tree. MLlib only exposes them on disk, so an unsaved model is written to the shared folder."""
        spark = SparkSession.active()
        folder = output_folder(spark, self.loaded_from, "model")
        if not self.loaded_from:
            self.regressor.save(f"{folder}/ensemble")
        return leaf_values(spark, self.regressor, f"{folder}/ensemble")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model. Metadata is written last, so a partially written model cannot be loaded."""
        self.preprocessor.save(spark, f"{folder}/preprocessor")
        metadata = {"model_type": self.model_type, "version": self.version}
        if isinstance(self.regressor, LinearFit):
            metadata["fit"] = asdict(self.regressor)
        else:
            self.regressor.write().overwrite().save(f"{folder}/ensemble")
        write_document(spark, f"{folder}/{MODEL_FILE}", metadata)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a complete saved model."""
        return exists(spark, f"{folder}/{MODEL_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DemandModel":
        """Load a model written by :meth:`save`."""
        if not cls.is_saved(spark, folder):
            raise InputError(f"no saved model in {folder}")
        metadata = read_document(spark, f"{folder}/{MODEL_FILE}")
        model_type = metadata["model_type"]
        if model_type in ENSEMBLE_TYPES:
            regressor = ENSEMBLE_TYPES[model_type].load(f"{folder}/ensemble")
        else:
            regressor = LinearFit(**metadata["fit"])
        preprocessor = Preprocessor.load(spark, f"{folder}/preprocessor")
        return cls(model_type, preprocessor, regressor, metadata["version"], folder)


def _member_mean(expr: str) -> str:
    return f"aggregate(members, 0D, (total, member) -> total + {expr}) / size(members)"
