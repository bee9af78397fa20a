"""Jobs that fit and apply the feature preprocessor."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.frames import project, create_dataframe
from ridegauge.functions.numbers import in_range_or_null
from ridegauge.ml.preprocessor import Preprocessor, column_statistics
from ridegauge.operators.cleaning import drop_exact_duplicates
from ridegauge.schema import FEATURES
from ridegauge.session import cached, output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.tables import (
    read_clean_rentals,
    read_deduplicated,
    read_table,
    read_train_set,
)


def featurize_train_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the preprocessor on the training set only, save it, and rank the encoded features.

    The ``preprocessor`` folder can be read with ``Preprocessor.load``. It also contains
    ``feature_scores.json``, which monitoring uses to weight drifted features.
    """
    out_dir = output_folder(spark, out_dir, "featurize_train_split")
    with cached(read_train_set(spark, data_dir, settings)) as train_df:
        preprocessor = Preprocessor.fit(train_df, settings.features)
    preprocessor.save(spark, f"{out_dir}/preprocessor")
    ranking = [
        {**entry, "score_rank": rank, "selected": rank <= preprocessor.k}
        for rank, entry in enumerate(preprocessor.ranking(), start=1)
    ]
    return create_dataframe(
        spark,
        ranking,
        "feature string, f_score double, score_rank int, selected boolean",
    )


def fit_preprocessor_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute imputation values, scaling statistics and categories from the raw first-year data.
    Out-of-range values are treated as missing, and the rest of the row is still used.
    """
    raw_df = read_table(spark, data_dir, "hourly_rentals").filter("yr = 0")
    cleaned_df = drop_exact_duplicates(
        raw_df, **{name: in_range_or_null(name) for name in FEATURES}
    )
    return column_statistics(cleaned_df, settings.features)


def transform_logged_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Transform each prediction log record with an encoding fitted on the clean first-year data.

    Missing values are imputed. ``indicators`` lists the active one-hot features; unseen categories activate none.
    """
    first_year_df = read_clean_rentals(spark, data_dir, "yr", *FEATURES).filter(
        "yr = 0"
    )
    encoding = Preprocessor.fit_encoding(first_year_df, settings.features)
    indicator_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in encoding.indicators().items()
    )
    return project(
        read_deduplicated(spark, data_dir, "prediction_log", *FEATURES),
        "request_id",
        "record_no",
        **encoding.scaled_numeric(),
        indicators=f"array_compact(array({indicator_exprs}))",
    )
