"""Drift detection between the serving prediction log and the training data."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.ml.model import DemandModel
from ridegauge.plans.monitoring import COLUMN_REPORT_SCHEMA, online_drift_check
from ridegauge.plans.training import save_with_reference
from ridegauge.session import cached, output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.tables import read_train_set
from ridegauge.streaming.serving import serve_request_stream


def served_drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a model, serve requests with it, and test each city's latest records for drift from its training data.

    Returns one row per tested column for each city with enough records, joined with the city-level drift result.
    A rerun with the same ``out_dir`` reuses the model, serves only new requests and repeats the drift check. Use
    :func:`online_drift_check` to run only the drift check on an existing prediction log and reference dataset.
    """
    out_dir = output_folder(spark, out_dir, "served_drift_report")
    if not DemandModel.is_saved(spark, f"{out_dir}/model"):
        with cached(read_train_set(spark, data_dir, settings)) as train_df:
            save_with_reference(
                DemandModel.fit(train_df, settings.features, settings.trees),
                train_df,
                out_dir,
            )
    serve_request_stream(spark, data_dir, out_dir, settings, f"{out_dir}/model")
    city_drift_df = online_drift_check(
        spark, out_dir, out_dir, settings, f"{out_dir}/drift_reference"
    )
    column_report_df = spark.read.json(f"{out_dir}/column_report", COLUMN_REPORT_SCHEMA)
    return column_report_df.join(
        city_drift_df.select("city_id", "share_drifted", "dataset_drift"), "city_id"
    )
