"""Model inference: batch scoring of production data and what-if requests."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.frames import with_columns, project
from ridegauge.functions.literals import sql_string_list, quoted
from ridegauge.functions.text import first_matching_label
from ridegauge.ml.model import DemandModel
from ridegauge.ml.store import load_model
from ridegauge.operators.requests import (
    SCENARIO_FIELDS,
    with_validation_results,
    explode_valid_records,
)
from ridegauge.schema import FEATURES, RANGES, TARGET
from ridegauge.session import cached, output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.sinks import write_table
from ridegauge.sources.tables import read_modelling_rows, read_table


def fit_stand_in(spark: SparkSession, data_dir: str, settings: Settings) -> DemandModel:
    """Fit a fallback ensemble on the whole first year, to serve requests when no saved model is given."""
    with cached(
        read_modelling_rows(spark, data_dir, settings).filter("yr = 0")
    ) as first_year:
        return DemandModel.fit(first_year, settings.features, settings.stand_in)


def score_production_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every production hour with a saved model and write ``scored`` for monitoring.

    ``model_dir`` points to a model or a registry. If omitted, each run first fits a model on the train set and saves it.
    """
    out_dir = output_folder(spark, out_dir, "score_production_year")
    rows = read_modelling_rows(spark, data_dir, settings, "city_id").filter(
        "split IN ('train', 'production')"
    )

    def score(model_path: str) -> DataFrame:
        production = project(
            rows.filter("yr = 1"), "instant", "city_id", *FEATURES, target=TARGET
        )
        return write_table(
            load_model(spark, model_path, settings.model_name).predict(production),
            f"{out_dir}/scored",
        )

    if model_dir:
        return score(model_dir)
    with cached(rows):
        model = DemandModel.fit(
            rows.filter("split = 'train'"), settings.features, settings.trees
        )
        model.save(spark, f"{out_dir}/model")
        return score(f"{out_dir}/model")


def scenario_curves(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict demand across all hours or all weather conditions for each valid what-if request.

    ``base_prediction`` is the prediction for the unmodified record. Without a ``model_dir``, a model is fitted first.
    """
    if model_dir:
        model = load_model(spark, model_dir, settings.model_name)
    else:
        model = fit_stand_in(spark, data_dir, settings)
    endpoint_filter = f"endpoint IN ({sql_string_list(SCENARIO_FIELDS)})"
    requests = read_table(spark, data_dir, "predict_requests").filter(endpoint_filter)
    records = explode_valid_records(
        with_validation_results(requests, settings.serving), "request_id", "endpoint"
    ).distinct()

    field_conditions = {
        name: f"endpoint = {quoted(endpoint)}"
        for endpoint, name in SCENARIO_FIELDS.items()
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN sequence{RANGES[name]}"
        for name, condition in field_conditions.items()
    )
    grid = with_columns(
        model.predict(records, "base_prediction"),
        value=f"explode(CASE {when_clauses} END)",
    )
    scenarios = with_columns(
        grid,
        field=first_matching_label(field_conditions),
        is_base=" OR ".join(
            f"{condition} AND value = {name}"
            for name, condition in field_conditions.items()
        ),
        **{
            name: f"IF({condition}, value, {name})"
            for name, condition in field_conditions.items()
        },
    )
    return model.predict(scenarios).select(
        "request_id", "field", "value", "is_base", "prediction", "base_prediction"
    )
