"""Streaming model serving for prediction requests."""

import logging
import time
from dataclasses import replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ridegauge.errors import InputError
from ridegauge.frames import (
    with_columns,
    with_columns_evaluated_once,
    project,
    aggregate_by,
)
from ridegauge.functions.bands import demand_class
from ridegauge.functions.literals import double, sql_string_list, quoted
from ridegauge.ml.model import DemandModel
from ridegauge.ml.store import (
    load_model,
    load_production_model,
    saved_once,
    seed_registry,
)
from ridegauge.operators.registry import PRODUCTION
from ridegauge.operators.requests import (
    PREDICT_ENDPOINTS,
    with_validation_results,
    feature_hash,
    explode_valid_records,
)
from ridegauge.plans.scoring import fit_stand_in
from ridegauge.schema import FEATURES
from ridegauge.session import cached, output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.files import write_document
from ridegauge.sources.tables import table_path
from ridegauge.streaming.runner import read_deduplicated_stream, run_stream
from ridegauge.streaming.tables import AppendTable, JsonLinesTable

log = logging.getLogger(__name__)


def serve_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the records of each valid request with the saved model, exactly once.

    Predictions are appended with their timestamp, features, model version, latency and feature hash to a
    ``prediction_log`` table that the monitoring jobs can read, and one JSON line per request is written to ``events``.
    Invalid requests go to ``quarantine`` with their validation verdict; one invalid record rejects the whole request.

    ``model_dir`` points to a saved model or a model registry. If omitted, the first run trains and saves a small
    forest as a fallback model.
    """
    out_dir = output_folder(spark, out_dir, "serve_request_stream")
    model = load_model(
        spark,
        model_dir or _get_or_train_fallback_model(spark, data_dir, out_dir, settings),
        settings.model_name,
    )
    predictions_df, _ = _run_serving_stream(spark, data_dir, out_dir, settings, model)
    output_columns = (
        "request_id",
        "record_no",
        "received_at",
        *FEATURES,
        "prediction",
        "confidence",
        "output_class",
    )
    return predictions_df.select(*output_columns)


def serve_from_registry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    registry_dir: str | None = None,
    model_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Serve requests like :func:`serve_request_stream` using a registry's Production version, and return the events.

    If that version cannot be loaded, the job falls back to the local model in ``model_dir`` and records the reason in
    ``serving.json``; with ``strict`` it fails instead. If ``model_dir`` is omitted, a small forest is trained on
    demand. If ``registry_dir`` is omitted, the local model is registered as the first Production version of a
    registry in ``out_dir``.
    """
    out_dir = output_folder(spark, out_dir, "serve_from_registry")

    def resolve_local_model_dir() -> str:
        return model_dir or _get_or_train_fallback_model(
            spark, data_dir, out_dir, settings
        )

    if registry_dir is None:
        registry_dir = f"{out_dir}/registry"
        seed_registry(
            spark,
            registry_dir,
            settings.model_name,
            resolve_local_model_dir(),
            metrics={},
        )
    try:
        model, fallback_reason = (
            load_production_model(spark, registry_dir, settings.model_name),
            None,
        )
        version = f"{PRODUCTION}:v{model.version}"
    except (InputError, ValueError, PySparkException, Py4JJavaError) as error:
        fallback_reason = str(error).partition("\n")[0]
        if strict:
            raise InputError(
                f"the Production version cannot be loaded: {fallback_reason}"
            ) from error
        log.warning("serving the local model: %s", fallback_reason)
        model, version = DemandModel.load(spark, resolve_local_model_dir()), "local"
    write_document(
        spark,
        f"{out_dir}/serving.json",
        {"model_version": version, "fallback_reason": fallback_reason},
    )
    _, events_df = _run_serving_stream(
        spark, data_dir, out_dir, settings, replace(model, version=version)
    )
    return events_df.drop("logged_at")


def _get_or_train_fallback_model(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings
) -> str:
    return saved_once(
        spark, f"{out_dir}/model", partial(fit_stand_in, spark, data_dir, settings)
    )


def _run_serving_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: Settings,
    model: DemandModel,
) -> tuple[DataFrame, DataFrame]:
    """Run the serving stream and return the prediction log and the request events.

    Per-record latency is the micro-batch's scoring time divided by its record count.
    """
    validated_df = with_validation_results(
        read_deduplicated_stream(spark, data_dir, "predict_requests", settings.streams),
        settings.serving,
    )
    prediction_log_df = with_columns(
        _score_records(validated_df, model), latency_ms="0D"
    )
    predictions_table = AppendTable(
        table_path(out_dir, "prediction_log"), prediction_log_df.schema
    )
    events_table = JsonLinesTable(
        f"{out_dir}/events", _build_request_events(prediction_log_df).schema
    )
    quarantine_table = AppendTable(
        f"{out_dir}/quarantine", validated_df.drop("records").schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(_score_records(batch_df, model)) as scored_df:
            quarantine_table.write(batch_df.filter("verdict != 'ok'"), batch_id)
            start_time = time.perf_counter()
            n_records = scored_df.count()
            batch_log_df = with_columns(
                scored_df,
                latency_ms=double(
                    1000 * (time.perf_counter() - start_time) / max(n_records, 1)
                ),
            )
            predictions_table.write(batch_log_df, batch_id)
            events_table.write(_build_request_events(batch_log_df), batch_id)

    run_stream(validated_df, process_batch, out_dir, settings.streams)
    return predictions_table.read(spark), events_table.read(spark)


def _score_records(validated_df: DataFrame, model: DemandModel) -> DataFrame:
    predict_requests_df = validated_df.filter(
        f"endpoint IN ({sql_string_list(PREDICT_ENDPOINTS)})"
    )
    hashed_df = with_columns_evaluated_once(
        predict_requests_df, feature_hash=feature_hash("records")
    )
    records_df = explode_valid_records(
        hashed_df, "request_id", "city_id", "received_at", "endpoint", "feature_hash"
    )
    return project(
        model.predict_with_confidence(records_df),
        *records_df.columns,
        "prediction",
        "confidence",
        output_class=demand_class("prediction"),
        model_version=quoted(model.version),
        logged_at="received_at",
        arrived_at="current_timestamp()",
    )


def _build_request_events(prediction_log_df: DataFrame) -> DataFrame:
    metadata_columns = ("model_version", "feature_hash", "logged_at")
    aggregates = {
        "prediction": "round(avg(prediction), 6)",
        "confidence": "round(avg(confidence), 6)",
        "latency_ms": "round(sum(latency_ms), 3)",
    }
    requests_df = aggregate_by(
        prediction_log_df,
        ["request_id", "endpoint", *metadata_columns],
        n_records="int(count(*))",
        **aggregates,
    )
    return requests_df.select(
        "request_id", "endpoint", "n_records", *metadata_columns, *aggregates
    )
