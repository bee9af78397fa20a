"""Streaming dashboard metrics over the prediction log, upserted into ``<out_dir>/table``."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.frames import with_columns, aggregate_by
from ridegauge.functions.bands import demand_class
from ridegauge.functions.literals import quoted
from ridegauge.functions.numbers import is_finite
from ridegauge.operators.requests import BATCH_ENDPOINT
from ridegauge.operators.telemetry import (
    MODEL_VERSION,
    finite_metrics,
    histogram_aggregate,
    histogram_rows,
)
from ridegauge.session import output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.streaming.runner import (
    read_deduplicated_stream,
    upsert_stream,
    aggregate_by_window,
)

MINUTE = 60
MOVING_WINDOW = 5 * MINUTE
HEATMAP_COLUMNS = ("confidence", "temp", "hr")
AVERAGED_COLUMNS = ("prediction", "latency_ms", "confidence")


def stream_inference_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute prediction counts and per-second rates by minute, endpoint, model version and demand class."""
    out_dir = output_folder(spark, out_dir, "stream_inference_counts")
    stream_settings = settings.streams
    columns = ("endpoint", "model_version", "prediction")
    predictions_df = with_columns(
        read_deduplicated_stream(
            spark,
            data_dir,
            "prediction_log",
            stream_settings,
            columns,
            is_finite("prediction"),
        ),
        model_version=MODEL_VERSION,
        output_class=demand_class("prediction"),
    )
    group_keys = ["endpoint", "model_version", "output_class"]
    counts_df = aggregate_by_window(
        predictions_df,
        "logged_at",
        MINUTE,
        keys=group_keys,
        **_build_rate_aggregates(MINUTE),
    )
    return upsert_stream(
        counts_df, ["window_start", *group_keys], out_dir, stream_settings
    )


def stream_histogram_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute cumulative histograms of confidence, temperature and hour over a five-minute sliding window."""
    out_dir = output_folder(spark, out_dir, "stream_histogram_rates")
    stream_settings = settings.streams
    predictions_df = read_deduplicated_stream(
        spark, data_dir, "prediction_log", stream_settings, HEATMAP_COLUMNS
    )
    histograms_df = aggregate_by_window(
        with_columns(predictions_df, **finite_metrics(HEATMAP_COLUMNS)),
        "logged_at",
        MOVING_WINDOW,
        every=MINUTE,
        histograms=histogram_aggregate(HEATMAP_COLUMNS),
    )
    buckets_df = histogram_rows(histograms_df, ["window_start"]).drop("value_sum")
    rates_df = with_columns(buckets_df, per_second=f"n / {MOVING_WINDOW}")
    return upsert_stream(
        rates_df, ["window_start", "metric", "le"], out_dir, stream_settings
    )


def stream_window_averages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute throughput and mean prediction, latency and confidence over a five-minute sliding window."""
    out_dir = output_folder(spark, out_dir, "stream_window_averages")
    stream_settings = settings.streams
    predictions_df = read_deduplicated_stream(
        spark, data_dir, "prediction_log", stream_settings, AVERAGED_COLUMNS
    )
    averages_df = aggregate_by_window(
        with_columns(predictions_df, **finite_metrics(AVERAGED_COLUMNS)),
        "logged_at",
        MOVING_WINDOW,
        every=MINUTE,
        **_build_rate_aggregates(MOVING_WINDOW),
        **{f"avg_{name}": f"avg({name})" for name in AVERAGED_COLUMNS},
    )
    return upsert_stream(averages_df, ["window_start"], out_dir, stream_settings)


def stream_running_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each city's running totals, mean latency and latest prediction (by event time, not arrival time)."""
    out_dir = output_folder(spark, out_dir, "stream_running_stats")
    stream_settings = settings.streams
    columns = ("city_id", "endpoint", *AVERAGED_COLUMNS)
    predictions_df = read_deduplicated_stream(
        spark,
        data_dir,
        "prediction_log",
        stream_settings,
        columns,
        is_finite("prediction"),
    )
    latest_record_expr = (
        "max(struct(logged_at, request_id, record_no, prediction, confidence))"
    )
    city_stats_df = aggregate_by(
        with_columns(predictions_df, **finite_metrics(AVERAGED_COLUMNS)),
        ["city_id"],
        total_predictions="count(*)",
        batch_predictions=f"count_if(endpoint = {quoted(BATCH_ENDPOINT)})",
        latest_at=f"{latest_record_expr}.logged_at",
        latest_prediction=f"{latest_record_expr}.prediction",
        latest_confidence=f"{latest_record_expr}.confidence",
        avg_latency_ms="avg(latency_ms)",
    )
    return upsert_stream(city_stats_df, ["city_id"], out_dir, stream_settings)


def _build_rate_aggregates(window_seconds: int) -> dict[str, str]:
    return {"n": "count(*)", "per_second": f"count(*) / {window_seconds}"}
