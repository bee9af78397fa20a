"""Service telemetry derived from the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.frames import with_columns, project, aggregate_by
from ridegauge.functions.bands import confidence_band
from ridegauge.functions.literals import double
from ridegauge.functions.numbers import finite_or_null, is_finite
from ridegauge.functions.times import window_start
from ridegauge.operators.telemetry import (
    EDGES,
    MODEL_VERSION,
    finite_metrics,
    histogram_aggregate,
    histogram_rows,
    latest_records,
)
from ridegauge.session import output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.sinks import write_json_lines
from ridegauge.sources.tables import read_with_duplicates, read_deduplicated

# Approximate latency percentiles have a relative rank error of at most 1 / LATENCY_ACCURACY.
LATENCY_ACCURACY = 5000


def request_event_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the prediction log into one event per request and write ``events`` as JSON lines."""
    out_dir = output_folder(spark, out_dir, "request_event_log")
    context_columns = ("endpoint", "model_version", "logged_at")
    metric_columns = ("prediction", "confidence", "latency_ms")
    records = read_deduplicated(
        spark, data_dir, "prediction_log", *context_columns, *metric_columns
    )
    events = aggregate_by(
        with_columns(records, **finite_metrics(metric_columns)),
        ["request_id"],
        **{name: f"min_by({name}, record_no)" for name in context_columns},
        n_records="int(count(*))",
        mean_prediction="round(avg(prediction), 6)",
        min_prediction="min(prediction)",
        max_prediction="max(prediction)",
        mean_confidence="round(avg(confidence), 6)",
        latency_ms="round(sum(latency_ms), 3)",
    )
    return write_json_lines(events, f"{out_dir}/events")


def telemetry_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model version's cumulative histograms of confidence, temperature, hour, prediction
    and latency: ``n`` counts the values at or below the bucket's upper bound ``le``."""
    records = read_deduplicated(
        spark, data_dir, "prediction_log", "model_version", *EDGES
    )
    metrics = with_columns(
        records, model_version=MODEL_VERSION, **finite_metrics(EDGES)
    )
    histograms = aggregate_by(
        metrics, ["model_version"], histograms=histogram_aggregate(EDGES)
    )
    return histogram_rows(histograms, ["model_version"])


def recent_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each city's latest predictions with a confidence band and their p95 latency."""
    output_columns = (
        "request_id",
        "record_no",
        "logged_at",
        "season",
        "mnth",
        "hr",
        "weathersit",
        "prediction",
    )
    input_columns = ("city_id", *output_columns, "confidence", "latency_ms")
    records = read_with_duplicates(
        spark, data_dir, "prediction_log", *input_columns, where=is_finite("prediction")
    )
    recent = latest_records(records, settings.serving.recent)
    latencies = f"collect_list(coalesce({finite_or_null('latency_ms')}, 0D)) OVER (PARTITION BY city_id)"
    return project(
        with_columns(recent, latencies=f"sort_array({latencies})"),
        "city_id",
        "recency",
        *output_columns,
        confidence_band=confidence_band(finite_or_null("confidence")),
        p95_latency_ms="latencies[int(0.95 * (size(latencies) - 1))]",
    )


def latency_objective_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether the approximate p99 latency meets the SLO for each hour and endpoint."""
    columns = ("logged_at", "endpoint", "latency_ms")
    objective_ms = settings.serving.latency_objective_ms
    records = read_deduplicated(
        spark, data_dir, "prediction_log", *columns, where=is_finite("latency_ms")
    )
    percentiles_expr = (
        f"percentile_approx(latency_ms, array(0.5D, 0.95D, 0.99D), {LATENCY_ACCURACY})"
    )
    hourly_stats = aggregate_by(
        with_columns(records, hour_start=window_start("logged_at", 3600)),
        ["hour_start", "endpoint"],
        n="count(*)",
        n_slow=f"count_if(latency_ms >= {double(objective_ms)})",
        p50_ms=f"{percentiles_expr}[0]",
        p95_ms=f"{percentiles_expr}[1]",
        p99_ms=f"{percentiles_expr}[2]",
    )
    return with_columns(hourly_stats, objective_met=f"p99_ms < {double(objective_ms)}")
