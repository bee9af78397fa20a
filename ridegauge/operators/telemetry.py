"""Fixed-bucket cumulative histograms for batch and streaming jobs, and selection of the latest log records."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.frames import with_columns, project, aggregate_by, top_n_per_group
from ridegauge.functions.literals import double, sql_string_list
from ridegauge.functions.numbers import finite_or_null

_TENTHS = tuple(step / 10 for step in range(11))

# Inclusive upper bucket bounds for the service's histograms; each also has a final '+Inf' bucket.
EDGES = {
    "confidence": _TENTHS,
    "temp": _TENTHS,
    "hr": tuple(range(0, 25, 3)),
    "prediction": (0, 25, 50, 100, 200, 400, 800, 1600),
    "latency_ms": (1, 5, 10, 25, 50, 100, 250, 500, 1000),
}

MODEL_VERSION = "coalesce(model_version, 'unknown')"
NEWEST_FIRST = "logged_at DESC, request_id DESC, record_no DESC"


def finite_metrics(metrics: Iterable[str]) -> dict[str, str]:
    """Map each metric column to a SQL expression that replaces non-finite values with null."""
    return {metric: finite_or_null(metric) for metric in metrics}


def histogram_aggregate(metrics: Iterable[str]) -> str:
    """Return a SQL aggregate that builds histograms for all ``metrics``. Values must be finite or null."""
    histograms = []
    for metric in metrics:
        bucket_counts = [
            f"count_if({metric} <= {double(edge)})" for edge in EDGES[metric]
        ]
        histograms.append(
            f"named_struct('metric', '{metric}', 'value_sum', sum({metric}), "
            f"'le', array({sql_string_list([*map(str, EDGES[metric]), '+Inf'])}), "
            f"'n', array({', '.join(bucket_counts)}, count({metric})))"
        )
    return f"array({', '.join(histograms)})"


def histogram_rows(aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``histograms`` into one row per metric and bucket bound ``le``, skipping metrics with no values."""
    metrics_df = aggregated_df.selectExpr(*keys, "inline(histograms)").filter(
        "value_sum IS NOT NULL"
    )
    return metrics_df.selectExpr(
        *keys, "metric", "inline(arrays_zip(le, n))", "value_sum"
    )


def latest_records(log_df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` deduplicated log records per city, ranked from 1 in ``recency``.

    Records are hashed into buckets, so duplicates share a bucket. If ``limit`` buckets have a record at or after some
    timestamp, no earlier record can qualify. This per-city cutoff is broadcast, so older records are never shuffled.
    """
    bucketed_df = with_columns(
        log_df, lot=f"pmod(xxhash64(request_id, record_no), {2 * limit + 1})"
    )
    bucket_max_times = aggregate_by(
        bucketed_df, ["city_id", "lot"], reached="max(logged_at)"
    )
    cutoff_buckets = top_n_per_group(
        bucket_max_times, ["city_id"], "reached DESC", limit, "place"
    ).filter(f"place = {limit}")
    cutoffs = F.broadcast(project(cutoff_buckets, cut_city="city_id", cut_at="reached"))
    recent_df = log_df.join(
        cutoffs, F.expr("city_id = cut_city AND logged_at < cut_at"), "left_anti"
    )
    return top_n_per_group(
        recent_df.distinct(), ["city_id"], NEWEST_FIRST, limit, "recency"
    )
