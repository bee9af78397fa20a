"""Analysis of the Prometheus metrics scraped from the serving instances."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from ridegauge.formats.metrics_pages import (
    METRIC_NAME_EXPR,
    explode_scrape_lines,
    parse_sample_labels,
    parse_samples,
    with_labels,
)
from ridegauge.frames import (
    with_columns,
    cross_join_values,
    project,
    union_by_name,
    aggregate_by,
    top_n_per_group,
)
from ridegauge.functions.literals import double
from ridegauge.functions.times import window_start
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.tables import read_deduplicated, read_table

# Metric categories that a well-instrumented instance should expose.
THEMES = ("latency", "confidence", "model", "inference", "drift", "prediction")
MAX_NAMES_SHOWN = 6

INFERENCE_COUNTER = "rental_inference_total"
INFERENCE_LABELS = ("endpoint", "model_version", "output_class")

LATENCY_HISTOGRAM = "rental_prediction_latency_seconds"
# Bucket upper bounds in seconds, exactly as they appear in the scraped ``le`` label.
LATENCY_EDGES = (
    "0.001",
    "0.005",
    "0.01",
    "0.025",
    "0.05",
    "0.1",
    "0.25",
    "0.5",
    "1.0",
    "+Inf",
)
LATENCY_WINDOW_MINUTES = 5

_IS_COUNTER_RESET = "value < before"
_COUNTER_INCREASE = f"IF({_IS_COUNTER_RESET}, value, value - before)"


def parse_scrape_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scrape into samples, skipping comments and malformed or truncated lines."""
    return project(
        parse_samples(
            read_deduplicated(
                spark, data_dir, "metric_scrapes", "body", where="body IS NOT NULL"
            )
        ),
        "instance",
        "scraped_at",
        "line_no",
        "metric",
        labels=f"sort_array({parse_sample_labels()})",
        value="value",
    )


def metric_theme_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each instance and theme, report the scraped metric names that contain the theme."""
    scrapes = read_table(spark, data_dir, "metric_scrapes")
    keys = ["instance", "theme"]
    metric_names = project(
        explode_scrape_lines(scrapes).filter("contains(line, ' ')"),
        "instance",
        name=METRIC_NAME_EXPR,
    )
    matches = cross_join_values(metric_names.distinct(), "theme", THEMES).filter(
        "contains(lower(name), theme)"
    )
    return aggregate_by(
        union_by_name(
            cross_join_values(scrapes.select("instance").distinct(), "theme", THEMES),
            matches,
            project(
                top_n_per_group(matches, keys, "name", MAX_NAMES_SHOWN, "place"),
                *keys,
                shown="name",
            ),
        ),
        keys,
        found="count(name) > 0",
        n_names="int(count(name))",
        first_names="array_join(sort_array(collect_list(shown)), ', ')",
    )


def scrape_inference_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the instances' inference counters into rates by minute, endpoint and demand class.

    A decrease means the counter reset to zero, so its new value is the increase. Deltas are computed
    within each minute first, so the window over a whole series sorts only one row per minute.
    """
    counters = parse_samples(
        read_table(spark, data_dir, "metric_scrapes"), [INFERENCE_COUNTER]
    )
    labelled = with_labels(counters.filter("value IS NOT NULL"), INFERENCE_LABELS)
    series_keys = ["instance", *INFERENCE_LABELS]
    partition_clause = f"PARTITION BY {', '.join(series_keys)}"
    samples = with_columns(
        aggregate_by(
            labelled, [*series_keys, "scraped_at"], value="max_by(value, line_no)"
        ),
        minute_start=window_start("scraped_at", 60),
    )
    per_minute = aggregate_by(
        with_columns(
            samples,
            before=f"lag(value) OVER ({partition_clause}, minute_start ORDER BY scraped_at)",
        ),
        [*series_keys, "minute_start"],
        value="min_by(value, scraped_at)",
        closing="max_by(value, scraped_at)",
        inner_increase=f"sum({_COUNTER_INCREASE})",
        inner_restarts=f"count_if({_IS_COUNTER_RESET})",
    )
    lagged = with_columns(
        per_minute,
        before=f"lag(closing) OVER ({partition_clause} ORDER BY minute_start)",
    )
    increase = f"sum(coalesce(inner_increase, 0) + coalesce({_COUNTER_INCREASE}, 0))"
    return aggregate_by(
        lagged.filter("before IS NOT NULL OR inner_increase IS NOT NULL"),
        ["minute_start", "endpoint", "output_class"],
        increase=increase,
        per_second=f"{increase} / 60",
        n_restarts=f"sum(inner_restarts) + count_if({_IS_COUNTER_RESET})",
    )


def scrape_latency_objective(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each instance's latency percentiles from its scraped histogram, and check p99 against the SLO.

    Five-minute windows slide every minute. Scrapes missing the sum or any bucket are ignored, and a decrease marks
    a counter reset. Percentiles are interpolated within their bucket and capped at the largest finite bound.
    """
    deltas = _histogram_deltas(read_table(spark, data_dir, "metric_scrapes"))
    minute_epoch = "unix_seconds(minute_start)"
    window_starts = f"explode(sequence({minute_epoch} - {60 * (LATENCY_WINDOW_MINUTES - 1)}, {minute_epoch}, 60))"
    bucket_sums = ", ".join(f"sum(added[{i}])" for i in range(len(LATENCY_EDGES)))
    windows = aggregate_by(
        with_columns(deltas, start=window_starts),
        ["instance", "start"],
        buckets=f"array({bucket_sums})",
        n=f"sum(added[{len(LATENCY_EDGES) - 1}])",
        seconds="sum(element_at(added, -1))",
    )
    latency_stats = project(
        windows.filter("n > 0"),
        "instance",
        window_start="timestamp_seconds(start)",
        n="n",
        mean_ms="1000 * seconds / n",
        **{
            f"p{percentile}_ms": f"1000 * {_bucket_percentile(percentile)}"
            for percentile in (50, 95, 99)
        },
    )
    return with_columns(
        latency_stats,
        objective_met=f"round(p99_ms, 6) < {double(settings.serving.latency_objective_ms)}",
    )


def _histogram_deltas(scrapes: DataFrame) -> DataFrame:
    """Compute ``added`` for each complete scrape: the increase in each bucket, followed by the increase in the sum.

    Scrapes are sorted within each minute, so the window over an instance's history sorts only one row per minute.
    """
    samples = parse_samples(
        scrapes, [f"{LATENCY_HISTOGRAM}_{suffix}" for suffix in ("bucket", "sum")]
    ).filter("value IS NOT NULL")
    series_filters = [
        *(f"endswith(metric, '_bucket') AND le = '{edge}'" for edge in LATENCY_EDGES),
        "endswith(metric, '_sum')",
    ]
    last_values = ", ".join(
        f"max_by(value, line_no) FILTER (WHERE {condition})"
        for condition in series_filters
    )
    snapshots = aggregate_by(
        with_labels(samples, ["le"]),
        ["instance", "scraped_at"],
        now=f"array({last_values})",
    )
    complete = with_columns(
        snapshots.filter("forall(now, n -> n IS NOT NULL)"),
        minute_start=window_start("scraped_at", 60),
    )
    per_minute = aggregate_by(
        complete,
        ["instance", "minute_start"],
        pages="sort_array(collect_list((scraped_at, now))).now",
    )
    lagged = with_columns(
        per_minute,
        opening="lag(element_at(pages, -1)) OVER (PARTITION BY instance ORDER BY minute_start)",
    )
    pairs_expr = "inline(transform(pages, (now, i) -> named_struct('now', now, 'before', IF(i = 0, opening, pages[i - 1]))))"
    deltas = with_columns(
        lagged.selectExpr("instance", "minute_start", pairs_expr),
        rise="zip_with(now, before, (a, b) -> a - b)",
    )
    return with_columns(
        deltas.filter("before IS NOT NULL"), added="IF(array_min(rise) < 0, now, rise)"
    )


def _bucket_percentile(percentile: int) -> str:
    """Build SQL for a percentile in seconds from cumulative ``buckets`` of ``n`` values. Integer counts compare exactly."""
    edges = [0.0, *map(float, LATENCY_EDGES[:-1])]
    counts = ["0D", *(f"buckets[{i}]" for i in range(len(edges) - 1))]
    when_clauses = (
        f"WHEN 100 * {count} >= {percentile} * n "
        f"THEN {double(low)} + {double(high - low)} * ({percentile} * n / 100 - {prev_count}) / ({count} - {prev_count})"
        for (low, high), (prev_count, count) in zip(pairwise(edges), pairwise(counts))
    )
    return f"CASE {' '.join(when_clauses)} ELSE {double(edges[-1])} END"
