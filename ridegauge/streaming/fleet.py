"""Streaming jobs that monitor the serving fleet from scraped metrics pages."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.formats.metrics_pages import parse_samples, with_labels
from ridegauge.frames import join_summary, aggregate_by
from ridegauge.session import output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.tables import stream_table
from ridegauge.streaming.runner import (
    read_deduplicated_stream,
    upsert_stream,
    aggregate_by_window,
)

# The 0/1 gauges: dataset drift, whether the model came from the registry, and drift per feature.
FLAG_GAUGES = (
    "data_drift_flag",
    "rental_model_registry_load_satisfied",
    "rental_feature_drift_psi",
)


def stream_latest_gauges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track each instance's latest drift and registry flags, along with the fleet-wide maximum.

    Failed scrapes and NaNs do not overwrite the previous value. Duplicate and late scrapes do not
    affect which value is latest, so the state needs only one row per gauge.
    """
    out_dir = output_folder(spark, out_dir, "stream_latest_gauges")
    stream_settings = settings.streams
    scrapes_df = stream_table(
        spark, data_dir, "metric_scrapes", stream_settings.files_per_batch
    )
    flags_df = with_labels(
        parse_samples(scrapes_df, FLAG_GAUGES).filter("value IS NOT NULL"), ["feature"]
    )
    gauge_keys = ["metric", "feature"]
    latest_expr = "max(struct(scraped_at, line_no, value))"
    updates_df = aggregate_by(
        flags_df,
        ["instance", *gauge_keys],
        value=f"{latest_expr}.value",
        scraped_at=f"{latest_expr}.scraped_at",
    )
    gauges_df = upsert_stream(
        updates_df, ["instance", *gauge_keys], out_dir, stream_settings
    )
    fleet_max_df = aggregate_by(gauges_df, gauge_keys, fleet_max="max(value)")
    return join_summary(gauges_df, fleet_max_df, gauge_keys).select(
        *gauges_df.columns, "fleet_max"
    )


def stream_target_uptime(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track, per minute, the number of instances up at their last scrape and the scrape success rate.

    The stored table has one row per minute and instance, so it also shows which instances were down.
    """
    out_dir = output_folder(spark, out_dir, "stream_target_uptime")
    stream_settings = settings.streams
    updates_df = aggregate_by_window(
        read_deduplicated_stream(
            spark,
            data_dir,
            "metric_scrapes",
            stream_settings,
            ["body IS NOT NULL AS succeeded"],
        ),
        "scraped_at",
        60,
        keys=["instance"],
        up="max_by(succeeded, scraped_at)",
        n_scrapes="count(*)",
        n_succeeded="count_if(succeeded)",
    )
    return aggregate_by(
        upsert_stream(
            updates_df, ["window_start", "instance"], out_dir, stream_settings
        ),
        ["window_start"],
        n_targets="count(*)",
        n_up="count_if(up)",
        n_scrapes="sum(n_scrapes)",
        availability="sum(n_succeeded) / sum(n_scrapes)",
    )
