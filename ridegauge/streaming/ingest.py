"""Streaming ingestion of the prediction log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridegauge.frames import with_columns, union_by_name
from ridegauge.functions.numbers import in_range, is_finite
from ridegauge.functions.text import all_matching_labels, first_matching_label
from ridegauge.schema import FEATURES
from ridegauge.session import cached, run_concurrently, output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.files import write_document
from ridegauge.streaming.runner import read_deduplicated_stream, run_stream
from ridegauge.streaming.tables import AppendTable

OUTPUT_TABLES = ("accepted", "late", "quarantine")


def stream_log_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate log records and route each to the ``accepted``, ``late`` or ``quarantine`` table.

    A record with an invalid feature or prediction is quarantined with its ``bad_columns``. Lateness
    is computed from ``logged_at`` and ``arrived_at``, so it is independent of micro-batch boundaries.
    ``counts`` stores each batch's row count per destination.
    """
    out_dir, stream_settings = (
        output_folder(spark, out_dir, "stream_log_ingest"),
        settings.streams,
    )
    invalid_conditions = {name: f"{in_range(name)} IS NOT TRUE" for name in FEATURES}
    invalid_conditions["prediction"] = f"NOT {is_finite('prediction')}"
    routing_rules = {
        "quarantine": "size(bad_columns) > 0",
        "late": f"unix_micros(arrived_at) - unix_micros(logged_at) > {stream_settings.late_minutes} * 6e7",
    }
    records_df = read_deduplicated_stream(
        spark, data_dir, "prediction_log", stream_settings
    )
    routed_df = with_columns(
        with_columns(records_df, bad_columns=all_matching_labels(invalid_conditions)),
        destination=first_matching_label(routing_rules, "accepted"),
    )
    tables = {
        name: AppendTable(f"{out_dir}/{name}", routed_df.schema)
        for name in OUTPUT_TABLES
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            counts = dict.fromkeys(tables, 0) | dict(
                batch_df.groupBy("destination").count().collect()
            )
            write_actions = (
                partial(
                    table.write, batch_df.filter(f"destination = '{name}'"), batch_id
                )
                for name, table in tables.items()
            )
            run_concurrently(batch_df.sparkSession, *write_actions)
        write_document(spark, f"{out_dir}/counts/{batch_id}.json", counts)

    run_stream(routed_df, write_batch, out_dir, stream_settings)
    output_df = union_by_name(*(table.read(spark) for table in tables.values()))
    return output_df.select("request_id", "record_no", "destination", "bad_columns")
