"""Helpers for reading deduplicated streams and running checkpointed streaming queries."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.frames import aggregate_by
from ridegauge.session import session_options
from ridegauge.settings import Streams
from ridegauge.sources.tables import DEDUP_KEYS, stream_table
from ridegauge.streaming.tables import UpsertTable

EVENT_TIME_COLUMNS = {
    "prediction_log": "logged_at",
    "predict_requests": "received_at",
    "metric_scrapes": "scraped_at",
}

STREAM_OPTIONS = {
    # Keep state on disk instead of the heap, and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Unlike the default INT96, this type has min/max statistics that let readers skip old rows.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def read_deduplicated_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    stream_settings: Streams,
    columns: Sequence[str] = (),
    where: str = "true",
) -> DataFrame:
    """Read a table as a deduplicated stream of its key, event time and ``columns`` (all columns by default).

    The state stores only the keys seen and is evenly distributed even when traffic is skewed to one city.
    With a horizon, keys expire by processing time rather than event time, so late rows are never dropped.
    """
    dedup_keys = list(dict.fromkeys([*DEDUP_KEYS[name], EVENT_TIME_COLUMNS[name]]))
    stream_df = stream_table(
        spark, data_dir, name, stream_settings.files_per_batch
    ).filter(where)
    if columns:
        stream_df = stream_df.selectExpr(*dedup_keys, *columns)
    stream_df = stream_df.filter(_is_first_in_batch(dedup_keys))
    if not stream_settings.horizon:
        return stream_df.dropDuplicates(dedup_keys)
    watermarked_df = stream_df.withColumn(
        "_read_at", F.current_timestamp()
    ).withWatermark("_read_at", stream_settings.horizon)
    return watermarked_df.dropDuplicatesWithinWatermark(dedup_keys).drop("_read_at")


def _is_first_in_batch(dedup_keys: Sequence[str]) -> Column:
    """Return a boolean column marking the first occurrence of each key within an Arrow batch.

    Streaming deduplication has no map-side step, so a burst of retries would otherwise be shuffled to one task.
    """

    def is_first_occurrence(*keys: pa.Array) -> pa.Array:
        row_indices = np.arange(len(keys[0]))
        groups = pa.table([*keys, row_indices], [*dedup_keys, "row"]).group_by(
            dedup_keys, use_threads=False
        )
        return pa.array(
            np.isin(row_indices, groups.aggregate([("row", "min")])["row_min"])
        )

    return F.arrow_udf(is_first_occurrence, "boolean")(*dedup_keys)


def aggregate_by_window(
    stream_df: DataFrame,
    time_column: str,
    seconds: int,
    every: int | None = None,
    keys: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Aggregate by ``window_start`` and ``keys`` over tumbling windows, or windows sliding by ``every`` seconds."""
    window = F.window(time_column, f"{seconds} seconds", f"{every or seconds} seconds")
    aggregated_df = aggregate_by(stream_df, [window, *keys], **aggregates)
    return aggregated_df.selectExpr("window.start AS window_start", *keys, *aggregates)


def run_stream(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    stream_settings: Streams,
) -> None:
    """Run the stream in update mode, calling ``on_batch`` for each micro-batch until the query terminates.

    Progress and state are stored in ``<out_dir>/checkpoint``. After a restart, the last batch may be
    replayed with the same batch ID; the tables in this package handle replays idempotently.
    """
    trigger = (
        {"processingTime": stream_settings.interval}
        if stream_settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with session_options(stream_df.sparkSession, STREAM_OPTIONS):
        query = writer.start(checkpointLocation=f"{out_dir}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    updates_df: DataFrame, keys: Sequence[str], out_dir: str, stream_settings: Streams
) -> DataFrame:
    """Upsert a streaming aggregate into ``<out_dir>/table`` and return the table's final state."""
    table = UpsertTable(f"{out_dir}/table", updates_df.schema, tuple(keys))
    run_stream(updates_df, table.write, out_dir, stream_settings)
    return table.read(updates_df.sparkSession)
