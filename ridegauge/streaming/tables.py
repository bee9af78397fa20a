"""Streaming sink tables with exactly-once writes.

Each micro-batch writes to its own ``batch=<number>`` partition. A batch replayed after a restart overwrites
that partition, so no rows are lost or duplicated, and readers see only committed partitions.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from ridegauge.frames import first_per_group, project, create_dataframe
from ridegauge.sources.files import exists, list_committed_parts, list_numbered_parts
from ridegauge.sources.sinks import JSON_TIMES, write_json_lines, write_table


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by micro-batch."""

    folder: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, keeping only the columns in the table schema."""
        write_table(df.select(*self.schema.names), f"{self.folder}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table's committed rows."""
        return self._scan(spark, self._batches(spark)).drop("batch")

    def _batches(self, spark: SparkSession) -> list[int]:
        return list_committed_parts(spark, self.folder, "batch=")

    def _scan(self, spark: SparkSession, batch_ids: list[int]) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not batch_ids:
            return create_dataframe(spark, [], schema.toDDL())
        paths = [f"{self.folder}/batch={batch_id}" for batch_id in batch_ids]
        return self._load(
            spark.read.schema(schema).option("basePath", self.folder), paths
        )

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.parquet(*paths)


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table that upserts each micro-batch by ``keys``.

    A batch writes only its own rows, and reads keep the latest row per key. Every 10th batch also compacts the
    previous nine into its partition, every 100th the previous 99, and so on by powers of ``merge_every``. Write
    amplification and the number of partitions read therefore grow only logarithmically with the number of batches.
    """

    keys: tuple[str, ...]
    merge_every: int = 10

    def __post_init__(self):
        if self.merge_every < 2:
            raise ValueError("merge_every must be at least 2")

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        first_batch_id = self._first_held(batch_id)
        if first_batch_id < batch_id:
            ids_to_compact = self._covering(
                [
                    committed_id
                    for committed_id in self._batches(spark)
                    if first_batch_id <= committed_id < batch_id
                ]
            )
            batch_df = df.selectExpr(*self.schema.names, f"{batch_id}L AS batch")
            df = self._merged(self._scan(spark, ids_to_compact).unionByName(batch_df))
        super().write(df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        batch_ids = self._covering(self._batches(spark))
        df = self._scan(spark, batch_ids)
        return (self._merged(df) if len(batch_ids) > 1 else df).select(
            *self.schema.names
        )

    def _first_held(self, batch_id: int) -> int:
        """Return the earliest batch ID covered by the partition of ``batch_id``."""
        span = 1
        while batch_id and batch_id % (span * self.merge_every) == 0:
            span *= self.merge_every
        return batch_id - span + 1

    def _covering(self, batch_ids: list[int]) -> list[int]:
        """Return the ``batch_ids`` that have not been compacted into a later batch."""
        active_ids = []
        for batch_id in sorted(batch_ids, reverse=True):
            if not active_ids or batch_id < self._first_held(active_ids[-1]):
                active_ids.append(batch_id)
        return active_ids

    def _merged(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.keys, "batch DESC")


class JsonLinesTable(AppendTable):
    """An append-only table stored as compact JSON Lines."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_json_lines(
            df.select(*self.schema.names), f"{self.folder}/batch={batch_id}"
        )

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.options(**JSON_TIMES).json(paths, mode="FAILFAST")


@dataclass(frozen=True)
class WindowedTable:
    """A table partitioned as ``window=<start in epoch seconds>/batch=<number>``.

    A batch writes only to the windows it contains, and a read scans only the requested windows. Neither cost grows
    with the table's history, so no compaction is needed.
    """

    folder: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch.

        Range partitioning keeps the number of windows per task low and spreads a large window across many tasks.
        """
        columns = self.schema.names
        output_df = project(
            df, *columns, window="unix_seconds(window_start)", batch=f"{batch_id}L"
        )
        writer = output_df.repartitionByRange("window", *columns).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder, mode="overwrite", partitionBy=["window", "batch"])

    def read(
        self, spark: SparkSession, windows: Iterable[int] | None = None
    ) -> DataFrame:
        """Return the rows of all batches in ``windows`` (default: all windows), including the ``batch`` column."""
        schema = f"{self.schema.toDDL()}, window bigint, batch bigint"
        candidate_paths = (
            f"{self.folder}/window={start}"
            for start in (self.windows(spark) if windows is None else windows)
        )
        paths = [path for path in candidate_paths if exists(spark, path)]
        if not paths:
            return create_dataframe(spark, [], schema).drop("window")
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
            .drop("window")
        )

    def newest(
        self,
        spark: SparkSession,
        keys: Sequence[str],
        windows: Iterable[int] | None = None,
    ) -> DataFrame:
        """Return the row from the latest batch for each distinct value of ``keys``."""
        return first_per_group(self.read(spark, windows), keys, "batch DESC").drop(
            "batch"
        )

    def windows(self, spark: SparkSession) -> list[int]:
        """Return the start times, in epoch seconds, of the non-empty windows."""
        return list_numbered_parts(spark, self.folder, "window=")
