"""Table sinks. All output is written by the executors, one file per task."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from ridegauge.sources import files

# RFC 4180 quoting, with nothing trimmed or normalised, so that any text survives a round trip.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
JSON_TIMES = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a compact JSON Lines table, keeping null fields, and read it back."""
    rows.write.options(**JSON_TIMES).json(
        path, mode="overwrite", ignoreNullFields=False
    )
    return rows.sparkSession.read.options(**JSON_TIMES).json(
        path, rows.schema, mode="FAILFAST"
    )


def write_csv(rows: DataFrame, path: str, quote_all: bool = False) -> None:
    """Overwrite a CSV table, writing a header in every file."""
    rows.write.csv(path, mode="overwrite", quoteAll=quote_all, **CSV_DIALECT)


def read_csv(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, str]]:
    """Read a CSV table as strings and return it with a mapping from header to column name.

    Columns are named by position because headers may contain any character or differ only in case.
    """
    options = {
        **CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "maxColumns": _estimate_max_columns(spark, path),
    }
    raw_df = spark.read.csv(path, **{**options, "header": False})
    return spark.read.csv(path, raw_df.schema, **options), dict(
        zip(raw_df.first() or (), raw_df.columns)
    )


def _estimate_max_columns(spark: SparkSession, path: str) -> int:
    """Return an upper bound on the CSV column count by counting commas in the (possibly multiline) header."""
    n_commas = n_quotes = 0
    counts_df = spark.read.text(path).selectExpr(
        "regexp_count(value, ',')", """regexp_count(value, '"')"""
    )
    for line_commas, line_quotes in _iter_rows(counts_df):
        n_commas = n_commas + line_commas
        n_quotes = n_quotes + line_quotes
        if n_quotes % 2 == 0:
            break
    return n_commas + 2


def _iter_rows(rows: DataFrame) -> Iterator[Row]:
    """Yield rows in order, doubling the fetch size each time so callers can stop early."""
    offset = 0
    while len(fetched := rows.take(2 * offset + 1)) > offset:
        yield from fetched[offset:]
        offset = len(fetched)


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table that a job can both read and update.

    Each write goes to a new numbered directory and becomes visible once Spark commits it, so an
    interrupted job leaves the previous snapshot intact. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def read(self, initial_df: DataFrame) -> DataFrame:
        """Return the latest snapshot, or ``initial_df`` if none has been written."""
        latest_version = self._latest()
        return (
            self.spark.read.schema(initial_df.schema).parquet(
                self._path(latest_version)
            )
            if latest_version
            else initial_df
        )

    def write(self, rows: DataFrame) -> DataFrame:
        """Write the next snapshot and read it back."""
        return write_table(rows, self._path(self._latest() + 1))

    def _latest(self) -> int:
        return max(
            files.list_committed_parts(self.spark, self.folder, "snapshot="), default=0
        )

    def _path(self, version: int) -> str:
        return f"{self.folder}/snapshot={version}"
