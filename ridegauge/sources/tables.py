"""Input table schemas and I/O. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridegauge.errors import InputError
from ridegauge.frames import create_dataframe
from ridegauge.functions.numbers import is_finite
from ridegauge.operators.cleaning import clean_rows
from ridegauge.operators.constraints import require_columns
from ridegauge.operators.splits import is_held_out, stable_split
from ridegauge.schema import (
    CODE_COLUMNS,
    RENTAL_COLUMNS,
    SOURCE_TYPES,
    TARGET,
    WEATHER_COLUMNS,
)
from ridegauge.settings import Settings
from ridegauge.sources import files
from ridegauge.sources.sinks import write_table

_CONDITIONS_DDL = ", ".join(
    f"{name} {SOURCE_TYPES[name]}" for name in (*CODE_COLUMNS, *WEATHER_COLUMNS)
)
_COUNTS_DDL = "casual bigint, registered bigint, cnt bigint"
_SOURCE_DIGEST_FILE = "_source.json"

SCHEMAS = {
    "hourly_rentals": f"instant bigint, city_id bigint, station_id bigint, dteday string, {_CONDITIONS_DDL}, {_COUNTS_DDL}",
    "clean_rentals": f"instant bigint, city_id bigint, station_id bigint, dteday date, {_CONDITIONS_DDL}, {_COUNTS_DDL}",
    "rental_files": (
        "file_id bigint, city_id bigint, file_name string, delivered_at timestamp, "
        "expected_md5 string, content string"
    ),
    "scored_hours": (
        f"score_id bigint, city_id bigint, model_version string, {_CONDITIONS_DDL}, "
        "target bigint, prediction double"
    ),
    "predict_requests": "request_id string, city_id bigint, received_at timestamp, endpoint string, body string",
    "prediction_log": (
        "request_id string, record_no int, city_id bigint, logged_at timestamp, "
        f"arrived_at timestamp, endpoint string, model_version string, {_CONDITIONS_DDL}, "
        "prediction double, confidence double, latency_ms double"
    ),
    "metric_scrapes": "instance string, scraped_at timestamp, body string",
    "report_files": (
        "report_id bigint, monitor_id bigint, window_day date, written_at timestamp, "
        "file_name string, content string"
    ),
    "experiments": "experiment_id bigint, name string, purpose string, model_name string",
    "tracking_runs": (
        "run_id string, experiment_id bigint, parent_run_id string, run_name string, "
        "status string, start_time bigint, end_time bigint, artifact_uri string, "
        "metrics map<string,double>, params map<string,string>, tags map<string,string>"
    ),
    "model_versions": (
        "model_name string, version string, run_id string, source string, current_stage string, "
        "creation_time bigint, tags map<string,string>"
    ),
    "run_artifacts": "run_id string, path string, file_size bigint, content string",
    "code_labels": "field string, code int, label string",
}

# Deduplication keys for tables with at-least-once delivery.
DEDUP_KEYS = {
    "scored_hours": ("score_id",),
    "predict_requests": ("request_id",),
    "prediction_log": ("request_id", "record_no"),
    "metric_scrapes": ("instance", "scraped_at"),
    "report_files": ("report_id",),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def missing_tables(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Return the names of the given tables that do not exist."""
    return [
        name for name in names if not files.exists(spark, table_path(data_dir, name))
    ]


def require_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise an ``InputError`` listing any missing tables."""
    missing = missing_tables(spark, data_dir, *names)
    if missing:
        raise InputError(f"missing inputs in {data_dir}: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are read as null."""
    require_tables(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return create_dataframe(spark, [], SCHEMAS[name])


def append_rows(
    df: DataFrame, data_dir: str, name: str, unique: str | None = None
) -> DataFrame:
    """Append rows cast to the declared schema, skipping existing ``unique`` keys, and return the table."""
    spark = df.sparkSession
    schema = StructType.fromDDL(SCHEMAS[name])
    typed_df = df.select(*(df[field.name].cast(field.dataType) for field in schema))
    if unique and not missing_tables(spark, data_dir, name):
        typed_df = typed_df.join(read_table(spark, data_dir, name), unique, "left_anti")
    typed_df.write.parquet(table_path(data_dir, name), mode="append")
    return read_table(spark, data_dir, name)


def read_with_duplicates(
    spark: SparkSession, data_dir: str, name: str, *columns: str, where: str = "true"
) -> DataFrame:
    """Read a table's deduplication key and ``columns`` without dropping duplicates."""
    selected_columns = dict.fromkeys((*DEDUP_KEYS[name], *columns))
    return read_table(spark, data_dir, name).filter(where).selectExpr(*selected_columns)


def read_deduplicated(
    spark: SparkSession, data_dir: str, name: str, *columns: str, where: str = "true"
) -> DataFrame:
    """Read a table's deduplication key and ``columns``, dropping duplicate rows.

    The filter and projection are applied first, so only the required data is shuffled, and
    duplicates are combined map-side.
    """
    return read_with_duplicates(spark, data_dir, name, *columns, where=where).distinct()


def read_strict_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw observations, validating that the files contain exactly the expected columns."""
    rentals_df = read_table(spark, data_dir, "hourly_rentals")
    inferred_df = spark.read.option("mergeSchema", True).parquet(
        table_path(data_dir, "hourly_rentals")
    )
    require_columns(inferred_df.columns, RENTAL_COLUMNS, closed=True)
    return rentals_df


def read_clean_rentals(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``instant`` and ``columns`` from ``clean_rentals`` if it is up to date; otherwise clean the raw data."""
    if _has_current_clean_table(spark, data_dir):
        return read_table(spark, data_dir, "clean_rentals").select(
            *dict.fromkeys(("instant", *columns))
        )
    return clean_rows(read_table(spark, data_dir, "hourly_rentals"), columns)


def write_clean_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite ``clean_rentals``, partitioned by year. The digest of its source files is written last."""
    raw_df = read_table(spark, data_dir, "hourly_rentals")
    path = table_path(data_dir, "clean_rentals")
    source_digest = files.listing_digest(spark, table_path(data_dir, "hourly_rentals"))
    clean_df = write_table(clean_rows(raw_df), path, "yr")
    files.write_document(spark, f"{path}/{_SOURCE_DIGEST_FILE}", source_digest)
    return clean_df


def _has_current_clean_table(spark: SparkSession, data_dir: str) -> bool:
    digest_path = f"{table_path(data_dir, 'clean_rentals')}/{_SOURCE_DIGEST_FILE}"
    raw_path = table_path(data_dir, "hourly_rentals")
    if not files.exists(spark, digest_path):
        return False
    return not files.exists(spark, raw_path) or files.read_document(
        spark, digest_path
    ) == files.listing_digest(spark, raw_path)


def read_modelling_rows(
    spark: SparkSession, data_dir: str, settings: Settings, *columns: str
) -> DataFrame:
    """Read clean rows with instant, year, features, ``columns``, the target as ``cnt``, and a ``split`` label."""
    target = settings.features.target
    rentals_df = read_clean_rentals(
        spark, data_dir, *CODE_COLUMNS, *WEATHER_COLUMNS, target, *columns
    )
    return stable_split(rentals_df.withColumnRenamed(target, TARGET), settings.split)


def read_train_set(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read the training set. Held-out instants are filtered out before any shuffle."""
    return read_modelling_rows(spark, data_dir, settings).filter(
        f"yr = 0 AND NOT {is_held_out(settings.split)}"
    )


def read_scored_hours(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``columns``, target and prediction for deduplicated scored hours with a target and a finite prediction."""
    valid_condition = f"target IS NOT NULL AND {is_finite('prediction')}"
    return read_deduplicated(
        spark,
        data_dir,
        "scored_hours",
        *columns,
        "target",
        "prediction",
        where=valid_condition,
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    require_tables(spark, data_dir, name)
    path = table_path(data_dir, name)
    if not files.is_folder(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
