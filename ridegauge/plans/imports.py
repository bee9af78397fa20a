"""Jobs that ingest raw files into the input tables. Each job appends to a table in ``data_dir``.

Keys are derived deterministically from the input. Re-importing the same files therefore adds either
nothing or exact duplicates, which downstream jobs deduplicate.
"""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.formats.csv_text import cast_source_column
from ridegauge.frames import with_columns, project
from ridegauge.functions.literals import quoted
from ridegauge.functions.numbers import number, parse_integer
from ridegauge.operators.constraints import require_columns
from ridegauge.schema import SOURCE_COLUMNS
from ridegauge.sources.sinks import read_csv
from ridegauge.sources.tables import append_rows

# Sources number their rows independently, so each station gets its own instant range of this size.
INSTANTS_PER_STATION = 10**9

_FILE_NAME = "substring_index(path, '/', -1)"


def import_rentals(
    spark: SparkSession,
    data_dir: str,
    source: str,
    city_id: int = 0,
    station_id: int = 0,
) -> DataFrame:
    """Append one station's CSV history, of any size, to ``hourly_rentals``.

    The header must contain exactly the source columns. Values that fail to cast become null, so
    validation will quarantine their rows. The import fails on a line with the wrong number of fields,
    or on an instant that is not an integer from 0 to 999,999,999.
    """
    raw_df = spark.read.csv(
        source, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    require_columns(raw_df.columns, SOURCE_COLUMNS, closed=True)
    typed_df = with_columns(
        raw_df,
        **{
            name: cast_source_column(name)
            for name in SOURCE_COLUMNS
            if name != "dteday"
        },
    )
    is_in_range = f"instant BETWEEN 0 AND {INSTANTS_PER_STATION - 1}"
    offset = station_id * INSTANTS_PER_STATION
    rentals_df = with_columns(
        typed_df,
        instant=f"IF({is_in_range}, instant + {offset}L, raise_error('a line has no usable instant'))",
        city_id=f"{city_id}L",
        station_id=f"{station_id}L",
    )
    return append_rows(rentals_df, data_dir, "hourly_rentals")


def import_deliveries(
    spark: SparkSession, data_dir: str, source: str, city_id: int = 0
) -> DataFrame:
    """Append a folder's ``*.csv`` files to ``rental_files``, with the checksums from ``*.csv.md5``."""
    checksums_df = project(
        _read_whole_files(spark, source, "*.csv.md5"),
        path="left(path, length(path) - length('.md5'))",
        expected_md5="regexp_substr(content, '[0-9A-Fa-f]{32}')",
    )
    deliveries_df = with_columns(
        _read_whole_files(spark, source, "*.csv").join(checksums_df, "path", "left"),
        file_id="xxhash64(path, modified)",
        city_id=f"{city_id}L",
        file_name=_FILE_NAME,
        delivered_at="modified",
    )
    return append_rows(deliveries_df, data_dir, "rental_files", unique="file_id")


def import_reports(
    spark: SparkSession, data_dir: str, source: str, monitor_id: int = 0
) -> DataFrame:
    """Append the JSON and HTML files under a folder, such as a monitor's outputs, to ``report_files``.

    ``report_id`` increases with the file's modification time in seconds, and ``window_day`` is that time's UTC date.
    """
    hash_expr = f"pmod(xxhash64({monitor_id}L, path, modified, content), {2**30})"
    reports_df = with_columns(
        _read_whole_files(spark, source, "*.{json,html}"),
        report_id=f"unix_seconds(modified) * {2**30} + {hash_expr}",
        monitor_id=f"{monitor_id}L",
        window_day="date_from_unix_date(int(unix_seconds(modified) DIV 86400))",
        written_at="modified",
        file_name=_FILE_NAME,
    )
    return append_rows(
        reports_df.filter("NOT startswith(file_name, 'part-')"),
        data_dir,
        "report_files",
    )


def import_experiment_log(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Append a flat CSV log to ``tracking_runs``, converting ``metrics.*``, ``params.*`` and ``tags.*``
    columns back into maps. Times may be epoch milliseconds or timestamps."""
    log_df, columns = read_csv(spark, source)
    require_columns(columns, ["run_id", "experiment_id", "start_time"])
    column_exprs = {
        header: f"nullif({column}, '')" for header, column in columns.items()
    }

    def build_map_expr(prefix: str, convert=str) -> str:
        entries = ", ".join(
            f"{quoted(header.removeprefix(prefix))}, {convert(expr)}"
            for header, expr in column_exprs.items()
            if header.startswith(prefix)
        )
        return (
            f"map_filter(map({entries}), (key, value) -> value IS NOT NULL)"
            if entries
            else "map()"
        )

    def to_epoch_millis(expr: str) -> str:
        return f"coalesce(try_cast({expr} AS bigint), unix_millis(try_cast({expr} AS timestamp)))"

    string_columns = ("run_id", "parent_run_id", "run_name", "status", "artifact_uri")
    runs_df = project(
        log_df,
        **{name: column_exprs.get(name, "NULL") for name in string_columns},
        **{
            name: to_epoch_millis(column_exprs.get(name, "NULL"))
            for name in ("start_time", "end_time")
        },
        experiment_id=parse_integer(column_exprs["experiment_id"], "bigint"),
        metrics=build_map_expr("metrics.", number),
        params=build_map_expr("params."),
        tags=build_map_expr("tags."),
    )
    return append_rows(runs_df, data_dir, "tracking_runs", unique="run_id")


def _read_whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return project(
        files_df, "path", modified="modificationTime", content="string(content)"
    )
