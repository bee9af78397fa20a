"""Auditing and strict or permissive ingestion of delivered CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ridegauge.formats.csv_text import (
    split_csv_line,
    cast_source_column,
    parse_csv_rows,
    with_csv_lines,
)
from ridegauge.frames import (
    with_columns,
    with_columns_evaluated_once,
    project,
    aggregate_by,
)
from ridegauge.functions.literals import sql_string_list
from ridegauge.functions.numbers import in_range
from ridegauge.functions.text import first_matching_label
from ridegauge.schema import CODE_COLUMNS, RANGES, SOURCE_COLUMNS, WEATHER_COLUMNS
from ridegauge.session import cached, output_folder
from ridegauge.settings import DEFAULTS, Settings
from ridegauge.sources.sinks import write_table
from ridegauge.sources.tables import read_table

log = logging.getLogger(__name__)

_EXPECTED = f"array({sql_string_list(sorted(SOURCE_COLUMNS))})"
_CHECKSUM_OK = "coalesce(md5(content) = lower(expected_md5), false)"


def rental_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivered file's checksum, header columns and field count per line, without ingesting it."""
    return project(
        with_csv_lines(read_table(spark, data_dir, "rental_files")),
        "file_id",
        checksum_ok=_CHECKSUM_OK,
        missing_columns=f"array_except({_EXPECTED}, header)",
        extra_columns=f"sort_array(array_except(header, {_EXPECTED}))",
        n_lines="size(lines)",
        n_ragged=f"size(filter(lines, line -> size({split_csv_line('line')}) != size(header)))",
    )


def coerce_rental_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every file's code and weather columns for monitoring, where nulls are preferable to rejected files.

    Missing columns and values that fail to cast become nulls, and out-of-range values are kept. Only
    lines whose field count differs from the header's are dropped.
    """
    columns = (*CODE_COLUMNS, *WEATHER_COLUMNS)
    parsed_df = parse_csv_rows(
        with_csv_lines(read_table(spark, data_dir, "rental_files")),
        ["file_id"],
        columns,
    )
    cast_exprs = {name: cast_source_column(name) for name in columns}
    return project(parsed_df.filter("NOT ragged"), "file_id", "line_no", **cast_exprs)


def prepare_rental_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the files that pass validation into the ``clean`` table, dropping the leakage columns.

    Any error rejects the whole file, since one bad line makes the rest unreliable. The ``rejected``
    table records the reason: a checksum or header mismatch, a ragged line, an invalid value
    or a duplicate ``instant``.
    """
    unknown_columns = sorted(
        set(settings.ingest.drop_columns) - {"file_id", "line_no", *SOURCE_COLUMNS}
    )
    if unknown_columns:
        log.warning(
            "there is no column %s to drop; if it is misspelt, the real one stays",
            " or ".join(unknown_columns),
        )
    out_dir = output_folder(spark, out_dir, "prepare_rental_files")
    file_errors = {
        "checksum": f"NOT {_CHECKSUM_OK}",
        "columns": f"sort_array(header) != {_EXPECTED}",
    }
    files = with_columns_evaluated_once(
        with_csv_lines(read_table(spark, data_dir, "rental_files")),
        refusal=first_matching_label(file_errors),
    )
    # Keep one empty placeholder line per rejected file so its rejection reason reaches the per-file aggregation.
    prechecked_df = with_columns(files, lines="IF(refusal IS NULL, lines, array(''))")
    parsed_df = parse_csv_rows(prechecked_df, ["file_id", "refusal"], SOURCE_COLUMNS)
    with cached(
        with_columns(
            parsed_df, **{name: cast_source_column(name) for name in SOURCE_COLUMNS}
        )
    ) as typed_df:
        rejected_df = write_table(_find_rejected_files(typed_df), f"{out_dir}/rejected")
        accepted_df = typed_df.join(rejected_df, "file_id", "left_anti")
        return write_table(
            accepted_df.drop("refusal", "ragged", *settings.ingest.drop_columns),
            f"{out_dir}/clean",
        )


def _find_rejected_files(typed_df: DataFrame) -> DataFrame:
    """Return the files that fail validation, with the ``reason`` and the first invalid line, if any."""
    is_valid = " AND ".join(
        ["instant IS NOT NULL", "dteday IS NOT NULL", *map(in_range, RANGES)]
    )
    flagged_df = project(typed_df, "*", invalid=f"({is_valid}) IS NOT TRUE")
    row_errors = {
        "ragged_line": "bool_or(ragged)",
        "invalid_cell": "bool_or(invalid)",
        "repeated_instant": "count(DISTINCT instant) < count(*)",
    }
    validation_results = aggregate_by(
        flagged_df,
        ["file_id", "refusal"],
        reason=f"coalesce(refusal, {first_matching_label(row_errors)})",
        first_bad_line="min(line_no) FILTER (WHERE refusal IS NULL AND (ragged OR invalid))",
    )
    return validation_results.filter("reason IS NOT NULL").drop("refusal")
