"""Jobs that clean up and export the tracking runs table."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ridegauge.errors import InputError, VerificationError
from ridegauge.frames import with_columns, project, aggregate_by
from ridegauge.functions.literals import sql_string_list, quoted
from ridegauge.functions.text import portable_uri
from ridegauge.operators.runs import (
    REQUIRED_TAGS,
    metric,
    with_proposed_cleanup,
    with_stage_and_algo,
)
from ridegauge.session import output_folder, session_options
from ridegauge.sources.files import write_document
from ridegauge.sources.sinks import SnapshotTable, read_csv, write_csv
from ridegauge.sources.tables import read_table

log = logging.getLogger(__name__)

LOGGED_CHANGES = 100

_RUN_FIELDS = (
    "run_id",
    "experiment_id",
    "run_name",
    "status",
    "start_time",
    "end_time",
)
_MAP_COLUMNS = ("metrics", "params", "tags")


def infer_run_stage_algo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each run's stage and algorithm from its tags, falling back to its params, metrics and name."""
    runs_df = read_table(spark, data_dir, "tracking_runs")
    return with_stage_and_algo(runs_df).select("run_id", "stage", "algo")


def cleanup_run_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, apply: bool = False
) -> DataFrame:
    """Replace auto-generated run names with descriptive ones, backfill the required tags and add a note.

    Returns every run after cleanup. By default this is a dry run that writes nothing and logs up to ``LOGGED_CHANGES``
    changes; :func:`list_run_changes`, which the CLI calls, returns all of them. With ``apply``, the changes
    are merged into a copy of the runs table in ``runs``, and ``cleanup.json`` records the number of changed runs.
    """
    proposed_df = _clean_up(spark, data_dir, out_dir, apply)
    if log.isEnabledFor(logging.INFO):
        for change in _explode_changes(proposed_df).take(LOGGED_CHANGES):
            log.info("run %s, %s: %r -> %r", *change)
    return proposed_df.selectExpr(
        "run_id", "new_name AS run_name", "renamed", *REQUIRED_TAGS, "note"
    )


def list_run_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, apply: bool = False
) -> DataFrame:
    """List each run name and tag changed by the cleanup, with its old and new value.

    Writes nothing by default. With ``apply``, writes the same outputs as :func:`cleanup_run_records`.
    """
    return _explode_changes(_clean_up(spark, data_dir, out_dir, apply))


def export_experiment_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the runs as the flat CSV ``experiment_log``, with a column per metric, param and tag.

    Machine-specific prefixes are stripped from artifact URIs. The export is verified and returned
    in long format, with one row per run and non-empty value.
    """
    path = f"{output_folder(spark, out_dir, 'export_experiment_log')}/experiment_log"
    runs_df = read_table(spark, data_dir, "tracking_runs")
    if runs_df.isEmpty():
        raise InputError("there are no runs to export")
    column_exprs = {name: name for name in _RUN_FIELDS}
    column_exprs |= {
        "artifact_uri": portable_uri("artifact_uri"),
        **_flatten_map_columns(runs_df),
    }
    # Keys that differ only in case must remain separate columns.
    with session_options(spark, {"spark.sql.caseSensitive": "true"}):
        write_csv(
            runs_df.selectExpr(*column_exprs.values()).toDF(*column_exprs),
            path,
            quote_all=True,
        )
    exported_df, columns = read_csv(spark, path)
    _verify_log(exported_df, columns)

    run_id_column = columns.pop("run_id")
    map_expr = f"map_from_arrays(array({sql_string_list(columns)}), array({', '.join(columns.values())}))"
    non_empty_expr = f"explode(map_filter({map_expr}, (name, cell) -> cell != '')) AS (column_name, cell)"
    is_metric = "startswith(column_name, 'metrics.')"
    return project(
        exported_df.selectExpr(f"{run_id_column} AS run_id", non_empty_expr),
        "run_id",
        "column_name",
        text_value=f"IF({is_metric}, NULL, cell)",
        number_value=f"IF({is_metric}, double(cell), NULL)",
    )


def _clean_up(
    spark: SparkSession, data_dir: str, out_dir: str | None, apply: bool
) -> DataFrame:
    runs_df = read_table(spark, data_dir, "tracking_runs")
    proposed_df = with_proposed_cleanup(runs_df)
    n_changed = aggregate_by(proposed_df, [], n="count_if(size(changes) > 0)").first().n
    log.info("%d runs %s", n_changed, "change" if apply else "would change")
    if apply:
        out_dir = output_folder(spark, out_dir, "cleanup_run_records")
        cleaned_df = with_columns(proposed_df, run_name="new_name", tags="new_tags")
        SnapshotTable(spark, f"{out_dir}/runs").write(
            cleaned_df.select(*runs_df.columns)
        )
        write_document(spark, f"{out_dir}/cleanup.json", {"runs_changed": n_changed})
    return proposed_df


def _explode_changes(proposed_df: DataFrame) -> DataFrame:
    return proposed_df.selectExpr("run_id", "inline_outer(changes)").filter(
        "field IS NOT NULL"
    )


def _flatten_map_columns(runs_df: DataFrame) -> dict[str, str]:
    """Return a mapping of CSV header to SQL expression for each map key that occurs in any run."""
    header_exprs = ", ".join(
        f"transform(map_keys(coalesce({name}, map())), key -> concat('{name}.', key))"
        for name in _MAP_COLUMNS
    )
    header_rows = (
        runs_df.selectExpr(f"explode(concat({header_exprs}))").distinct().collect()
    )
    column_exprs = {}
    for (header,) in sorted(header_rows):
        map_column, _, key = header.partition(".")
        column_exprs[header] = (
            metric(key) if map_column == "metrics" else f"{map_column}[{quoted(key)}]"
        )
    return column_exprs


def _verify_log(exported_df: DataFrame, headers: Iterable[str]) -> None:
    prefixes = {header.partition(".")[0] for header in headers}
    missing = sorted(
        {"run_id", "experiment_id", "status", "params", "metrics"} - prefixes
    )
    if missing or exported_df.isEmpty():
        raise VerificationError(
            f"the experiment log has no {', '.join(missing) or 'rows'}"
        )
