"""Extract fields from the JSON reports of monitoring runs. Expressions read the parsed ``doc`` column."""

from pyspark.sql import DataFrame

from ridegauge.frames import with_columns_evaluated_once, project
from ridegauge.functions.literals import named_struct, quoted
from ridegauge.functions.variants import (
    json_boolean,
    json_list,
    json_number,
    json_object,
    json_text,
    member,
)

FEATURE_SCORES_FILE = "feature_scores.json"
DRIFT_REPORT_FILE = "drift_report.json"
DRIFT_SUMMARY_FILE = "drift_summary.json"

# JSON key of the feature list in a feature score document.
FEATURE_RANKING_KEY = "all_features_ranked_by_f_score"


def feature_score_entries() -> str:
    """Return the score entries with a non-null ``feature``; ``f_score`` may be null."""
    fields = {
        "feature": json_text("entry", "$.feature"),
        "f_score": json_number("entry", "$.f_score"),
    }
    entries = f"transform({json_list('doc', f'$.{FEATURE_RANKING_KEY}')}, entry -> {named_struct(fields)})"
    return f"filter({entries}, entry -> entry.feature IS NOT NULL)"


def scores() -> str:
    """Return the score entries that have both a ``feature`` and an ``f_score``."""
    return f"filter({feature_score_entries()}, entry -> entry.f_score IS NOT NULL)"


def drifted_features() -> str:
    """Return the drifted feature names in a drift summary, or an empty array if the list is missing."""
    names = f"transform({json_list('doc', '$.drifted_features')}, name -> {json_text('name')})"
    return f"coalesce(array_compact({names}), array())"


def with_metric_result(reports_df: DataFrame, metric: str) -> DataFrame:
    """Add the ``result`` and index (``entry_no``) of each drift report's first entry for ``metric``."""
    entries_df = with_columns_evaluated_once(
        reports_df, entries=json_list("doc", "$.metrics")
    )
    names = f"transform(entries, entry -> {json_text('entry', '$.metric')})"
    indexed_df = with_columns_evaluated_once(
        entries_df, entry_no=f"int(array_position({names}, {quoted(metric)})) - 1"
    )
    return with_columns_evaluated_once(
        indexed_df, result=member("get(entries, entry_no)", "$.result")
    )


def extract_column_drift(
    reports_df: DataFrame, preserve_order: bool = False
) -> DataFrame:
    """Return one row per parsed drift report and tested column, with ``drifted`` and ``drift_score``.

    A report without columns yields one row with a null ``column_name``. With ``preserve_order``, ``place``
    is the column's position in the source document.
    """
    drift_tables_df = with_metric_result(
        reports_df.filter("doc IS NOT NULL"), "DataDriftTable"
    )
    drift_by_column = json_object("result", "$.drift_by_columns")
    entries = (
        _sort_by_document_order(drift_by_column) if preserve_order else drift_by_column
    )
    key_cols = ("report_id", "monitor_id", "window_day")
    return project(
        drift_tables_df.selectExpr(
            *key_cols, f"posexplode_outer({entries}) AS (place, column_name, tested)"
        ),
        *key_cols,
        "place",
        "column_name",
        drifted=f"coalesce({json_boolean('tested', '$.drift_detected')}, false)",
        drift_score=json_number("tested", "$.drift_score"),
    )


def _sort_by_document_order(drift_by_column: str) -> str:
    """Restore the map's original key order. Variants sort their keys, so the order is read from the raw JSON."""
    entry = "get(from_json(content, 'metrics array<string>').metrics, entry_no)"
    result = f"from_json({entry}, 'result string').result"
    columns_json = f"from_json({result}, 'drift_by_columns string').drift_by_columns"
    ordered_keys = f"map_from_entries(transform(array_distinct(json_object_keys({columns_json})), name -> (name, 0)))"
    return f"map_zip_with({ordered_keys}, {drift_by_column}, (name, unused, tested) -> tested)"
